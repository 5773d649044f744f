"""The directory of an extendible hash index, which maps the leading bits of a key to a bucket.

A bucket id is a 1 bit followed by the prefix that its keys share. Bucket 1 therefore holds all
keys, and bucket ``b`` splits into ``2b`` and ``2b + 1``.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tallylake.llm.files import new_file, open_file

KEY_BITS = 63

# Caps the directory at about four million slots. At this depth, buckets grow instead of splitting.
MAX_DEPTH = 22


class Page(NamedTuple):
    """File path and size in bytes of a bucket's texts. After a split, both buckets share a file."""

    path: str | None
    size: int


def bucket_depth(bucket: int) -> int:
    return bucket.bit_length() - 1


def bucket_prefix_range(bucket: int, prefix_bits: int) -> slice:
    """Return the range of key prefixes of length ``prefix_bits`` that map to the bucket."""
    free_bits = prefix_bits - bucket_depth(bucket)
    start = (bucket << free_bits) - (1 << prefix_bits)
    return slice(start, start + (1 << free_bits))


class HashDirectory:
    def __init__(self, pages: dict[int, Page] | None = None):
        self.pages = pages or {1: Page(None, 0)}
        self.slots = np.empty(1 << bucket_depth(max(self.pages)), np.int32)
        for bucket in self.pages:
            self.slots[bucket_prefix_range(bucket, self.depth)] = bucket

    @property
    def depth(self) -> int:
        return bucket_depth(len(self.slots))

    def make_room(self, incoming_bytes: np.ndarray, capacity: int) -> None:
        """Split every bucket that would overflow, given the incoming bytes per key prefix."""
        max_depth = bucket_depth(len(incoming_bytes))
        pending = list(self.pages)
        while pending:
            bucket = pending.pop()
            size = (
                self.pages[bucket].size
                + incoming_bytes[bucket_prefix_range(bucket, max_depth)].sum()
            )
            if size > capacity and bucket_depth(bucket) < max_depth:
                pending += self._split(bucket)

    def _split(self, bucket: int) -> tuple[int, int]:
        if bucket_depth(bucket) == self.depth:
            self.slots = self.slots.repeat(2)
        page = self.pages.pop(bucket)
        children = (2 * bucket, 2 * bucket + 1)
        for child in children:
            self.slots[bucket_prefix_range(child, self.depth)] = child
            self.pages[child] = Page(page.path, page.size // 2)
        return children

    def write(self, folder: str) -> None:
        paths, sizes = zip(*self.pages.values(), strict=True)
        columns = {
            "bucket": list(self.pages),
            "path": pa.array(paths, pa.string()),
            "size": sizes,
        }
        with new_file(f"{folder}/directory.parquet") as file:
            pq.write_table(pa.table(columns), file)

    @classmethod
    def read(cls, folder: str) -> Self:
        with open_file(f"{folder}/directory.parquet") as file:
            rows = pq.read_table(file).to_pylist()
        return cls({row["bucket"]: Page(row["path"], row["size"]) for row in rows})
