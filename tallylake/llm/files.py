"""Direct file I/O on shared storage from within tasks, for formats Spark does not support."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow import fs


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write, so a failed task can be retried safely."""
    filesystem, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path, accepting Hadoop-style ``file:/`` and ``s3a://`` URIs."""
    location = re.sub(r"^file:(//)?", "", location)
    if "://" not in location:
        return fs.LocalFileSystem(), str(Path(location).absolute())
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", location))
