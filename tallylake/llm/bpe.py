"""Byte-level BPE encoding and decoding, splitting texts at guaranteed token boundaries.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so a text can be split
between them without changing its token ids. Together with the pre-tokenizer's split pattern, this
yields short pieces. Each distinct piece in a batch is encoded once, independently of the others,
and the ids are concatenated. Each task caches the first pieces it sees, which include the frequent
ones.
"""

import heapq
import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size

from tallylake.llm import arrays
from tallylake.llm.arrays import TextBatch, with_arrow_columns
from tallylake.llm.corpus import read_documents, sanitise_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Character classes and contraction suffixes used by the byte-level split pattern.
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Vectorised merging takes one iteration per distinct merge, so it only pays off for short pieces.
_MAX_VECTORISED_PIECE_LENGTH = 128

# Size limit for the pieces cached per task. A larger cache would gain little.
_REMEMBERED_BYTES = 2 << 20


class Codec:
    """Encoder and decoder for a byte-level BPE vocabulary in the ``tokenizer.json`` format.

    ``path`` is read on the machine that submits the job. It defaults to ``byte_bpe_50k.json`` in
    the ``TOKENIZER_DIR`` directory. Tokenizer options that would change the ids are rejected.
    """

    def __init__(self, path: str | None = None):
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        config = json.loads(file.read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        tokens = {
            i: token.translate(char_to_byte).encode("latin-1")
            for token, i in vocab.items()
        }
        self.special = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        tokens |= {i: content.encode() for content, i in self.special.items()}
        self.size = max(tokens) + 1
        self._tokens = pa.array([tokens.get(i, b"") for i in range(self.size + 1)])
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] * self.size + vocab[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._no_merge = len(merges)
        self._byte_ranks = self._ranks(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        )

        token_bytes = TextBatch(self._tokens)
        same_token = np.diff(arrays.repeat_indices(np.diff(token_bytes.bounds))) == 0
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[_byte_pairs(token_bytes.data)[same_token]] = False
        self._classes = _character_classes()
        self._remembered = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Special token strings map to their special ids."""
        texts = TextBatch(texts)
        split_offsets = self.cuts(texts)
        pieces = arrays.binary_array(texts.data, split_offsets).dictionary_encode()
        encoded = self._recall_or_encode(pieces.dictionary).take(pieces.indices)
        bounds = encoded.offsets.to_numpy()[
            np.searchsorted(split_offsets, texts.bounds)
        ]
        return arrays.list_array(encoded.values, bounds)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = TextBatch(
            self._tokens.take(np.where((ids < 0) | (ids > self.size), self.size, ids))
        )
        bounds = arrays.sizes_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = arrays.binary_array(token_bytes.data, token_bytes.bounds[bounds])
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def cuts(self, texts: TextBatch) -> np.ndarray:
        """Return the byte offsets that no token can span, including text boundaries."""
        special = self._special_spans(texts)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.bounds] = is_boundary[special.ravel()] = True
        is_split = _find_split_offsets(texts.data, is_boundary, self._classes)
        is_split[1:-1] |= self._never_joined.take(_byte_pairs(texts.data))
        is_split[
            arrays.concat_ranges(special[:, 0] + 1, special[:, 1] - special[:, 0] - 1)
        ] = False
        return np.flatnonzero(is_split)

    def _special_spans(self, texts: TextBatch) -> np.ndarray:
        longest_first = sorted(map(str.encode, self.special), key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        slices = arrays.bounds_to_slices(texts.bounds) if self.special else []
        spans = [
            m.span()
            for s in slices
            for m in pattern.finditer(texts.data, s.start, s.stop)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _recall_or_encode(self, pieces: pa.Array) -> pa.Array:
        cached, cached_ids = self._remembered
        combined = pa.concat_arrays([cached, pieces]).dictionary_encode()
        ids = pa.concat_arrays(
            [cached_ids, self._encode_fragments(combined.dictionary[len(cached) :])]
        )
        if combined.dictionary.nbytes <= _REMEMBERED_BYTES:
            self._remembered = combined.dictionary, ids
        return ids.take(combined.indices[len(cached) :])

    def _encode_fragments(self, pieces: pa.Array) -> pa.Array:
        is_special = pc.is_in(pieces, pa.array(list(self.special), pieces.type))
        use_scalar = pc.or_(
            is_special,
            pc.greater(pc.binary_length(pieces), _MAX_VECTORISED_PIECE_LENGTH),
        )
        vectorised_ids = self._merge_in_rounds(
            TextBatch(pieces.filter(pc.invert(use_scalar)))
        )
        scalar_ids = [
            self._encode_alone(piece) for piece in pieces.filter(use_scalar).to_pylist()
        ]
        encoded = pa.concat_arrays(
            [vectorised_ids, pa.array(scalar_ids, vectorised_ids.type)]
        )
        return (
            encoded.take(pc.sort_indices(pc.sort_indices(use_scalar)))
            if scalar_ids
            else encoded
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
        return np.where(ranks < 0, self._no_merge, ranks).astype(np.int32)

    def _merge_in_rounds(self, pieces: TextBatch) -> pa.Array:
        """Encode all pieces at once, merging each piece's lowest-rank pair on every iteration.

        ``ranks[i]`` is the merge rank of tokens ``i`` and ``i + 1``.
        """
        ids = self._byte_ids.take(pieces.data)
        bounds = pieces.bounds
        ranks = np.empty(len(ids), np.int32)
        ranks[:-1] = self._byte_ranks.take(_byte_pairs(pieces.data))
        piece_indices = np.arange(len(pieces))
        finished = []
        finished_indices = []
        while len(piece_indices):
            ranks[bounds[1:] - 1] = self._no_merge
            sizes = np.diff(bounds)
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            can_merge = min_ranks < self._no_merge
            keep_mask = can_merge.repeat(sizes)
            finished.append(
                arrays.list_array(
                    ids[~keep_mask], arrays.sizes_to_bounds(sizes[~can_merge])
                )
            )
            finished_indices.append(piece_indices[~can_merge])

            positions = _select_non_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks.repeat(sizes)))
            )
            ids[positions], keep_mask[positions + 1] = (
                self._merged[ranks[positions]],
                False,
            )
            sizes = np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int32)
            bounds = arrays.sizes_to_bounds(sizes[can_merge])
            piece_indices = piece_indices[can_merge]
            ranks[positions] = -1
            ids, ranks = ids[keep_mask], ranks[keep_mask]
            positions = np.flatnonzero(ranks < 0)
            stale = np.concatenate([positions - 1, positions])
            ranks[stale] = self._ranks(ids[stale], ids.take(stale + 1, mode="wrap"))
        if not finished:
            return arrays.list_array(ids, bounds)
        return pa.concat_arrays(finished).take(
            np.argsort(np.concatenate(finished_indices), kind="stable")
        )

    def _encode_alone(self, piece: bytes) -> list[int]:
        """Encode one piece: look up a special token, or merge using a heap in O(n log n)."""
        if (special_id := self.special.get(piece.decode(errors="replace"))) is not None:
            return [special_id]
        ids = [None, *self._byte_ids[list(piece)].tolist(), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = []

        def push_candidate(left: int) -> None:
            pair = ids[left], ids[next_pos[left]]
            if (
                None not in pair
                and (key := pair[0] * self.size + pair[1]) in self._pairs
            ):
                heapq.heappush(heap, (self._pairs.get_loc(key), left, pair))

        for position in range(1, len(piece)):
            push_candidate(position)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if (ids[left], ids[right]) == pair:
                ids[left], ids[right] = int(self._merged[rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [token for token in ids if token is not None]


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``. Null or empty text gives an empty array.

    Rows are encoded independently, so duplicates are preserved and an empty input stays empty.
    An existing ``ids`` column is replaced, and the other columns pass through.
    """
    return with_arrow_columns(
        docs, sanitise_text(), "ids array<int>", lambda texts: [codec.encode(texts)]
    )


def decode(rows: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace ``decoded``, the text of ``ids`` including special tokens.

    A null ``ids`` value decodes to an empty string.
    """
    return with_arrow_columns(
        rows, col("ids"), "decoded string", lambda ids: [codec.decode(ids)]
    )


def encode_and_decode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Apply ``encode`` then ``decode`` with one JVM-Python round trip instead of two."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return with_arrow_columns(
        docs, sanitise_text(), "ids array<int>, decoded string", round_trip
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    return encode_and_decode(read_documents(spark, data_dir), Codec(vocabulary)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _find_split_offsets(
    data: np.ndarray, is_boundary: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the pre-tokenizer's split offsets in segments delimited by ``is_boundary``.

    A piece is a run of one character class. The last whitespace character before another class is
    split off its run, and joins the next piece if it is a space. A contraction is its own piece.
    """
    byte_classes = classes.take(data)
    multibyte = np.flatnonzero(data >= 0x80)
    code_points = arrays.code_points(data[multibyte].tobytes().decode())
    is_lead_byte = data[multibyte] >= 0xC0
    byte_classes[multibyte] = classes[code_points][np.cumsum(is_lead_byte) - 1]

    is_split = is_boundary.copy()
    is_split[1:-1] |= byte_classes[1:] != byte_classes[:-1]
    last_space = np.flatnonzero(
        (byte_classes == _SPACE) & is_split[1:] & ~is_boundary[1:]
    )
    is_split[last_space[data[last_space] == ord(" ")] + 1] = False
    is_multibyte = data[last_space] >= 0x80
    lead_offsets = multibyte[is_lead_byte]
    last_space[is_multibyte] = lead_offsets[
        np.searchsorted(lead_offsets, last_space[is_multibyte]) - 1
    ]
    is_split[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        is_split[positions + 1], is_split[positions + 1 + len(suffix)] = False, True
    return is_split


def _character_classes() -> np.ndarray:
    characters = arrays.all_characters()
    classes = np.full(len(characters), _OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = _NUMBER
    classes[np.asarray(pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]"))] = (
        _SPACE
    )
    return classes


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, where pairs overlap as in ``aaaa``."""
    run_lengths = np.diff(arrays.run_bounds(positions - np.arange(len(positions))))
    return positions[arrays.concat_ranges(0, run_lengths) % 2 == 0]


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping used in the vocabulary file.

    Visible Latin-1 bytes map to themselves, and the rest to code points starting at U+0100.
    """
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _require_plain_byte_level(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            added[option]
            for added in description["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
