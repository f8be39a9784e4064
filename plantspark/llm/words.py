"""Tokenize batches of text without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plantspark.llm.arrays import combine, mix64, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"

# Texts are processed in slices of about this many bytes to keep temporary arrays small.
SLICE_BYTES = 1 << 20

# Words longer than this are hashed individually instead of on the vectorized path.
_SHORT_WORD_BYTES = 32
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_mask_table(byte_values: bytes) -> bytes:
    """Build a `bytes.translate` table that maps the given bytes to 1 and all others to 0."""
    return bytes(value in byte_values for value in range(256))


NON_ASCII = bytes(range(128, 256))
NOT_SPACE = bytes(value not in WHITE_SPACE for value in range(256))
_ALPHANUMERIC = make_byte_mask_table(
    b"abcdefghijklmnopqrstuvwxyz0123456789" + NON_ASCII
)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into consecutive slices that exceed `max_bytes` by at most one text or numeric list."""
    is_list = pa.types.is_list(texts.type) or pa.types.is_large_list(texts.type)
    sizes = (
        pc.multiply(pc.list_value_length(texts), 8)
        if is_list
        else pc.binary_length(texts)
    )
    sizes = sizes.fill_null(0).to_numpy()
    split_indices = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes)) + 1
    )
    boundaries = [0, *split_indices.tolist(), len(texts)]
    return list(map(slice, boundaries, boundaries[1:]))


def to_utf8_buffer(texts: pa.Array, terminator: str = "") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by `terminator`, and return the UTF-8 bytes and text offsets."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", terminator
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return (
        terminated.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def strings(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes split at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


class TokenizedBatch:
    """A batch of texts split into words, by default on ASCII whitespace.

    Words are indexed across the whole batch. Text `i` spans words `offsets[i]` to `offsets[i + 1]`,
    and word `j` is `data[starts[j]:ends[j]]`.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NOT_SPACE) -> None:
        self.data, self.text_offsets = to_utf8_buffer(texts, " ")
        self._inside = self.classify(word_byte_table)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedBatch:
        """Tokenize into lowercase alphanumeric words, ignoring punctuation."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " ")
        return cls(pc.utf8_lower(cleaned), _ALPHANUMERIC)

    def __len__(self) -> int:
        return len(self.starts)

    def classify(self, table: bytes) -> np.ndarray:
        """Return a boolean mask over the batch's bytes, using a table from `make_byte_mask_table`."""
        return np.frombuffer(self.data.translate(table), bool)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the starting word index of every n-gram of `size` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def packed(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to eight bytes from each position into a uint64."""
        unaligned = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        return unaligned[positions] & _LOW_BYTES[np.minimum(lengths, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches and processes."""
        hashes = combine(mix64(self.packed(self.starts, self.lengths)), self.lengths)
        remaining = np.arange(len(self))
        for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = remaining[self.lengths[remaining] > byte_offset]
            chunks = self.packed(
                self.starts[remaining] + byte_offset,
                self.lengths[remaining] - byte_offset,
            )
            hashes[remaining] = combine(hashes[remaining], chunks)
        for index in remaining[self.lengths[remaining] > _SHORT_WORD_BYTES]:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def strings(self) -> pa.Array:
        return strings(
            np.frombuffer(self.data, np.uint8)[self._inside],
            lengths_to_offsets(self.lengths),
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each [start, stop) range, joined by single spaces."""
        keep_mask = self._inside.copy()
        keep_mask[self.ends] = True
        offsets = lengths_to_offsets(self.lengths + 1)
        joined = np.frombuffer(self.data, np.uint8)[keep_mask]
        joined[offsets[1:] - 1] = ord(" ")
        slices = map(slice, memoryview(offsets[starts]), memoryview(offsets[stops] - 1))
        return map(joined.tobytes().__getitem__, slices)
