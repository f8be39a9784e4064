"""Per-text counts of words, symbols and repetition, for quality rules and classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantspark.llm.arrays import combine, lengths_to_offsets, find_runs, segment_sums
from plantspark.llm.words import WHITE_SPACE, TokenizedBatch, make_byte_mask_table

SYMBOLS = make_byte_mask_table(b"#*$%&|<>")

# Every code point has exactly one byte that is not a UTF-8 continuation byte.
WORD_CHARACTERS = make_byte_mask_table(
    bytes(set(range(256)) - set(range(0x80, 0xC0)) - set(WHITE_SPACE))
)


class Lines:
    """The non-blank lines of a batch of texts. `numbers` holds zero-based line numbers, counting blank lines."""

    def __init__(self, texts: pa.Array) -> None:
        lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
        line_counts = lines_by_text.value_lengths().to_numpy()
        all_lines = lines_by_text.flatten()
        word_counts = TokenizedBatch(all_lines).counts
        non_blank_indices = np.flatnonzero(word_counts)
        self.texts = all_lines.take(non_blank_indices)
        self.word_counts = word_counts[non_blank_indices]
        self.owners = np.repeat(np.arange(len(texts)), line_counts)[non_blank_indices]
        self.numbers = non_blank_indices - lengths_to_offsets(line_counts)[self.owners]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def duplicates(self) -> np.ndarray:
        """Count the lines in each text that duplicate an earlier line."""
        codes = self.texts.dictionary_encode().indices.to_numpy()
        text_indices = np.unique(self.owners << 32 | codes) >> 32
        return self.counts - np.bincount(text_indices, minlength=len(self.counts))


def count_bytes(words: TokenizedBatch, mask_table: bytes) -> np.ndarray:
    """Count the bytes in each text that match a table built by `make_byte_mask_table`."""
    return segment_sums(words.classify(mask_table), words.text_offsets, np.int32)


def count_distinct_words(words: TokenizedBatch) -> np.ndarray:
    """Count the distinct words in each text, comparing 40 bits of their hashes."""
    keys = np.sort(words.owners.astype(np.uint64) << 40 | words.hashes >> 24)
    return np.bincount(
        (keys[find_runs(keys)[0]] >> 40).astype(np.int64), minlength=len(words.counts)
    )


def count_repeated_words(words: TokenizedBatch, window: int = 3) -> np.ndarray:
    """Count the words in each text covered by an n-gram of `window` words that repeats within that text."""
    starts = words.window_starts(window)
    keys = words.owners[starts].astype(np.uint64)
    for offset in range(window):
        keys = combine(keys, words.hashes[starts + offset])
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    duplicate_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    is_covered = np.zeros(len(words), bool)
    for offset in range(window):
        is_covered[duplicate_starts + offset] = True
    return segment_sums(is_covered, words.offsets)
