"""An interpretable document quality classifier: an additive model made of small lookup tables."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plantspark.llm import additive_model
from plantspark.llm import text_statistics as statistics
from plantspark.llm.additive_model import AdditiveModel, BoostingConfig
from plantspark.llm.arrays import lengths_to_offsets, segment_sums
from plantspark.llm.frames import with_arrow_columns, distinct_labelled_texts
from plantspark.llm.words import NON_ASCII, TokenizedBatch, make_byte_mask_table

_LETTERS = make_byte_mask_table(string.ascii_letters.encode() + NON_ASCII)
_CHARACTER_CLASSES = {
    "capital_share": make_byte_mask_table(string.ascii_uppercase.encode()),
    "digit_share": make_byte_mask_table(string.digits.encode()),
    "punctuation_share": make_byte_mask_table(b".,;:!?"),
    "symbol_share": statistics.SYMBOLS,
}


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedBatch(texts)
    lines = statistics.Lines(texts)
    word_chars = statistics.count_bytes(words, statistics.WORD_CHARACTERS)

    def word_share(mask: np.ndarray) -> np.ndarray:
        return _safe_divide(segment_sums(mask, words.offsets), words.counts)

    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    ends_sentence = pc.match_substring_regex(
        lines.texts, r"""[.!?]["')]?\s*$"""
    ).to_numpy(zero_copy_only=False)
    return {
        "log_words": np.log1p(words.counts),
        "word_length": _safe_divide(word_chars, words.counts),
        **{
            name: _safe_divide(statistics.count_bytes(words, mask), word_chars)
            for name, mask in _CHARACTER_CLASSES.items()
        },
        "short_word_share": word_share(words.lengths <= 3),
        "non_word_share": word_share(~words.classify(_LETTERS)[words.starts]),
        "echoed_word_share": word_share(repeats_previous),
        "distinct_word_share": _safe_divide(
            statistics.count_distinct_words(words), words.counts
        ),
        "repeated_word_share": _safe_divide(
            statistics.count_repeated_words(words), words.counts
        ),
        "log_line_words": np.log1p(_safe_divide(words.counts, lines.counts)),
        "duplicate_line_share": _safe_divide(lines.duplicates(), lines.counts),
        "closed_line_share": _safe_divide(
            segment_sums(ends_sentence, lengths_to_offsets(lines.counts)), lines.counts
        ),
    }


# Model terms reference features by their index in this tuple.
FEATURES = tuple(_extract_features(pa.array([""])))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on up to `max_examples` distinct texts that have a `label_col` value in `labels`, sampled by hash.

    Features are computed on the full texts in Spark, so no text is collected to the driver. Duplicate texts
    and rows count once, and are positive if any of their labels is. With no examples, every text scores 0.5.
    """
    examples = with_arrow_columns(
        distinct_labelled_texts(docs, labels, label_col, max_examples),
        lambda texts: list(_extract_features(texts).values()),
        ", ".join(f"{name} double" for name in FEATURES),
    )
    table = examples.drop("text").toArrow().sort_by("version")
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return additive_model.fit(features, table["label"].to_numpy(), boosting)


def score(docs: DataFrame, model: AdditiveModel, threshold: float = 0.7) -> DataFrame:
    """Add `score` (the probability that the text is of good quality) and `good` (`score` >= `threshold`).

    Null and empty texts are scored with all-zero features. Scores depend only on the text, so ids
    may be null or duplicated.
    """

    def score_batch(texts: pa.Array) -> Sequence:
        scores = model.probabilities(
            np.column_stack(list(_extract_features(texts).values()))
        )
        return scores, scores >= threshold

    return with_arrow_columns(docs, score_batch, "score double, good boolean")
