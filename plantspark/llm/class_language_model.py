"""Score texts with a class-based bigram model: P(class | previous class) * P(word | class).

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended.
All counts are exact and cover the full training corpus. The vocabulary grows with the corpus, so it
stays a distributed table. Only a bounded number of its most frequent words are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.llm.arrays import segment_sums
from plantspark.llm.distributed_exchange import cluster_vocabulary
from plantspark.llm.exchange_clustering import cluster_words
from plantspark.llm.frames import with_arrow_columns, document_key, look_up
from plantspark.llm.vocabulary import (
    UnitIndex,
    count_neighbours,
    count_words,
    dense_sums,
    tokenize_lowercase,
    most_frequent,
    count_unit_bigrams,
    with_boundaries,
)
from plantspark.sources.scratch import materialize

# Additive smoothing, applied to the count of every token and of one unknown word.
SMOOTHING = 0.1

# Absolute discount, subtracted from every class bigram count and redistributed by class frequency.
_DISCOUNT = 0.75

# An occurrence of a rare (non-broadcast) word. `home` is its fallback class if it is out of vocabulary, and
# `after` is the same fallback for a rare `next_id`. `before` is null when the previous word is also rare.
_RARE_OCCURRENCE_SCHEMA = {
    "id": "long",
    "home": "int",
    "before": "int",
    "after": "int",
    "next_id": "long",
}


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    `vocabulary` holds each `word` with its `count`, `class` and `id`, the 64-bit hash used as its join key.
    `units` indexes the most frequent words, `frequent` holds their counts, and `classes` maps units to
    classes. `transitions` gives the probability of each class (column) given the previous class (row).
    P(word | class) is the word's smoothed count divided by the class's entry in `masses`.
    `texts`, `tokens` and `distinct` count the training texts, total tokens and distinct tokens.
    """

    vocabulary: DataFrame
    frequent: np.ndarray
    units: UnitIndex
    classes: np.ndarray
    transitions: np.ndarray
    masses: np.ndarray
    texts: int
    tokens: int
    distinct: int


def _estimate_transitions(bigrams: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities by absolute discounting, interpolated with add-one class frequencies."""
    unigram_probs = (bigrams.sum(axis=0) + 1) / (bigrams.sum() + len(bigrams))
    discounted_probs = np.maximum(bigrams - _DISCOUNT, 0) / np.maximum(
        bigrams.sum(axis=1, keepdims=True), 1
    )
    return (
        discounted_probs
        + (1 - discounted_probs.sum(axis=1, keepdims=True)) * unigram_probs
    )


def _assign_classes(
    counts: DataFrame, units: UnitIndex, classes: np.ndarray, reassigned: DataFrame
) -> DataFrame:
    """Return each word with its count and its class from `reassigned`, defaulting to its unit's class."""

    def get_unit_classes(words: pa.Array) -> Sequence:
        return [classes[units.of(tokenize_lowercase(words))]]

    assigned = with_arrow_columns(
        counts.join(reassigned, "id", "left"),
        get_unit_classes,
        "unit_class int",
        ["word"],
    )
    return materialize(
        assigned.select(
            "word", "count", F.coalesce("home", "unit_class").alias("class"), "id"
        )
    )


def fit(
    docs: DataFrame,
    classes: int = 64,
    single_words: int = 1024,
    ending_groups: int = 1024,
    sweeps: int = 8,
    swept_first: int = 250_000,
    broadcast_words: int = 1_000_000,
) -> ClassModel:
    """Fit the model on all texts in `docs`, clustering the full vocabulary into `classes` word classes.

    For initialization, up to `single_words` of the most frequent words and `ending_groups` suffix groups
    of the rest are clustered in a fixed-size table. The groups' classes are later used for unseen words.
    Exchange clustering then reassigns each word using all of its bigram counts, in up to `sweeps` passes:
    first up to `swept_first` words seen at least three times, then the rest. A word keeps its class
    unless another is strictly better, and ties between better classes go to the lowest class id.

    `broadcast_words` limits how many words are broadcast for scoring and does not affect results. Null
    texts are treated as empty, and duplicate rows are counted each time.
    """
    if classes < 2 or min(ending_groups, sweeps) < 1:
        raise ValueError(
            "a model needs at least two classes, one ending group and one sweep"
        )
    texts = docs.select("text")
    counts = count_words(texts, ending_groups)
    frequent_words = most_frequent(counts.filter("count >= 3"), swept_first, "ending")
    units = UnitIndex(frequent_words["id"].to_numpy(), ending_groups)

    coarse_units = UnitIndex(units.ids[:single_words], ending_groups)
    bigrams = count_unit_bigrams(texts, coarse_units)
    first_group = coarse_units.first_group
    word_classes, group_classes = np.split(
        cluster_words(bigrams, classes, sweeps), [first_group]
    )
    initial_classes = np.concatenate(
        [
            word_classes,
            group_classes[frequent_words["ending"].to_numpy()[single_words:]],
            group_classes,
        ]
    )
    neighbours = count_neighbours(texts, units, skipped=len(coarse_units.ids))
    unit_classes, reassigned, class_bigrams = cluster_vocabulary(
        neighbours,
        initial_classes,
        bigrams[:first_group, :first_group],
        units.first_group,
        classes,
        sweeps,
    )

    vocabulary = _assign_classes(counts, units, unit_classes, reassigned)
    top_words = most_frequent(vocabulary, broadcast_words, "class")
    class_sizes = dense_sums(
        vocabulary.selectExpr("class AS cell", "1 AS count"), classes
    )
    n_texts = int(class_bigrams[:, 0].sum())
    return ClassModel(
        vocabulary,
        top_words["count"].to_numpy(),
        UnitIndex(top_words["id"].to_numpy(), ending_groups),
        np.concatenate([[0], top_words["class"].to_numpy(), group_classes]).astype(
            np.min_scalar_type(classes)
        ),
        _estimate_transitions(class_bigrams),
        # Each class reserves mass for one unknown word. The boundary class uses it for the end token.
        masses=class_bigrams.sum(axis=0) + SMOOTHING * (class_sizes + 1),
        texts=n_texts,
        tokens=int(class_bigrams.sum()),
        distinct=int(class_sizes.sum()) + (n_texts > 0),
    )


def _score_frequent_words(
    texts: pa.Array, shipped: Broadcast, log_steps: np.ndarray, ends: int
) -> Sequence:
    """Return per-text sums for frequent words, the end token and their transitions, plus rare-word occurrences."""
    units, log_counts, classes = shipped.value
    words = tokenize_lowercase(texts)
    tokens = with_boundaries(words, units.of(words))
    offsets = words.offsets + np.arange(len(texts) + 1)
    token_classes = classes[tokens]
    rare_indices = np.flatnonzero(tokens >= units.first_group)
    transition_scores = log_steps[np.roll(token_classes, 1), token_classes]
    transition_scores[rare_indices] = transition_scores[rare_indices + 1] = 0

    rare_offsets = np.searchsorted(rare_indices, offsets)
    next_is_rare = tokens[rare_indices + 1] >= units.first_group
    ids = words.hashes.view(np.int64)[
        rare_indices + 1 - np.searchsorted(offsets, rare_indices, "right")
    ]
    prev_classes = pa.array(
        token_classes[rare_indices - 1], mask=np.roll(next_is_rare, 1)
    )
    next_ids = pa.array(np.roll(ids, -1), mask=~next_is_rare)
    occurrences = pa.StructArray.from_arrays(
        [
            ids,
            token_classes[rare_indices],
            prev_classes,
            token_classes[rare_indices + 1],
            next_ids,
        ],
        list(_RARE_OCCURRENCE_SCHEMA),
    )
    return (
        words.counts + 1,
        words.counts - np.diff(rare_offsets) + (ends > 0),
        segment_sums(log_counts[tokens], offsets, float),
        segment_sums(transition_scores, offsets, float),
        pa.ListArray.from_arrays(rare_offsets, occurrences),
    )


def _score_rare_words(
    occurrences: DataFrame, model: ClassModel, log_steps: np.ndarray
) -> DataFrame:
    """Compute partial scores per `row` for rare-word occurrences by joining them to the vocabulary table."""
    rare_vocabulary = model.vocabulary.filter(
        F.col("count") < 2 * int(model.frequent.min(initial=model.tokens))
    )
    transition_table = F.split(
        F.lit(",".join(map(repr, log_steps.ravel().tolist()))), ","
    ).cast("array<double>")

    def score_transition(previous: Column, current: Column) -> Column:
        return F.zeroifnull(transition_table[previous * len(log_steps) + current])

    with_next_word = occurrences.filter(F.isnotnull("next_id")).join(
        rare_vocabulary.withColumnRenamed("id", "next_id"), "next_id", "left"
    )
    resolved = with_next_word.withColumn("after", F.coalesce("class", "after")).select(
        occurrences.columns
    )
    word_class = F.coalesce("class", "home")
    return (
        occurrences.filter(F.isnull("next_id"))
        .union(resolved)
        .join(rare_vocabulary, "id", "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_n_known"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("rare_log_counts"),
            F.sum(
                score_transition(F.col("before"), word_class)
                + score_transition(word_class, F.col("after"))
            ).alias("rare_log_steps"),
        )
    )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Add `n_tokens`, `n_known` (seen in training), `score`, `perplexity` and `base_score`.

    `score` is the text's log10 probability under the class model, and `base_score` is the same under a
    unigram model. Null and empty texts contain only the end token. Ids may be null or duplicated.
    Frequent words use a broadcast lookup, so hot keys cannot skew the vocabulary join.
    """
    key = document_key()
    log_steps = np.log10(model.transitions / model.masses)
    unit_log_counts = np.pad(
        np.log10(np.append(model.texts, model.frequent) + SMOOTHING),
        (0, model.units.ending_groups),
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (model.units, unit_log_counts, model.classes)
    )
    occurrence_fields = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in _RARE_OCCURRENCE_SCHEMA.items()
    )
    partial_scores = with_arrow_columns(
        docs.select("text", *(column.alias(name) for name, column in key.items())),
        partial(
            _score_frequent_words,
            shipped=broadcast_lookup,
            log_steps=log_steps,
            ends=model.texts,
        ),
        f"n_tokens long, n_known long, log_counts double, log_steps double, rare array<struct<{occurrence_fields}>>",
    )
    partial_scores = materialize(
        partial_scores.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    combined = partial_scores.drop("rare").join(
        _score_rare_words(
            partial_scores.select("row", F.inline("rare")), model, log_steps
        ),
        "row",
        "left",
    )

    # Duplicate rows share a key and have identical partial scores.
    n_known, log_counts, transition_scores = (
        F.max(F.col(name) + F.zeroifnull(f"rare_{name}"))
        for name in ("n_known", "log_counts", "log_steps")
    )
    n_tokens = F.max("n_tokens")
    log_total = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    scores = combined.groupBy(*key).agg(
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        (log_counts + transition_scores).alias("score"),
        F.pow(10, -(log_counts + transition_scores) / n_tokens).alias("perplexity"),
        (log_counts - n_tokens * log_total).alias("base_score"),
    )
    return look_up(docs, scores, key)
