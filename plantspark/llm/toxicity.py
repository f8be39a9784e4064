"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Only documents are labelled. A logistic model scores each sentence and the scores are combined with
noisy-OR. Training on the combined score teaches the model which sentences are toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.llm.arrays import combine, find_runs, segment_sums, sigmoid
from plantspark.llm.frames import (
    with_arrow_columns,
    distinct_labelled_texts,
    map_partitions,
    split_text_batches,
)
from plantspark.llm.optimize import minimize
from plantspark.llm.words import (
    TokenizedBatch,
    make_byte_mask_table,
    strings,
    to_utf8_buffer,
)
from plantspark.sources.scratch import checkpoint

_TERMINATORS = make_byte_mask_table(b".!?")

# Byte lengths of the word prefixes used as features alongside whole words, to cover inflected forms.
_STEM_BYTES = range(4, 9)

# The sum of feature weights at which a sentence has a 50% probability of being toxic.
_LOGIT_OFFSET = 7.0

# Prior for the noisy-OR leak: 1% of documents are assumed toxic for reasons that no feature explains.
_PRIOR_LEAK = 0.01

_BLOOM_SLOTS = 1 << 20

# Above this many (sentence, feature) pairs, training examples stay on the executors instead of being collected.
_MAX_COLLECTED_MATCHES = 5_000_000


def _features(
    words: TokenizedBatch, word_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the subset of `word_indices` it applies to and the feature hashes."""
    yield word_indices, words.hashes[word_indices].view(np.int64)
    prefixes = words.packed(words.starts, words.lengths)
    for size in _STEM_BYTES:
        word_indices = word_indices[words.lengths[word_indices] > size]
        yield word_indices, combine(
            prefixes[word_indices] & np.uint64((1 << 8 * size) - 1), size
        ).view(np.int64)


class _Sentences:
    """The sentences of a batch of texts, split at line breaks and at spaces following `.`, `!` or `?`."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_offsets = to_utf8_buffer(texts, "\n")
        byte_values = np.frombuffer(data, np.uint8)
        is_terminator = np.frombuffer(data.translate(_TERMINATORS), bool)
        is_boundary = byte_values == ord("\n")
        is_boundary[1:] |= is_terminator[:-1] & (byte_values[1:] == ord(" "))
        sentence_offsets = np.append(0, np.flatnonzero(is_boundary) + 1)
        self.texts = strings(data, sentence_offsets)
        self.offsets = np.searchsorted(sentence_offsets, text_offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.words = TokenizedBatch.folded(self.texts)

    def matches(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) matches against the sorted `features`."""
        bloom_filter = np.zeros(_BLOOM_SLOTS, bool)
        pairs = []
        bloom_filter[features & _BLOOM_SLOTS - 1] = True
        for word_indices, hashes in _features(self.words, np.arange(len(self.words))):
            candidates = np.flatnonzero(bloom_filter[hashes & _BLOOM_SLOTS - 1])
            indices = np.searchsorted(features, hashes[candidates]).clip(
                max=len(features) - 1
            )
            pairs.append(
                (self.words.owners[word_indices[candidates]] << 32 | indices)[
                    features[indices] == hashes[candidates]
                ]
            )
        distinct_pairs = np.unique(np.concatenate(pairs))
        return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted `features`, their `weights`, and the `leak`: the baseline hazard that no feature explains."""

    features: np.ndarray
    weights: np.ndarray
    leak: float


def _hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that each sentence is non-toxic, given its summed feature weights.

    Hazards are additive under noisy-OR. Zero weight gives zero hazard, so length alone cannot make a text toxic.
    """
    return np.logaddexp(0, weight_sums - _LOGIT_OFFSET) - np.logaddexp(
        0, -_LOGIT_OFFSET
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Count each feature's occurrences overall and in toxic texts, deduplicating words within each text."""
    for batch in split_text_batches(batches, 1 << 22):
        words = TokenizedBatch.folded(batch["text"])
        _, first_indices = np.unique(
            combine(words.hashes, words.owners), return_index=True
        )
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[words.owners]
        for word_indices, hashes in _features(words, first_indices):
            features, codes, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            yield features, counts, np.bincount(
                codes[is_toxic[word_indices]], minlength=len(features)
            )


def _select_features(examples: DataFrame) -> pa.Table:
    """Return each `feature` that is clearly overrepresented in toxic texts, with its log-likelihood ratio."""
    counts = checkpoint(
        map_partitions(examples, _count_features, "feature long, uses long, toxic long")
        .groupBy("feature")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
        .filter("uses > 1")
    )
    base_rate = counts.agg(F.sum("toxic") / (F.sum("uses") + 1)).first()[0] or 0.0

    def llr_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    n_toxic, n_total = F.col("toxic"), F.col("uses")
    llr = llr_term(n_toxic, n_total * base_rate) + llr_term(
        n_total - n_toxic, n_total * (1 - base_rate)
    )
    # Require a toxic rate at least a quarter of the way from the base rate to 1. Below that, a feature
    # is too weak to flag a text on its own.
    selected = counts.filter(
        (n_toxic > 1) & (n_toxic >= n_total * (1 + 3 * base_rate) / 4)
    )
    return (
        selected.select("feature", llr.alias("evidence")).toArrow().sort_by("feature")
    )


def _build_feature_bags(texts: pa.Array, features: np.ndarray) -> Sequence:
    sentences = _Sentences(texts)
    sentence_indices, feature_indices = sentences.matches(features)
    offsets = np.searchsorted(sentence_indices, sentences.offsets)
    return [
        pa.ListArray.from_arrays(offsets, values)
        for values in (sentence_indices, feature_indices)
    ]


def _local_gradient(bags: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes the gradient of the noisy-OR loss at `point = [log(leak), *weights]`."""
    labels = bags["label"].to_numpy()
    features = pc.list_flatten(bags["features"]).to_numpy()
    doc_indices = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["features"]).to_numpy()
    )
    run_starts, run_lengths = find_runs(
        doc_indices, pc.list_flatten(bags["sentences"]).to_numpy()
    )
    sentence_indices = np.repeat(np.arange(len(run_starts)), run_lengths)
    sentence_to_doc = doc_indices[run_starts]

    def compute_gradient(point: np.ndarray) -> np.ndarray:
        leak = np.exp(point[0])
        weight_sums = np.bincount(
            sentence_indices, point[1:][features], len(run_starts)
        )
        hazard = leak + np.bincount(sentence_to_doc, _hazards(weight_sums), len(bags))
        hazard_grad = np.where(labels, -1 / np.expm1(hazard.clip(max=500)), 1)
        logit_grad = hazard_grad[sentence_to_doc] * sigmoid(weight_sums - _LOGIT_OFFSET)
        return np.append(
            leak * hazard_grad.sum(),
            np.bincount(features, logit_grad[sentence_indices], len(point) - 1),
        )

    return compute_gradient


def _distributed_gradient(bags: DataFrame, point: np.ndarray) -> np.ndarray:
    """Compute the gradient of the noisy-OR loss per partition and sum the results in Spark."""

    def compute_partition_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Sequence]:
        grad = sum(
            (_local_gradient(pa.table(batch))(point) for batch in batches),
            np.zeros(len(point)),
        )
        yield np.flatnonzero(grad), grad[grad != 0]

    partition_grads = map_partitions(
        bags, compute_partition_gradient, "place long, slope double"
    )
    total_grad = (
        partition_grads.groupBy("place").agg(F.sum("slope").alias("slope")).toArrow()
    )
    return np.bincount(
        total_grad["place"].to_numpy(), total_grad["slope"].to_numpy(), len(point)
    )


def _train(
    bags: DataFrame, penalties: np.ndarray, steps: int
) -> tuple[np.ndarray, float]:
    """Return the weights and leak that maximize the penalized likelihood of the labels under noisy-OR."""
    if bags.agg(F.sum(F.size("features"))).first()[0] <= _MAX_COLLECTED_MATCHES:
        loss_gradient = _local_gradient(bags.toArrow().sort_by("version"))
    else:
        loss_gradient = partial(_distributed_gradient, bags)

    def compute_gradient(point: np.ndarray) -> np.ndarray:
        return loss_gradient(point) + np.append(
            np.exp(point[0]) / _PRIOR_LEAK - 1, penalties
        )

    initial_point = np.append(
        np.log(_PRIOR_LEAK), np.full(len(penalties), _LOGIT_OFFSET / 2)
    )
    point = minimize(
        compute_gradient,
        initial_point,
        steps,
        rate=0.3,
        lowest=np.append(-np.inf, np.zeros(len(penalties))),
    )
    return point[1:], float(np.exp(point[0]))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
    penalty: float = 2.0,
    steps: int = 300,
) -> ToxicityModel:
    """Train on at most `max_examples` distinct texts that have a `label` in `labels`, sampled by hash.

    Spark counts features over the full, deduplicated texts, and a weight is trained for every
    informative feature. Weights are non-negative, since other words in a sentence cannot offset an
    insult. In a large feature set some features look informative by chance, so each weight has an L1
    `penalty` that decays as the feature's log-likelihood ratio grows. If there are no toxic examples,
    the model classifies nothing as toxic.
    """
    examples = checkpoint(distinct_labelled_texts(docs, labels, label, max_examples))
    if not examples.filter("label").count():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), leak=0.0)
    features, llr = (column.to_numpy() for column in _select_features(examples).columns)
    schema = "sentences array<int>, features array<int>"
    bags = checkpoint(
        with_arrow_columns(
            examples, partial(_build_feature_bags, features=features), schema
        ).drop("text")
    )
    weights, leak = _train(bags, penalty * np.exp(-llr / 3), steps)
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def _score(texts: pa.Array, model: ToxicityModel, threshold: float) -> Sequence:
    sentences = _Sentences(texts)
    sentence_indices, feature_indices = sentences.matches(model.features)
    hazards = _hazards(
        np.bincount(
            sentence_indices, model.weights[feature_indices], len(sentences.texts)
        )
    )
    doc_scores = -np.expm1(
        -model.leak - segment_sums(hazards, sentences.offsets, float)
    )
    sentence_scores = -np.expm1(-hazards)
    is_toxic = doc_scores >= threshold

    max_sentence_scores = np.maximum.reduceat(sentence_scores, sentences.offsets[:-1])
    sentence_thresholds = np.where(
        is_toxic, np.minimum(max_sentence_scores, threshold), np.inf
    )[sentences.owners]
    flagged = np.flatnonzero(
        (sentence_scores >= sentence_thresholds) & (sentence_scores > 0)
    )
    flagged_texts = pc.ascii_trim_whitespace(sentences.texts.take(flagged))
    offending = pa.StructArray.from_arrays(
        [flagged_texts, sentence_scores[flagged]], ["sentence", "score"]
    )
    return (
        doc_scores,
        is_toxic,
        pa.ListArray.from_arrays(
            np.searchsorted(flagged, sentences.offsets), offending
        ),
    )


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Add the `score` (the probability that any sentence is toxic), `toxic` and `offending` columns.

    A document is toxic if its score is at least `threshold`. For toxic documents, `offending` lists
    the sentences that also meet the threshold, or the highest-scoring ones if none does, in order and
    with their scores. Null and empty texts get the minimum score, which comes from the leak alone.
    Rows are scored on their text only, so ids may be null or duplicated.
    """
    return with_arrow_columns(
        docs,
        partial(_score, model=model, threshold=threshold),
        "score double, toxic boolean, offending array<struct<sentence: string, score: double>>",
    )
