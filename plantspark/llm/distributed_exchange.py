"""Exchange clustering of a full vocabulary, with the word bigram counts stored in a distributed table.

See Uszkoreit and Brants, "Distributed Word Clustering for Large Scale Class-Based Language Modeling
in Machine Translation", 2008. Every word is scored against every class by the exact change in likelihood.
The update strategy depends on how much moving a word can affect the others:

- *Leading* words, the most frequent, move sequentially, using a fixed-size table aggregated by Spark.
- The other *listed* words are scored in parallel on each sweep. Their classes are shared with all tasks.
- *Rare* words, of any number, keep their initial classes until the others converge. They are then scored
  in parallel too, and only those with a proposed move are swept again. Their classes stay in a table.

Simultaneous moves can cancel out each other's gains. A set of moves is therefore accepted only if the
resulting class bigram counts improve the objective; otherwise it is halved and retried.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.llm.arrays import combine, mix64
from plantspark.llm.exchange_clustering import (
    best_classes,
    count_class_bigrams,
    log_likelihood,
    run_exchange_sweep,
    move_gains,
)
from plantspark.llm.frames import map_partitions
from plantspark.llm.vocabulary import Neighbours, dense_sums, entries
from plantspark.sources.scratch import materialize

log = logging.getLogger(__name__)

# Number of words whose class counts are expanded into a dense array at a time.
_BLOCK_WORDS = 512

# Convergence threshold: stop once a sweep gains no more than this many nats per token.
_MIN_GAIN = 1e-3

_MOVED_CONDITION = "home != unit_class"


def _split_into_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BLOCK_WORDS) for start in range(0, len(batch), _BLOCK_WORDS)
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _neighbour_cell_indices(categories: np.ndarray) -> np.ndarray:
    """Map each neighbour code to its cell index: twice its unit's category, plus its side."""
    return _downcast(np.add.outer(2 * categories.astype(np.int64), [0, 1]).ravel())


def _decode_entries(
    block: pa.RecordBatch, cell_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of entries per row, and each entry's count and cell index."""
    codes, counts, sizes = entries(block["around"])
    return sizes, counts, cell_lookup.take(codes).astype(np.int64)


def _count_bigrams(
    words: DataFrame, classes: np.ndarray, categories: np.ndarray, num_classes: int
) -> np.ndarray:
    """Count the bigrams of `words` by neighbour category, side and word class. Both arrays are indexed by unit."""
    shape, classes, categories = (
        (int(categories[-1]) + 1, 2, num_classes),
        _downcast(classes),
        _downcast(categories),
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        totals = np.zeros(shape, np.int64).ravel()
        cell_lookup = _neighbour_cell_indices(categories)
        for block in chain.from_iterable(map(_split_into_blocks, batches)):
            sizes, counts, cells = _decode_entries(block, cell_lookup)
            np.add.at(
                totals,
                cells * num_classes
                + np.repeat(classes[block["unit"].to_numpy()], sizes),
                counts,
            )
        nonzero_cells = np.flatnonzero(totals)
        yield nonzero_cells, totals[nonzero_cells]

    partial_counts = map_partitions(
        words.select("unit", "around"), count_partition, "cell int, count long"
    )
    return dense_sums(partial_counts, np.prod(shape)).reshape(shape)


def _move_penalty(num_classes: int) -> float:
    """Return the log-prior penalty for moving a word out of its initial class.

    The prior makes that class as likely as all others combined, so chance co-occurrences do not cause moves.
    """
    return np.log(max(num_classes - 2, 1))


def _select_best_classes(
    block: pa.RecordBatch,
    cell_lookup: np.ndarray,
    initial_classes: np.ndarray,
    class_bigrams: np.ndarray,
) -> np.ndarray:
    row_indices = np.arange(len(block))
    units = block["unit"].to_numpy()
    width = 2 * len(class_bigrams) + 2
    sizes, counts, cells = _decode_entries(block, cell_lookup)
    neighbour_counts = np.bincount(
        np.repeat(row_indices * width, sizes) + cells, counts, len(block) * width
    ).astype(np.int64)
    cells, counts = (
        field.to_numpy() for field in block["amendments"].flatten().flatten()
    )
    neighbour_counts[
        pc.list_parent_indices(block["amendments"]).to_numpy() * width + cells
    ] += counts
    prev_counts, next_counts = neighbour_counts.reshape(len(block), -1, 2).transpose(
        2, 0, 1
    )

    current_classes = block["home"].to_numpy().astype(np.int64)
    gains = move_gains(
        class_bigrams,
        current_classes,
        next_counts[:, :-1],
        prev_counts[:, :-1],
        next_counts[:, -1],
    )
    gains[row_indices, initial_classes[units]] += _move_penalty(len(class_bigrams))
    return best_classes(gains, current_classes)


def _empty_class_overrides() -> Column:
    """Return an empty array rather than null, as Spark takes quadratic time to send consecutive null lists to Python."""
    return F.array().cast("array<struct<cell: int, count: long>>")


def _propose_moves(
    words: DataFrame,
    classes: np.ndarray,
    initial_classes: np.ndarray,
    class_bigrams: np.ndarray,
    *passthrough_cols: str,
) -> DataFrame:
    """Return the words whose current class (`home`) or best class (`target`) differs from `unit_class`.

    The result has these three columns and `passthrough_cols`. The input `home` is optional and defaults
    to the class of the word's unit. An optional `amendments` column adjusts its per-class neighbour counts.
    """
    categories, initial_classes = _downcast(
        np.append(classes, len(class_bigrams))
    ), _downcast(initial_classes)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        cell_lookup = _neighbour_cell_indices(categories)
        for batch in batches:
            unit_classes = categories[batch["unit"].to_numpy()]
            current_classes = pc.coalesce(
                batch["home"], pa.array(unit_classes, pa.int32())
            ).to_numpy()
            filled_batch = batch.drop_columns("home").append_column(
                "home", pa.array(current_classes)
            )
            targets = np.concatenate(
                [
                    _select_best_classes(
                        block, cell_lookup, initial_classes, class_bigrams
                    )
                    for block in _split_into_blocks(filled_batch)
                ]
            )
            is_candidate = (targets != unit_classes) | (current_classes != unit_classes)
            yield *batch.select(passthrough_cols).filter(
                is_candidate
            ).columns, unit_classes[is_candidate], current_classes[
                is_candidate
            ], targets[
                is_candidate
            ]

    defaults = {"home": F.lit(None).cast("int"), "amendments": _empty_class_overrides()}
    missing_cols = {
        name: value for name, value in defaults.items() if name not in words.columns
    }
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in words.select(*passthrough_cols).dtypes
    )
    return map_partitions(
        words.withColumns(missing_cols),
        score_partition,
        f"{passthrough_schema}, unit_class int, home int, target int",
    )


@dataclass(frozen=True)
class _Clustering:
    """Clustering state: the `classes` of all units and the resulting bigram counts.

    `leading` counts the bigrams among the boundary token and the leading words, `beside` counts their
    other neighbours by side and class, and `others` counts the remaining bigrams by class.
    """

    classes: np.ndarray
    start: np.ndarray
    leading: np.ndarray
    beside: np.ndarray
    others: np.ndarray

    @cached_property
    def pairs(self) -> np.ndarray:
        leading_classes = self.classes[: len(self.leading)]
        num_classes = len(self.others)
        outgoing, incoming = np.einsum(
            "wc,wsk->sck", np.eye(num_classes)[leading_classes], self.beside
        )
        return (
            count_class_bigrams(self.leading, leading_classes, num_classes)
            + outgoing
            + incoming.T
            + self.others
        )

    @property
    def merit(self) -> float:
        num_moved = np.count_nonzero((self.classes != self.start)[len(self.leading) :])
        return log_likelihood(self.pairs) - _move_penalty(len(self.pairs)) * num_moved

    def with_leading_words_moved(self) -> _Clustering:
        classes = self.classes.copy()
        run_exchange_sweep(
            self.leading, classes[: len(self.leading)], self.pairs.copy(), self.beside
        )
        return replace(self, classes=classes)


def _cluster_frequent_words(
    neighbours: Neighbours,
    initial_classes: np.ndarray,
    leading_bigrams: np.ndarray,
    first_rare_unit: int,
    num_classes: int,
    max_sweeps: int,
) -> _Clustering:
    num_leading = len(leading_bigrams)

    def count_bigrams_by_tier(
        words: DataFrame, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count bigrams with a leading word, those after a rare word or the word itself, and (for listed words) the rest."""
        categories = np.concatenate(
            [
                np.arange(num_leading),
                num_leading + classes[num_leading:],
                [num_leading + 2 * num_classes],
            ]
        )
        categories[first_rare_unit:-1] += num_classes
        leading_counts, listed_counts, rare_counts, self_counts = np.split(
            _count_bigrams(words, classes, categories, num_classes),
            [num_leading, num_leading + num_classes, -1],
        )
        return (
            leading_counts,
            rare_counts[:, 0] + np.diag(self_counts[0, 0]),
            listed_counts[:, 0] + rare_counts[:, 1].T,
        )

    def build_clustering(classes: np.ndarray) -> _Clustering:
        leading_counts, *other_counts = count_bigrams_by_tier(
            neighbours.listed, classes
        )
        return _Clustering(
            classes,
            initial_classes,
            leading_bigrams,
            leading_counts + leading_rare_counts,
            sum(other_counts) + rare_bigrams,
        )

    leading_rare_counts, rare_bigrams, _ = count_bigrams_by_tier(
        neighbours.rare, initial_classes
    )
    best = build_clustering(initial_classes)
    for sweep in range(max_sweeps):
        previous_score = best.merit
        best = best.with_leading_words_moved()
        moves = _propose_moves(
            neighbours.listed, best.classes, initial_classes, best.pairs, "unit"
        ).toArrow()
        units = moves["unit"].to_numpy()
        targets = moves["target"].to_numpy()
        move_indices = np.argsort(combine(mix64(units.astype(np.uint64)), sweep))
        while len(move_indices):
            classes = best.classes.copy()
            classes[units[move_indices]] = targets[move_indices]
            if (trial := build_clustering(classes)).merit > best.merit:
                best = trial
                break
            move_indices = move_indices[: len(move_indices) // 2]
        log.info(
            "a sweep moved %d listed words and gained %.0f nats",
            len(move_indices),
            best.merit - previous_score,
        )
        if best.merit - previous_score <= _MIN_GAIN * best.pairs.sum():
            break
    return best


def _class_bigram_delta(
    moved_words: DataFrame, links: DataFrame, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the change in class bigram counts from moving these rare words from `unit_class` to `home`.

    Only the bigrams of the moved words are read.
    """
    exploded_words = moved_words.withColumn(
        "unit", F.explode(F.array("home", F.col("unit_class") + num_classes))
    )
    new_counts, old_counts = np.split(
        _count_bigrams(
            exploded_words,
            np.arange(2 * num_classes),
            np.append(classes, num_classes),
            2 * num_classes,
        ),
        2,
        axis=2,
    )
    prev_delta, next_delta = (new_counts - old_counts).transpose(1, 0, 2)

    # Correct bigrams in which both words move: each was counted above against the other's old class.
    next_words = moved_words.selectExpr(
        "id AS next_id", "unit_class AS next_unit_class", "home AS next_home"
    )
    correction_terms = ", ".join(
        f"{left_col} * {num_classes} + next_{right_col}, {1 if left_col == right_col else -1}"
        for left_col, right_col in product(("unit_class", "home"), repeat=2)
    )
    corrections = (
        links.join(moved_words, "id")
        .join(next_words, "next_id")
        .selectExpr(f"stack(4, {correction_terms}) AS (cell, count)")
    )
    return (
        prev_delta[:-1]
        + next_delta[:-1].T
        + np.diag(prev_delta[-1])
        + dense_sums(corrections, num_classes**2).reshape(num_classes, num_classes)
    )


def _with_class_overrides(words: DataFrame, links: DataFrame) -> DataFrame:
    """Add `amendments`: each rare word's count deltas for rare neighbours that have left their unit's class."""
    class_deltas = words.filter(_MOVED_CONDITION).selectExpr(
        "id AS other_id", "stack(2, unit_class, -1, home, 1) AS (class, count)"
    )
    bidirectional_links = links.selectExpr(
        "stack(2, next_id, id, 0, id, next_id, 1) AS (id, other_id, side)"
    )
    neighbour_deltas = (
        bidirectional_links.join(class_deltas, "other_id")
        .groupBy("id", F.expr("2 * class + side AS cell"))
        .agg(F.sum("count").alias("count"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("cell", "count")).alias("amendments"))
    )
    return words.join(neighbour_deltas, "id", "left").withColumn(
        "amendments", F.coalesce("amendments", _empty_class_overrides())
    )


def _cluster_rare_words(
    neighbours: Neighbours, base_clustering: _Clustering, max_sweeps: int
) -> tuple[DataFrame, np.ndarray]:
    classes, class_bigrams, score = (
        base_clustering.classes,
        base_clustering.pairs,
        log_likelihood(base_clustering.pairs),
    )

    def find_candidates(words: DataFrame) -> DataFrame:
        return materialize(
            _propose_moves(
                words,
                classes,
                base_clustering.start,
                class_bigrams,
                *neighbours.rare.columns,
            )
        )

    candidates = find_candidates(neighbours.rare)
    links = neighbours.links.join(candidates, "id", "left_semi")
    links = materialize(
        links.join(
            candidates.select(F.col("id").alias("next_id")), "next_id", "left_semi"
        )
    )
    for sweep in range(max_sweeps):
        previous_score = score
        if sweep:
            candidates = find_candidates(_with_class_overrides(candidates, links))
        for halvings in range(63):
            is_selected = (F.col("target") != F.col("home")) & (
                F.xxhash64("id", F.lit(sweep)) % (1 << halvings) == 0
            )
            trial = candidates.withColumn("chosen", is_selected).withColumn(
                "home", F.expr("if(chosen, target, home)")
            )
            num_selected, total_moved = trial.agg(
                F.count_if("chosen"), F.count_if(F.expr(_MOVED_CONDITION))
            ).first()
            if not num_selected:
                break
            trial_bigrams = base_clustering.pairs + _class_bigram_delta(
                trial.filter(_MOVED_CONDITION), links, classes, len(class_bigrams)
            )
            if (
                trial_score := log_likelihood(trial_bigrams)
                - _move_penalty(len(class_bigrams)) * total_moved
            ) > score:
                candidates, class_bigrams, score = trial, trial_bigrams, trial_score
                break
        log.info(
            "a sweep moved %d rare words and gained %.0f nats",
            num_selected,
            score - previous_score,
        )
        if score - previous_score <= _MIN_GAIN * class_bigrams.sum():
            break
    return candidates.filter(_MOVED_CONDITION).select("id", "home"), class_bigrams


def cluster_vocabulary(
    neighbours: Neighbours,
    initial_classes: np.ndarray,
    leading_bigrams: np.ndarray,
    first_rare_unit: int,
    num_classes: int,
    max_sweeps: int,
) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """Return each unit's class, the `id` and new class (`home`) of each moved rare word, and the class bigram counts.

    `initial_classes` assigns each unit a class below `num_classes`. Units from `first_rare_unit` on represent rare words.
    `leading_bigrams` holds the bigram counts among the first units, which have no rows in `neighbours`.
    """
    clustering = _cluster_frequent_words(
        neighbours,
        initial_classes,
        leading_bigrams,
        first_rare_unit,
        num_classes,
        max_sweeps,
    )
    return clustering.classes, *_cluster_rare_words(neighbours, clustering, max_sweeps)
