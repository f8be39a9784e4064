"""Exact word and bigram counts for a corpus, as distributed tables.

Texts are split on ASCII whitespace with A-Z lowercased, and each text ends with one boundary token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.llm.arrays import mix64, lengths_to_offsets, find_runs
from plantspark.llm.frames import with_arrow_columns, map_partitions, split_text_batches
from plantspark.llm.words import TokenizedBatch
from plantspark.sources.scratch import materialize

_SUFFIX_BYTES = 3

# How many words, and how many occurrences with their neighbours, a task buffers for map-side aggregation.
_HELD_WORDS, _HELD_OCCURRENCES = 3 << 20, 1 << 20

# A packed entry stores the neighbour's code in the low bits and its count in the remaining bits.
_CODE_BITS = 24

_OCCURRENCE_SCHEMA = "id long, unit int, around binary, followers binary"
_NEIGHBOUR_SCHEMA = "id long, unit int, around binary, next_id long"


def _hash_suffixes(
    words: TokenizedBatch, word_indices: np.ndarray | slice, num_buckets: int
) -> np.ndarray:
    sizes = np.minimum(words.lengths[word_indices], _SUFFIX_BYTES)
    return (
        mix64(words.packed(words.ends[word_indices] - sizes, sizes)) % num_buckets
    ).astype(np.int64)


@dataclass(frozen=True)
class UnitIndex:
    """Maps words to a bounded range of units: 0 for the text boundary, then vocabulary words, then suffix buckets.

    `ids` holds the 64-bit hashes of the vocabulary words. Out-of-vocabulary words are bucketed by suffix hash.
    """

    ids: np.ndarray
    ending_groups: int

    def __len__(self) -> int:
        return self.first_group + self.ending_groups

    @property
    def first_group(self) -> int:
        return 1 + len(self.ids)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.ids)

    def of(self, words: TokenizedBatch) -> np.ndarray:
        units = 1 + self._index.get_indexer(words.hashes.view(np.int64))
        oov_indices = np.flatnonzero(units == 0)
        units[oov_indices] = self.first_group + _hash_suffixes(
            words, oov_indices, self.ending_groups
        )
        return units


def tokenize_lowercase(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch(pc.ascii_lower(texts))


def with_boundaries(words: TokenizedBatch, values: np.ndarray) -> np.ndarray:
    """Insert a 0 boundary marker into the per-word `values` at the end of each text."""
    return np.insert(values, words.offsets[1:], 0)


def dense_sums(counts: DataFrame, size: int) -> np.ndarray:
    """Sum `count` by `cell` into a dense array. Cell indices are expected to be less than `size`."""
    table = counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        table["cell"].to_numpy(), table["count"].to_numpy(), size
    ).astype(float, copy=False)


def _batch_by_size(chunks: Iterable, size: int) -> Iterator[list]:
    """Group consecutive chunks into lists with a combined length of about `size`."""
    buffer, buffered_size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (buffered_size := buffered_size + len(chunk)) >= size:
            yield buffer
            buffer, buffered_size = [], 0
    if buffered_size:
        yield buffer


def _count_partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for chunks in _batch_by_size(
        (
            tokenize_lowercase(batch["text"]).strings()
            for batch in split_text_batches(batches)
        ),
        _HELD_WORDS,
    ):
        yield pa.chunked_array(chunks).value_counts().flatten()


def count_words(texts: DataFrame, ending_groups: int) -> DataFrame:
    """Return each `word` with its `count`, its hash (`id`) and its suffix bucket (`ending`)."""

    def hash_words(word_strings: pa.Array) -> Sequence:
        words = TokenizedBatch(word_strings)
        return words.hashes.view(np.int64), _hash_suffixes(
            words, slice(None), ending_groups
        )

    # Each task has pre-aggregated its counts, so repartition first to skip Spark's map-side aggregation.
    counts = (
        map_partitions(texts, _count_partition_words, "word string, count long")
        .repartition("word")
        .groupBy("word")
    )
    return materialize(
        with_arrow_columns(
            counts.agg(F.sum("count").alias("count")),
            hash_words,
            "id long, ending int",
            ["word"],
        )
    )


def most_frequent(counts: DataFrame, size: int, *columns: str) -> pa.Table:
    """Return `id`, `count` and `columns` for up to `size` of the most frequent words, by descending count.

    A histogram determines the cutoff, so few extra rows are collected. Words in the cutoff bin have
    similar counts and are sampled by id.
    """
    count_bin = F.floor(64 * F.log2("count"))
    histogram = sorted(counts.groupBy(count_bin).count().collect(), reverse=True)
    remaining, predicate = size, F.lit(True)
    for cutoff, num_words in histogram:
        if num_words > remaining:
            predicate = (count_bin > cutoff) | (
                (count_bin == cutoff) & (F.pmod("id", F.lit(num_words)) < remaining)
            )
            break
        remaining -= num_words
    top_words = counts.where(predicate).select("id", "count", *columns).toArrow()
    return top_words.sort_by([("count", "descending"), ("id", "ascending")])[:size]


def _count_partition_bigrams(
    batches: Iterator[pa.RecordBatch], units: UnitIndex
) -> Iterator[Sequence]:
    counts = np.zeros(len(units) ** 2, np.int64)
    for batch in split_text_batches(batches):
        words = tokenize_lowercase(batch["text"])
        tokens = with_boundaries(words, units.of(words))
        np.add.at(counts, np.roll(tokens, 1) * len(units) + tokens, 1)
    nonzero_cells = np.flatnonzero(counts)
    yield nonzero_cells, counts[nonzero_cells]


def count_unit_bigrams(texts: DataFrame, units: UnitIndex) -> np.ndarray:
    """Return the dense bigram count matrix for a small set of units, indexed by (unit, next unit)."""
    partial_counts = map_partitions(
        texts, partial(_count_partition_bigrams, units=units), "cell int, count long"
    )
    return dense_sums(partial_counts.repartition("cell"), len(units) ** 2).reshape(
        len(units), -1
    )


class Neighbours(NamedTuple):
    """Word bigram counts as sparse rows, each with a word's `id`, `unit` and neighbours (`around`).

    `around` packs each distinct neighbour code with its count; decode it with `entries`. A code is
    twice the neighbour's unit, plus 1 if it follows the word. A neighbour identical to the word uses
    the extra unit `len(units)`. `listed` holds vocabulary words and `rare` holds out-of-vocabulary
    words. Rare neighbours appear only as their suffix buckets, so `links` records the `id` and
    `next_id` for each occurrence of one rare word followed by another.
    """

    listed: DataFrame
    rare: DataFrame
    links: DataFrame


def _pack_rows(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack rows of numbers into binary values, which Spark transfers many times faster than arrays."""
    offsets = (lengths_to_offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_rows(rows: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary rows into a flat array of dtype `kind` and the length of each row."""
    _, offsets, data = rows.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], kind),
        np.diff(offsets) // np.dtype(kind).itemsize,
    )


def entries(around: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode `around` into neighbour codes, their counts and the number of entries per word."""
    packed, sizes = _unpack_rows(around, np.int64)
    return packed & (1 << _CODE_BITS) - 1, packed >> _CODE_BITS, sizes


def _extract_contexts(
    texts: pa.Array, units: UnitIndex, skipped: int
) -> pa.RecordBatch:
    words = tokenize_lowercase(texts)
    word_units = units.of(words)
    ids = with_boundaries(
        words,
        np.where(
            word_units < units.first_group, word_units, words.hashes.view(np.int64)
        ),
    )
    word_units = with_boundaries(words, word_units.astype(np.int32))
    indices = np.flatnonzero(word_units > skipped)
    prev_units, next_units = (
        np.where(ids[adjacent] == ids[indices], len(units), word_units[adjacent])
        for adjacent in (indices - 1, indices + 1)
    )
    return pa.record_batch(
        [ids[indices], word_units[indices], prev_units, next_units, ids[indices + 1]],
        ["id", "unit", "before", "after", "next_id"],
    )


def _group_by_word(lot: list[pa.RecordBatch], units: UnitIndex) -> Sequence:
    def concat_column(name: str) -> np.ndarray:
        return np.concatenate([batch[name].to_numpy() for batch in lot])

    order = np.argsort(ids := concat_column("id"))
    run_starts, run_lengths = find_runs(ids := ids[order])
    word_units, prev_units, next_units = (
        concat_column(name)[order] for name in ("unit", "before", "after")
    )
    link_indices = np.flatnonzero(
        (word_units >= units.first_group)
        & (next_units >= units.first_group)
        & (next_units < len(units))
    )
    followers = _pack_rows(
        concat_column("next_id")[order[link_indices]],
        np.diff(np.searchsorted(link_indices, lengths_to_offsets(run_lengths))),
    )
    return (
        ids[run_starts],
        word_units[run_starts],
        _pack_rows(
            np.column_stack([2 * prev_units, 2 * next_units + 1]), 2 * run_lengths
        ),
        followers,
    )


def _extract_occurrences(
    batches: Iterator[pa.RecordBatch], units: Broadcast, skipped: int, size: int
) -> Iterator[Sequence]:
    batch_groups = _batch_by_size(
        (
            _extract_contexts(batch["text"], units.value, skipped)
            for batch in split_text_batches(batches)
        ),
        size,
    )
    return map(partial(_group_by_word, units=units.value), batch_groups)


def _aggregate_neighbour_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    """Aggregate rows sorted by id into one row per word, carrying partial counts across batch boundaries."""
    ids, units, sizes, codes, counts = (np.empty(0, np.int64) for _ in range(5))

    def pack_first_words(words: int) -> Sequence:
        return (
            ids[:words],
            units[:words],
            _pack_rows(counts << _CODE_BITS | codes, sizes[:words]),
            pa.nulls(words),
        )

    for batch in batches:
        next_ids, follower_counts = _unpack_rows(batch["followers"], np.int64)
        yield np.repeat(batch["id"], follower_counts), pa.nulls(
            len(next_ids)
        ), pa.nulls(len(next_ids)), next_ids

        new_codes, new_sizes = _unpack_rows(batch["around"], np.int32)
        ids, units = np.append(ids, batch["id"]), np.append(units, batch["unit"])
        run_starts, _ = find_runs(ids)
        word_indices = np.repeat(
            np.arange(len(run_starts)),
            np.add.reduceat(np.append(sizes, new_sizes), run_starts),
        )
        key_indices, keys = pd.factorize(
            word_indices << 32 | np.append(codes, new_codes)
        )
        counts = np.bincount(
            key_indices, np.append(counts, np.ones(len(new_codes)))
        ).astype(np.int64)
        ids, units, sizes, codes = (
            ids[run_starts],
            units[run_starts],
            np.bincount(keys >> 32),
            keys & 0xFFFFFFFF,
        )
        yield pack_first_words(len(ids) - 1)
        ids, units, sizes, codes, counts = (
            ids[-1:],
            units[-1:],
            sizes[-1:],
            codes[-sizes[-1] :],
            counts[-sizes[-1] :],
        )
    yield pack_first_words(len(ids))


def count_neighbours(texts: DataFrame, units: UnitIndex, skipped: int) -> Neighbours:
    """Count the neighbours of every word except the `skipped` most frequent ones.

    The skipped words would be hot keys. Their bigrams with other words can be recovered from those words' rows.
    """
    if 2 * len(units) + 1 >> _CODE_BITS:
        raise ValueError("too many words are listed")
    broadcast_units = texts.sparkSession.sparkContext.broadcast(units)
    extract_fn = partial(
        _extract_occurrences,
        units=broadcast_units,
        skipped=skipped,
        size=_HELD_OCCURRENCES,
    )
    occurrences = (
        map_partitions(texts, extract_fn, _OCCURRENCE_SCHEMA)
        .repartition("id")
        .sortWithinPartitions("id")
    )
    kind = (
        F.when(F.isnull("around"), "links")
        .when(F.col("unit") < units.first_group, "listed")
        .otherwise("rare")
    )
    table = materialize(
        map_partitions(
            occurrences, _aggregate_neighbour_counts, _NEIGHBOUR_SCHEMA
        ).withColumn("kind", kind),
        "kind",
    )
    broadcast_units.destroy()
    listed, rare, links = (
        table.where(F.col("kind") == name).drop("kind") for name in Neighbours._fields
    )
    return Neighbours(
        listed.drop("next_id"), rare.drop("next_id"), links.select("id", "next_id")
    )
