"""Detect benchmark contamination in a corpus using spaced seeds, which tolerate word substitutions.

See Ma, Tromp and Li, "PatternHunter", 2002, and Kucherov, Noé and Roytberg, "Multiseed lossless
filtration", 2005.

Matching ignores case and punctuation. In scripts written without spaces, each character is treated
as a word. The same tokenization applies to documents and to benchmark items of any length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.llm.arrays import mix64
from plantspark.llm.frames import (
    with_arrow_columns,
    document_key,
    look_up,
    map_partitions,
    split_text_batches,
)
from plantspark.llm.words import TokenizedBatch
from plantspark.sources.scratch import materialize

_SEED_SCHEMA = (
    "doc_id long, version long, seed long, position int, n_words int, around array<int>"
)

# Bloom filter size per benchmark seed, capped at 16 MB in total. Hitting the cap only adds false positives.
_BLOOM_BITS_PER_SEED = 1 << 13
_MAX_SCREEN_BITS = 1 << 27

# A seed with more benchmark contexts than this is a skewed join key and is split before the join.
_MAX_CONTEXTS = 16

# Odd base of the polynomial hash over a seed's words.
_HASH_BASE = np.uint64(0x100000001B3)

# Matches one character of a script written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: `window` consecutive words of an item, with at most `substitutions` replaced.

    The default requires 13 of 16 words, which covers every exact 13-word overlap. Shorter items are
    matched in full, with proportionally fewer substitutions, rounded down (none for up to five words).

    A mask hashes the words at its `1`s and ignores those at its `0`s. Masks that could miss a
    full-window match are rejected, so the search is exact.
    """

    window: int = 16
    substitutions: int = 3
    masks: tuple[str, ...] = ("110111", "11001011")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has at most 32 words, and more than its substitutions"
            )
        if any(
            set(mask) - {"0", "1"} or not mask.startswith("1") or not mask.endswith("1")
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and begins and ends with 1")
        if (missed_pattern := self._missed(self.window)) is not None:
            raise ValueError(
                f"the masks miss {self.window} words changed at {missed_pattern:0{self.window}b}"
            )

    def changes(self, size: int) -> int:
        """Return the number of substitutions allowed in `size` words, where `size` is at most `window`."""
        return size * self.substitutions // self.window

    def masks_for(self, size: int) -> tuple[str, ...]:
        """Return masks guaranteed to find every match of `size` words.

        If the configured masks are too long, fall back to an evenly spaced mask with one more placement
        than the allowed substitutions. The placements are disjoint, so at least one has no substitution.
        """
        stride = self.changes(size) + 1
        return (
            self.masks
            if self._missed(size) is None
            else (("0" * (stride - 1)).join("1" * (size // stride)),)
        )

    def _missed(self, size: int) -> int | None:
        """Return a bitmask of allowed substitutions that breaks every placement of every mask, or None."""
        placements = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(size - len(mask) + 1)
        ]
        patterns = map(
            sum, combinations([1 << bit for bit in range(size)], self.changes(size))
        )
        return next(
            (
                pattern
                for pattern in patterns
                if all(mask & pattern for mask in placements)
            ),
            None,
        )


def _masks_by_size(
    overlap: OverlapConfig, sizes: Sequence[int]
) -> dict[str, list[int]]:
    """Map each required mask to the item sizes that use it."""
    sizes_by_mask: dict[str, list[int]] = {}
    for size in sizes:
        for mask in overlap.masks_for(size):
            sizes_by_mask.setdefault(mask, []).append(size)
    return sizes_by_mask


def _generate_seeds(
    batches: Iterator[pa.RecordBatch],
    masks: Mapping[str, Sequence[int]],
    window: int,
    screen: Broadcast | None = None,
) -> Iterator[Sequence]:
    """Yield each mask's seed hash at each position, with the surrounding word hashes padded with 0.

    For documents, keep the seeds that pass the Bloom filter `screen`. For items, use the masks for their size.
    """
    context_offsets = np.arange(1 - window, window)
    for batch in split_text_batches(batches, 1 << 18):
        words = TokenizedBatch.folded(
            pc.replace_substring_regex(batch["text"], _UNSPACED_SCRIPT_PATTERN, r" \1 ")
        )
        for mask, sizes in masks.items():
            seeds = np.full(max(len(words) - len(mask) + 1, 0), int(mask, 2), np.uint64)
            for offset in (offset for offset, digit in enumerate(mask) if digit == "1"):
                seeds = seeds * _HASH_BASE + words.hashes[offset : offset + len(seeds)]
            starts = words.window_starts(len(mask))
            seeds = (mix64(seeds[starts]) >> 1).view(np.int64)
            if screen is None:
                selected = np.isin(
                    np.minimum(words.counts[words.owners[starts]], window), sizes
                )
            else:
                bit_indices = seeds & (8 * len(screen.value) - 1)
                selected = np.flatnonzero(
                    screen.value[bit_indices >> 3] >> (bit_indices & 7) & 1
                )
            starts, seeds = starts[selected], seeds[selected]
            row_indices = words.owners[starts]
            positions = starts[:, None] + context_offsets
            in_bounds = (positions >= words.offsets[row_indices, None]) & (
                positions < words.offsets[row_indices + 1, None]
            )
            context_hashes = (
                words.hashes.take(positions, mode="clip").astype(np.int32) | 1
            ) * in_bounds
            yield (
                batch["doc_id"].take(row_indices),
                batch["version"].take(row_indices),
                seeds,
                starts - words.offsets[row_indices],
                words.counts[row_indices],
                pa.ListArray.from_arrays(
                    np.arange(len(starts) + 1) * len(context_offsets),
                    context_hashes.ravel(),
                ),
            )


def _build_bloom_filter(seeds: DataFrame, count: int) -> Broadcast:
    """Build and broadcast a size-capped Bloom filter of the `count` benchmark seeds."""
    num_bits = min(_BLOOM_BITS_PER_SEED << count.bit_length(), _MAX_SCREEN_BITS)
    blocks = (
        seeds.groupBy(
            F.shiftright(F.col("seed").bitwiseAND(num_bits - 1), 6).alias("cell")
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, "<i8")
    bloom_filter[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint8))


@lru_cache(maxsize=4096)
def _build_probe_masks(
    ranked: tuple[int, ...], size: int, overlap: OverlapConfig
) -> list[int]:
    """Return bitmasks of context positions such that any match agrees exactly on at least one.

    Each window's positions are assigned round-robin to one more group than the allowed substitutions.
    `ranked` orders them by selectivity among the seed's contexts, so every group gets selective positions.
    """
    centre = overlap.window - 1
    num_groups = overlap.changes(size) + 1
    probes = set()
    for start in range(
        max(min(ranked), centre - size + 1), min(centre, max(ranked) - size + 1) + 1
    ):
        bits = [
            1 << position for position in ranked if start <= position < start + size
        ]
        probes.update(sum(bits[group::num_groups]) for group in range(num_groups))
    return list(probes)


def _expand_probes(contexts: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per `context` and `probe` for each skewed `seed`, such as a boilerplate question prefix."""
    skewed_contexts = contexts.join(
        contexts.groupBy("seed").count().filter(F.col("count") > _MAX_CONTEXTS),
        "seed",
        "left_semi",
    )
    context_words = skewed_contexts.select(
        "seed", F.posexplode("expected").alias("place", "word")
    ).filter("word != 0")
    rankings = (
        context_words.groupBy("seed", "place", "word")
        .count()
        .groupBy("seed", "place")
        .agg(F.expr("sum(pow(count, 2)) / pow(sum(count), 2) AS likeness"))
        .groupBy("seed")
        .agg(
            F.sort_array(F.collect_list(F.struct("likeness", "place")))["place"].alias(
                "ranked"
            )
        )
    )

    def compute_probes(ranked: pa.Array, sizes: pa.Array) -> Sequence:
        return [
            [
                _build_probe_masks(tuple(positions), size, overlap)
                for positions, size in zip(ranked.to_pylist(), sizes.to_pylist())
            ]
        ]

    valid_positions = F.filter(
        "ranked", lambda position: F.col("expected")[position] != 0
    )
    with_probes = with_arrow_columns(
        skewed_contexts.join(rankings, "seed"),
        compute_probes,
        "probes array<long>",
        [valid_positions, "size"],
    )
    return materialize(
        with_probes.select("seed", "context", F.explode("probes").alias("probe"))
    )


def _candidates(
    found: DataFrame, contexts: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Join corpus seeds to benchmark contexts on the seed and, for skewed seeds, on a probe's words."""

    def with_join_key(seeds: DataFrame, words_col: str) -> DataFrame:
        probe_words = F.filter(
            words_col, lambda _, position: F.bit_get("probe", position) == 1
        )
        join_key = F.xxhash64(
            "seed", "probe", F.when(F.isnotnull("probe"), probe_words)
        )
        return seeds.withColumn("key", join_key).drop("seed", "probe", "probes")

    probes = _expand_probes(contexts, overlap)
    if probes.isEmpty():
        return found.join(contexts, "seed")
    probes_by_seed = materialize(
        probes.groupBy("seed").agg(F.collect_set("probe").alias("probes"))
    )
    corpus_probes = found.join(probes_by_seed, "seed", "left").withColumn(
        "probe", F.explode_outer("probes")
    )
    keyed_contexts = materialize(
        with_join_key(contexts.join(probes, ["seed", "context"], "left"), "expected")
    )
    return with_join_key(corpus_probes, "around").join(keyed_contexts, "key")


def _max_window_matches(match_bits: Column, window: int) -> Column:
    """Return the highest bit count over the `window` windows that contain the centre bit of `match_bits`."""
    windows = (
        F.shiftright(match_bits, shift).bitwiseAND((1 << window) - 1)
        for shift in range(window)
    )
    return F.array_max(F.array(*map(F.bit_count, windows)))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document and matching item of `benchmark`, a table of `item_id` and `text`.

    The columns are `doc_id`, `version` (the text's hash), `item_id`, `item_words` (the item's length),
    `matched_words` (in the best window) and `first_hit` (a word position in the document).

    The tables are joined on their seeds, and the words around each hit are then compared in place, once
    per distinct context rather than per item. A broadcast Bloom filter drops corpus seeds absent from
    the benchmark before the shuffle; the benchmark itself can be any size. Texts without words never
    match, on either side. Ids may be null, duplicate rows count once, and items are deduplicated by
    text, keeping the smallest id.
    """
    doc_key, window = document_key(), overlap.window
    input_cols = ["text", *(column.alias(name) for name, column in doc_key.items())]
    items = (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("doc_id"))
        .select(input_cols)
    )
    size = F.least("n_words", F.lit(window))
    generate_item_seeds = partial(
        _generate_seeds,
        masks=_masks_by_size(overlap, range(1, window + 1)),
        window=window,
    )
    item_seeds = materialize(
        map_partitions(items, generate_item_seeds, _SEED_SCHEMA)
        .withColumns({"size": size, "context": F.xxhash64("seed", "around", size)})
        .withColumnsRenamed(
            {
                "doc_id": "item_id",
                "version": "item",
                "n_words": "item_words",
                "around": "expected",
            }
        )
    )
    contexts = materialize(
        item_seeds.select("seed", "context", "expected", "size").distinct()
    )
    num_contexts, sizes = contexts.agg(F.count("*"), F.collect_set("size")).first()
    generate_doc_seeds = partial(
        _generate_seeds,
        masks=_masks_by_size(overlap, sizes),
        window=window,
        screen=_build_bloom_filter(contexts, num_contexts),
    )

    word_matches = F.zip_with(
        "around",
        "expected",
        lambda word, expected: ((word == expected) & (word != 0)).cast("long"),
    )
    match_bits = F.aggregate(
        word_matches, F.lit(0).cast("long"), lambda acc, bit: acc * 2 + bit
    )
    return (
        _candidates(
            map_partitions(docs.select(input_cols), generate_doc_seeds, _SEED_SCHEMA),
            contexts,
            overlap,
        )
        # Wrapping the comparison in explode stops the optimiser from re-evaluating it for every window.
        .select("*", F.explode(F.array(match_bits)).alias("agreement"))
        .withColumn("matched_words", _max_window_matches(F.col("agreement"), window))
        .filter(f"matched_words >= size - size * {overlap.substitutions} DIV {window}")
        .join(item_seeds.select("context", "item", "item_id", "item_words"), "context")
        .groupBy(*doc_key, "item", "item_id", "item_words")
        .agg(
            F.max("matched_words").alias("matched_words"),
            F.min("position").alias("first_hit"),
        )
        .drop("item")
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    min_words: int = 1,
) -> DataFrame:
    """Flag documents in which `find_overlaps` matches at least `min_words` words of a benchmark item.

    By default every match counts, including a full match of an item short enough to occur by chance.
    Adds `contaminated`, `n_items` (the number of matching items), `item_id` (the best match, smallest
    id on ties), its `matched_words`, and the earliest `first_hit` of any item. The last three are null
    for clean documents, including null and empty ones. Ids may be null or duplicated.
    """
    doc_key = document_key()
    overlap_stats = (
        find_overlaps(docs, benchmark, overlap)
        .filter(F.col("matched_words") >= min_words)
        .groupBy(*doc_key)
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("matched_words"), "item_id")).alias(
                "item_id"
            ),
            F.max("matched_words").alias("matched_words"),
            F.min("first_hit").alias("first_hit"),
        )
    )
    n_items = F.zeroifnull("n_items")
    return look_up(docs, materialize(overlap_stats), doc_key).withColumns(
        {"contaminated": n_items > 0, "n_items": n_items}
    )
