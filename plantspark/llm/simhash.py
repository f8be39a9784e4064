"""Near-duplicate detection with SimHash fingerprints and pigeonhole-based blocking.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    segment_sums,
)
from plantspark.llm.components import find_component_roots
from plantspark.llm.frames import (
    with_arrow_columns,
    document_key,
    look_up,
    map_partitions,
    temp_column_name,
)
from plantspark.llm.words import TokenizedBatch
from plantspark.session import parallelism
from plantspark.sources.scratch import checkpoint, materialize

_BITS = 64
_HASH_SEED = 42


def _compute_fingerprints(texts: pa.Array, shingle: int) -> Sequence:
    words = TokenizedBatch(pc.ascii_lower(texts))
    shingle_sizes = np.minimum(words.counts, shingle)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(shingle_sizes, shingle_counts))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(text, _HASH_SEED) for text in shingles),
        "<u8",
        len(starts),
    )

    byte_planes = hashes.view(np.uint8).reshape(-1, 8).T.copy()
    offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(_BITS):
        votes = segment_sums(byte_planes[bit // 8] >> bit % 8 & 1, offsets, np.uint32)
        fingerprints |= (votes > shingle_counts // 2).astype(np.uint64) << bit
    return [fingerprints.view(np.int64)]


def _block_masks(pieces: int, max_distance: int) -> list[int]:
    """Return all bit masks that omit `max_distance` of the pieces. Near duplicates match under at least one."""
    piece_masks = [
        sum(1 << bit for bit in range(piece, _BITS, pieces)) for piece in range(pieces)
    ]
    masks = [sum(subset) for subset in combinations(piece_masks, pieces - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_block_masks(varying_mask: Column, pieces: int) -> Column:
    """Return masks that each cover a bucket's constant bits plus one of `pieces` subsets of its varying bits."""
    bits = F.array(*(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(_BITS)))
    varying_bits = F.filter(bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_mask(piece: Column) -> Column:
        piece_bits = F.filter(varying_bits, lambda _, index: index % pieces == piece)
        return F.aggregate(
            piece_bits,
            F.bitwise_not(varying_mask),
            lambda mask, bit: mask.bitwiseOR(bit),
        )

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), build_mask)
    )


def _union_find_roots(
    n_nodes: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run union-find over `edges` and return the root of each node."""
    roots = np.arange(n_nodes)
    for left, right in edges:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots


def _bucket_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Sequence]:
    """Verify Hamming distances within sorted buckets, and yield a spanning forest of the matching pairs."""

    def find_matching_pairs(
        values: np.ndarray, bucket_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left, step = np.arange(len(values)), 1
        while len(left := left[left + step < bucket_ends[left]]):
            matches = left[
                np.bitwise_count(values[left] ^ values[left + step]) <= max_distance
            ]
            yield matches, matches + step
            step += 1

    # A bucket can span batches, so carry the last bucket over to the next batch.
    masks = values = np.empty(0, np.int64)
    for batch in batches:
        masks = np.append(masks, batch["mask"].to_numpy())
        values = np.append(values, batch["fingerprint"].to_numpy())
        starts, sizes = find_runs(masks, masks & values)
        roots = _union_find_roots(
            len(values),
            find_matching_pairs(
                values.view(np.uint64), np.repeat(starts + sizes, sizes)
            ),
        )
        is_non_root = values != values[roots]
        yield values[is_non_root], values[roots[is_non_root]]
        masks, values = masks[starts[-1] :], values[starts[-1] :]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    pieces: int | None = None,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connected components as all near-duplicate pairs.

    Fingerprints are split into `pieces` (default `max_distance` + 3) and bucketed by each block
    value. A bucket with more than `max_bucket` members is not searched directly, but recursively
    split in the same way on the bits that vary within it. No matches are lost.
    """
    pieces = pieces or max_distance + 3
    if not 0 <= max_distance < pieces <= _BITS:
        raise ValueError(
            f"max_distance must be below pieces, and pieces at most {_BITS}"
        )
    # Every split of a bucket this large fixes at least one more bit, which guarantees termination.
    is_oversized = F.col("size") > max(max_bucket, 2**max_distance)
    fingerprint = F.col("fingerprint")
    bucket_key = ["mask", "block"]
    masks = F.lit(_block_masks(pieces, max_distance)).cast("array<long>")
    pending = fingerprints.select(fingerprint, masks.alias("masks"))
    candidates = []
    while pending is not None:
        members = pending.select(fingerprint, F.explode("masks").alias("mask"))
        members = members.withColumn("block", fingerprint.bitwiseAND(F.col("mask")))
        varying_mask = F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint))
        buckets = checkpoint(
            members.groupBy(bucket_key)
            .agg(F.count("*").alias("size"), varying_mask.alias("varying"))
            .filter(F.col("varying") != 0)
            .withColumn(
                "masks",
                F.when(
                    is_oversized,
                    _refine_block_masks(F.col("varying"), max_distance + 1),
                ),
            )
        )
        members = members.join(buckets, bucket_key)
        candidates.append(
            members.filter(~is_oversized).select(*bucket_key, fingerprint)
        )
        pending = None
        if buckets.filter(is_oversized).count():
            refined = members.filter(is_oversized).select(
                fingerprint, F.explode("masks").alias("mask")
            )
            pending = checkpoint(
                refined.groupBy(fingerprint).agg(F.collect_set("mask").alias("masks"))
            )
    # A total sort order keeps the spanning forest deterministic across task retries.
    sorted_df = (
        reduce(DataFrame.union, candidates)
        .repartition(*bucket_key)
        .sortWithinPartitions(*bucket_key, fingerprint)
    )
    return map_partitions(
        sorted_df,
        partial(_bucket_links, max_distance=max_distance),
        "left long, right long",
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle: int, max_distance: int, **search: int
) -> DataFrame:
    keyed_docs = docs.select(
        "text", *(column.alias(name) for name, column in document_key().items())
    )
    hashed_docs = with_arrow_columns(
        keyed_docs, partial(_compute_fingerprints, shingle=shingle), "fingerprint long"
    )
    hashed_docs = materialize(hashed_docs.drop("text"))
    # The search explodes these rows, so repartition across the cluster even if the input is small.
    fingerprints = checkpoint(
        hashed_docs.select("fingerprint")
        .distinct()
        .repartition(parallelism(docs.sparkSession))
    )
    roots = find_component_roots(
        find_near_duplicate_edges(fingerprints, max_distance, **search)
    )
    grouped = hashed_docs.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return checkpoint(
        grouped.select(
            *hashed_docs.columns, F.coalesce("root", "fingerprint").alias("group")
        )
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, **search: int
) -> DataFrame:
    """Return `doc_id`, `version` (a hash of the text), `fingerprint`, `group` and `component_id` for each input row.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's `shingle`-word
    shingles, with A-Z lower-cased; a tie leaves it unset. A shorter text is one shingle. Null, empty
    and blank texts have fingerprint zero, which is matched like any other. Fingerprints are connected if
    their Hamming distance is at most `max_distance`. Within each connected component, `group` is the
    smallest fingerprint and `component_id` the smallest id, which is null only if all its ids are null.

    Only distinct fingerprints are searched, so any number of duplicate texts or rows counts as one.
    `search` is passed to `find_near_duplicate_edges` as additional keyword arguments.
    """
    grouped = _assign_duplicate_groups(docs, shingle, max_distance, **search)
    component_ids = checkpoint(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return grouped.join(component_ids, "group").select(*grouped.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, **search: int
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row per group of `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties between rows with that id
    are broken by content hash.
    """
    key = document_key()
    best_col = temp_column_name()
    count_col = temp_column_name()
    key_counts = (
        _assign_duplicate_groups(docs, shingle, max_distance, **search)
        .groupBy("group", *key)
        .count()
    )
    best_key = F.min(
        F.struct(F.col("doc_id").isNull(), *key, F.col("count").alias(count_col))
    )
    canonical_keys = materialize(
        key_counts.groupBy("group")
        .agg(best_key.alias(best_col))
        .select(f"{best_col}.*")
        .select(*key, count_col)
    )

    def get_canonical_rows(condition: Column) -> DataFrame:
        return (
            look_up(docs, canonical_keys.filter(condition), key)
            .filter(F.col(count_col).isNotNull())
            .drop(count_col)
        )

    unique_rows = get_canonical_rows(F.col(count_col) == 1)
    is_tied = F.col(count_col) > 1
    if not canonical_keys.filter(is_tied).count():
        return unique_rows
    row = F.struct("*")
    resolved_ties = (
        get_canonical_rows(is_tied)
        .groupBy(*key.values())
        .agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias(best_col))
    )
    return unique_rows.union(resolved_ties.select(f"{best_col}.*"))
