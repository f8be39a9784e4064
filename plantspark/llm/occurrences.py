"""Finds document spans whose key also occurs in another document.

A corpus has about as many keyed spans as words, which is too many to shuffle as rows. They are
shuffled as compressed blocks instead, one per source batch and bucket. A large corpus has more buckets
than a batch can fill blocks for, so its occurrences are routed over multiple shuffle rounds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.llm.arrays import combine, mix64, lengths_to_offsets, find_runs
from plantspark.llm.frames import map_partitions
from plantspark.session import parallelism

# A document span from `start` to `start + length`, with a key of up to 128 bits. `matched`
# is set once the key is known to occur elsewhere.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("key_rest", "<u8"),
        ("doc_id", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("matched", "?"),
    ]
)

_SHUFFLE_BLOCK_SCHEMA = "bucket int, parcel binary"
_SPAN_SCHEMA = "doc_id long, version long, starts array<int>, stops array<int>"

# Number of occurrences a task buffers before pre-aggregating and emitting them.
_BATCH_OCCURRENCES = 400_000

# Approximate amount of source text per bucket.
_BUCKET_TEXT_BYTES = 10 << 20

# Maximum number of shuffle blocks per batch, which leaves about a hundred occurrences per block.
_MAX_FAN_OUT = 4096

# Converts a partition's batches to arrays of `OCCURRENCE_DTYPE`.
OccurrenceExtractor = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


def _serialize_blocks(found: np.ndarray, buckets: np.ndarray) -> Sequence:
    order = np.argsort(buckets, kind="stable")
    run_starts, run_lengths = find_runs(buckets[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    # Store byte planes instead of records, so constant and slowly changing bytes compress to almost nothing.
    blocks = (
        found.take(order[start : start + length])
        for start, length in zip(run_starts, run_lengths)
    )
    return buckets[order[run_starts]], [
        compress(b.view(np.uint8).reshape(len(b), -1).T.tobytes()) for b in blocks
    ]


def _deserialize_blocks(blocks: Iterable[bytes]) -> np.ndarray:
    buffer = bytearray()
    for planes in map(zstandard.ZstdDecompressor().decompress, blocks):
        buffer += (
            np.frombuffer(planes, np.uint8)
            .reshape(OCCURRENCE_DTYPE.itemsize, -1)
            .T.tobytes()
        )
    return np.frombuffer(buffer, OCCURRENCE_DTYPE)


def _rebatch_occurrences(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.tobytes()
        if len(buffer) >= _BATCH_OCCURRENCES * OCCURRENCE_DTYPE.itemsize:
            yield np.frombuffer(buffer, OCCURRENCE_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, OCCURRENCE_DTYPE)


def _group_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["parcel"])
    )
    for bucket, group in groupby(rows, itemgetter(0)):
        yield bucket, (block.as_py() for _, block in group)


def _read_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (_deserialize_blocks(blocks) for _, blocks in _group_by_bucket(batches))


def _plan_shuffle_rounds(buckets: int) -> tuple[int, int]:
    """Return the minimum number of shuffle rounds needed for this many buckets, and the fan-out per round."""
    num_rounds = next(
        num_rounds for num_rounds in count(1) if _MAX_FAN_OUT**num_rounds >= buckets
    )
    return num_rounds, next(
        fan_out for fan_out in count(1) if fan_out**num_rounds >= buckets
    )


def _shuffle_occurrences(
    source_df: DataFrame,
    extract_occurrences: OccurrenceExtractor,
    partition_fn: Callable[[np.ndarray], np.ndarray],
    buckets: int,
) -> DataFrame:
    """Shuffle the occurrences in `source_df` as blocks, leaving each bucket contiguous within one partition.

    `partition_fn` hashes each occurrence in a batch, and each round appends one digit of that hash to
    the bucket id. It is called in every round and may pre-aggregate the batch in place.
    """
    num_partitions, (num_rounds, fan_out) = parallelism(
        source_df.sparkSession
    ), _plan_shuffle_rounds(buckets)

    def partition_batch(found: np.ndarray, round_index: int, bucket: int) -> Sequence:
        digits = partition_fn(found) // fan_out**round_index % fan_out
        if round_index == num_rounds - 1:
            # The upper 32 bits of the key have determined the bucket and no longer need to be shuffled.
            found["key"] &= 0xFFFFFFFF
        return _serialize_blocks(found, bucket * fan_out + digits)

    def repartition_blocks(
        batches: Iterator[pa.RecordBatch], round_index: int
    ) -> Iterator[Sequence]:
        for bucket, blocks in _group_by_bucket(batches):
            for occurrences in _rebatch_occurrences(
                _deserialize_blocks([block]) for block in blocks
            ):
                yield partition_batch(occurrences, round_index, bucket)

    blocks_df = map_partitions(
        source_df,
        lambda batches: (
            partition_batch(occurrences, 0, 0)
            for occurrences in extract_occurrences(batches)
        ),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    for round_index in range(1, num_rounds):
        # These rounds stream, so a bucket can be salted across tasks. The total order keeps them deterministic.
        num_salts = math.ceil(num_partitions / fan_out**round_index)
        salted_df = blocks_df.withColumn(
            "task",
            (F.col("bucket") * num_salts + F.spark_partition_id() % num_salts)
            % num_partitions,
        )
        shuffled_df = salted_df.repartitionById(
            num_partitions, "task"
        ).sortWithinPartitions("bucket", "parcel")
        blocks_df = map_partitions(
            shuffled_df,
            partial(repartition_blocks, round_index=round_index),
            _SHUFFLE_BLOCK_SCHEMA,
        )
    return blocks_df.repartitionById(
        num_partitions, F.col("bucket") % num_partitions
    ).sortWithinPartitions("bucket")


def _mark_matches(found: np.ndarray, earlier_only: bool) -> np.ndarray:
    """Set `matched` in place for matches within `found`. Return a mask of occurrences with their key's lowest id."""
    order = np.lexsort((found["key_rest"], found["key"]))
    run_starts, run_lengths = find_runs(found["key"][order], found["key_rest"][order])
    doc_ids = found["doc_id"][order]
    min_ids = np.minimum.reduceat(doc_ids, run_starts)
    max_ids = np.maximum.reduceat(doc_ids, run_starts)
    is_first_doc = np.empty(len(found), bool)
    is_first_doc[order] = doc_ids == np.repeat(min_ids, run_lengths)
    found["matched"][order] |= (
        ~is_first_doc[order]
        if earlier_only
        else np.repeat(min_ids < max_ids, run_lengths)
    )
    return is_first_doc


def _merge_spans(found: np.ndarray) -> Sequence:
    """Merge overlapping or adjacent spans and return one row per document."""
    found = found.take(np.lexsort((found["start"], found["version"], found["doc_id"])))
    run_starts, run_lengths = find_runs(found["doc_id"], found["version"])
    starts = np.repeat(np.arange(len(run_starts)) << 32, run_lengths) + found["start"]
    max_stops = np.maximum.accumulate(starts + found["length"])
    is_span_start = np.append(True, starts[1:] > max_stops[:-1])
    offsets = lengths_to_offsets(
        np.add.reduceat(is_span_start, run_starts, dtype=np.int64)
    )
    bounds = (starts[is_span_start], max_stops[np.roll(is_span_start, -1)])
    bound_arrays = [
        pa.ListArray.from_arrays(offsets, bound & 0xFFFFFFFF) for bound in bounds
    ]
    return found["doc_id"][run_starts], found["version"][run_starts], *bound_arrays


def find_matching_spans(
    source_df: DataFrame,
    extract_occurrences: OccurrenceExtractor,
    text_bytes: int,
    earlier_only: bool,
) -> DataFrame:
    """Return the `starts` and `stops` of spans with a shared key, per `doc_id` and `version`.

    `source_df` must have `doc_id` and `version`, and `extract_occurrences` converts its batches to arrays
    of `OCCURRENCE_DTYPE` with uniformly distributed keys. A key is shared if it occurs under another id
    or, with `earlier_only`, under a smaller one. The number of buckets scales with the corpus size
    `text_bytes`, which bounds memory use per task.

    Within a batch, only the first document with a given key is routed to that key's bucket. The others
    are already matched and are partitioned by id. Every shuffle round repeats this pre-aggregation, so
    even a key in a third of the corpus causes no skew, regardless of the number of batches.
    """
    num_partitions = parallelism(source_df.sparkSession)
    buckets = num_partitions * max(
        math.ceil(text_bytes / _BUCKET_TEXT_BYTES / num_partitions), 1
    )

    def partition_by_document(found: np.ndarray) -> np.ndarray:
        return combine(mix64(found["doc_id"].astype(np.uint64)), found["version"])

    def partition_by_key(found: np.ndarray) -> np.ndarray:
        is_first_doc = _mark_matches(found, earlier_only)
        found["key"] *= is_first_doc
        found["key_rest"] *= is_first_doc
        return np.where(found["key"], found["key"] >> 32, partition_by_document(found))

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for occurrences in _read_buckets(batches):
            _mark_matches(occurrences, earlier_only)
            occurrences = occurrences.compress(occurrences["matched"])
            occurrences["key"] = occurrences["key_rest"] = 0
            yield occurrences

    # Partitioning depends on batch contents, so a retried task must see its rows in the same order.
    sorted_df = source_df.sortWithinPartitions("doc_id", "version")
    keyed_df = _shuffle_occurrences(
        sorted_df,
        lambda batches: _rebatch_occurrences(extract_occurrences(batches)),
        partition_by_key,
        buckets,
    )
    matched_df = _shuffle_occurrences(
        keyed_df, extract_matches, partition_by_document, buckets
    )
    return map_partitions(
        matched_df,
        lambda batches: map(_merge_spans, _read_buckets(batches)),
        _SPAN_SCHEMA,
    )
