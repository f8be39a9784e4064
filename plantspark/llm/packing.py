"""Packs tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.llm.arrays import combine, lengths_to_offsets, concat_ranges
from plantspark.llm.frames import map_partitions, split_text_batches
from plantspark.llm.tokenizing import get_encoder
from plantspark.session import parallelism
from plantspark.sources.files import read_text
from plantspark.sources.scratch import checkpoint

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class BinPacker:
    """Packs items by greedily minimizing the sum of squared bin counts per gap (remaining capacity).

    This keeps bins of every gap size available, so later items tend to find an exact fit.
    """

    def __init__(self, capacity: int, open_early: bool = False) -> None:
        self.capacity = capacity
        self.open_early = open_early
        self.opened = 0
        self._counts = np.zeros(capacity)
        self._by_gap: dict[int, list[int]] = defaultdict(list)

    def _best_gap(self, size: int) -> int:
        """Return the gap that minimizes the resulting sum of squares, breaking ties by tightest fit."""
        new_bin_gap = self.capacity - size
        if not new_bin_gap:
            return self.capacity
        old_gap_counts = self._counts[size:]
        new_gap_counts = self._counts[:new_bin_gap]
        delta = np.where(
            old_gap_counts > 0,
            (1 - 2 * old_gap_counts) + (1 + 2 * new_gap_counts),
            np.inf,
        )
        delta[0] -= 1  # A full bin is not counted.
        remaining = int(delta.argmin())
        if delta[remaining] == np.inf or (
            self.open_early and 1 + 2 * self._counts[new_bin_gap] < delta[remaining]
        ):
            return self.capacity
        return remaining + size

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        gap = self._best_gap(size)
        if gap == self.capacity:
            bin_id, self.opened = self.opened, self.opened + 1
        else:
            bin_id = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > size:
            self._by_gap[gap - size].append(bin_id)
            self._counts[gap - size] += 1
        return bin_id, self.capacity - gap


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    capacity: int,
    end_id: int,
    id_type: str,
    pools: int,
) -> Iterator[Sequence]:
    for batch in split_text_batches(batches):
        encoded = get_encoder(definition.value).encode(batch["text"])
        doc_lengths = np.array([len(ids) + 1 for ids in encoded])
        ids = np.insert(
            np.concatenate(encoded), np.cumsum(doc_lengths - 1), end_id
        ).astype(id_type)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        stops = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(stops - capacity, 0)
        pool_ids = (
            combine(batch["lot"].to_numpy().view(np.uint64)[doc_indices], piece_indices)
            % pools
        )
        yield batch["doc_id"].take(
            doc_indices
        ), piece_indices, starts, stops - starts, _to_binary_array(
            ids, stops - starts
        ), pool_ids


def _assign_sequences(
    batches: Iterator[pa.RecordBatch], capacity: int, open_early: bool, id_type: str
) -> Iterator[Sequence]:
    current_pool = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for pool, length in zip(batch["pool"].to_pylist(), batch["length"].to_pylist()):
            if pool != current_pool:
                current_pool = pool
                packer = BinPacker(capacity, open_early)
            bin_id, offset = packer.place(length)
            sequence_ids.append(pool << 32 | bin_id)
            offsets.append(offset)
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type).astype("<u4")
        yield *batch.columns[:4], _to_binary_array(
            ids, batch["length"].to_numpy()
        ), sequence_ids, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    pool_bytes: int = 32 << 20,
    open_early: bool = False,
) -> DataFrame:
    """Pack documents, returning `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset` per piece.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than `capacity`
    are split, and every piece but the first is full. `ids` holds little-endian 32-bit integers.
    `tokenizer_path` points to a `tokenizers` library file on any storage that Spark can read.

    Pieces are hash-partitioned into pools of about `pool_bytes` of text, and each pool is packed in one
    streaming pass, longest piece first. A new sequence is opened only when a piece fits no existing one.
    With `open_early`, one is also opened if that gives a lower sum of squares, as in the online
    algorithm; on sorted pieces this uses slightly more sequences.

    A null or empty text yields a single one-token piece. Every row is packed, even if its id is null or
    duplicated. Pieces of equal length are placed in id order. Other input columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    definition = read_text(spark, tokenizer_path)
    # Shuffle token ids as 16-bit integers when they fit.
    id_type = (
        "<u2"
        if max(get_encoder(definition).vocabulary_size - 1, end_id) < 1 << 16
        else "<u4"
    )
    text_bytes, ids_are_unique = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1),
        F.count("*") == F.count_distinct("doc_id"),
    ).first()
    pools = math.ceil((text_bytes or 1) / pool_bytes)
    # Hashing document ids assigns pools deterministically, but duplicate ids would cause skew.
    partition_hash = F.xxhash64(
        "doc_id" if ids_are_unique else F.monotonically_increasing_id()
    )

    broadcast_definition = spark.sparkContext.broadcast(definition)
    pieces_df = map_partitions(
        docs.select(F.col("doc_id").cast("long"), "text", partition_hash.alias("lot")),
        partial(
            _tokenize_and_split,
            definition=broadcast_definition,
            capacity=capacity,
            end_id=end_id,
            id_type=id_type,
            pools=pools,
        ),
        f"{_PIECE_SCHEMA}, pool int",
    )
    if not ids_are_unique:
        pieces_df = checkpoint(pieces_df)
    num_partitions = min(pools, parallelism(spark))
    sorted_df = pieces_df.repartitionById(
        num_partitions, F.col("pool") % num_partitions
    ).sortWithinPartitions("pool", F.desc("length"), "doc_id", "piece", "ids")
    return map_partitions(
        sorted_df,
        partial(
            _assign_sequences, capacity=capacity, open_early=open_early, id_type=id_type
        ),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence, with `ids`, `doc_ids` and `lengths` in offset order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
