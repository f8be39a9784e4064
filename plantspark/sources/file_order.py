"""Generate `ingest_seq` for feeds that lack it, ordering by file path and then by position within the file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.operators.prefix import prefix_sums
from plantspark.operators.tables import quoted
from plantspark.sources.deliveries import decode_uri
from plantspark.sources.feeds import INGEST_SEQ
from plantspark.sources.scratch import materialize


class FileOrder:
    """Allocates each file a range of sequence numbers between `start` (inclusive) and `end` (exclusive).

    `file_sizes` has each file's `uri` and `size`, an upper bound on its row positions. Sequence numbers
    therefore grow with data volume and cannot be exhausted by a large file count.
    """

    def __init__(self, file_sizes: DataFrame, start: int = 0) -> None:
        offsets_df, self.end = prefix_sums(
            file_sizes.withColumn("path", decode_uri(F.col("uri"))),
            "path",
            "size",
            start,
        )
        self.starts = materialize(offsets_df.select("uri", "before"))

    def number(self, df: DataFrame, position: Column) -> DataFrame:
        """Add `ingest_seq` to rows read directly from these files, given each row's increasing `position` in its file."""
        row_struct = F.struct(*map(quoted, df.columns))
        indexed_df = df.select(row_struct, "_metadata.file_path", position).toDF(
            "row", "uri", "place"
        )
        return indexed_df.join(self.starts, "uri", "left").selectExpr(
            f"before + place AS {INGEST_SEQ}", "row.*"
        )
