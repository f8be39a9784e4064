"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import zip_longest
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plantspark.config import DEFAULT_CONFIG, PlantConfig
from plantspark.sources.feeds import Feed, require_arrival
from plantspark.sources.layers import Layer
from plantspark.sources.scratch import PARQUET_CODEC
from plantspark.sources.store import Table

_SOURCE = "stream"

# Small row groups allow high read parallelism even when only a few tasks wrote the files.
_ROW_GROUP_BYTES = 2 << 20


class StreamJob(ABC):
    """Incrementally maintains one output table from streams of `feeds`.

    Plant data can arrive days late and must not be dropped, so there is no watermark. Unbounded
    state is therefore kept in date-partitioned tables instead of Spark's state store, and each
    micro-batch reads only the dates it affects. Each micro-batch is committed together with its
    batch ID, so reprocessing it after a restart is idempotent.
    """

    table: ClassVar[Table]
    feeds: ClassVar[tuple[Feed, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, layer: Layer, config: PlantConfig = DEFAULT_CONFIG) -> None:
        self.store = layer.store(self.table.name)
        self.config = config

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `merge`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def merge(self, batch_df: DataFrame) -> None:
        """Write one micro-batch of the transformed stream to the store. Runs inside a commit."""

    def result(self) -> DataFrame:
        """Read the output table."""
        return self.store.read(self.table.name)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with one input stream per feed.

        `every` is a trigger interval such as "30 seconds". If omitted, process the available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*map(require_arrival, streams, self.feeds))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit_once)
            .option("checkpointLocation", f"{self.store.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def follow(
        self, landing_dir: str, every: str | None = None, **source_options: object
    ) -> StreamingQuery:
        """Stream the Parquet files that land in `<landing_dir>/<feed name>`.

        Options such as `maxBytesPerTrigger` are passed to Spark's file source.
        """
        reader = self.store.spark.readStream.options(**source_options)
        # Use a glob pattern so the path does not have to exist before the feed's first files arrive.
        streams = [
            reader.schema(feed.schema).parquet(f"{landing_dir}/{{{feed.name}}}")
            for feed in self.feeds
        ]
        return self.start(*streams, every=every)

    def replay(self, landing_dir: str, *feed_batches: Sequence[DataFrame]) -> DataFrame:
        """Backfill historical data by repeatedly landing the next batch of each feed and processing the new files."""
        for batches in zip_longest(*feed_batches):
            for feed, batch_df in zip(self.feeds, batches, strict=True):
                if batch_df is not None:
                    writer = batch_df.write.option(
                        "parquet.block.size", _ROW_GROUP_BYTES
                    )
                    writer.mode("append").parquet(
                        f"{landing_dir}/{feed.name}", compression=PARQUET_CODEC
                    )
            self.follow(landing_dir).awaitTermination()
        return self.result()

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.has_applied(_SOURCE, batch_id):
            # Force evaluation with a no-op write, since Spark only commits a batch's state if its rows are computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.commit(_SOURCE, batch_id):
            self.merge(batch_df)
