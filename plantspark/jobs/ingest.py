"""Ingestion of unparsed readings. Malformed records go to a quarantine table and never fail a load."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.operators.dedup import keep_first
from plantspark.operators.tables import union_by_name
from plantspark.sources.layers import Layer
from plantspark.sources.logger_lines import parse_logger_lines
from plantspark.sources.messages import parse_messages
from plantspark.sources.scratch import materialize, scratch_scope


class IngestResult(NamedTuple):
    """The result of a load: typed records that parsed, and malformed records with their raw text."""

    readable: DataFrame
    quarantined: DataFrame

    @classmethod
    def of(
        cls, parsed_df: DataFrame, source_columns: list[str], text_col: str
    ) -> IngestResult:
        """Split records into readable and quarantined, materializing first so each is parsed only once."""
        records_df = materialize(
            parsed_df.withColumn(text_col, F.when(F.col("malformed"), F.col(text_col)))
        )
        return cls(
            records_df.filter("NOT malformed").drop(text_col, "malformed"),
            records_df.filter("malformed").select(*source_columns),
        )

    def save(self, layer: Layer, name: str) -> IngestResult:
        """Overwrite the tables `<name>` and `<name>_quarantine` and publish them together."""
        with layer.publishing() as staging:
            return IngestResult(
                staging.write(name, self.readable),
                staging.write(f"{name}_quarantine", self.quarantined),
            )

    def all_records(self) -> DataFrame:
        """Union readable and quarantined records, using the readable schema plus a `malformed` flag."""
        flagged_dfs = [
            self.readable.withColumn("malformed", F.lit(False)),
            self.quarantined.withColumn("malformed", F.lit(True)),
        ]
        return union_by_name(flagged_dfs).select(*self.readable.columns, "malformed")


def ingest_logger_lines(lines_df: DataFrame, bronze: Layer) -> IngestResult:
    """Parse lines of logger files into the table `logger_readings`."""
    with scratch_scope(bronze.spark):
        result = IngestResult.of(
            parse_logger_lines(lines_df), lines_df.columns, "raw_text"
        )
        return result.save(bronze, "logger_readings")


def parse_unique_messages(messages_df: DataFrame) -> IngestResult:
    """Deduplicate redelivered gateway messages by `message_seq`, then parse them."""
    deduped_df = keep_first(messages_df, ["message_seq"], "received_at")
    return IngestResult.of(parse_messages(deduped_df), messages_df.columns, "payload")


def ingest_messages(messages_df: DataFrame, bronze: Layer) -> IngestResult:
    """Parse gateway messages into the table `gateway_readings`."""
    with scratch_scope(bronze.spark):
        return parse_unique_messages(messages_df).save(bronze, "gateway_readings")
