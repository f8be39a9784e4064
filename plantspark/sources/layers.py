"""Bronze, silver and gold layers: folders of Parquet tables that are read and overwritten by name."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from plantspark.sources import files
from plantspark.sources.store import Table, TableStore

# Source identifier recorded in commits made by batch jobs.
_BATCH_STORE = "batch"


@dataclass(frozen=True)
class Layer:
    """A data lake layer, stored as one folder of tables.

    Batch jobs and the scheduled job keep all their tables in one store at the folder root, and cannot
    share it. A merge or streaming job keeps its table in the store `<name>`. `read` supports all of these,
    as well as plain Parquet exported or copied to `<name>.parquet`.
    """

    spark: SparkSession
    folder: str
    _in_progress: TableStore | None = None
    _snapshot: TableStore | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def store(self, name: str) -> TableStore:
        if files.exists(self.spark, self.path(name)) or name in TableStore(
            self.spark, self.folder
        ):
            raise FileExistsError(
                f"{name} in {self.folder} belongs to another kind of job"
            )
        return TableStore(self.spark, f"{self.folder}/{name}")

    def shared_store(self) -> TableStore:
        """Return a single store for merges into all the layer's tables, so they commit atomically."""
        store = TableStore(self.spark, self.folder)
        if store.has_applied(_BATCH_STORE) or files.glob_paths(
            self.spark, f"{self.folder}/{{*.parquet,*/_commits}}"
        ):
            raise FileExistsError(f"{self.folder} belongs to another kind of job")
        return store

    def batch_store(self) -> TableStore:
        """Return the store that batch jobs use to overwrite the layer's tables."""
        store = TableStore(self.spark, self.folder)
        if store.tables and not store.has_applied(_BATCH_STORE):
            raise FileExistsError(f"{self.folder} is kept by the scheduled job")
        return store

    @contextmanager
    def publishing(self) -> Iterator[Layer]:
        """Yield the layer in a transaction that commits all its writes atomically if the block succeeds."""
        if self._in_progress is not None:
            yield self
            return
        store = self.batch_store()
        with store.commit(_BATCH_STORE):
            yield replace(self, _in_progress=store)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition: str | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Overwrite a table, partitioned by the `partition` column, and return the saved table.

        The previous version stays readable until the write completes, so it can be an input to `df`.
        Set `clustered` to skip the shuffle when each task already holds only a few partition values.
        """
        if files.exists(self.spark, f"{self.folder}/{name}/_commits"):
            raise FileExistsError(
                f"{name} in {self.folder} is kept up to date by merges"
            )
        with self.publishing() as layer:
            return layer._in_progress.overwrite(
                Table(name, partition=partition), df, clustered
            )

    def retire(self, name: str) -> None:
        """Drop a batch table that the latest run did not rebuild, without deleting its files."""
        with self.publishing() as layer:
            layer._in_progress.drop(name)

    def read(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it is missing, dropped or only partially written."""
        store = self._snapshot or TableStore(self.spark, self.folder)
        if name in store or name in (
            store := TableStore(self.spark, f"{self.folder}/{name}")
        ):
            return store.read(name)
        return (
            self.spark.read.parquet(self.path(name))
            if files.is_complete(self.spark, self.path(name))
            else None
        )

    def require(self, name: str) -> DataFrame:
        """Read a table, raising `FileNotFoundError` if it is unavailable."""
        if (df := self.read(name)) is None:
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return df


def snapshot(*layers: Layer) -> list[Layer]:
    """Return a consistent point-in-time snapshot of the layers, so successive reads see tables from the same run.

    This covers tables published by batch jobs and the scheduled job. Merges and streams commit independently.
    """
    while True:
        stores = [TableStore(layer.spark, layer.folder) for layer in layers]
        if all(store.is_current() for store in stores):
            return [
                replace(layer, _snapshot=store) for layer, store in zip(layers, stores)
            ]


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers under one output folder."""

    spark: SparkSession
    folder: str

    @property
    def bronze(self) -> Layer:
        return Layer(self.spark, f"{self.folder}/bronze")

    @property
    def silver(self) -> Layer:
        return Layer(self.spark, f"{self.folder}/silver")

    @property
    def gold(self) -> Layer:
        return Layer(self.spark, f"{self.folder}/gold")

    @contextmanager
    def publishing(self) -> Iterator[tuple[Layer, Layer]]:
        """Yield silver and gold in one transaction that commits writes to both atomically if the block succeeds."""
        silver_store = self.silver.batch_store()
        gold_store = self.gold.batch_store()
        with silver_store.commit(_BATCH_STORE, along=[gold_store]):
            yield replace(self.silver, _in_progress=silver_store), replace(
                self.gold, _in_progress=gold_store
            )
