"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.tables import table

SYLLABLES = "ka lo mi ne ru sa ti vo ze bu da fe go hi ju".split()


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate `num_words` synthetic words in eight-word sentences."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\0 nul\0 \x1c\x85\xa0 no break",
    "İstanbul ẞ Σίσυφος 😀 汉字 é",
    "x" * 100_000,
    generate_text("long", 200_000),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` ordered by `doc_id`, as plain values for one column or tuples for several."""
    sorted_rows = sorted(df.select("doc_id", *columns).collect())
    return [row[1] if len(columns) == 1 else row[1:] for row in sorted_rows]


def run_duckdb_query(folder: Path, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `folder`. Each table may be a file or a directory."""
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()
