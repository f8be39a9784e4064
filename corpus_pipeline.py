"""Turns a folder of raw documents into packed training sequences.

The folder holds the Parquet tables `documents`, `labels` and `benchmark`. Each stage takes the
session, the previous stage's output, and that folder. All stages but the last preserve the input
columns, regardless of their names. Texts are never truncated, and empty input produces empty
output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantspark import build_session
from plantspark.llm import decontamination, packing, simhash, substring_dedup, toxicity
from plantspark.llm.queries import default_tokenizer, read_table, training_labels
from plantspark.sources.scratch import materialize


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except `doc_id` and `text` to avoid collisions with operator output columns."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"rest_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    A score equal to the threshold counts as toxic. Null text is scored as an empty string, and each
    row is scored independently, regardless of its id.
    """
    model = toxicity.fit(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return _restore_columns(
        toxicity.score(_alias_passthrough_columns(docs), model).filter(~F.col("toxic")),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null, empty and blank texts form one cluster. Duplicate rows are reduced to one, and a null id is
    kept only if its cluster has no non-null id.
    """
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, update `n_chars`, and drop documents left empty.

    Null and empty texts pass through unchanged. Rows that share an id are not deduplicated against
    each other, and rows with a null id are excluded from matching.
    """
    deduped_df = substring_dedup.remove_repeats(
        _alias_passthrough_columns(docs), window=13
    )
    retained_df = _restore_columns(
        deduped_df.filter(
            (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
        ),
        docs,
    )
    if "n_chars" not in docs.columns:
        return retained_df
    return retained_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a passage from the benchmark in `sf_dir`.

    Any match counts as contamination, however short the benchmark item. Null and empty texts are
    kept, and each row is checked independently, regardless of its id.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.flag_contamination(
        _alias_passthrough_columns(docs), benchmark_df, min_words=1
    )
    return _restore_columns(flagged_df.filter(~F.col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 1024-token sequence.

    Null or empty text yields only the end token. Every row is packed, even with a null or duplicate id.
    """
    return packing.pack_documents(docs, default_tokenizer(), capacity=1024).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args()
    packing.assemble_sequences(
        run(build_session(args.master), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
