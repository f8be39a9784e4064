"""Rule-based quality filtering: per-document thresholds and per-host boilerplate line removal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.llm import text_statistics as statistics
from plantspark.llm.arrays import combine, lengths_to_offsets, segment_sums
from plantspark.llm.frames import with_arrow_columns, document_key, look_up
from plantspark.llm.words import TokenizedBatch
from plantspark.sources.scratch import materialize


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `apply_rules`.

    A line is boilerplate on a host if it appears in more than `max_line_documents` of its documents.
    On a small host, it only needs to appear in more than `max_line_share` of them, and in at least
    `min_line_documents`. A document fails the boilerplate check if boilerplate makes up more than
    `max_removed_share` of its words, or if fewer than `min_words` remain after removal.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_line_documents: int = 20
    max_line_share: float = 0.01
    min_line_documents: int = 4
    max_removed_share: float = 0.5


def _base_statistics(texts: pa.Array) -> Sequence:
    words = TokenizedBatch(texts)
    return (
        words.counts,
        statistics.count_bytes(words, statistics.WORD_CHARACTERS),
        statistics.count_bytes(words, statistics.SYMBOLS),
        statistics.Lines(texts).duplicates(),
        statistics.count_repeated_words(words),
    )


def _hash_lines(texts: pa.Array) -> Sequence:
    lines = statistics.Lines(texts)
    words = TokenizedBatch.folded(
        pc.replace_substring_regex(lines.texts, "[0-9]+", "0")
    )
    positions = np.arange(len(words)) - words.offsets[words.owners]
    hashes = segment_sums(
        combine(words.hashes, positions), words.offsets, np.uint64
    ).view(np.int64)
    structs = pa.StructArray.from_arrays(
        [hashes, lines.numbers, lines.word_counts], ["line", "number", "words"]
    )
    return [pa.ListArray.from_arrays(lengths_to_offsets(lines.counts), structs)]


def _find_boilerplate_lines(hashed_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `host` and `line` hash of lines above the thresholds. Both counts use map-side aggregation."""
    doc_count = F.count_distinct("version")
    line_counts = (
        hashed_docs.select(
            "host", "version", F.explode(F.array_distinct("lines.line")).alias("line")
        )
        .groupBy("host", "line")
        .agg(doc_count.alias("holders"))
        .filter(
            F.col("holders")
            >= min(rules.min_line_documents, rules.max_line_documents + 1)
        )
    )
    host_counts = materialize(
        hashed_docs.groupBy("host").agg(doc_count.alias("documents"))
    )
    threshold = F.least(
        F.lit(rules.max_line_documents), rules.max_line_share * F.col("documents")
    )
    boilerplate = look_up(line_counts, host_counts, {"host": F.col("host")}).filter(
        F.col("holders") > threshold
    )
    return materialize(boilerplate.select("host", "line", "holders"))


def apply_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Check each document against the quality thresholds and remove its host's boilerplate lines.

    Line matching ignores case, punctuation and whitespace, and treats all numbers as equal. Document
    frequency counts distinct texts, so duplicate texts and rows do not turn their lines into boilerplate.

    Adds:
    - `n_words`, `word_chars`, `n_symbols` (characters in `#*$%&|<>`), `n_dup_lines` (duplicates of an
      earlier line) and `n_repeat_words` (words in repeated trigrams);
    - `base_failed`: too short or too repetitive;
    - `removed_lines` (zero-based), `n_removed_words` and `clean_text`, the text without those lines;
    - `kept`: passed both the base and boilerplate checks.

    Null and empty texts have zero counts and fail. Null hosts are grouped as one host. Ids may be null or
    duplicated. A count or share exactly at its threshold passes. Texts are shuffled only if they are used.
    """
    join_key = {**document_key(), "host": F.col(host)}
    hashed_docs = with_arrow_columns(
        docs.select("text", *(column.alias(name) for name, column in join_key.items())),
        _hash_lines,
        "lines array<struct<line: long, number: int, words: int>>",
    )
    hashed_docs = materialize(hashed_docs.drop("text"))
    lines = hashed_docs.select(*join_key, F.inline("lines"))
    removals = (
        look_up(
            lines,
            _find_boilerplate_lines(hashed_docs, rules),
            {"host": F.col("host"), "line": F.col("line")},
        )
        .filter(F.col("holders").isNotNull())
        .groupBy(*join_key)
        .agg(F.sort_array(F.collect_set(F.struct("number", "words"))).alias("lines"))
        .select(
            *join_key,
            F.col("lines.number").alias("removed_lines"),
            F.aggregate(
                "lines.words", F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("n_removed_words"),
        )
    )
    docs_with_stats = with_arrow_columns(
        docs,
        _base_statistics,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long",
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        F.col("n_repeat_words") > rules.max_repeat_share * n_words
    )
    boilerplate_failed = (n_words - n_removed < rules.min_words) | (
        n_removed > rules.max_removed_share * n_words
    )
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))

    def strip_boilerplate(text_lines):
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: text_lines[index]), "\n"
        )

    clean_text = F.transform(F.array(F.split("text", "\n")), strip_boilerplate)[0]
    return look_up(docs_with_stats, removals, join_key).withColumns(
        {
            "base_failed": base_failed,
            "removed_lines": removed_lines,
            "n_removed_words": n_removed,
            "clean_text": F.when(n_removed > 0, clean_text).otherwise(F.col("text")),
            "kept": ~base_failed & ~boilerplate_failed,
        }
    )
