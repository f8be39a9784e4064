"""Substring deduplication: uses recompression to find and remove passages that occur in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.llm.arrays import mix64, concat_ranges, find_runs
from plantspark.llm.frames import (
    with_arrow_columns,
    document_key,
    look_up,
    split_text_batches,
    temp_column_name,
)
from plantspark.llm.occurrences import OCCURRENCE_DTYPE, find_matching_spans
from plantspark.llm.recompression import top_symbols
from plantspark.llm.words import WHITE_SPACE, TokenizedBatch


def _build_occurrences(
    batch: pa.RecordBatch, words: TokenizedBatch, starts: np.ndarray
) -> np.ndarray:
    occurrences = np.zeros(len(starts), OCCURRENCE_DTYPE)
    row_indices = words.owners[starts]
    occurrences["doc_id"] = batch["doc_id"].to_numpy()[row_indices]
    occurrences["version"] = batch["version"].to_numpy()[row_indices]
    occurrences["start"] = starts - words.offsets[row_indices]
    return occurrences


def _top_symbol_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    """Yield an occurrence for each run of consecutive windows sharing a top symbol, keyed by that symbol."""
    for batch in split_text_batches(batches):
        words = TokenizedBatch(batch["text"])
        starts = words.window_starts(window)
        symbols = top_symbols(words.hashes, window)[starts]
        run_starts, run_lengths = find_runs(symbols, words.owners[starts])
        occurrences = _build_occurrences(batch, words, starts[run_starts])
        occurrences["key"], occurrences["length"] = (
            mix64(symbols[run_starts]),
            run_lengths,
        )
        yield occurrences


def _hash_candidate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    """Yield an occurrence for each window starting in a candidate span, keyed by a digest of its words."""
    for batch in split_text_batches(batches):
        words = TokenizedBatch(batch["text"])
        span_starts, span_stops = (
            batch[name].flatten().to_numpy() for name in ("starts", "stops")
        )
        row_offsets = np.repeat(
            words.offsets[:-1], batch["starts"].value_lengths().to_numpy()
        )
        starts = concat_ranges(row_offsets + span_starts, span_stops - span_starts)
        digests = b"".join(
            map(xxhash.xxh3_128_digest, words.phrases(starts, starts + window))
        )
        occurrences = _build_occurrences(batch, words, starts)
        occurrences["key"], occurrences["key_rest"] = (
            np.frombuffer(digests, "<u8").reshape(-1, 2).T
        )
        occurrences["length"] = 1
        yield occurrences


def _remove_windows(
    texts: pa.Array, starts: pa.Array, stops: pa.Array, window: int
) -> Sequence:
    words = TokenizedBatch(texts)
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    removed_counts = np.zeros(len(texts), np.int64)
    for row, (span_starts, span_stops) in enumerate(
        zip(starts.to_pylist(), stops.to_pylist())
    ):
        if span_starts is None:
            continue
        word_starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
        position = words.text_offsets[row]
        text_end = words.text_offsets[row + 1] - 1
        segments, removed_end = [], 0
        for start, stop in zip(span_starts, span_stops):
            start = max(start, removed_end)
            removed_end = stop + window - 1
            removed_counts[row] += removed_end - start
            segments.append(words.data[position : word_starts[start]])
            position = (
                word_starts[removed_end] if removed_end < len(word_starts) else text_end
            )
        tail = words.data[position:text_end]
        cleaned_texts[row] = (
            b"".join(segments) + tail
            if tail
            else b"".join(segments).rstrip(WHITE_SPACE)
        )
    return pa.array(cleaned_texts, pa.binary()), words.counts, removed_counts


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from `text` every word in a window that also occurs in a document with a smaller id.

    A window is `window` consecutive words, split on ASCII whitespace and compared without
    normalization. Windows are matched against the original input, before any removal. Adds the
    `n_words` and `n_removed` columns, and preserves whitespace in the remaining text.

    1. Recompression assigns each window a top symbol that is the same wherever the window occurs.
       One shuffle of these symbols finds all candidate duplicate spans.
    2. A second shuffle verifies only the candidate windows, using digests of at least 96 bits.

    Texts that are null, empty or shorter than a window are unchanged, and duplicates within a single
    document are kept. Rows with the same id are not deduplicated against each other. Rows with a
    null id are unchanged and excluded from matching. Extra columns are shuffled with the text, so
    select only the required columns first.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    text_bytes, has_duplicate_ids = docs.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)),
        F.count("doc_id") > F.count_distinct("doc_id"),
    ).first()
    # When ids are unique, use a constant version, which takes no space in the shuffles.
    join_key = (
        document_key()
        if has_duplicate_ids
        else {"doc_id": F.col("doc_id").cast("long")}
    )
    doc_cols = [
        join_key["doc_id"].alias("doc_id"),
        join_key.get("version", F.lit(0)).alias("version"),
        "text",
    ]
    starts_col = temp_column_name()
    stops_col = temp_column_name()

    def join_spans(spans: DataFrame) -> DataFrame:
        span_bounds = spans.select(
            *join_key,
            F.col("starts").alias(starts_col),
            F.col("stops").alias(stops_col),
        )
        return look_up(docs, span_bounds, join_key)

    candidate_spans = find_matching_spans(
        docs.filter(F.col("doc_id").isNotNull()).select(*doc_cols),
        partial(_top_symbol_runs, window=window),
        text_bytes,
        earlier_only=False,
    )
    # Keep all columns in use after both joins so that Spark shuffles the documents only once.
    candidate_docs = join_spans(candidate_spans).filter(F.col(starts_col).isNotNull())
    required_cols = [
        *doc_cols,
        F.col(starts_col).alias("starts"),
        F.col(stops_col).alias("stops"),
    ]
    col_names = [
        *candidate_docs.select(required_cols).columns,
        *(temp_column_name() for _ in candidate_docs.columns),
    ]
    duplicate_spans = find_matching_spans(
        candidate_docs.select(*required_cols, "*").toDF(*col_names),
        partial(_hash_candidate_windows, window=window),
        text_bytes,
        earlier_only=True,
    )
    remove_fn = partial(_remove_windows, window=window)
    schema = "text string, n_words long, n_removed long"
    return with_arrow_columns(
        join_spans(duplicate_spans), remove_fn, schema, ["text", starts_col, stops_col]
    ).drop(starts_col, stops_col)
