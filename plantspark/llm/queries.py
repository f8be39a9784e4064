"""Queries that run each corpus operator on a directory of Parquet tables and return a compact report."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantspark.llm import (
    archive_reader,
    archive_writer,
    class_language_model,
    decontamination,
    filter_audit,
    html_extraction,
    language_id,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    toxicity,
    whitening,
)
from plantspark.llm.page_examples import example_pages
from plantspark.sources.scratch import scratch_path

# DuckDB reference query for `repeated_passages`. Not designed to scale.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
spans AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, size = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM spans),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# Reference query for `filter_interactions`. Evaluates every document under every filter permutation.
FILTER_INTERACTIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
marks AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
judged AS (
    SELECT part, good, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(min(doc_id) OVER (PARTITION BY body) < doc_id, 'E', '')) AS fails
    FROM split LEFT JOIN marks USING (doc_id)
),
spellings AS (
    SELECT [chr(65 + (number // place % 5)::INT) FOR place IN [625, 125, 25, 5, 1]] AS letters
    FROM range(3125) AS numbers (number)
),
steps AS (
    SELECT array_to_string(letters, '') AS filter_order, unnest(range(1, 6))::INT AS step, unnest(letters) AS filter
    FROM spellings WHERE len(list_distinct(letters)) = 5
),
followed AS (
    SELECT *, contains(fails, filter) AS fails_here, translate(fails, left(filter_order, step - 1), '') != fails AS gone
    FROM judged, steps
),
counted AS (
    SELECT part, filter_order, step, filter,
        count(*) FILTER (NOT gone AND NOT fails_here) AS kept,
        count(*) FILTER (NOT gone AND fails_here) AS removed,
        count(*) FILTER (gone AND fails_here) AS redundant,
        count(*) FILTER (fails = filter) AS unique_fails,
        count(*) FILTER (NOT gone AND fails_here AND good) AS good_lost,
        count(*) FILTER (NOT gone AND fails_here AND toxic) AS toxic_lost
    FROM followed GROUP BY ALL
)
SELECT * EXCLUDE (filter), (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley FROM counted
"""

# Reference query for `archived_pages`, assuming a lossless round trip.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
judged AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), NULL) AS first FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first < page_id, 'revisit', 'response') AS record_type,
    if(first < page_id, first, NULL) AS refers_to
FROM judged
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the URI of the byte-level tokenizer file in the local TOKENIZER_DIR directory."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], 'byte_bpe_50k.json').resolve()}"


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return a boolean column flagging rows whose id hashes to the fold excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents, and report each document's word counts and remaining text digest."""
    deduplicated = substring_dedup.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics and whether it is kept after per-source boilerplate removal."""
    flagged = quality_rules.apply_rules(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return flagged.select(
        "doc_id", *count_cols, "base_failed", "kept", "n_removed_words"
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class bigram model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=10, fold=0)
    model = class_language_model.fit(docs.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return class_language_model.score(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by best compression, and flag low-margin predictions as rejected."""
    docs = read_table(spark, data_dir, "documents")
    scored = language_id.identify_language(
        docs, language_id.fit(docs.filter(~held_out()))
    )
    return scored.select(
        "doc_id",
        held_out(),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score(docs, toxicity.fit(docs, training_labels(spark, data_dir)))
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        "offending",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a packed 1024-token sequence and a checksum of its token ids."""
    chunks = packing.pack_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content. The table is unlabelled, so the model is trained on synthetic pages."""
    extracted = html_extraction.extract(
        read_table(spark, data_dir, "pages"), html_extraction.fit(example_pages(spark))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and match details."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contamination(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "matched_words", "first_hit"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being of good quality."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier.score(
        docs, quality_classifier.fit(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", held_out(), "score", F.col("good").cast("int").alias("predicted")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and removed documents, and removals by label, per language, ordering of five filters and step."""
    flags = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    flagged = filter_audit.flag_failures(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    report = filter_audit.audit_filters(
        flagged.join(
            labels.agg(*(F.bool_or(flag).alias(name) for name, flag in flags.items())),
            "doc_id",
            "left",
        ),
        dict(zip("ABCDE", filter_audit.FILTER_NAMES)),
        part=F.coalesce("lang", F.lit("")),
        tracked={f"{name}_lost": name for name in flags},
        separator="",
    )
    count_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )
    return report.select("part", "filter_order", "step", *count_cols)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 32 whitened components of each valid fixed-point vector, one per row, with fit diagnostics."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    vectors = whitening.to_fixed_point(embeddings, scale=64, offset=1_000_000)
    model = whitening.fit(vectors, components=32)
    component_index = F.col("place")
    return (
        whitening.whiten(vectors, model)
        .withColumn("deviation", F.col("deviation").try_cast("long"))
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (component_index + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.lit(model.explained)[component_index].alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back, and report each record's payload size, digest and revisit status."""
    archive_dir = scratch_path(spark, "archives")
    archive_writer.write_packages(read_table(spark, data_dir, "pages"), archive_dir)
    records = archive_reader.read_records(archive_reader.read_index(spark, archive_dir))
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256).alias("payload_digest")
    return records.select(
        "page_id", size.alias("payload_bytes"), digest, "record_type", "refers_to"
    )
