"""A full-text index of work orders, for finding past repairs similar to a problem.

Matches are ranked by BM25 (Robertson and Zaragoza, 2009). Each includes its line's order count and
average duration for that kind of work, which an engineer or an assistant can use for planning.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantspark.functions.hashing import row_hash
from plantspark.operators.tables import join_condition, union_by_name
from plantspark.session import parallelism
from plantspark.sources.feeds import MAINTENANCE
from plantspark.sources.layers import Layer
from plantspark.sources.scratch import materialize

# Standard BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
_BM25_K1 = 1.2
_BM25_B = 0.75

# A pattern for combining accents, and a map from precomposed lower-case letters to their base letters.
_ACCENTS = "[\u0300-\u036f]+"
_ACCENT_FOLDING_MAP = {
    letter: parts[0]
    for letter in filter(str.islower, map(chr, range(0xC0, 0x2000)))
    if re.fullmatch(f".{_ACCENTS}", parts := unicodedata.normalize("NFD", letter))
}

# A posting list is keyed by its search scope (one line or the whole fleet) and its term.
_POSTING_LIST_KEYS = ["scope", "term"]

_RESULT_COLUMNS = (
    "work_order_id",
    "start_timestamp",
    "maintenance_type",
    "failure_category",
    "duration_hr",
    "resolution_note",
    "orders_of_kind",
    "typical_duration_hr",
)


def _words(text: Column) -> Column:
    """Tokenise text, folding case and accents so that terms match however an accent was typed or encoded."""
    folded = F.translate(
        F.lower(text),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return F.regexp_extract_all(
        F.regexp_replace(folded, _ACCENTS, ""), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _document_text() -> Column:
    return F.concat_ws(" ", "maintenance_type", "failure_category", "resolution_note")


def build_index(work_orders: DataFrame, index: Layer) -> None:
    """Index the full text of the type, category and note of each distinct silver work order."""
    with index.publishing() as staging:
        documents = staging.write("documents", _build_documents(work_orders))
        # Sort by term so that a search can skip the pages that contain none of its terms.
        staging.write(
            "postings", _build_postings(documents).sortWithinPartitions("term")
        )


def _build_documents(work_orders: DataFrame) -> DataFrame:
    group_keys = ["line_id", "maintenance_type", "failure_category"]
    orders = work_orders.select(*MAINTENANCE.columns, "_is_valid").distinct()
    history = orders.groupBy(*group_keys).agg(
        F.count("*").alias("orders_of_kind"),
        F.expr("avg(if(_is_valid, duration_hr, NULL)) AS typical_duration_hr"),
    )
    return (
        orders.withColumn("doc_id", row_hash(orders, list(MAINTENANCE.columns)))
        .alias("orders")
        .join(
            materialize(history).alias("history"),
            join_condition("orders", "history", group_keys),
        )
        .select("orders.*", "orders_of_kind", "typical_duration_hr")
        .withColumn("length", F.size(_words(_document_text())))
    )


def _build_postings(documents: DataFrame) -> DataFrame:
    """Return one row per document and term, with the term's BM25 weight in that document."""
    doc_count, mean_length = documents.select(
        F.count("*"), F.zeroifnull(F.avg("length"))
    ).first()
    idf = f"ln(1 + ({doc_count} - holders + 0.5D) / (holders + 0.5D))"
    length_norm = f"{_BM25_K1} * (1 - {_BM25_B} + {_BM25_B} * length / {mean_length}D)"
    doc_columns = ["doc_id", "line_id", "start_timestamp"]
    term_frequencies = materialize(
        documents.select(
            *doc_columns, "length", F.explode(_words(_document_text())).alias("term")
        )
        .groupBy("term", *doc_columns, "length")
        .count()
    )
    doc_frequencies = materialize(
        term_frequencies.groupBy("term").agg(F.count("*").alias("holders"))
    )
    return term_frequencies.join(doc_frequencies, "term").selectExpr(
        "term",
        *doc_columns,
        f"{idf} * count * {1 + _BM25_K1} / (count + {length_norm}) AS weight",
    )


def search(index: Layer, text: str, top: int = 5) -> DataFrame:
    """Return the work orders, across all lines, that best match a problem description."""
    terms = index.spark.range(1).select(_words(F.lit(text))).first()[0]
    matches = index.require("postings").filter(F.col("term").isin(terms))
    top_matches = _top_documents(
        index, matches.withColumn("question", F.lit(text)), ["question"], top
    )
    return top_matches.select("rank", "score", "line_id", *_RESULT_COLUMNS).orderBy(
        "rank"
    )


def find_similar_repairs(index: Layer, top: int = 5) -> DataFrame:
    """For each line's latest order with a failure category, return that line's most similar earlier orders.

    There is one query per line, so each posting is matched at most once.
    """
    latest_first = Window.partitionBy("line_id").orderBy(
        F.desc("start_timestamp"), "doc_id"
    )
    query_terms = (
        index.require("documents")
        .dropna(subset=["line_id", "failure_category", "start_timestamp"])
        .withColumn("recency", F.row_number().over(latest_first))
        .filter("recency = 1")
        .select(
            "line_id",
            F.col("work_order_id").alias("problem_order_id"),
            F.col("start_timestamp").alias("problem_at"),
            F.col("doc_id").alias("question"),
            F.explode(F.array_distinct(_words(_document_text()))).alias("term"),
        )
    )
    matches = index.require("postings").join(query_terms, ["line_id", "term"])
    query_keys = ["question", "problem_order_id", "problem_at"]
    top_matches = _top_documents(
        index, matches.filter("start_timestamp < problem_at"), query_keys, top
    )
    return top_matches.select(
        "line_id", "problem_order_id", "problem_at", "rank", "score", *_RESULT_COLUMNS
    )


def answer_questions(
    index: Layer, questions: DataFrame, top: int = 5, block_rows: int = 1000
) -> DataFrame:
    """For each question in a batch, return the best-matching work orders that started before it was asked.

    `questions` has a unique `question_id`, `asked_at`, `line_id` and the text `question`. A null
    `line_id` searches the whole fleet, and a null `asked_at` the whole history. A question that shares
    no term with any eligible order, such as a null or empty one, gets one row with a null `rank`.

    MaxScore pruning (Turtle and Flood, 1995) gives the same result as exhaustive scoring. A small
    sample of orders per term first sets each question's score threshold. An order is then scored only
    if one term's weight, plus the upper bounds of all lower-ranked terms, can reach that threshold,
    so common terms produce no candidates. The remaining work is partitioned into blocks of
    `block_rows`, which does not affect the result.
    """
    scopes = F.explode(
        F.array_distinct(
            F.array(_search_scope(F.col("line_id")), _search_scope(F.lit(None)))
        )
    ).alias("scope")
    terms = F.explode(F.array_distinct(_words(F.col("question")))).alias("term")
    query_terms = questions.select(
        "question_id", "asked_at", _search_scope(F.col("line_id")).alias("scope"), terms
    )
    postings = index.require("postings").join(
        query_terms.select("term").distinct(), "term", "left_semi"
    )
    weights = postings.groupBy("doc_id").agg(
        F.expr("map_from_entries(collect_list((term, weight))) AS weights")
    )
    scoped_postings = postings.select("*", scopes).join(
        materialize(query_terms.select(*_POSTING_LIST_KEYS).distinct()),
        _POSTING_LIST_KEYS,
        "left_semi",
    )
    entries = materialize(scoped_postings.join(weights, "doc_id").drop("line_id"))

    probes = _rank_terms_by_upper_bound(query_terms, entries)
    # Sample the highest-weighted orders for a tight threshold, and the earliest so that early questions get one too.
    sort_orders = (F.desc("weight"), F.asc_nulls_last("start_timestamp"))
    ranks = (
        F.row_number().over(
            Window.partitionBy(*_POSTING_LIST_KEYS).orderBy(sort_order, "doc_id")
        )
        for sort_order in sort_orders
    )
    samples = union_by_name(
        entries.withColumn("nth", rank).filter(F.col("nth") <= 2 * top)
        for rank in ranks
    )
    sample_scores = _scored(
        probes.join(materialize(samples), _POSTING_LIST_KEYS)
    ).distinct()
    thresholds = (
        _ranked(sample_scores, ["question_id"], top)
        .filter(F.col("rank") == top)
        .select("question_id", "score")
    )

    bounded_probes = probes.join(thresholds, "question_id", "left").withColumn(
        "need", F.expr("coalesce(score, 0) - rest - 1e-5")
    )
    top_matches = _ranked(
        _scored(_candidates(bounded_probes.drop("score"), entries, block_rows)),
        ["question_id"],
        top,
    )
    results = top_matches.join(index.require("documents"), "doc_id")
    results = results.select(
        "question_id",
        "rank",
        "score",
        F.col("line_id").alias("order_line_id"),
        *_RESULT_COLUMNS,
    )
    return questions.select("question_id", "asked_at", "line_id").join(
        results, "question_id", "left"
    )


def _search_scope(line: Column) -> Column:
    return F.coalesce(F.concat(F.lit("line "), line), F.lit("fleet"))


def _rank_terms_by_upper_bound(query_terms: DataFrame, entries: DataFrame) -> DataFrame:
    """Rank each question's indexed `terms` by descending `bound`, returning the rank as `place`.

    `bound` is the maximum weight in the term's posting list, `orders` is the length of that list,
    and `rest` is the sum of the bounds of all lower-ranked terms.
    """
    posting_stats = materialize(
        entries.groupBy(*_POSTING_LIST_KEYS).agg(
            F.max("weight").alias("bound"), F.count("*").alias("orders")
        )
    )
    term_window = Window.partitionBy("question_id").orderBy(F.desc("bound"), "term")
    following_frame, full_frame = (
        term_window.rowsBetween(start, Window.unboundedFollowing)
        for start in (1, Window.unboundedPreceding)
    )
    columns = {
        "place": F.row_number().over(term_window),
        "rest": F.zeroifnull(F.sum("bound").over(following_frame)),
        "terms": F.collect_list("term").over(full_frame),
    }
    return materialize(
        query_terms.join(posting_stats, _POSTING_LIST_KEYS).withColumns(columns)
    )


def _candidates(probes: DataFrame, entries: DataFrame, block_rows: int) -> DataFrame:
    """Return the unique question-order pairs whose highest-ranked shared term has a weight of at least `need`."""
    probes = materialize(probes.filter("bound >= need"))
    block_counts = (
        F.ceil(count / block_rows) for count in (F.max("orders"), F.count("*"))
    )
    posting_stats = (
        probes.groupBy(*_POSTING_LIST_KEYS)
        .agg(F.min("need"), *block_counts)
        .toDF(*_POSTING_LIST_KEYS, "least_need", "doc_ids", "question_ids")
    )

    def salt_and_replicate(
        df: DataFrame, id_column: str, other_id_column: str
    ) -> DataFrame:
        """Hash each row to one block on its side of the join, and replicate it across the other side's blocks."""
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_id_column}s") - 1)
        ).alias(f"{other_id_column}_block")
        salted = df.select(
            "*",
            F.pmod(F.xxhash64(id_column), f"{id_column}s").alias(f"{id_column}_block"),
            other_blocks,
        )
        return salted.drop(
            *posting_stats.columns[len(_POSTING_LIST_KEYS) :]
        ).repartition(parallelism(df.sparkSession), *join_keys)

    join_keys = [*_POSTING_LIST_KEYS, "doc_id_block", "question_id_block"]
    salted_postings = salt_and_replicate(
        entries.join(posting_stats, _POSTING_LIST_KEYS).filter("weight >= least_need"),
        "doc_id",
        "question_id",
    )
    pairs = salt_and_replicate(
        probes.join(posting_stats, _POSTING_LIST_KEYS), "question_id", "doc_id"
    ).join(salted_postings, join_keys)
    return pairs.filter(
        "weight >= need AND NOT exists(slice(terms, 1, place - 1), t -> map_contains_key(weights, t))"
    )


def _scored(pairs: DataFrame) -> DataFrame:
    score = "round(aggregate(terms, 0D, (total, t) -> total + coalesce(weights[t], 0D)), 6) AS score"
    eligible_pairs = pairs.filter("asked_at IS NULL OR start_timestamp < asked_at")
    return eligible_pairs.selectExpr(
        "question_id", "doc_id", "start_timestamp AS started", score
    )


def _ranked(scores: DataFrame, question: list[str], top: int) -> DataFrame:
    """Return each question's highest-scoring documents, breaking ties by most recent start time."""
    rank_window = Window.partitionBy(*question).orderBy(
        F.desc("score"), F.desc("started"), "doc_id"
    )
    return scores.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top
    )


def _top_documents(
    index: Layer, matches: DataFrame, question: list[str], top: int
) -> DataFrame:
    by_document = matches.groupBy(
        *question, "doc_id", F.col("start_timestamp").alias("started")
    )
    scores = by_document.agg(F.round(F.sum("weight"), 6).alias("score"))
    return _ranked(scores, question, top).join(index.require("documents"), "doc_id")
