"""Tests for the filter ordering audit, using synthetic documents."""

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from plantspark.llm import filter_audit, queries
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents_df,
    generate_text,
    run_duckdb_query,
)
from tests.tables import rows, table


def expected_filter_flags(doc_id, text, corpus):
    text, words = text or "", brute_force.split_words(text)
    return (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        bool(re.search(r"[#$%&*|]", text)),
        any(
            other_id < doc_id and (other_text or "") == text
            for other_id, other_text in corpus
        ),
    )


def test_flags_match_reference_rules_at_threshold_boundaries(spark):
    boundary_texts = [
        generate_text(1, 199),
        generate_text(1, 200),
        "a b a b",
        "a A a a a",
        "ABC" + "😀" * 97,
        "ABC" + "é" * 96,
        "ÄÖÜ a|b",
    ]
    corpus = list(
        enumerate([*EDGE_CASE_TEXTS, *boundary_texts, *boundary_texts[:2], None])
    )
    flagged_df = filter_audit.flag_failures(make_documents_df(spark, corpus))
    assert collect_ordered_by_id(flagged_df, *filter_audit.FILTER_NAMES) == [
        expected_filter_flags(*row, corpus) for row in corpus
    ]


def test_flags_duplicate_only_when_same_text_has_smaller_id(spark):
    docs = make_documents_df(
        spark,
        [
            (None, "a"),
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (2, "a"),
            (None, "b"),
            (None, "b"),
            (3, "b"),
        ],
    )
    duplicates_df = filter_audit.flag_failures(docs).filter("is_copy")
    assert rows(duplicates_df.select("doc_id")) == [(2,), (2,)]


def test_audit_counts_match_brute_force_for_every_filter_order(spark):
    rng = random.Random(4)
    filter_names = ["x", "y", "z"]
    input_rows = [
        (rng.choice([1, 2, None]), *rng.choices([True, False, False, None], k=4))
        for _ in range(300)
    ]
    expected = []
    for group_key in (1, 2, None):
        group_rows = [
            ({name for name, failed in zip(filter_names, row[1:]) if failed}, row[4])
            for row in input_rows
            if row[0] == group_key
        ]

        def get_removed_labels(order, step, group_rows=group_rows):
            return [
                is_good
                for failures, is_good in group_rows
                if order[step] in failures and failures.isdisjoint(order[:step])
            ]

        for order in permutations(filter_names):
            for step, name in enumerate(order):
                n_kept = sum(
                    failures.isdisjoint(order[: step + 1]) for failures, _ in group_rows
                )
                n_redundant = sum(
                    name in failures and not failures.isdisjoint(order[:step])
                    for failures, _ in group_rows
                )
                n_exclusive = sum(failures == {name} for failures, _ in group_rows)
                shapley = sum(
                    len(get_removed_labels(other_order, other_order.index(name)))
                    for other_order in permutations(filter_names)
                )
                removed_labels = get_removed_labels(order, step)
                counts = (
                    n_kept,
                    len(removed_labels),
                    n_redundant,
                    n_exclusive,
                    shapley,
                    removed_labels.count(True),
                )
                expected.append((group_key, " > ".join(order), step + 1, name, *counts))

    input_df = table(
        spark,
        "cell bigint, part boolean, counts boolean, cells boolean, kept boolean",
        input_rows,
    )
    report_df = filter_audit.audit_filters(
        input_df,
        dict(zip(filter_names, input_df.columns[1:])),
        "cell",
        {"good_lost": "kept"},
    )
    assert rows(report_df) == sorted(expected, key=repr)


def test_audit_handles_empty_input_and_rejects_too_many_filters(spark):
    docs = make_documents_df(spark, [])
    assert filter_audit.audit_filters(
        docs, {"empty": F.isnull("text")}, "doc_id"
    ).isEmpty()
    with pytest.raises(ValueError, match="1 to 7 filters"):
        filter_audit.audit_filters(
            docs, dict.fromkeys("abcdefgh", F.lit(True)), "doc_id"
        )


def test_filter_interactions_matches_reference_sql(spark, data_root, tmp_path):
    edge_case_rows = [
        (n, text, ["xa", None, ""][n % 3])
        for n, text in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], "A # b"])
    ]
    table(
        spark, "doc_id bigint, text string, lang string", edge_case_rows
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(0, 1, None), (0, 0, 0), (3, None, 1), (None, 1, 1), (99, 1, 1)]
    table(spark, "doc_id bigint, quality bigint, toxic bigint", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for data_dir in (tmp_path, data_root / "sf0.01"):
        expected = run_duckdb_query(data_dir, queries.FILTER_INTERACTIONS_SQL)
        assert_same_rows(queries.filter_interactions(spark, str(data_dir)), expected)
