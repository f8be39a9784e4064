import random

import duckdb
import numpy as np
import pytest

from plantspark.llm import occurrences, queries
from plantspark.llm.arrays import mix64
from plantspark.llm.recompression import levels, top_symbols
from plantspark.llm.substring_dedup import remove_repeats
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents_df,
    numbered,
    generate_text,
)


@pytest.mark.parametrize(("alphabet", "window"), [(2, 2), (2, 5), (2, 13), (3, 9)])
def test_equal_windows_share_top_symbol_regardless_of_context(alphabet, window):
    letters = np.random.default_rng(window).integers(alphabet, size=150_000)
    window_symbols = top_symbols(mix64(letters.astype(np.uint64)), window).tolist()
    windows = brute_force.sliding_windows(letters.tolist(), window)
    assert len(set(zip(windows, window_symbols, strict=True))) == len(set(windows))


def test_recompression_merges_runs_and_pairs_into_single_symbol():
    word_hashes = mix64(
        np.array([1] * 50 + [2, 3] * 40 + list(range(4, 40)), np.uint64)
    )
    expansions = {}
    for symbols in levels(word_hashes, 40):
        assert symbols.start[1:].tolist() == symbols.end[:-1].tolist()
        for symbol_id, start, end in zip(symbols.name, symbols.start, symbols.end):
            assert (
                expansions.setdefault(symbol_id, word_hashes[start:end].tolist())
                == word_hashes[start:end].tolist()
            )
    assert len(symbols.name) == 1


def assert_matches_brute_force(spark, rows, window):
    result = remove_repeats(
        make_documents_df(spark, rows).repartition(3), window
    ).collect()
    actual = [
        (row.doc_id, brute_force.split_words(row.text), row.n_words, row.n_removed)
        for row in result
    ]
    expected = [
        (
            doc_id,
            retained_words,
            n_words := len(brute_force.split_words(text)),
            n_words - len(retained_words),
        )
        for (doc_id, text), retained_words in zip(
            rows, brute_force.remove_duplicate_windows(rows, window)
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("window", "fan_out"), [(3, 4096), (13, 4096), (50, 4096), (13, 6), (3, 2)]
)
def test_matches_brute_force_on_repetitive_texts_with_null_and_duplicate_ids(
    spark, window, fan_out, monkeypatch
):
    monkeypatch.setattr(occurrences, "_BUCKET_TEXT_BYTES", 2000)
    monkeypatch.setattr(occurrences, "_MAX_FAN_OUT", fan_out)
    rng = random.Random(window)
    word_pools = [
        generate_text(1, 400).split(),
        ["a"] * 400,
        ["a", "b"] * 200,
        rng.choices("ab", k=400),
        generate_text(2, 400).split(),
    ]
    rows = []
    for _ in range(150):
        parts = [
            rng.choice(word_pools)[rng.randrange(300) :][: rng.randrange(2 * window)]
            for _ in range(4)
        ]
        text = "".join(
            word + rng.choice([" ", " ", "\n", "\t "])
            for part in parts
            for word in part
        )
        rows.append((rng.choice([None, *range(-40, 40), 2**63 - 1]), text))
    assert_matches_brute_force(spark, rows + rows[:20], window)


def test_matches_brute_force_on_edge_cases_long_texts_and_many_duplicates(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][300_000:900_000],
        *[generate_text(3, 30)] * 500,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 13)


@pytest.mark.parametrize(
    ("buckets", "plan"),
    [(1, (1, 1)), (4096, (1, 4096)), (4097, (2, 65)), (10**7, (2, 3163))],
)
def test_shuffle_plan_covers_all_buckets_with_bounded_fan_out(buckets, plan):
    assert occurrences._plan_shuffle_rounds(buckets) == plan


def test_deduplicates_passage_across_partitions_with_multiple_shuffle_rounds(
    spark, monkeypatch
):
    monkeypatch.setattr(occurrences, "_MAX_FAN_OUT", 3)
    docs = numbered(
        spark, (f"only{n} {generate_text('shared', 20)} last{n}" for n in range(60))
    ).repartition(24)
    assert collect_ordered_by_id(remove_repeats(docs), "n_removed") == [0, *[20] * 59]


def test_preserves_whitespace_in_retained_text(spark):
    texts = [
        "a b c",
        "x\n a b\tc\ny  z ",
        "w\n\na b c \n",
        " a b c",
        "A b c",
        "d e f d e f",
        None,
    ]
    actual = collect_ordered_by_id(
        remove_repeats(numbered(spark, texts), window=3), "text"
    )
    assert actual == ["a b c", "x\n y  z ", "w", "", "A b c", "d e f d e f", None]


def test_repeated_passages_matches_reference_sql_on_sample_and_edge_cases(
    spark, data_root, tmp_path
):
    sample_df = queries.read_table(
        spark, str(data_root / "sf0.001"), "documents"
    ).select("doc_id", "text")
    sample_df.union(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS[:-1], -50))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(queries.repeated_passages(spark, str(tmp_path)), expected)
