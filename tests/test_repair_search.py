"""Tests for the work order search index, using synthetic notes and questions."""

import math
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from plantspark.models import repair_search
from plantspark.plans.silver import clean_maintenance
from plantspark.queries.models import (
    maintenance_knowledge_search,
    maintenance_question_answers,
)
from plantspark.queries.plant import Plant
from plantspark.sources.feeds import MAINTENANCE, QUESTIONS
from plantspark.sources.layers import Layer
from tests.tables import at, column, make_feed_df, rows, table

NOTES = [
    ("A", "pump seal leaked; seal replaced"),
    ("A", "belt slipped " + "and was checked " * 2000 + "near the Förderband"),
    ("A", None),
    ("B", "pump seal leaked"),
    (None, "seal"),
    ("A", "PUMP leaked again"),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    records = [
        {
            "work_order_id": f"W{n}",
            "line_id": line,
            "start_timestamp": at(n),
            "resolution_note": note,
            "failure_category": "fault",
            "duration_hr": n,
        }
        for n, (line, note) in enumerate(NOTES)
    ]
    index = Layer(spark, str(tmp_path_factory.mktemp("index")))
    repair_search.build_index(
        clean_maintenance(make_feed_df(spark, MAINTENANCE, records * 2)), index
    )
    return index


def test_scores_match_reference_bm25(index):
    documents = [
        Counter(f"fault {note or ''}".lower().replace(";", "").split())
        for _, note in NOTES
    ]
    mean_length = sum(doc.total() for doc in documents) / len(documents)

    def score_term(term, doc):
        doc_freq = sum(term in other for other in documents)
        idf = math.log(1 + (len(documents) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf * doc[term] * 2.2 / (doc[term] + 0.3 + 0.9 * doc.total() / mean_length)
        )

    scores = {
        f"W{n}": score_term("seal", doc) + score_term("leaked", doc)
        for n, doc in enumerate(documents)
    }
    top_scores = sorted(scores.items(), key=lambda item: -item[1])[:3]
    result = repair_search.search(index, "Seal leaked?", top=3).collect()
    assert [(row.work_order_id, row.score) for row in result] == [
        (order_id, pytest.approx(score, abs=1e-6)) for order_id, score in top_scores
    ]


def test_long_notes_are_indexed_without_truncation(index):
    assert column(
        repair_search.search(index, "förderband"), "work_order_id", "rank"
    ) == ["W1"]
    assert repair_search.search(index, "?").isEmpty()


@pytest.mark.parametrize("spelling", ["FO\u0308RDERBAND", "forderband"])
def test_search_is_accent_insensitive(index, spelling):
    assert column(repair_search.search(index, spelling), "work_order_id", "rank") == [
        "W1"
    ]


@pytest.mark.parametrize("block_rows", [1, 1000])
def test_questions_match_earlier_orders_on_their_line_or_fleet_wide(
    spark, index, block_rows
):
    question_rows = [
        (0, at(9), "A", "Seal seal\tleaked?"),
        (1, at(5), "A", "pump"),
        (2, None, "A", "again"),
        (3, at(9), None, "seal"),
        (4, at(0), "A", "seal"),
        (5, at(9), "a", "seal"),
        (6, at(9), "A", None),
    ]
    questions = table(
        spark,
        "question_id bigint, asked_at timestamp_ntz, line_id string, question string",
        question_rows,
    )
    result = repair_search.answer_questions(
        index, questions, top=2, block_rows=block_rows
    )
    assert rows(result.select("question_id", "rank", "work_order_id")) == [
        *[
            (0, 1, "W0"),
            (0, 2, "W5"),
            (1, 1, "W0"),
            (2, 1, "W5"),
            (3, 1, "W0"),
            (3, 2, "W4"),
        ],
        *((unanswered_id, None, None) for unanswered_id in (4, 5, 6)),
    ]


def test_sample_question_scores_match_brute_force(spark, data_root):
    def count_terms(*texts):
        decomposed = unicodedata.normalize("NFD", " ".join(filter(None, texts)).lower())
        return Counter(
            re.findall(
                r"[^\W_]+",
                "".join(c for c in decomposed if not unicodedata.combining(c)),
            )
        )

    plant = Plant(spark, str(data_root / "sf0.01"))
    orders = plant.work_orders().select(*MAINTENANCE.columns).distinct().collect()
    documents = [
        count_terms(
            order.maintenance_type, order.failure_category, order.resolution_note
        )
        for order in orders
    ]
    doc_freqs = Counter(term for doc in documents for term in doc)
    mean_length = sum(map(Counter.total, documents)) / len(documents)

    def score_term(term, doc):
        idf = math.log((len(documents) + 1) / (doc_freqs[term] + 0.5))
        return (
            idf * doc[term] * 2.2 / (doc[term] + 0.3 + 0.9 * doc.total() / mean_length)
        )

    actual_scores = defaultdict(list)
    for row in (
        maintenance_question_answers(spark, plant.data_dir).orderBy("rank").collect()
    ):
        actual_scores[row.question_id].append(row.score)
    for question_id, asked_at, line, text in plant.raw(QUESTIONS).collect():
        terms = count_terms(text)
        scores = [
            sum(score_term(term, doc) for term in shared_terms)
            for order, doc in zip(orders, documents)
            if line in (None, order.line_id)
            and (shared_terms := terms.keys() & doc.keys())
            if asked_at is None or (order.start_timestamp or asked_at) < asked_at
        ]
        assert actual_scores[question_id] == pytest.approx(
            sorted(scores, reverse=True)[:5] or [None], abs=1e-5
        )


def test_common_terms_do_not_cause_a_join_explosion(spark, layer, monkeypatch):
    def spy_on_candidates(*args, get_candidates=repair_search._candidates):
        candidate_counts.append((pairs := get_candidates(*args)).count())
        return pairs

    monkeypatch.setattr(repair_search, "_candidates", spy_on_candidates)
    rng, candidate_counts = random.Random(2), []
    notes = [
        f"the part{n % 100} was {'very ' * rng.randrange(9)}worn" for n in range(3000)
    ]
    records = [
        {"line_id": "A", "start_timestamp": at(n), "resolution_note": note}
        for n, note in enumerate(notes)
    ]
    repair_search.build_index(
        clean_maintenance(make_feed_df(spark, MAINTENANCE, records)), layer
    )
    question_rows = [
        (n, at(3000), "A", f"was the part{n % 100} worn?") for n in range(1000)
    ]
    result = repair_search.answer_questions(
        layer, table(spark, QUESTIONS.schema.replace("`", ""), question_rows)
    )

    shortest_and_newest = sorted(
        range(7, 3000, 100), key=lambda n: (len(notes[n]), -n)
    )[:5]
    assert column(result.where("question_id = 7"), "start_timestamp", "rank") == list(
        map(at, shortest_and_newest)
    )
    assert candidate_counts[0] < 3000 * 1000 / 200


def test_similar_repairs_are_earlier_orders_on_the_same_line(index):
    result = repair_search.find_similar_repairs(index).orderBy("rank").collect()
    assert {(row.line_id, row.problem_order_id) for row in result} == {("A", "W5")}
    assert [row.work_order_id for row in result] == ["W0", "W2", "W1"]
    assert (result[0].orders_of_kind, result[0].typical_duration_hr) == (
        4,
        pytest.approx(8 / 3),
    )


def test_ranks_repairs_for_latest_failure_per_line_on_edge_case_data(plant):
    orders = plant.raw(MAINTENANCE).toPandas().dropna(subset="failure_category")
    latest_failure_at = orders.groupby("line_id")["start_timestamp"].max()
    result = maintenance_knowledge_search(plant.spark, plant.data_dir).toPandas()
    assert result["rank"].max() == 5
    for line, ranking in result.sort_values("rank").groupby("line_id"):
        assert list(ranking["rank"]) == list(range(1, len(ranking) + 1))
        assert ranking["score"].is_monotonic_decreasing
        assert (ranking["problem_at"] == latest_failure_at[line]).all()
        assert (ranking["start_timestamp"] < latest_failure_at[line]).all()
