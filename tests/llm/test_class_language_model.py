import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from plantspark.llm import class_language_model, queries, vocabulary
from plantspark.llm.exchange_clustering import (
    best_classes,
    count_class_bigrams,
    cluster_words,
    log_likelihood,
    move_gains,
)
from plantspark.llm.words import TokenizedBatch
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_ordered_by_id,
    numbered,
    generate_text,
)

TRAINING = [
    *(generate_text(n, 80) for n in range(30)),
    "Ka KA kA Äb",
    "Ka KA kA Äb",
    *EDGE_CASE_TEXTS[:-1],
]
TEXTS = [*TRAINING[28:], generate_text("new", 5000), "never seen äb"]


@pytest.fixture(scope="module")
def model(spark):
    params = {
        "classes": 5,
        "single_words": 20,
        "ending_groups": 8,
        "broadcast_words": 60,
    }
    return class_language_model.fit(numbered(spark, TRAINING), **params)


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(1).zipf(1.4, 3000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def compute_log_likelihood(classes):
        class_bigrams = count_class_bigrams(bigrams, classes, 4)
        return sum(
            sign * n * math.log(n)
            for sign, counts in ((1, class_bigrams.ravel()), (-2, class_bigrams.sum(0)))
            for n in counts
            if n
        )

    classes = cluster_words(bigrams, 4, sweeps=50)
    candidates = (
        np.where(np.arange(25) == word, class_id, classes)
        for word in range(1, 25)
        for class_id in range(1, 4)
    )
    assert max(map(compute_log_likelihood, candidates)) == pytest.approx(
        compute_log_likelihood(classes)
    )
    assert (classes == 0).tolist() == [True] + [False] * 24


def test_vectorized_move_gains_match_full_recomputation():
    tokens = np.random.default_rng(2).zipf(1.4, 3000) % 25
    bigrams = np.zeros((25, 25), int)
    classes = np.arange(25) % 4
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    one_hot = np.eye(4, dtype=int)[classes]
    class_bigrams = count_class_bigrams(bigrams, classes, 4)
    gains = move_gains(
        class_bigrams,
        classes,
        off_diagonal @ one_hot,
        off_diagonal.T @ one_hot,
        bigrams.diagonal(),
    )
    candidates = (
        np.where(np.arange(25) == word, class_id, classes)
        for word in range(25)
        for class_id in range(4)
    )
    expected = [
        log_likelihood(count_class_bigrams(bigrams, candidate, 4))
        - log_likelihood(class_bigrams)
        for candidate in candidates
    ]
    assert gains.ravel() == pytest.approx(expected)


def test_ties_prefer_current_class_then_lowest_class_id():
    gains = np.array([[9.0, 1, 1, 1], [9, 2, 2, 1]])
    assert best_classes(gains, np.array([2, 3])).tolist() == [2, 1]


def recompute_transitions(texts, fitted_model):
    word_classes = dict(fitted_model.vocabulary.select("word", "class").collect())
    class_bigrams = np.zeros_like(fitted_model.transitions)
    for text in texts:
        for bigram in pairwise(
            [0, *map(word_classes.get, brute_force.split_words(text, lower=True)), 0]
        ):
            class_bigrams[bigram] += 1
    return class_language_model._estimate_transitions(class_bigrams)


@pytest.mark.parametrize("swept_first", [4, 100], ids=["rare", "listed"])
def test_words_with_same_suffix_are_clustered_by_context(spark, swept_first):
    texts = [f"the n{n}ing is" for n in range(6)] * 20 + [
        f"we v{n}ing it" for n in range(3)
    ] * 10
    # Give the context words distinct bigrams, or they would share classes and carry no signal.
    texts += ["the is", "it we"] * 30
    params = {
        "classes": 8,
        "single_words": 4,
        "ending_groups": 1,
        "swept_first": swept_first,
    }
    fitted_model = class_language_model.fit(numbered(spark, texts), **params)
    word_classes = dict(fitted_model.vocabulary.select("word", "class").collect())
    assert {word_classes[f"n{n}ing"] for n in range(6)}.isdisjoint(
        word_classes[f"v{n}ing"] for n in range(3)
    )
    assert fitted_model.transitions == pytest.approx(
        recompute_transitions(texts, fitted_model)
    )


def test_class_counts_are_exact_when_words_span_batches_and_adjacent_rare_words_are_reassigned(
    spark, monkeypatch
):
    monkeypatch.setattr(vocabulary, "_HELD_OCCURRENCES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = [
        generate_text(n, 150, SYLLABLES[n % 3 :: 3]) + f" echo{n} echo{n} ka ka"
        for n in range(90)
    ]
    fitted_model = class_language_model.fit(
        numbered(session, texts), 5, 12, 1, sweeps=2, swept_first=80, broadcast_words=30
    )
    assert fitted_model.transitions == pytest.approx(
        recompute_transitions(texts, fitted_model)
    )
    assert (
        fitted_model.vocabulary.where("count < 3").select("class").distinct().count()
        >= 3
    )
    assert len(fitted_model.units.ids) <= 30 and fitted_model.distinct > 1000


def test_base_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(spark, model):
    scored_df = class_language_model.score(numbered(spark, TEXTS), model)
    expected = brute_force.unigram_scores(TRAINING, TEXTS)
    assert np.array(
        collect_ordered_by_id(scored_df, "n_tokens", "n_known", "base_score")
    ) == pytest.approx(np.array(expected))
    assert 0 < len(model.frequent) <= 60 < model.distinct


def test_scores_combine_normalized_transition_and_emission_probabilities(spark, model):
    word_classes = dict(model.vocabulary.select("word", "class").collect())

    def get_classes(words):
        suffix_classes = model.classes[
            model.units.of(TokenizedBatch(pa.array([" ".join(words)])))
        ].tolist()
        return [
            word_classes.get(word, class_id)
            for word, class_id in zip(words, suffix_classes, strict=True)
        ]

    counts = Counter(
        word for text in TRAINING for word in brute_force.split_words(text, lower=True)
    )
    class_totals = 0.1 + np.bincount(
        get_classes(counts), np.array(list(counts.values())) + 0.1, 5
    )

    def compute_log_probability(text):
        words = brute_force.split_words(text, lower=True)
        emissions = [
            (counts[word] + 0.1) / class_totals[class_id]
            for word, class_id in zip(words, get_classes(words))
        ]
        transitions = [
            model.transitions[bigram]
            for bigram in pairwise([0, *get_classes(words), 0])
        ]
        return np.log10(emissions + transitions).sum()

    duplicated_df = numbered(spark, TEXTS).union(numbered(spark, TEXTS))
    scores = collect_ordered_by_id(
        class_language_model.score(duplicated_df, model), "score"
    )
    assert scores == pytest.approx(
        np.repeat(list(map(compute_log_probability, TEXTS)), 2)
    )
    assert model.transitions.sum(axis=1) == pytest.approx(1)


def test_class_model_outperforms_unigram_baseline_on_held_out_text(spark, data_root):
    scores = (
        queries.class_model_scores(spark, str(data_root / "sf0.01"))
        .where("held_out")
        .toPandas()
    )
    assert (scores["score"] > scores["base_score"]).mean() > 0.9
