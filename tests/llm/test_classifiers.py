"""Tests for the language, toxicity and quality classifiers, using synthetic languages and insults."""

from dataclasses import replace

import numpy as np
import pytest

from plantspark.llm import (
    additive_model,
    language_id,
    quality_classifier,
    queries,
    toxicity,
)
from plantspark.llm.frames import distinct_labelled_texts
from tests.llm.corpus import (
    collect_ordered_by_id,
    make_documents_df,
    numbered,
    generate_text,
)
from tests.tables import rows, table

LANGUAGES = {
    "xa": "ka lo mi ne ru sa".split(),
    "xb": "ström qüe wy ph ox".split(),
    "xc": list("山川月火水木"),
}


def get_held_out_with_labels(spark, folder, query, labels_table):
    labels_df = queries.read_table(spark, str(folder), labels_table)
    return (
        query(spark, str(folder)).where("held_out").join(labels_df, "doc_id").toPandas()
    )


def test_training_examples_respect_limit_and_handle_conflicting_or_null_labels(spark):
    docs_df = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    )
    labels_df = table(
        spark,
        "doc_id bigint, toxic bigint",
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)],
    )
    examples_df = distinct_labelled_texts(docs_df, labels_df, "toxic", 10)
    assert rows(examples_df.drop("version")) == [
        (False, None),
        (True, "a"),
        (True, "b"),
    ]
    assert distinct_labelled_texts(docs_df, labels_df, "toxic", 1).count() == 1


def test_identifies_languages_and_rejects_ambiguous_predictions(spark):
    training_rows = [
        (n, lang, generate_text(n, 200, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(10)
    ]
    edge_case_rows = [
        (1, None, "no label"),
        (None, "xa", None),
        (2, "digits only", "123"),
    ]
    model = language_id.fit(
        table(
            spark,
            "doc_id bigint, lang string, text string",
            training_rows + edge_case_rows,
        )
    )
    assert list(model.contents) == list(LANGUAGES)

    texts = [
        *(
            generate_text("new", 30, syllables).upper()
            for syllables in LANGUAGES.values()
        ),
        "ж",
        "12 + 3!",
        "",
        None,
    ]
    predictions_df = language_id.identify_language(numbered(spark, texts), model)
    assert collect_ordered_by_id(
        predictions_df, "language", "best_lang", "rejected"
    ) == [
        *((lang, lang, False) for lang in LANGUAGES),
        ("und", "xa", True),
        *[("und", "und", True)] * 3,
    ]
    assert collect_ordered_by_id(predictions_df, "score") == pytest.approx(
        [1, 1, 1, 1 / 3, 0, 0, 0], abs=0.01
    )


def test_fit_rejects_too_many_languages(spark):
    docs_df = table(
        spark,
        "doc_id bigint, lang string, text string",
        [(n, f"x{n}", "a") for n in range(3)],
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        language_id.fit(docs_df, max_languages=2)


def test_held_out_language_accuracy(spark, data_root):
    results = get_held_out_with_labels(
        spark, data_root / "sf0.01", queries.languages, "documents"
    )
    assert (results["lang_pred"] == results["lang"]).mean() > 0.98


@pytest.fixture(scope="module")
def insult_model(spark):
    insults = ["Ka blorgish mi!", "Blorgs lo.", "Ne ru snurk?"]
    texts = [
        f"{generate_text(n, 40)} {insults[n % 3] if n % 4 == 0 else ''} {generate_text(-n, 40)}"
        for n in range(200)
    ]
    labels_df = table(
        spark, "doc_id bigint, toxic bigint", ((n, int(n % 4 == 0)) for n in range(200))
    )
    return toxicity.fit(numbered(spark, texts), labels_df)


def test_locates_toxic_sentences_from_document_level_labels(spark, insult_model):
    texts = [
        f"{generate_text('a', 4000)} Sa “SNURK” ti.\nVo blorgest\n{generate_text('b', 16)}",
        generate_text("c", 40_000),
        "",
        None,
    ]
    results = collect_ordered_by_id(
        toxicity.score(numbered(spark, texts), insult_model),
        "toxic",
        "offending.sentence",
    )
    assert results == [(True, ["Sa “SNURK” ti.", "Vo blorgest"]), *[(False, [])] * 3]


def test_low_sentence_scores_combine_with_noisy_or(spark, insult_model):
    low_weight_model = replace(
        insult_model, weights=np.full(len(insult_model.weights), 2.5), leak=0.0
    )
    scored_df = toxicity.score(
        numbered(spark, ["Snurk snurk. Ka.", "Snurk. Ka! Snurk\n\nsnurk"]),
        low_weight_model,
    )
    (single_score, _), (combined_score, offending_sentences) = collect_ordered_by_id(
        scored_df, "score", "offending.sentence"
    )
    assert (
        single_score
        < 0.3
        < combined_score
        == pytest.approx(1 - (1 - single_score) ** 3)
    )
    assert offending_sentences == ["Snurk.", "Snurk", "snurk"]


def fit_with_extra_toxic_texts(spark, extra_texts, **params):
    texts = [
        f"{generate_text(n, 40)} {'Ne ru snurk?' if n % 4 == 0 else ''} {generate_text(-n, 40)}"
        for n in range(200)
    ]
    labels = [int(n % 4 == 0) for n in range(200)] + [1] * len(extra_texts)
    labels_df = table(spark, "doc_id bigint, toxic bigint", enumerate(labels))
    return toxicity.fit(numbered(spark, texts + extra_texts), labels_df, **params)


def test_many_long_toxic_duplicates_do_not_mask_other_insults(spark):
    syllables = [first + second for first in "pqwxyz" for second in "aeiouy"]
    exact_duplicate, near_duplicate = (
        f"{generate_text(seed, 6000, syllables)} Blorgs." for seed in "ab"
    )
    model = fit_with_extra_toxic_texts(
        spark, [exact_duplicate] * 100 + [f"{near_duplicate} {n}" for n in range(100)]
    )
    scored_df = toxicity.score(
        numbered(spark, ["Ne ru snurk?", near_duplicate, generate_text("clean", 400)]),
        model,
    )
    assert collect_ordered_by_id(scored_df, "toxic") == [True, True, False]


def test_exact_duplicates_do_not_affect_sample_or_model(spark):
    text = f"{generate_text('long', 400)} Blorgs lo."
    baseline_model, duplicates_model = (
        fit_with_extra_toxic_texts(spark, [text] * copies, max_examples=150)
        for copies in (1, 300)
    )
    assert duplicates_model.features.tolist() == baseline_model.features.tolist()
    assert duplicates_model.weights == pytest.approx(baseline_model.weights)


def test_distributed_training_matches_driver_training(spark, monkeypatch):
    driver_model = fit_with_extra_toxic_texts(spark, [], steps=4)
    monkeypatch.setattr(toxicity, "_MAX_COLLECTED_MATCHES", 0)
    distributed_model = fit_with_extra_toxic_texts(spark, [], steps=4)
    assert [distributed_model.leak, *distributed_model.weights] == pytest.approx(
        [driver_model.leak, *driver_model.weights]
    )


def test_held_out_toxicity_f1_score(spark, data_root):
    results = get_held_out_with_labels(
        spark, data_root / "sf0.1", queries.toxicity_scores, "labels"
    )
    assert (
        2
        * (results["predicted"] & results["toxic"]).sum()
        / (results["predicted"] + results["toxic"]).sum()
        > 0.85
    )


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(2).normal(size=(3000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    model = additive_model.fit(
        features[:2000],
        labels[:2000],
        additive_model.BoostingConfig(pairs=1, pair_bins=64),
    )
    assert [term.features for term in model.terms] == [(0,), (1,), (2,), (3,), (1, 3)]
    assert ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.93


def test_empty_labels_yield_zero_toxicity_and_neutral_quality_scores(spark):
    docs_df = numbered(spark, ["some text", "", None])
    labels_df = table(spark, "doc_id bigint, mark bigint", [])
    assert (
        collect_ordered_by_id(
            toxicity.score(docs_df, toxicity.fit(docs_df, labels_df, "mark")), "score"
        )
        == [0] * 3
    )
    scores = collect_ordered_by_id(
        quality_classifier.score(
            docs_df, quality_classifier.fit(docs_df, labels_df, "mark")
        ),
        "score",
    )
    assert scores == pytest.approx([0.5] * 3)


def test_held_out_quality_accuracy(spark, data_root):
    results = get_held_out_with_labels(
        spark, data_root / "sf0.01", queries.quality_scores, "labels"
    )
    assert (results["predicted"] == results["quality"]).mean() > 0.97
