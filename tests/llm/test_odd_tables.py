"""Test every operator and stage against empty tables, nulls, duplicates and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantspark.llm import (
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
)
from plantspark.llm.page_examples import example_pages
from plantspark.llm.queries import default_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.side_by_side import run_selected_cases_concurrently
from tests.tables import table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ROWS = [
    *((n, text, "xa", None, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, generate_text(20, 60), "xb", "host", 1)] * 2,
    (20, generate_text(21, 60), None, "host", 1),
    (None, generate_text(22, 60), "xb", "host", 1),
    (None, None, None, None, None),
]

# Names of the operators' intermediate and output columns.
INTERNAL_COLUMNS = "version host line lines word count starts stops seed rank pool lot group label features digest a.b".split()
OUTPUT_COLUMNS = "score toxic n_words n_removed kept fingerprint contaminated item_id length ids n_tokens".split()


def make_labels_df(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("mark"))


def extract(docs):
    training_df = example_pages(docs.sparkSession, 20).union(
        docs.select("text", "text")
    )
    return html_extraction.extract(
        docs.withColumn("html", F.col("text")),
        html_extraction.fit(training_df, steps=20),
    )


ROW_PRESERVING_TRANSFORMS = {
    "remove_repeats": substring_dedup.remove_repeats,
    "apply_rules": quality_rules.apply_rules,
    "class_model": lambda docs: class_language_model.score(
        docs, class_language_model.fit(docs, 4, 30, 8)
    ),
    "identify": lambda docs: language_id.identify_language(docs, language_id.fit(docs)),
    "score_toxicity": lambda docs: toxicity.score(
        docs, toxicity.fit(docs, make_labels_df(docs), "mark")
    ),
    "score_quality": lambda docs: quality_classifier.score(
        docs, quality_classifier.fit(docs, make_labels_df(docs), "mark")
    ),
    "extract": extract,
    "flag_failures": filter_audit.flag_failures,
    "flag_contamination": lambda docs: decontamination.flag_contamination(
        docs,
        docs.filter("source IS NOT NULL OR text IS NULL").selectExpr(
            "doc_id AS item_id", "text"
        ),
    ),
}
RESHAPING_TRANSFORMS = {
    "near_duplicate_groups": simhash.near_duplicate_groups,
    "pack": lambda docs: packing.pack_documents(docs, default_tokenizer()),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outputs(request, spark, data_root):
    def run_case(name, empty):
        docs = table(spark, SCHEMA, [] if empty else ROWS).withColumns(
            dict.fromkeys(INTERNAL_COLUMNS + OUTPUT_COLUMNS, F.lit("mine"))
        )
        if name in STAGES:
            return STAGES[name](spark, docs, str(data_root / "sf0.001")).toArrow()
        return (ROW_PRESERVING_TRANSFORMS | RESHAPING_TRANSFORMS)[name](docs).toArrow()

    yield from run_selected_cases_concurrently(request, run_case)


@pytest.mark.parametrize("empty", [False, True], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "name", [*ROW_PRESERVING_TRANSFORMS, *RESHAPING_TRANSFORMS, *STAGES]
)
def test_output_has_expected_ids_and_columns(request, outputs, name, empty):
    result = outputs[request.node].result()
    output_ids = Counter(result["doc_id"].to_pylist())
    input_ids = Counter(row[0] for row in ROWS if not empty)
    assert len(set(result.column_names)) == result.num_columns
    assert not any(column.startswith("_") for column in result.column_names)
    assert bool(output_ids) != empty

    if name in ROW_PRESERVING_TRANSFORMS or name == "near_duplicate_groups":
        assert output_ids == input_ids
    if name in ROW_PRESERVING_TRANSFORMS:
        assert all(
            result[column].to_pylist() == ["mine"] * len(result)
            for column in INTERNAL_COLUMNS
        )
    elif name in list(STAGES)[:-1]:
        assert output_ids <= input_ids
        assert (
            result.column_names
            == [field.split()[0] for field in SCHEMA.split(",")]
            + INTERNAL_COLUMNS
            + OUTPUT_COLUMNS
        )
        assert all(
            result[column].to_pylist() == ["mine"] * len(result)
            for column in INTERNAL_COLUMNS + OUTPUT_COLUMNS
        )
    else:
        assert output_ids.keys() == input_ids.keys()
