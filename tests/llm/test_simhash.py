import random

import pytest

from plantspark.llm import simhash
from plantspark.llm.components import find_component_roots
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    numbered,
    generate_text,
)
from tests.tables import rows, table


def test_fingerprints_and_components_match_brute_force(spark):
    base_words = generate_text("base", 600).split()
    edited_texts = [
        " ".join(base_words[: 600 - 3 * step] + ["new"] * (step % 3))
        for step in range(60)
    ]
    texts = [
        *edited_texts,
        "Two Words",
        "two\nwords",
        "a b c d",
        "É",
        "é",
        *EDGE_CASE_TEXTS[:-1],
        generate_text("long", 20_000),
    ]
    fingerprints = list(map(brute_force.fingerprint, texts))
    groups = [
        brute_force.hamming_components(set(fingerprints))[fingerprint]
        for fingerprint in fingerprints
    ]

    actual = collect_ordered_by_id(
        simhash.near_duplicate_groups(numbered(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert [
        (fingerprint % 2**64, component_id) for fingerprint, component_id in actual
    ] == list(zip(fingerprints, map(groups.index, groups)))
    assert len(set(groups)) < len(set(fingerprints))


@pytest.mark.parametrize(("pieces", "max_bucket"), [(None, 1024), (4, 24)])
def test_edges_preserve_connectivity_in_large_buckets_and_across_batches(
    spark, pieces, max_bucket
):
    session = spark.newSession()
    rng = random.Random(7)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    fingerprints = {
        centre ^ sum(1 << 3 * bit for bit in rng.sample(range(20), 4))
        for centre in centres * 120
    }
    edges_df = simhash.find_near_duplicate_edges(
        table(session, "fingerprint bigint", zip(fingerprints)), 3, pieces, max_bucket
    )
    assert brute_force.components(
        fingerprints, edges_df.collect()
    ) == brute_force.hamming_components(fingerprints)


def test_finds_component_roots_for_long_chains_and_hubs(spark):
    chain = random.Random(8).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (1000, 1000),
        (5, 5),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    roots_df = find_component_roots(table(spark, "a bigint, b bigint", edges))
    assert sorted(roots_df.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (generate_text(n, 50) for n in range(4))
    input_rows = [
        *[(5, text_a, "x"), (2, text_a.upper(), "x"), (None, text_a, "x")],
        *[(2, text_b, "x"), (None, text_c, "x"), (None, text_c, "x")],
        *[(7, text_d, "x"), (7, text_d, "y"), (8, None, "x"), (9, " ", "x")],
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        table(spark, "doc_id bigint, text string, group string", input_rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "group"]
    assert rows(deduplicated_df.drop("group")) == [
        (2, text_a.upper()),
        (2, text_b),
        (7, text_d),
        (8, None),
        (None, text_c),
    ]


def test_grouping_many_near_duplicates_matches_brute_force(spark):
    base_words = generate_text("family", 300).split()
    rng = random.Random(9)
    texts = [
        " ".join(f"edit{n}" if rng.random() < 0.01 else word for word in base_words)
        for n in range(400)
    ]
    fingerprints = list(map(brute_force.fingerprint, texts))
    groups = list(
        map(brute_force.hamming_components(set(fingerprints)).get, fingerprints)
    )

    actual = collect_ordered_by_id(
        simhash.near_duplicate_groups(numbered(spark, texts), max_bucket=40),
        "doc_id",
        "component_id",
    )
    assert [component_id for _, component_id in actual] == list(
        map(groups.index, groups)
    )
    assert 1 < len(set(groups)) < len(set(fingerprints)) - 40
