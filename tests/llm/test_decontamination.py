import random

import pytest

import corpus_pipeline
from plantspark.llm import decontamination, queries
from plantspark.llm.decontamination import (
    OverlapConfig,
    find_overlaps,
    flag_contamination,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    numbered,
    generate_text,
)
from tests.tables import table


def make_benchmark_df(spark, items):
    return table(spark, "item_id bigint, text string", items)


def generate_han_characters(seed, count):
    return [
        chr(0x4E00 + offset)
        for offset in random.Random(seed).choices(range(300), k=count)
    ]


@pytest.mark.parametrize(
    "limit",
    [("_MAX_SCREEN_BITS", 64), ("_MAX_CONTEXTS", 0), ("_MAX_CONTEXTS", 2)],
    ids=str,
)
def test_find_overlaps_matches_brute_force_on_mutated_excerpts(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(decontamination, *limit)
    sizes = (3, 5, 6, 7, 8, 11, 15, 16, 30)
    rng = random.Random(5)
    texts = []
    items = [
        *((" ", generate_text(size, size).split()) for size in sizes),
        *(("", generate_han_characters(size, size)) for size in sizes),
        *(
            (
                " ",
                f"{generate_text(-size, size // 4)} {generate_text('stock', 8)} {generate_text(-size, size)}".split(),
            )
            for size in sizes
        ),
    ]
    for doc_id in range(400):
        separator, words = rng.choice(items)
        excerpt = separator.join(
            [word if rng.random() > 0.15 else "龍" for word in words][
                rng.choice([0, 0, 0, 1, 3]) :
            ]
        )
        prefix, suffix = (
            generate_text(seed, rng.choice([0, 9])) for seed in (doc_id, -doc_id)
        )
        texts.append(separator.join([prefix, excerpt.upper(), suffix]))
    items = [separator.join(words) for separator, words in items]
    expected = [
        (n, k)
        for n, text in enumerate(texts)
        for k, item in enumerate(items)
        if brute_force.is_contaminated(text, item)
    ]
    overlaps_df = find_overlaps(
        numbered(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    assert sorted(overlaps_df.select("doc_id", "item_id").collect()) == expected
    assert 100 < len(expected) < 350 and len(
        {item_id for _, item_id in expected}
    ) == len(items)


def test_flag_contamination_reports_single_best_match_per_document(spark):
    words = [f"w{n}" for n in range(40)]
    first_item = " ".join(words[:20])
    second_item = " ".join(words[20:])
    benchmark_df = make_benchmark_df(
        spark,
        [(7, first_item), (3, first_item), (5, second_item), (1, None), (None, "")],
    )
    trailing_match_text = " ".join([EDGE_CASE_TEXTS[-1], *words[:13]])
    docs = numbered(
        spark,
        [
            f"{second_item} {first_item}",
            " ".join(words[7:]),
            " ".join(words[:12]),
            trailing_match_text,
            None,
        ],
    )
    assert collect_ordered_by_id(
        flag_contamination(docs, benchmark_df),
        "n_items",
        "item_id",
        "matched_words",
        "first_hit",
    ) == [
        (2, 3, 16, 0),
        (2, 5, 16, 0),
        (0, None, None, None),
        (1, 3, 13, 200_000),
        (0, None, None, None),
    ]


def test_detects_full_matches_of_short_items(spark):
    # These benchmark questions are synthetic.
    question = "山上有三棵松树和五棵柏树，一共有几棵树"
    benchmark_df = make_benchmark_df(
        spark, [(1, question), (2, "Who rules Kalomi?"), (3, "?!")]
    )
    texts = [
        f"Ka lo 请问{question}呢",
        "So, WHO rules kalomi now",
        "who rules kalomine",
        question[:12],
    ]
    docs = numbered(spark, [*texts, "who", "rules kalomi", None])
    assert collect_ordered_by_id(
        flag_contamination(docs, benchmark_df),
        "contaminated",
        "item_id",
        "matched_words",
        "first_hit",
    ) == [
        (True, 1, 16, 4),
        (True, 2, 3, 1),
        *[(False, None, None, None)] * 5,
    ]
    assert (
        collect_ordered_by_id(
            flag_contamination(docs, benchmark_df, min_words=4), "contaminated"
        )
        == [True] + [False] * 6
    )


def test_detects_cjk_items_with_varying_clause_counts_or_one_substitution(
    spark, tmp_path
):
    seven_clauses, eight_clauses = (
        "，".join(
            "".join(generate_han_characters(count * 10 + n, 6)) for n in range(count)
        )
        for count in (7, 8)
    )
    long_item = "".join(generate_han_characters(0, 45))
    docs = numbered(
        spark,
        [
            f"请问{seven_clauses}呢",
            f"请问{eight_clauses}呢",
            f"{long_item[:22]}龍{long_item[23:]}",
            long_item[:12],
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark_df(
        spark, enumerate([seven_clauses, eight_clauses, long_item])
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert collect_ordered_by_id(
        queries.benchmark_leaks(spark, str(tmp_path)), "item_id"
    ) == [0, 1, 2, None]
    assert collect_ordered_by_id(
        corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)), "text"
    ) == [long_item[:12]]


def test_common_prefix_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    def candidates_spy(*args, original=decontamination._candidates):
        candidate_counts.append((pairs_df := original(*args)).count())
        return pairs_df

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    prefix = "Which of the following statements is most likely"
    candidate_counts = []
    items = [f"{prefix} {generate_text(f'item {n}', 12)}" for n in range(2000)]
    mutated_item = " ".join(
        "other" if i in (8, 10, 13, 16, 17, 18) else word
        for i, word in enumerate(items[7].split())
    )
    docs = numbered(
        spark,
        [
            mutated_item,
            *(
                f"{generate_text(n, 5)} {prefix} {generate_text(-n, 12)}"
                for n in range(1, 2000)
            ),
        ],
    )
    overlaps_df = find_overlaps(docs, make_benchmark_df(spark, enumerate(items)))
    assert overlaps_df.select(
        "doc_id", "item_id", "item_words", "matched_words"
    ).collect() == [(0, 7, 20, 13)]
    # The prefix has five seeds; a naive join on each would pair every item with every document.
    assert candidate_counts[0] < 5 * 2000**2 / 1000


def test_rejects_masks_that_could_miss_contamination():
    with pytest.raises(ValueError, match="the masks miss"):
        OverlapConfig(masks=("11111",))
