"""End-to-end pipeline tests on a corpus with injected defects. All texts and insults are synthetic."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import collect_ordered_by_id, generate_text
from tests.tables import table

PASSAGE = generate_text("passage", 60)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    benchmark_item = generate_text("item", 30)
    long_text = generate_text("long", 3000)
    clean_docs = {n: generate_text(n, 80) for n in range(100)} | {
        100: long_text,
        101: f"{generate_text(101, 80)}\n{PASSAGE}",
    }
    toxic_docs = {
        n: f"{generate_text(n, 40)} Ka blorgish mi! {generate_text(-n, 40)}"
        for n in range(200, 230)
    }
    injected_docs = {
        300: clean_docs[0],
        301: f"{long_text.upper()} ka",
        302: f"{generate_text(302, 80)}\n{PASSAGE}\nNe ru.",
        303: f"{generate_text(303, 80)} {benchmark_item.title()}",
    }
    tables = {
        "documents": table(
            spark,
            "doc_id bigint, text string",
            (clean_docs | toxic_docs | injected_docs).items(),
        ),
        "labels": table(
            spark,
            "doc_id bigint, toxic bigint",
            ((n, int(n in toxic_docs)) for n in range(220)),
        ),
        "benchmark": table(spark, "item_id bigint, text string", [(0, benchmark_item)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    token_ids_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    decode = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    ).decode
    assert {
        n: decode(token_ids[:-1]) for n, token_ids in token_ids_by_doc.items()
    } == clean_docs | {302: f"{generate_text(302, 80)}\nNe ru."}


def test_passage_dedup_updates_n_chars_and_drops_emptied_documents(spark):
    texts = [PASSAGE, f"Äb {PASSAGE}", PASSAGE, "", None]
    docs = table(
        spark,
        "doc_id bigint, text string, n_chars bigint",
        ((n, text, 7) for n, text in enumerate(texts)),
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert collect_ordered_by_id(deduplicated_df, "text", "n_chars") == [
        (PASSAGE, len(PASSAGE)),
        ("Äb", 2),
        ("", 0),
        (None, 7),
    ]
