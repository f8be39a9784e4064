import os
import random
from collections import Counter
from itertools import accumulate, groupby
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plantspark.llm import packing, queries
from plantspark.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, numbered, generate_text


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    rng = random.Random(0)
    characters = [chr(code_point) for code_point in [*range(0xD800), 0x1F600]]
    texts = [
        *(f"a{c}'s 1{c}{c} \n{c}" for c in characters),
        *tokenizer.decode_batch(
            [[token_id] for token_id in range(tokenizer.get_vocab_size())]
        ),
        *("".join(rng.choices(" \n\t\r\xa0'sdé1.", k=30)) for _ in range(2000)),
        *(
            "".join(
                rng.choices(" \n\t\xa0'sdé1.😀\x1c\x85", [150] * 10 + [1] * 3, k=1500)
            )
            for _ in range(200)
        ),
        f"😀 {generate_text(1, 60)} <|endoftext|> {generate_text(2, 60)}",
        "a <|endoftext|> b",
        " " * 5000 + "x",
    ]
    expected = [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    actual = Encoder(get_tokenizer_path(name).read_text("utf-8")).encode(
        pa.array(texts)
    )
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, actual, expected)
        if actual_ids.tolist() != expected_ids
    ] == []


@pytest.mark.parametrize("open_early", [False, True])
def test_bin_packer_placement_minimizes_sum_of_squares(open_early):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 12)

    packer, gaps = packing.BinPacker(12, open_early), []
    for size in random.Random(1).choices(range(1, 13), k=300):
        candidates = [
            [*gaps[:n], gap - size, *gaps[n + 1 :]]
            for n, gap in enumerate(gaps)
            if gap >= size
        ]
        if open_early or not candidates:
            candidates.append([*gaps, 12 - size])
        bin_index, offset = packer.place(size)
        gaps += [12] * (bin_index == len(gaps))
        assert offset == 12 - gaps[bin_index]
        gaps[bin_index] -= size
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


def test_pieces_reconstruct_documents_and_are_contiguous_within_sequences(spark):
    at_capacity, over_capacity = " a" * 63, " a" * 64
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text("long", 30_000),
        at_capacity,
        over_capacity,
        *(generate_text(n, n) for n in range(90)),
    ]
    packed_df = packing.pack_documents(
        numbered(spark, texts),
        str(get_tokenizer_path()),
        capacity=64,
        pool_bytes=20_000,
    ).cache()
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))

    pieces_by_document = [
        list(group_pieces)
        for _, group_pieces in groupby(sorted(pieces), attrgetter("doc_id"))
    ]
    for text, group_pieces in zip(texts, pieces_by_document, strict=True):
        expected_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (
            np.frombuffer(b"".join(piece.ids for piece in group_pieces), "<u4").tolist()
            == expected_ids
        )
        assert [(p.piece, p.start) for p in group_pieces] == list(
            enumerate([0, *range(group_pieces[0].length, len(expected_ids), 64)])
        )

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    for sequence_id, group in groupby(
        sorted(pieces, key=attrgetter("sequence_id", "offset")),
        attrgetter("sequence_id"),
    ):
        group_pieces = list(group)
        *offsets, total_length = accumulate(
            (piece.length for piece in group_pieces), initial=0
        )
        assert [
            piece.offset for piece in group_pieces
        ] == offsets and total_length <= 64
        assert sequences[sequence_id] == b"".join(piece.ids for piece in group_pieces)


def test_packs_all_rows_with_null_and_duplicate_ids(spark):
    pieces = packing.pack_documents(
        make_documents_df(spark, [(None, "a"), (1, "b")] * 8),
        str(get_tokenizer_path()),
        capacity=8,
    ).collect()
    assert Counter(piece.doc_id for piece in pieces) == {None: 8, 1: 8}
    assert len({piece.sequence_id for piece in pieces}) == 4


def test_packing_overhead_is_below_one_percent(spark, data_root):
    pieces = queries.packed_pieces(spark, str(data_root / "sf0.01")).toPandas()
    assert pieces["sequence_id"].nunique() < 1.01 * pieces["length"].sum() / 1024
