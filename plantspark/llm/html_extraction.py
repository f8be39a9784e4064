"""Extracts the main text of web pages with a tree-structured graphical model over their DOM."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.llm import tree_model
from plantspark.llm.arrays import lengths_to_offsets
from plantspark.llm.dom import parse
from plantspark.llm.frames import with_arrow_columns, bounded_sample
from plantspark.llm.page_features import OutlineNode, measures, build_outline, tokens
from plantspark.llm.tree_model import (
    BOILERPLATE,
    CONTENT,
    FRAME,
    NodeFeatures,
    Forest,
    TreeModel,
)

# Pages per training batch, and the minimum number of pages a token must occur on to enter the vocabulary.
_BATCH_PAGES, _MIN_TOKEN_PAGES = 24, 5


@dataclass(frozen=True)
class Extractor:
    """A trained tree model and its token-to-id vocabulary."""

    token_numbers: dict[str, int]
    model: TreeModel

    def blocks(self, htmls: Iterable[str | None]) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks with their marginal probabilities of being content."""
        pages = [build_outline(parse(html)) for html in htmls]
        marginals = self.model.marginals(
            _build_features(pages, map(tokens, pages), self.token_numbers)
        )
        content_probs = iter(marginals[:, CONTENT].clip(max=1).tolist())
        return [
            [(node.text, prob) for node, prob in zip(nodes, content_probs) if node.text]
            for nodes in pages
        ]


def _build_features(
    pages: Sequence[list[OutlineNode]],
    page_tokens: Iterable[Iterable],
    vocab: Mapping[str, int],
) -> NodeFeatures:
    offsets = lengths_to_offsets(np.array(list(map(len, pages)))).tolist()
    links = np.array(
        [
            (offset + node.parent, node.depth)
            for offset, page in zip(offsets, pages)
            for node in page
        ]
    )
    token_ids = [
        sorted(vocab[token] for token in node_tokens if token in vocab)
        for page in page_tokens
        for node_tokens in page
    ]
    flat_ids = np.array([token_id for ids in token_ids for token_id in ids], int)
    return NodeFeatures(
        Forest(*links.T),
        *measures(pages),
        flat_ids,
        lengths_to_offsets(np.array(list(map(len, token_ids)))),
    )


def _align_target_states(nodes: list[OutlineNode], main_text: str) -> list[int]:
    """Derive each node's target state by aligning the page's blocks with the lines of its main text."""
    block_indices = [index for index, node in enumerate(nodes) if node.text]
    matcher = SequenceMatcher(
        None,
        [nodes[index].text for index in block_indices],
        main_text.split("\n"),
        autojunk=False,
    )
    match_counts = [0] * len(nodes)
    for start, _, size in matcher.get_matching_blocks():
        for index in block_indices[start : start + size]:
            match_counts[index] = 1
    for index in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[index].parent] += match_counts[index]
    states = [CONTENT if count else BOILERPLATE for count in match_counts]
    for index, node in enumerate(nodes[1:], 1):
        if match_counts[index] == match_counts[0] > 0:
            states[node.parent] = FRAME
    return states


def _train(examples: Sequence[tuple[str, str]], steps: int) -> Extractor:
    pages = [build_outline(parse(html)) for html, _ in examples]
    page_tokens = [
        [tuple(map(sys.intern, node_tokens)) for node_tokens in tokens(page)]
        for page in pages
    ]
    doc_freqs = Counter(token for page in page_tokens for token in set().union(*page))
    frequent_tokens = sorted(
        token
        for token, count in doc_freqs.items()
        if count >= min(_MIN_TOKEN_PAGES, len(pages) / 20)
    )
    vocab = {token: token_id for token_id, token in enumerate(frequent_tokens)}
    states = [
        _align_target_states(page, main_text)
        for page, (_, main_text) in zip(pages, examples)
    ]
    batch_slices = (
        slice(start, start + _BATCH_PAGES)
        for start in range(0, len(pages), _BATCH_PAGES)
    )
    batches = [
        (
            _build_features(pages[rows], page_tokens[rows], vocab),
            np.concatenate(states[rows]),
        )
        for rows in batch_slices
    ]
    return Extractor(vocab, tree_model.fit(batches, len(vocab), steps))


def fit(
    labelled_df: DataFrame,
    max_pages: int = 4000,
    max_page_bytes: int = 100_000,
    steps: int = 1500,
) -> Extractor:
    """Train an extractor on at most `max_pages` rows of `html` and `main_text` (one line per block).

    Rows are deduplicated. Rows with nulls and pages over `max_page_bytes` are dropped. Raises
    `ValueError` if no pages remain; `page_examples.example_pages` provides synthetic training data.
    """
    valid_df = (
        labelled_df.select("html", "main_text")
        .dropna()
        .filter(F.octet_length("html") <= max_page_bytes)
    )
    deduped_df = valid_df.distinct().withColumn(
        "version", F.xxhash64(*valid_df.columns)
    )
    if not (
        examples := bounded_sample(deduped_df, max_pages, "version")
        .drop("version")
        .collect()
    ):
        raise ValueError("there are no labelled pages")
    return _train(examples, steps)


def _extract_main_texts(
    htmls: pa.Array, extractor: Extractor, threshold: float
) -> Sequence:
    blocks = extractor.blocks(htmls.to_pylist())
    return (
        [
            "\n".join(text for text, prob in page if prob >= threshold)
            for page in blocks
        ],
        [
            min((max(prob, 1 - prob) for _, prob in page), default=1.0)
            for page in blocks
        ],
    )


def extract(
    pages: DataFrame, extractor: Extractor, threshold: float = 0.5
) -> DataFrame:
    """Add the main `text` of each page's full `html`, and the `confidence` of its least certain block.

    The text has one line for each block whose marginal probability of being content is at least
    `threshold`, in page order. It is empty for null or empty pages and for pages without an article.
    Malformed or deeply nested markup is tolerated. Rows are processed independently, so ids may be
    null or duplicated.
    """
    extract_fn = partial(_extract_main_texts, extractor=extractor, threshold=threshold)
    return with_arrow_columns(
        pages, extract_fn, "text string, confidence double", ["html"]
    )
