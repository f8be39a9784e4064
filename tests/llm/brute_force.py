"""Brute-force reference implementations of the operators, for small inputs."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def sliding_windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(size))))


def remove_duplicate_windows(rows: list[tuple], window: int = 13) -> list[list[str]]:
    """Return the words of each (id, text) row after removing n-grams that also occur under a smaller ID."""
    min_doc_ids: dict[tuple, int] = {}
    for doc_id, text in rows:
        for ngram in (
            sliding_windows(split_words(text), window) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    deduplicated = []
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = sliding_windows(words, window) if doc_id is not None else ()
        duplicate_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id
            for j in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def base_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return each text's token count, in-vocabulary count and log10 probability with add-0.1 smoothing.

    The end-of-document token is `None`.
    """
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(text, lower=True), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_text = (
        [counts[token] for token in [*split_words(text, lower=True), None]]
        for text in texts
    )
    return [
        (len(c), sum(map(bool, c)), sum(math.log10((n + 0.1) / total) for n in c))
        for c in counts_per_text
    ]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    words = split_words(text, lower=True)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(w).encode(), 42)
        for w in sliding_windows(words, min(shingle, len(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def hamming_components(values, max_distance: int = 3) -> dict[int, int]:
    edges = (
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return components(values, edges)


def is_contaminated(
    text: str | None, item: str | None, window: int = 16, max_substitutions: int = 3
) -> bool:
    """Return whether any alignment of the two texts has enough matching words within one window.

    Each Han character counts as a word.
    """
    words, item_words = (
        re.findall(r"[一-鿿]|[^\W_一-鿿]+", (value or "").lower())
        for value in (text, item)
    )
    size = min(len(item_words), window)
    min_matches = size - size * max_substitutions // window
    for shift in range(-len(item_words), len(words)):
        matches = [
            0 <= shift + i < len(words) and words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[i : i + window]) >= min_matches for i in range(len(item_words))
        ):
            return True
    return False
