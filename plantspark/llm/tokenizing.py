"""Encodes text as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Input on which `tiktoken` and `tokenizers` may disagree: characters outside long-stable Unicode blocks
# (Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul), and very long runs of whitespace.
_FALLBACK_PATTERN = re.compile(
    "[^\t-\r -~\xa0-\u04ff\u1e00-\u1eff\u2010-\u2027\u20ac\u3001-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]|[\t-\r \xa0]{200}"
)

# Splits text into short chunks at word ends. No token extends from a word into the following
# whitespace, so the chunks can be encoded independently.
_CHUNK_PATTERN = re.compile(r".{128,}?\S(?=[ \n])|.+", re.DOTALL)


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if model.get("type") != "BPE" or any(options) or spec.get("normalizer"):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _build_tiktoken_encoding(spec: dict) -> tiktoken.Encoding:
    # The vocabulary stores visible bytes as is and maps the rest to code points starting at U+0100.
    remapped_bytes = [
        value
        for value in range(256)
        if chr(value) == " " or not chr(value).isprintable()
    ]
    byte_decoder = {256 + index: value for index, value in enumerate(remapped_bytes)}
    num_ranks = 256 + len(spec["model"]["merges"])
    vocabulary = spec["model"]["vocab"].items()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary
        if rank < num_ranks
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without padding or truncation.

    If the file defines a plain byte-level BPE whose ids equal its merge ranks, texts are encoded with
    `tiktoken`, which returns the same ids about five times as fast. If a text matches `_FALLBACK_PATTERN`,
    only the matching chunks fall back to the slower `tokenizers`, which also keeps its memory usage low.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        self._definition = definition
        self._added = [token["content"] for token in spec.get("added_tokens", ())]
        self._ranked = (
            _build_tiktoken_encoding(spec) if _is_plain_byte_bpe(spec) else None
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @property
    def vocabulary_size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def _ids(self, text: str, by_ranks: bool) -> np.ndarray:
        if by_ranks:
            return self._ranked.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _encode(self, text: str, needs_fallback: bool) -> np.ndarray:
        if self._ranked is None or any(token in text for token in self._added):
            return self._ids(text, by_ranks=False)
        if not needs_fallback:
            return self._ids(text, by_ranks=True)
        return np.concatenate(
            [
                self._ids(chunk, by_ranks=not _FALLBACK_PATTERN.search(chunk))
                for chunk in _CHUNK_PATTERN.findall(text)
            ]
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.fill_null("")
        needs_fallback = pc.match_substring_regex(texts, _FALLBACK_PATTERN.pattern)
        return list(map(self._encode, texts.to_pylist(), needs_fallback.to_pylist()))


# Encoders are slow to build, so each worker process caches the most recent one.
get_encoder = lru_cache(maxsize=1)(Encoder)
