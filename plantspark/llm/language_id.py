"""Compression-based language identification: predicts the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantspark.llm.arrays import combine, lengths_to_offsets, segment_sums
from plantspark.llm.frames import with_arrow_columns, map_partitions, split_text_batches
from plantspark.llm.words import TokenizedBatch

UNDETERMINED = "und"

# Longer runs of letters, as in scripts without spaces, are split into dictionary entries of this length.
_WORD_CHUNK_PATTERN = r"([^\s\p{P}]{16})"

# Texts are compressed in chunks so that a long text cannot act as its own dictionary.
_CHUNK_BYTES = 2048

# Zstandard stores very short inputs uncompressed. This padding makes every input worth compressing.
_PADDING = bytes(64)

# Greedy matching of four bytes or more, with tables large enough to index a whole dictionary.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 1,
    "window_log": 18,
}


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize texts to lowercase words delimited by single spaces, since case and markup carry no language signal."""
    words = TokenizedBatch.folded(texts)
    phrases = words.phrases(words.offsets[:-1], words.offsets[1:])
    return [
        b" %b " % phrase if count else b""
        for phrase, count in zip(phrases, words.counts)
    ]


@dataclass(frozen=True)
class LanguageDictionaries:
    """One raw-content zstandard dictionary per language, sorted by language name."""

    contents: dict[str, bytes]

    def compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return compressed sizes in bytes, with one row per text and one column per dictionary."""
        normalized = _normalize_texts(texts)
        chunks = [
            text[start : start + _CHUNK_BYTES]
            for text in normalized
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
        sizes = np.empty((len(chunks), len(self.contents)), np.int64)
        for column, content in enumerate(self.contents.values()):
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compress = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            ).compress
            sizes[:, column] = [len(compress(chunk + _PADDING)) for chunk in chunks]
        return segment_sums(
            sizes,
            lengths_to_offsets([-(-len(text) // _CHUNK_BYTES) for text in normalized]),
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    """Yield per-batch document frequencies for each language and word."""
    for batch in split_text_batches(batches):
        words = TokenizedBatch.folded(
            pc.replace_substring_regex(batch["text"], _WORD_CHUNK_PATTERN, r"\1 ")
        )
        _, first_indices = np.unique(
            combine(words.hashes, words.owners), return_index=True
        )
        doc_words = pa.table(
            {
                "lang": batch["lang"].take(words.owners[first_indices]),
                "word": words.strings().take(first_indices),
            }
        )
        doc_freqs = doc_words.group_by(
            doc_words.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        yield [column.combine_chunks() for column in doc_freqs.columns]


def fit(
    docs: DataFrame,
    samples_per_language: int = 2000,
    dictionary_words: int = 15_000,
    max_languages: int = 256,
) -> LanguageDictionaries:
    """Build a dictionary per language from rows with a non-null `lang` and at least one letter in `text`.

    About `samples_per_language` whole texts per language are sampled by hash. Each dictionary holds the
    top `dictionary_words` words by document frequency, with the most frequent last, where back-references
    are cheapest. Rows are not deduplicated, and frequency ties are broken lexicographically. Raises
    `ValueError` for more than `max_languages` languages, which bounds both the sample and the model.
    """
    valid_df = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    row_hash = F.xxhash64("doc_id", "text")
    lang_stats = (
        valid_df.groupBy("lang")
        .agg(F.count("*"), F.min(row_hash))
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_stats) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    if not lang_stats:
        return LanguageDictionaries({})
    # Offset each cutoff from the language's minimum hash so that its sample is never empty.
    cutoffs = [
        (lang, min(min_hash + 2**64 * samples_per_language // count, 2**63 - 1))
        for lang, count, min_hash in lang_stats
    ]
    cutoff = F.create_map(*(F.lit(value) for pair in cutoffs for value in pair))[
        F.col("lang")
    ]
    sample_df = valid_df.filter(row_hash <= cutoff).select("lang", "text")
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("texts"), "word")
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")), asc=False)[
        "word"
    ]
    dictionaries = (
        map_partitions(
            sample_df,
            _count_document_frequencies,
            "lang string, word string, texts long",
        )
        .groupBy("lang", "word")
        .agg(F.sum("texts").alias("texts"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= dictionary_words)
        .groupBy("lang")
        .agg(F.array_join(sorted_words, " "))
        .collect()
    )
    # Zstandard ignores dictionaries shorter than eight bytes.
    return LanguageDictionaries(
        {lang: f" {words} ".rjust(8).encode() for lang, words in sorted(dictionaries)}
    )


def _classify(
    texts: pa.Array, model: LanguageDictionaries, min_margin: float
) -> Sequence:
    best_lang = np.full(len(texts), UNDETERMINED, object)
    margin = np.zeros(len(texts))
    score = np.zeros(len(texts))
    if model.contents:
        rows = np.flatnonzero(_has_letter(texts))
        sizes = model.compressed_sizes(texts.take(rows))
        best_lang[rows] = np.array(list(model.contents), object)[sizes.argmin(axis=1)]
        sorted_sizes = np.sort(
            np.column_stack([sizes, np.full(len(rows), np.inf)]), axis=1
        ).clip(1)
        margin[rows] = 1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]
        # The random noise in a compressed size is a fraction of its square root.
        score[rows] = 1 / np.exp(
            4 * (sorted_sizes[:, :1] - sorted_sizes) / np.sqrt(sorted_sizes[:, :1])
        ).sum(axis=1)
    rejected = (margin < min_margin) | (score == 0)
    return (
        np.where(rejected, UNDETERMINED, best_lang),
        best_lang,
        margin,
        score,
        rejected,
    )


def identify_language(
    docs: DataFrame, model: LanguageDictionaries, min_margin: float = 0.02
) -> DataFrame:
    """Add the predicted language of each text.

    `best_lang` is the language whose dictionary compresses the text best, with ties broken by name.
    `margin` is the fraction of bytes saved relative to the runner-up, and `score` is a confidence from
    0 to 1. If the margin is below `min_margin`, as for very short texts and mixed or unknown languages,
    the text is `rejected`. `language` is `und` for rejected texts and `best_lang` otherwise.

    Null texts, texts without letters, and all texts under an empty model are rejected, with
    `best_lang` set to `und` and zero margin and score. Each prediction depends only on the row's text.
    """
    return with_arrow_columns(
        docs,
        partial(_classify, model=model, min_margin=min_margin),
        "language string, best_lang string, margin double, score double, rejected boolean",
    )
