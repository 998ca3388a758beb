"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile ranks the most frequent character n-grams. Each text is assigned the language whose profile has the
smallest out-of-place distance to the text's own profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from tieweave.llm.arrays import concat_ranges, count_keys
from tieweave.llm.ngrams import ONE_WINDOW_BYTES, grams_of, ngram_keys, split_keys
from tieweave.llm.workers import (
    iter_blocks,
    map_batches,
    map_texts,
    sanitize_text,
    with_fields,
)
from tieweave.plans.skew import top_k

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles sorted by language. Each holds n-gram hashes in ascending order and their frequency ranks."""

    languages: list[str]
    grams: list[np.ndarray]
    ranks: list[np.ndarray]
    size: int

    def closest(self, texts: pa.Array, text_profile_size: int) -> pa.StructArray:
        """Return the closest language and its similarity score for each text in a block."""
        rows, ngrams, ranks = _build_text_profiles(texts, text_profile_size)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        ngram_counts = np.bincount(rows, minlength=len(texts))
        distances = []
        for lang_ngrams, lang_ranks in zip(self.grams, self.ranks):
            positions = np.minimum(
                np.searchsorted(lang_ngrams, unique_ngrams), len(lang_ngrams) - 1
            )
            expected = np.where(
                lang_ngrams[positions] == unique_ngrams,
                lang_ranks[positions],
                -self.size,
            )
            distances.append(
                np.bincount(
                    rows,
                    np.minimum(np.abs(expected[inverse] - ranks), self.size),
                    len(texts),
                )
            )

        # The final candidate (UNDETERMINED) has the maximum distance, so argmax picks it only if there are no profiles.
        scores = 1 - np.array([*distances, ngram_counts * self.size]) / (
            ngram_counts * self.size
        )
        has_letters = ngram_counts > 1
        best_idx = np.where(has_letters, scores.argmax(axis=0), len(self.languages))
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=0) * has_letters], ["lang_pred", "lang_score"]
        )


def learn_profiles(
    docs: DataFrame, text: str = "text", language: str = "lang", size: int = 1000
) -> LanguageProfiles:
    """Build a profile of the top ``size`` n-grams per language from all texts with a non-null language.

    Counts are pre-aggregated in each task and shuffled by language and n-gram, so a dominant language does not
    cause skew. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        col(language).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    counts = (
        map_batches(
            labelled.filter(col("lang").isNotNull()),
            _count_ngrams,
            "lang string, gram long, count long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    ranked = top_k(counts, ["lang"], [desc("count"), "gram"], size, "rank")
    entries = sort_array(collect_list(struct("gram", "rank")))
    profiles = ranked.groupBy("lang").agg(
        entries["gram"].alias("grams"), entries["rank"].alias("ranks")
    )
    rows = profiles.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"column {language} holds more than {MAX_LANGUAGES} languages")
    ngrams = [np.array(row.grams, np.uint32) for row in rows]
    ranks = [np.array(row.ranks) - 1 for row in rows]
    return LanguageProfiles([row.lang for row in rows], ngrams, ranks, size)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    text_profile_size: int = 300,
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``. Scores range from 0 (no shared n-grams) to 1 (all ranks match).

    Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if there are no
    profiles. Ties are broken by language name. Texts are never truncated. All rows, including duplicates, and all
    other columns are preserved; existing ``lang_pred`` and ``lang_score`` columns are overwritten.
    """
    prediction = map_texts(
        lambda texts: profiles.closest(texts, text_profile_size),
        text,
        "struct<lang_pred: string, lang_score: double>",
        ONE_WINDOW_BYTES,
    )
    return with_fields(docs, prediction, "lang_pred", "lang_score")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            chunks = (
                keys
                for block in iter_blocks(texts)
                for keys in ngram_keys(block, ORDERS, letters_only=True)
            )
            ngrams, counts = count_keys(map(grams_of, chunks))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams.astype(int),
                    "count": counts,
                }
            )


def _build_text_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, hashes and ranks of each text's top n-grams. Ties break by hash, as in language profiles."""
    keys, counts = count_keys(ngram_keys(texts, ORDERS, letters_only=True))
    rows, ngrams = split_keys(keys)
    # Packing the sort key and index into one integer and sorting it is several times faster than a stable argsort.
    sort_key = (rows + 1) * counts.max() - counts
    order = np.sort(sort_key * len(keys) + np.arange(len(keys))) % len(keys)
    ranks = concat_ranges(0, np.bincount(rows))
    top_idx = order[ranks < size]
    return rows[top_idx], ngrams[top_idx], ranks[ranks < size]
