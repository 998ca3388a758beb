"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tieweave.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

SHINGLE_WORDS = 5


def word_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit shingle hashes in text order, and the shingle count of each text.

    Texts are lowercased and split on whitespace. A text under ``shingle_words`` words, even if empty, is one shingle.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    word_counts = pc.list_value_length(word_lists).to_numpy()
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that a short text's shingle does not include words from the next text.
    offsets = lengths_to_offsets(word_counts + shingle_words - 1)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = vocab_hashes[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded_hashes) - shingle_words + 1, np.uint64)
    for i in range(shingle_words):
        hashes *= GOLDEN_GAMMA
        hashes += padded_hashes[i : i + len(hashes)]
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 1)
    return mix64(hashes[concat_ranges(offsets[:-1], shingle_counts)]), shingle_counts
