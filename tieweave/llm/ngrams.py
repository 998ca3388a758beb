"""Extract hashed character n-grams from texts without truncation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from tieweave.llm.arrays import GOLDEN_GAMMA

NGRAM_BITS = 32

_SPACE = ord(" ")
_NUM_CODE_POINTS = 0x110000
_WINDOW_SIZE = 2**16

# A block of this size yields a single chunk of n-grams, small enough to sort within the CPU cache.
ONE_WINDOW_BYTES = 60_000


@cache
def _build_normalization_table(letters_only: bool) -> np.ndarray:
    """Build a lookup table that maps word separators to a space and all other code points to themselves."""
    code_points = np.arange(_NUM_CODE_POINTS, dtype=np.uint32)
    characters = code_points.view("U1")
    is_separator = (
        ~np.char.isalpha(characters) if letters_only else np.char.isspace(characters)
    )
    return np.where(is_separator, np.uint32(_SPACE), code_points)


def _to_code_points(
    texts: pa.Array, letters_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts' code points, with a single space around each word, and their row indices."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = _build_normalization_table(letters_only).take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint16), [len(text) for text in padded]
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1] | (rows[1:] != rows[:-1])
    keep_mask[:1] = True
    return code_points[keep_mask], rows[keep_mask]


def ngram_keys(
    texts: pa.Array,
    orders: Sequence[int],
    letters_only: bool = False,
    bits: int = NGRAM_BITS,
) -> Iterator[np.ndarray]:
    """Yield n-gram keys for every space-padded word in a block of texts, in bounded-size chunks.

    Use ``split_keys`` to unpack the keys into row indices and n-gram hashes.
    """
    code_points, rows = _to_code_points(texts, letters_only)
    for start in range(0, len(code_points), _WINDOW_SIZE):
        window = slice(start, start + _WINDOW_SIZE + max(orders) - 1)
        characters = code_points[window].astype(np.uint64)
        window_rows = rows[window]
        prefixes = window_rows.astype(np.uint64) << NGRAM_BITS
        in_word = code_points[window] != _SPACE
        hashes = np.full(len(characters), GOLDEN_GAMMA)
        is_valid = np.ones(len(characters), bool)
        chunks = []
        for order in range(1, max(orders) + 1):
            count = min(_WINDOW_SIZE, max(len(characters) - order + 1, 0))
            hashes = (hashes[:count] + characters[order - 1 :][:count]) * GOLDEN_GAMMA
            if order == 2:
                is_valid = in_word[:count] | in_word[1:][:count]
            elif order > 2:
                is_valid = is_valid[:count] & in_word[order - 2 :][:count]
            if order in orders:
                chunks.append(
                    (prefixes[:count] | (hashes >> (64 - bits))).take(
                        np.flatnonzero(is_valid[:count])
                    )
                )
        yield np.concatenate(chunks)


def grams_of(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32)


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into its row index within the block and its n-gram hash."""
    return (keys >> NGRAM_BITS).astype(np.int64), grams_of(keys)
