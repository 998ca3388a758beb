"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to one bin, which stores its minimum hash (Li, Owen and Zhang, 2012). An empty
bin copies the first non-empty bin in its own random probe sequence (Shrivastava, "Optimal densification",
2017). Only a few low bits of each bin are stored (Li and König, "b-bit minwise hashing", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length, lower, sha2

from tieweave.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    mix64,
    lengths_to_row_indices,
    rows_to_binary_array,
)
from tieweave.llm.shingles import SHINGLE_WORDS, word_shingles
from tieweave.llm.workers import map_texts, prepare_workers, sanitize_text


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares MinHash fingerprints of ``bins * bits / 8`` bytes."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 8:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the bins must fill whole bytes"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the binary fingerprint of the full text, regardless of its length.

        Fingerprints ignore differences in case and whitespace. A text shorter than the shingle size is treated
        as a single shingle. Null, empty and blank texts all have the same fingerprint.
        """
        return map_texts(
            lambda texts: rows_to_binary_array(self.sketch(texts)), text, "binary"
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints.

        Returns null if either fingerprint is null.
        """
        prepare_workers(SparkSession.active())
        zeros = bytes(self.bins * self.bits // 8)

        @arrow_udf("double")
        def compare(first: pa.Array, second: pa.Array) -> pa.Array:
            sketches = (
                get_bytes_and_offsets(array.fill_null(zeros))[0].reshape(
                    len(array), len(zeros)
                )
                for array in (first, second)
            )
            return pc.if_else(
                pc.and_(first.is_valid(), second.is_valid()),
                self.estimate(*sketches),
                None,
            )

        return compare(left, right)

    def sketch(self, texts: pa.Array) -> np.ndarray:
        """Return bit-packed MinHash sketches, one row per text."""
        hashes, counts = word_shingles(texts, self.shingle_words)
        bin_indices = lengths_to_row_indices(counts) * self.bins + (
            (hashes >> 32) * np.uint64(self.bins) >> 32
        ).astype(np.int64)
        min_hashes = np.full(len(texts) * self.bins, np.iinfo(np.uint64).max)
        np.minimum.at(min_hashes, bin_indices, hashes)
        densified = min_hashes[
            self._donors(np.bincount(bin_indices, minlength=len(min_hashes)) > 0)
        ].reshape(-1, self.bins)
        # Salt by bin index so that a low-bit collision between two short texts does not repeat in every densified bin.
        low_bits = (
            mix64(densified + np.arange(self.bins, dtype=np.uint64)).astype(np.uint8)
            & self._mask
        )
        return np.bitwise_or.reduce(
            low_bits.reshape(len(texts), -1, len(self._shifts)) << self._shifts, axis=2
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the fraction of matching bins, corrected for random b-bit hash collisions."""
        differences = left ^ right
        matches = sum(
            ((differences >> shift) & self._mask == 0).sum(axis=1)
            for shift in self._shifts
        )
        collision_prob = 2.0**-self.bits
        return np.maximum(
            (matches / self.bins - collision_prob) / (1 - collision_prob), 0
        )

    @property
    def _mask(self) -> np.uint8:
        return np.uint8(2**self.bits - 1)

    @property
    def _shifts(self) -> np.ndarray:
        return np.arange(0, 8, self.bits, dtype=np.uint8)

    def _donors(self, is_filled: np.ndarray) -> np.ndarray:
        """Return the densification source index for each bin of each text. Non-empty bins map to themselves."""
        source_indices = np.arange(len(is_filled))
        empty_indices = np.flatnonzero(~is_filled)
        bins = empty_indices % self.bins
        for offsets in _compute_probe_offsets(self.bins):
            source_indices[empty_indices] = probe_indices = (
                empty_indices + offsets[bins]
            )
            still_empty = ~is_filled[probe_indices]
            empty_indices = empty_indices[still_empty]
            bins = bins[still_empty]
            if not len(empty_indices):
                break
        return source_indices


def add_fingerprints(
    docs: DataFrame, text: str = "text", fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column without a shuffle. All rows are preserved, including duplicates."""
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(text))


def compare_revisions(
    revisions: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Estimate each text's similarity to its edited version and, as a baseline, to another document.

    Expects the columns ``doc_id``, ``text``, its ``fingerprint``, the ``edited`` text, and ``next_fingerprint``.
    """
    fingerprinted_df = revisions.withColumn(
        "edited_fingerprint", fingerprinter.fingerprint("edited")
    )
    return fingerprinted_df.select(
        "doc_id",
        length(sanitize_text("text")).cast("long").alias("n_chars"),
        sha2(sanitize_text("edited"), 256).alias("edited_sha256"),
        *(
            lower(F.hex(name)).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        fingerprinter.likeness("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprinter.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


@cache
def _compute_probe_offsets(bins: int) -> np.ndarray:
    """Return probe offsets indexed by attempt and bin. A sequence never revisits a bin, as it would still be empty."""
    sort_keys = mix64(
        np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).reshape(bins, bins)
    return np.argsort(sort_keys, axis=0) - np.arange(bins)
