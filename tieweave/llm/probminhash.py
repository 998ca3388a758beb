"""ProbMinHash signatures (Ertl, "ProbMinHash", 2020) and probability Jaccard similarity for weighted sets.

Each element generates a Poisson process with its weight as the rate, and each arrival is assigned to a random
register. A register stores the element with the earliest arrival. The probability that two sets match in a register
is their probability Jaccard similarity, which reduces to the ordinary Jaccard similarity for equal weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tieweave.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    count_keys,
)
from tieweave.llm.shingles import word_shingles
from tieweave.llm.workers import ROW_BITS, iter_blocks

_ELEMENT_BITS = 64 - ROW_BITS
_TAG_MASK = np.uint64(0xFF)


class WeightedSets(NamedTuple):
    """Non-empty weighted sets stored in flat arrays and delimited by ``offsets``. Each set is sorted by element."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_words: int) -> WeightedSets:
        """Build one set of shingles per text, weighted by occurrence count."""
        parts = []
        for block in iter_blocks(texts):
            hashes, counts = word_shingles(block, shingle_words)
            keys, weights = count_keys(
                [
                    lengths_to_row_indices(counts).astype(np.uint64) << _ELEMENT_BITS
                    | hashes >> ROW_BITS
                ]
            )
            parts.append(
                (
                    keys << ROW_BITS,
                    weights,
                    np.bincount((keys >> _ELEMENT_BITS).astype(np.int64)),
                )
            )
        elements, weights, sizes = map(np.concatenate, zip(*parts))
        return cls(elements, weights, lengths_to_offsets(sizes))

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return a one-byte tag of the earliest-arriving element for each set and register.

        An element is pruned once its arrival time exceeds the maximum across its set's registers, so a large set
        costs little more than one arrival per element.
        """
        sizes = np.diff(self.offsets)
        # Positive doubles sort like their bit patterns, so one minimum updates both the time and its low-byte tag.
        min_times = np.full((len(sizes), num_registers), np.iinfo(np.uint64).max)
        set_ids = lengths_to_row_indices(sizes)
        states = self.elements
        inv_weights = 1 / self.weights
        last_times = np.zeros(len(self.elements))
        while len(set_ids):
            steps = min(max(min_times.size // len(set_ids), 1), num_registers)
            next_states = (
                states
                + np.arange(1, steps + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
            )
            random_bits = mix64(next_states)
            intervals = (
                np.log(((random_bits >> 32).view(np.int64) + 0.5) * 2.0**-32)
                * -inv_weights
            )
            intervals[0] += last_times
            times = np.cumsum(intervals, axis=0) if steps > 1 else intervals
            register_idx = set_ids * num_registers + (
                ((random_bits >> 8).view(np.int64) & 0xFFFFFF) * num_registers >> 24
            )
            np.minimum.at(
                min_times.ravel(),
                register_idx.ravel(),
                (times.view(np.uint64) & ~_TAG_MASK | random_bits & _TAG_MASK).ravel(),
            )
            active = np.flatnonzero(
                times[-1].view(np.uint64)
                <= (min_times.max(axis=1) | _TAG_MASK)[set_ids]
            )
            set_ids = set_ids[active]
            states = next_states[-1][active]
            inv_weights = inv_weights[active]
            last_times = times[-1][active]
        return min_times.astype(np.uint8)

    def similarities(self, query_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Compute the exact probability Jaccard similarity between the query set and each candidate set.

        This is the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over the common elements ``i``. With elements sorted
        by ``y / x``, the maximum switches from the x term to the y term at ``i``, so prefix sums give all inner sums.
        """
        query_slice = slice(self.offsets[query_id], self.offsets[query_id + 1])
        sizes = self.offsets[candidate_ids + 1] - self.offsets[candidate_ids]
        candidate_pos = concat_ranges(self.offsets[candidate_ids], sizes)
        pair_ids = lengths_to_row_indices(sizes)
        candidate_totals = np.bincount(pair_ids, self.weights[candidate_pos])
        query_pos = np.minimum(
            query_slice.start
            + np.searchsorted(self.elements[query_slice], self.elements[candidate_pos]),
            query_slice.stop - 1,
        )
        is_common = self.elements[query_pos] == self.elements[candidate_pos]
        x = self.weights[query_pos[is_common]]
        y = self.weights[candidate_pos[is_common]]
        pair_ids = pair_ids[is_common]

        order = np.lexsort((y / x, pair_ids))
        x, y = x[order], y[order]
        pair_offsets = lengths_to_offsets(
            np.bincount(pair_ids, minlength=len(candidate_ids))
        )
        x_cumsum = lengths_to_offsets(x)
        y_cumsum = lengths_to_offsets(y)
        x_mass = self.weights[query_slice].sum() - (
            x_cumsum[pair_offsets[pair_ids + 1]] - x_cumsum[1:]
        )
        y_mass = candidate_totals[pair_ids] - (
            y_cumsum[1:] - y_cumsum[pair_offsets[pair_ids]]
        )
        return np.bincount(pair_ids, 1 / (x_mass / x + y_mass / y), len(candidate_ids))
