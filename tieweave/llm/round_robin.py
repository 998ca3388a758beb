"""Deficit round-robin scheduling of token queues (Shreedhar and Varghese, 1995), adapted for parallel tasks.

Each round fills one sequence. Each queue in turn is credited with its weighted share of the remaining capacity,
emits the integer part of its credit as tokens, and carries the fraction over to the next sequence as its deficit.
The last queue takes all remaining capacity, so every sequence is filled exactly.

Credits are cumulative, so the scheduler state depends only on the total number of tokens allocated. A task can
therefore compute the deficits at any sequence without waiting for earlier partitions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The sum of the integer weights. Its square must fit in 63 bits.
_TOTAL_WEIGHT = 2**30


class RoundRobin(NamedTuple):
    """Start offsets (``before``) and ``weights``, indexed by phase and queue. A phase ends when a queue is exhausted."""

    before: np.ndarray
    weights: np.ndarray

    @classmethod
    def plan(cls, queue_sizes: np.ndarray, shares: np.ndarray) -> RoundRobin:
        """Build a schedule that drains all queues. Queues with a zero share start once the others are empty."""
        weights = np.ceil(shares / (shares.sum() or 1) * _TOTAL_WEIGHT).astype(np.int64)
        allocated = np.zeros(len(queue_sizes), np.int64)
        phases = []
        while (remaining := queue_sizes - allocated).any():
            active_weights = (
                weights * (remaining > 0)
                if weights[remaining > 0].any()
                else np.sign(remaining)
            )
            phases.append((allocated, active_weights))
            allocated = (
                allocated
                + _allocate_tokens(
                    np.array([_tokens_until_exhausted(remaining, active_weights)]),
                    active_weights[None],
                )[0]
            )
        return cls(*map(np.array, zip(*phases, (allocated, np.zeros_like(weights)))))

    def given(self, total_tokens: np.ndarray) -> np.ndarray:
        """Return the cumulative token count per queue, with one row for each value in ``total_tokens``."""
        phase_starts = self.before.sum(axis=1)
        phases = np.searchsorted(phase_starts, total_tokens, "right") - 1
        return self.before[phases] + _allocate_tokens(
            total_tokens - phase_starts[phases], self.weights[phases]
        )

    def turn_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each queue position to its zero-based position in the global schedule."""
        phases = (self.before[:, queues] <= positions).sum(axis=0) - 1
        capacity = _required_capacity(
            queues, positions - self.before[phases, queues] + 1, self.weights[phases]
        )
        return self.before.sum(axis=1)[phases] + capacity - 1


def _allocate_tokens(capacity: np.ndarray, weights: np.ndarray) -> np.ndarray:
    allocated = np.empty_like(weights)
    suffix_sums = _suffix_weight_sums(weights)
    for queue in range(weights.shape[1]):
        allocated[:, queue] = _mul_div_floor(
            capacity, weights[:, queue], suffix_sums[:, queue]
        )
        capacity = capacity - allocated[:, queue]
    return allocated


def _required_capacity(
    queues: np.ndarray, token_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Invert ``_allocate_tokens``: return the minimum capacity at which each queue emits ``token_counts`` tokens."""
    rows = np.arange(len(queues))
    suffix_sums = _suffix_weight_sums(weights)
    capacity = -_mul_div_floor(
        -token_counts, suffix_sums[rows, queues], weights[rows, queues]
    )
    for queue in reversed(range(weights.shape[1] - 1)):
        is_later = queues > queue
        capacity[is_later] = (
            _mul_div_floor(
                capacity[is_later] - 1,
                suffix_sums[is_later, queue],
                suffix_sums[is_later, queue + 1],
            )
            + 1
        )
    return capacity


def _tokens_until_exhausted(remaining: np.ndarray, weights: np.ndarray) -> int:
    """Binary search for the largest total allocation that does not exceed any queue's remaining tokens."""
    low, high = 0, int(remaining.sum())
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high)
            if (_allocate_tokens(np.array([mid]), weights[None]) <= remaining).all()
            else (low, mid - 1)
        )
    return low


def _suffix_weight_sums(weights: np.ndarray) -> np.ndarray:
    """Return the inclusive suffix sums of the queue weights, clamped to at least 1 to avoid division by zero."""
    return np.maximum(np.cumsum(weights[:, ::-1], axis=1)[:, ::-1], 1)


def _mul_div_floor(
    values: np.ndarray, numerators: np.ndarray, denominators: np.ndarray
) -> np.ndarray:
    """Compute the floor of ``values * numerators / denominators`` without overflowing the intermediate product."""
    quotient, remainder = np.divmod(values, denominators)
    return quotient * numerators + remainder * numerators // denominators
