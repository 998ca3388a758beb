"""Looking up, grouping and hashing in NumPy, for the part of a graph that one task holds."""

import numpy as np

_XXH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def find_indices(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` stands among ``ids``, which must hold them all."""
    order = np.argsort(ids)
    return order[np.searchsorted(ids[order], wanted)].astype(np.int32)


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal integers."""
    starts = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] - 1))
    return starts, np.diff(starts, append=len(ordered))


def sum_pair_weights(
    groups: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a group and a value in ascending order, with their weight. Both lie in [0, 2**31)."""
    keys = groups.astype(np.int64) << 32 | values
    order = np.argsort(keys)
    starts, _ = runs(keys[order])
    distinct = keys[order[starts]]
    return (
        distinct >> 32,
        distinct & 0xFFFFFFFF,
        np.add.reduceat(weights[order], starts),
    )


def argmax_by_group(groups: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """In each run of ``groups``, the place with the largest keys. Later keys break the ties of earlier ones."""
    left = np.arange(len(groups))
    for key in keys:
        starts, lengths = runs(groups[left])
        left = left[
            key[left] == np.repeat(np.maximum.reduceat(key[left], starts), lengths)
        ]
    return left


def xxhash64(ids: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of each 64-bit integer, equal to the SQL function of that name."""
    first, second, third, fourth, fifth = _XXH_PRIMES
    lane = ids.astype(np.uint64) * second
    mixed = (np.full(len(ids), seed, np.int64).view(np.uint64) + fifth + 8) ^ (
        (lane << 31 | lane >> 33) * first
    )
    mixed = (mixed << 27 | mixed >> 37) * first + fourth
    mixed = (mixed ^ mixed >> 33) * second
    mixed = (mixed ^ mixed >> 29) * third
    return (mixed ^ mixed >> 32).view(np.int64)
