"""Compress neighbourhood sketches by dropping the registers already covered by a few hub users, the *landmarks*.

A user d hops from a landmark reaches in h hops everything that the landmark reaches in h - d. Its sketch is thus the
union of the landmark sketches selected by its distances (the *baseline*) and the few registers that exceed them.

Sketches use the Apache DataSketches serialization format. A dense sketch has one byte per register. A sparse sketch
lists *coupons*, each with a register index in its low bits and that register's value in its high bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tieweave.graph.arrays import runs

# A sketch of 2**11 registers takes at most 2 KB and has an error of about 2.3%. All neighbours of a hub inherit the
# error of the same sketch, so that error has to be small with high probability, not just on average.
REGISTERS_LOG2 = 11
REGISTERS = 2**REGISTERS_LOG2

_VALUE_SHIFT = 26
_DENSE_HEADER_BYTES = 40
_MAX_COUPONS = 3 * REGISTERS // 32

# Header length in words, version, family, two log2 sizes, compact flag, unused byte, and coupon set mode.
_SPARSE_HEADER = bytes([3, 1, 7, REGISTERS_LOG2, REGISTERS_LOG2 - 3, 8, 0, 9])

_ESTIMATE_SCALE = 0.7213 / (1 + 1.079 / REGISTERS) * REGISTERS**2
_INVERSE_POWERS_OF_TWO = 0.5 ** np.arange(64)

# Limits the number of registers decoded in memory at once.
_USER_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Landmarks:
    """Landmark sketches by radius: ``balls[r, l]`` holds landmark l's registers after r hops. Radius 0 is left empty.

    A user's *hop masks* (the ``rings`` column) hold one bitmask per hop count, starting at 1, with a bit set for
    every landmark within that distance.
    """

    balls: np.ndarray

    @classmethod
    def unexplored(cls, num_landmarks: int) -> Landmarks:
        return cls(np.zeros((1, num_landmarks, REGISTERS), np.uint8))

    def widened(
        self, sketches: Sequence[bytes | None], hop_masks: Sequence[Sequence[int]]
    ) -> Landmarks:
        """Return a copy extended by one hop, given each landmark's compressed sketch after it and masks before it."""
        baselines, baseline_ids = self._covers(np.array(hop_masks, np.int64))
        registers = baselines[baseline_ids]
        user_idx, register_idx, values = _find_excess_registers(
            sketches, baselines, baseline_ids
        )
        registers[user_idx, register_idx] = values
        return Landmarks(np.concatenate([self.balls, registers[np.newaxis]]))

    def thinned(self, sketches: pa.Array, hop_masks: pa.Array) -> pa.Array:
        """Return each ``sketch`` compressed against its baseline, and the estimated ``size`` of their union.

        Takes the sketches after a hop and the masks before it. A user with no landmark in its masks keeps its
        sketch and gets a null size.
        """
        masks = hop_masks.flatten().to_numpy().reshape(len(hop_masks), -1)
        batches = (
            slice(start, start + _USER_BATCH_SIZE)
            for start in range(0, len(hop_masks), _USER_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                self._thinned(sketches[batch].to_pylist(), masks[batch])
                for batch in batches
            ]
        )

    def _thinned(
        self, sketches: Sequence[bytes | None], hop_masks: np.ndarray
    ) -> pa.Array:
        has_no_landmark = hop_masks[:, -1] == 0
        baselines, baseline_ids = self._covers(hop_masks)
        sketches_to_compress = [
            None if skip else sketch for skip, sketch in zip(has_no_landmark, sketches)
        ]
        user_idx, register_idx, values = _find_excess_registers(
            sketches_to_compress, baselines, baseline_ids
        )
        deltas = np.bincount(
            user_idx,
            _INVERSE_POWERS_OF_TWO[values]
            - _INVERSE_POWERS_OF_TWO[baselines[baseline_ids[user_idx], register_idx]],
            len(hop_masks),
        )
        sizes = np.rint(
            _ESTIMATE_SCALE
            / (_INVERSE_POWERS_OF_TWO[baselines].sum(axis=1)[baseline_ids] + deltas)
        ).astype(np.int64)

        counts = np.bincount(user_idx, minlength=len(hop_masks))
        encodings = zip(
            has_no_landmark | (counts > _MAX_COUPONS),
            sketches,
            _encode_sparse_sketches(counts, values << _VALUE_SHIFT | register_idx),
        )
        compressed = pa.array(
            [
                original if keep_original else sparse
                for keep_original, original, sparse in encodings
            ],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [compressed, pa.array(sizes, mask=has_no_landmark)], ["sketch", "size"]
        )

    def _covers(self, hop_masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the baseline registers for each distinct row of hop masks, and each user's baseline index."""
        num_landmarks = self.balls.shape[1]
        remaining_hops = (
            hop_masks[:, :, np.newaxis] >> np.arange(num_landmarks) & 1
        ).sum(axis=1)
        row_keys = remaining_hops.view(
            f"V{remaining_hops.itemsize * num_landmarks}"
        ).ravel()
        _, first_idx, baseline_ids = np.unique(
            row_keys, return_index=True, return_inverse=True
        )
        baselines = np.zeros((len(first_idx), REGISTERS), np.uint8)
        for landmark, hops in enumerate(remaining_hops[first_idx].T):
            np.maximum(baselines, self.balls[hops, landmark], out=baselines)
        return baselines, baseline_ids


def _find_excess_registers(
    sketches: Sequence[bytes | None], baselines: np.ndarray, baseline_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the user index, register index and value of every register above its baseline, sorted by user."""
    buffers = [sketch or b"" for sketch in sketches]
    dense_users = [
        user
        for user, buffer in enumerate(buffers)
        if len(buffer) == _DENSE_HEADER_BYTES + REGISTERS
    ]
    registers = np.frombuffer(
        b"".join(buffers[user][_DENSE_HEADER_BYTES:] for user in dense_users), np.uint8
    )
    registers = registers.reshape(len(dense_users), REGISTERS)
    row_idx, register_idx = np.nonzero(registers > baselines[baseline_ids[dense_users]])
    packed_dense = (
        np.array(dense_users, np.int64)[row_idx] * REGISTERS + register_idx
    ) * 64 + registers[row_idx, register_idx]

    # The first byte is the length of the header in words.
    payloads = [
        buffer[4 * buffer[0] :] if 0 < len(buffer) < REGISTERS else b""
        for buffer in buffers
    ]
    coupons = np.frombuffer(b"".join(payloads), "<u4")
    user_idx = np.repeat(
        np.arange(len(payloads)), [len(payload) // 4 for payload in payloads]
    )
    register_idx = coupons % REGISTERS
    values = coupons >> _VALUE_SHIFT
    packed_sparse = ((user_idx * REGISTERS + register_idx) * 64 + values)[
        values > baselines[baseline_ids[user_idx], register_idx]
    ]

    flat_idx, values = np.divmod(
        np.sort(np.concatenate([packed_dense, packed_sparse])), 64
    )
    starts, lengths = runs(flat_idx)
    return *np.divmod(flat_idx[starts], REGISTERS), values[starts + lengths - 1]


def _encode_sparse_sketches(
    counts: np.ndarray, coupons: np.ndarray
) -> list[bytes | None]:
    """Serialize the coupons into sparse sketches of ``counts[i]`` coupons each. Empty sketches are returned as None."""
    payload = coupons.astype("<u4").tobytes()
    return [
        (
            _SPARSE_HEADER
            + (end - start).to_bytes(4, "little")
            + payload[4 * start : 4 * end]
            if start < end
            else None
        )
        for start, end in pairwise([0, *counts.cumsum().tolist()])
    ]
