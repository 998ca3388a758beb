"""Block-partitioned arcs for iterative algorithms in which nearly every user messages all neighbours in every step.

A join would shuffle one row per arc per step. Instead, each block holds a subset of users and their incoming arcs,
and a routing table built once records which values each block needs from the others. A step then shuffles one array
per pair of blocks, without ids, and runs as a single cogroup of those arrays with the cached blocks.

A hub's incoming arcs would overload one block, so they are partitioned by sender. Hubs are replicated to every block,
and the replicas stay consistent because each block sends its partial aggregate over those arcs to all other blocks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieweave.graph.adjacency import ARC_ENDPOINTS
from tieweave.graph.arrays import (
    find_indices,
    runs,
    sum_pair_weights,
    argmax_by_group,
    xxhash64,
)
from tieweave.plans.loops import AQE_ENABLED, tune_shuffle_for_rows
from tieweave.plans.scratch import MaterializedResult
from tieweave.plans.shipping import ship_library
from tieweave.session import overridden

USER_COLUMNS = "block int, user_id bigint"

# The number of arcs that justifies a task on an otherwise idle core, and the target maximum per block.
_MIN_ARCS_PER_CORE = 50_000
_MOST_ARCS = 2_000_000

# Fractions of a block's arcs above which a user is treated as a hub and a cluster is split across blocks.
_HUB_FRACTION = 1 / 32
_CLUSTER_FRACTION = 1 / 8
_CLUSTERING_STEPS = 5

_MESSAGE_SCHEMA = "block int, peer int, content binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    [("block", pa.int32()), ("peer", pa.int32()), ("content", pa.binary())]
)

# Sentinel ``peer`` values for the messages that store a block's own arcs and users.
_ARCS, _USERS = -1, -2

_EMPTY_ARRAY = np.empty(0, np.int32)

Columns = Mapping[str, np.ndarray | pa.Array | list]


class BlockState(NamedTuple):
    """Per-user state passed between steps: ``shown`` is sent to neighbours and ``kept`` stays local.

    After the shuffle, ``shown`` is extended with remote senders' values and ``common`` is concatenated across blocks.
    """

    shown: np.ndarray
    kept: np.ndarray = _EMPTY_ARRAY
    common: np.ndarray = _EMPTY_ARRAY


@dataclass(frozen=True)
class Block:
    """One graph partition: its ``users``, of which the first ``hubs`` are replicated, and its arcs sorted by receiver.

    ``receivers`` are indices into ``users``, and ``senders`` are indices into the received state's ``shown`` array.
    """

    number: int
    users: np.ndarray
    hubs: int
    senders: np.ndarray
    receivers: np.ndarray
    weights: np.ndarray
    wanted_by: Mapping[int, np.ndarray]

    def arcs(self, to_hubs: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the senders, receivers and weights of the arcs to either hubs or non-hubs."""
        split_index = np.searchsorted(self.receivers, self.hubs)
        arc_slice = slice(split_index) if to_hubs else slice(split_index, None)
        return (
            self.senders[arc_slice],
            self.receivers[arc_slice],
            self.weights[arc_slice],
        )

    def own(self, state: BlockState) -> np.ndarray:
        """Return the ``shown`` values of this block's local users."""
        return state.shown[: len(self.users)]

    def for_sums(
        self, vectors: np.ndarray, kept: np.ndarray = _EMPTY_ARRAY
    ) -> BlockState:
        """Build a state with one vector per user for the next step to aggregate with ``sums``."""
        return BlockState(vectors, kept, self._sums(vectors, to_hubs=True)[np.newaxis])

    def sums(self, state: BlockState) -> np.ndarray:
        """Return the weighted sum of each user's incoming vectors, in double precision."""
        sums = self._sums(state.shown, to_hubs=False)
        sums[: self.hubs] = state.common.sum(axis=0)
        return sums

    def rows(self, **columns: np.ndarray | pa.Array) -> Columns:
        """Return ``USER_COLUMNS`` and the given per-user columns. Only block 0 emits hubs, to avoid duplicates."""
        columns = {
            "block": np.full(len(self.users), self.number),
            "user_id": self.users,
            **columns,
        }
        return {
            name: values[self.hubs if self.number else 0 :]
            for name, values in columns.items()
        }

    def _sums(self, vectors: np.ndarray, to_hubs: bool) -> np.ndarray:
        senders, receivers, weights = self.arcs(to_hubs)
        sums = np.empty((vectors.shape[1], self.hubs if to_hubs else len(self.users)))
        for axis, values in enumerate(vectors.T):
            sums[axis] = np.bincount(
                receivers, weights * values.astype(float)[senders], sums.shape[1]
            )
        return sums.T


class Blocks:
    """Arcs from ``user_id`` to ``neighbour`` with a ``weight``, partitioned into ``count`` blocks of bounded size.

    Users are hash-partitioned by id or, with ``by_circle``, co-located by cluster. Clustering costs a few steps
    with small messages and pays off when later steps send wide vectors. The blocks are cached on top of a
    materialized table. Use as a context manager, and materialize results before exiting.
    """

    def __init__(self, arcs: DataFrame, by_circle: bool = False) -> None:
        spark = arcs.sparkSession
        ship_library(spark)
        with ExitStack() as cleanup:
            materialized = MaterializedResult(
                arcs.select(
                    *(col(endpoint).cast("bigint") for endpoint in ARC_ENDPOINTS),
                    "weight",
                ),
                count=F.count("*"),
            )
            cleanup.callback(materialized.discard)
            self.arcs = materialized.rows
            self.size = materialized["count"]
            cleanup.enter_context(tune_shuffle_for_rows(spark, self.size))

            active_cores = min(
                spark.sparkContext.defaultParallelism,
                self.size // _MIN_ARCS_PER_CORE + 1,
            )
            self.count = active_cores * max(
                math.ceil(self.size / active_cores / _MOST_ARCS), 1
            )
            self.hubs = (
                self._larger_than(_HUB_FRACTION, self.arcs.groupBy("neighbour").count())
                if self.count > 1
                else []
            )

            hash_layout_cleanup = cleanup.enter_context(ExitStack())
            block_columns = {
                "origin": self._dealt("user_id"),
                "block": self._dealt("neighbour"),
            }
            self._lay_out(self.arcs.withColumns(block_columns), hash_layout_cleanup)
            if by_circle and self.count > 1:
                self._lay_out(self._arcs_by_circle(hash_layout_cleanup), cleanup)
                hash_layout_cleanup.close()
            self._cleanup = cleanup.pop_all()

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def start(self, func: Callable[[Block], BlockState]) -> DataFrame:
        """Initialize each block's state with ``func`` and return the first messages."""
        count = self.count
        placeholders = self._to_blocks(self._blanks())
        return self._to_blocks(
            self._with(
                placeholders,
                lambda block, _: _build_messages(block, func(block), count),
                _MESSAGE_SCHEMA,
            )
        )

    def resume(
        self, state: DataFrame, func: Callable[[Block, np.ndarray], BlockState]
    ) -> DataFrame:
        """Build messages by applying ``func`` to a matrix of the value columns of ``state``, which has one row per user.

        If users are partitioned by cluster, ``state`` must retain the ``block`` column it was read with.
        """
        count = self.count
        value_columns = state.drop("block", "user_id").columns
        block_id = col("block") if "block" in state.columns else self._dealt("user_id")
        if self.hubs:
            block_id = explode(
                when(self._is_hub("user_id"), lit(list(range(count)))).otherwise(
                    F.array(block_id)
                )
            )

        def restore_block(block: Block, rows: pa.Table) -> Columns:
            values = np.column_stack([rows[name].to_numpy() for name in value_columns])
            return _build_messages(
                block,
                func(
                    block, values[find_indices(rows["user_id"].to_numpy(), block.users)]
                ),
                count,
            )

        partitioned = self._to_blocks(
            state.select(block_id.alias("block"), "user_id", *value_columns)
        )
        return self._to_blocks(self._with(partitioned, restore_block, _MESSAGE_SCHEMA))

    def step(
        self, messages: DataFrame, func: Callable[[Block, BlockState], BlockState]
    ) -> DataFrame:
        """Apply ``func`` to each block's received state and return the next messages."""
        count = self.count

        def update_block(block: Block, incoming: pa.Table) -> Columns:
            return _build_messages(
                block, func(block, _merge_messages(block, incoming)), count
            )

        return self._to_blocks(self._with(messages, update_block, _MESSAGE_SCHEMA))

    def read(
        self,
        messages: DataFrame,
        func: Callable[[Block, BlockState], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's received state and return rows with the given schema."""
        return self._with(
            messages,
            lambda block, incoming: func(block, _merge_messages(block, incoming)),
            schema,
        )

    def _with(
        self, rows: DataFrame, func: Callable[[Block, pa.Table], Columns], schema: str
    ) -> DataFrame:
        num_hubs = len(self.hubs)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(key, block_data, input_rows):
            block = _block(key[0].as_py(), num_hubs, block_data)
            return (
                pa.table(dict(func(block, input_rows)), arrow_schema)
                if len(block.users)
                else arrow_schema.empty_table()
            )

        blocks = self._cached.toDF("number", "peer", "content").groupBy("number")
        return blocks.cogroup(rows.groupBy("block")).applyInArrow(process_block, schema)

    def _lay_out(self, arcs: DataFrame, cleanup: ExitStack) -> None:
        """Build and cache the blocks, given each arc's sender block as ``origin`` and receiver block as ``block``."""
        hubs = np.array(self.hubs, np.int64)
        arcs = arcs.withColumn(
            "block",
            when(self._is_hub("neighbour"), col("origin")).otherwise(col("block")),
        )
        arcs = arcs.withColumn(
            "origin",
            when(self._is_hub("user_id"), col("block")).otherwise(col("origin")),
        )
        indexed = MaterializedResult(
            self._to_blocks(arcs)
            .groupBy("block")
            .applyInArrow(lambda rows: _index_block(rows, hubs), _MESSAGE_SCHEMA)
        )
        cleanup.callback(indexed.discard)

        requests = self._to_blocks(
            indexed.rows.where(col("peer") != _ARCS).unionByName(self._blanks())
        )
        routing_table = requests.groupBy("block").applyInArrow(
            lambda rows: _build_routing_table(rows, hubs), _MESSAGE_SCHEMA
        )
        block_data = self._to_blocks(
            indexed.rows.where(col("peer") == _ARCS).unionByName(routing_table)
        )
        # Disable AQE so that the cached table's partitioning is known before the cache is populated.
        with overridden(arcs.sparkSession, {AQE_ENABLED: "false"}):
            self._cached = block_data.sortWithinPartitions("block").persist()
        cleanup.callback(self._cached.unpersist)

    def _arcs_by_circle(self, cleanup: ExitStack) -> DataFrame:
        """Return the arcs with both endpoints assigned to blocks by label propagation."""
        messages = self.start(
            lambda block: BlockState(xxhash64(block.users) & 0x7FFFFFFF)
        )
        for _ in range(_CLUSTERING_STEPS - 1):
            messages = self.step(
                messages,
                lambda block, labels: BlockState(_most_frequent_labels(block, labels)),
            )
        clusters = MaterializedResult(
            self.read(
                messages, _assign_clusters, f"{USER_COLUMNS}, label bigint, arcs bigint"
            )
        )
        cleanup.callback(clusters.discard)

        oversized_labels = self._larger_than(
            _CLUSTER_FRACTION, clusters.rows.groupBy("label").sum("arcs")
        )
        partition_key = when(
            col("label").isin(oversized_labels), col("user_id")
        ).otherwise(col("label"))
        assignments = clusters.rows.select(
            "user_id", self._dealt(partition_key).alias("home")
        )
        messages = self.resume(
            assignments,
            lambda block, block_ids: BlockState(
                np.column_stack([block.users, block_ids])
            ),
        )
        weight_type = self.arcs.schema["weight"].dataType.simpleString()
        return self.read(
            messages,
            _reassign_arcs,
            f"user_id bigint, neighbour bigint, weight {weight_type}, origin int, block int",
        )

    def _larger_than(self, fraction: float, sizes: DataFrame) -> list[int]:
        """Return the keys with more than ``fraction`` of a block's arcs. There are at most 1 / fraction per block."""
        large_keys = sizes.toDF("key", "arcs").where(
            col("arcs") > fraction * self.size / self.count
        )
        return sorted(key for key, _ in large_keys.collect())

    def _blanks(self) -> DataFrame:
        block_ids = self.arcs.sparkSession.range(self.count, numPartitions=1)
        return block_ids.selectExpr(
            "int(id) AS block", "int(null) AS peer", "binary(null) AS content"
        )

    def _dealt(self, key: Column | str) -> Column:
        return pmod(F.xxhash64(key), lit(self.count)).cast("int")

    def _is_hub(self, column: str) -> Column:
        return col(column).isin(self.hubs)

    def _to_blocks(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.count, "block")


def _index_block(arcs: pa.Table, hubs: np.ndarray) -> pa.Table:
    """Return a block's users, its index-encoded arcs, and the sender ids it requests from each other block."""
    block_id = arcs["block"][0].as_py()
    sender_ids, receiver_ids, weights, origins = (
        arcs[name].to_numpy() for name in (*ARC_ENDPOINTS, "weight", "origin")
    )
    users = _append_new_ids(hubs, receiver_ids, sender_ids[origins == block_id])
    messages = [(block_id, _USERS, _serialize_arrays(users))]

    # Remote senders use negative indices, since local users that only send to other blocks are not yet known.
    senders = np.empty(len(arcs), np.int32)
    origin_order = np.argsort(-origins)
    offset = 0
    for arc_indices in np.split(origin_order, runs(origins[origin_order])[0][1:]):
        if (origin := int(origins[arc_indices[0]])) == block_id:
            senders[arc_indices] = find_indices(users, sender_ids[arc_indices])
        else:
            requested_ids, indices = np.unique(
                sender_ids[arc_indices], return_inverse=True
            )
            offset -= len(requested_ids)
            senders[arc_indices] = offset + indices
            messages.append((origin, block_id, _serialize_arrays(requested_ids)))

    receivers = find_indices(users, receiver_ids)
    order = np.argsort((receivers.astype(np.int64) << 32) + senders)
    messages.append(
        (
            block_id,
            _ARCS,
            _serialize_arrays(senders[order], receivers[order], weights[order]),
        )
    )
    return pa.table(_messages_to_columns(messages), _MESSAGE_ARROW_SCHEMA)


def _build_routing_table(requests: pa.Table, hubs: np.ndarray) -> pa.Table:
    """Return a block's full user list and the indices of the users requested by each other block."""
    block_id = requests["block"][0].as_py()
    ids_by_peer = {
        peer: ids
        for peer, (ids,) in _deserialize_messages(requests.drop_null()).items()
    }
    known_ids = ids_by_peer.pop(_USERS, hubs)
    users = _append_new_ids(known_ids, *ids_by_peer.values())
    messages = [
        (block_id, peer, _serialize_arrays(find_indices(users, ids)))
        for peer, ids in ids_by_peer.items()
    ]
    return pa.table(
        _messages_to_columns([(block_id, _USERS, _serialize_arrays(users)), *messages]),
        _MESSAGE_ARROW_SCHEMA,
    )


def _append_new_ids(known_ids: np.ndarray, *id_arrays: np.ndarray) -> np.ndarray:
    ids = np.sort(np.concatenate([known_ids, *id_arrays]))
    return np.concatenate(
        [known_ids, np.setdiff1d(ids[runs(ids)[0]], known_ids, assume_unique=True)]
    )


def _block(block_id: int, num_hubs: int, block_data: pa.Table) -> Block:
    payloads = _deserialize_messages(block_data)
    (users,), (senders, receivers, weights) = payloads.pop(_USERS), payloads.pop(
        _ARCS, [_EMPTY_ARRAY] * 3
    )
    routing_table = {peer: indices for peer, (indices,) in payloads.items()}
    return Block(
        block_id,
        users,
        num_hubs,
        senders.astype(np.intp),
        receivers.astype(np.intp),
        weights,
        routing_table,
    )


def _build_messages(block: Block, state: BlockState, count: int) -> Columns:
    messages = [(block.number, block.number, _serialize_arrays(*state))]
    for peer in range(count) if state.common.size else block.wanted_by:
        if peer != block.number:
            values = state.shown[block.wanted_by.get(peer, _EMPTY_ARRAY)]
            messages.append(
                (
                    peer,
                    block.number,
                    _serialize_arrays(*BlockState(values, common=state.common)),
                )
            )
    return _messages_to_columns(messages)


def _merge_messages(block: Block, messages: pa.Table) -> BlockState:
    states = {
        peer: BlockState(*arrays)
        for peer, arrays in _deserialize_messages(messages).items()
    }
    common = np.concatenate([state.common for state in states.values()])
    local_state = states.pop(block.number)
    return BlockState(
        np.concatenate(
            [local_state.shown, *(state.shown for state in states.values())]
        ),
        local_state.kept,
        common,
    )


def _most_frequent_labels(block: Block, labels: BlockState) -> np.ndarray:
    """Return the most frequent label among each user and its senders, ignoring hubs, which would merge all clusters."""
    senders, receivers, _ = block.arcs(to_hubs=False)
    is_non_hub = (senders < 0) | (senders >= block.hubs)
    user_indices = np.arange(len(block.users))
    voters = np.concatenate([senders[is_non_hub], user_indices])
    receivers = np.concatenate([receivers[is_non_hub], user_indices])
    users, candidates, votes = sum_pair_weights(
        receivers, labels.shown[voters], np.ones_like(voters)
    )
    return candidates[argmax_by_group(users, votes, candidates)]


def _assign_clusters(block: Block, labels: BlockState) -> Columns:
    arc_counts = np.bincount(block.arcs(to_hubs=False)[1], minlength=len(block.users))
    return block.rows(label=_most_frequent_labels(block, labels), arcs=arc_counts)


def _reassign_arcs(block: Block, homes: BlockState) -> Columns:
    (senders, origins), (receivers, blocks) = (
        homes.shown[block.senders].T,
        homes.shown[block.receivers].T,
    )
    return {
        "user_id": senders,
        "neighbour": receivers,
        "weight": block.weights,
        "origin": origins,
        "block": blocks,
    }


def _messages_to_columns(messages: list[tuple[int, int, bytes]]) -> dict[str, list]:
    return dict(zip(_MESSAGE_ARROW_SCHEMA.names, map(list, zip(*messages))))


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays, splitting integers into byte planes so that unused high-order bytes compress well."""
    encoded = []
    for array in arrays:
        planes = (
            array.ravel().view(np.uint8).reshape(-1, _byte_plane_count(array.dtype)).T
        )
        encoded.append(
            (array.dtype, array.shape, np.ascontiguousarray(planes).tobytes())
        )
    return pickle.dumps(encoded)


def _deserialize_messages(messages: pa.Table) -> dict[int, list[np.ndarray]]:
    """Deserialize the arrays in each peer's message, ordered by peer."""

    def decode_array(
        dtype: np.dtype, shape: tuple[int, ...], content: bytes
    ) -> np.ndarray:
        planes = np.split(np.frombuffer(content, np.uint8), _byte_plane_count(dtype))
        return np.stack(planes, axis=1).ravel().view(dtype).reshape(shape)

    payloads = dict(zip(messages["peer"].to_pylist(), messages["content"]))
    return {
        peer: [
            decode_array(*array) for array in pickle.loads(payloads[peer].as_buffer())
        ]
        for peer in sorted(payloads)
    }


def _byte_plane_count(dtype: np.dtype) -> int:
    return dtype.itemsize if dtype.kind == "i" else 1
