"""Shared helpers for iterative graph algorithms: pre-partitioned arcs and checkpointed iteration."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from tieweave.operators.edges import explode_endpoints
from tieweave.plans.loops import (
    AQE_ENABLED,
    NARROW_ROW_BYTES,
    SHUFFLE_PARTITIONS,
    tune_shuffle_for_rows,
)
from tieweave.plans.pruning import (
    MAX_FILTER_VALUES,
    compute_covering_ranges,
    overlaps_ranges,
)
from tieweave.plans.scratch import MaterializedResult

ARC_ENDPOINTS = ("user_id", "neighbour")

# Maximum fraction of an average partition that one user's arcs may occupy before they are salted.
_SHARD_FRACTION = 0.25

# Iterations planned as one query. Each checkpoint costs a Spark job, but iterations after convergence are wasted.
_CHECKPOINT_INTERVAL = 4


class Adjacency:
    """Arcs (directed edges) from ``user_id`` to ``neighbour``, partitioned and sorted once for repeated joins.

    Each iteration shuffles only the per-user state, not the arcs. To limit skew, a high-degree user's arcs are
    salted into as many shards as needed and its state is replicated to each. The cache is backed by a
    materialized table, so executor loss only requires a re-read. Use as a context manager, and materialize
    results before exiting.

    ``keep_own`` adds a self-loop for every user, so an iteration can read a user's own state through ``own`` in
    the same aggregation without another join. If the arcs are read directly from a materialized table, pass
    their row count as ``size`` to avoid rewriting them. ``arc_bytes`` is the message size per arc and iteration.
    """

    def __init__(
        self,
        arcs: DataFrame,
        keep_own: bool = False,
        size: int | None = None,
        arc_bytes: int = NARROW_ROW_BYTES,
    ) -> None:
        spark = arcs.sparkSession
        with ExitStack() as cleanup:
            if size is None:
                materialized = MaterializedResult(arcs, count=count("*"))
                cleanup.callback(materialized.discard)
                arcs, size = materialized.rows, materialized["count"]
            self.arcs = arcs
            self.size = size
            self._keeps_own = keep_own

            cleanup.enter_context(
                tune_shuffle_for_rows(
                    spark, self.size, use_all_cores=True, row_bytes=arc_bytes
                )
            )
            num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
            self._shards = _shard_counts(self.arcs, self.size, num_partitions)
            self._key = ["user_id"] if self._shards is None else ["user_id", "_shard"]

            prepared_df = with_self_loops(self.arcs) if keep_own else self.arcs
            if self._shards is not None:
                prepared_df = prepared_df.withColumn(
                    "_shard", pmod(F.hash(*arcs.columns), self._shards)
                )
            self._cached = (
                prepared_df.repartition(num_partitions, *self._key)
                .sortWithinPartitions(*self._key)
                .persist()
            )
            cleanup.callback(self._cached.unpersist)
            if spark.conf.get(AQE_ENABLED).lower() == "true":
                # AQE only uses a cached table's partitioning and sort order once the cache is materialized.
                self._cached.count()
            self._cleanup = cleanup.pop_all()

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def users(self) -> DataFrame:
        """Return the distinct users that appear as either endpoint of an arc."""
        if self._keeps_own:
            return self._cached.filter("user_id = neighbour").select("user_id")
        return self.arcs.select(explode_endpoints(ARC_ENDPOINTS)).distinct()

    def send(self, state_df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Send each state row to its user's neighbours, returning messages from ``sender`` to ``user_id``.

        If ``row_count`` is known and small, the state is broadcast and the scan is pruned to the senders' id ranges.
        """
        if row_count is not None and row_count <= MAX_FILTER_VALUES:
            in_sender_ranges = overlaps_ranges(
                compute_covering_ranges(state_df.coalesce(1), "user_id"),
                "user_id",
                "user_id",
            )
            messages_df = self._cached.filter(in_sender_ranges).join(
                broadcast(state_df), "user_id"
            )
        else:
            if self._shards is not None:
                state_df = state_df.withColumn(
                    "_shard", explode(sequence(lit(0), self._shards - 1))
                )
            messages_df = self._cached.join(state_df.hint("merge"), self._key)
        return messages_df.drop("_shard").withColumnsRenamed(
            {"user_id": "sender", "neighbour": "user_id"}
        )


def with_self_loops(arcs: DataFrame) -> DataFrame:
    """Add a self-loop for every user, with nulls in the other columns."""
    self_loops_df = (
        arcs.select(explode_endpoints(ARC_ENDPOINTS))
        .distinct()
        .withColumn("neighbour", col("user_id"))
    )
    return arcs.unionByName(self_loops_df, allowMissingColumns=True)


def is_self_loop() -> Column:
    """Return whether a message's sender is also its receiver."""
    return col("sender") == col("user_id")


def own(col_name: str) -> Column:
    """Return an aggregate that selects ``col_name`` from the receiver's self-loop message."""
    return expr(f"max(if(sender = user_id, {col_name}, null))")


def run_iterations(
    state_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    checkpoint_interval: int = _CHECKPOINT_INTERVAL,
) -> DataFrame:
    """Apply ``step`` ``iterations`` times, checkpointing every ``checkpoint_interval`` iterations and at the end."""
    checkpoint = None
    while checkpoint is None or iterations > 0:
        for _ in range(min(checkpoint_interval, iterations)):
            state_df = step(state_df)
        checkpoint = (
            MaterializedResult(state_df)
            if checkpoint is None
            else checkpoint.replaced_by(state_df)
        )
        state_df = checkpoint.rows
        iterations = iterations - checkpoint_interval
    return state_df


def _shard_counts(arcs: DataFrame, size: int, num_partitions: int) -> Column | None:
    """Return an expression for the shard count per ``user_id``, or None if no user needs salting.

    The ``collect`` is bounded: at most four users per partition can exceed a quarter of the average partition size.
    """
    shard_size = math.ceil(_SHARD_FRACTION * size / num_partitions)
    hot_keys = (
        arcs.groupBy("user_id").count().filter(col("count") > shard_size).collect()
        if num_partitions > 1
        else []
    )
    if not hot_keys:
        return None
    hot_user_ids = [user_id for user_id, _ in hot_keys]
    shard_counts = map_from_arrays(
        lit(hot_user_ids).cast("array<bigint>"),
        lit([math.ceil(n / shard_size) for _, n in hot_keys]),
    )
    return when(
        col("user_id").isin(hot_user_ids), shard_counts[col("user_id")]
    ).otherwise(1)
