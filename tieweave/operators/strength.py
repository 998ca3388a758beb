"""Aggregations of connection strength, the number of interactions between two users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    when,
)
from pyspark.sql.group import GroupedData

from tieweave.functions.time import DAY_MS, arrival_batch, elapsed
from tieweave.operators.edges import (
    CONNECTION_ENDPOINTS,
    EDGE_ENDPOINTS,
    filter_valid_endpoints,
    expand_by_endpoint,
    sort_endpoints,
)

HALF_LIFE_MS = 14 * DAY_MS

# A decayed strength below this is reported as 0.
_MIN_DECAYED_WEIGHT = 1e-12


def group_by_pair(edges: DataFrame, *extra_keys: Column | str) -> GroupedData:
    """Group edges with two non-null ids by ``extra_keys`` and the ordered pair ``(source_user, friend)``."""
    pair_keys = [
        col(endpoint).alias(name)
        for endpoint, name in zip(EDGE_ENDPOINTS, CONNECTION_ENDPOINTS)
    ]
    return edges.filter(
        col(EDGE_ENDPOINTS[0]).isNotNull() & col(EDGE_ENDPOINTS[1]).isNotNull()
    ).groupBy(*extra_keys, *pair_keys)


def pair_counts(edges: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """``connection_strength`` per ordered pair. Each task counts first, so a hot pair is shuffled once per task."""
    return group_by_pair(edges, *extra_keys).agg(
        count("*").alias("connection_strength")
    )


def pair_columns_if_valid() -> list[Column]:
    """Return a decoded message's ordered pair, or two nulls if invalid, so one aggregation counts valid and invalid rows."""
    return [
        expr(f"if(status = 'ok', {endpoint}, null) AS {name}")
        for endpoint, name in zip(EDGE_ENDPOINTS, CONNECTION_ENDPOINTS)
    ]


def count_pairs_by_batch(edges: DataFrame) -> DataFrame:
    """Count edges per pair and ``batch_id``, the trigger interval in which a message reached the broker."""
    return pair_counts(edges, arrival_batch(col("broker_ts")).alias("batch_id"))


def deduplicate_replayed_batches(connections: DataFrame, *extra_keys: str) -> DataFrame:
    """Remove the duplicate connection rows created when a batch is appended more than once."""
    return connections.select(
        *extra_keys, *CONNECTION_ENDPOINTS, "connection_strength", "batch_id"
    ).distinct()


def sum_strength_by_pair(connections: DataFrame) -> DataFrame:
    """Sum strength per ordered pair across all batches."""
    return (
        deduplicate_replayed_batches(connections)
        .groupBy(*CONNECTION_ENDPOINTS)
        .agg(F.sum("connection_strength").alias("connection_strength"))
    )


def compacted(connections: DataFrame) -> DataFrame:
    """Compact connections to one row per pair, with its total strength, number of ``batches`` and ``last_batch_id``.

    A row with a non-null ``batches`` value comes from an earlier compaction and counts as that many batches.
    """
    if "batches" not in connections.columns:
        connections = connections.withColumn("batches", lit(None).cast("long"))
    return (
        deduplicate_replayed_batches(connections, "batches")
        .groupBy(*CONNECTION_ENDPOINTS)
        .agg(
            F.sum("connection_strength").alias("connection_strength"),
            expr(
                "coalesce(sum(batches), 0) + count(DISTINCT if(batches IS NULL, batch_id, null)) AS batches"
            ),
            F.max("batch_id").alias("last_batch_id"),
        )
    )


def sum_undirected_strength(connections: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum strength across batches per ``extra_keys`` and unordered pair, with a subtotal for each direction."""
    strength = col("connection_strength")
    is_a_to_b = col("source_user") <= col("friend")
    return (
        deduplicate_replayed_batches(connections, *extra_keys)
        .groupBy(*extra_keys, *sort_endpoints(CONNECTION_ENDPOINTS))
        .agg(
            F.sum(strength).alias("connection_strength"),
            F.sum(when(is_a_to_b, strength).otherwise(0)).alias("a_to_b"),
            F.sum(when(~is_a_to_b, strength).otherwise(0)).alias("b_to_a"),
        )
    )


def build_undirected_adjacency(connections: DataFrame) -> DataFrame:
    """Build a symmetric adjacency list with the total strength per ``user_id`` and ``connected_to``."""
    return expand_by_endpoint(
        sum_undirected_strength(connections).drop("a_to_b", "b_to_a"),
        other="connected_to",
    )


def get_strongest_pairs(connections: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` strongest pairs with their ``list_rank``, excluding self-loops."""
    sort_keys = [desc("connection_strength"), "user_a", "user_b"]
    top_pairs = (
        sum_undirected_strength(
            filter_valid_endpoints(connections, CONNECTION_ENDPOINTS)
        )
        .orderBy(*sort_keys)
        .limit(top_n)
    )
    return top_pairs.withColumn(
        "list_rank", row_number().over(Window.orderBy(*sort_keys))
    )


def merge_historical_and_recent_strength(
    history: DataFrame, recent: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Compute strength across both historical and streamed edges.

    The two sources overlap in time. Using historical edges before ``cutoff_ms`` and recent edges from then on
    avoids double counting without row-level deduplication. Historical edges with a null timestamp are included.
    """
    batch_edges = history.filter(
        col("event_ms").isNull() | (col("event_ms") < cutoff_ms)
    )
    stream_edges = recent.filter(col("event_ms") >= cutoff_ms)
    edges = batch_edges.select(*EDGE_ENDPOINTS, lit(False).alias("is_new")).unionByName(
        stream_edges.select(*EDGE_ENDPOINTS, lit(True).alias("is_new"))
    )
    return group_by_pair(edges).agg(
        count_if(~col("is_new")).alias("batch_strength"),
        count_if("is_new").alias("speed_strength"),
        count("*").alias("connection_strength"),
    )


def decayed_weight(as_of_ms: int, half_life_ms: int = HALF_LIFE_MS) -> Column:
    """Return an edge's exponentially decayed weight at ``as_of_ms``, starting at 1 and halving every half-life."""
    return F.pow(0.5, elapsed(col("event_ms"), lit(as_of_ms)) / half_life_ms)


def compute_decayed_strength(
    edges: DataFrame, as_of_ms: int, half_life_ms: int = HALF_LIFE_MS
) -> DataFrame:
    """Compute exponentially decayed strength per ordered pair, using edges up to and including ``as_of_ms``."""
    total_weight = F.sum(decayed_weight(as_of_ms, half_life_ms))
    return group_by_pair(edges.filter(col("event_ms") <= as_of_ms)).agg(
        when(total_weight < _MIN_DECAYED_WEIGHT, 0.0)
        .otherwise(total_weight)
        .alias("decayed_strength"),
        count("*").alias("connection_strength"),
        F.max("event_ms").alias("last_event_ms"),
    )
