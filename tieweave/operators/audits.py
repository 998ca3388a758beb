"""Data quality audits: ingestion statistics, missing data and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    octet_length,
    struct,
)

from tieweave.functions.time import arrival_batch, floor_div
from tieweave.operators.edges import (
    CONNECTION_ENDPOINTS,
    EDGE_ENDPOINTS,
    LINK_ENDPOINTS,
    explode_endpoints,
    expand_by_endpoint,
    sort_endpoints,
)
from tieweave.operators.messages import (
    EDGE_FIELDS,
    decode_messages,
    decode_edges_permissive,
)
from tieweave.operators.strength import deduplicate_replayed_batches
from tieweave.plans.ordering import Ordering, LagNonNull, descending_sort_key
from tieweave.plans.scratch import materialize

# Offsets and batch ids are unique, so the width of a slice is also an upper bound on its row count.
_SLICE_WIDTH = 2**16


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's position, data type, row count and null count, computed in a single pass."""
    profiles = [
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(df[position - 1].isNull()).alias("null_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def count_message_statuses(messages: DataFrame) -> DataFrame:
    """Count messages and payload bytes by topic partition and decoding status."""
    return (
        decode_messages(messages)
        .groupBy("msg_partition", "status")
        .agg(
            count("*").alias("messages"),
            coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
        )
    )


def summarize_batches(
    messages: DataFrame, slice_width: int = _SLICE_WIDTH
) -> DataFrame:
    """Count records received, pairs produced and preceding empty intervals for each non-empty trigger interval."""
    batch_id = col("batch_id")
    batches = materialize(
        decode_edges_permissive(messages)
        .groupBy(arrival_batch(col("broker_ts")).alias("batch_id"))
        .agg(
            count("*").alias("received_records"),
            count_distinct(*EDGE_ENDPOINTS).alias("connections_processed"),
        )
    )
    ordering = Ordering([], ["batch_id"])
    lagged_df = ordering.scan(
        ordering.cut(batches, by=floor_div(batch_id, slice_width)),
        earlier=LagNonNull(batch_id),
    )
    return lagged_df.select(
        *batches.columns,
        coalesce(batch_id - col("earlier") - 1, lit(0)).alias("empty_batches_before"),
    )


def find_offset_gaps(messages: DataFrame, slice_width: int = _SLICE_WIDTH) -> DataFrame:
    """Return each range of missing offsets between consecutive messages in a topic partition."""
    offset = col("msg_offset")
    prev_offset = col("earlier.msg_offset")
    ordering = Ordering(["msg_partition"], ["msg_offset"])
    sliced_df = ordering.cut(
        messages.select("msg_partition", offset, "broker_ts"),
        by=floor_div(offset, slice_width),
    )
    return (
        ordering.scan(sliced_df, earlier=LagNonNull(struct(offset, "broker_ts")))
        .filter(prev_offset + 1 < offset)
        .select(
            "msg_partition",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing_messages"),
            col("earlier.broker_ts").alias("before_ts"),
            col("broker_ts").alias("after_ts"),
        )
    )


def find_replayed_batches(connections: DataFrame) -> DataFrame:
    """Return each batch's stored and distinct row counts, duplicated strength, and whether it was fully replayed."""
    copies = col("copies")
    return (
        connections.groupBy("batch_id", *CONNECTION_ENDPOINTS, "connection_strength")
        .agg(count("*").alias("copies"))
        .groupBy("batch_id")
        .agg(
            F.sum(copies).alias("stored_rows"),
            count("*").alias("distinct_rows"),
            F.sum((copies - 1) * col("connection_strength")).alias("surplus_strength"),
            (F.min(copies) > 1).alias("replayed"),
        )
    )


def compute_lookup_shortfall(connections: DataFrame) -> DataFrame:
    """Compare each user's total strength and top neighbour as reported by a lookup with the true values."""
    strength = col("connection_strength")
    pair_strengths = (
        deduplicate_replayed_batches(connections)
        .groupBy(*sort_endpoints(CONNECTION_ENDPOINTS), strength)
        .count()
        .groupBy(*LINK_ENDPOINTS)
        .agg(
            F.sum(strength).alias("listed"),
            F.max(strength).alias("best_record"),
            F.sum(strength * col("count")).alias("total"),
        )
    )
    return (
        expand_by_endpoint(pair_strengths)
        .groupBy("user_id")
        .agg(
            F.sum("listed").alias("listed_strength"),
            F.sum("total").alias("true_strength"),
            min_by(
                "neighbour",
                struct(descending_sort_key(col("best_record")), "neighbour"),
            ).alias("listed_first"),
            min_by(
                "neighbour", struct(descending_sort_key(col("total")), "neighbour")
            ).alias("true_first"),
        )
    )


def find_count_mismatches(
    history_edges: DataFrame, topic_edges: DataFrame, start_ms: int, end_ms: int
) -> DataFrame:
    """Return the edges in ``[start_ms, end_ms)`` whose counts differ between the history and the topic."""
    return (
        _union_tagged_sources(history_edges, topic_edges)
        .filter((col("event_ms") >= start_ms) & (col("event_ms") < end_ms))
        .dropna()
        .groupBy(*EDGE_FIELDS)
        .agg(
            count_if("is_history").alias("table_rows"),
            count_if(~col("is_history")).alias("topic_messages"),
        )
        .filter(col("table_rows") != col("topic_messages"))
    )


def find_unknown_users(
    history_edges: DataFrame, topic_edges: DataFrame, features: DataFrame
) -> DataFrame:
    """Return the users missing from the feature table, with their edge counts from each source."""
    return (
        _union_tagged_sources(history_edges, topic_edges)
        .select(explode_endpoints(), "is_history")
        .groupBy("user_id")
        .agg(
            count_if("is_history").alias("history_edges"),
            count_if(~col("is_history")).alias("topic_messages"),
        )
        .join(features, "user_id", "left_anti")
    )


def _union_tagged_sources(
    history_edges: DataFrame, topic_edges: DataFrame
) -> DataFrame:
    """Union both sources with an ``is_history`` flag, so one aggregation replaces two plus an outer join."""
    return history_edges.select(
        *EDGE_FIELDS, lit(True).alias("is_history")
    ).unionByName(topic_edges.select(*EDGE_FIELDS, lit(False).alias("is_history")))
