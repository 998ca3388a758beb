"""Streaming connection strength aggregations: running totals, hourly windows and backlog replay."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tieweave.folders import Folder
from tieweave.functions.time import HOUR_MS, floor_to
from tieweave.operators.edges import CONNECTION_ENDPOINTS, EDGE_ENDPOINTS
from tieweave.operators.messages import decode_messages, decode_valid_edges
from tieweave.operators.strength import (
    pair_counts,
    pair_columns_if_valid,
    sum_strength_by_pair,
)
from tieweave.sources.tables import AppendTable, KeyedTable
from tieweave.streaming.job import AggregateJob, Batch, StreamJob
from tieweave.streaming.state import with_initial_rows

log = logging.getLogger(__name__)

_STRENGTH_SCHEMA = "source_user bigint, friend bigint, connection_strength bigint"


class RunningTotals(AggregateJob):
    """Maintain total strength per ordered pair, seeded from a connections table.

    Each micro-batch reads state only for the pairs it contains.
    """

    def __init__(self, folder: Folder, connections: DataFrame) -> None:
        super().__init__(
            folder,
            KeyedTable(
                folder / "totals",
                f"{_STRENGTH_SCHEMA}, last_event_ms bigint",
                CONNECTION_ENDPOINTS,
            ),
        )
        self.connections = connections

    def prepare(self) -> None:
        if not self.table.exists():
            self.table.seed(
                sum_strength_by_pair(self.connections).withColumn(
                    "last_event_ms", lit(None).cast("long")
                )
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages_df = (
            decode_valid_edges(stream_df)
            .selectExpr(*EDGE_ENDPOINTS, "1L", "event_ms")
            .toDF(*self.table.schema.names)
        )
        return (
            with_initial_rows(messages_df, self.table.read(), self.progress / "start")
            .groupBy(*CONNECTION_ENDPOINTS)
            .agg(F.sum("connection_strength"), F.max("last_event_ms"))
            .toDF(*self.table.schema.names)
            .filter("last_event_ms IS NOT NULL")
        )


class BacklogReplay(StreamJob):
    """Compute strength and first and last event times per ordered pair from archived messages.

    Each micro-batch appends only its own partial counts and logs the number of rejected messages.
    The counts are summed in ``result``, so the cost per batch does not grow as the replay progresses.
    """

    caches_batch = False

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.counts = AppendTable(
            folder / "counts",
            f"{_STRENGTH_SCHEMA}, first_event_ms bigint, last_event_ms bigint",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode_messages(stream_df).select(*pair_columns_if_valid(), "event_ms")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        counts_df = batch_df.groupBy(*CONNECTION_ENDPOINTS).agg(
            count("*").alias("connection_strength"),
            F.min("event_ms").alias("first_event_ms"),
            F.max("event_ms").alias("last_event_ms"),
        )
        metric_exprs = {
            "read": F.sum("connection_strength"),
            "rejected": expr("sum(if(friend IS NULL, connection_strength, 0))"),
        }
        if (
            metrics := self.counts.append(counts_df, batch.label, metric_exprs)
        ) is not None:
            log.info(
                "batch %d: %d lines read, %d rejected",
                batch.number,
                metrics["read"] or 0,
                metrics["rejected"] or 0,
            )

    def result(self) -> DataFrame:
        return (
            self.counts.read()
            .filter("friend IS NOT NULL")
            .groupBy(*CONNECTION_ENDPOINTS)
            .agg(
                F.sum("connection_strength").alias("connection_strength"),
                F.min("first_event_ms").alias("first_event_ms"),
                F.max("last_event_ms").alias("last_event_ms"),
            )
        )


class HourlyStrength(AggregateJob):
    """Aggregate strength per ordered pair in hourly event-time windows. Late messages update their window's row."""

    def __init__(self, folder: Folder) -> None:
        key_columns = ["window_start_ms", *CONNECTION_ENDPOINTS]
        super().__init__(
            folder,
            KeyedTable(
                folder / "hours",
                f"window_start_ms bigint, {_STRENGTH_SCHEMA}",
                key_columns,
            ),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return pair_counts(
            decode_valid_edges(stream_df),
            floor_to(col("event_ms"), HOUR_MS).alias("window_start_ms"),
        )
