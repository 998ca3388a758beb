"""Streaming jobs that serve lookup requests from the request log."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from tieweave.folders import Folder
from tieweave.functions.time import MIN_BIGINT, arrival_batch
from tieweave.functions.users import request_status, parse_user_id
from tieweave.operators.edges import EDGE_ENDPOINTS, expand_by_endpoint
from tieweave.operators.lookups import (
    get_all_records,
    error_message,
    get_records_for_users,
    summarize_records,
)
from tieweave.operators.messages import decode_valid_edges
from tieweave.plans.ordering import descending_sort_key
from tieweave.plans.scratch import materialize, scratch_scope
from tieweave.plans.skew import skew_join
from tieweave.session import get_setting_bytes, overridden
from tieweave.sources.tables import AppendTable, KeyedTable
from tieweave.streaming.job import Batch, StreamJob
from tieweave.streaming.state import deduplicate_keys

_RESPONSE_SCHEMA = "request_id bigint, status string, user_id bigint, total_connections bigint, top_connection bigint"

_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


class RequestServing(StreamJob):
    """Deduplicates logged requests and appends one response for each.

    ``read_connections`` is called for every batch, so responses reflect any intervening ingest, compaction or purge.
    """

    output_mode = "update"

    def __init__(
        self, folder: Folder, read_connections: Callable[[], DataFrame]
    ) -> None:
        super().__init__(folder)
        self.read_connections = read_connections
        self.responses = AppendTable(folder / "responses", _RESPONSE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_keys(
            stream_df,
            ["request_id", parse_user_id(col("raw_user_id")).alias("user_id")],
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with scratch_scope():
            summaries = summarize_records(
                get_records_for_users(
                    self.read_connections(), batch_df.select("user_id").distinct()
                )
            )
            self.responses.append(
                _with_status(skew_join(batch_df, summaries, "user_id", "left")),
                batch.label,
            )

    def result(self) -> DataFrame:
        return self.responses.read()


class LiveLookups(StreamJob):
    """Adds message counts per trigger interval to ``initial_connections`` and serves a stream of ``requests``.

    A response reflects the intervals completed as of the request time, regardless of the streams' delivery order.
    Connections are keyed by each endpoint, so a batch reads only the rows of the requested users.
    """

    output_mode = "update"

    def __init__(
        self, folder: Folder, initial_connections: DataFrame, requests: DataFrame
    ) -> None:
        super().__init__(folder)
        self.stored = initial_connections
        self.requests = requests
        self.connections = open_live_connections(folder)
        self.responses = KeyedTable(
            folder / "responses",
            f"{_RESPONSE_SCHEMA}, message string, batch_id bigint",
            ["batch_id", "request_id"],
        )

    def prepare(self) -> None:
        if not self.connections.exists():
            seed_cols = {"batch_id": lit(MIN_BIGINT), "is_sender": lit(True)}
            self.connections.seed(get_all_records(self.stored).withColumns(seed_cols))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Count messages per interval and pair, and deduplicate requests, in a single aggregation."""
        raw_user_id = col("raw_user_id")
        requests = self.requests.select(
            arrival_batch(col("requested_at")).alias("batch_id"),
            "request_id",
            parse_user_id(raw_user_id).alias("user_id"),
            error_message(request_status(raw_user_id)).alias("message"),
        )
        messages = decode_valid_edges(stream_df).select(
            arrival_batch(col("broker_ts")).alias("batch_id"), *EDGE_ENDPOINTS
        )
        events = requests.unionByName(messages, allowMissingColumns=True)
        return events.groupBy(*events.columns).agg(
            count("*").alias("connection_strength")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        counts = batch_df.selectExpr(
            "batch_id", *EDGE_ENDPOINTS, "user_id_1 AS sender", "connection_strength"
        )
        updates = expand_by_endpoint(counts, EDGE_ENDPOINTS, "connected_to").withColumn(
            "is_sender", expr("user_id = sender")
        )
        batch_requests = batch_df.filter("user_id_1 IS NULL").select(
            "batch_id", "request_id", "user_id", "message"
        )
        with scratch_scope():
            requests = materialize(
                batch_requests.union(
                    self._outdated_by(updates).select(*batch_requests.columns)
                ).distinct()
            )
            # Plan the responses before the upsert so they take updated rows from the batch instead of rereading them.
            responses = self._as_of(requests, updates)
            self.connections.upsert(updates, batch.label)
            # Halve the advisory partition size because each task both sorts and aggregates the connections it reads.
            spark = batch_df.sparkSession
            with overridden(
                spark,
                {
                    _PARTITION_BYTES: str(
                        math.ceil(get_setting_bytes(spark, _PARTITION_BYTES) / 2)
                    )
                },
            ):
                self.responses.upsert(_with_status(responses), batch.label)

    def result(self) -> DataFrame:
        return self.responses.read().drop("batch_id")

    def _outdated_by(self, updates: DataFrame) -> DataFrame:
        """Return the stored responses invalidated by ``updates``. Without late data, the scan skips every page."""
        responses = self.responses.read()
        if not self.responses.exists():
            return responses
        earliest_updates = updates.groupBy("user_id").agg(
            F.min("batch_id").alias("changed_in")
        )
        candidates = responses.filter(
            col("batch_id") > updates.agg(F.min("batch_id")).first()[0]
        )
        return skew_join(candidates, earliest_updates, "user_id").filter(
            col("batch_id") > col("changed_in")
        )

    def _as_of(self, requests: DataFrame, updates: DataFrame) -> DataFrame:
        """Join each request to the totals of preceding intervals. The window has at most two rows per interval."""
        lookup_keys = requests.select("user_id", "batch_id").dropna().distinct()
        sort_key = struct(
            descending_sort_key(col("connection_strength")), "connected_to"
        )
        deltas = (
            self.connections.read(
                among=lookup_keys.select("user_id").distinct(), pending=updates
            )
            .groupBy("user_id", "connected_to", "connection_strength")
            .agg(F.min("batch_id").alias("batch_id"))
            .groupBy("user_id", "batch_id")
            .agg(count("*").alias("gained"), F.min(sort_key).alias("best"))
        )
        # Nulls sort first, so a request precedes the deltas of its own interval.
        running_window = Window.partitionBy("user_id").orderBy("batch_id", "gained")
        totals = deltas.unionByName(lookup_keys, allowMissingColumns=True).withColumns(
            {
                "total_connections": F.sum("gained").over(running_window),
                "top_connection": F.min("best").over(running_window)["connected_to"],
            }
        )
        return skew_join(
            requests, totals.filter("gained IS NULL"), ["user_id", "batch_id"], "left"
        )


def open_live_connections(folder: Folder) -> KeyedTable:
    """Open the connections table that ``LiveLookups`` maintains in ``folder``."""
    schema = "user_id bigint, batch_id bigint, connected_to bigint, is_sender boolean, connection_strength bigint"
    return KeyedTable(
        folder / "connections",
        schema,
        ["user_id", "batch_id", "connected_to", "is_sender"],
    )


def _with_status(responses: DataFrame) -> DataFrame:
    is_valid = col("user_id").isNotNull()
    total = when(is_valid, coalesce("total_connections", lit(0)))
    return responses.withColumns(
        {
            "status": when(is_valid, "success").otherwise("error"),
            "total_connections": total,
        }
    )
