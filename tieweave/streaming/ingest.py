"""Ingestion from the message topic into the connections, quarantine and deduplicated edge tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when

from tieweave.folders import Folder
from tieweave.operators.edges import CONNECTION_ENDPOINTS, EDGE_ENDPOINTS
from tieweave.operators.messages import (
    EDGE_FIELDS,
    decode_messages,
    decode_edges_permissive,
    decode_valid_edges,
)
from tieweave.operators.strength import pair_counts
from tieweave.plans.scratch import cached
from tieweave.sources.connections import ConnectionsTable
from tieweave.sources.tables import AppendTable
from tieweave.streaming.job import Batch, StreamJob, consume_batch, log_empty_batch
from tieweave.streaming.state import deduplicate_keys

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = "msg_partition bigint, msg_offset bigint, broker_ts timestamp, reason string, payload binary"


class ConnectionIngest(StreamJob):
    """Appends each batch's message count per ordered pair to the connections table in ``folder``.

    All messages are counted, with unparseable ids defaulting to 0, unless ``skip_invalid`` is set. The table is
    created by the first non-empty batch and may already contain rows from earlier runs. Each batch is scanned once:
    decoding, counting, writing and collecting metrics run as a single query.
    """

    caches_batch = False

    def __init__(
        self,
        folder: Folder,
        catalog_name: str | None = None,
        skip_invalid: bool = False,
    ) -> None:
        super().__init__(folder)
        self.connections = ConnectionsTable(folder, catalog_name)
        self.skip_invalid = skip_invalid

    def prepare(self) -> None:
        self.connections.prepare()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            decode_valid_edges(stream_df)
            if self.skip_invalid
            else decode_edges_permissive(stream_df)
        ).select(*EDGE_ENDPOINTS)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        _append_counts(self.connections, batch_df, batch)

    def result(self) -> DataFrame:
        """Return the connection strength per pair, summed across batches."""
        strength = F.sum("connection_strength").alias("connection_strength")
        return self.connections.read().groupBy(*CONNECTION_ENDPOINTS).agg(strength)


class ValidatedIngest(StreamJob):
    """Aggregates valid messages into a connections table and quarantines invalid ones with their raw payload."""

    caches_batch = False

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.connections = ConnectionsTable(folder / "connections")
        self.quarantine = AppendTable(folder / "quarantine", QUARANTINE_SCHEMA)

    def prepare(self) -> None:
        self.connections.prepare()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_invalid = col("status") != "ok"
        error_cols = [
            when(is_invalid, col("status")).alias("reason"),
            when(is_invalid, col("payload")).alias("payload"),
        ]
        return decode_messages(stream_df).select(
            "msg_partition", "msg_offset", "broker_ts", *EDGE_ENDPOINTS, *error_cols
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            accepted, rejected = batch_df.selectExpr(
                "count_if(reason IS NULL)", "count(reason)"
            ).first()
            if accepted:
                _append_counts(
                    self.connections, batch_df.filter("reason IS NULL"), batch
                )
            if rejected:
                self.quarantine.append(
                    batch_df.filter("reason IS NOT NULL"), batch.label
                )
        received = accepted + rejected
        log.info(
            "batch %d: %d received, %d accepted, %d rejected",
            batch.number,
            received,
            accepted,
            rejected,
        )

    def result(self) -> DataFrame:
        """Return the partition, offset, rejection reason and payload size of each quarantined message."""
        payload_size = octet_length("payload").cast("long").alias("payload_bytes")
        return self.quarantine.read().select(
            "msg_partition", "msg_offset", "reason", payload_size
        )


class DeduplicatedIngest(StreamJob):
    """Appends deduplicated edges, regardless of how often or how late a message is redelivered."""

    output_mode = "update"
    caches_batch = False

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.edges = AppendTable(
            folder / "edges", "user_id_1 bigint, user_id_2 bigint, event_ms bigint"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_keys(decode_valid_edges(stream_df), EDGE_FIELDS)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.edges.append(batch_df, batch.label) is None:
            consume_batch(batch_df)

    def result(self) -> DataFrame:
        return self.edges.read()


def _append_counts(
    connections: ConnectionsTable, edges: DataFrame, batch: Batch
) -> None:
    write_metrics = connections.append(
        pair_counts(edges), batch.label, least_id=batch.number
    )
    if write_metrics is None:
        log.info("batch %d is stored already", batch.number)
    elif write_metrics["rows"]:
        log_args = batch.number, write_metrics["records"], write_metrics["rows"]
        log.info("batch %d: %d records received, %d connections written", *log_args)
    else:
        log_empty_batch(batch)
