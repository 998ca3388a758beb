"""Maintenance of the connections table, which gains a row per pair with every micro-batch."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tieweave.folders import Folder
from tieweave.functions.time import arrival_batch
from tieweave.operators.edges import CONNECTION_ENDPOINTS
from tieweave.operators.features import get_deleted_users
from tieweave.operators.messages import decode_messages
from tieweave.operators.strength import (
    compacted,
    pair_columns_if_valid,
    deduplicate_replayed_batches,
)
from tieweave.plans.scratch import MaterializedResult
from tieweave.plans.skew import skew_join
from tieweave.sources.connections import ConnectionsTable
from tieweave.sources.tables import IntegrityError, KeyedTable

log = logging.getLogger(__name__)


def compact(connections: DataFrame, table: ConnectionsTable) -> None:
    """Compact per-batch rows into one row per ordered pair, publishing only if total strength is unchanged."""
    expected_strength = _total_strength(deduplicate_replayed_batches(connections))

    def validate_total_strength(written_df: DataFrame) -> None:
        actual_strength = _total_strength(written_df)
        if actual_strength != expected_strength:
            raise IntegrityError(
                f"compaction would change the total strength from {expected_strength} to {actual_strength}"
            )

    pairs = compacted(connections).withColumnRenamed("last_batch_id", "batch_id")
    metrics = table.publish(
        pairs, metrics={"pairs": count("*")}, check=validate_total_strength
    )
    log.info(
        "compacted the connections into %d pairs of total strength %d",
        metrics["pairs"],
        expected_strength,
    )


def purge(connections: DataFrame, changes: DataFrame, table: ConnectionsTable) -> None:
    """Publish a new version without the connections that reference a deleted account.

    ``connections`` may be the table's own current version. Earlier versions still contain the removed rows until
    they are expired.
    """
    deleted_users = MaterializedResult(get_deleted_users(changes), users=count("*"))
    retained_df = connections
    for endpoint in CONNECTION_ENDPOINTS:
        retained_df = skew_join(
            retained_df, deleted_users.rows.toDF(endpoint), endpoint, "left_anti"
        )
    metrics = table.publish(
        retained_df.select(*connections.columns), metrics={"rows": count("*")}
    )
    log.info(
        "purged %d deleted users: %d rows removed",
        deleted_users["users"],
        connections.count() - metrics["rows"],
    )


def partials_table(folder: Folder) -> KeyedTable:
    """Return the table of pair counts per trigger interval, keyed by batch so an upsert replaces a whole batch."""
    return KeyedTable(
        folder,
        "batch_id bigint, source_user bigint, friend bigint, connection_strength bigint",
        ["batch_id"],
    )


def backfill(table: KeyedTable, messages: DataFrame) -> None:
    """Rebuild every batch in which one of the messages arrived. Other batches are neither read nor rewritten."""
    # Invalid messages are counted under a null pair, which clears a batch that no longer has any valid messages.
    batch_counts = (
        decode_messages(messages)
        .groupBy(
            arrival_batch(col("broker_ts")).alias("batch_id"), *pair_columns_if_valid()
        )
        .agg(count("*").alias("connection_strength"))
    )
    table.upsert(
        batch_counts, f"backfill-{uuid.uuid4().hex}", remove=col("source_user").isNull()
    )


def _total_strength(rows: DataFrame) -> int:
    return rows.agg(F.sum("connection_strength")).first()[0] or 0
