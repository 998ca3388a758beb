"""Maintenance jobs that build, rewrite and export the stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieweave.jobs.common import (
    HISTORY_END_MS,
    RETENTION_START_MS,
    output_folder,
    publish_table,
)
from tieweave.maintenance import connections
from tieweave.maintenance.exports import GraphExport
from tieweave.maintenance.feature_store import FeatureStore
from tieweave.maintenance.history import EdgeHistory
from tieweave.maintenance.retention import RetainedEdges
from tieweave.operators import features, strength
from tieweave.operators.messages import decode_valid_edges
from tieweave.sources.connections import ConnectionsTable
from tieweave.sources.dataset import Dataset, MissingTableError
from tieweave.sources.tables import VersionedTable

log = logging.getLogger(__name__)

# Column that records how many batches were aggregated into a compacted row.
_BATCHES_SCHEMA = "batches bigint"


def connection_strength(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the batch view: strength per ordered pair over the whole edge history.

    Strength is the number of edges from ``source_user`` to ``friend``, including duplicates and self-loops. Edges
    with a missing id are dropped, and their count is logged. A rerun overwrites the view.
    """
    edges = Dataset(spark, data_dir).read("initial_edges")
    view = VersionedTable(output_folder(spark, output))
    metrics = view.publish(
        strength.pair_counts(edges), metrics={"edges": F.sum("connection_strength")}
    )
    log.info(
        "batch view: %d edges left out for lack of an id",
        edges.count() - (metrics["edges"] or 0),
    )
    return view.read()


def batch_speed_merged_view(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_ms: int = HISTORY_END_MS,
) -> DataFrame:
    """Merge the history and the topic into one strength view without double-counting their overlap.

    Edges before ``cut_ms`` or without a timestamp come from the history; all others come from the topic's valid
    messages. Returns one row per ordered pair with ``batch_strength``, ``speed_strength`` and their sum.
    """
    dataset = Dataset(spark, data_dir)
    view = strength.merge_historical_and_recent_strength(
        dataset.read("initial_edges"),
        decode_valid_edges(dataset.read("edge_messages")),
        cut_ms,
    )
    return publish_table(view, output)


def batch_partials_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently backfill the per-batch pair counts from archived messages.

    Batches are ten-second arrival-time windows, and only valid messages are counted. Batches covered by the archive
    are fully overwritten; all others are left unchanged.
    """
    table = connections.partials_table(output_folder(spark, output))
    connections.backfill(table, Dataset(spark, data_dir).read("edge_messages"))
    return table.read()


def connections_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a compacted version of the connections table, with one row per ordered pair and replays deduplicated.

    Each row has the pair's total strength, its number of ``batches`` and its last batch id. Readers switch to the
    new version only after its total strength has been reconciled with the previous version.
    """
    table = ConnectionsTable(output_folder(spark, output))
    connections.compact(
        ConnectionsTable(Dataset(spark, data_dir).locate("stored_connections")).read(
            _BATCHES_SCHEMA
        ),
        table,
    )
    pairs = table.read(_BATCHES_SCHEMA).withColumnRenamed("batch_id", "last_batch_id")
    return pairs.select(
        "source_user", "friend", "connection_strength", "batches", "last_batch_id"
    )


def deleted_user_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a version of the connections table without the connections of deleted accounts.

    An account is deleted if its latest feature change is a delete. All other rows are left unchanged, including
    duplicates.
    """
    dataset = Dataset(spark, data_dir)
    table = ConnectionsTable(output_folder(spark, output))
    connections.purge(
        dataset.read("stored_connections"), dataset.read("feature_changes"), table
    )
    return table.read()


def compact(spark: SparkSession, table: str) -> None:
    """Compact a connections table in place, given its path or catalog name. Ingestion can continue afterwards."""
    target = _get_existing_table(spark, table)
    connections.compact(target.read(_BATCHES_SCHEMA), target)


def purge(spark: SparkSession, table: str, data_dir: str) -> None:
    """Remove the connections of a dataset's deleted accounts in place, from a table given by path or catalog name."""
    target = _get_existing_table(spark, table)
    connections.purge(
        target.read(_BATCHES_SCHEMA),
        Dataset(spark, data_dir).read("feature_changes"),
        target,
    )


def edge_history_consolidation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the topic into a copy of the edge history, so that batch views can be rebuilt from one table.

    Existing rows are left unchanged, with ``origin`` set to ``history``. Valid messages are deduplicated by sender,
    receiver and time, and inserted with the origin ``topic`` if not already present. A rerun adds only new arrivals.
    """
    dataset = Dataset(spark, data_dir)
    history = EdgeHistory(output_folder(spark, output))
    history.seed(dataset.read("initial_edges"))
    history.absorb(dataset.read("edge_messages"))
    return history.table.read()


def edge_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_ms: int = RETENTION_START_MS,
) -> DataFrame:
    """Retain recent edges and roll up older ones into totals. Returns both counts per ordered pair.

    Edges at or after ``cut_ms`` go to ``output/kept``, partitioned by UTC day. Counts of earlier edges go to
    ``output/archive``, and edges missing an id or timestamp to ``output/quarantine``. A rerun overwrites all three.
    """
    retained = RetainedEdges(output_folder(spark, output))
    retained.expire(Dataset(spark, data_dir).read("initial_edges"), cut_ms)
    return retained.pair_counts()


def feature_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feature changes into a stored copy of the feature table.

    The latest version of each user is kept, so changes may be late, out of order or duplicated. A delete removes
    the user until a later write. Returns the remaining users and logs the insert, update and delete counts.
    """
    dataset = Dataset(spark, data_dir)
    store = FeatureStore(output_folder(spark, output))
    store.seed(dataset.read("user_features"))
    store.merge(dataset.read("feature_changes"))
    return store.read().select(
        "user_id", "display_name", *features.MUTABLE_COLUMNS, "updated_at"
    )


def feature_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each user's features.

    Returns one row per user and validity interval from ``valid_from`` to ``valid_to``, which is null for the current
    version. No-op changes do not start a new interval, and periods in which an account was deleted have no row.
    """
    dataset = Dataset(spark, data_dir)
    return publish_table(
        features.history(
            dataset.read("user_features"), dataset.read("feature_changes")
        ),
        output,
    )


def graph_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full graph as JSON nodes and edges, and read both back.

    ``output/nodes`` has every user with features or connections, and ``output/edges`` has every connected pair once,
    with its total strength. The edges are published only if all their endpoints exist in the nodes.
    """
    dataset = Dataset(spark, data_dir)
    export = GraphExport(output_folder(spark, output))
    export.write(dataset.read("stored_connections"), dataset.read("user_features"))
    return export.read()


def _get_existing_table(spark: SparkSession, address: str) -> ConnectionsTable:
    table = ConnectionsTable.at(spark, str(address))
    if not table.folder.exists():
        raise MissingTableError(f"the connections table {address} does not exist")
    table.check()
    return table
