"""Data quality audits of the message topic and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tieweave.jobs.common import HISTORY_END_MS, OVERLAP_START_MS
from tieweave.operators import audits
from tieweave.operators.messages import decode_valid_edges
from tieweave.sources.dataset import Dataset


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ten-second batch of the topic: records received, connections produced and preceding idle batches.

    Reconstructs the metrics logged by the main job from arrival times. Malformed messages are included, with
    unparseable ids mapped to user 0.
    """
    return audits.summarize_batches(Dataset(spark, data_dir).read("edge_messages"))


def edge_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per partition and decoding status, to show what validation would reject."""
    return audits.count_message_statuses(Dataset(spark, data_dir).read("edge_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each partition's offsets, which indicate messages missing from the archive.

    Returns one row per gap, with its first and last missing offset and the arrival times of the adjacent messages.
    """
    return audits.find_offset_gaps(Dataset(spark, data_dir).read("edge_messages"))


def replayed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate batches in the connections table and measure how much they inflate strength.

    Returns one row per batch. A batch is ``replayed`` if all of its rows are stored at least twice;
    ``surplus_strength`` is the strength added by all duplicate rows.
    """
    return audits.find_replayed_batches(
        Dataset(spark, data_dir).read("stored_connections")
    )


def lookup_shortfall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much plain lookups undercount strength, and find users whose top connection is wrong as a result.

    A lookup deduplicates equal strengths from different batches. Returns one row per user comparing that result with
    the merged totals, which shows the impact of switching lookups to the serving table.
    """
    return audits.compute_lookup_shortfall(
        Dataset(spark, data_dir).read("stored_connections")
    )


def view_reconciliation(
    spark: SparkSession,
    data_dir: str,
    start_ms: int = OVERLAP_START_MS,
    end_ms: int = HISTORY_END_MS,
) -> DataFrame:
    """Reconcile the edge history with the topic over the days that both cover.

    Returns one row per sender, receiver and event time from ``start_ms`` up to ``end_ms`` whose counts differ
    between the two sources, with both counts. An empty result means that the sources are interchangeable.
    """
    dataset = Dataset(spark, data_dir)
    return audits.find_count_mismatches(
        dataset.read("initial_edges"),
        decode_valid_edges(dataset.read("edge_messages")),
        start_ms,
        end_ms,
    )


def unknown_user_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who appear in edges or messages but are missing from the features table.

    Returns one row per such user, with the number of stored edges and valid messages that reference it. These users
    appear as ``unknown`` in every report by language.
    """
    dataset = Dataset(spark, data_dir)
    streamed_edges = decode_valid_edges(dataset.read("edge_messages"))
    return audits.find_unknown_users(
        dataset.read("initial_edges"), streamed_edges, dataset.read("user_features")
    )
