"""Helpers for maintaining state across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tieweave.folders import Folder
from tieweave.sources.dataset import ALL_FILES, stream_files
from tieweave.sources.tables import KeyedTable, VersionedTable


def aggregate_with_new_key_flag(
    stream_df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Compute a running aggregation, flagging keys first seen in this batch as ``is_new``. Requires update mode.

    A streaming ``dropDuplicates`` shuffles every duplicate of a key to one task, whereas an aggregation combines
    them map-side first. In a stream, ``current_timestamp`` is the batch timestamp and is restored on replay.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)


def deduplicate_keys(stream_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears. Requires update mode."""
    return aggregate_with_new_key_flag(stream_df, keys).filter("is_new").drop("is_new")


def with_initial_rows(
    stream_df: DataFrame, initial_df: DataFrame, folder: Folder
) -> DataFrame:
    """Union ``initial_df`` into the stream's first batch. Columns missing from either side are filled with null.

    This seeds a downstream aggregation's state, so batches need no lookup in the source table. The rows are
    snapshotted to ``folder`` once, so the first batch can be replayed even if the source table changes.
    """
    snapshot = VersionedTable(folder)
    if not snapshot.versions():
        snapshot.publish(initial_df)
    return stream_df.unionByName(
        stream_files(folder, "parquet", initial_df.schema, ALL_FILES),
        allowMissingColumns=True,
    )


def apply_deltas(table: KeyedTable, deltas: DataFrame) -> DataFrame:
    """Return the rows to upsert, computed by adding ``deltas`` (one row per key) to the table's stored values."""
    if not table.exists():
        return deltas
    value_cols = [name for name in table.schema.names if name not in table.key]
    return (
        table.read(among=deltas.select(*table.key))
        .unionByName(deltas)
        .groupBy(*table.key)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
