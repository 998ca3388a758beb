"""Helpers for joining a small DataFrame to a large table without shuffling the large side.

These never force a broadcast. They expose accurate sizes at planning time so Spark can choose one within its threshold.
"""

from pyspark.sql import DataFrame

from tieweave.plans.scratch import materialize


def with_size_statistics(df: DataFrame) -> DataFrame:
    """Materialize a potentially small DataFrame to get accurate size statistics, unless it is already broadcastable.

    Spark overestimates the output size of joins and aggregations. It learns the actual size at runtime, but by
    then it has started shuffling the other side. A materialized result has a known size at planning time.
    """
    return df if _is_broadcastable(df) else materialize(df)


def prune_lookup_table(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a lookup table to a batch's join ``keys``, unless the table is already broadcastable.

    A left join cannot broadcast its left side, so enriching a batch would shuffle the whole table every time.
    A semi-join can broadcast the batch's keys and only needs to scan the table.
    """
    return (
        table
        if _is_broadcastable(table)
        else table.join(
            with_size_statistics(keys.distinct()), keys.columns, "left_semi"
        )
    )


def _is_broadcastable(df: DataFrame) -> bool:
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        estimated_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
