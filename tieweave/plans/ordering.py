"""Skew-tolerant window functions for groups that are too large for one task.

``Window.partitionBy("user_id")`` sends all rows for a hot key to a single task. This module first splits the
data into slices of consecutive rows and evaluates the window within each slice. Cross-slice state (such as a
running total or last value) is computed from one summary row per slice and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tieweave.plans.scratch import MaterializedResult

SLICE_COLUMN = "_slice"


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of ``value`` up to and including the current row."""

    value: Column

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, cross_slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_rows_frame(cross_slice_window))

    def combine(self, local_value: Column, carry_value: Column) -> Column:
        return local_value + coalesce(carry_value, lit(0))


@dataclass(frozen=True)
class LagNonNull:
    """The last non-null ``value`` before the current row."""

    value: Column

    def within(self, window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(_preceding_rows_frame(window))

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carry(self, summary: Column, cross_slice_window: WindowSpec) -> Column:
        return LagNonNull(summary).within(cross_slice_window)

    def combine(self, local_value: Column, carry_value: Column) -> Column:
        return coalesce(local_value, carry_value)


@dataclass(frozen=True)
class Lead:
    """The ``value`` of the next row. Only a group's first row may have a null ``value``."""

    value: Column

    def within(self, window: WindowSpec) -> Column:
        return lead(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary: Column, cross_slice_window: WindowSpec) -> Column:
        return Lead(summary).within(cross_slice_window)

    def combine(self, local_value: Column, carry_value: Column) -> Column:
        return coalesce(local_value, carry_value)


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``group`` and sorted by ``order`` (ascending, nulls first). Sort keys must be unique per group."""

    group: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame, by: Column | None = None) -> DataFrame:
        """Assign every row to a slice.

        ``by`` is a slice id that must be non-decreasing in sort order, such as an offset bucket. If omitted,
        range partitioning creates evenly sized slices. It relies on sampling, so the result is materialized:
        both passes of ``scan``, and any retried task, must see the same slices.
        """
        return (
            self._by_range(df).rows if by is None else df.withColumn(SLICE_COLUMN, by)
        )

    def scan(
        self, sliced_df: DataFrame, **columns: RunningTotal | LagNonNull | Lead
    ) -> DataFrame:
        """Add the named window columns to the output of ``cut``, which may since have been filtered or scanned."""
        slice_keys = [*self.group, SLICE_COLUMN]
        sort_key = struct(*self.order)
        cross_slice_window = Window.partitionBy(*self.group).orderBy(SLICE_COLUMN)
        carry_names = {name: f"_carried_{name}" for name in columns}
        carry_exprs = [
            func.carry(col(name), cross_slice_window).alias(carry_names[name])
            for name, func in columns.items()
        ]
        carry_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(
                *(func.summary(sort_key).alias(name) for name, func in columns.items())
            )
            .select(*slice_keys, *carry_exprs)
            # Only groups that span a slice boundary have carry values, so very few rows remain.
            .dropna(how="all", subset=list(carry_names.values()))
        )
        local_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        return (
            sliced_df.withColumns(
                {name: func.within(local_window) for name, func in columns.items()}
            )
            .join(carry_df, slice_keys, "left")
            .withColumns(
                {
                    name: func.combine(col(name), col(carry_names[name]))
                    for name, func in columns.items()
                }
            )
            .drop(*carry_names.values())
        )

    def number(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a 1-based bigint row number within each group."""
        sliced = self._by_range(df)
        if sliced["last_slice"]:
            return self.scan(sliced.rows, **{output_column: RunningTotal(lit(1))}).drop(
                SLICE_COLUMN
            )
        # Fast path for most lookups: the data occupies at most one partition, so there is no cross-slice state.
        row_number = F.row_number().over(
            Window.partitionBy(*self.group, SLICE_COLUMN).orderBy(*self.order)
        )
        return (
            sliced.rows.coalesce(1)
            .withColumn(output_column, row_number.cast("long"))
            .drop(SLICE_COLUMN)
        )

    def _by_range(self, df: DataFrame) -> MaterializedResult:
        partitioned_df = df.repartitionByRange(*self.group, *self.order)
        return MaterializedResult(
            partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()),
            last_slice=F.max(SLICE_COLUMN),
        )


def descending_sort_key(value: Column) -> Column:
    """Reverse an integer's sort order with bitwise NOT, which is its own inverse and, unlike negation, cannot overflow."""
    return bitwise_not(value)
