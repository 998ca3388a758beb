"""Data-skipping predicates that restrict a sorted table scan to the ranges relevant to a batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tieweave.functions.time import MAX_BIGINT, MIN_BIGINT

Range = tuple[int, int]

# Maximum number of distinct values to collect. A batch with more falls back to a full table scan.
MAX_FILTER_VALUES = 10_000

_MAX_RANGES = 32


def compute_covering_ranges(
    df: DataFrame, column: str, max_ranges: int = _MAX_RANGES
) -> list[Range]:
    """Return up to ``max_ranges`` inclusive ranges that cover an integer column's values, split at the largest gaps.

    A single min/max range is not enough: one message with a bad timestamp could make it span decades.
    """
    values = _collect_values_within_limit(df, column)
    return (
        [(MIN_BIGINT, MAX_BIGINT)]
        if values is None
        else _split_into_ranges(values, max_ranges)
    )


def overlaps_ranges(
    ranges: Sequence[Range], start_column: str, end_column: str
) -> Column:
    """Test whether the interval between two columns overlaps any range, in a form that Parquet statistics can prune on."""
    return expr(
        _build_range_predicate(ranges, start_column, end_column) if ranges else "false"
    )


def build_in_filter(df: DataFrame, column: str) -> Column:
    """Build an IN predicate from an integer column's distinct values. Always true if there are over ``MAX_FILTER_VALUES``."""
    values = _collect_values_within_limit(df, column)
    if not values:
        return lit(values is None)
    in_predicate = expr(f"{column} IN ({', '.join(f'{value}L' for value in values)})")
    return (
        overlaps_ranges(_split_into_ranges(values, _MAX_RANGES), column, column)
        & in_predicate
    )


def _collect_values_within_limit(df: DataFrame, column: str) -> list[int] | None:
    values = sorted(
        row[0]
        for row in df.select(column).dropna().distinct().take(MAX_FILTER_VALUES + 1)
    )
    return values if len(values) <= MAX_FILTER_VALUES else None


def _split_into_ranges(values: Sequence[int], max_ranges: int) -> list[Range]:
    indices_by_gap_desc = sorted(
        range(1, len(values)), key=lambda i: values[i - 1] - values[i]
    )
    split_indices = sorted(indices_by_gap_desc[: max_ranges - 1])
    return [
        (values[start], values[end - 1])
        for start, end in zip([0, *split_indices], [*split_indices, len(values)])
        if start < end
    ]


def _build_range_predicate(
    ranges: Sequence[Range], start_column: str, end_column: str
) -> str:
    """Build a predicate nested like a binary search over ascending ranges, so each row is checked against only a few."""
    mid = len(ranges) // 2
    overlaps_bounds = f"{end_column} >= {max(ranges[0][0], MIN_BIGINT)}L AND {start_column} <= {min(ranges[-1][1], MAX_BIGINT)}L"
    if not mid:
        return overlaps_bounds
    overlaps_either = " OR ".join(
        f"({_build_range_predicate(half, start_column, end_column)})"
        for half in (ranges[:mid], ranges[mid:])
    )
    return (
        overlaps_either
        if len(ranges) <= _MAX_RANGES
        else f"{overlaps_bounds} AND ({overlaps_either})"
    )
