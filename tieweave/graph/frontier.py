"""Frontier-based iteration. A step's cost scales with its changes, not the graph size, so long chains stay cheap."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tieweave.graph.adjacency import Adjacency
from tieweave.plans.pruning import MAX_FILTER_VALUES, build_in_filter
from tieweave.plans.scratch import MaterializedResult

_MAX_LOG_PARTS = 8

# Looking up the neighbours of one changed row costs about as much as scanning this many log rows.
_ROWS_PER_CHANGE = 500


class Frontier:
    """The ``rows`` changed by the last step, backed by a log of all earlier changes. ``values`` never increase.

    Each step writes only its changes. The newest log parts are compacted periodically; a large part is compacted
    only once a comparable number of rows has been appended after it.

    With ``keep_earlier``, a changed row also includes each previous value as ``earlier_NAME``, which is null for
    a new key.
    """

    def __init__(
        self, start: DataFrame, value_columns: Sequence[str], keep_earlier: bool = False
    ) -> None:
        self.values = list(value_columns)
        self.key = [name for name in start.columns if name not in value_columns]
        self._remembered = self.values if keep_earlier else []
        null_columns = (
            lit(None).cast(start.schema[name].dataType).alias(f"earlier_{name}")
            for name in self._remembered
        )
        self._log = [_save_sorted(start.select("*", *null_columns))]

    @property
    def rows(self) -> DataFrame:
        return self._log[-1].rows

    @property
    def count(self) -> int:
        return self._log[-1]["count"]

    def lower_to(self, candidates: DataFrame) -> None:
        """Advance one step: candidates that add a key or lower its current values become the new frontier."""
        existing = self._logged(candidates).withColumn("is_known", lit(True))
        has_decreased = expr(
            " OR ".join(
                f"NOT min({name}) <=> min(if(is_known, {name}, null))"
                for name in self.values
            )
        )
        previous_values = (
            expr(f"min(if(is_known, {name}, null)) AS earlier_{name}")
            for name in self._remembered
        )
        merged = self._least(
            existing.unionByName(candidates, allowMissingColumns=True),
            *previous_values,
            has_decreased.alias("fell"),
        )
        self._log.append(_save_sorted(merged.filter("fell").drop("fell")))
        if len(self._log) > _MAX_LOG_PARTS:
            self._fold()

    def state(self, of: DataFrame | None = None) -> DataFrame:
        """Return the current row for every key, or at least for the keys whose ``user_id`` is in ``of``."""
        return self._least(self._logged(of))

    def _logged(self, of: DataFrame | None) -> DataFrame:
        is_small_frontier = self.count <= min(
            MAX_FILTER_VALUES,
            sum(part["count"] for part in self._log) // _ROWS_PER_CHANGE,
        )
        return (
            _read_parts(self._log).filter(build_in_filter(of, "user_id"))
            if of is not None and is_small_frontier
            else _read_parts(self._log)
        )

    def _least(self, rows: DataFrame, *extra_aggs: Column) -> DataFrame:
        return rows.groupBy(*self.key).agg(
            *(F.min(name).alias(name) for name in self.values), *extra_aggs
        )

    def _fold(self) -> None:
        counts = [part["count"] for part in self._log[:-1]]
        start_index = len(counts) - _MAX_LOG_PARTS // 2
        while start_index and counts[start_index - 1] <= 2 * sum(counts[start_index:]):
            start_index -= 1
        parts_to_compact = self._log[start_index:-1]
        self._log[start_index:-1] = [
            _save_sorted(self._least(_read_parts(parts_to_compact)))
        ]
        for part in parts_to_compact:
            part.discard()


def relax(
    adjacency: Adjacency,
    start: DataFrame,
    value_columns: Sequence[str],
    build_candidates: Callable[[DataFrame], DataFrame],
    keep_earlier: bool = False,
) -> DataFrame:
    """Relax arcs from ``start`` until convergence and return the minimum of each value column per key.

    ``build_candidates`` maps the changed rows, as sent by the adjacency, to candidates with the columns of ``start``.
    """
    frontier = Frontier(start, value_columns, keep_earlier)
    while frontier.count:
        frontier.lower_to(
            build_candidates(adjacency.send(frontier.rows, frontier.count)).select(
                *start.columns
            )
        )
    return frontier.state()


def _save_sorted(rows: DataFrame) -> MaterializedResult:
    return MaterializedResult(rows.sortWithinPartitions("user_id"), count=F.count("*"))


def _read_parts(parts: Sequence[MaterializedResult]) -> DataFrame:
    paths = (part.path for part in parts)
    return parts[0].rows.sparkSession.read.schema(parts[0].rows.schema).parquet(*paths)
