"""Output tables with atomic commits.

A table is a folder with one subfolder per write, staged in a hidden location and renamed into place. Data from
earlier runs is never overwritten or deleted. Like Spark's streaming checkpoints, these tables require a file system
with atomic renames and support one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import LongType, StructType

from tieweave.folders import Folder, Metrics, OwnedFolder, MetricValues, write_rows
from tieweave.plans.literals import create_literal_df
from tieweave.plans.pruning import compute_covering_ranges, overlaps_ranges
from tieweave.plans.skew import skew_join
from tieweave.sources.dataset import (
    BATCH_PARTITION_PREFIX,
    MissingTableError,
    get_next_version,
    list_versions,
)

# Below this size, a full scan of a keyed table is faster than computing key ranges for pruning.
_WORTH_PRUNING_BYTES = 4 * 2**20

# Scans skip data at page granularity, so page size determines the cost of a point lookup in a sorted file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_KEY_RANGES = 512


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or an existing table does not match the declared schema."""


class IntegrityError(ValueError):
    """Raised when staged rows fail pre-commit validation."""


def check_columns(actual: StructType, expected: StructType, subject: str) -> None:
    """Raise ``SchemaMismatchError`` if an expected column is missing or has the wrong type. Order is ignored."""
    actual_fields = {field.simpleString() for field in actual}
    missing_fields = [
        field.simpleString()
        for field in expected
        if field.simpleString() not in actual_fields
    ]
    if missing_fields:
        raise SchemaMismatchError(
            f"{subject} lacks {', '.join(missing_fields)}; it has {actual.simpleString()}"
        )


class VersionedTable:
    """A table that is fully replaced on each write. Readers see the latest complete version."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.file_format = file_format

    def versions(self) -> list[Folder]:
        """List the published versions, oldest first. All but the latest may be expired once they have no readers."""
        return list_versions(self.folder)

    def publish(
        self,
        rows: DataFrame,
        *,
        metrics: Metrics | None = None,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> MetricValues:
        """Write the next version. ``check`` validates the staged rows and can raise to abort the commit."""
        with self.folder.staged(get_next_version(self.folder)) as staging:
            metric_values = write_rows(
                rows,
                staging,
                metrics=metrics,
                partition_by=partition_by,
                file_format=self.file_format,
            )
            if check is not None:
                check(self._load(staging, rows.schema))
        self.schema = rows.schema
        return metric_values

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise MissingTableError(
                f"no version of the table {self.folder} has been published"
            )
        return self._load(versions[-1], self.schema)

    def _load(self, folder: Folder, schema: StructType | str | None) -> DataFrame:
        return folder.spark.read.load(
            folder.path, format=self.file_format, schema=schema
        )


class AppendTable:
    """An append-only Parquet table with idempotent writes: a batch is skipped if its label is already committed.

    Each batch is a ``commit=LABEL`` partition of a standard Parquet folder.
    """

    def __init__(self, folder: Folder, schema: str) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)

    def exists(self) -> bool:
        return bool(self.folder.names())

    def check_existing(self) -> None:
        """Raise ``SchemaMismatchError`` if the folder already contains a table with an incompatible schema."""
        entries = self.folder.names()
        if entries:
            existing_df = self.folder.spark.read.parquet(
                (self.folder / entries[0]).path
            )
            check_columns(
                existing_df.schema, self.schema, f"the existing table {self.folder}"
            )

    def append(
        self, rows: DataFrame, label: str, metrics: Metrics | None = None
    ) -> MetricValues | None:
        """Append a batch, matching columns by name, and return the ``metrics`` values plus a ``rows`` count.

        Empty batches are not committed. A replayed batch is skipped and returns None.
        """
        check_columns(rows.schema, self.schema, f"batch {label}")
        metrics = {"rows": count("*"), **(metrics or {})}
        partition = f"{BATCH_PARTITION_PREFIX}{label}"
        metric_values = None
        if not (self.folder / partition).exists():
            with self.folder.staged(partition) as staging:
                metric_values = write_rows(
                    rows, staging, metrics=metrics, columns=self.schema.names
                )
                if not metric_values["rows"]:
                    staging.remove()
        return metric_values

    def read(self) -> DataFrame:
        """Read all rows (empty before the first batch)."""
        spark = self.folder.spark
        if not self.folder.exists():
            return create_literal_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )


class _Commit(NamedTuple):
    """A keyed table commit, encoded in its folder name. It supersedes earlier commits from ``since`` onward."""

    number: int
    since: int
    label: str

    @classmethod
    def parse(cls, name: str) -> _Commit:
        number, since, label = name.split("-", 2)
        return cls(int(number), int(since), label)

    @property
    def name(self) -> str:
        return f"{self.number:012d}-{self.since:012d}-{self.label}"


class KeyedTable:
    """A merge-on-read table where an upsert replaces all rows for the keys it contains. Keys must not be null.

    Plain Parquet has no ``MERGE``, and rewriting the table for every batch would get more expensive as it grows.
    An upsert therefore writes only the changed rows, and reads return the latest rows per key. Once there are more
    than ``compact_every`` commits, the recent ones are compacted into one. Files are sorted by key, so a lookup
    costs about one page per key, regardless of table size.
    """

    def __init__(
        self, folder: Folder, schema: str, key: Sequence[str], compact_every: int = 64
    ) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.compact_every = compact_every
        self._stored_schema = f"{schema}, _commit bigint, _removed boolean"
        self._written: set[str] = set()
        self._expiring: list[Folder] = []

    def exists(self) -> bool:
        return bool(self.folder.names())

    def seed(self, rows: DataFrame) -> None:
        """Write the initial rows, range-partitioned by key."""
        self.upsert(rows.repartitionByRange(*self.key), "start")

    def upsert(
        self,
        rows: DataFrame,
        label: str,
        *,
        remove: Column | None = None,
        metrics: Metrics | None = None,
    ) -> MetricValues | None:
        """Upsert the rows, deleting keys where ``remove`` is true. Return None if ``label`` is already committed."""
        check_columns(rows.schema, self.schema, f"upsert {label}")
        commits = self._commits()
        if any(commit.label == label for commit in commits):
            return None
        commit_number = commits[-1].number + 1 if commits else 1
        changes_df = rows.withColumn(
            "_removed", lit(False) if remove is None else remove
        )
        metric_values = self._write(
            changes_df, _Commit(commit_number, commit_number, label), metrics
        )
        if len(_get_active_commits(commits)) >= self.compact_every:
            self.compact()
        return metric_values

    def compact(self) -> None:
        """Merge the most recent commits into one, stopping at the first that is over twice their combined size.

        This limits write amplification: a row is rewritten only as often as its commit can double in size.
        """
        active_commits = _get_active_commits(self._commits())
        if len(active_commits) < 2:
            return
        sizes = [(self.folder / commit.name).size() for commit in active_commits]
        start = len(active_commits) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_commit = _Commit(
            active_commits[-1].number + 1,
            active_commits[start].since,
            active_commits[-1].label,
        )
        self._write(
            self._newest_rows(active_commits[start:]).repartitionByRange(*self.key),
            compacted_commit,
        )

    def superseded(self) -> list[Folder]:
        """List the commit folders superseded by compaction. They may be expired once they have no readers."""
        commits = self._commits()
        active_commits = _get_active_commits(commits)
        return [
            self.folder / commit.name
            for commit in commits
            if commit not in active_commits
        ]

    def expire(self) -> None:
        """Delete the commits written by this instance that were already superseded at the previous call."""
        for folder in self._expiring:
            OwnedFolder(folder.spark, folder.path).remove()
            self._written.remove(folder.path)
        self._expiring = [
            folder for folder in self.superseded() if folder.path in self._written
        ]

    def read(
        self, among: DataFrame | None = None, pending: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows (empty before the first upsert).

        ``among`` contains values for a subset of the key columns and filters the rows before commits are merged.
        If it includes the first key column, the scan skips row groups with no matching values.

        ``pending`` rows are treated as already upserted. Each commit is then scanned only once, but all versions
        of a key are shuffled to one task, so use it only for tables with few rows per key.
        """
        active_commits = _get_active_commits(self._commits())
        if active_commits:
            return (
                self._newest_rows(active_commits, among, pending)
                .filter("NOT _removed")
                .select(*self.schema.names)
            )
        if pending is None:
            return create_literal_df(self.folder.spark, [], self.schema)
        df = (
            pending
            if among is None
            else skew_join(pending, among, among.columns, "left_semi")
        )
        return df.select(*self.schema.names)

    def _newest_rows(
        self,
        commits: Sequence[_Commit],
        among: DataFrame | None = None,
        pending: DataFrame | None = None,
    ) -> DataFrame:
        """Return each key's rows from the latest commit that contains the key, including tombstones."""
        scan_filter = None if among is None else self._near(among, commits[0])

        def load_commits(selected_commits: Sequence[_Commit]) -> DataFrame:
            paths = ((self.folder / commit.name).path for commit in selected_commits)
            df = self.folder.spark.read.schema(self._stored_schema).parquet(*paths)
            if pending is not None:
                pending_metadata = {
                    "_commit": lit(commits[-1].number + 1),
                    "_removed": lit(False),
                }
                df = df.unionByName(
                    pending.select(*self.schema.names).withColumns(pending_metadata)
                )
            return (
                df
                if among is None
                else skew_join(
                    df.filter(scan_filter), among, among.columns, "left_semi"
                )
            )

        if pending is not None:
            latest_commit = F.max("_commit").over(Window.partitionBy(*self.key))
            return (
                load_commits(commits)
                .withColumn("_newest", latest_commit)
                .filter("_commit = _newest")
            )
        if len(commits) == 1:
            return load_commits(commits)
        # Exclude the oldest commit from the aggregation: it contains most of the rows and overrides none.
        latest_df = (
            load_commits(commits[1:])
            .groupBy(*self.key)
            .agg(F.max("_commit").alias("_newest"))
        )
        return skew_join(load_commits(commits), latest_df, self.key, "left").filter(
            "_commit = coalesce(_newest, _commit)"
        )

    def _near(self, among: DataFrame, oldest_commit: _Commit) -> Column:
        """Build a pruning predicate that matches at least every row whose key is in ``among``."""
        leading_key = self.key[0]
        can_prune = (
            leading_key in among.columns
            and self.schema[leading_key].dataType == LongType()
        )
        if (
            can_prune
            and (self.folder / oldest_commit.name).size() >= _WORTH_PRUNING_BYTES
        ):
            return overlaps_ranges(
                compute_covering_ranges(among, leading_key, _KEY_RANGES),
                leading_key,
                leading_key,
            )
        return lit(True)

    def _commits(self) -> list[_Commit]:
        return [_Commit.parse(name) for name in self.folder.names()]

    def _write(
        self, rows: DataFrame, commit: _Commit, metrics: Metrics | None = None
    ) -> MetricValues:
        if commit.since == 1:
            rows = rows.filter("NOT _removed")
        commit_df = rows.withColumn("_commit", lit(commit.number).cast("long"))
        sorted_df = commit_df.sortWithinPartitions(*self.key)
        columns = [*self.schema.names, "_commit", "_removed"]
        with self.folder.staged(commit.name) as staging:
            metric_values = write_rows(
                sorted_df,
                staging,
                metrics=metrics,
                columns=columns,
                options=_SMALL_PAGE_OPTIONS,
            )
        self._written.add((self.folder / commit.name).path)
        return metric_values


def _get_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded, oldest first."""
    active_commits: list[_Commit] = []
    for commit in reversed(commits):
        if not active_commits or commit.number < active_commits[-1].since:
            active_commits.append(commit)
    return active_commits[::-1]
