"""The connections table, which ingestion appends to, maintenance rewrites and lookups read through one address.

Data is initially stored in the table's root folder. A rewrite publishes a new version under ``_versions``, and later
batches are appended there. Both locations use ``commit=ID-LABEL`` folders, where ID is the highest batch id in the
folder, so a single listing gives the next available id and the last committed batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tieweave.folders import Folder, Metrics, MetricValues, write_rows
from tieweave.plans.literals import create_literal_df
from tieweave.schemas import CONNECTIONS
from tieweave.sources.dataset import (
    BATCH_PARTITION_PREFIX,
    VERSIONS_DIR,
    MissingTableError,
    get_current_version,
    get_next_version,
)
from tieweave.sources.tables import IntegrityError, SchemaMismatchError, check_columns

_LOOKUP_COLUMNS = "source_user bigint, friend bigint, connection_strength bigint"
_COMMIT_PATTERN = re.compile(rf"{BATCH_PARTITION_PREFIX}(\d+)-(.+)")
_RECURSIVE_LOOKUP_OPTION = "('recursiveFileLookup' = 'true')"
_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)


class ConnectionsTable:
    """The connections table stored in ``folder``. If ``catalog_name`` is set, that catalog table is kept in sync.

    Only one writer is supported at a time. If a rewrite and an append overlap, the later one detects it and fails.
    """

    def __init__(self, folder: Folder, catalog_name: str | None = None) -> None:
        self.folder = folder
        self.catalog_name = catalog_name
        self._entries_read: list[str] | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, address: str, catalog_name: str | None = None
    ) -> ConnectionsTable:
        """Open the table at a path, falling back to an existing catalog table of that name if the path is missing."""
        path = Folder(spark, address)
        if path.exists() or not (
            _TABLE_NAME_PATTERN.fullmatch(address)
            and spark.catalog.tableExists(address)
        ):
            return cls(path, catalog_name)
        if (folder := _resolve_table_folder(spark, address)) is None:
            raise SchemaMismatchError(
                f"{address} is not an unpartitioned Parquet table"
            )
        return cls(folder, address)

    def exists(self) -> bool:
        return bool(get_current_version(self.folder).names())

    def check(self) -> None:
        """Raise ``SchemaMismatchError`` if the existing files or catalog entry do not match this table."""
        version_dir = get_current_version(self.folder)
        spark = self.folder.spark
        expected = StructType.fromDDL(CONNECTIONS)
        if (name := self.catalog_name) is not None and spark.catalog.tableExists(name):
            if not self._is_named(name):
                raise SchemaMismatchError(
                    f"{name} is not an unpartitioned Parquet table at {self.folder}"
                )
            check_columns(spark.table(name).schema, expected, f"the table {name}")
        for entry in version_dir.names()[:1]:
            existing_df = spark.read.parquet(
                (version_dir / entry).path, recursiveFileLookup=True
            )
            check_columns(
                existing_df.schema, expected, f"the existing table {self.folder}"
            )

    def prepare(self) -> None:
        """Validate the table before appending, and migrate externally written files to the commit layout."""
        self.check()
        if entries := get_current_version(self.folder).names():
            self._point_catalog()
            self._adopt(
                [name for name in entries if not _COMMIT_PATTERN.fullmatch(name)]
            )

    def read(self, *extra_columns: str) -> DataFrame:
        """Read the current rows (empty before the first batch). ``extra_columns`` are null where files lack them."""
        version_dir = get_current_version(self.folder)
        schema = ", ".join([CONNECTIONS, *extra_columns])
        self._entries_read = version_dir.names()
        if not self._entries_read:
            return create_literal_df(version_dir.spark, [], schema)
        return version_dir.spark.read.schema(schema).parquet(
            version_dir.path, recursiveFileLookup=True
        )

    def append(
        self, counts_df: DataFrame, label: str, least_id: int = 0
    ) -> MetricValues | None:
        """Append pair counts with a strictly increasing batch id and return the ``rows`` and ``records`` metrics.

        Empty batches are not committed. A replayed batch is skipped, even after a rewrite, and returns None.
        """
        version_dir = get_current_version(self.folder)
        entries = version_dir.names()
        if any(name.endswith((f"-{label}", f"={label}")) for name in entries):
            return None
        batch_id = max(least_id, _get_last_commit(entries)[0] + 1)
        batch_df = counts_df.withColumn("batch_id", lit(batch_id).cast("long"))
        metrics = {"rows": count("*"), "records": F.sum("connection_strength")}
        with version_dir.staged(
            f"{BATCH_PARTITION_PREFIX}{batch_id}-{label}"
        ) as staging:
            metric_values = write_rows(
                batch_df,
                staging,
                metrics=metrics,
                columns=StructType.fromDDL(CONNECTIONS).names,
            )
            if get_current_version(self.folder) != version_dir:
                raise IntegrityError(
                    f"{self.folder} was rewritten during batch {label}; restart to store it"
                )
            if not metric_values["rows"]:
                staging.remove()
        if metric_values["rows"] and not entries:
            self._point_catalog()
        self._refresh_catalog()
        return metric_values

    def publish(
        self,
        df: DataFrame,
        *,
        metrics: Metrics | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> MetricValues:
        """Atomically replace all rows. ``check`` validates the staged rows and can raise to abort the commit."""
        entries = (
            get_current_version(self.folder).names()
            if self._entries_read is None
            else self._entries_read
        )
        last_id, last_label = _get_last_commit(entries)
        with (self.folder / VERSIONS_DIR).staged(
            get_next_version(self.folder / VERSIONS_DIR)
        ) as staging:
            data_dir = staging / "rows"
            metric_values = write_rows(
                df, data_dir, metrics={"last_id": F.max("batch_id"), **(metrics or {})}
            )
            if check is not None:
                check(df.sparkSession.read.schema(df.schema).parquet(data_dir.path))
            if get_current_version(self.folder).names() != entries:
                raise IntegrityError(
                    f"{self.folder} gained a batch during its rewrite; stop the ingest job first"
                )
            data_dir.move_to(
                staging
                / f"{BATCH_PARTITION_PREFIX}{max(last_id, metric_values['last_id'] or 0, 0)}-{last_label}"
            )
        self._entries_read = None
        self._point_catalog()
        return metric_values

    def _adopt(self, external_entries: list[str]) -> None:
        """Move externally written files into a commit folder.

        Readers list files recursively, so each file is read exactly once even if this is interrupted.
        """
        if external_entries:
            version_dir = get_current_version(self.folder)
            last_id = self.read().agg(F.max("batch_id")).first()[0]
            commit_dir = (
                version_dir / f"{BATCH_PARTITION_PREFIX}{max(last_id or 0, 0)}-adopted"
            )
            commit_dir.create()
            for name in external_entries:
                (version_dir / name).move_to(commit_dir / name)
            self._entries_read = None
            self._refresh_catalog()

    def _point_catalog(self) -> None:
        """Point the catalog at the current version, recording the name in the folder for jobs given only the path."""
        spark = self.folder.spark
        catalog_dir = self.folder / "_catalog"
        location = get_current_version(self.folder).uri()
        if self.catalog_name is not None:
            (catalog_dir / self.catalog_name).create()
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({CONNECTIONS}) "
                f"USING parquet OPTIONS {_RECURSIVE_LOOKUP_OPTION} LOCATION :location",
                args={"name": self.catalog_name, "location": location},
            )
        for name in filter(self._is_named, catalog_dir.names()):
            for clause in (
                f"SERDEPROPERTIES {_RECURSIVE_LOOKUP_OPTION}",
                "LOCATION :location",
            ):
                spark.sql(
                    f"ALTER TABLE IDENTIFIER(:name) SET {clause}",
                    args={"name": name, "location": location},
                )

    def _is_named(self, name: str) -> bool:
        spark = self.folder.spark
        folder = (
            _resolve_table_folder(spark, name)
            if spark.catalog.tableExists(name)
            else None
        )
        return folder is not None and folder.uri() == self.folder.uri()

    def _refresh_catalog(self) -> None:
        catalog = self.folder.spark.catalog
        for name in filter(catalog.tableExists, (self.folder / "_catalog").names()):
            catalog.refreshTable(name)


def read_connections_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the current connections table, resolving ``table`` first as a path and then as a catalog name."""
    try:
        folder = (
            Folder(spark, table)
            if Folder(spark, table).exists()
            else _resolve_table_folder(spark, table)
        )
        if folder is not None and (version_dir := get_current_version(folder)).names():
            df = spark.read.parquet(version_dir.path, recursiveFileLookup=True)
        else:
            df = spark.table(table)
    except AnalysisException as error:
        raise MissingTableError(
            f"the connections table {table} does not exist"
        ) from error
    check_columns(
        df.schema, StructType.fromDDL(_LOOKUP_COLUMNS), f"the connections table {table}"
    )
    return df


def _resolve_table_folder(spark: SparkSession, name: str) -> Folder | None:
    """Return a catalog table's root folder, or None if it is not an unpartitioned Parquet table."""
    metadata_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    ).collect()
    metadata = {row.col_name: row.data_type for row in metadata_rows}
    if (
        "parquet"
        not in f"{metadata.get('Provider')} {metadata.get('Serde Library')}".lower()
    ):
        return None
    location = re.sub(rf"/{VERSIONS_DIR}/v\d+/?$", "", unquote(metadata["Location"]))
    return None if "# Partition Information" in metadata else Folder(spark, location)


def _get_last_commit(entries: list[str]) -> tuple[int, str]:
    commits = (
        (int(match[1]), match[2])
        for match in map(_COMMIT_PATTERN.fullmatch, entries)
        if match
    )
    return max(commits, default=(-1, "start"))
