"""Readers for a dataset: a folder that stores each input table as a ``NAME.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieweave.folders import Folder
from tieweave.schemas import TABLES

# Prefix of the partition folders that a stream appends to a table, one per batch.
BATCH_PARTITION_PREFIX = "commit="

# Subfolder for later versions of a table that started out unversioned.
VERSIONS_DIR = "_versions"

# Use as the files-per-batch limit to process the entire backlog in one batch.
ALL_FILES = 2**31 - 1

# By default, Spark ignores new files dated over a week before the latest one, which would skip restored archives.
_NO_AGE_LIMIT = "1000000d"


class MissingTableError(LookupError):
    """A job needs a table that does not exist."""


class Dataset:
    """Reads the tables of ``tieweave.schemas.TABLES`` from one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, str(path))

    def locate(self, name: str) -> Folder:
        """Return a table's location, or raise ``MissingTableError`` if it does not exist."""
        location = self.folder / f"{name}.parquet"
        if not location.exists():
            raise MissingTableError(
                f"source table {name} is missing: there is nothing at {location}"
            )
        return location

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding schema inference from file footers.

        If the table has been rewritten, this reads the latest version and any batches appended to it.
        """
        location = get_current_version(self.locate(name))
        has_batches = any(
            entry.startswith(BATCH_PARTITION_PREFIX) for entry in location.names()
        )
        return self.spark.read.schema(TABLES[name]).parquet(
            location.path, recursiveFileLookup=has_batches
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.locate(name).path)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream, in file arrival order."""
        return stream_files(self.locate(name), "parquet", TABLES[name], files_per_batch)


def list_versions(folder: Folder) -> list[Folder]:
    """List the versions published in a folder, oldest first."""
    return [
        folder / name
        for name in folder.names()
        if name[0] == "v" and name[1:].isdigit()
    ]


def get_next_version(folder: Folder) -> str:
    versions = list_versions(folder)
    return f"v{int(versions[-1].path.rpartition('v')[2]) + 1 if versions else 1:08d}"


def get_current_version(table_dir: Folder) -> Folder:
    """Return the folder of a table's latest version, or its root folder if it is unversioned."""
    return (
        list_versions(table_dir / VERSIONS_DIR)
        or list_versions(table_dir)
        or [table_dir]
    )[-1]


def stream_files(
    location: Folder,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or all files under a folder.

    Without ``files_per_batch``, each micro-batch reads about one gigabyte per core, so a backlog of any
    size is processed in checkpointed increments.
    """
    spark = location.spark
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_NO_AGE_LIMIT)
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * 2**30
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent, _, name = location.uri().rpartition("/")
    return reader.load(f"{parent}/{{{name}}}")
