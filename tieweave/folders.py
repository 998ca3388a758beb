"""Directory operations and write helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Named aggregate expressions to observe during a write, and their resulting values.
Metrics = Mapping[str, Column]
MetricValues = dict[str, Any]

_URI_SEPARATOR_PATTERN = r",(?=[\w+.-]+:/)"


@dataclass(frozen=True)
class Folder:
    """A file system path, accessed using a Spark session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _location(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden, or [] if the folder does not exist."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string; per-entry Py4J calls would take seconds for a day's batches.
        statuses = self._file_system.listStatus(self._location)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        names = (
            uri.rpartition("/")[2]
            for uri in re.split(_URI_SEPARATOR_PATTERN, listing)
            if uri
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        stream = self._file_system.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Move to ``target`` with a single rename. The target must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(
                f"could not commit {target}; is another job writing to this table?"
            )

    def new_child(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder."""
        return OwnedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    @contextmanager
    def staged(self, name: str) -> Iterator[OwnedFolder]:
        """Yield a hidden staging folder and commit it on success by renaming it to ``name``.

        Readers never see a partial write. Staged files are deleted if the block fails, and nothing is
        committed if the block removes the staging folder itself.
        """
        staging = (self / "_staging").new_child("write")
        target = self / name
        try:
            yield staging
            if staging.exists():
                staging.move_to(target)
        finally:
            staging.remove()


class OwnedFolder(Folder):
    """A folder created by this run via ``new_child`` or ``staged``. Only these folders can be deleted."""

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def write_rows(
    df: DataFrame,
    folder: Folder,
    *,
    metrics: Metrics | None = None,
    columns: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> MetricValues:
    """Write ``columns`` of ``df`` to a folder that must not exist yet, computing ``metrics`` in the same pass."""
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    if columns is not None:
        df = df.select(*columns)
    df.write.save(
        folder.path,
        format=file_format,
        partitionBy=list(partition_by) or None,
        **(options or {}),
    )
    return observation.get if metrics else {}
