"""Materialized intermediate results that survive executor loss.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. Unlike ``DataFrame.checkpoint``, this
preserves column pruning, gives the optimizer accurate sizes for join planning, and lets iterative algorithms
delete results they no longer need. An application's scratch folder is removed when the application ends.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from tieweave.folders import Folder, OwnedFolder, MetricValues, write_rows

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

_scratch_roots: dict[str, str] = {}
_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def get_shared_directory(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def get_application_folder(spark: SparkSession) -> Folder:
    """Return the application's root scratch folder, which is created on first use and removed on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_roots:
        root = Folder(spark, get_shared_directory(spark)).new_child("tieweave")
        root.create()
        root.remove_at_exit()
        _scratch_roots[app_id] = root.path
    return Folder(spark, _scratch_roots[app_id])


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Return a new folder that is removed when the enclosing ``scratch_scope``, or otherwise the application, ends."""
    folder = get_application_folder(spark).new_child(label)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created in the block on exit. Recommended for long-running applications."""
    scoped_folders: list[OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


class MaterializedResult:
    """A DataFrame written to scratch storage, with metrics computed during the write and exposed as ``result["name"]``.

    The ``metric_only_columns`` are used to compute the metrics but are not written.
    """

    def __init__(
        self, rows: DataFrame, *metric_only_columns: str, **metrics: Column
    ) -> None:
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "rows")
        output_df = rows.drop(*metric_only_columns) if metric_only_columns else rows
        columns = output_df.columns if metric_only_columns else None
        self._readings: MetricValues = write_rows(
            rows, self._folder, metrics=metrics, columns=columns
        )
        self.path = self._folder.path
        self.rows = spark.read.schema(output_df.schema).parquet(self.path)

    def __getitem__(self, metric: str):
        return self._readings[metric]

    def on_all_cores(self) -> DataFrame:
        """Return the rows for a fan-out step, repartitioning if a few small files would leave most cores idle."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        is_small = self._folder.size() < cores * _MIN_SPLIT_BYTES
        needs_repartition = is_small and 2 * len(self._folder.names()) < cores
        return self.rows.repartition(cores) if needs_repartition else self.rows

    def discard(self) -> None:
        """Delete the scratch files. DataFrames derived from this result can no longer be computed."""
        self._folder.remove()

    def replaced_by(self, rows: DataFrame, **metrics: Column) -> MaterializedResult:
        """Materialize the next iteration's state before discarding this one."""
        next_result = MaterializedResult(rows, **metrics)
        self.discard()
        return next_result


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage so that multiple plan branches can reuse it without recomputation."""
    return MaterializedResult(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
