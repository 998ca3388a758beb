"""Shared streaming job lifecycle: checkpointing, triggers, replays and graceful shutdown."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from abc import ABC, abstractmethod
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tieweave.folders import Folder
from tieweave.functions.time import BATCH_SECONDS
from tieweave.plans.scratch import cached
from tieweave.session import overridden
from tieweave.sources.tables import KeyedTable

log = logging.getLogger(__name__)

# State never expires, so keep it on disk rather than on the executor heap. Session config takes precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Spark disables adaptive query execution for stateful streams. Joins within a batch need it to split skewed keys.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


class Batch(NamedTuple):
    """Identifies a micro-batch. ``label`` is stable across replays and, unlike ``number``, unique across runs."""

    number: int
    label: str


class StreamJob(ABC):
    """Base class for jobs that write micro-batches to tables. Checkpoints are stored with the tables in ``folder``.

    Subclasses define the streaming query (``transform``), the per-batch write (``apply``) and how to read the
    output (``result``). A new instance using the same folder resumes from the last checkpoint.
    """

    output_mode = "append"

    # Whether to cache and materialize each batch before ``apply``. Unnecessary if the batch is read only once.
    caches_batch = True

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.progress = folder / "_progress"
        self._applying = threading.Lock()

    def prepare(self) -> None:
        """Validate or initialize tables. Called before every start."""

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming query."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write a batch. Must be idempotent, as the batch may be replayed after a failure at any point."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    @property
    def first_started_ms(self) -> int:
        """Time of the first start with this checkpoint, in epoch milliseconds."""
        return int(self._run.partition("-")[0])

    def reads_since_ms(self, skip_backlog: bool) -> int | None:
        """Return the earliest arrival time to process, or None for all. The first start's choice persists."""
        marker_dir = self.progress / "starts-with"
        if not marker_dir.names():
            (marker_dir / ("newest" if skip_backlog else "backlog")).create()
        return self.first_started_ms if marker_dir.names() == ["newest"] else None

    def start(
        self, stream_df: DataFrame, every_seconds: float | None = BATCH_SECONDS
    ) -> StreamingQuery:
        """Start the query in the background. With ``every_seconds=None`` it stops after processing available data."""
        self.prepare()
        spark = stream_df.sparkSession
        interval = None if every_seconds is None else f"{every_seconds} seconds"
        writer = (
            self.transform(stream_df)
            .writeStream.queryName(f"{type(self).__name__}-{self._run}")
            .outputMode(self.output_mode)
            .option("checkpointLocation", (self.progress / "checkpoint").path)
            .trigger(
                processingTime=interval, availableNow=True if interval is None else None
            )
            .foreachBatch(self._on_batch)
        )
        state_settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_SETTINGS.items()
        }
        with overridden(spark, state_settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream_df, every_seconds=None).awaitTermination()
        return self.result()

    def run_until(
        self,
        stop_event: threading.Event,
        stream_df: DataFrame,
        every_seconds: float = BATCH_SECONDS,
    ) -> DataFrame:
        """Run until ``stop_event`` is set, wait for the in-flight batch to finish, and return the result."""
        query = self.start(stream_df, every_seconds)
        try:
            while not (query.awaitTermination(1) or stop_event.is_set()):
                continue
        finally:
            with self._applying:
                log.info("stopping %s", query.name)
            query.stop()
        return self.result()

    @cached_property
    def _run(self) -> str:
        """Run id persisted alongside the checkpoint. Needed because batch numbers restart at 0 with a new one."""
        run_dir = self.progress / "run"
        if not run_dir.names():
            (run_dir / f"{time.time_ns() // 10**6}-{uuid.uuid4().hex[:8]}").create()
        return run_dir.names()[0]

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(batch_id, f"{self._run}-{batch_id}")
        with self._applying, overridden(batch_df.sparkSession, _BATCH_SETTINGS):
            if self.caches_batch:
                self._apply_cached(batch_df, batch)
            else:
                self.apply(batch_df, batch)
            for table in vars(self).values():
                if isinstance(table, KeyedTable):
                    table.expire()

    def _apply_cached(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            # The count also fully evaluates the batch exactly once; see ``consume_batch``.
            if batch_df.count():
                self.apply(batch_df, batch)
            else:
                log_empty_batch(batch)


class AggregateJob(StreamJob):
    """Maintains a running aggregation in Spark's state store and upserts each batch's changed rows into ``table``."""

    output_mode = "update"
    caches_batch = False

    def __init__(self, folder: Folder, table: KeyedTable) -> None:
        super().__init__(folder)
        self.table = table

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.table.upsert(batch_df, batch.label) is None:
            consume_batch(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


def consume_batch(batch_df: DataFrame) -> None:
    """Evaluate an already written batch with the no-op sink. Spark commits state only after all rows are read."""
    batch_df.write.save(format="noop", mode="append")


def log_empty_batch(batch: Batch) -> None:
    """Log that a batch was empty."""
    log.info("batch %d is empty; nothing is written", batch.number)
