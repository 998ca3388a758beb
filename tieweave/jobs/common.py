"""Defaults and helpers shared by the jobs."""

from __future__ import annotations

import signal
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tieweave.folders import Folder
from tieweave.functions.time import DAY_MS
from tieweave.plans.scratch import create_scratch_folder
from tieweave.sources.dataset import Dataset
from tieweave.sources.tables import VersionedTable
from tieweave.sources.topics import ArchivedTopic, Topic, open_topic
from tieweave.streaming.job import StreamJob

# Cutover from the stored edge history to the message topic: 2025-03-31 00:00 UTC.
HISTORY_END_MS = 1_743_379_200_000
OVERLAP_START_MS = HISTORY_END_MS - 3 * DAY_MS
TRAINING_END_MS = HISTORY_END_MS - 14 * DAY_MS
RETENTION_START_MS = HISTORY_END_MS - 30 * DAY_MS


def output_folder(spark: SparkSession, output_path: str | None) -> Folder:
    """Return the folder at ``output_path``, or a new scratch folder if no path is given."""
    return (
        create_scratch_folder(spark, "output")
        if output_path is None
        else Folder(spark, str(output_path))
    )


def publish_table(df: DataFrame, output_path: str | None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``output_path`` and read it back."""
    table = VersionedTable(output_folder(df.sparkSession, output_path))
    table.publish(df)
    return table.read()


@dataclass(frozen=True)
class Feed:
    """Source and trigger configuration for a streaming job.

    ``source`` is an address accepted by ``open_topic``; it defaults to the dataset's message archive.
    A ``live`` job starts from the latest messages and triggers every ten seconds until interrupted; otherwise
    the job processes the backlog and stops. ``batch_limit`` caps the number of files or Kafka messages per batch.
    A job that started on the backlog finishes it, even if it is resumed in live mode.
    """

    source: str | None = None
    live: bool = False
    batch_limit: int | None = None

    def run(self, job: StreamJob, dataset: Dataset | None = None) -> DataFrame:
        """Run the job on the message stream, resuming from its checkpoint, and return its result."""
        since_ms = job.reads_since_ms(skip_backlog=self.live)
        return run_stream(
            job,
            self._topic(job.folder.spark, dataset).stream(since_ms, self.batch_limit),
            self.live,
        )

    def _topic(self, spark: SparkSession, dataset: Dataset | None) -> Topic:
        if self.source is not None:
            return open_topic(spark, self.source)
        if dataset is None:
            raise ValueError("a streaming job needs a message source or a dataset")
        return ArchivedTopic(dataset.locate("edge_messages"))


BACKLOG_FEED = Feed()


def run_stream(job: StreamJob, stream: DataFrame, live: bool) -> DataFrame:
    """Process the stream's backlog or, if ``live``, run until the process receives SIGINT or SIGTERM."""
    if not live:
        return job.catch_up(stream)
    with _shutdown_requested() as stop_event:
        return job.run_until(stop_event, stream)


@contextmanager
def _shutdown_requested() -> Iterator[threading.Event]:
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
