"""Message topics backed by Kafka or by a folder of files.

Both produce a stream with the ``tieweave.schemas.MESSAGES`` schema, so every streaming job runs on either.
Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from tieweave.folders import Folder, write_rows
from tieweave.schemas import MESSAGES
from tieweave.sources.dataset import MissingTableError, stream_files


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``brokers`` is a comma-separated list of bootstrap servers."""

    spark: SparkSession
    brokers: str
    name: str

    def reader_options(
        self, skip_backlog: bool, batch_limit: int | None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "latest" if skip_backlog else "earliest",
            # Allow a hot topic partition to be split across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if batch_limit is not None:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return options

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "1",
        }

    def stream(
        self, since_ms: int | None = None, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream up to ``batch_limit`` messages per batch.

        If ``since_ms`` is set, a query with no checkpoint starts from the latest offsets.
        """
        options = self.reader_options(since_ms is not None, batch_limit)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Send the ``payload`` of each row as a message without a key."""
        messages.select(col("payload").alias("value")).write.format("kafka").options(
            **self.writer_options()
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the ``MESSAGES`` schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("msg_partition"),
        col("timestamp").alias("broker_ts"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )


@dataclass(frozen=True)
class TextTopic:
    """A topic backed by text files with one payload per line.

    Messages use the file modification time as their arrival time and have no partition or offset.
    """

    folder: Folder

    def stream(
        self, since_ms: int | None = None, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream up to ``batch_limit`` files per batch, skipping files modified before ``since_ms``."""
        return _stream_files_since(
            self.folder, "text", "value string", since_ms, batch_limit
        ).select(
            lit(None).cast("long").alias("msg_offset"),
            lit(None).cast("long").alias("msg_partition"),
            col("_metadata.file_modification_time").alias("broker_ts"),
            lit(None).cast("binary").alias("msg_key"),
            col("value").cast("binary").alias("payload"),
        )

    def publish(self, messages: DataFrame) -> None:
        """Atomically append the messages. Each ``payload`` must be a single line of text."""
        with self.folder.staged(f"messages-{uuid.uuid4().hex}") as staging:
            write_rows(messages, staging, columns=["payload"], file_format="text")

    def read(self) -> DataFrame:
        """Read all published messages into a ``payload`` string column."""
        return self.folder.spark.read.text(
            self.folder.path, recursiveFileLookup=True
        ).toDF("payload")


@dataclass(frozen=True)
class ArchivedTopic:
    """A Parquet archive of a topic's messages, including their partitions, offsets and arrival times."""

    folder: Folder

    def stream(
        self, since_ms: int | None = None, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream up to ``batch_limit`` files per batch, skipping files modified before ``since_ms``."""
        return _stream_files_since(
            self.folder, "parquet", MESSAGES, since_ms, batch_limit
        )

    def publish(self, messages: DataFrame) -> None:
        raise ValueError(
            f"{self.folder} is an archive; publish to a Kafka topic or a folder of text files"
        )


Topic = KafkaTopic | TextTopic | ArchivedTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka topic (``kafka://BROKERS/NAME``), an archive (a path ending in ``.parquet``) or a text folder."""
    if address.startswith("kafka://"):
        brokers, _, name = address.removeprefix("kafka://").partition("/")
        if not brokers or not name:
            raise ValueError(
                f"a Kafka address reads kafka://BROKERS/TOPIC, not {address}"
            )
        return KafkaTopic(spark, brokers, name)
    folder = Folder(spark, address)
    return (
        ArchivedTopic(folder)
        if address.rstrip("/").endswith(".parquet")
        else TextTopic(folder)
    )


def _stream_files_since(
    folder: Folder,
    file_format: str,
    schema: str,
    since_ms: int | None,
    files_per_batch: int | None,
) -> DataFrame:
    if not folder.exists():
        raise MissingTableError(f"the message source {folder} does not exist")
    stream_df = stream_files(folder, file_format, schema, files_per_batch)
    if since_ms is None:
        return stream_df
    return stream_df.filter(
        col("_metadata.file_modification_time") >= timestamp_millis(lit(since_ms))
    )
