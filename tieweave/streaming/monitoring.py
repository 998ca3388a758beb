"""Operational metrics and alerts for the message stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    timestamp_millis,
    unix_millis,
    when,
)

from tieweave.folders import Folder
from tieweave.functions.time import (
    HOUR_MS,
    MINUTE_MS,
    as_date,
    elapsed,
    epoch_day,
    floor_to,
)
from tieweave.functions.users import UNKNOWN_LANGUAGE, normalize_language
from tieweave.operators.edges import EDGE_ENDPOINTS, filter_valid_endpoints
from tieweave.operators.features import with_language
from tieweave.operators.messages import decode_messages, decode_valid_edges
from tieweave.plans.scratch import cached
from tieweave.plans.sizes import prune_lookup_table
from tieweave.plans.skew import skew_join
from tieweave.sources.tables import KeyedTable
from tieweave.streaming.job import AggregateJob, Batch, StreamJob
from tieweave.streaming.state import apply_deltas

LATENESS_THRESHOLD_MS = 10 * MINUTE_MS
BURST_MIN_RECEIVERS = 10


class HealthMonitor(AggregateJob):
    """Tracks total, invalid, late and future-dated message counts and maximum lag per arrival hour and partition."""

    def __init__(
        self, folder: Folder, late_after_ms: int = LATENESS_THRESHOLD_MS
    ) -> None:
        metrics = KeyedTable(
            folder / "metrics",
            "hour_start timestamp, msg_partition bigint, received bigint, invalid bigint, late bigint, "
            "ahead bigint, max_lag_ms bigint",
            ["hour_start", "msg_partition"],
        )
        super().__init__(folder, metrics)
        self.late_after_ms = late_after_ms

    def transform(self, stream_df: DataFrame) -> DataFrame:
        arrival_ms = unix_millis("broker_ts")
        lag = when(col("status") == "ok", elapsed(col("event_ms"), arrival_ms))
        return (
            decode_messages(stream_df)
            .groupBy(
                timestamp_millis(floor_to(arrival_ms, HOUR_MS)).alias("hour_start"),
                "msg_partition",
            )
            .agg(
                count("*").alias("received"),
                count_if(lag.isNull()).alias("invalid"),
                count_if(lag > self.late_after_ms).alias("late"),
                count_if(lag < 0).alias("ahead"),
                F.max(lag).alias("max_lag_ms"),
            )
        )


class LanguageTraffic(StreamJob):
    """Counts all messages, messages to partners and same-language messages per arrival day and sender language.

    ``read_features`` is called for every batch to pick up the latest feature table.
    """

    def __init__(self, folder: Folder, read_features: Callable[[], DataFrame]) -> None:
        super().__init__(folder)
        self.read_features = read_features
        self.traffic = KeyedTable(
            folder / "traffic",
            "arrival_day date, sender_lang string, messages bigint, to_partners bigint, same_language bigint",
            ["arrival_day", "sender_lang"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        day = as_date(epoch_day(unix_millis("broker_ts")))
        return decode_valid_edges(stream_df).select(
            day.alias("arrival_day"), *EDGE_ENDPOINTS
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        features = self.read_features().select("user_id", "lang", "is_partner")
        sender_features, receiver_features = (
            prune_lookup_table(features, batch_df.select(endpoint).toDF("user_id"))
            for endpoint in EDGE_ENDPOINTS
        )
        # Joining here rather than on the stream allows pre-aggregation, which reduces a hot key to a few rows.
        receiver_counts = (
            with_language(batch_df, sender_features, "user_id_1", "sender_lang")
            .groupBy("arrival_day", "sender_lang", col("user_id_2").alias("user_id"))
            .count()
        )
        is_same_language = (normalize_language(col("lang")) == col("sender_lang")) & (
            col("sender_lang") != UNKNOWN_LANGUAGE
        )
        deltas = (
            skew_join(receiver_counts, receiver_features, "user_id", "left")
            .groupBy("arrival_day", "sender_lang")
            .agg(
                F.sum("count").alias("messages"),
                F.sum(when(col("is_partner"), col("count")).otherwise(0)).alias(
                    "to_partners"
                ),
                F.sum(when(is_same_language, col("count")).otherwise(0)).alias(
                    "same_language"
                ),
            )
        )
        with cached(deltas):
            self.traffic.upsert(apply_deltas(self.traffic, deltas), batch.label)

    def result(self) -> DataFrame:
        return self.traffic.read()


class BurstAlerts(StreamJob):
    """Emits one alert per sender and event-time minute with at least ``min_receivers`` distinct receivers."""

    def __init__(
        self, folder: Folder, min_receivers: int = BURST_MIN_RECEIVERS
    ) -> None:
        super().__init__(folder)
        self.min_receivers = min_receivers
        self.alerts = KeyedTable(
            folder / "alerts",
            "user_id bigint, minute_start_ms bigint, receivers bigint, messages bigint",
            ["minute_start_ms", "user_id"],
        )
        self.contacts = KeyedTable(
            folder / "contacts",
            "minute_start_ms bigint, user_id bigint, receiver bigint, messages bigint",
            [*self.alerts.key, "receiver"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        minute = floor_to(col("event_ms"), MINUTE_MS)
        return (
            filter_valid_endpoints(decode_valid_edges(stream_df))
            .select(minute, *EDGE_ENDPOINTS)
            .toDF(*self.contacts.key)
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        stored_contacts = self.contacts.read(
            among=batch_df.select(*self.alerts.key).distinct()
        )
        contacts = (
            batch_df.selectExpr("*", "1L AS messages", "true AS is_changed")
            .unionByName(stored_contacts, allowMissingColumns=True)
            .groupBy(*self.contacts.key)
            .agg(
                F.sum("messages").alias("messages"),
                bool_or("is_changed").alias("is_changed"),
            )
        )
        minute_counts = contacts.groupBy(*self.alerts.key).agg(
            count("*").alias("receivers"), F.sum("messages").alias("messages")
        )
        with cached(contacts):
            # Upsert alerts first: recomputing them on replay requires the pre-batch contacts table.
            self.alerts.upsert(
                minute_counts.filter(col("receivers") >= self.min_receivers),
                batch.label,
            )
            self.contacts.upsert(contacts.filter("is_changed"), batch.label)

    def result(self) -> DataFrame:
        return self.alerts.read()
