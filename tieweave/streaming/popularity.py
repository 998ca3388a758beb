"""Popularity metrics: top users per 24-hour sliding window, and heavy hitters by messages received."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, inline, lit

from tieweave.folders import Folder
from tieweave.functions.time import DAY_MS, HOUR_MS, elapsed, floor_to
from tieweave.operators.edges import filter_valid_endpoints
from tieweave.operators.messages import decode_valid_edges
from tieweave.plans.literals import create_literal_df
from tieweave.plans.scratch import cached
from tieweave.plans.skew import top_k
from tieweave.sources.tables import KeyedTable, VersionedTable
from tieweave.streaming.job import Batch, StreamJob
from tieweave.streaming.state import apply_deltas, deduplicate_keys

WINDOW_MS = DAY_MS
SLIDE_MS = 6 * HOUR_MS

# A frequent-items sketch with this many counters overestimates a count by at most 0.03% of all messages.
_MAX_SKETCH_ITEMS = 10_000


class TrendingUsers(StreamJob):
    """Ranks the top ``count`` users by distinct senders in each sliding event-time window.

    Counts only increase, so only a window's previous top users and those updated by the batch need to be ranked.
    """

    output_mode = "update"

    def __init__(self, folder: Folder, count: int = 10) -> None:
        super().__init__(folder)
        self.count = count
        schema = "window_start_ms bigint, user_id bigint, senders bigint"
        self.audiences = KeyedTable(
            folder / "audiences", schema, ["window_start_ms", "user_id"]
        )
        self.leaders = KeyedTable(
            folder / "leaders", f"{schema}, list_rank int", ["window_start_ms"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_start = floor_to(col("event_ms"), SLIDE_MS)
        window_starts = array(
            *(
                elapsed(lit(offset), latest_start)
                for offset in range(0, WINDOW_MS, SLIDE_MS)
            )
        )
        windowed_edges = filter_valid_endpoints(
            decode_valid_edges(stream_df)
        ).withColumn("window_start_ms", explode(window_starts))
        return deduplicate_keys(
            windowed_edges,
            ["window_start_ms", col("user_id_2").alias("user_id"), "user_id_1"],
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        deltas = batch_df.groupBy(*self.audiences.key).agg(
            F.count("*").alias("senders")
        )
        with cached(apply_deltas(self.audiences, deltas)) as updated_counts:
            candidates = (
                self.leaders.read(among=batch_df.select(*self.leaders.key).distinct())
                .unionByName(updated_counts, allowMissingColumns=True)
                .groupBy(*self.audiences.key)
                .agg(F.max("senders").alias("senders"))
            )
            order_by = [desc("senders"), "user_id"]
            # Upsert leaders first: recomputing them on replay requires the pre-batch audiences table.
            self.leaders.upsert(
                top_k(candidates, self.leaders.key, order_by, self.count, "list_rank"),
                batch.label,
            )
            self.audiences.upsert(updated_counts, batch.label)

    def result(self) -> DataFrame:
        return self.leaders.read()


class HeavyHitters(StreamJob):
    """Finds users who receive at least ``min_share`` of all messages. State is a single fixed-size sketch."""

    output_mode = "complete"
    caches_batch = False

    def __init__(self, folder: Folder, min_share: float = 0.004) -> None:
        super().__init__(folder)
        self.min_share = min_share
        self.heavy = VersionedTable(
            folder / "heavy", "user_id bigint, messages bigint, total_messages bigint"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        frequent_items = expr(
            f"approx_top_k(user_id_2, {math.ceil(1 / self.min_share)}, {_MAX_SKETCH_ITEMS})"
        )
        return decode_valid_edges(stream_df).agg(
            frequent_items.alias("frequent"), F.count("*").alias("total_messages")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        user_counts = batch_df.select(
            inline("frequent").alias("user_id", "messages"), "total_messages"
        )
        self.heavy.publish(
            user_counts.filter(
                col("messages") >= self.min_share * col("total_messages")
            )
        )

    def result(self) -> DataFrame:
        return (
            self.heavy.read()
            if self.heavy.versions()
            else create_literal_df(self.folder.spark, [], self.heavy.schema)
        )
