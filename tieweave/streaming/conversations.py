"""Streaming sessionization and reply matching.

Both jobs assign messages to event-time buckets (``slot``) as wide as the session gap or reply window. A message
can then only affect its own bucket and the two adjacent ones, so a batch reads back only those.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from tieweave.folders import Folder
from tieweave.functions.time import MINUTE_MS, elapsed, floor_div
from tieweave.operators.edges import (
    EDGE_ENDPOINTS,
    LINK_ENDPOINTS,
    filter_valid_endpoints,
    sort_endpoints,
)
from tieweave.operators.messages import EDGE_FIELDS, decode_valid_edges
from tieweave.plans.pruning import compute_covering_ranges, overlaps_ranges
from tieweave.plans.scratch import cached
from tieweave.plans.skew import skew_join
from tieweave.sources.tables import KeyedTable
from tieweave.streaming.job import Batch, StreamJob

SESSION_GAP_MS = 30 * MINUTE_MS
REPLY_WINDOW_MS = 10 * MINUTE_MS

_POSITION_COLUMNS = ["msg_partition", "msg_offset"]


class UserSessions(StreamJob):
    """Groups each sender's messages into sessions, split by inactivity gaps longer than ``gap_ms``.

    Spark's ``session_window`` either drops late messages or emits all sessions with every batch. Here a batch
    extends or merges the affected stored sessions, regardless of age. Both tables are sorted by user and
    then by time, so a batch reads only the pages containing its senders.
    """

    def __init__(self, folder: Folder, gap_ms: int = SESSION_GAP_MS) -> None:
        super().__init__(folder)
        self.gap_ms = gap_ms
        self.sessions = KeyedTable(
            folder / "sessions",
            "user_id bigint, start_ms bigint, end_ms bigint, messages bigint, receivers bigint",
            ["user_id", "start_ms"],
        )
        self.contacts = KeyedTable(
            folder / "contacts",
            "slot bigint, user_id bigint, receiver bigint",
            ["user_id", "slot", "receiver"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        edges = (
            decode_valid_edges(stream_df)
            .select(*EDGE_FIELDS)
            .toDF("user_id", "receiver", "event_ms")
        )
        return edges.withColumn("slot", self._slot("event_ms"))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        contacts = batch_df.select(*self.contacts.key)
        intervals = batch_df.groupBy("user_id", "slot").agg(
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            count("*").alias("messages"),
        )
        with (
            cached(self._stored_near(batch_df)) as affected_sessions,
            cached(
                self._stitched(
                    intervals.unionByName(affected_sessions, allowMissingColumns=True)
                )
            ) as merged,
        ):
            updated_sessions = self._with_receivers(merged, contacts)
            changes = affected_sessions.drop("receivers").unionByName(
                updated_sessions, allowMissingColumns=True
            )
            # Upsert sessions first: recomputing them on replay requires the pre-batch contacts table.
            self.sessions.upsert(changes, batch.label, remove=col("receivers").isNull())
        self.contacts.upsert(contacts.distinct(), batch.label)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _slot(self, time_col: str) -> Column:
        return floor_div(col(time_col), self.gap_ms)

    def _stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored sessions that a new message from the same user may extend."""
        if not self.sessions.exists():
            return self.sessions.read()
        time_ranges = [
            ((first - 1) * self.gap_ms, (last + 2) * self.gap_ms)
            for first, last in compute_covering_ranges(batch_df, "slot")
        ]
        bounds = batch_df.groupBy("user_id").agg(
            F.min("event_ms").alias("from_ms"), F.max("event_ms").alias("to_ms")
        )
        sender_sessions = self.sessions.read(among=bounds.select("user_id"))
        candidates = sender_sessions.filter(
            overlaps_ranges(time_ranges, "start_ms", "end_ms")
        )
        gap = greatest(
            elapsed(col("end_ms"), col("from_ms")),
            elapsed(col("to_ms"), col("start_ms")),
        )
        return (
            skew_join(candidates, bounds, "user_id")
            .filter(gap <= self.gap_ms)
            .select(*candidates.columns)
        )

    def _stitched(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals within ``gap_ms`` of each other. A user has at most two per bucket, regardless of volume."""
        user_window = Window.partitionBy("user_id").orderBy("start_ms")
        prev_max_end = F.max("end_ms").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_pause", elapsed(prev_max_end, col("start_ms")) > self.gap_ms
            )
            .withColumn("session_no", count_if("after_pause").over(user_window))
            .groupBy("user_id", "session_no")
            .agg(
                F.min("start_ms").alias("start_ms"),
                F.max("end_ms").alias("end_ms"),
                F.sum("messages").alias("messages"),
                count("receivers").alias("stored_parts"),
                F.sum("receivers").alias("stored_receivers"),
            )
            .drop("session_no")
        )

    def _with_receivers(self, sessions: DataFrame, contacts: DataFrame) -> DataFrame:
        """Count each session's distinct receivers. All of a user's messages in a bucket belong to one session.

        A continuously active user's session spans their entire history, so a session that is only extended is
        counted incrementally from the batch's new receivers. Only a merge of stored sessions needs a full recount.
        """
        session_key = ["user_id", "start_ms"]
        bucket_col = explode(
            sequence(self._slot("start_ms"), self._slot("end_ms"))
        ).alias("slot")
        buckets = sessions.select(*session_key, "stored_parts", bucket_col)
        flagged_contacts = contacts.withColumn("is_stored", lit(False))
        if self.contacts.exists():
            in_session_range = overlaps_ranges(
                compute_covering_ranges(buckets, "slot"), "slot", "slot"
            )
            matched = self.contacts.read(among=contacts.drop("slot").distinct()).filter(
                in_session_range
            )
            to_recount = self.contacts.read(
                among=buckets.filter("stored_parts > 1").select("slot", "user_id")
            )
            flagged_contacts = flagged_contacts.unionByName(
                matched.unionByName(to_recount).withColumn("is_stored", lit(True))
            )
        counts = (
            skew_join(flagged_contacts, buckets, ["slot", "user_id"])
            .groupBy(*session_key, "receiver")
            .agg(bool_or("is_stored").alias("is_stored"))
            .groupBy(*session_key)
            .agg(count("*").alias("found"), count_if(~col("is_stored")).alias("unseen"))
        )
        receivers_expr = "if(stored_parts > 1, found, coalesce(stored_receivers, 0) + coalesce(unseen, 0)) AS receivers"
        return sessions.join(counts, session_key, "left").selectExpr(
            *session_key, "end_ms", "messages", receivers_expr
        )


class ReplyMatcher(StreamJob):
    """Finds messages whose receiver replied within ``within_ms`` and records the delay of the first reply.

    A stream-stream join would pair every message with every reply and needs a watermark. Messages are
    identified by partition and offset, so the source must provide both.
    """

    def __init__(self, folder: Folder, within_ms: int = REPLY_WINDOW_MS) -> None:
        super().__init__(folder)
        self.within_ms = within_ms
        message_schema = "msg_partition bigint, msg_offset bigint, user_id_1 bigint, user_id_2 bigint"
        self.answered = KeyedTable(
            folder / "answered",
            f"{message_schema}, reply_delay_ms bigint",
            _POSITION_COLUMNS,
        )
        self.messages = KeyedTable(
            folder / "messages",
            f"slot bigint, user_a bigint, user_b bigint, {message_schema}, event_ms bigint",
            ["slot", *LINK_ENDPOINTS, *_POSITION_COLUMNS],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        bucket = floor_div(col("event_ms"), self.within_ms).alias("slot")
        offset = expr(
            "coalesce(msg_offset, raise_error('replies need a source with offsets')) AS msg_offset"
        )
        return filter_valid_endpoints(decode_valid_edges(stream_df)).select(
            bucket, *sort_endpoints(), "msg_partition", offset, *EDGE_FIELDS
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        lookup_keys = batch_df.selectExpr(
            "explode(sequence(slot - 1, slot + 1)) AS slot", *LINK_ENDPOINTS
        ).distinct()
        with cached(self.messages.read(among=lookup_keys)) as stored_messages:
            candidates = batch_df.unionByName(stored_messages)
            # Upsert reply matches first: recomputing them on replay requires the pre-batch messages table.
            self.answered.upsert(
                skew_join(candidates, self._delays(candidates), EDGE_FIELDS),
                batch.label,
            )
        self.messages.upsert(batch_df, batch.label)

    def result(self) -> DataFrame:
        return self.answered.read()

    def _delays(self, messages: DataFrame) -> DataFrame:
        """Compute the reply delay for each distinct edge that has a reply.

        Each window partition covers one user pair and two buckets, with at most one row per millisecond and direction.
        """
        bucket, frame = col("slot"), col("frame")
        events = (
            messages.select("slot", *LINK_ENDPOINTS, *EDGE_FIELDS)
            .distinct()
            .withColumn("frame", explode(array(bucket - 1, bucket)))
            .withColumn(
                "at",
                (bucket - frame) * self.within_ms
                + pmod("event_ms", lit(self.within_ms)),
            )
        )
        pair_window = Window.partitionBy("frame", *LINK_ENDPOINTS).orderBy(desc("at"))
        lookahead_window = pair_window.rangeBetween(Window.unboundedPreceding, -1)
        is_from_a = col("user_id_1") == col("user_a")
        next_from_a, next_from_b = (
            F.min(when(condition, col("at"))).over(lookahead_window)
            for condition in (is_from_a, ~is_from_a)
        )
        return (
            events.withColumn(
                "reply_delay_ms",
                when(is_from_a, next_from_b).otherwise(next_from_a) - col("at"),
            )
            .filter((frame == bucket) & (col("reply_delay_ms") <= self.within_ms))
            .select(*EDGE_ENDPOINTS, "event_ms", "reply_delay_ms")
        )
