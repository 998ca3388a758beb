"""Streaming jobs that update tables incrementally. Rerunning with the same ``output`` resumes from the checkpoint.

Only the health monitor processes invalid messages. Late messages are never dropped, and exact results do not
depend on arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieweave.jobs.common import BACKLOG_FEED, Feed, output_folder, run_stream
from tieweave.sources.dataset import Dataset
from tieweave.streaming.conversations import ReplyMatcher, UserSessions
from tieweave.streaming.monitoring import BurstAlerts, HealthMonitor, LanguageTraffic
from tieweave.streaming.network import (
    IncrementalComponents,
    LiveNetworkSize,
    NewConnections,
)
from tieweave.streaming.popularity import HeavyHitters, TrendingUsers
from tieweave.streaming.serving import LiveLookups, RequestServing
from tieweave.streaming.strength import HourlyStrength, RunningTotals


def stream_strength_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Upsert a running total per ordered pair, seeded from the connections table.

    Replayed rows in that table are deduplicated. Each micro-batch adds its message counts to the affected pairs,
    and ``last_event_ms`` stays null until a pair's first streamed message.
    """
    dataset = Dataset(spark, data_dir)
    return feed.run(
        RunningTotals(output_folder(spark, output), dataset.read("stored_connections")),
        dataset,
    )


def stream_hourly_strength(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Aggregate strength in hourly event-time windows, updating them as late messages arrive.

    Returns one row per hour and ordered pair. Windows are never finalized, so the current hour is included.
    """
    return feed.run(
        HourlyStrength(output_folder(spark, output)), Dataset(spark, data_dir)
    )


def stream_health_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Track volume, invalid messages, lateness and clock skew per hour and partition.

    Hours are based on arrival time. A valid message is ``late`` if it arrived more than ten minutes after its event
    time and ``ahead`` if it arrived before its event time.
    """
    return feed.run(
        HealthMonitor(output_folder(spark, output)), Dataset(spark, data_dir)
    )


def stream_enriched_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Aggregate daily traffic per language by joining the stream with the feature table.

    Returns one row per UTC arrival date and sender language, with counts of all messages, messages to partners and
    messages to users with the same known language. Senders without features are grouped under ``unknown``.
    """
    dataset = Dataset(spark, data_dir)
    return feed.run(
        LanguageTraffic(
            output_folder(spark, output), lambda: dataset.read("user_features")
        ),
        dataset,
    )


def stream_burst_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Alert on senders who contact many users within a minute, which inflates the network.

    Returns one row per sender and event-time minute with at least ten distinct receivers, excluding the sender.
    The row is inserted by the micro-batch that reaches the threshold and updated by later messages for that minute.
    """
    return feed.run(BurstAlerts(output_folder(spark, output)), Dataset(spark, data_dir))


def stream_trending_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Return the top ten users by distinct sender count in each sliding 24-hour window.

    The event-time windows slide every six hours. Counting senders rather than messages prevents a single
    high-volume sender from creating a trend. Ties are broken by ascending id.
    """
    return feed.run(
        TrendingUsers(output_folder(spark, output)), Dataset(spark, data_dir)
    )


def approx_heavy_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Estimate the most contacted users (heavy hitters) without a counter for every user.

    Returns one row per user who receives about one in 250 messages or more, with its estimated ``messages`` and the
    exact total. State size is small and independent of the number of users.
    """
    return feed.run(
        HeavyHitters(output_folder(spark, output)), Dataset(spark, data_dir)
    )


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Sessionize each sender's messages.

    An inactivity gap of more than 30 minutes ends a session. Returns one row per session, including open ones, with
    its first and last event time, message count and distinct receiver count. A late message can merge two sessions.
    """
    return feed.run(
        UserSessions(output_folder(spark, output)), Dataset(spark, data_dir)
    )


def stream_reciprocated_edges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Return the messages that received a reply within ten minutes, with the reply latency.

    A reply is a later message between the same two users in the opposite direction. It may arrive out of order and
    may match several messages. Returns one row per answered message, keyed by its position in the topic.
    """
    return feed.run(
        ReplyMatcher(output_folder(spark, output)), Dataset(spark, data_dir)
    )


def stream_new_connections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Detect pairs of users who connect for the first time.

    Returns one row per streamed link that is not in the edge history, with the time and sender of its earliest
    message.
    """
    dataset = Dataset(spark, data_dir)
    return feed.run(
        NewConnections(output_folder(spark, output), dataset.read("initial_edges")),
        dataset,
    )


def stream_live_network_size(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Track each user's neighbour count and when it exceeded the drawing limit.

    The network starts empty. ``outgrown_ms`` is the event time at which a user gained its 31st neighbour, and null
    until then.
    """
    return feed.run(
        LiveNetworkSize(output_folder(spark, output)), Dataset(spark, data_dir)
    )


def incremental_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Update connected components incrementally as streamed edges add users and merge components.

    Returns one row per linked user, with the minimum id in its initial component (null for a new user) and in its
    current one. Each micro-batch writes only new users and relabelled components.
    """
    dataset = Dataset(spark, data_dir)
    return feed.run(
        IncrementalComponents(
            output_folder(spark, output), dataset.read("initial_edges")
        ),
        dataset,
    )


def stream_request_serving(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    live: bool = False,
    batch_limit: int | None = None,
) -> DataFrame:
    """Serve the stream of lookup requests with exactly-once semantics.

    Returns one row per request. A valid id gets ``success``, its record count and its strongest connection; any
    other gets ``error``. Each micro-batch is served from the current snapshot of the connections table.
    """
    dataset = Dataset(spark, data_dir)
    job = RequestServing(
        output_folder(spark, output), lambda: dataset.read("stored_connections")
    )
    return run_stream(job, dataset.stream("lookup_requests", batch_limit), live)


def stream_live_lookups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = BACKLOG_FEED,
) -> DataFrame:
    """Ingest messages while serving point-in-time lookups against the connections as of each request.

    One row per ordered pair is appended to the stored connections at the end of each ten-second arrival-time window.
    Returns one row per request: ``success`` with the user's record count and strongest connection, or ``error`` with
    a message. Late-delivered messages correct the affected responses. Use ``lookup_live`` for a single lookup.
    """
    dataset = Dataset(spark, data_dir)
    requests = dataset.stream("lookup_requests", feed.batch_limit)
    return feed.run(
        LiveLookups(
            output_folder(spark, output), dataset.read("stored_connections"), requests
        ),
        dataset,
    )
