"""Reports on network structure and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieweave.folders import Folder
from tieweave.jobs.common import HISTORY_END_MS, publish_table
from tieweave.operators import activity, features, network, requests, sketches, strength
from tieweave.operators.edges import get_distinct_links
from tieweave.operators.messages import decode_valid_edges
from tieweave.plans.scratch import materialize
from tieweave.sources.dataset import Dataset
from tieweave.sources.tables import VersionedTable


def strongest_pairs(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the strongest user pairs and each user's contribution.

    Selects the top ``count`` pairs of distinct users by total strength over all batches and both directions, with
    replays deduplicated. ``a_to_b`` and ``b_to_a`` distinguish reciprocal from one-way interaction.
    """
    return strength.get_strongest_pairs(
        Dataset(spark, data_dir).read("stored_connections"), count
    )


def decayed_strength(
    spark: SparkSession,
    data_dir: str,
    as_of_ms: int = HISTORY_END_MS,
    half_life_ms: int = strength.HALF_LIFE_MS,
) -> DataFrame:
    """Compute connection strength with exponential time decay, so recent interactions count more.

    Returns one row per ordered pair, over its edges up to ``as_of_ms``. An edge's weight starts at 1 and halves
    every ``half_life_ms``. The raw count and the latest event time are also included.
    """
    return strength.compute_decayed_strength(
        Dataset(spark, data_dir).read("initial_edges"), as_of_ms, half_life_ms
    )


def strength_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate connection strength within and between languages.

    Returns one row per sender and receiver language, with its ordered pair count, strength and share of the sender
    language's total. Users without a language are grouped as ``unknown``, so no strength is dropped.
    """
    dataset = Dataset(spark, data_dir)
    return network.compute_strength_by_language(
        dataset.read("stored_connections"), dataset.read("user_features")
    )


def edges_with_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid message to its receiver's features as of the event time (point-in-time join).

    Joining to current features would leak future information into training data. ``has_features`` is false if the
    account did not exist at the event time or had been deleted.
    """
    dataset = Dataset(spark, data_dir)
    message_key_cols = ["msg_partition", "msg_offset"]
    # Slicing reads the events twice, and materializing them is cheaper than decoding them again.
    events = materialize(
        decode_valid_edges(dataset.read("edge_messages")).select(
            *message_key_cols, "user_id_2", "event_ms"
        )
    )
    enriched = features.with_features_as_of(
        events,
        dataset.read("user_features"),
        dataset.read("feature_changes"),
        "user_id_2",
        message_key_cols,
    )
    return enriched.drop("is_mature")


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's edges and its outgoing, incoming and mutual connections.

    ``sent`` and ``received`` count edges; the four degree columns count distinct neighbours. Self-loops are ignored.
    """
    return network.compute_user_degrees(Dataset(spark, data_dir).read("initial_edges"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution, which shows the share of users that a given rendering limit would cover.

    Returns one row per observed degree, including 0 for accounts without links, with the number of users of that
    degree and the cumulative share of users up to it.
    """
    dataset = Dataset(spark, data_dir)
    return network.compute_degree_distribution(
        get_distinct_links(dataset.read("initial_edges")), dataset.read("user_features")
    )


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the network in one row: size, density, reciprocity and assortativity.

    Reciprocity is the share of links with edges in both directions. Assortativity is the correlation between the
    degrees of a link's endpoints, and is negative if low-degree users mostly link to high-degree ones.
    """
    return network.summarize_network(Dataset(spark, data_dir).read("initial_edges"))


def audience_overlap(
    spark: SparkSession, data_dir: str, leaders: int = 100
) -> DataFrame:
    """Compute the pairwise audience overlap of the most popular users.

    A user's audience is its distinct senders. Among the top ``leaders`` users by audience size, returns one row per
    pair with a common sender; ``overlap_share`` is relative to the smaller audience.
    """
    return network.compute_audience_overlap(
        Dataset(spark, data_dir).read("initial_edges"), leaders
    )


def neighbour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the features of each user's neighbours: most common language, partners and median views.

    Returns one row per linked user. ``top_lang`` ignores neighbours of unknown language, and ``median_views`` is
    exact, even for hubs.
    """
    dataset = Dataset(spark, data_dir)
    return network.neighbour_profile(
        get_distinct_links(dataset.read("initial_edges")), dataset.read("user_features")
    )


def daily_network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users, new users and new links.

    Returns one row per UTC day with edges between distinct users. A user or link is new on the day of its earliest
    edge; the totals are running sums of the new users and links.
    """
    return activity.daily_growth(Dataset(spark, data_dir).read("initial_edges"))


def weekly_link_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed links per week.

    The connections table is append-only, so it does not show which links are still active. Returns one row per UTC
    week with edges; a link has lapsed if it was active in the previous week but not in this one.
    """
    return activity.weekly_turnover(Dataset(spark, data_dir).read("initial_edges"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that still sends in later weeks.

    Returns one row per ``cohort_week`` (a Monday in UTC) and ``week_offset`` in which any of its users sent an edge.
    Offset 0 is the sign-up week.
    """
    dataset = Dataset(spark, data_dir)
    return activity.cohort_retention(
        dataset.read("initial_edges"), dataset.read("user_features")
    )


def explorer_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how far each explorer session navigates along connections.

    Returns one row per session, over its valid requests in time order. A step follows a connection if its source
    and target users are connected; ``longest_trail`` is the longest consecutive run of such steps.
    """
    dataset = Dataset(spark, data_dir)
    return requests.summarize_session_navigation(
        dataset.read("lookup_requests"), dataset.read("stored_connections")
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch of each day's users, and use the sketches to estimate daily and trailing-week active users.

    Returns one row per UTC day with any sender or receiver. The relative error is about 1%. The sketches are stored
    in ``output``, where ``active_users_between`` can merge them for any other date range.
    """
    daily_sketches = sketches.build_daily_user_sketches(
        Dataset(spark, data_dir).read("initial_edges")
    )
    return sketches.estimate_active_users(publish_table(daily_sketches, output))


def active_users_between(
    spark: SparkSession, table: str, first_day: int, last_day: int
) -> DataFrame:
    """Estimate distinct users over a range of epoch days from the sketches written by ``approx_active_users``."""
    return sketches.estimate_users_between(
        VersionedTable(Folder(spark, table)).read(), first_day, last_day
    )


def approx_strength_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate strength percentiles per language, to help choose a threshold for strong connections.

    Returns one row per sender language and percentile (50, 90, 95 and 99), over the ordered pairs in the edge
    history. The rank error of each value is at most 0.01% of ``pairs``.
    """
    dataset = Dataset(spark, data_dir)
    return sketches.compute_strength_quantiles(
        dataset.read("initial_edges"), dataset.read("user_features")
    )
