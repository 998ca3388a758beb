"""Network structure metrics: degrees, density, audience overlap and neighbour profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    try_divide,
    var_pop,
    when,
)

from tieweave.functions.time import floor_div
from tieweave.functions.users import UNKNOWN_LANGUAGE, normalize_language
from tieweave.operators.edges import (
    EDGE_ENDPOINTS,
    filter_valid_endpoints,
    compute_degrees,
    expand_by_endpoint,
    sort_endpoints,
)
from tieweave.operators.features import with_language
from tieweave.operators.strength import sum_strength_by_pair
from tieweave.plans.ordering import Ordering, RunningTotal, descending_sort_key
from tieweave.plans.scratch import materialize
from tieweave.plans.skew import skew_join

# Bounds quadratic growth: a sender that follows all top users produces a row for every pair of them.
_MAX_TOP_USERS = 1000


def compute_link_traffic(edges: DataFrame) -> DataFrame:
    """Count each link's edges in both directions, as ``a_to_b`` and ``b_to_a``."""
    is_a_to_b = col("user_id_1") < col("user_id_2")
    return (
        filter_valid_endpoints(edges)
        .groupBy(*sort_endpoints())
        .agg(count_if(is_a_to_b).alias("a_to_b"), count_if(~is_a_to_b).alias("b_to_a"))
    )


def compute_traffic_by_neighbour(traffic: DataFrame) -> DataFrame:
    """Convert ``compute_link_traffic`` output to ``sent`` and ``received`` edge counts per user and ``neighbour``."""
    return expand_by_endpoint(traffic).selectExpr(
        "user_id",
        "neighbour",
        "if(user_id < neighbour, a_to_b, b_to_a) AS sent",
        "if(user_id < neighbour, b_to_a, a_to_b) AS received",
    )


def compute_user_degrees(edges: DataFrame) -> DataFrame:
    """Compute each user's sent and received edge counts, out-degree, in-degree, mutual degree and total degree."""
    return compute_user_degrees_from_traffic(compute_link_traffic(edges))


def compute_user_degrees_from_traffic(traffic: DataFrame) -> DataFrame:
    """Compute the same result as ``compute_user_degrees`` from existing ``compute_link_traffic`` output."""
    sent, received = col("sent"), col("received")
    return (
        compute_traffic_by_neighbour(traffic)
        .groupBy("user_id")
        .agg(
            F.sum(sent).alias("sent"),
            F.sum(received).alias("received"),
            count_if(sent > 0).alias("out_degree"),
            count_if(received > 0).alias("in_degree"),
            count_if((sent > 0) & (received > 0)).alias("mutual_degree"),
            count("*").alias("degree"),
        )
    )


def compute_degree_distribution(links: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the user count and cumulative share per degree, including users without links."""
    histogram = (
        compute_degrees(links)
        .join(features.select("user_id"), "user_id", "full")
        .groupBy(coalesce("degree", lit(0)).alias("degree"))
        .agg(count("*").alias("user_count"))
    )
    # A global window is safe: distinct degrees sum to at most twice the link count, so 1e12 links yield at most 2e6 rows.
    user_count_sum = F.sum("user_count")
    cumulative_share = user_count_sum.over(
        Window.orderBy("degree")
    ) / user_count_sum.over(Window.partitionBy())
    return histogram.withColumn("share_at_most", cumulative_share)


def summarize_network(edges: DataFrame) -> DataFrame:
    """Return a single row with the network's size, density, reciprocity and degree assortativity."""
    links = materialize(compute_link_traffic(edges))
    degrees = materialize(compute_degrees(links))
    links_with_degrees = skew_join(links, degrees.toDF("user_a", "degree_a"), "user_a")
    links_with_degrees = skew_join(
        links_with_degrees, degrees.toDF("user_b", "degree_b"), "user_b"
    )
    bidirectional_links = links_with_degrees.select(
        (least("a_to_b", "b_to_a") > 0).cast("double").alias("is_mutual"),
        stack(lit(2), "degree_a", "degree_b", "degree_b", "degree_a").alias(
            "near", "far"
        ),
    )
    link_metrics = bidirectional_links.agg(
        avg("is_mutual").alias("reciprocity"),
        try_divide(covar_pop("near", "far"), var_pop("near")).alias("assortativity"),
    )
    user_count = count("degree")
    link_count = floor_div(coalesce(F.sum("degree"), lit(0)), 2)
    return degrees.unionByName(link_metrics, allowMissingColumns=True).agg(
        user_count.alias("user_count"),
        link_count.alias("link_count"),
        F.max("degree").alias("max_degree"),
        try_divide(2.0 * link_count, user_count * (user_count - 1.0)).alias("density"),
        F.max("reciprocity").alias("reciprocity"),
        F.max("assortativity").alias("assortativity"),
    )


def compute_strength_by_language(
    connections: DataFrame, features: DataFrame
) -> DataFrame:
    """Compute total strength per source and target language, and its share of the source language's total."""
    pairs = with_language(
        sum_strength_by_pair(connections), features, "source_user", "source_lang"
    )
    # Pre-aggregate by receiver so that a hub user has only one row per language in the second join.
    receiver_totals = pairs.groupBy("source_lang", "friend").agg(
        count("*").alias("pairs"),
        F.sum("connection_strength").alias("connection_strength"),
    )
    language_pair_totals = (
        with_language(receiver_totals, features, "friend", "friend_lang")
        .groupBy("source_lang", "friend_lang")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("connection_strength").alias("connection_strength"),
        )
    )
    source_total = F.sum("connection_strength").over(Window.partitionBy("source_lang"))
    return language_pair_totals.withColumn(
        "strength_share", try_divide("connection_strength", source_total)
    )


def compute_audience_overlap(edges: DataFrame, leaders: int = 100) -> DataFrame:
    """Count shared senders for each pair of the top ``leaders`` users, ranked by distinct sender count."""
    if not 1 <= leaders <= _MAX_TOP_USERS:
        raise ValueError(f"leaders must lie between 1 and {_MAX_TOP_USERS}")
    follows = (
        filter_valid_endpoints(edges)
        .select(*EDGE_ENDPOINTS)
        .distinct()
        .toDF("member", "leader")
    )
    audience_sizes = follows.groupBy("leader").agg(count("*").alias("audience"))
    top_users = broadcast(
        materialize(audience_sizes.orderBy(desc("audience"), "leader").limit(leaders))
    )

    # Aggregate senders that follow the same set of top users before exploding each set into pairs.
    followed_set_counts = (
        follows.join(top_users, "leader", "left_semi")
        .groupBy("member")
        .agg(sort_array(collect_list("leader")).alias("followed"))
        .groupBy("followed")
        .agg(count("*").alias("members"))
    )
    subsequent_users = F.slice("followed", col("place") + 2, size("followed"))
    overlap_counts = (
        followed_set_counts.select("*", posexplode("followed").alias("place", "user_a"))
        .select("user_a", explode(subsequent_users).alias("user_b"), "members")
        .groupBy("user_a", "user_b")
        .agg(F.sum("members").alias("shared_audience"))
    )
    return (
        overlap_counts.join(top_users.toDF("user_a", "audience_a"), "user_a")
        .join(top_users.toDF("user_b", "audience_b"), "user_b")
        .select("user_a", "user_b", "audience_a", "audience_b", "shared_audience")
        .withColumn(
            "overlap_share", col("shared_audience") / least("audience_a", "audience_b")
        )
    )


def neighbour_profile(links: DataFrame, features: DataFrame) -> DataFrame:
    """Summarize each user's neighbours: count, partner count, most common language and exact median view count."""
    neighbour_features = features.select(
        col("user_id").alias("neighbour"),
        normalize_language(col("lang")).alias("lang"),
        "is_partner",
        "view_count",
    )
    view_count_ordering = Ordering(["user_id"], ["view_count", "neighbour"])
    neighbours = view_count_ordering.cut(
        skew_join(expand_by_endpoint(links), neighbour_features, "neighbour", "left")
    )

    language_sort_key = when(
        col("lang") != UNKNOWN_LANGUAGE,
        struct(descending_sort_key(col("speakers")), "lang"),
    )
    profiles = (
        neighbours.groupBy("user_id", "lang")
        .agg(
            count("*").alias("speakers"),
            count_if("is_partner").alias("partners"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("speakers").alias("neighbours"),
            F.sum("partners").alias("partner_neighbours"),
            min_by("lang", language_sort_key).alias("top_lang"),
        )
    )

    # Spark's built-in median holds all of a group's values in one buffer, so select the middle rows by rank instead.
    neighbours_with_views = neighbours.filter(col("view_count").isNotNull())
    median_rank_range = sequence(
        floor_div(col("count") + 1, 2), floor_div(col("count") + 2, 2)
    )
    median_ranks = (
        neighbours_with_views.groupBy("user_id")
        .count()
        .select("user_id", explode(median_rank_range).alias("place"))
    )
    medians = (
        view_count_ordering.scan(neighbours_with_views, place=RunningTotal(lit(1)))
        .join(median_ranks, ["user_id", "place"])
        .groupBy("user_id")
        .agg(avg("view_count").alias("median_views"))
    )
    return profiles.join(medians, "user_id", "left")
