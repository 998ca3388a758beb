"""Neighbourhoods of the users selected in the graph view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tieweave.operators.edges import (
    CONNECTION_ENDPOINTS,
    filter_valid_endpoints,
    explode_endpoints,
    expand_by_endpoint,
)
from tieweave.operators.strength import sum_undirected_strength
from tieweave.plans.sizes import with_size_statistics
from tieweave.plans.skew import skew_join

# Number of hops around a selected node that the graph view highlights.
HIGHLIGHT_DEGREES = 2


def get_centres(selections: DataFrame) -> DataFrame:
    """Return the distinct selected users as ``centre_id``."""
    return selections.select(col("user_id").alias("centre_id")).dropna().distinct()


def within_hops(connections: DataFrame, centres: DataFrame, max_hops: int) -> DataFrame:
    """Return the users within ``max_hops`` of each ``centre_id``, with their minimum ``hop``.

    Each frontier is deduplicated before it is expanded, so the cost scales with frontier size rather than path count.
    While the frontiers are small, the table is scanned without a shuffle. For searches without a small hop limit see
    ``tieweave.graph.paths.shortest_hop_paths``.
    """
    arcs = expand_by_endpoint(
        connections.select(*CONNECTION_ENDPOINTS), CONNECTION_ENDPOINTS
    )
    frontier = centres.select("centre_id", col("centre_id").alias("user_id"))
    reached = frontier.withColumn("hop", lit(0))
    for hop in range(1, max_hops + 1):
        frontier = skew_join(arcs, frontier, "user_id").selectExpr(
            "centre_id", "neighbour AS user_id"
        )
        if hop < max_hops:
            frontier = with_size_statistics(frontier.distinct())
        reached = reached.unionByName(frontier.withColumn("hop", lit(hop)))
    return reached.groupBy("centre_id", "user_id").agg(F.min("hop").alias("hop"))


def highlight(
    selections: DataFrame, connections: DataFrame, max_hops: int = HIGHLIGHT_DEGREES
) -> DataFrame:
    """Return the nodes to highlight for each selection. A cleared selection returns every node, with a null hop."""
    views = within_hops(connections, get_centres(selections), max_hops)
    if not selections.filter("user_id IS NULL").isEmpty():
        views = views.unionByName(
            connections.select(explode_endpoints(CONNECTION_ENDPOINTS)).distinct(),
            allowMissingColumns=True,
        )
    # Wrapping the join key in a struct makes it null-safe, so cleared selections match the view with a null centre.
    return skew_join(
        views.withColumn("view", struct("centre_id")),
        selections.select(
            "selection_id", struct(col("user_id").alias("centre_id")).alias("view")
        ),
        "view",
    ).select("selection_id", col("user_id").alias("node_id"), "hop")


def ego_links(selections: DataFrame, connections: DataFrame) -> DataFrame:
    """Return all connected pairs among each ``centre_id`` and its neighbours, with their connection strength.

    Connections are filtered to those members first, so the rest of the table is never aggregated.
    """
    members = with_size_statistics(
        within_hops(connections, get_centres(selections), 1).drop("hop")
    )
    ego_connections = skew_join(
        filter_valid_endpoints(connections, CONNECTION_ENDPOINTS),
        members.toDF("centre_id", "friend"),
        "friend",
    )
    ego_connections = skew_join(
        ego_connections,
        members.toDF("centre_id", "source_user"),
        ["centre_id", "source_user"],
        "left_semi",
    )
    return sum_undirected_strength(ego_connections, "centre_id").selectExpr(
        "centre_id",
        "user_a",
        "user_b",
        "connection_strength",
        "centre_id IN (user_a, user_b) AS touches_centre",
    )
