"""Shortest paths from selected users, with no depth limit. Each iteration follows only the current frontier's arcs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tieweave.graph.adjacency import Adjacency
from tieweave.graph.frontier import relax
from tieweave.operators.edges import (
    EDGE_ENDPOINTS,
    LINK_ENDPOINTS,
    filter_valid_endpoints,
    expand_by_endpoint,
)
from tieweave.plans.literals import create_literal_df
from tieweave.plans.loops import NARROW_ROW_BYTES
from tieweave.plans.scratch import materialize
from tieweave.plans.skew import skew_join


def shortest_hop_paths(links: DataFrame, centres: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and smallest predecessor (``via_user``) per ``centre_id`` and reachable user."""

    def extend_route(messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "route", expr("struct(route.hops + 1 AS hops, sender AS via_user)")
        )

    initial_route = "struct(0 AS hops, bigint(null) AS via_user) AS route"
    initial_state = centres.selectExpr(
        "centre_id", "centre_id AS user_id", initial_route
    )
    with Adjacency(
        expand_by_endpoint(links), arc_bytes=centres.count() * NARROW_ROW_BYTES
    ) as adjacency:
        return relax(adjacency, initial_state, ["route"], extend_route).select(
            "centre_id", "user_id", "route.*"
        )


def strongest_paths(weighted_links: DataFrame, start_user: int) -> DataFrame:
    """Return each reachable user's shortest ``distance`` from ``start_user``, using 1 / weight as the link length."""

    def add_link_length(messages: DataFrame) -> DataFrame:
        return messages.withColumn("distance", col("distance") + col("length"))

    lengths = weighted_links.select(
        *LINK_ENDPOINTS, (1 / col("weight")).alias("length")
    )
    initial_state = create_literal_df(
        weighted_links.sparkSession,
        [(start_user, 0.0)],
        "user_id bigint, distance double",
    )
    with Adjacency(expand_by_endpoint(lengths)) as adjacency:
        return relax(adjacency, initial_state, ["distance"], add_link_length)


def earliest_arrivals(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Return the earliest ``reached_ms`` and its ``via_user`` per ``centre_id`` and reachable user.

    Edge timestamps must strictly increase along a path. A centre's own arrival time is null. When a user's arrival
    time improves, only the edges between the new and old times are followed, so no edge is traversed twice for a
    centre. The loop tracks only timestamps, whose minimum needs no sorting, and the senders are joined once at the end.
    """

    def propagate_arrivals(messages: DataFrame) -> DataFrame:
        valid_messages = messages.filter(
            "user_id != centre_id AND (reached_ms IS NULL OR event_ms > reached_ms)"
        )
        new_messages = valid_messages.filter(
            "earlier_reached_ms IS NULL OR event_ms <= earlier_reached_ms"
        )
        return new_messages.withColumn("reached_ms", col("event_ms"))

    arcs = (
        filter_valid_endpoints(edges)
        .select(*EDGE_ENDPOINTS, "event_ms")
        .dropna()
        .toDF("user_id", "neighbour", "event_ms")
    )
    initial_state = centres.selectExpr(
        "centre_id", "centre_id AS user_id", "bigint(null) AS reached_ms"
    )
    with Adjacency(arcs, arc_bytes=centres.count() * NARROW_ROW_BYTES) as adjacency:
        arrivals = materialize(
            relax(
                adjacency,
                initial_state,
                ["reached_ms"],
                propagate_arrivals,
                keep_earlier=True,
            )
        )
        return materialize(_with_senders(arrivals, adjacency.arcs))


def _with_senders(arrivals: DataFrame, arcs: DataFrame) -> DataFrame:
    """Add the smallest ``via_user`` that sent to the user at its arrival time and had itself been reached earlier."""
    arrival_arcs = skew_join(
        arcs.toDF("via_user", "user_id", "reached_ms"),
        arrivals,
        ["user_id", "reached_ms"],
    )
    senders = arrivals.selectExpr(
        "centre_id", "user_id AS via_user", "reached_ms AS knew_since"
    )
    return (
        skew_join(arrival_arcs, senders, ["via_user", "centre_id"])
        .filter("knew_since IS NULL OR knew_since < reached_ms")
        .groupBy("centre_id", "user_id", "reached_ms")
        .agg(F.min("via_user").alias("via_user"))
        .unionByName(arrivals.filter("reached_ms IS NULL"), allowMissingColumns=True)
    )
