"""Approximate betweenness centrality: the fraction of shortest paths that pass through a user.

The estimate uniformly samples one shortest path for each of a fixed number of random pairs, so the error is
independent of graph size. Each path is found with a bidirectional BFS that always expands the cheaper frontier
and so rarely expands a high-degree node (Borassi and Natale, "KADABRA is an adaptive algorithm for
betweenness via random approximation", 2016).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tieweave.graph.adjacency import Adjacency
from tieweave.operators.edges import compute_degrees, expand_by_endpoint
from tieweave.plans.loops import tune_shuffle_for_rows
from tieweave.plans.ordering import Ordering
from tieweave.plans.scratch import MaterializedResult, materialize
from tieweave.plans.skew import skew_join

SAMPLED_PAIRS = 2000


def betweenness(
    links_df: DataFrame, num_pairs: int = SAMPLED_PAIRS, seed: int = 0
) -> DataFrame:
    """Return an unbiased ``betweenness`` estimate per linked user, with standard error <= 0.5 / sqrt(num_pairs)."""
    links_df = materialize(links_df)
    users = MaterializedResult(
        Ordering([], ["user_id"]).number(compute_degrees(links_df), "user_no"),
        count=count("*"),
    )
    degrees_df = users.rows.select(
        col("user_id").alias("neighbour"), col("degree").alias("next_degree")
    )

    metrics = {
        "fronts": expr("count_if(age = 0)"),
        "meetings": expr("count_if(has_met)"),
        "next_rows": expr("sum(if(age = 0, degree, 1))"),
    }
    state = MaterializedResult(_origins(users, num_pairs, seed), **metrics)
    intersection_dfs = [state.rows]
    with Adjacency(
        skew_join(expand_by_endpoint(links_df), degrees_df, "neighbour")
    ) as adjacency:
        while state["fronts"]:
            with tune_shuffle_for_rows(links_df.sparkSession, state["next_rows"]):
                state = MaterializedResult(
                    _expand_search(adjacency, state.rows, seed), **metrics
                )
            if state["meetings"]:
                intersection_dfs.append(state.rows)

    path_counts_df = (
        reduce(DataFrame.unionByName, intersection_dfs)
        .filter("has_met")
        .groupBy("pair")
        .agg(_sample_path(seed, "pair", "user_id").alias("route"))
        .select(explode("route").alias("user_id"))
        .groupBy("user_id")
        .count()
    )
    path_fraction = coalesce("count", lit(0)) / num_pairs
    return users.rows.join(path_counts_df, "user_id", "left").select(
        "user_id", path_fraction.alias("betweenness")
    )


def _origins(users: MaterializedResult, num_pairs: int, seed: int) -> DataFrame:
    """Build the initial BFS state by sampling two distinct users for each pair.

    Each state row records a user visited by one ``side`` of a pair. ``age`` counts that side's expansions since
    the visit, ``paths`` is the number of shortest paths to the user, and ``route`` is one of those paths,
    sampled uniformly and excluding the origin.
    """
    num_users = max(users["count"], 2)
    src_index = pmod(xxhash64(lit(seed), "id"), lit(num_users))
    dst_index = (
        src_index + 1 + pmod(xxhash64("id", lit(seed)), lit(num_users - 1))
    ) % num_users
    endpoints_df = users.rows.sparkSession.range(num_pairs).select(
        col("id").alias("pair"),
        posexplode(array(src_index + 1, dst_index + 1)).alias("side", "user_no"),
    )
    return endpoints_df.join(users.rows, "user_no").select(
        "pair",
        "user_id",
        "side",
        "degree",
        lit(0).alias("age"),
        lit(1.0).alias("paths"),
        array().cast("array<bigint>").alias("route"),
        lit(False).alias("has_met"),
    )


def _expand_search(adjacency: Adjacency, state_df: DataFrame, seed: int) -> DataFrame:
    """Expand each pair's cheaper frontier, dropping pairs once their frontiers intersect or either is empty."""
    cost_0, cost_1 = (
        f"sum(degree) FILTER (WHERE age = 0 AND side = {side})" for side in (0, 1)
    )
    side_to_expand_df = state_df.groupBy("pair").agg(
        expr(f"if(bool_or(has_met), null, int({cost_1} < {cost_0})) AS turn")
    )
    active_df = skew_join(
        state_df, side_to_expand_df.filter("turn IS NOT NULL"), "pair"
    )
    neighbours_df = (
        adjacency.send(active_df.filter("side = turn AND age = 0"))
        .groupBy("pair", "user_id")
        .agg(
            expr("max(side) AS next_side"),
            expr("max(next_degree) AS next_degree"),
            expr("sum(paths) AS next_paths"),
            _sample_path(seed, "pair", "user_id", "sender").alias("next_route"),
        )
    )
    visited_df = active_df.withColumn("age", expr("age + int(side = turn)"))
    # The graph is undirected, so a side can only revisit its last two BFS levels; older levels are dropped.
    return (
        visited_df.join(neighbours_df, ["pair", "user_id"], "full")
        .selectExpr(
            "pair",
            "user_id",
            "coalesce(side, next_side) AS side",
            "coalesce(degree, next_degree) AS degree",
            "coalesce(age, 0) AS age",
            "if(side <> next_side, paths * next_paths, coalesce(paths, next_paths)) AS paths",
            "if(side <> next_side, route || next_route, coalesce(route, next_route || array(user_id))) AS route",
            "coalesce(side <> next_side, false) AS has_met",
        )
        .filter(col("age") < 2)
    )


def _sample_path(seed: int, *key_cols: str) -> Column:
    """Return an aggregate that samples one ``route`` weighted by ``paths``, deterministically across retries."""
    uniform_sql = f"(shiftrightunsigned(xxhash64({seed}, {', '.join(key_cols)}), 11) + 1) / {2**53}"
    return expr(f"min_by(route, -ln({uniform_sql}) / paths)")
