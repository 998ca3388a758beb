"""Weakly and strongly connected components."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    max_by,
    xxhash64,
)

from tieweave.functions.time import MIN_BIGINT
from tieweave.graph.adjacency import Adjacency, run_iterations
from tieweave.graph.frontier import relax
from tieweave.graph.labels import assign_group_ids, relabel, relabel_endpoints
from tieweave.operators.edges import (
    EDGE_ENDPOINTS,
    LINK_ENDPOINTS,
    filter_valid_endpoints,
    explode_endpoints,
    expand_by_endpoint,
    get_distinct_links,
)
from tieweave.plans.loops import tune_shuffle_for_rows
from tieweave.plans.scratch import MaterializedResult, materialize
from tieweave.plans.skew import skew_join

# Hops to propagate labels before contracting the graph. Most of a social network is within this distance of any user.
_RADIUS = 4


def component_labels(links: DataFrame) -> DataFrame:
    """Assign each linked user a ``label`` that two users share if and only if a path connects them.

    Every user is merged into the user with the smallest hash within a few hops, and the process repeats on the
    contracted graph. The first pass leaves mostly thin chains, and each further pass shortens them by a constant
    factor, so the number of passes is logarithmic in the longest chain (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    merges: list[DataFrame] = []
    remaining = MaterializedResult(links, count=count("*"))
    while not merges or remaining["count"]:
        with tune_shuffle_for_rows(links.sparkSession, 2 * remaining["count"]):
            merges.append(_merge_targets(remaining, seed=len(merges)))
            contracted = get_distinct_links(
                relabel_endpoints(remaining.rows, merges[-1]), LINK_ENDPOINTS
            )
            remaining = remaining.replaced_by(contracted, count=count("*"))

    # Composing from the last merge backwards keeps all joins but the final one small.
    return materialize(
        reduce(lambda acc, mapping: relabel(mapping, acc, "label"), reversed(merges))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each user's weakly connected component, identified by its smallest user id, and its size."""
    users = (
        edges.select(explode_endpoints()).distinct().withColumn("label", col("user_id"))
    )
    labels = relabel(users, component_labels(get_distinct_links(edges)), "label")
    return assign_group_ids(labels, "component_id", "component_size")


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each user's strongly connected component and its size.

    Each pass finds the minimum-rank user upstream and downstream of every user. If the two match, the user's
    component is resolved. Members of any other component share both values, so arcs between users whose values
    differ are dropped, and all remaining subgraphs are processed together in the next pass.
    """
    remaining = MaterializedResult(
        edges.select(*EDGE_ENDPOINTS).dropna().distinct(), count=count("*")
    )
    label_dfs = [
        remaining.rows.select(explode_endpoints()).withColumn(
            "label", lit(None).cast("long")
        )
    ]
    while (
        remaining["count"]
        and (
            candidates := _find_cycle_candidates(filter_valid_endpoints(remaining.rows))
        )["count"]
        > 1
    ):
        with tune_shuffle_for_rows(edges.sparkSession, 2 * remaining["count"]):
            arcs = _arcs_within(
                filter_valid_endpoints(remaining.rows),
                candidates.rows.select("user_id"),
            )
            reachability = _propagate_min_ranks(arcs, candidates["busiest"])
            label_dfs.append(
                reachability.filter("upstream = downstream").selectExpr(
                    "user_id", "upstream AS label"
                )
            )
            remaining = MaterializedResult(
                _arcs_within(arcs, reachability.filter("upstream <> downstream")),
                count=count("*"),
            )

    labels = (
        reduce(DataFrame.unionByName, label_dfs)
        .groupBy("user_id")
        .agg(coalesce(F.max("label"), xxhash64("user_id")).alias("label"))
    )
    return assign_group_ids(materialize(labels), "component_id", "component_size")


def _merge_targets(links: MaterializedResult, seed: int) -> DataFrame:
    """Set each linked user's ``label`` to the user with the smallest hash within ``_RADIUS`` hops."""
    min_hash_label = expr(f"min_by(label, xxhash64({seed}, label)) AS label")
    with Adjacency(
        expand_by_endpoint(links.rows), keep_own=True, size=2 * links["count"]
    ) as adjacency:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            return adjacency.send(labels).groupBy("user_id").agg(min_hash_label)

        return run_iterations(
            adjacency.users().withColumn("label", col("user_id")),
            propagate_labels,
            _RADIUS,
        )


def _both_directions(arcs: DataFrame) -> DataFrame:
    """Return each arc in both directions, with ``forward`` marking the original direction."""
    expanded = expand_by_endpoint(
        arcs.select(*EDGE_ENDPOINTS, col("user_id_1").alias("tail")), EDGE_ENDPOINTS
    )
    return expanded.select(
        "user_id", "neighbour", (col("tail") == col("user_id")).alias("forward")
    )


def _find_cycle_candidates(arcs: DataFrame) -> MaterializedResult:
    """Find users with both incoming and outgoing arcs, as only they can be on a cycle, and the ``busiest`` of them."""
    min_degree = least(count_if("forward"), count_if(~col("forward"))).alias("traffic")
    candidates = (
        _both_directions(arcs)
        .groupBy("user_id")
        .agg(min_degree)
        .filter(col("traffic") > 0)
    )
    return MaterializedResult(
        candidates, count=count("*"), busiest=max_by("user_id", "traffic")
    )


def _arcs_within(arcs: DataFrame, users: DataFrame) -> DataFrame:
    """Keep arcs whose endpoints are both in ``users`` and match on all its other columns."""
    match_columns = [name for name in users.columns if name != "user_id"]
    src, dst = EDGE_ENDPOINTS
    outgoing = skew_join(arcs, users.withColumnRenamed("user_id", src), src)
    return skew_join(
        outgoing,
        users.withColumnRenamed("user_id", dst),
        [dst, *match_columns],
        "left_semi",
    ).select(src, dst)


def _propagate_min_ranks(arcs: DataFrame, pivot_user: int) -> DataFrame:
    """Return the id hashes of the minimum-rank users ``upstream`` and ``downstream`` of each user, including itself.

    Ranks are hashes, which are unique for 64-bit ids, XORed with a mask so that ``pivot_user`` ranks first. Using a
    hub as the pivot finds the giant component in the first pass.
    """
    xor_mask = xxhash64(lit(pivot_user).cast("long")).bitwiseXOR(lit(MIN_BIGINT))
    rank = xxhash64("user_id").bitwiseXOR(xor_mask)

    def select_ranks_by_direction(messages: DataFrame) -> DataFrame:
        return messages.selectExpr(
            "user_id",
            "if(forward, upstream, null) AS upstream",
            "if(forward, null, downstream) AS downstream",
        )

    with Adjacency(_both_directions(arcs)) as adjacency:
        initial_ranks = adjacency.users().withColumns(
            {"upstream": rank, "downstream": rank}
        )
        ranks = materialize(
            relax(
                adjacency,
                initial_ranks,
                ["upstream", "downstream"],
                select_ranks_by_direction,
            )
        )
    return ranks.withColumns(
        {name: col(name).bitwiseXOR(xor_mask) for name in ("upstream", "downstream")}
    )
