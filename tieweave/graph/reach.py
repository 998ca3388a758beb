"""Estimate the number of users within a few hops using HyperLogLog sketches.

Enumerating every user's two-hop neighbours is quadratic as soon as there is a hub. A neighbourhood sketch
has a fixed size, and the union of the neighbours' sketches covers one more hop (Boldi, Rosa and Vigna,
"HyperANF", 2011). Near hubs the sketches are all large and nearly identical, so only their differences are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    when,
)

from tieweave.graph.adjacency import Adjacency, is_self_loop, own
from tieweave.graph.landmarks import REGISTERS, REGISTERS_LOG2, Landmarks
from tieweave.operators.edges import expand_by_endpoint
from tieweave.plans.literals import create_literal_df
from tieweave.plans.scratch import MaterializedResult, materialize
from tieweave.plans.shipping import ship_library
from tieweave.plans.skew import skew_join
from tieweave.session import overridden

# A sketch of this many users has almost no empty registers, so its estimate needs no small-range correction.
_LANDMARK_DEGREE = 4 * REGISTERS
_MAX_LANDMARKS = 31

# By default a task falls back to sort-based aggregation after 128 sketches, sorting all remaining rows along with
# their sketches. At this threshold the in-memory sketches take 40 MB.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"
}


def two_hop_reach(links: DataFrame) -> DataFrame:
    """Return each user's exact ``degree`` and ``reach``, the estimated number of other users within two hops."""
    arcs = expand_by_endpoint(materialize(links))
    return (
        skew_join(arcs, _init_sketches(arcs), "user_id")
        .groupBy(col("neighbour").alias("user_id"))
        .agg(count("*").alias("degree"), hll_union_agg("sketch").alias("sketch"))
        .select(
            "user_id",
            "degree",
            greatest("degree", _estimate_reach(col("sketch"))).alias("reach"),
        )
    )


def distance_distribution(links: DataFrame, max_hops: int = 8) -> DataFrame:
    """Estimate the number of ordered user pairs within each distance from 1 to ``max_hops``."""
    metrics = {
        "users": count("*"),
        "pairs": F.sum("reach"),
        "changes": count_if("changed"),
    }
    with (
        overridden(links.sparkSession, _SKETCH_AGGREGATION_CONF),
        Adjacency(
            expand_by_endpoint(links), keep_own=True, arc_bytes=REGISTERS
        ) as adjacency,
    ):
        hubs = _largest_hubs(adjacency.arcs)
        landmarks = Landmarks.unexplored(len(hubs))
        first_hop_mask = bit_or(
            _landmark_bitmask("neighbour", hubs).bitwiseOR(
                _landmark_bitmask("user_id", hubs)
            )
        )
        initial_sketches = _init_sketches(
            adjacency.arcs, array(first_hop_mask).alias("rings")
        )
        state = MaterializedResult(
            initial_sketches.withColumns(
                {"reach": _estimate_reach(col("sketch")), "changed": lit(True)}
            ),
            **metrics,
        )
        pairs_within = [adjacency.size]
        while len(pairs_within) < max_hops:
            if state["changes"]:
                if hubs:
                    rows = sorted(
                        state.rows.filter(col("user_id").isin(hubs)).collect()
                    )
                    landmarks = landmarks.widened(
                        [row.sketch for row in rows], [row.rings[:-1] for row in rows]
                    )
                state = state.replaced_by(
                    _propagate_sketches(adjacency, state.rows, hubs, landmarks),
                    **metrics,
                )
            pairs_within.append(max(pairs_within[-1], state["pairs"] or 0))
    state.discard()
    rows = [
        (hops, state["users"], pairs)
        for hops, pairs in enumerate(pairs_within, start=1)
    ]
    return create_literal_df(
        links.sparkSession, rows, "hops int, user_count bigint, pairs_within bigint"
    )


def _largest_hubs(arcs: DataFrame) -> list[int]:
    """Return the IDs of the highest-degree users that qualify as landmarks, in ascending order."""
    hubs = arcs.groupBy("user_id").count().filter(col("count") >= _LANDMARK_DEGREE)
    return sorted(
        user for user, _ in hubs.orderBy(desc("count"), "user_id").take(_MAX_LANDMARKS)
    )


def _landmark_bitmask(column: str, hubs: list[int]) -> Column:
    """Map each landmark ID in ``column`` to its bit, and any other user to 0."""
    cases = " ".join(f"WHEN {hub}L THEN {1 << i}" for i, hub in enumerate(hubs))
    return expr(f"CASE {column} {cases} ELSE 0 END" if hubs else "0")


def _init_sketches(arcs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build a sketch of each user and its neighbours."""
    neighbour_sketch, self_sketch = (
        hll_sketch_agg(column, REGISTERS_LOG2) for column in ("neighbour", "user_id")
    )
    return arcs.groupBy("user_id").agg(
        hll_union(neighbour_sketch, self_sketch).alias("sketch"), *extra_aggs
    )


def _propagate_sketches(
    adjacency: Adjacency, state: DataFrame, hubs: list[int], landmarks: Landmarks
) -> DataFrame:
    """Extend every sketch by one hop. Sketches unchanged in the last iteration add nothing and are not propagated."""
    merged = (
        adjacency.send(
            state.withColumn("sketch", when(~col("user_id").isin(hubs), col("sketch")))
        )
        .filter(col("changed") | is_self_loop())
        .groupBy("user_id")
        .agg(
            hll_union_agg("sketch").alias("sketch"),
            bit_or(element_at("rings", -1)).alias("near"),
            own("rings").alias("rings"),
            own("reach").alias("before"),
        )
    )
    reach = _estimate_reach(col("sketch"))
    if hubs:
        ship_library(state.sparkSession)
        compress_udf = arrow_udf(
            lambda *columns: landmarks.thinned(*columns), "sketch binary, size bigint"
        )
        merged = merged.withColumn("thinned", compress_udf("sketch", "rings"))
        merged = merged.withColumn("sketch", col("thinned.sketch"))
        reach = coalesce(col("thinned.size") - 1, reach)
    return merged.withColumn("reach", reach).selectExpr(
        "user_id",
        "sketch",
        "array_append(rings, near) AS rings",
        "reach",
        "reach != before OR near != element_at(rings, -1) AS changed",
    )


def _estimate_reach(sketch: Column) -> Column:
    """Estimate the number of users in a sketch, excluding its owner.

    A sketch keeps a running estimate that depends on update order. A union with itself discards that
    in favour of the register-based estimate, which is deterministic.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch)) - 1
