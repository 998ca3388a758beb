"""Community detection: fast label propagation and hierarchical modularity optimization (Louvain)."""

from __future__ import annotations

import itertools
import logging
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
)

from tieweave.graph.adjacency import Adjacency, run_iterations
from tieweave.graph.arrays import sum_pair_weights, argmax_by_group, xxhash64
from tieweave.graph.blocks import Block, Blocks, BlockState
from tieweave.graph.labels import assign_group_ids, relabel, relabel_endpoints
from tieweave.operators.edges import (
    LINK_ENDPOINTS,
    filter_valid_endpoints,
    expand_by_endpoint,
    sort_endpoints,
)
from tieweave.plans.loops import tune_shuffle_for_rows
from tieweave.plans.ordering import descending_sort_key
from tieweave.plans.scratch import MaterializedResult, materialize
from tieweave.plans.skew import skew_join

log = logging.getLogger(__name__)

PROPAGATION_STEPS = 10

# Minimum modularity gain needed to justify another pair of sweeps or a coarser level.
_MIN_MODULARITY_GAIN = 1e-3


def label_communities(links: DataFrame, steps: int = PROPAGATION_STEPS) -> DataFrame:
    """Detect communities with ``steps`` iterations of synchronous label propagation.

    In each step, every user adopts the most frequent label among itself and its neighbours, the smallest on ties.
    The result is deterministic for a given set of links.
    """
    most_frequent_label = min_by(
        "label", struct(descending_sort_key(col("count")), "label")
    ).alias("label")
    with Adjacency(expand_by_endpoint(links), keep_own=True) as adjacency:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            return (
                adjacency.send(labels)
                .groupBy("user_id", "label")
                .count()
                .groupBy("user_id")
                .agg(most_frequent_label)
            )

        final_labels = run_iterations(
            adjacency.users().withColumn("label", col("user_id")),
            propagate_labels,
            steps,
        )
    sizes = final_labels.groupBy("label").agg(count("*").alias("community_size"))
    return skew_join(final_labels, sizes, "label").selectExpr(
        "user_id", "label AS community_id", "community_size"
    )


def modularity_communities(weighted_links: DataFrame) -> DataFrame:
    """Detect hierarchical Louvain communities, returning one row per user and ``level``, from 1 (finest) upwards.

    At each level, nodes move to the neighbouring community with the highest modularity gain; each community is then
    contracted into one node of the next level. A community is identified by its smallest user id and is contained
    in a single community at every higher level. ``modularity`` is the score of the level's whole partition.
    """
    graph = MaterializedResult(weighted_links, count=count("*"), weight=F.sum("weight"))
    total_weight = graph["weight"] or 1
    nodes = _nodes(graph.rows, total_weight)
    levels: list[tuple[DataFrame, float]] = []
    while True:
        with tune_shuffle_for_rows(weighted_links.sparkSession, 2 * graph["count"]):
            assignments = _move_nodes(graph.rows, nodes, total_weight)
            graph = graph.replaced_by(
                _merge_nodes(graph.rows, assignments), count=count("*")
            )
            nodes = _nodes(graph.rows, total_weight)
            modularity = nodes["modularity"] or 0.0
            if levels and modularity < levels[-1][1] + _MIN_MODULARITY_GAIN:
                break
        levels.append(
            (
                (
                    materialize(relabel(levels[-1][0], assignments, "label"))
                    if levels
                    else assignments
                ),
                modularity,
            )
        )
        log.info("community level %d has modularity %.4f", len(levels), modularity)

    level_dfs = (
        assign_group_ids(labels, "community_id", "community_size").select(
            lit(level).alias("level"), "*", lit(modularity).alias("modularity")
        )
        for level, (labels, modularity) in enumerate(levels, start=1)
    )
    return reduce(DataFrame.unionByName, level_dfs)


def community_map(weighted_links: DataFrame, levels: DataFrame) -> DataFrame:
    """Aggregate the links within and between communities at each level of ``modularity_communities``.

    Each endpoint includes its user count and its parent, the community that contains it at the next level.
    """
    # A community's id is the id of one of its users, so that user's community at the next level is the parent.
    parents = levels.selectExpr(
        "level - 1 AS level", "user_id", "community_id AS parent"
    )
    communities = levels.filter("user_id = community_id").join(
        parents, ["level", "user_id"], "left"
    )

    def aggregate_links(links: DataFrame, members: DataFrame) -> DataFrame:
        members_a, members_b = (
            members.selectExpr(
                "level", f"user_id AS user_{side}", f"community_id AS {side}"
            )
            for side in "ab"
        )
        return (
            skew_join(
                skew_join(links, members_a, "user_a"), members_b, ["level", "user_b"]
            )
            .groupBy(
                "level",
                least("a", "b").alias("community_a"),
                greatest("a", "b").alias("community_b"),
            )
            .agg(
                F.sum("links").alias("links"),
                F.sum("weight").alias("connection_strength"),
            )
        )

    # Communities are nested, so aggregate user links at the finest level only and roll up the other levels from it.
    finest_level = levels.filter(
        col("level") == lit(levels.agg(F.min("level")).first()[0])
    )
    finest_links = aggregate_links(
        weighted_links.select(*LINK_ENDPOINTS, "weight", lit(1).alias("links")),
        finest_level,
    )
    community_links = aggregate_links(
        finest_links.drop("level").toDF(*LINK_ENDPOINTS, "links", "weight"), levels
    )
    columns = [*community_links.columns, "size_a", "size_b", "parent_a", "parent_b"]
    for side in "ab":
        attributes = (
            f"user_id AS community_{side}",
            f"community_size AS size_{side}",
            f"parent AS parent_{side}",
        )
        community_links = skew_join(
            community_links,
            communities.selectExpr("level", *attributes),
            ["level", f"community_{side}"],
        )
    return community_links.select(*columns)


def _merge_nodes(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract the graph to one node per label. Internal weight becomes a self-loop."""
    return (
        relabel_endpoints(graph, labels)
        .groupBy(*sort_endpoints(LINK_ENDPOINTS))
        .agg(F.sum("weight").alias("weight"))
    )


def _nodes(graph: DataFrame, total_weight: int) -> MaterializedResult:
    """Assign each node to a singleton community and compute the ``modularity`` of that partition.

    ``volume`` is a node's weighted degree, counting self-loops twice; ``inside`` is the self-loop's contribution.
    """
    total_volume = 2 * total_weight
    volumes = (
        graph.withColumn("user_id", explode(array(*LINK_ENDPOINTS)))
        .groupBy("user_id")
        .agg(
            expr("sum(weight) AS volume"),
            expr("sum(if(user_a = user_b, weight, 0)) AS inside"),
        )
    )
    modularity = expr(f"sum(inside / {total_volume} - pow(volume / {total_volume}, 2))")
    return MaterializedResult(
        volumes.withColumn("label", col("user_id")), modularity=modularity
    )


def _move_nodes(
    graph: DataFrame, nodes: MaterializedResult, total_weight: int
) -> DataFrame:
    """Run sweeps of synchronous local moves, starting from ``nodes``, and return a ``label`` per node.

    Synchronous moves can oscillate indefinitely. Sweeps therefore continue only while two consecutive ones, one
    even and one odd, improve on the best modularity so far, and the best state is returned.
    """
    state, best, best_gains = nodes, None, []
    with Blocks(
        expand_by_endpoint(filter_valid_endpoints(graph, LINK_ENDPOINTS))
    ) as blocks:
        for sweep in itertools.count():
            previous_states = {state, best} - {None}
            updated = _sweep(blocks, state.rows, total_weight, sweep)
            state = MaterializedResult(
                updated,
                "held",
                "on_offer",
                held=expr("coalesce(sum(held), 0)"),
                on_offer=F.sum("on_offer"),
            )
            best = state if best is None or state["held"] > best["held"] else best
            for stale_state in previous_states - {best}:
                stale_state.discard()
            best_gains.append(best["held"])
            if not state["on_offer"] or (
                sweep >= 2 and best_gains[-1] < best_gains[-3] + _MIN_MODULARITY_GAIN
            ):
                log.info("%d sweeps raised modularity by %.4f", sweep, best_gains[-1])
                return best.rows.selectExpr("user_id", "earlier_label AS label")


def _sweep(
    blocks: Blocks, state: DataFrame, total_weight: int, sweep: int
) -> DataFrame:
    """Find each node's best community and apply the moves allowed in this sweep.

    To stop two nodes from simply swapping communities, even sweeps only allow moves to a larger community and
    odd sweeps to a smaller one. ``on_offer`` is the modularity gain of a node's best move in isolation, and
    ``held`` is the node's contribution to the gain already achieved by the ``earlier_label`` assignment.
    """
    totals = state.groupBy("label").agg(expr("sum(volume) AS total"))
    members = skew_join(state.select("user_id", "label", "volume"), totals, "label")
    messages = blocks.resume(
        members.select("user_id", "label", "total", "volume"),
        lambda _, values: BlockState(values[:, :2], values[:, 2]),
    )
    weight_type = state.schema["volume"].dataType.simpleString()
    candidate_schema = (
        f"user_id bigint, volume {weight_type}, label bigint, total {weight_type}"
    )
    move_schema = f"{candidate_schema}, gain double, home_label bigint, home_total {weight_type}, home_gain double"
    moves = blocks.read(
        messages,
        partial(_select_local_communities, total_weight=total_weight),
        move_schema,
    ).selectExpr(
        "user_id",
        "volume",
        f"struct(gain, label = home_label AS is_home, {_community_sort_key('total', 'label')}) AS best",
        f"struct(home_gain AS gain, {_community_sort_key('home_total', 'home_label')}) AS home",
    )
    if blocks.hubs:
        candidates = blocks.read(
            messages,
            partial(_candidate_communities, of_hubs=True),
            f"{candidate_schema}, ties {weight_type}, is_home boolean",
        )
        moves = moves.unionByName(_select_hub_communities(candidates, total_weight))
    compare_func = "least" if sweep % 2 else "greatest"
    return moves.selectExpr(
        "user_id",
        "volume",
        f"{compare_func}(best.community, home.community).label AS label",
        "home.community.label AS earlier_label",
        f"home.gain / {2 * total_weight} AS held",
        f"(best.gain - home.gain) / {total_weight} AS on_offer",
    )


def _community_sort_key(total_column: str, label_column: str) -> str:
    """Build a SQL struct that orders communities by volume, breaking ties by label hash."""
    return f"struct({total_column} AS total, xxhash64({label_column}) AS lot, {label_column} AS label) AS community"


def _candidate_communities(
    block: Block, post: BlockState, of_hubs: bool
) -> dict[str, np.ndarray]:
    """Sum this block's link weights (``ties``) from each hub, or non-hub, to its own and neighbouring communities."""
    senders, receivers, weights = block.arcs(of_hubs)
    nodes = (
        np.arange(block.hubs) if of_hubs else np.arange(block.hubs, len(block.users))
    )
    received = post.shown[np.concatenate([nodes, senders])]
    labels, communities = np.unique(received[:, 0], return_inverse=True)
    totals = np.empty_like(labels)
    totals[communities] = received[:, 1]
    weights = np.concatenate([np.zeros_like(nodes), weights])
    nodes, communities, link_weights = sum_pair_weights(
        np.concatenate([nodes, receivers]), communities, weights
    )
    return {
        "user_id": block.users[nodes],
        "volume": post.kept[nodes],
        "label": labels[communities],
        "total": totals[communities],
        "ties": link_weights,
        "is_home": labels[communities] == post.shown[nodes, 0],
    }


def _select_local_communities(
    block: Block, post: BlockState, total_weight: int
) -> dict[str, np.ndarray]:
    """Return the best and current community of each non-hub node, whose incoming arcs are all in this block."""
    users, volumes, labels, totals, link_weights, is_current = _candidate_communities(
        block, post, of_hubs=False
    ).values()
    gains = link_weights - volumes * (
        (totals - is_current * volumes) / (2 * total_weight)
    )
    best = argmax_by_group(users, gains, is_current, totals, xxhash64(labels))
    candidates = {"label": labels, "total": totals, "gain": gains}
    return {
        "user_id": users[best],
        "volume": volumes[best],
        **{name: values[best] for name, values in candidates.items()},
        **{f"home_{name}": values[is_current] for name, values in candidates.items()},
    }


def _select_hub_communities(candidates: DataFrame, total_weight: int) -> DataFrame:
    """Return each hub's ``best`` and current (``home``) community, aggregating link weights across all blocks."""
    return (
        candidates.groupBy("user_id", "volume", "label", "total", "is_home")
        .agg(F.sum("ties").alias("ties"))
        .selectExpr(
            "*",
            _community_sort_key("total", "label"),
            f"ties - volume * ((total - if(is_home, volume, 0)) / {2 * total_weight}) AS gain",
        )
        .groupBy("user_id", "volume")
        .agg(
            expr("max(struct(gain, is_home, community)) AS best"),
            expr("max(if(is_home, struct(gain, community), null)) AS home"),
        )
    )
