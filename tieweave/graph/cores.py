"""K-core decomposition: compute each user's core number."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, least, lit, when

from tieweave.graph.adjacency import Adjacency, is_self_loop
from tieweave.graph.arrays import runs, sum_pair_weights
from tieweave.graph.blocks import USER_COLUMNS, Block, Blocks, Columns, BlockState
from tieweave.graph.frontier import Frontier
from tieweave.operators.edges import expand_by_endpoint
from tieweave.plans.scratch import MaterializedResult, materialize
from tieweave.plans.skew import skew_join

# An incremental update takes several jobs, so each changed user costs about as much as a pass over this many arcs.
_ARCS_PER_CHANGE = 50_000_000

_PASSES_PER_CHECKPOINT = 8


def core_numbers(links: DataFrame) -> DataFrame:
    """Compute each user's core number: the largest k for which it belongs to a subgraph of minimum degree k.

    Peeling the graph takes one pass per layer of each shell. Instead, every user starts with its degree as an
    upper bound and lowers it to the largest k such that at least k neighbours have a bound of k or more. This
    converges to the core numbers (Montresor, De Pellegrini and Miorandi, "Distributed k-core decomposition", 2013).
    Once only a few bounds are still decreasing, only the neighbours of those users are recomputed.
    """
    change_count = count_if("changed")
    with Blocks(expand_by_endpoint(links).withColumn("weight", lit(1))) as blocks:
        degrees = materialize(
            blocks.arcs.groupBy("user_id").agg(count("*").alias("degree"))
        )
        bounds = MaterializedResult(
            _run_full_passes(blocks, degrees), changes=change_count
        )
        while bounds["changes"] > blocks.size // _ARCS_PER_CHANGE:
            bounds = bounds.replaced_by(
                _run_full_passes(blocks, bounds.rows.drop("changed")),
                changes=change_count,
            )
        final_bounds = (
            _converge_incrementally(blocks, bounds.rows)
            if bounds["changes"]
            else bounds.rows
        )
    return degrees.join(
        final_bounds.selectExpr("user_id", "bound AS core_number"), "user_id"
    )


def _run_full_passes(blocks: Blocks, bounds: DataFrame) -> DataFrame:
    """Run several passes over all arcs and return each user's ``bound`` and whether the last pass ``changed`` it."""

    def run_last_pass(block: Block, state: BlockState) -> Columns:
        new_bounds = _next_bounds(block, state)
        return block.rows(bound=new_bounds, changed=new_bounds < block.own(state))

    messages = blocks.resume(
        bounds,
        lambda block, values: _build_bounds_state(block, values[:, 0].astype(np.int32)),
    )
    for _ in range(_PASSES_PER_CHECKPOINT - 1):
        messages = blocks.step(
            messages,
            lambda block, state: _build_bounds_state(block, _next_bounds(block, state)),
        )
    return blocks.read(
        messages, run_last_pass, f"{USER_COLUMNS}, bound bigint, changed boolean"
    ).drop("block")


def _build_bounds_state(block: Block, bounds: np.ndarray) -> BlockState:
    """Build a state with the bounds and, for each hub, a histogram of its neighbours' bounds in this block."""
    senders, hubs, ones = block.arcs(to_hubs=True)
    return BlockState(
        bounds,
        common=np.column_stack(
            sum_pair_weights(hubs, np.minimum(bounds[senders], bounds[hubs]), ones)
        ),
    )


def _next_bounds(block: Block, state: BlockState) -> np.ndarray:
    bounds = block.own(state).copy()
    senders, receivers, ones = block.arcs(to_hubs=False)
    sender_bounds = state.shown[senders]
    support = np.bincount(
        receivers[sender_bounds >= bounds[receivers]], minlength=len(bounds)
    )
    affected_arcs = np.flatnonzero((support < bounds)[receivers])
    partial_counts = np.concatenate(
        [
            state.common,
            np.column_stack(
                [
                    receivers[affected_arcs],
                    sender_bounds[affected_arcs],
                    ones[affected_arcs],
                ]
            ),
        ]
    )

    users, bound_values, counts = sum_pair_weights(*partial_counts.T)
    starts, lengths = runs(users)
    cumulative_counts = counts.cumsum()
    counts_at_or_above = (
        np.repeat(cumulative_counts[starts + lengths - 1], lengths)
        - cumulative_counts
        + counts
    )
    bounds[users[starts]] = np.maximum.reduceat(
        np.minimum(bound_values, counts_at_or_above), starts
    )
    return bounds


def _converge_incrementally(blocks: Blocks, bounds: DataFrame) -> DataFrame:
    """Update the bounds incrementally until convergence, starting from the few that just ``changed``."""
    with Adjacency(
        blocks.arcs.drop("weight"), keep_own=True, size=blocks.size
    ) as adjacency:
        # Initialize changed users' bounds one higher, so that lowering them puts those users in the frontier.
        frontier = Frontier(
            bounds.selectExpr("user_id", "bound + int(changed) AS bound"), ["bound"]
        )
        frontier.lower_to(bounds.filter("changed").drop("changed"))
        while frontier.count:
            _update_affected_users(adjacency, frontier)
    return frontier.state()


def _update_affected_users(adjacency: Adjacency, frontier: Frontier) -> None:
    """Recompute the bound of each user with a neighbour whose bound just dropped below its own."""
    updates = adjacency.send(frontier.rows, frontier.count).selectExpr(
        "user_id", "bound AS fallen_to"
    )
    relevant_updates = skew_join(updates, frontier.state(of=updates), "user_id").filter(
        "fallen_to < bound"
    )
    affected_users = MaterializedResult(
        relevant_updates.select("user_id").distinct(), count=count("*")
    )
    requests = adjacency.send(affected_users.rows, affected_users["count"])
    responses = skew_join(requests, frontier.state(of=requests), "user_id")
    frontier.lower_to(
        _tighten_bounds(
            responses.selectExpr("sender AS user_id", "user_id AS sender", "bound")
        ).drop("changed")
    )
    affected_users.discard()


def _tighten_bounds(messages: DataFrame) -> DataFrame:
    """Compute each user's next ``bound``, and whether it ``changed``, from its own and all its neighbours' bounds."""
    # The window has one row per distinct bound, not per neighbour: at most 2 * sqrt(number of links) rows per user.
    descending_window = (
        Window.partitionBy("user_id")
        .orderBy(desc("bound"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_bound = F.max("supported")
    current_bound = F.max(when(col("is_current"), col("bound")))
    return (
        messages.groupBy("user_id", "bound")
        .agg(
            count_if(~is_self_loop()).alias("holders"),
            bool_or(is_self_loop()).alias("is_current"),
        )
        .withColumn(
            "supported", least("bound", F.sum("holders").over(descending_window))
        )
        .groupBy("user_id")
        .agg(new_bound.alias("bound"), (new_bound < current_bound).alias("changed"))
    )
