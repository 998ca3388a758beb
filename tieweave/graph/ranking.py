"""Random-walk scores: global PageRank, and personalized PageRank for selected users.

Both solve ``x = restart + damping * (x propagated along the arcs)`` and stop on a proven error bound. Closed components
cause worst-case convergence for plain power iteration, so each uses an acceleration method suited to its graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, expr, lit

from tieweave.graph.adjacency import ARC_ENDPOINTS
from tieweave.graph.blocks import USER_COLUMNS, Block, Blocks, Columns, BlockState
from tieweave.operators.edges import filter_valid_endpoints, expand_by_endpoint
from tieweave.operators.strength import pair_counts
from tieweave.plans.literals import create_literal_df
from tieweave.plans.scratch import MaterializedResult, materialize
from tieweave.plans.skew import skew_join

DAMPING = 0.85

# PageRank iterations between materializations. The iterates x0, x1, ... are kept as columns for extrapolation.
_EXTRAPOLATION_STEPS = 6
_LAST_ITERATE_COLUMN = f"x{_EXTRAPOLATION_STEPS}"

# Maximum number of centres whose scores share a row, and the steps of each type between convergence checks.
_MAX_CENTRES_PER_BATCH = 16
_ACCELERATED_STEPS = 11
_SMOOTHING_STEPS = 2

# Number of initial checks for which blocks exchange single-precision scores, and the residual that rounding can hide.
_COARSE_CHECKS = 2
_COARSE_ERROR = 1e-6


def page_rank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank weighted by edge count. Every ``score`` is within the relative ``tolerance``.

    Dangling nodes (users with no outgoing edges) would redistribute their score uniformly. That only scales the
    solution, so it is left to the final normalization, and no iteration has to wait for a global sum.

    Each round of iterations starts from the combination of the previous round's iterates that minimizes the residual,
    which more than halves the iteration count. Extrapolation is disabled if it ever converges more slowly than the
    guaranteed rate of plain power iteration.
    """
    _validate_rank_parameters(damping, tolerance)
    # With a restart of 1, the largest residual bounds every relative error; normalizing can double it.
    max_residual = tolerance / (2 + tolerance)
    metrics = _extrapolation_metrics()
    with Blocks(
        _normalize_weights(
            pair_counts(filter_valid_endpoints(edges)).toDF(*ARC_ENDPOINTS, "weight")
        )
    ) as blocks:
        result = MaterializedResult(
            _run_power_iterations(blocks, None, damping), **metrics
        )
        extrapolate, residual = True, math.inf
        while (result["largest_residual"] or 0) > max_residual:
            extrapolate = (
                extrapolate
                and result["total_residual"] <= residual * damping**_EXTRAPOLATION_STEPS
            )
            residual = result["total_residual"]
            estimate = (
                _extrapolate_scores(result)
                if extrapolate
                else col(_LAST_ITERATE_COLUMN)
            )
            initial_scores = result.rows.select("user_id", estimate.alias("x0"))
            result = result.replaced_by(
                _run_power_iterations(blocks, initial_scores, damping), **metrics
            )
    return result.rows.select(
        "user_id", (col(_LAST_ITERATE_COLUMN) / lit(result["total"])).alias("score")
    )


def personalized_rank(
    links: DataFrame,
    centres: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-4,
    min_score: float = 1e-3,
) -> DataFrame:
    """Compute personalized PageRank for each ``centre_id``, keeping users that score at least ``min_score``.

    Every ``score`` is within the absolute ``tolerance``. Centres are processed in batches, with separate score
    columns for each centre, so an arc is traversed once per batch rather than once per centre.
    """
    _validate_rank_parameters(damping, tolerance)
    # A centre's errors sum to zero, so none exceeds half of their L1 norm, which is bounded by the residuals.
    max_residual = 2 * tolerance * (1 - damping) / damping
    empty_scores = create_literal_df(
        links.sparkSession, [], "centre_id bigint, user_id bigint, score double"
    )
    with Blocks(
        expand_by_endpoint(links).withColumn("weight", lit(1)), by_circle=True
    ) as blocks:
        batch_scores = (
            _compute_batch_scores(blocks, batch, damping, max_residual, min_score)
            for batch in _batch_centres(centres)
        )
        return reduce(DataFrame.unionByName, batch_scores, empty_scores)


def _validate_rank_parameters(damping: float, tolerance: float) -> None:
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie strictly between 0 and 1, and the tolerance must be positive"
        )


def _normalize_weights(arcs: DataFrame) -> DataFrame:
    """Divide each arc's ``weight`` by the total outgoing weight of its source user."""
    outgoing_weights = arcs.groupBy("user_id").agg(F.sum("weight").alias("leaving"))
    return skew_join(arcs, outgoing_weights, "user_id").selectExpr(
        *ARC_ENDPOINTS, "weight / leaving AS weight"
    )


def _run_power_iterations(
    blocks: Blocks, initial_scores: DataFrame | None, damping: float
) -> DataFrame:
    """Run a round of PageRank iterations from ``initial_scores`` (all 1 if None), returning one column per iterate."""
    iterate_columns = [f"x{step}" for step in range(_EXTRAPOLATION_STEPS + 1)]

    def send_latest_iterate(block: Block, iterates: np.ndarray) -> BlockState:
        return block.for_sums(iterates[:, -1:], kept=iterates[:, :-1])

    def append_iterate(block: Block, state: BlockState) -> np.ndarray:
        return np.hstack(
            [state.kept, block.own(state), 1 + damping * block.sums(state)]
        )

    if initial_scores is None:
        state = blocks.start(
            lambda block: send_latest_iterate(block, np.ones((len(block.users), 1)))
        )
    else:
        state = blocks.resume(initial_scores, send_latest_iterate)
    for _ in range(_EXTRAPOLATION_STEPS - 1):
        state = blocks.step(
            state,
            lambda block, incoming: send_latest_iterate(
                block, append_iterate(block, incoming)
            ),
        )
    schema = ", ".join([USER_COLUMNS, *(f"{name} double" for name in iterate_columns)])
    return blocks.read(
        state,
        lambda block, incoming: block.rows(
            **dict(zip(iterate_columns, append_iterate(block, incoming).T))
        ),
        schema,
    )


def _extrapolation_metrics() -> dict[str, Column]:
    residuals = [f"(x{step + 1} - x{step})" for step in range(_EXTRAPOLATION_STEPS)]
    pairs = combinations_with_replacement(range(_EXTRAPOLATION_STEPS), 2)
    metrics = {
        "total": f"sum({_LAST_ITERATE_COLUMN})",
        "total_residual": f"sum(abs({residuals[-1]}))",
        "largest_residual": f"max(abs({residuals[-1]}))",
        **{
            f"product_{i}_{j}": f"sum({residuals[i]} * {residuals[j]})"
            for i, j in pairs
        },
    }
    return {name: expr(metric) for name, metric in metrics.items()}


def _extrapolate_scores(result: MaterializedResult) -> Column:
    """Apply reduced rank extrapolation: combine the iterates with weights that sum to 1 and minimize the residual."""
    steps = range(_EXTRAPOLATION_STEPS)
    gram = np.array(
        [[result[f"product_{min(i, j)}_{max(i, j)}"] for j in steps] for i in steps]
    )
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-13 * np.eye(_EXTRAPOLATION_STEPS),
        np.ones(_EXTRAPOLATION_STEPS),
    )
    return sum(
        float(weight) * col(f"x{step + 1}")
        for step, weight in enumerate(weights / weights.sum())
    )


def _batch_centres(centres: DataFrame) -> Iterator[list[int]]:
    ids = remaining = materialize(centres.select("centre_id").dropna().distinct())
    while batch := [
        row.centre_id
        for row in remaining.orderBy("centre_id").take(_MAX_CENTRES_PER_BATCH)
    ]:
        yield batch
        remaining = ids.filter(col("centre_id") > batch[-1])


def _compute_batch_scores(
    blocks: Blocks,
    centre_ids: list[int],
    damping: float,
    max_residual: float,
    min_score: float,
) -> DataFrame:
    """Compute scores for a batch of centres, iterating until no centre's residual exceeds ``max_residual``."""
    centre_indices = range(len(centre_ids))
    result = None
    residual = array_max(
        array(*(expr(f"sum(abs(now_{i} - before_{i}))") for i in centre_indices))
    )
    for check in count():
        is_coarse = blocks.count > 1 and check < _COARSE_CHECKS
        initial_scores = result and result.rows.select(
            "block", "user_id", "degree", *(f"before_{i}" for i in centre_indices)
        )
        save = MaterializedResult if result is None else result.replaced_by
        result = save(
            _run_batch_iterations(
                blocks, initial_scores, centre_ids, damping, is_coarse
            ),
            residual=residual,
        )
        if (result["residual"] or 0) + is_coarse * _COARSE_ERROR <= max_residual:
            break

    stack_args = ", ".join(
        f"{centre}L, double(now_{i})" for i, centre in enumerate(centre_ids)
    )
    scores = result.rows.selectExpr(
        "user_id", f"stack({len(centre_ids)}, {stack_args}) AS (centre_id, score)"
    )
    filtered_scores = scores.filter((col("score") >= min_score) & (col("score") > 0))
    batch_scores = materialize(filtered_scores.select("centre_id", "user_id", "score"))
    result.discard()
    return batch_scores


def _chebyshev_step_sizes(damping: float) -> list[float]:
    """Return the step sizes for the iterations between two convergence checks.

    Links are undirected, so the transition matrix has real eigenvalues. This allows under- and over-relaxation with
    precomputed step sizes, which more than halves the iteration count (Young, "On Richardson's method for solving
    linear systems", 1953). Small and large steps alternate to limit rounding error. The final steps, of size 1,
    damp the oscillations caused by over-relaxation, and the change made by the last one is the residual.
    """
    roots = damping * np.cos(
        (np.arange(_ACCELERATED_STEPS) + 0.5) * np.pi / _ACCELERATED_STEPS
    )
    alternating_roots = sorted(
        roots.tolist(), key=lambda root: (round(abs(root), 9), root)
    )
    return [1 / (1 - root) for root in alternating_roots] + [1.0] * _SMOOTHING_STEPS


def _run_batch_iterations(
    blocks: Blocks,
    initial_scores: DataFrame | None,
    centre_ids: list[int],
    damping: float,
    is_coarse: bool,
) -> DataFrame:
    """Iterate until the next convergence check, from the centres or from the degrees and scores in ``initial_scores``.

    ``now_<i>`` is the score for the i-th centre after the last iteration, and ``before_<i>`` is the score before it.
    """
    dtype, score_type = (np.float32, "float") if is_coarse else (np.float64, "double")
    score_columns = [
        f"{prefix}_{i}" for prefix in ("now", "before") for i in range(len(centre_ids))
    ]

    def centre_mask(block: Block) -> np.ndarray:
        return block.users[:, np.newaxis] == np.array(centre_ids)

    def send_contributions(
        block: Block, degrees: np.ndarray, scores: np.ndarray
    ) -> BlockState:
        return block.for_sums(
            (scores / degrees).astype(dtype), kept=degrees.astype(np.int64)
        )

    def update_scores(
        block: Block, state: BlockState, step_size: float
    ) -> tuple[np.ndarray, np.ndarray]:
        previous = block.own(state) * state.kept
        return (
            step_size
            * ((1 - damping) * centre_mask(block) + damping * block.sums(state))
            + (1 - step_size) * previous,
            previous,
        )

    def run_step(block: Block, state: BlockState, step_size: float) -> BlockState:
        return send_contributions(
            block, state.kept, update_scores(block, state, step_size)[0]
        )

    def run_last_step(block: Block, state: BlockState, step_size: float) -> Columns:
        scores = np.hstack(update_scores(block, state, step_size)).astype(dtype)
        return block.rows(degree=state.kept[:, 0], **dict(zip(score_columns, scores.T)))

    if initial_scores is None:
        state = blocks.start(
            lambda block: block.for_sums(np.ones((len(block.users), 1)))
        )
        state = blocks.step(
            state,
            lambda block, ones: send_contributions(
                block, block.sums(ones), centre_mask(block)
            ),
        )
    else:
        state = blocks.resume(
            initial_scores,
            lambda block, values: send_contributions(
                block, values[:, :1], values[:, 1:]
            ),
        )
    *step_sizes, last_step_size = _chebyshev_step_sizes(damping)
    for step_size in step_sizes:
        state = blocks.step(state, partial(run_step, step_size=step_size))
    schema = ", ".join(
        [
            USER_COLUMNS,
            "degree bigint",
            *(f"{name} {score_type}" for name in score_columns),
        ]
    )
    return blocks.read(state, partial(run_last_step, step_size=last_step_size), schema)
