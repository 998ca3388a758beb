"""Link prediction: recommend the users a sender is likely to contact next.

Candidates are scored by a logistic regression on a few graph proximity features. Its weights are constrained to be
non-negative, which guarantees that ``tieweave.graph.suggestions.generate_candidates`` includes every user who can
rank in a sender's top k. The result is therefore the exact top k over all users, even though only a small
fraction of the pairs is scored.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tieweave.folders import Folder
from tieweave.graph.suggestions import (
    SUGGESTION_COUNT,
    select_top_candidates,
    generate_candidates,
)
from tieweave.learning.linear import LinearModel, fit_logistic
from tieweave.learning.renewal import HORIZON_MS
from tieweave.operators.edges import (
    EDGE_ENDPOINTS,
    LINK_ENDPOINTS,
    filter_valid_endpoints,
)
from tieweave.operators.network import (
    compute_link_traffic,
    compute_user_degrees_from_traffic,
)
from tieweave.plans.scratch import materialize

log = logging.getLogger(__name__)

_PAIR_COLUMNS = ["user_id", "suggested_user"]

_FEATURE_EXPRS = {
    "wrote_first": "CAST(is_linked AS double)",
    "log_routes": "log1p(walked_routes)",
    "root_closeness": "sqrt(closeness)",
    "log_shared_hubs": "log1p(shared_hubs)",
    "log_audience": "log1p(audience)",
}


def recommend(
    edges: DataFrame,
    cutoff_ms: int,
    model_folder: Folder,
    train: bool = True,
    count: int = SUGGESTION_COUNT,
    horizon_ms: int = HORIZON_MS,
) -> DataFrame:
    """For each sender before ``cutoff_ms``, return the top ``count`` users not yet contacted, with their ``score``.

    Training labels come from the last ``horizon_ms`` before the cutoff. Later edges are only used to log hit counts.
    """
    event_time = col("event_ms")
    history = filter_valid_endpoints(edges).filter(event_time < cutoff_ms)
    if train:
        in_feature_window = event_time < cutoff_ms - horizon_ms
        _train(
            history.filter(in_feature_window), history.filter(~in_feature_window), count
        ).save(model_folder)

    model = LinearModel.load(model_folder)
    rankings = _generate_candidates(
        history,
        count,
        lambda candidates: _select_top_candidates(candidates, model, count),
    )
    suggestions = rankings.filter("NOT by_popularity").select(
        *_PAIR_COLUMNS, "score", "list_rank"
    )
    holdout_edges = edges.filter(event_time >= cutoff_ms)
    log.info(
        "recommendations: %d hits in the held-out weeks; suggesting the most popular users makes %d",
        _count_hits(suggestions, holdout_edges),
        _count_hits(rankings.filter("by_popularity"), holdout_edges),
    )
    return suggestions


def _train(feature_edges: DataFrame, label_edges: DataFrame, count: int) -> LinearModel:
    """Fit on all candidates, aggregated into weighted examples by label and features rounded to one decimal place."""
    rounded_features = [
        F.expr(f"rint({name} * 10) / 10").alias(name) for name in _FEATURE_EXPRS
    ]
    examples = _generate_candidates(
        feature_edges,
        count,
        lambda candidates: candidates.groupBy(*rounded_features, "contacted").count(),
        label_edges,
    )
    return fit_logistic(
        examples, list(_FEATURE_EXPRS), "contacted", weight="count", non_negative=True
    )


def _generate_candidates(
    edges: DataFrame,
    count: int,
    reduce_fn: Callable[[DataFrame], DataFrame],
    label_edges: DataFrame | None = None,
) -> DataFrame:
    """Build features for candidate pairs of a sender and a user not yet contacted, then apply ``reduce_fn``.

    If ``label_edges`` is given, pairs are considered in both directions and labelled with ``contacted``, which is
    true if the sender contacts the user in those edges.
    """
    traffic = materialize(compute_link_traffic(edges))
    user_attributes = compute_user_degrees_from_traffic(traffic).selectExpr(
        "user_id", "sent > 0 AS is_sender", "-in_degree AS preference"
    )
    label_links = (
        None
        if label_edges is None
        else _with_directions(compute_link_traffic(label_edges), "later_directions")
    )

    def build_features(pairs: DataFrame) -> DataFrame:
        column_exprs = dict(_FEATURE_EXPRS)
        if label_links is not None:
            pairs, column_exprs["contacted"] = _add_reverse_pairs(pairs), _has_sent(
                "later_directions"
            )
        return (
            pairs.filter(f"is_sender AND NOT {_has_sent('directions')}")
            .withColumn("audience", -col("other_preference"))
            .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
            .withColumnRenamed("other", "suggested_user")
        )

    links = _with_directions(traffic, "directions")
    return generate_candidates(
        links,
        count,
        user_attributes,
        notes=label_links,
        condense=lambda pairs: reduce_fn(build_features(pairs)),
    )


def _with_directions(traffic: DataFrame, directions_col: str) -> DataFrame:
    """Return the links with a direction bitmask: 1 if the smaller id has sent, 2 if the larger has, 3 if both."""
    return traffic.selectExpr(
        *LINK_ENDPOINTS,
        f"tinyint(if(a_to_b > 0, 1, 0) + if(b_to_a > 0, 2, 0)) AS {directions_col}",
    )


def _has_sent(directions_col: str) -> str:
    return f"((coalesce({directions_col}, 0) & if(user_id < other, 1, 2)) > 0)"


def _add_reverse_pairs(pairs: DataFrame) -> DataFrame:
    """Add the reverse of each pair that appears in only one direction."""
    column_pairs = [
        ("user_id", "other"),
        ("is_sender", "other_is_sender"),
        ("preference", "other_preference"),
    ]
    swapped = {
        name: F.expr(f"if(is_reversed, {counterpart}, {name})")
        for cols in column_pairs
        for name, counterpart in (cols, cols[::-1])
    }
    is_reversed_expr = (
        "explode(if(is_mutual, array(false), array(false, true))) AS is_reversed"
    )
    return pairs.selectExpr("*", is_reversed_expr).withColumns(swapped)


def _select_top_candidates(
    candidates: DataFrame, model: LinearModel, count: int
) -> DataFrame:
    """Select each sender's top candidates for both the model and the ``by_popularity`` baseline in one pass.

    Only ``is_leader`` candidates can rank in the baseline.
    """
    variants = candidates.selectExpr(
        "*", "explode(if(is_leader, array(false, true), array(false))) AS by_popularity"
    )
    score = when(col("by_popularity"), col("audience").cast("double")).otherwise(
        model.score()
    )
    scored = variants.select(
        "part", *_PAIR_COLUMNS, "by_popularity", score.alias("score")
    )
    return select_top_candidates(scored, ["user_id", "by_popularity"], "score", count)


def _count_hits(suggestions: DataFrame, holdout_edges: DataFrame) -> int:
    return suggestions.join(
        holdout_edges.select(*EDGE_ENDPOINTS).distinct().toDF(*_PAIR_COLUMNS),
        _PAIR_COLUMNS,
        "left_semi",
    ).count()
