"""Infer user languages by label propagation over the interaction graph."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, min_by, struct

from tieweave.functions.users import UNKNOWN_LANGUAGE, normalize_language
from tieweave.learning.evaluation import is_held_out
from tieweave.operators.edges import (
    compute_degrees,
    expand_by_endpoint,
    get_weighted_links,
)
from tieweave.plans.scratch import materialize
from tieweave.plans.skew import skew_join

log = logging.getLogger(__name__)

PROPAGATION_STEPS = 3


def infer_languages(
    features: DataFrame, edges: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Return a ``predicted_lang`` for every user whose ``known_lang`` is unknown or held out.

    The remaining users are the seeds, whose languages are propagated along links for ``steps`` iterations. Users
    that no label reaches fall back to the most common seed language.
    """
    users = features.select(
        "user_id", normalize_language(col("lang")).alias("known_lang")
    )
    is_known = col("known_lang") != UNKNOWN_LANGUAGE
    is_seed = is_known & ~is_held_out()
    seeds = users.filter(is_seed).toDF("user_id", "lang")
    most_common = seeds.groupBy("lang").count().orderBy(desc("count"), "lang").first()

    # Floating-point sums depend on row order, so round them to break ties deterministically.
    top_lang = min_by("lang", struct(-F.round("belief", 9), "lang"))
    propagated = (
        _propagate_labels(seeds, get_weighted_links(edges), steps)
        .groupBy("user_id")
        .agg(top_lang.alias("lang"))
    )
    predicted_lang = coalesce("lang", lit(most_common["lang"] if most_common else None))
    target_users = users.filter(~is_seed).join(propagated, "user_id", "left")
    predictions = materialize(
        target_users.select(
            "user_id", "known_lang", predicted_lang.alias("predicted_lang")
        )
    )

    is_correct = col("predicted_lang").eqNullSafe(col("known_lang")).cast("double")
    accuracy = predictions.filter(is_known).agg(F.round(avg(is_correct), 3)).first()[0]
    log.info("language inference: accuracy %s on the held-out users", accuracy)
    return predictions


def _propagate_labels(seeds: DataFrame, links: DataFrame, steps: int) -> DataFrame:
    """Compute a ``belief`` per user and language. Seed labels stay fixed, and high-degree users are down-weighted."""
    links = materialize(links)
    arcs = skew_join(
        expand_by_endpoint(links),
        seeds.selectExpr("user_id AS neighbour"),
        "neighbour",
        "left_anti",
    )
    arcs = skew_join(arcs, compute_degrees(links), "user_id")
    arcs = materialize(
        arcs.selectExpr(
            "user_id", "neighbour", "log1p(weight) / sqrt(degree) AS influence"
        )
    )

    beliefs = seed_beliefs = seeds.withColumn("belief", lit(1.0))
    vote_share = col("votes") / F.sum("votes").over(Window.partitionBy("neighbour"))
    for _ in range(steps):
        beliefs = (
            skew_join(arcs, beliefs, "user_id")
            .groupBy("neighbour", "lang")
            .agg(F.sum(col("influence") * col("belief")).alias("votes"))
            .select(
                col("neighbour").alias("user_id"), "lang", vote_share.alias("belief")
            )
            .unionByName(seed_beliefs)
        )
    return beliefs
