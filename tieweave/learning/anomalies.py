"""Anomaly detection that scores senders for manual review."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sin,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tieweave.folders import Folder
from tieweave.functions.time import MINUTE_MS, SECOND_MS, floor_div
from tieweave.operators.edges import filter_valid_endpoints
from tieweave.operators.messages import EDGE_FIELDS
from tieweave.operators.network import (
    compute_link_traffic,
    compute_traffic_by_neighbour,
)
from tieweave.plans.scratch import materialize
from tieweave.plans.skew import skew_join
from tieweave.sources.tables import VersionedTable

# Senders with an anomaly score at or above this threshold are flagged.
ALERT_SCORE = 5.0

# Signals of automation or abuse; higher is more suspicious. Proportions are smoothed with a pseudocount of
# ordinary contacts, so that a single message never produces an extreme value.
_ANOMALY_SIGNALS = {
    "high_volume": "log(messages)",
    "many_receivers": "log(receivers)",
    "bursts": "log(peak_receivers_per_minute)",
    "rapid_fire": "log(messages / active_minutes)",
    "clockwork": "log1p(rhythm)",
    "unanswered": "unanswered / (receivers + 5)",
    "one_off_contacts": "contacted_once / (receivers + 5)",
    "unknown_receivers": "without_account / (receivers + 25)",
}

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_sender_metrics(
    historical_edges: DataFrame, streamed_edges: DataFrame, user_features: DataFrame
) -> DataFrame:
    """Compute behavioural metrics per sender, deduplicating edges within and across both sources.

    ``rhythm`` is the Rayleigh statistic of the sub-second phase of a sender's event times. It is about 1 for a
    human and approaches the message count for a timer. Unlike inter-message gaps, it does not require a sort.
    """
    edges = filter_valid_endpoints(
        historical_edges.select(*EDGE_FIELDS).unionByName(
            streamed_edges.select(*EDGE_FIELDS)
        )
    )
    edges = materialize(edges.dropna().distinct())
    phase = pmod("event_ms", lit(SECOND_MS)) * (2 * math.pi / SECOND_MS)
    rayleigh_statistic = F.round(
        (F.sum("cosines") ** 2 + F.sum("sines") ** 2) / F.sum("messages"), 6
    )
    timing_metrics = (
        edges.groupBy(
            col("user_id_1").alias("user_id"), floor_div(col("event_ms"), MINUTE_MS)
        )
        .agg(
            count_distinct("user_id_2").alias("receivers"),
            count("*").alias("messages"),
            F.sum(cos(phase)).alias("cosines"),
            F.sum(sin(phase)).alias("sines"),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("active_minutes"),
            F.max("receivers").alias("peak_receivers_per_minute"),
            rayleigh_statistic.alias("rhythm"),
        )
    )
    accounts = user_features.selectExpr("user_id AS neighbour", "true AS has_account")
    contact_metrics = (
        skew_join(
            compute_traffic_by_neighbour(compute_link_traffic(edges)).filter(
                col("sent") > 0
            ),
            accounts,
            "neighbour",
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.sum("sent").alias("messages"),
            count("*").alias("receivers"),
            count_if(col("received") == 0).alias("unanswered"),
            count_if(col("sent") == 1).alias("contacted_once"),
            count_if(col("has_account").isNull()).alias("without_account"),
        )
    )
    return contact_metrics.join(timing_metrics, "user_id")


def score_senders(
    sender_metrics: DataFrame,
    model_folder: Folder,
    alert_threshold: float = ALERT_SCORE,
) -> DataFrame:
    """Fit a baseline for each signal, and add ``anomaly_score``, ``main_reason`` and ``flagged``.

    The baseline is the median and spread across all senders. The score is the L2 norm of the positive z-scores;
    activity below the baseline is not considered suspicious.
    """
    sender_metrics = materialize(sender_metrics)
    signals = sender_metrics.selectExpr(
        *(f"{expr} AS {name}" for name, expr in _ANOMALY_SIGNALS.items())
    )
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75])
    spread = greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, stddev_pop("value"))
    model_table = VersionedTable(model_folder)
    by_signal = signals.unpivot([], None, "sign", "value").groupBy("sign")
    model_table.publish(
        by_signal.agg(quartiles[1].alias("normal"), spread.alias("spread"))
    )

    baselines = {
        row["sign"]: (row["normal"], row["spread"])
        for row in model_table.read().filter("spread > 0").collect()
    }
    z_scores = {}
    for name, expr in _ANOMALY_SIGNALS.items():
        median, scale = baselines.get(name, (0.0, math.inf))
        z_scores[name] = greatest((F.expr(expr) - median) / scale, lit(0.0))
    score = sqrt(sum(z_score**2 for z_score in z_scores.values()))
    top_signal = greatest(
        *(
            struct(z_score.alias("by"), lit(name).alias("sign"))
            for name, z_score in z_scores.items()
        )
    )
    return (
        sender_metrics.withColumn("anomaly_score", score)
        .withColumn("main_reason", when(col("anomaly_score") > 0, top_signal["sign"]))
        .withColumn("flagged", col("anomaly_score") >= alert_threshold)
    )
