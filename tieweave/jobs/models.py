"""Model training and scoring jobs. Models are saved under ``output``, and their holdout metrics are logged.

Scoring always uses the saved model. With ``train=False``, a job loads the model saved by a previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieweave.jobs.common import (
    HISTORY_END_MS,
    TRAINING_END_MS,
    output_folder,
    publish_table,
)
from tieweave.learning import (
    accounts,
    anomalies,
    embeddings,
    languages,
    recommendations,
    renewal,
    segments,
)
from tieweave.operators.edges import get_weighted_links
from tieweave.operators.messages import decode_valid_edges
from tieweave.sources.dataset import Dataset


def connection_renewal_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_ms: int = TRAINING_END_MS,
    train: bool = True,
) -> DataFrame:
    """Predict the probability that each existing connection is used again within two weeks of the cutoff.

    Returns one row per link with an edge before ``cut_ms``. ``probability`` is based on frequency and recency;
    ``renewed`` is the observed outcome and is used only for evaluation.
    """
    edges = Dataset(spark, data_dir).read("initial_edges")
    return renewal.predict_renewal(edges, cut_ms, output_folder(spark, output), train)


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_ms: int = TRAINING_END_MS,
    train: bool = True,
) -> DataFrame:
    """Recommend the ten users that each sender is most likely to contact for the first time.

    Only edges before ``cut_ms`` are used. Logs the hits in the weeks after the cutoff, compared with a popularity
    baseline.
    """
    edges = Dataset(spark, data_dir).read("initial_edges")
    return recommendations.recommend(edges, cut_ms, output_folder(spark, output), train)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of_ms: int = HISTORY_END_MS,
    train: bool = True,
) -> DataFrame:
    """Predict the churn probability of each account.

    Returns one row per account. Every fifth id is ``held_out``: its label is excluded from training and used for
    evaluation.
    """
    dataset = Dataset(spark, data_dir)
    model_folder = output_folder(spark, output)
    return accounts.predict_churn(
        dataset.read("user_features"),
        dataset.read("initial_edges"),
        as_of_ms,
        model_folder,
        train,
    )


def view_count_regression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of_ms: int = HISTORY_END_MS,
    train: bool = True,
) -> DataFrame:
    """Predict each user's view count from network features.

    Returns one row per account with actual and predicted log views; a large residual marks an account for review.
    Every fifth id is ``held_out`` from training.
    """
    dataset = Dataset(spark, data_dir)
    model_folder = output_folder(spark, output)
    return accounts.predict_views(
        dataset.read("user_features"),
        dataset.read("initial_edges"),
        as_of_ms,
        model_folder,
        train,
    )


def language_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing languages from each user's neighbours.

    Returns one row per account whose language is unknown or, for every fifth id, masked to measure accuracy.
    """
    dataset = Dataset(spark, data_dir)
    return languages.infer_languages(
        dataset.read("user_features"), dataset.read("initial_edges")
    )


def user_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int = segments.NUM_SEGMENTS,
) -> DataFrame:
    """Cluster users into ``count`` segments by the volume and reach of their sent and received traffic.

    Returns one row per user with its four metrics and its ``segment``, numbered starting from the least active.
    The cluster centroids are saved.
    """
    return segments.segment_users(
        Dataset(spark, data_dir).read("initial_edges"),
        output_folder(spark, output),
        count,
    )


def user_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_ms: int = TRAINING_END_MS,
) -> DataFrame:
    """Compute user embeddings from the edges before the cutoff; nearby users in the graph get similar vectors.

    Each ``embedding`` is a 32-dimensional unit vector, so the dot product of two is their cosine similarity. The
    embeddings are published as a table.
    """
    edges = (
        Dataset(spark, data_dir).read("initial_edges").filter(col("event_ms") < cut_ms)
    )
    return publish_table(embeddings.embed_users(get_weighted_links(edges)), output)


def anomalous_senders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each sender for automated or abusive behaviour, and return its metrics and the main reason.

    Returns one row per sender in the history or the topic. ``anomaly_score`` measures how far volume, message rate
    and unanswered contacts exceed the baseline, and ``flagged`` marks senders for manual review.
    """
    dataset = Dataset(spark, data_dir)
    streamed_edges = decode_valid_edges(dataset.read("edge_messages"))
    sender_metrics = anomalies.compute_sender_metrics(
        dataset.read("initial_edges"), streamed_edges, dataset.read("user_features")
    )
    return anomalies.score_senders(sender_metrics, output_folder(spark, output))
