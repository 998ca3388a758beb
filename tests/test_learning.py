"""Tests for model quality on held-out data, data leakage and edge-case handling."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests import odd_rows
from tests.brute_force import pairwise_auc_score
from tests.support import collect_sorted_rows, sql_rows, write_dataset
from tieweave.jobs import models
from tieweave.jobs.common import TRAINING_END_MS
from tieweave.learning import anomalies
from tieweave.learning.linear import LinearModel, fit_logistic
from tieweave.plans.literals import create_literal_df
from tieweave.sources.dataset import Dataset, MissingTableError
from tieweave.sources.tables import VersionedTable


def split_pairs_by_first_edge(data_dir):
    """Split directed pairs into train and test sets by whether their first edge precedes the training cutoff."""
    query = "SELECT user_id_1, user_id_2, min(event_ms) FROM initial_edges WHERE user_id_1 <> user_id_2 GROUP BY ALL"
    first_edges = [row for row in sql_rows(data_dir, query) if row[2] is not None]
    train_pairs = {row[:2] for row in first_edges if row[2] < TRAINING_END_MS}
    return train_pairs, {row[:2] for row in first_edges} - train_pairs


def compute_auc(rows, label):
    return pairwise_auc_score(
        *(
            [row.probability for row in rows if row[label] is value]
            for value in (True, False)
        )
    )


def test_renewal_prediction(spark, medium_data, folder, logged):
    rows = models.connection_renewal_prediction(
        spark, medium_data, folder.path
    ).collect()
    expected_sql = f"""
        SELECT least(user_id_1, user_id_2), greatest(user_id_1, user_id_2),
            bool_or(event_ms - {TRAINING_END_MS} BETWEEN 0 AND 14 * 86400000 - 1)
        FROM initial_edges WHERE user_id_1 <> user_id_2 GROUP BY ALL HAVING min(event_ms) < {TRAINING_END_MS}
    """
    assert sorted(row[:3] for row in rows) == sorted(
        sql_rows(medium_data, expected_sql)
    )
    assert compute_auc(rows, "renewed") >= 0.75
    assert LinearModel.load(folder).weights and "AUC" in logged.text


def test_churn_prediction(spark, medium_data):
    rows = models.churn_prediction(spark, medium_data).collect()
    expected = sql_rows(
        medium_data, "SELECT user_id, user_id % 5 = 0, churned FROM user_features"
    )
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    assert compute_auc([row for row in rows if row.held_out], "churned") >= 0.7


def test_view_count_regression(spark, medium_data):
    rows = [
        row
        for row in models.view_count_regression(spark, medium_data).collect()
        if row.log_views is not None
    ]
    train_mean = np.mean([row.log_views for row in rows if not row.held_out])
    y_true, y_pred = np.array([row[2:] for row in rows if row.held_out]).T
    assert np.linalg.norm(y_true - y_pred) <= 0.9 * np.linalg.norm(y_true - train_mean)


def test_language_inference(spark, medium_data):
    rows = models.language_inference(spark, medium_data).collect()
    labelled = [row for row in rows if row.known_lang != "unknown"]
    num_correct = sum(row.predicted_lang == row.known_lang for row in labelled)
    assert num_correct - max(
        Counter(row.known_lang for row in labelled).values()
    ) >= 0.15 * len(labelled)
    assert not {None, "unknown"} & {row.predicted_lang for row in rows}


def test_recommendations_beat_popularity_baseline(spark, medium_data, logged):
    train_pairs, test_pairs = split_pairs_by_first_edge(medium_data)
    recs = defaultdict(list)
    for row in sorted(
        models.learned_recommendations(spark, medium_data).collect(),
        key=lambda row: row.list_rank,
    ):
        recs[row.user_id].append((-row.score, row.suggested_user))
    assert recs.keys() == {sender for sender, _ in train_pairs}
    assert all(entries == sorted(entries) for entries in recs.values())
    suggested = {
        (user, other)
        for user, entries in recs.items()
        for _, other in entries
        if other != user
    }
    assert len(suggested - train_pairs) == 10 * len(recs)

    in_degree = Counter(receiver for _, receiver in train_pairs)
    popular = sorted(in_degree, key=lambda user: (-in_degree[user], user))
    baseline = [
        [
            (user, other)
            for other in popular
            if other != user and (user, other) not in train_pairs
        ]
        for user in recs
    ]
    baseline_hits = sum(pair in test_pairs for pairs in baseline for pair in pairs[:10])
    assert len(suggested & test_pairs) > baseline_hits
    assert (
        f"{len(suggested & test_pairs)} hits" in logged.text
        and f"makes {baseline_hits}" in logged.text
    )


def test_segments_have_low_within_cluster_variance(spark, medium_data, folder):
    rows = np.array(models.user_segments(spark, medium_data, folder.path).collect())
    points = np.log1p(rows[:, 1:5])
    labels = rows[:, 5]
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        set(labels) == set(range(6))
        and (distances.argmin(axis=1) == labels).mean() >= 0.95
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert VersionedTable(folder).read().count() == 6


def test_embeddings_predict_new_links(spark, medium_data):
    vectors = {
        user: np.array(vector)
        for user, vector in models.user_embeddings(spark, medium_data).collect()
    }
    train_pairs, test_pairs = split_pairs_by_first_edge(medium_data)
    matrix = np.array(list(vectors.values()))
    assert vectors.keys() == {user for pair in train_pairs for user in pair}
    assert matrix.shape[1] == 32 and np.allclose(np.linalg.norm(matrix, axis=1), 1)
    scores = [
        vectors[a] @ vectors[b]
        for a, b in test_pairs
        if (b, a) not in train_pairs and a in vectors and b in vectors
    ]
    assert (
        pairwise_auc_score(scores, (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)])
        >= 0.65
    )


def test_synthetic_abusers_have_highest_anomaly_scores(spark, medium_data, folder):
    # Synthetic senders: one spams many receivers, the other floods a single receiver.
    spam = [
        (-10, 7_000_000 + step, TRAINING_END_MS + 50 * step) for step in range(2000)
    ]
    flood = [(-11, 7929, TRAINING_END_MS + 20 * step) for step in range(2000)]
    data = Dataset(spark, medium_data)
    streamed_df = create_literal_df(
        spark, spam + flood, "user_id_1 long, user_id_2 long, event_ms long"
    )
    metrics_df = anomalies.compute_sender_metrics(
        data.read("initial_edges"), streamed_df, data.read("user_features")
    )
    ranked = (
        anomalies.score_senders(metrics_df, folder)
        .orderBy(desc("anomaly_score"))
        .collect()
    )
    assert {row.user_id for row in ranked[:2]} == {-10, -11} and ranked[1].flagged
    assert next(row.main_reason for row in ranked if row.user_id == -11) == "rapid_fire"
    assert sum(row.flagged for row in ranked) < 0.05 * len(ranked)


def test_low_rate_periodic_sender_is_flagged(spark, medium_data, folder):
    # Synthetic bot that sends one message per hour.
    hourly_edges = [
        (-12, 7929, TRAINING_END_MS + 3_600_000 * hour + hour % 7)
        for hour in range(100)
    ]
    data = Dataset(spark, medium_data)
    streamed_df = create_literal_df(
        spark, hourly_edges, "user_id_1 long, user_id_2 long, event_ms long"
    )
    metrics_df = anomalies.compute_sender_metrics(
        data.read("initial_edges"), streamed_df, data.read("user_features")
    )
    flagged = (
        anomalies.score_senders(metrics_df, folder)
        .filter("flagged AND main_reason = 'clockwork'")
        .collect()
    )
    assert -12 in {row.user_id for row in flagged} and len(flagged) < 5


@pytest.mark.parametrize(
    "job, column, value, shown",
    [
        (models.language_inference, 2, "xx", "known_lang"),
        (models.view_count_regression, 3, -4, "log_views"),
        (models.churn_prediction, 9, True, "churned"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_data, tmp_path, job, column, value, shown
):
    tables = odd_rows.generate_tables()
    tables["user_features"] = [
        (*row[:column], value, *row[column + 1 :]) if row[0] % 5 == 0 else row
        for row in tables["user_features"]
    ]
    assert_same_predictions(
        job(spark, odd_data).drop(shown),
        job(spark, write_dataset(tmp_path, **tables)).drop(shown),
    )


@pytest.mark.parametrize(
    "job",
    [
        models.connection_renewal_prediction,
        models.learned_recommendations,
        models.user_embeddings,
    ],
)
def test_future_edges_do_not_leak_into_predictions(spark, odd_data, tmp_path, job):
    edges = [
        row
        for row in odd_rows.generate_tables()["initial_edges"]
        if row[2] is not None and row[2] < TRAINING_END_MS
    ]
    train_dir = write_dataset(tmp_path, initial_edges=edges)
    assert_same_predictions(
        job(spark, odd_data).drop("renewed"), job(spark, train_dir).drop("renewed")
    )


def assert_same_predictions(left_df, right_df):
    left_rows = collect_sorted_rows(left_df)
    assert left_rows
    for left_row, right_row in zip(
        left_rows, collect_sorted_rows(right_df), strict=True
    ):
        assert None not in left_row
        assert all(
            left == pytest.approx(right, abs=1e-6)
            for left, right in zip(left_row, right_row)
        )


@pytest.mark.parametrize(
    "job, label",
    [
        (models.churn_prediction, "churned"),
        (models.view_count_regression, "log_views"),
        (models.connection_renewal_prediction, "renewed"),
    ],
)
def test_saved_model_scores_without_retraining(spark, odd_data, folder, job, label):
    with pytest.raises(MissingTableError):
        job(spark, odd_data, folder.path, train=False)
    predictions_df = job(spark, odd_data, folder.path).drop(label)
    assert_same_predictions(
        predictions_df, job(spark, odd_data, folder.path, train=False).drop(label)
    )
    assert len(VersionedTable(folder).versions()) == 1


@pytest.mark.parametrize(
    "job, prediction",
    [(models.user_segments, "segment"), (models.anomalous_senders, "anomaly_score")],
)
def test_edge_case_rows_yield_one_finite_prediction_per_user(
    spark, odd_data, job, prediction
):
    rows = job(spark, odd_data).collect()
    assert len({row.user_id for row in rows}) == len(rows) > 40
    assert all(math.isfinite(row[prediction]) for row in rows)


def test_single_class_training_predicts_smoothed_base_rate(spark, folder):
    train_df = create_literal_df(
        spark, [(1.0, True), (2.0, True), (3.0, None)], "size double, outcome boolean"
    )
    fit_logistic(train_df, ["size"], "outcome").save(folder)
    assert train_df.select(LinearModel.load(folder).probability()).first()[
        0
    ] == pytest.approx(0.75)
