"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import desc, expr

from tests import brute_force
from tests.support import collect_sorted_rows, sql_rows
from tieweave.functions.time import DAY_MS
from tieweave.jobs import analytics, sql
from tieweave.operators import explorer, sketches
from tieweave.sources.dataset import Dataset


def test_active_users_match_exact_counts_on_edge_case_data(spark, odd_data):
    users_by_day = defaultdict(set)
    for *endpoints, event_ms in sql_rows(
        odd_data, "SELECT user_id_1, user_id_2, event_ms FROM initial_edges"
    ):
        if event_ms is not None and endpoints != [None, None]:
            users_by_day[event_ms // DAY_MS] |= set(endpoints) - {None}
    weekly_users = {
        day: set().union(*(users_by_day.get(day - lag, ()) for lag in range(7)))
        for day in users_by_day
    }
    expected = sorted(
        (day, len(users), len(weekly_users[day])) for day, users in users_by_day.items()
    )
    assert (
        collect_sorted_rows(analytics.approx_active_users(spark, odd_data)) == expected
    )


def test_stored_sketches_support_custom_date_range(spark, odd_data, folder):
    analytics.approx_active_users(spark, odd_data, folder.path)
    query = f"SELECT user_id_1, user_id_2 FROM initial_edges WHERE event_ms // {DAY_MS} BETWEEN 20130 AND 20140"
    users = {user for endpoints in sql_rows(odd_data, query) for user in endpoints} - {
        None
    }
    assert collect_sorted_rows(
        analytics.active_users_between(spark, folder.path, 20130, 20140)
    ) == [(len(users),)]


def test_high_cardinality_sketches_merge_and_ignore_duplicates(spark):
    edges = spark.range(300_000).selectExpr(
        "id % 100000 AS user_id_1",
        "0L AS user_id_2",
        f"id div 30000 * {DAY_MS} AS event_ms",
    )
    daily_sketches = sketches.build_daily_user_sketches(edges)
    estimates = collect_sorted_rows(sketches.estimate_active_users(daily_sketches))
    for day, daily_users, weekly_users in estimates:
        assert (daily_users, weekly_users) == pytest.approx(
            (30_000, min(30_000 * (day + 1), 100_000)), rel=0.05
        )
    assert sketches.estimate_users_between(
        daily_sketches, 1, 2
    ).first().users == pytest.approx(60_000, rel=0.05)
    duplicated_edges = edges.unionByName(edges.filter("user_id_1 < 500")).repartition(7)
    assert (
        collect_sorted_rows(
            sketches.estimate_active_users(
                sketches.build_daily_user_sketches(duplicated_edges)
            )
        )
        == estimates
    )


@pytest.mark.parametrize("dataset", ["odd_data", "medium_data"])
def test_strength_percentiles_are_within_rank_tolerance(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    query = f"""
        SELECT coalesce(lang, 'unknown'), list(connection_strength ORDER BY connection_strength)
        FROM ({sql.load_statement("connection_strength")}) LEFT JOIN user_languages ON user_id = source_user
        GROUP BY ALL
    """
    strengths = dict(sql_rows(data_dir, sql.prepend_shared_ctes(query)))
    actual = collect_sorted_rows(analytics.approx_strength_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (lang, pct) for lang in sorted(strengths) for pct in (50, 90, 95, 99)
    ]
    for lang, pct, pair_count, strength in actual:
        min_rank = bisect_left(strengths[lang], strength) + 1
        max_rank = bisect_right(strengths[lang], strength)
        tolerance = 0.001 * pair_count + 1
        assert pair_count == len(strengths[lang]) and min_rank <= max_rank
        assert min_rank - tolerance <= pair_count * pct / 100 <= max_rank + tolerance


@pytest.mark.parametrize("dataset", ["odd_data", "medium_data"])
def test_neighbour_sample_is_valid_and_deterministic(spark, request, dataset):
    connections = Dataset(spark, request.getfixturevalue(dataset)).read(
        "stored_connections"
    )
    graph = brute_force.neighbours_of(
        row[:2] for row in connections.filter("source_user <> friend").collect()
    )
    actual = collect_sorted_rows(explorer.sample_neighbours(connections))
    sampled = defaultdict(set)
    for user, neighbour, degree in actual:
        assert neighbour in graph[user] - sampled[user] and degree == len(graph[user])
        sampled[user].add(neighbour)
    assert all(
        len(sampled[user]) == min(30, len(neighbours))
        for user, neighbours in graph.items()
    )
    assert (
        collect_sorted_rows(
            explorer.sample_neighbours(
                connections.orderBy(desc("friend")).repartition(3)
            )
        )
        == actual
    )


def test_neighbour_sample_is_not_biased_by_id_or_strength(spark):
    connections = spark.range(20_000).selectExpr(
        "-1 - id % 100 AS source_user",
        "id AS friend",
        "explode(sequence(0, id div 5000)) AS connection_strength",
    )
    sampled = explorer.sample_neighbours(connections).filter("user_id < 0")
    quartile_counts = [
        row["count"]
        for row in sampled.groupBy(expr("connected_to div 5000")).count().collect()
    ]
    assert quartile_counts == pytest.approx([750] * 4, rel=0.12)
