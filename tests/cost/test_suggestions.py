"""Tests that friend suggestions are computed in tasks of bounded size."""

import random
from collections import Counter

import pytest

from tests import brute_force
from tests.cost.network import (
    ARC_COUNT,
    GRAPH,
    PAIRS,
    materialize_links,
    run_with_metric,
)
from tests.support import assert_rows, write_dataset
from tieweave.graph import suggestions
from tieweave.jobs import graph as graph_jobs
from tieweave.operators.edges import compute_degrees
from tieweave.plans.literals import create_literal_df


def expected_top_suggestions(graph=GRAPH):
    for user, friends in graph.items():
        counts = Counter(
            other
            for friend in friends
            for other in graph[friend]
            if other != user and other not in friends
        )
        top_candidates = sorted(counts, key=lambda other: (-counts[other], other))[:10]
        yield from (
            (user, other, counts[other], rank)
            for rank, other in enumerate(top_candidates, 1)
        )


def test_pairs_are_counted_without_being_shuffled(spark):
    links = materialize_links(spark).drop("weight")
    rows, shuffle_records = run_with_metric(
        spark, lambda: suggestions.friend_suggestions(links), "shuffleWriteRecords"
    )
    assert sorted(rows) == sorted(expected_top_suggestions())
    assert shuffle_records < 12 * ARC_COUNT


def test_task_count_scales_with_pairs_and_hub_is_split_across_tasks(spark, monkeypatch):
    for name, limit in (
        ("_PAIRS_PER_TASK", 10_000),
        ("_PAIRS_PER_PART", 300),
        ("_LIST_LENGTH", 20),
    ):
        monkeypatch.setattr(suggestions, name, limit)
    links = materialize_links(spark).drop("weight")
    pairs = suggestions.generate_candidates(
        links, 10, condense=lambda df: df.selectExpr("*", "spark_partition_id() task")
    )
    pairs_per_task = dict(pairs.groupBy("task").count().collect())
    assert len(pairs_per_task) > 16 and max(pairs_per_task.values()) < 15_000

    candidates = pairs.filter("NOT is_linked").selectExpr(
        "part",
        "user_id",
        "other AS suggested_user",
        "walked_routes + shared_hubs AS common",
    )
    assert sorted(
        suggestions.select_top_candidates(
            candidates, ["user_id"], "common", 10
        ).collect()
    ) == sorted(expected_top_suggestions())


def generate_multi_hub_pairs():
    """Generate synthetic edges in which each of 600 users follows 7 of 14 hubs."""
    rng = random.Random(3)
    return [
        (follower, hub)
        for follower in range(100, 700)
        for hub in rng.sample(range(14), 7)
    ]


def test_pairs_per_task_are_bounded_when_users_follow_many_hubs(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "_PAIRS_PER_TASK", 40_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    edges = generate_multi_hub_pairs()
    pairs = suggestions.generate_candidates(
        materialize_links(spark, edges).drop("weight"),
        10,
        circle_cost=1,
        condense=lambda df: df.selectExpr("*", "spark_partition_id() task"),
    )
    assert max(dict(pairs.groupBy("task").count().collect()).values()) < 40_000

    candidates = pairs.filter("NOT is_linked").selectExpr(
        "part",
        "user_id",
        "other AS suggested_user",
        "walked_routes + shared_hubs AS common",
    )
    actual = suggestions.select_top_candidates(
        candidates, ["user_id"], "common", 10
    ).collect()
    assert sorted(actual) == sorted(
        expected_top_suggestions(brute_force.neighbours_of(edges))
    )


@pytest.mark.parametrize("circle_cost, bytes_per_arc", [(64, 180), (8, 290)])
def test_shuffle_bytes_per_arc_are_bounded(
    spark, monkeypatch, circle_cost, bytes_per_arc
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    links = materialize_links(spark).drop("weight")
    rows, shuffle_bytes = run_with_metric(
        spark, lambda: suggestions.friend_suggestions(links, circle_cost=circle_cost)
    )
    assert sorted(rows) == sorted(expected_top_suggestions())
    assert shuffle_bytes / ARC_COUNT < bytes_per_arc


def test_candidates_include_common_neighbour_counts_and_link_pair_and_user_attributes(
    spark, cluster_plans, monkeypatch
):
    monkeypatch.setattr(suggestions, "_LIST_LENGTH", 20)
    edges = [*PAIRS[:600], *PAIRS[-400:-300]]
    graph = brute_force.neighbours_of(edges)
    links = materialize_links(spark, edges)
    weights = Counter(frozenset(pair) for pair in edges)
    flagged_pairs = list(zip(sorted(graph), sorted(graph)[1:]))
    pair_attrs = create_literal_df(
        spark, flagged_pairs, "user_a long, user_b long"
    ).selectExpr("*", "true AS is_noted")
    user_attrs = compute_degrees(links).selectExpr("user_id", "-degree AS preference")

    pairs = suggestions.generate_candidates(
        links, 3, user_attrs, circle_cost=4, notes=pair_attrs
    ).collect()
    assert sum(pair.is_linked for pair in pairs) == 2 * len(weights)
    assert any(
        pair.shared_hubs > 1 and not (pair.walked_routes or pair.is_linked)
        for pair in pairs
    )
    for pair in pairs:
        endpoints = pair.user_id, pair.other
        assert pair.walked_routes + pair.shared_hubs == len(
            graph[pair.user_id] & graph[pair.other]
        )
        assert (pair.is_linked, pair.weight) == (
            frozenset(endpoints) in weights,
            weights.get(frozenset(endpoints)),
        )
        assert bool(pair.is_noted) == (tuple(sorted(endpoints)) in flagged_pairs)
        assert (pair.preference, pair.other_preference) == tuple(
            -len(graph[user]) for user in endpoints
        )


def test_suggestions_ignore_null_endpoints_self_loops_and_duplicate_edges(
    spark, tmp_path
):
    edges = [
        (1, 2),
        (1, 2),
        (2, 1),
        (2, -3),
        (2, 2),
        (4, 4),
        (1, None),
        (None, 5),
        (None, None),
        (6, 7),
    ]
    data_dir = write_dataset(tmp_path, initial_edges=edges)
    assert_rows(
        graph_jobs.friend_suggestions(spark, data_dir), [(1, -3, 1, 1), (-3, 1, 1, 1)]
    )
