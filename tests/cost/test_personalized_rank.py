"""Tests for personalized PageRank across multiple blocks."""

import pytest

from tests import brute_force
from tests.cost.network import ARC_COUNT, GRAPH, materialize_links, run_with_metric
from tieweave.graph import ranking
from tieweave.plans.literals import create_literal_df


def test_scores_are_within_tolerance_with_bounded_shuffle(spark, small_blocks):
    links = materialize_links(spark).drop("weight")
    sources = [max(GRAPH, key=lambda u: len(GRAPH[u])), *sorted(GRAPH)[:3]]
    sources_df = create_literal_df(spark, zip(sources), "centre_id long")
    rows, shuffle_bytes = run_with_metric(
        spark, lambda: ranking.personalized_rank(links, sources_df)
    )
    for source in sources:
        expected = brute_force.walk_shares(
            [(user, other, 1) for user in GRAPH for other in GRAPH[user]], source
        )
        scores = {
            user: score for row_source, user, score in rows if row_source == source
        }
        assert scores == pytest.approx(
            {user: expected[user] for user in scores}, abs=1e-4
        )
        assert (
            {u for u in expected if expected[u] >= 0.0011}
            <= set(scores)
            <= {u for u in expected if expected[u] >= 0.0009}
        )
    assert len({row[:2] for row in rows}) == len(rows)
    assert shuffle_bytes < 200 * ARC_COUNT
