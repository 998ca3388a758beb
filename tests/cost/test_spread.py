"""Tests for the cost of earliest-arrival traversal in a temporal graph."""

from tests.support import assert_rows
from tieweave.graph import frontier, paths
from tieweave.plans.literals import create_literal_df


def test_edges_are_relaxed_at_most_once_when_arrival_time_keeps_improving(
    spark, monkeypatch
):
    original_lower_to = frontier.Frontier.lower_to
    candidate_counts = []

    def lower_to_spy(self, candidates):
        candidate_counts.append(candidates.count())
        original_lower_to(self, candidates)

    monkeypatch.setattr(frontier.Frontier, "lower_to", lower_to_spy)
    path_edges = [(0, 9, 30), (0, 1, 1), (1, 9, 20), (1, 2, 2), (2, 9, 10), (9, 0, 40)]
    leaf_edges = [(9, 100 + time, time) for time in range(5, 60)]
    edges = create_literal_df(
        spark, path_edges + leaf_edges, "user_id_1 long, user_id_2 long, event_ms long"
    )
    actual = paths.earliest_arrivals(
        edges, create_literal_df(spark, [(0,)], "centre_id long")
    )
    path_arrivals = [(0, 0, None, None), (0, 1, 1, 0), (0, 2, 2, 1), (0, 9, 10, 2)]
    assert_rows(
        actual, path_arrivals + [(0, 100 + time, time, 9) for time in range(11, 60)]
    )
    assert sum(candidate_counts) <= len(path_edges + leaf_edges)
