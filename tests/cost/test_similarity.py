"""Tests for early pruning of dissimilar user pairs."""

from itertools import combinations

from tests.cost.network import ARC_COUNT, GRAPH, materialize_links, run_with_metric
from tieweave.graph import similarity


def test_low_overlap_pairs_are_pruned_before_comparing_neighbours(spark):
    links = materialize_links(spark).drop("weight")
    rows, shuffle_records = run_with_metric(
        spark, lambda: similarity.similar_users(links), "shuffleWriteRecords"
    )
    pairs = (
        (a, b, len(GRAPH[a] & GRAPH[b])) for a, b in combinations(sorted(GRAPH), 2)
    )
    expected = [
        (a, b, n) for a, b, n in pairs if n >= 5 and 2 * n >= len(GRAPH[a] | GRAPH[b])
    ]
    assert expected and sorted(row[:3] for row in rows) == expected
    assert shuffle_records < 10 * ARC_COUNT
