"""Tests for modularity optimisation sweeps across multiple blocks."""

from itertools import combinations

from tests.cost.network import materialize_links, run_with_metric
from tieweave.graph import blocks, communities


def test_sweeps_avoid_per_arc_shuffle_and_are_independent_of_block_size(
    spark, monkeypatch
):
    pairs = [
        pair
        for start in range(0, 240, 60)
        for pair in combinations(range(start, start + 60), 2)
    ]
    pairs += [(-1, user) for user in range(240)]
    links = materialize_links(spark, pairs)

    def move_nodes():
        return communities._move_nodes(
            links, communities._nodes(links, len(pairs)), len(pairs)
        )

    single_block_rows = sorted(move_nodes().collect())
    monkeypatch.setattr(blocks, "_MOST_ARCS", 5000)
    rows, shuffle_records = run_with_metric(spark, move_nodes, "shuffleWriteRecords")
    assert sorted(rows) == single_block_rows and len(rows) == 241
    assert shuffle_records < 6 * len(pairs)
