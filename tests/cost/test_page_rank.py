"""Tests for PageRank across multiple blocks."""

import pytest

from tests import brute_force
from tests.cost.network import ARC_COUNT, PAIRS, create_edges_df, run_with_metric
from tieweave.graph import ranking


def test_iterations_avoid_per_arc_shuffle_and_include_source_and_sink_nodes(
    spark, small_blocks
):
    hub, other = PAIRS[-1][1], PAIRS[50][0]
    pairs = [
        *PAIRS,
        *((-2000 - n, (hub, other)[n % 2]) for n in range(20)),
        (hub, -3000),
        (other, -3001),
    ]
    edges = create_edges_df(spark, pairs)
    rows, shuffle_records = run_with_metric(
        spark, lambda: ranking.page_rank(edges), "shuffleWriteRecords"
    )
    expected = brute_force.walk_shares([(*pair, 1) for pair in pairs])
    assert len(rows) == len(expected) and dict(rows) == pytest.approx(
        expected, rel=1e-3
    )
    assert shuffle_records < 4 * ARC_COUNT
