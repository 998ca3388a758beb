"""Tests for k-core decomposition across multiple blocks."""

from itertools import combinations, pairwise

from tests import brute_force
from tests.cost.network import GRAPH, materialize_links, run_with_metric
from tests.support import assert_rows
from tieweave.graph import blocks, cores


def test_core_numbers_keep_driver_result_size_small(spark, small_blocks):
    links = materialize_links(spark).drop("weight")
    rows, result_bytes = run_with_metric(
        spark, lambda: cores.core_numbers(links), "resultSize"
    )
    assert sorted(rows) == sorted(
        (u, len(GRAPH[u]), core)
        for u, core in brute_force.personalized_page_rank(GRAPH).items()
    )
    assert result_bytes < 1_800_000


def test_core_numbers_converge_on_lollipop_graph_after_multi_block_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "_MOST_ARCS", 250)
    monkeypatch.setattr(cores, "_ARCS_PER_CHANGE", 1)
    pairs = [*combinations(range(20), 2), *pairwise(range(19, 30))]
    actual = cores.core_numbers(materialize_links(spark, pairs).drop("weight"))
    assert_rows(
        actual.drop("degree"),
        brute_force.personalized_page_rank(brute_force.neighbours_of(pairs)).items(),
    )
