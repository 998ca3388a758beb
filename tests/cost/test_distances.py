"""Tests for the distance distribution of a graph whose hubs are large enough to serve as landmarks."""

import pytest

from tests.cost.network import materialize_links, run_with_metric
from tieweave.graph import reach


def test_hub_sketches_are_not_shuffled_to_every_neighbour(spark):
    hub_degree, user_count = 8200, 16_410
    pairs = [(2 + i, i % 2) for i in range(2 * hub_degree)] + [
        (2, 3),
        (user_count - 2, user_count - 1),
    ]
    pairs += [(user, user + 1) for user in range(2 * hub_degree + 1, user_count - 3)]
    links = materialize_links(spark, pairs).drop("weight")
    rows, shuffle_bytes = run_with_metric(
        spark, lambda: reach.distance_distribution(links, max_hops=5)
    )

    reachable_masks = [1 << user for user in range(user_count)]
    expected = []
    for _ in rows:
        previous_masks = list(reachable_masks)
        for src, dst in pairs:
            reachable_masks[src] |= previous_masks[dst]
            reachable_masks[dst] |= previous_masks[src]
        expected.append(sum(mask.bit_count() - 1 for mask in reachable_masks))
    assert len(rows) == 5 and [row.pairs_within for row in rows] == pytest.approx(
        expected, rel=0.07
    )
    assert shuffle_bytes < 400 * user_count
