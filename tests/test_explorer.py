"""Tests for the explorer and its graph view, using inputs small enough to verify by hand."""

import pytest

from tests.support import assert_rows
from tieweave.graph import neighbourhoods
from tieweave.operators import explorer, filters, lookups
from tieweave.plans.literals import create_literal_df
from tieweave.schemas import CONNECTIONS, EDGES, NODE_SELECTIONS, VIEW_FILTERS

FEATURE_SCHEMA = "user_id long, display_name string, lang string, view_count long, is_mature boolean, is_partner boolean"


@pytest.fixture
def stored(spark):
    """Return a factory that builds a connections table from ``(source_user, friend, strength)``, one batch per row."""
    return lambda *rows: create_literal_df(
        spark, [(*row, batch_id) for batch_id, row in enumerate(rows)], CONNECTIONS
    )


@pytest.fixture
def features(spark):
    return create_literal_df(
        spark,
        [(1, "", "en", 0, False, True), (2, "Ann", "EN", 5, None, False)],
        FEATURE_SCHEMA,
    )


@pytest.fixture
def edges(spark):
    return create_literal_df(
        spark,
        [(1, 3, 0, "gift", 5), (3, 3, 0, "gift", 0), (None, 4, 0, "chat", 0)],
        EDGES,
    )


def test_drawing_limit_counts_records_not_neighbours(stored):
    rows_at_limit = [(user, 100 + i, 1) for user in (1, 2) for i in range(30)]
    connections = stored(*rows_at_limit, (100, 1, 1), (100, 2, 7))
    limit_checks = explorer.check_drawing_limit(connections).filter("user_id < 3")
    assert_rows(limit_checks, [(1, 30, True, 30, True), (2, 31, False, 30, True)])
    assert_rows(
        explorer.build_ego_graphs(connections)
        .filter("user_id < 3")
        .groupBy("user_id")
        .count(),
        [(1, 31)],
    )


def test_grid_wraps_after_five_tiles(stored):
    records = lookups.get_user_records(
        stored(*((1, neighbour, 1) for neighbour in range(2, 7)), (9, 1, 4)), 1
    )
    expected = [(9, 0, 0), (2, 0, 1), (3, 0, 2), (4, 0, 3), (5, 0, 4), (6, 1, 0)]
    assert_rows(
        explorer.assign_grid_positions(records).select(
            "connected_to", "grid_row", "grid_col"
        ),
        expected,
    )


def test_star_layout_spaces_distinct_neighbours_evenly_around_centre(stored):
    nodes = explorer.build_ego_graphs(
        stored((1, 1, 1), (1, 2, 1), (2, 1, 5), (1, 3, 1), (4, 1, 1), (1, 5, 1))
    )
    actual = (
        explorer.with_star_layout(nodes)
        .filter("user_id = 1")
        .select("node_id", "has_edge", "x", "y")
    )
    assert_rows(
        actual,
        [
            (1, True, 0, 0),
            (2, True, 1, 0),
            (3, True, 0, 1),
            (4, True, -1, 0),
            (5, True, 0, -1),
        ],
    )


def test_highlight_uses_shortest_distance_up_to_two_hops(spark, stored):
    connections = stored(
        (1, 1, 1), (1, 2, 1), (3, 1, 1), (2, 3, 1), (4, 3, 1), (4, 5, 1)
    )
    actual = neighbourhoods.highlight(
        create_literal_df(spark, [(10, 1), (11, 99)], NODE_SELECTIONS), connections
    )
    assert_rows(actual, [(10, 1, 0), (10, 2, 1), (10, 3, 1), (10, 4, 2), (11, 99, 0)])


def test_cleared_selection_shows_all_nodes(spark, stored):
    actual = neighbourhoods.highlight(
        create_literal_df(spark, [(10, None)], NODE_SELECTIONS),
        stored((1, 2, 1), (3, 3, 1)),
    )
    assert_rows(actual, [(10, 1, None), (10, 2, None), (10, 3, None)])


@pytest.mark.parametrize(
    "item_type, name, values, visible",
    [
        ("node", "lang", ["en"], {1}),
        ("node", "view_count", ["0", "5"], {2}),
        ("node", "is_partner", ["false"], {1, 2, 3, 4}),
        ("edge", "coins", ["0", "5"], {1, 3}),
        ("edge", "kind", ["chat"], {4}),
    ],
)
def test_filter_ignores_falsy_values_and_shows_all_if_unmatched(
    spark, features, edges, item_type, name, values, visible
):
    actual = filters.compute_visibility(
        create_literal_df(spark, [(7, item_type, name, values)], VIEW_FILTERS),
        features,
        edges,
    )
    assert_rows(actual, [(7, node, node not in visible) for node in (1, 2, 3, 4)])


def test_visibility_with_filters_spanning_multiple_groups(
    spark, cluster_plans, features, edges
):
    filter_rows = [
        (filter_id, "node", "lang", [("en", "EN", "fr")[filter_id % 3]])
        for filter_id in range(900)
    ]
    visible = [{1}, {2}, {1, 2, 3, 4}]
    actual = filters.compute_visibility(
        create_literal_df(spark, filter_rows, VIEW_FILTERS), features, edges
    )
    assert_rows(
        actual,
        [
            (n, node, node not in visible[n % 3])
            for n in range(900)
            for node in (1, 2, 3, 4)
        ],
    )
