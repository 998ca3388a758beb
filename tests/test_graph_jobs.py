"""End-to-end tests comparing graph jobs that have no reference SQL with brute-force implementations."""

import random
from collections import Counter

import pytest

from tests import brute_force
from tests.support import assert_rows, write_dataset
from tieweave.jobs import graph, serving


def generate_edges():
    rng = random.Random(1)
    pairs = [
        (user, user // 8 * 8 + rng.randrange(8)) for user in range(64) for _ in range(4)
    ]
    pairs += [(rng.randrange(56), rng.randrange(56)) for _ in range(20)]
    return [(*pair, rng.randrange(-5, 25)) for pair in pairs if pair[0] != pair[1]]


EDGES = generate_edges()
PAIRS = [edge[:2] for edge in EDGES]
GRAPH = brute_force.neighbours_of(PAIRS)
LINKS = [
    (*link, weight)
    for link, weight in Counter(tuple(sorted(pair)) for pair in PAIRS).items()
]
CENTRES = (0, 17, 999)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_dataset(
        tmp_path_factory.mktemp("circles"),
        initial_edges=[*EDGES, (None, 1, 0)],
        stored_connections=[(0, user, 1, 0) for user in range(1, 41)],
        node_selections=list(enumerate([*CENTRES, 0, None])),
    )
    return lambda job: job(spark, data_dir)


def test_strong_components(run):
    assert_rows(
        run(graph.strong_components),
        brute_force.components(brute_force.neighbours_of(PAIRS, directed=True)),
    )


def test_core_numbers(run):
    assert_rows(
        run(graph.core_numbers).drop("degree"),
        brute_force.personalized_page_rank(GRAPH).items(),
    )


def test_influence_rank(run):
    expected = brute_force.walk_shares([(*pair, 1) for pair in PAIRS])
    assert dict(run(graph.influence_rank).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_personalized_rank(run):
    edges = [(user, neighbour, 1) for user in GRAPH for neighbour in GRAPH[user]]
    expected = {c: brute_force.walk_shares(edges, c) for c in CENTRES[:2]}
    actual = run(graph.personalized_rank).collect()
    assert {row.centre_id for row in actual} == expected.keys()
    assert all(
        score == pytest.approx(expected[centre][user], abs=1e-4)
        for centre, user, score in actual
    )


def test_approx_reach_distance_and_betweenness(run):
    hop_counts = {
        user: Counter(brute_force.bfs_distances(GRAPH, user).values()) for user in GRAPH
    }
    reach = {user: counts[1] + counts[2] for user, counts in hop_counts.items()}
    assert dict(
        run(graph.approx_two_hop_reach).drop("degree").collect()
    ) == pytest.approx(reach, abs=1)
    pairs_within_two_hops = (
        run(graph.approx_distance_distribution).filter("hops = 2").first().pairs_within
    )
    assert pairs_within_two_hops == pytest.approx(sum(reach.values()), rel=0.05)
    assert dict(run(graph.approx_bridge_users).collect()) == pytest.approx(
        brute_force.betweenness(GRAPH), abs=0.03
    )


def test_community_map_includes_all_levels_with_sizes_and_parents(run):
    rows = run(graph.modularity_communities).collect()
    community = {(row.level, row.user_id): row.community_id for row in rows}
    sizes = Counter((row.level, row.community_id) for row in rows)
    assert max(row.modularity for row in rows) >= 0.98 * brute_force.modularity(
        LINKS, {u: u // 8 for u in GRAPH}
    )

    link_counts, strengths = Counter(), Counter()
    for level in {row.level for row in rows}:
        for src, dst, weight in LINKS:
            key = (level, *sorted([community[level, src], community[level, dst]]))
            link_counts[key] += 1
            strengths[key] += weight
    expected = [
        (
            level,
            *endpoints,
            link_counts[level, *endpoints],
            strength,
            *(sizes[level, node] for node in endpoints),
        )
        + tuple(community.get((level + 1, node)) for node in endpoints)
        for (level, *endpoints), strength in strengths.items()
    ]
    assert_rows(run(graph.community_map), expected)


def test_neighbour_sample_has_expected_size_and_is_deterministic(run):
    sample = sorted(run(serving.drawable_neighbour_sample).collect())
    assert Counter(row.user_id for row in sample) == {
        0: 30,
        **dict.fromkeys(range(1, 41), 1),
    }
    assert sorted(run(serving.drawable_neighbour_sample).collect()) == sample


def test_backbone_matches_kruskal_maximum_spanning_forest(run):
    components = {user: {user} for user in GRAPH}
    forest_edges = []
    for src, dst, weight in sorted(LINKS, key=lambda link: (-link[2], link[:2])):
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
            forest_edges.append((src, dst, weight))
    assert_rows(run(graph.network_backbone), forest_edges)


def test_information_spread_matches_chronological_edge_replay(run):
    expected = []
    for centre in CENTRES:
        reached = {centre: (None, None)}
        for event_ms, sender, receiver in sorted(
            (event_ms, *pair) for *pair, event_ms in EDGES
        ):
            if sender == centre or (
                sender in reached and reached[sender][0] < event_ms
            ):
                reached.setdefault(receiver, (event_ms, sender))
        expected += [(centre, user, *arrival) for user, arrival in reached.items()]
    assert_rows(run(graph.information_spread), expected)
