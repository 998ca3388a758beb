"""Tests that compare graph algorithms with brute-force results on hubs, chains, cliques and disconnected components."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests import brute_force
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows
from tieweave.functions.time import MAX_BIGINT, MIN_BIGINT
from tieweave.graph import (
    betweenness,
    communities,
    components,
    cores,
    ranking,
    reach,
    similarity,
    suggestions,
)
from tieweave.graph.adjacency import Adjacency
from tieweave.operators.edges import (
    expand_by_endpoint,
    get_distinct_links,
    get_weighted_links,
)
from tieweave.plans.literals import create_literal_df

EDGE_SCHEMA = "user_id_1 long, user_id_2 long"
HUBS = (0, -7, MAX_BIGINT, 900)


def generate_edge_case_arcs():
    rng = random.Random(3)
    users = range(1, 161)
    arcs = [
        (user, hub)
        for user in users
        for i, hub in enumerate(HUBS)
        if rng.random() < 0.7 - i / 8
    ]
    arcs += [
        (user, user // 10 * 10 + rng.randrange(10))
        for user in range(10, 160)
        for _ in range(2)
    ]
    arcs += [(0, 5), (0, -7), (900, 33), *pairwise([1, *range(300, 309)])]
    arcs += [
        *combinations(range(400, 406), 2),
        (405, 400),
        (MIN_BIGINT, 500),
        (500, MIN_BIGINT),
        (600, 601),
    ]
    return [arc for arc in arcs if arc[0] != arc[1]]


ARCS = generate_edge_case_arcs()
GRAPH = brute_force.neighbours_of(ARCS)


@pytest.fixture(scope="module")
def edges(spark):
    return create_literal_df(spark, [*ARCS, (1, 1), (None, 2), (3, None)], EDGE_SCHEMA)


@pytest.fixture(scope="module")
def links(edges):
    return get_distinct_links(edges)


def test_hub_arcs_are_spread_across_partitions_without_reshuffle(spark):
    star = spark.range(1, 4001).selectExpr("0L AS user_a", "id AS user_b")
    with Adjacency(expand_by_endpoint(star)) as adjacency:
        partition_ids = adjacency.send(
            create_literal_df(spark, [(0,)], "user_id long")
        ).select(spark_partition_id())
        rows_per_partition = Counter(partition_ids.collect())
        plan_above_cache = get_physical_plan(partition_ids).partition(
            "InMemoryTableScan"
        )[0]
    assert (
        rows_per_partition.total() == 4000 and max(rows_per_partition.values()) < 2400
    )
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_long_chain_is_single_component(spark):
    chain = spark.range(3000).selectExpr("id AS user_id_1", "id + 1 AS user_id_2")
    assert_rows(
        components.connected_components(chain),
        [(user, 0, 3001) for user in range(3001)],
    )


def test_strongly_connected_components(spark):
    cycles = [
        (start + step, start + (step + 1) % 3)
        for start in range(700, 718, 3)
        for step in range(3)
    ]
    arcs = [*ARCS, *cycles, *pairwise(range(700, 718, 3)), (717, 0), (800, 800)]
    actual = components.strong_components(
        create_literal_df(spark, [*arcs, (None, 801)], EDGE_SCHEMA)
    )
    assert_rows(
        actual, brute_force.components(brute_force.neighbours_of(arcs, directed=True))
    )


def test_core_numbers(links):
    expected = [
        (user, len(GRAPH[user]), core)
        for user, core in brute_force.personalized_page_rank(GRAPH).items()
    ]
    assert_rows(cores.core_numbers(links), expected)


def test_page_rank_is_within_tolerance(edges):
    scores = dict(ranking.page_rank(edges).collect())
    assert scores == pytest.approx(
        brute_force.walk_shares([(*arc, 1) for arc in ARCS]), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_personalized_rank_is_within_tolerance(spark, links):
    centres = [0, 308, 600, 12_345]
    actual = ranking.personalized_rank(
        links, create_literal_df(spark, zip(centres), "centre_id long")
    ).collect()
    assert {row.centre_id for row in actual} == {0, 308, 600}
    for centre in centres[:3]:
        expected = brute_force.walk_shares(
            [(user, neighbour, 1) for user in GRAPH for neighbour in GRAPH[user]],
            centre,
        )
        scores = {
            user: score for centre_id, user, score in actual if centre_id == centre
        }
        assert scores == pytest.approx(
            {user: expected[user] for user in scores}, abs=1e-4
        )
        assert (
            {u for u in expected if expected[u] >= 0.0011}
            <= set(scores)
            <= {u for u in expected if expected[u] >= 0.0009}
        )


def test_personalized_rank_handles_multiple_batches_of_centres(spark, links):
    centres = sorted(GRAPH)[::9]
    actual = ranking.personalized_rank(
        links, create_literal_df(spark, zip(centres), "centre_id long")
    ).collect()
    arcs = [(user, neighbour, 1) for user in GRAPH for neighbour in GRAPH[user]]
    expected = {centre: brute_force.walk_shares(arcs, centre) for centre in centres}
    assert len(centres) > 16 and {row.centre_id for row in actual} == set(centres)
    assert all(
        score == pytest.approx(expected[centre][user], abs=1e-4)
        for centre, user, score in actual
    )


@pytest.mark.parametrize("damping, tolerance", [(1.0, 1e-3), (0.0, 1e-3), (0.85, 0.0)])
def test_page_rank_rejects_invalid_damping_or_tolerance(edges, damping, tolerance):
    with pytest.raises(ValueError, match="damping"):
        ranking.page_rank(edges, damping, tolerance)


def test_adjacency_survives_cache_eviction_and_restores_session_conf(spark, links):
    original_conf = dict(spark.conf.getAll)
    with Adjacency(expand_by_endpoint(links)) as adjacency:
        hub = create_literal_df(spark, [(0,)], "user_id long")
        assert_rows(adjacency.send(hub).select("user_id"), zip(GRAPH[0]))
        spark.catalog.clearCache()
        assert_rows(adjacency.send(hub).select("user_id"), zip(GRAPH[0]))
    assert dict(spark.conf.getAll) == original_conf


@pytest.mark.parametrize("circle_cost", [1, 8, 1000])
def test_suggestions_are_exact_regardless_of_hub_selection(
    cluster_plans, links, circle_cost
):
    expected = []
    for user, neighbours in GRAPH.items():
        scored = sorted(
            (-len(neighbours & GRAPH[candidate]), candidate)
            for candidate in GRAPH.keys() - neighbours - {user}
        )
        expected += [
            (user, candidate, -score, rank)
            for rank, (score, candidate) in enumerate(scored[:10], 1)
            if score
        ]
    assert_rows(
        suggestions.friend_suggestions(links, circle_cost=circle_cost), expected
    )


def test_candidate_generation_avoids_all_pairs_of_hub_neighbours(spark):
    user_count = 3000
    links = spark.range(3, 3 + user_count).selectExpr(
        "explode(array(0L, 1L, 2L)) AS user_a", "id AS user_b"
    )
    assert suggestions.generate_candidates(links, 10).count() < 25 * user_count


def test_candidate_count_scales_linearly_with_users_sharing_twenty_hubs(spark):
    def count_candidates(user_count):
        hub_expr = "explode(array_distinct(transform(sequence(1, 3), choice -> pmod(xxhash64(id, choice), 20)))) AS user_a"
        return suggestions.generate_candidates(
            spark.range(20, 20 + user_count).selectExpr(hub_expr, "id AS user_b"), 10
        ).count()

    assert count_candidates(12_000) < 4.5 * count_candidates(3000)


@pytest.mark.parametrize("min_jaccard, min_common", [(0.5, 5), (0.3, 3), (1.0, 1)])
def test_similar_users_returns_all_pairs_meeting_thresholds(
    cluster_plans, links, min_jaccard, min_common
):
    pairs = [
        (a, b, len(GRAPH[a] & GRAPH[b]), len(GRAPH[a] | GRAPH[b]))
        for a, b in combinations(sorted(GRAPH), 2)
    ]
    expected = [
        (a, b, n, n / union)
        for a, b, n, union in pairs
        if n >= min_common and n / union >= min_jaccard
    ]
    assert expected
    assert_rows(similarity.similar_users(links, min_jaccard, min_common), expected)


def test_two_hop_reach_is_within_tolerance_and_independent_of_row_order(spark):
    arcs = [*ARCS, *((user, 0) for user in range(1000, 3000))]
    graph = brute_force.neighbours_of(arcs)
    links = get_distinct_links(create_literal_df(spark, arcs, EDGE_SCHEMA))
    actual = collect_sorted_rows(reach.two_hop_reach(links))
    assert [row[:2] for row in actual] == sorted(
        (user, len(neighbours)) for user, neighbours in graph.items()
    )
    for user, _, estimate in actual:
        expected = (
            len(graph[user].union(*(graph[neighbour] for neighbour in graph[user]))) - 1
        )
        assert estimate == pytest.approx(expected, rel=0.1, abs=1)
    assert collect_sorted_rows(reach.two_hop_reach(links.repartition(5))) == actual


def test_distance_distribution_is_within_tolerance(links):
    distances = [
        hops
        for user in GRAPH
        for hops in brute_force.bfs_distances(GRAPH, user).values()
        if hops
    ]
    hops, user_counts, pair_counts = zip(*reach.distance_distribution(links).collect())
    assert (
        hops == tuple(range(1, 9))
        and set(user_counts) == {len(GRAPH)}
        and list(pair_counts) == sorted(pair_counts)
    )
    assert pair_counts == pytest.approx(
        [sum(distance <= limit for distance in distances) for limit in hops], rel=0.1
    )


def test_betweenness_is_within_tolerance(links):
    actual = dict(betweenness.betweenness(links).collect())
    expected = brute_force.betweenness(GRAPH)
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[user] - expected[user]) <= 0.02 + 0.2 * expected[user]
        for user in expected
    )
    assert all(actual[user] == 0 for user in expected if expected[user] == 0)
    assert sum(actual.values()) == pytest.approx(sum(expected.values()), rel=0.15)


def test_communities_are_nested_and_report_correct_modularity(edges):
    weighted_links = get_weighted_links(edges)
    rows = communities.modularity_communities(weighted_links).collect()
    links = weighted_links.collect()
    modularity_by_level = dict(sorted({(row.level, row.modularity) for row in rows}))
    levels = [
        {row.user_id: row.community_id for row in rows if row.level == level}
        for level in modularity_by_level
    ]
    assert all(level.keys() == GRAPH.keys() for level in levels)
    assert list(modularity_by_level.values()) == pytest.approx(
        [brute_force.modularity(links, level) for level in levels]
    )
    assert list(modularity_by_level.values()) == sorted(modularity_by_level.values())
    assert max(modularity_by_level.values()) > 0.9 * brute_force.modularity(
        links, {user: user // 10 for user in GRAPH}
    )
    for finer, coarser in pairwise(levels):
        assert all(
            coarser[user] == coarser[community] for user, community in finer.items()
        )


def test_community_map_has_one_node_per_clique_in_ring(spark):
    starts = range(0, 40, 10)
    cliques = [
        pair for start in starts for pair in combinations(range(start, start + 6), 2)
    ]
    links = get_weighted_links(
        create_literal_df(spark, [*cliques * 2, *pairwise([*starts, 0])], EDGE_SCHEMA)
    )
    assignments = communities.modularity_communities(links)
    coarsest_level = assignments.filter(
        col("level") == assignments.agg(F.max("level")).first()[0]
    )
    inter_clique_links = [(0, 10, 1, 1), (10, 20, 1, 1), (20, 30, 1, 1), (0, 30, 1, 1)]
    expected = [
        (*row, 6, 6, None, None)
        for row in (*((start, start, 15, 30) for start in starts), *inter_clique_links)
    ]
    assert_rows(
        communities.community_map(links, coarsest_level).drop("level"), expected
    )


def test_sweeps_continue_while_modularity_improves(spark, logged):
    rng = random.Random(0)
    pairs = [
        (user, user // 50 * 50 + rng.randrange(50))
        for user in range(150)
        for _ in range(4)
    ]
    pairs += [(user, rng.randrange(150)) for user in range(150)]
    communities.modularity_communities(
        get_weighted_links(create_literal_df(spark, pairs, EDGE_SCHEMA))
    )
    assert int(re.search(r"(\d+) sweeps", logged.text)[1]) > 6


def test_sweeps_return_best_state_when_assignments_do_not_converge(spark):
    # In a complete bipartite graph, assignments oscillate as each side moves to the other's communities.
    links = get_weighted_links(
        create_literal_df(spark, list(product(range(6), range(6, 12))), EDGE_SCHEMA)
    )
    singleton_modularity = brute_force.modularity(
        links.collect(), {user: user for user in range(12)}
    )
    assert all(
        row.modularity >= singleton_modularity
        for row in communities.modularity_communities(links).collect()
    )
