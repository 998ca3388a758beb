"""Graph algorithms over the whole network.

Unless stated otherwise, jobs run on the undirected, deduplicated links of the edge history. Self-loops and edges
with a missing endpoint id are ignored.
"""

from pyspark.sql import DataFrame, SparkSession

from tieweave.graph import (
    backbone,
    betweenness,
    communities,
    components,
    cores,
    paths,
    ranking,
    reach,
    similarity,
    suggestions,
    triangles,
)
from tieweave.graph.neighbourhoods import get_centres
from tieweave.operators.edges import (
    CONNECTION_ENDPOINTS,
    get_distinct_links,
    get_weighted_links,
)
from tieweave.operators.explorer import DEFAULT_USER
from tieweave.plans.scratch import materialize
from tieweave.sources.dataset import Dataset


def mutual_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mutual connections of every linked pair.

    Returns one row per link, with its ``common_neighbours`` and the ``jaccard`` similarity of its endpoints'
    neighbour sets. A link with no common neighbours is a local bridge between groups.
    """
    return triangles.mutual_connections(get_distinct_links(_edges(spark, data_dir)))


def triangle_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient.

    Returns one row per linked user, with the number of links among its neighbours (``triangles``) and their share
    of all possible such links (``clustering``).
    """
    return triangles.clustering(get_distinct_links(_edges(spark, data_dir)))


def friend_suggestions(
    spark: SparkSession, data_dir: str, count: int = suggestions.SUGGESTION_COUNT
) -> DataFrame:
    """For each user, suggest the unlinked users with the most mutual connections.

    Returns up to ``count`` rows per user, ranked by ``common_neighbours`` and then by id. Results are exact and
    include shared hubs, without enumerating all pairs of a hub's neighbours.
    """
    return suggestions.friend_suggestions(
        get_distinct_links(_edges(spark, data_dir)), count
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.5, min_common: int = 5
) -> DataFrame:
    """Find pairs of users with nearly identical connections, such as duplicate accounts.

    Returns one row per pair, linked or not, with at least ``min_common`` common neighbours and a Jaccard similarity
    of at least ``min_jaccard``. Only pairs that cannot qualify are pruned, so there are no false negatives.
    """
    return similarity.similar_users(
        get_distinct_links(_edges(spark, data_dir)), min_jaccard, min_common
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the network.

    Returns one row per user in the edge history, with its component's smallest id and size. A user without links
    is a singleton component.
    """
    return components.connected_components(_edges(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the directed network.

    Returns one row per user that appears in an edge with both ids, with its component's smallest id and size. A user
    that is not on any cycle is a singleton component.
    """
    return components.strong_components(_edges(spark, data_dir))


def influence_rank(
    spark: SparkSession, data_dir: str, damping: float = ranking.DAMPING
) -> DataFrame:
    """Compute each user's PageRank, weighted by connection strength.

    ``score`` is the stationary probability of a random walk that follows an outgoing edge with probability
    ``damping`` and otherwise teleports to a random user. Scores sum to 1 and have a relative error of at most
    0.1%.
    """
    return ranking.page_rank(_edges(spark, data_dir), damping)


def personalized_rank(
    spark: SparkSession, data_dir: str, damping: float = ranking.DAMPING
) -> DataFrame:
    """Find the users closest to each selected user by personalized PageRank (random walk with restart).

    For each selected user with links, returns one row per user with a visit probability of at least 0.001. That
    probability is the ``score``, accurate to within 0.0001.
    """
    dataset = Dataset(spark, data_dir)
    centres = get_centres(dataset.read("node_selections"))
    return ranking.personalized_rank(
        get_distinct_links(dataset.read("initial_edges")), centres, damping
    )


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop counts and shortest paths from each selected user.

    Returns one row per selected user and user reachable from it in the connections table, at any depth. Following
    ``via_user`` from row to row reconstructs a shortest path.
    """
    dataset = Dataset(spark, data_dir)
    links = get_distinct_links(dataset.read("stored_connections"), CONNECTION_ENDPOINTS)
    return paths.shortest_hop_paths(links, get_centres(dataset.read("node_selections")))


def strongest_paths(
    spark: SparkSession, data_dir: str, start_user: int = DEFAULT_USER
) -> DataFrame:
    """Compute single-source shortest path distances, treating stronger connections as shorter.

    A link's length is 1 divided by its edge count. Returns one row per user reachable from ``start_user``, with the
    shortest path length. There is no hop limit.
    """
    return paths.strongest_paths(
        get_weighted_links(_edges(spark, data_dir)), start_user
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition, which separates the dense core of the network from its periphery.

    Returns one row per linked user. Its core number is the largest k for which it belongs to a subgraph with minimum
    degree k. Unlike the degree, it cannot be inflated by many weakly connected neighbours.
    """
    return cores.core_numbers(get_distinct_links(_edges(spark, data_dir)))


def label_communities(
    spark: SparkSession, data_dir: str, steps: int = communities.PROPAGATION_STEPS
) -> DataFrame:
    """Detect communities by deterministic label propagation.

    In each of ``steps`` iterations, every user adopts the most frequent label in its neighbourhood, breaking ties by
    smallest label. Returns one row per linked user, with its final label and community size.
    """
    return communities.label_communities(
        get_distinct_links(_edges(spark, data_dir)), steps
    )


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hierarchical communities by modularity optimization, returning one row per user and level.

    Links are weighted by edge count. Level 1 is the finest, and each subsequent level merges whole communities.
    Each row also includes the community's size and the modularity of its level.
    """
    return communities.modularity_communities(
        get_weighted_links(_edges(spark, data_dir))
    )


def community_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the community graph at every level, for a zoomable viewer.

    For each level, returns one row per pair of linked communities and one for each community's internal links, with
    the number of ``links`` and of edges. Sizes let a viewer hide small components, and parents support drill-down.
    """
    links = materialize(get_weighted_links(_edges(spark, data_dir)))
    return communities.community_map(
        links, materialize(communities.modularity_communities(links))
    )


def network_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum spanning forest, to simplify a network that is too dense to render.

    A link's strength is its edge count. A link is dropped if stronger links already connect its endpoints, with ties
    going to the smaller ids. A component of n users keeps n - 1 links.
    """
    forest = backbone.spanning_forest(get_weighted_links(_edges(spark, data_dir)))
    return forest.withColumnRenamed("weight", "connection_strength")


def information_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest time that information from each selected user could have reached other users.

    Paths are time-respecting: they run from sender to receiver, and each edge must be later than the previous one.
    Returns one row per selected user and reached user, with the earliest arrival time and the smallest ``via_user``
    who sent at that time.
    """
    dataset = Dataset(spark, data_dir)
    return paths.earliest_arrivals(
        dataset.read("initial_edges"), get_centres(dataset.read("node_selections"))
    )


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each user's two-hop neighbourhood.

    Returns one row per linked user, with its exact ``degree`` and its ``reach``, accurate to a few percent. This
    predicts how much of the network would be highlighted when the user is selected.
    """
    return reach.two_hop_reach(get_distinct_links(_edges(spark, data_dir)))


def approx_distance_distribution(
    spark: SparkSession, data_dir: str, max_hops: int = 8
) -> DataFrame:
    """Estimate the number of user pairs within each hop distance.

    Returns one row per value of ``hops`` from 1 to ``max_hops``, counting ordered pairs of distinct users. Once the
    count plateaus, the network has almost no longer shortest paths.
    """
    return reach.distance_distribution(
        get_distinct_links(_edges(spark, data_dir)), max_hops
    )


def approx_bridge_users(
    spark: SparkSession, data_dir: str, pairs: int = betweenness.SAMPLED_PAIRS
) -> DataFrame:
    """Estimate betweenness centrality to find the users who lie on the most shortest paths.

    Returns one row per linked user, with the share of shortest paths between other users that pass through it. The
    estimate samples ``pairs`` random pairs, each searched over the whole network; quadrupling it halves the error.
    """
    return betweenness.betweenness(get_distinct_links(_edges(spark, data_dir)), pairs)


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("initial_edges")
