"""Network explorer views, computed in batch for all users or requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    collect_list,
    cos,
    count,
    desc,
    explode,
    expr,
    lit,
    pi,
    row_number,
    sin,
    size,
    when,
    xxhash64,
)

from tieweave.functions.time import floor_div
from tieweave.functions.users import node_label, parse_user_id
from tieweave.operators.edges import (
    CONNECTION_ENDPOINTS,
    filter_valid_endpoints,
    compute_degrees,
    expand_by_endpoint,
    get_distinct_links,
)
from tieweave.operators.lookups import (
    get_all_records,
    compute_network_sizes,
    rank_records,
)
from tieweave.operators.strength import build_undirected_adjacency
from tieweave.plans.skew import skew_join, top_k

# Explorer settings: the user shown when the URL specifies none, the maximum number of records drawn
# as a graph, and the number of tiles per grid row.
DEFAULT_USER = 7929
DRAWING_LIMIT = 30
GRID_WIDTH = 5


def check_drawing_limit(
    connections: DataFrame, limit: int = DRAWING_LIMIT
) -> DataFrame:
    """Flag whether each user's network is within the drawing limit, by record count and by distinct neighbours."""
    return compute_network_sizes(connections).select(
        "user_id",
        "total_connections",
        (col("total_connections") <= limit).alias("drawable"),
        "neighbours",
        (col("neighbours") <= limit).alias("drawable_merged"),
    )


def assign_grid_positions(records: DataFrame, width: int = GRID_WIDTH) -> DataFrame:
    """Assign each user's records, strongest first, to positions in a grid that is ``width`` tiles wide."""
    tile_index = col("list_rank") - 1
    position_cols = {
        "grid_row": floor_div(tile_index, width),
        "grid_col": (tile_index % width).cast("int"),
    }
    return rank_records(records).withColumns(position_cols).drop("list_rank")


def classify_requests(
    requests: DataFrame, connections: DataFrame, limit: int = DRAWING_LIMIT
) -> DataFrame:
    """Classify each request as ``invalid``, ``blank`` (user 0 is never looked up), ``drawn`` or ``too_large``."""
    raw_user_id = col("raw_user_id")
    user_id = when(raw_user_id.isNull(), lit(DEFAULT_USER).cast("long")).otherwise(
        parse_user_id(raw_user_id)
    )
    parsed_requests = requests.select("request_id", user_id.alias("user_id")).distinct()
    defaults = {"total_connections": 0, "neighbours": 0, "has_loop": False}
    enriched_df = skew_join(
        parsed_requests, compute_network_sizes(connections), "user_id", "left"
    ).fillna(defaults)

    total_connections = when(col("user_id") > 0, col("total_connections"))
    outcome = (
        when(col("user_id").isNull(), "invalid")
        .when(col("user_id") == 0, "blank")
        .when(total_connections <= limit, "drawn")
        .otherwise("too_large")
    )
    return enriched_df.select(
        "request_id",
        "user_id",
        outcome.alias("outcome"),
        total_connections.alias("total_connections"),
        floor_div(total_connections + GRID_WIDTH - 1, GRID_WIDTH).alias("grid_rows"),
        when(total_connections <= limit, expr("neighbours + if(has_loop, 0, 1)")).alias(
            "graph_nodes"
        ),
    )


def build_ego_graphs(connections: DataFrame, limit: int = DRAWING_LIMIT) -> DataFrame:
    """Return the nodes of the star-shaped ego graph for each user with at most ``limit`` records.

    ``limit + 1`` records are enough to exclude a user, so a hub's remaining records are never shuffled.
    """
    is_centre = col("node_id") == col("user_id")
    return (
        top_k(
            get_all_records(connections),
            ["user_id"],
            ["connected_to"],
            limit + 1,
            "place",
        )
        .groupBy("user_id")
        .agg(collect_list("connected_to").alias("spokes"))
        .filter(size("spokes") <= limit)
        .withColumn("node_id", explode(array_union("spokes", array("user_id"))))
        .select(
            "user_id",
            "node_id",
            when(is_centre, "center").otherwise("neighbour").alias("role"),
            node_label(col("node_id")).alias("label"),
            array_contains("spokes", col("node_id")).alias("has_edge"),
        )
    )


def with_star_layout(nodes: DataFrame) -> DataFrame:
    """Add ``x`` and ``y`` to ``build_ego_graphs`` nodes, spacing neighbours evenly around the centre at the origin.

    A spring layout of a star graph converges to this shape, so no simulation is needed. Each window partition
    covers at most one ego graph, whose size is bounded by the drawing limit.
    """
    role_window = Window.partitionBy("user_id", "role")
    angle = (
        2
        * pi()
        * (row_number().over(role_window.orderBy("node_id")) - 1)
        / count("*").over(role_window)
    )
    radius = (col("node_id") != col("user_id")).cast("double")
    return nodes.withColumns(
        {"x": F.round(radius * cos(angle), 6), "y": F.round(radius * sin(angle), 6)}
    )


def get_top_connections(
    connections: DataFrame, features: DataFrame, limit: int = DRAWING_LIMIT
) -> DataFrame:
    """Return each user's top ``limit`` neighbours by total strength, with their name, language and view count."""
    adjacency = build_undirected_adjacency(
        filter_valid_endpoints(connections, CONNECTION_ENDPOINTS)
    )
    top_connections = top_k(
        adjacency,
        ["user_id"],
        [desc("connection_strength"), "connected_to"],
        limit,
        "list_rank",
    )
    profile_cols = ["display_name", "lang", "view_count"]
    profiles = features.select(col("user_id").alias("connected_to"), *profile_cols)
    return skew_join(top_connections, profiles, "connected_to", "left").select(
        *top_connections.columns, *profile_cols
    )


def sample_neighbours(
    connections: DataFrame, sample_size: int = DRAWING_LIMIT, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` neighbours per user, with the user's full count as ``neighbours``.

    Sampling uses a hash of the two ids, so it is deterministic across clusters and largely stable as a network grows.
    """
    links = get_distinct_links(connections, CONNECTION_ENDPOINTS)
    hashed_neighbours = expand_by_endpoint(links, other="connected_to").withColumn(
        "lot", xxhash64(lit(seed), "user_id", "connected_to")
    )
    sampled_neighbours = top_k(
        hashed_neighbours, ["user_id"], ["lot", "connected_to"], sample_size, "draw"
    )
    return sampled_neighbours.join(compute_degrees(links), "user_id").select(
        "user_id", "connected_to", col("degree").alias("neighbours")
    )
