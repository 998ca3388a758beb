"""Edge transformations shared by other operators.

An *edge* is one interaction from ``user_id_1`` to ``user_id_2``. A *link* is an unordered pair of different
users, ``user_a < user_b``, with at least one edge. Linked users are each other's *neighbours*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, greatest, least

from tieweave.functions.users import distinct_endpoints

EDGE_ENDPOINTS = ("user_id_1", "user_id_2")
CONNECTION_ENDPOINTS = ("source_user", "friend")
LINK_ENDPOINTS = ("user_a", "user_b")

Endpoints = tuple[str, str]


def filter_valid_endpoints(
    df: DataFrame, endpoints: Endpoints = EDGE_ENDPOINTS
) -> DataFrame:
    """Drop self-loops and rows with a null endpoint."""
    return df.filter(col(endpoints[0]) != col(endpoints[1]))


def sort_endpoints(endpoints: Endpoints = EDGE_ENDPOINTS) -> list[Column]:
    """Return the endpoints as ``user_a`` and ``user_b``, with the smaller id first."""
    return [least(*endpoints).alias("user_a"), greatest(*endpoints).alias("user_b")]


def explode_endpoints(endpoints: Endpoints = EDGE_ENDPOINTS) -> Column:
    """Return a ``user_id`` column that explodes each row into one row per distinct endpoint."""
    return explode(distinct_endpoints(*endpoints)).alias("user_id")


def get_distinct_links(
    df: DataFrame, endpoints: Endpoints = EDGE_ENDPOINTS
) -> DataFrame:
    """Return the distinct links in the input."""
    return (
        filter_valid_endpoints(df, endpoints)
        .select(*sort_endpoints(endpoints))
        .distinct()
    )


def get_weighted_links(edges: DataFrame) -> DataFrame:
    """Return each link with its edge count across both directions as ``weight``."""
    return (
        filter_valid_endpoints(edges)
        .groupBy(*sort_endpoints())
        .agg(count("*").alias("weight"))
    )


def expand_by_endpoint(
    df: DataFrame, endpoints: Endpoints = LINK_ENDPOINTS, other: str = "neighbour"
) -> DataFrame:
    """Emit one row per endpoint, with ``user_id``, the opposite endpoint as ``other``, and the remaining columns.

    This turns a match on either endpoint into an equality predicate, in a single pass. A self-loop is emitted once.
    """
    src_col, dst_col = endpoints
    remaining_cols = [f"`{name}`" for name in df.columns if name not in endpoints]
    opposite_expr = f"if(user_id = `{src_col}`, `{dst_col}`, `{src_col}`) AS `{other}`"
    return df.select("*", explode_endpoints(endpoints)).selectExpr(
        "user_id", opposite_expr, *remaining_cols
    )


def compute_degrees(links: DataFrame) -> DataFrame:
    """Return each linked user's link count as ``degree``."""
    return (
        links.select(explode_endpoints(LINK_ENDPOINTS))
        .groupBy("user_id")
        .agg(count("*").alias("degree"))
    )
