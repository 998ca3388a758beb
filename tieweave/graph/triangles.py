"""Triangle counting, common neighbours and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    stack,
    when,
)

from tieweave.operators.edges import LINK_ENDPOINTS, compute_degrees, sort_endpoints
from tieweave.plans.scratch import materialize
from tieweave.plans.skew import skew_join


def mutual_connections(links: DataFrame) -> DataFrame:
    """Compute the common neighbour count and Jaccard similarity of each link's endpoints."""
    links = _with_degrees(links)
    triangle_links = stack(
        lit(3), "low", "middle", "low", "high", "middle", "high"
    ).alias(*LINK_ENDPOINTS)
    counts = (
        _triangles(links)
        .select(triangle_links)
        .groupBy(*sort_endpoints(LINK_ENDPOINTS))
        .count()
    )
    common_count = coalesce("count", lit(0))
    return links.join(counts, list(LINK_ENDPOINTS), "left").select(
        *LINK_ENDPOINTS,
        common_count.alias("common_neighbours"),
        (common_count / (col("degree_a") + col("degree_b") - common_count)).alias(
            "jaccard"
        ),
    )


def clustering(links: DataFrame) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    links = _with_degrees(links)
    vertices = explode(array("low", "middle", "high")).alias("user_id")
    counts = _triangles(links).select(vertices).groupBy("user_id").count()
    degree = col("degree")
    triangle_count = coalesce("count", lit(0))
    coefficient = when(
        degree > 1, 2 * triangle_count / (degree * (degree - 1.0))
    ).otherwise(0.0)
    return (
        compute_degrees(links)
        .join(counts, "user_id", "left")
        .select(
            "user_id",
            "degree",
            triangle_count.alias("triangles"),
            coefficient.alias("clustering"),
        )
    )


def _with_degrees(links: DataFrame) -> DataFrame:
    links = materialize(links)
    degrees = compute_degrees(links)
    with_degree_a = skew_join(links, degrees.toDF("user_a", "degree_a"), "user_a")
    return materialize(
        skew_join(with_degree_a, degrees.toDF("user_b", "degree_b"), "user_b")
    )


def _triangles(links: DataFrame) -> DataFrame:
    """Enumerate each triangle once, with its users ordered by degree as ``low``, ``middle`` and ``high``.

    Links are oriented from lower to higher degree. With m links, no adjacency list can be longer than sqrt(2m),
    and a hub's is nearly empty. A link's triangles are the intersection of its endpoints' adjacency lists.
    """
    a_is_lower = col("degree_a") <= col("degree_b")
    lower = when(a_is_lower, col("user_a")).otherwise(col("user_b"))
    higher = when(a_is_lower, col("user_b")).otherwise(col("user_a"))
    adjacency = materialize(
        links.groupBy(lower.alias("low")).agg(collect_list(higher).alias("above_low"))
    )
    oriented_links = adjacency.withColumn("middle", explode("above_low"))
    return skew_join(
        oriented_links, adjacency.toDF("middle", "above_middle"), "middle"
    ).select(
        "low",
        "middle",
        explode(array_intersect("above_low", "above_middle")).alias("high"),
    )
