"""Saved property filters for the graph view, all applied in a single pass.

A filter specifies an ``item_type`` (``node`` or ``edge``), a ``property_name`` and its ``match_values`` as
strings. Filters are treated as data: properties are unpivoted into ``(property_name, matched_value)`` rows and
joined with them, so the work does not multiply with the number of filters.
"""

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    stack,
)

from tieweave.functions.users import property_text
from tieweave.operators.edges import EDGE_ENDPOINTS, explode_endpoints
from tieweave.operators.strength import pair_counts
from tieweave.plans.scratch import materialize
from tieweave.plans.skew import salted_join, skew_join

NODE_PROPERTIES = ("display_name", "lang", "view_count", "is_mature", "is_partner")
EDGE_PROPERTIES = ("kind", "coins")

# Bounds the size of each row's filter arrays, regardless of how many filters are saved.
_FILTERS_PER_GROUP = 256


def select_matching_nodes(
    filters: DataFrame, features: DataFrame, properties: Sequence[str] = NODE_PROPERTIES
) -> DataFrame:
    """Return the users matching each node filter, with the matched value."""
    return _match_filters(filters, "node", features, ["user_id"], properties)


def select_matching_endpoints(
    filters: DataFrame, edges: DataFrame, properties: Sequence[str] = EDGE_PROPERTIES
) -> DataFrame:
    """Return the endpoints of the edges matching each edge filter, with each user's count of matching edges."""
    return (
        _match_filters(filters, "edge", edges, EDGE_ENDPOINTS, properties)
        .select("filter_id", explode_endpoints())
        .groupBy("filter_id", "user_id")
        .agg(count("*").alias("matching_edges"))
    )


def compute_visibility(
    filters: DataFrame,
    features: DataFrame,
    edges: DataFrame,
    node_properties: Sequence[str] = NODE_PROPERTIES,
    edge_properties: Sequence[str] = EDGE_PROPERTIES,
) -> DataFrame:
    """Compute the ``hidden`` flag for every filter and node. A filter with no matches hides no nodes.

    The result is the cross product of nodes and filters. It is exploded last so that it is never shuffled: filters
    are hashed into small groups, and earlier stages carry one row per node and group.
    """
    num_groups = math.ceil(filters.count() / _FILTERS_PER_GROUP) or 1
    group_expr = f"pmod(hash(filter_id), {num_groups}) AS filter_group"
    node_matches = select_matching_nodes(filters, features, node_properties)
    edge_matches = select_matching_endpoints(filters, edges, edge_properties)
    matches = materialize(
        node_matches.drop("matched_value").unionByName(
            edge_matches.drop("matching_edges")
        )
    )

    matched_filters = matches.selectExpr("filter_id", "true AS in_use").distinct()
    filter_groups = (
        filters.selectExpr("filter_id", group_expr)
        .join(matched_filters, "filter_id", "left")
        .groupBy("filter_group")
        .agg(expr("collect_list(struct(filter_id, in_use)) AS views"))
    )
    nodes = (
        features.select("user_id")
        .unionByName(edges.select(explode_endpoints()))
        .distinct()
        .selectExpr(
            "user_id", f"explode(sequence(0, {num_groups - 1})) AS filter_group"
        )
        .unionByName(matches.selectExpr("*", group_expr), allowMissingColumns=True)
        .groupBy(col("user_id").alias("node_id"), "filter_group")
        .agg(collect_list("filter_id").alias("selected_by"))
    )
    hidden_expr = (
        "in_use IS NOT NULL AND NOT array_contains(selected_by, filter_id) AS hidden"
    )
    return (
        salted_join(nodes, filter_groups, "filter_group", spread_by="node_id")
        .selectExpr("node_id", "selected_by", "inline(views)")
        .selectExpr("filter_id", "node_id", hidden_expr)
    )


def build_subgraphs(
    filters: DataFrame,
    features: DataFrame,
    edges: DataFrame,
    properties: Sequence[str] = NODE_PROPERTIES,
) -> DataFrame:
    """Return each node filter's induced subgraph: the ordered pairs where both users match, with their strength."""
    matched_nodes = select_matching_nodes(filters, features, properties).select(
        "filter_id", "user_id"
    )
    outgoing_pairs = skew_join(
        pair_counts(edges),
        matched_nodes.withColumnRenamed("user_id", "source_user"),
        "source_user",
    )
    subgraph_pairs = skew_join(
        outgoing_pairs,
        matched_nodes.withColumnRenamed("user_id", "friend"),
        ["filter_id", "friend"],
        "left_semi",
    )
    return subgraph_pairs.select(
        "filter_id", "source_user", "friend", "connection_strength"
    )


def property_values(
    df: DataFrame, properties: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot non-null properties into rows of ``id_cols``, ``property_name`` and ``matched_value``."""
    pairs = [
        (lit(name), property_text(col(f"`{name}`"), df.schema[name].dataType))
        for name in properties
    ]
    values = df.select(
        *id_cols,
        stack(lit(len(pairs)), *chain(*pairs)).alias("property_name", "matched_value"),
    )
    return values.filter("matched_value IS NOT NULL")


def _match_filters(
    filters: DataFrame,
    item_type: str,
    df: DataFrame,
    id_cols: Sequence[str],
    properties: Sequence[str],
) -> DataFrame:
    """Return one row per item and matching filter, with ``filter_id``, ``id_cols`` and ``matched_value``."""
    filter_values = filters.filter(
        (col("item_type") == item_type) & col("property_name").isin(*properties)
    ).select(
        "filter_id",
        "property_name",
        explode(array_distinct("match_values")).alias("matched_value"),
    )
    item_values = property_values(df, properties, *id_cols)
    return skew_join(
        item_values, filter_values, ["property_name", "matched_value"]
    ).select("filter_id", *id_cols, "matched_value")
