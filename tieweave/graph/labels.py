"""Helpers for the per-user ``label`` assigned by component and community algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tieweave.operators.edges import LINK_ENDPOINTS, Endpoints
from tieweave.plans.skew import skew_join


def relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the ids in ``column`` with their labels. Ids without a label are left unchanged."""
    mapping = labels.selectExpr(f"user_id AS {column}", "label AS _new")
    columns = [
        f"coalesce(_new, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return skew_join(df, mapping, column, "left").selectExpr(*columns)


def relabel_endpoints(
    pairs: DataFrame, labels: DataFrame, endpoints: Endpoints = LINK_ENDPOINTS
) -> DataFrame:
    """Replace both endpoints of each pair with their labels."""
    return relabel(relabel(pairs, labels, endpoints[0]), labels, endpoints[1])


def assign_group_ids(labels: DataFrame, id_column: str, size_column: str) -> DataFrame:
    """Return each user's group id (the smallest user id with the same label) and group size."""
    groups = labels.groupBy("label").agg(
        F.min("user_id").alias(id_column), count("*").alias(size_column)
    )
    return skew_join(labels, groups, "label").select("user_id", id_column, size_column)
