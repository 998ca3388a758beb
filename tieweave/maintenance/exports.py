"""JSON exports for consumers outside Spark, written by the executors. A rerun replaces the previous export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tieweave.folders import Folder
from tieweave.functions.users import node_label
from tieweave.operators.edges import CONNECTION_ENDPOINTS, explode_endpoints
from tieweave.operators.lookups import (
    build_error_responses,
    get_records_for_users,
    responses,
)
from tieweave.operators.requests import get_requested_users, validate_requests
from tieweave.operators.strength import sum_undirected_strength
from tieweave.plans.sizes import with_size_statistics
from tieweave.sources.tables import IntegrityError, VersionedTable

_RECORDS_SCHEMA = (
    "connections array<struct<connected_to: bigint, connection_strength: bigint>>"
)
_RESPONSE_SCHEMA = (
    f"status string, user_id bigint, {_RECORDS_SCHEMA}, total_connections bigint"
)
_ERROR_SCHEMA = "request_id bigint, status string, message string, raw_user_id string"
_NODE_SCHEMA = "id bigint, label string, lang string, bio string"
_EDGE_SCHEMA = "`from` bigint, `to` bigint, connection_strength bigint"


class ResponseExport:
    """Exports one response document per requested user and, separately, one error per invalid request."""

    def __init__(self, folder: Folder) -> None:
        self.responses = VersionedTable(folder / "responses", _RESPONSE_SCHEMA, "json")
        self.errors = VersionedTable(folder / "errors", _ERROR_SCHEMA, "json")

    def write(self, requests: DataFrame, connections: DataFrame) -> None:
        users = with_size_statistics(get_requested_users(requests))
        self.responses.publish(
            responses(get_records_for_users(connections, users), users)
        )
        self.errors.publish(build_error_responses(validate_requests(requests)))


class GraphExport:
    """Exports the full network as node and edge tables for a graph view to load."""

    def __init__(self, folder: Folder) -> None:
        self.nodes = VersionedTable(folder / "nodes", _NODE_SCHEMA, "json")
        self.edges = VersionedTable(folder / "edges", _EDGE_SCHEMA, "json")

    def write(self, connections: DataFrame, features: DataFrame) -> None:
        """Publish the nodes, then publish the edges if every endpoint references an exported node."""
        users = (
            connections.select(explode_endpoints(CONNECTION_ENDPOINTS))
            .distinct()
            .join(features, "user_id", "full")
        )
        user_id = col("user_id")
        self.nodes.publish(
            users.select(
                user_id.alias("id"), node_label(user_id).alias("label"), "lang", "bio"
            )
        )

        pairs = sum_undirected_strength(connections).select(
            "user_a", "user_b", "connection_strength"
        )
        self.edges.publish(
            pairs.toDF("from", "to", "connection_strength"), check=self.check_ends
        )

    def check_ends(self, edges: DataFrame) -> None:
        """Raise ``IntegrityError`` if an edge references a node that was not exported."""
        endpoints = (
            edges.select(explode_endpoints(("from", "to"))).distinct().toDF("id")
        )
        dangling_count = endpoints.join(self.nodes.read(), "id", "left_anti").count()
        if dangling_count:
            raise IntegrityError(
                f"{dangling_count} ends of edges are not among the exported nodes"
            )

    def read(self) -> DataFrame:
        """Return the union of nodes and edges, tagged by ``item_type``. Nodes use their id as both endpoints."""
        nodes = self.nodes.read().select(
            lit("node").alias("item_type"),
            col("id").alias("from_id"),
            col("id").alias("to_id"),
            "label",
            "lang",
            "bio",
        )
        edges = self.edges.read().select(
            lit("edge").alias("item_type"),
            col("from").alias("from_id"),
            col("to").alias("to_id"),
            "connection_strength",
        )
        return nodes.unionByName(edges, allowMissingColumns=True)
