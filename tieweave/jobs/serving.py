"""Serving jobs for connection lookups, the explorer and its graph view."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from tieweave.folders import Folder
from tieweave.functions.users import validate_user_id
from tieweave.graph import neighbourhoods
from tieweave.jobs.common import output_folder
from tieweave.maintenance.exports import ResponseExport
from tieweave.maintenance.property_index import PropertyIndex
from tieweave.maintenance.serving import ServingTable
from tieweave.operators import explorer, filters, lookups, requests
from tieweave.operators.explorer import DEFAULT_USER, DRAWING_LIMIT
from tieweave.operators.messages import decode_edges_permissive
from tieweave.operators.strength import count_pairs_by_batch, build_undirected_adjacency
from tieweave.plans.literals import create_literal_df
from tieweave.sources.connections import read_connections_table
from tieweave.sources.dataset import Dataset, MissingTableError
from tieweave.sources.tables import VersionedTable
from tieweave.streaming.serving import open_live_connections

_ENVELOPE_SCHEMA = (
    "status string, user_id bigint, total_connections bigint, body string"
)


def lookup(spark: SparkSession, table: str, user_id: int) -> DataFrame:
    """Return a user's connections, strongest first, from a connections table given by path or catalog name.

    Returns one row per *record*: a neighbour and its strength in some batch, in either direction. Strengths are not
    aggregated, so a neighbour can appear more than once; use ``lookup_totals`` for totals. Ties in ``list_rank``
    are broken by ascending id.
    """
    return lookups.lookup(read_connections_table(spark, table), user_id)


def connections_lookup(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER
) -> DataFrame:
    """Run ``lookup`` against the dataset's connections table."""
    return lookup(
        spark, Dataset(spark, data_dir).locate("stored_connections").path, user_id
    )


def lookup_response(spark: SparkSession, table: str, user_id: int) -> DataFrame:
    """Build one user's lookup service response from a connections table, with the JSON payload in ``body``.

    A failed lookup, such as one with a missing table or a negative id, returns the status ``error`` and an error
    message in the body.
    """
    return _build_response(
        spark,
        user_id,
        lambda: lookups.get_user_records(read_connections_table(spark, table), user_id),
    )


def lookup_live(spark: SparkSession, output: str, user_id: int) -> DataFrame:
    """Build a lookup response or error from the connections that ``stream_live_lookups`` maintains in ``output``."""

    def find_records() -> DataFrame:
        table = open_live_connections(Folder(spark, str(output)))
        if not table.exists():
            raise MissingTableError(
                f"the connections table {table.folder} does not exist"
            )
        user_df = create_literal_df(
            spark, [(validate_user_id(user_id),)], "user_id bigint"
        )
        return (
            table.read(among=user_df)
            .select("user_id", "connected_to", "connection_strength")
            .distinct()
        )

    return _build_response(spark, user_id, find_records)


def lookup_envelope(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER
) -> DataFrame:
    """Run ``lookup_response`` against the dataset's connections table."""
    return lookup_response(
        spark,
        (Dataset(spark, data_dir).folder / "stored_connections.parquet").path,
        user_id,
    )


def lookup_everyone(spark: SparkSession, table: str) -> DataFrame:
    """Return the records of every user in a connections table given by path or catalog name."""
    return lookups.get_all_records(read_connections_table(spark, table))


def connections_response_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export JSON responses for all logged requests, and read back the responses to the valid ones.

    ``output/responses`` gets one document per distinct valid id, with all its records, strongest first; a user
    with no records gets an empty list. ``output/errors`` gets one document per invalid request, with an error
    message. A rerun overwrites both.
    """
    dataset = Dataset(spark, data_dir)
    export = ResponseExport(output_folder(spark, output))
    export.write(dataset.read("lookup_requests"), dataset.read("stored_connections"))
    return export.responses.read()


def connections_response_pages(
    spark: SparkSession, data_dir: str, page_size: int = lookups.PAGE_SIZE
) -> DataFrame:
    """Paginate all requested users' records as JSON, keeping response size bounded even for high-degree users.

    Returns one row per user and ``page``, numbered from 1, with at most ``page_size`` records in lookup order.
    """
    pages = lookups.paginate_records(
        _get_requested_records(Dataset(spark, data_dir)), page_size
    )
    return pages.selectExpr(
        "user_id",
        "page",
        "size(connections) AS records",
        "to_json(connections) AS body",
    )


def lookup_bulk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign explorer grid positions to all requested users' records.

    Returns one row per record of each distinct valid id, with the ``grid_row`` and ``grid_col`` of its tile. Tiles
    are placed five per row, strongest first. A single join replaces the explorer's per-user lookups.
    """
    return explorer.assign_grid_positions(
        _get_requested_records(Dataset(spark, data_dir))
    )


def messages_to_lookups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: build a connections table from raw messages and serve all requests from it.

    Batches are ten-second arrival-time windows, and unparseable ids default to user 0, as in the main job. Returns
    the records of every distinct valid id.
    """
    dataset = Dataset(spark, data_dir)
    table = VersionedTable(output_folder(spark, output))
    table.publish(
        count_pairs_by_batch(decode_edges_permissive(dataset.read("edge_messages")))
    )
    return lookups.get_records_for_users(
        table.read(), requests.get_requested_users(dataset.read("lookup_requests"))
    )


def request_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate requests, write them partitioned by status, and return the status of each.

    A valid id consists of ASCII digits and fits in 64 bits; input is not trimmed. Returns one row per deduplicated
    request, with the status ``ok``, ``missing``, ``not_digits`` or ``too_large``. The files retain the raw text.
    """
    table = VersionedTable(output_folder(spark, output))
    table.publish(
        requests.validate_requests(Dataset(spark, data_dir).read("lookup_requests")),
        partition_by=["status"],
    )
    return table.read().select("request_id", "user_id", "status")


def merged_adjacency_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the serving table of total strengths over all batches and both directions.

    Replayed rows are deduplicated. Each pair is stored under both its users, and a self-loop is stored once. The
    storage layout lets ``lookup_totals`` scan only a small part of the table.
    """
    table = ServingTable(output_folder(spark, output))
    table.build(Dataset(spark, data_dir).read("stored_connections"))
    return table.read()


def lookup_totals(spark: SparkSession, table: str, user_id: int) -> DataFrame:
    """Rank a user's neighbours by total strength, using an existing serving table."""
    return lookups.rank_records(
        ServingTable(Folder(spark, table)).neighbours_of(user_id)
    ).drop("user_id")


def lookup_merged(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER
) -> DataFrame:
    """Rank a user's neighbours by total strength without a serving table, aggregating only that user's rows."""
    user_rows = lookups.filter_by_user(
        Dataset(spark, data_dir).read("stored_connections"), user_id
    )
    return lookups.rank_records(
        build_undirected_adjacency(user_rows).filter(col("user_id") == user_id)
    ).drop("user_id")


def explorer_pages(
    spark: SparkSession, data_dir: str, limit: int = DRAWING_LIMIT
) -> DataFrame:
    """Classify each request by how the explorer renders it.

    Returns one row per request with its ``outcome``: ``invalid``, ``blank`` for user 0, ``drawn``, or ``too_large``
    above ``limit`` records. A request without a user id falls back to the default user. The other columns give the
    sizes of the grid and the rendered graph.
    """
    dataset = Dataset(spark, data_dir)
    return explorer.classify_requests(
        dataset.read("lookup_requests"), dataset.read("stored_connections"), limit
    )


def network_size_gate(
    spark: SparkSession, data_dir: str, limit: int = DRAWING_LIMIT
) -> DataFrame:
    """Check whether each user's network is within the drawing limit.

    ``drawable`` applies ``limit`` to a user's record count, as the explorer does, and ``drawable_merged`` to its
    distinct neighbour count. Where they differ, aggregating strengths would make the network drawable.
    """
    return explorer.check_drawing_limit(
        Dataset(spark, data_dir).read("stored_connections"), limit
    )


def ego_graph(
    spark: SparkSession, data_dir: str, limit: int = DRAWING_LIMIT
) -> DataFrame:
    """Build a star-shaped ego graph for each user with at most ``limit`` records.

    Returns one row per user and node, with the node's ``role`` and ``label``. ``has_edge`` is false only for a
    centre node without a self-loop.
    """
    return explorer.build_ego_graphs(
        Dataset(spark, data_dir).read("stored_connections"), limit
    )


def ego_graph_layout(
    spark: SparkSession, data_dir: str, limit: int = DRAWING_LIMIT
) -> DataFrame:
    """Return the ego graphs with precomputed node positions, so that the client only has to render them."""
    return explorer.with_star_layout(ego_graph(spark, data_dir, limit))


def top_connections_enriched(
    spark: SparkSession, data_dir: str, count: int = DRAWING_LIMIT
) -> DataFrame:
    """Return each user's strongest neighbours with their features, so that large networks can also be displayed.

    Returns up to ``count`` rows per user, ranked by strength over all batches and both directions, then by id.
    Replayed rows are deduplicated, self-loops are excluded, and neighbours without features are retained.
    """
    dataset = Dataset(spark, data_dir)
    return explorer.get_top_connections(
        dataset.read("stored_connections"), dataset.read("user_features"), count
    )


def drawable_neighbour_sample(
    spark: SparkSession, data_dir: str, size: int = DRAWING_LIMIT
) -> DataFrame:
    """Return an unbiased, deterministic sample of each user's neighbours.

    Returns up to ``size`` rows per user, each with the user's total number of ``neighbours``. Unlike the strongest
    connections, the sample is representative of a large network.
    """
    return explorer.sample_neighbours(
        Dataset(spark, data_dir).read("stored_connections"), size
    )


def neighbourhood_highlight(
    spark: SparkSession, data_dir: str, degrees: int = neighbourhoods.HIGHLIGHT_DEGREES
) -> DataFrame:
    """Return the first- and second-degree neighbourhood of each selected node.

    Returns one row per selection and user within ``degrees`` hops in the connections table, with the shortest-path
    distance as ``hop``. A cleared selection resets the view: it lists every user with a null ``hop``.
    """
    dataset = Dataset(spark, data_dir)
    return neighbourhoods.highlight(
        dataset.read("node_selections"), dataset.read("stored_connections"), degrees
    )


def ego_network_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected user's full ego network, including the connections among its neighbours.

    Returns one row per selected user and connected pair in its ego network, with the pair's total strength and a
    ``touches_centre`` flag.
    """
    dataset = Dataset(spark, data_dir)
    return neighbourhoods.ego_links(
        dataset.read("node_selections"), dataset.read("stored_connections")
    )


def node_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users that match each saved node filter.

    A property matches if its string value equals one of the filter's values. Null, zero, false and the empty string
    are treated as unset and never match. Returns one row per filter and user.
    """
    dataset = Dataset(spark, data_dir)
    return filters.select_matching_nodes(
        dataset.read("view_filters"), dataset.read("user_features")
    )


def edge_select_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints of the edges that match each saved edge filter.

    Edges match on ``kind`` or ``coins`` by the same rules as ``node_select``. Returns one row per filter and user,
    with the number of ``matching_edges`` incident to the user.
    """
    dataset = Dataset(spark, data_dir)
    return filters.select_matching_endpoints(
        dataset.read("view_filters"), dataset.read("initial_edges")
    )


def filter_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visibility of each node under each saved filter.

    Returns one row per filter and user that has features or edges. A filter hides the users that it does not
    select, except that a filter with no matches resets the view and hides nothing.
    """
    dataset = Dataset(spark, data_dir)
    return filters.compute_visibility(
        dataset.read("view_filters"),
        dataset.read("user_features"),
        dataset.read("initial_edges"),
    )


def filtered_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subgraph induced by the users that match each saved node filter.

    Returns one row per filter and ordered pair in the edge history where both users match, with its edge count.
    """
    dataset = Dataset(spark, data_dir)
    return filters.build_subgraphs(
        dataset.read("view_filters"),
        dataset.read("user_features"),
        dataset.read("initial_edges"),
    )


def property_filter_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index every column of the feature and edge tables, and return the match counts for each value.

    Returns one row per ``item_type``, property and filterable value, with counts of ``matching_rows`` and
    ``selected_nodes``. Timestamps are matched as epoch milliseconds. ``select_nodes`` reads the index.
    """
    dataset = Dataset(spark, data_dir)
    index = PropertyIndex(output_folder(spark, output))
    index.build(
        dataset.read_as_stored("user_features"), dataset.read_as_stored("initial_edges")
    )
    return index.values()


def select_nodes(
    spark: SparkSession,
    index: str,
    item_type: str,
    property_name: str,
    values: list[str],
) -> DataFrame:
    """Return the users selected by a filter on any node or edge property, using an existing index."""
    return PropertyIndex(Folder(spark, index)).select(item_type, property_name, values)


def _build_response(
    spark: SparkSession, user_id: int, find_records: Callable[[], DataFrame]
) -> DataFrame:
    try:
        records = find_records()
    except (MissingTableError, ValueError) as error:
        body = json.dumps({"status": "error", "message": str(error)})
        return create_literal_df(spark, [("error", None, None, body)], _ENVELOPE_SCHEMA)
    response = lookups.responses(
        records, create_literal_df(spark, [(user_id,)], "user_id bigint")
    )
    return response.withColumn("body", to_json(struct("*"))).drop("connections")


def _get_requested_records(dataset: Dataset) -> DataFrame:
    users = requests.get_requested_users(dataset.read("lookup_requests"))
    return lookups.get_records_for_users(dataset.read("stored_connections"), users)
