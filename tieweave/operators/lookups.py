"""User connection lookups against the stored connections table.

A user's *records* are the distinct ``(connected_to, connection_strength)`` values of the rows that have the
user as either endpoint. Strengths are not aggregated: a neighbour appears once per distinct per-batch strength.
For totals per neighbour, see ``tieweave.operators.strength.build_undirected_adjacency``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
)

from tieweave.functions.time import floor_div
from tieweave.functions.users import validate_user_id
from tieweave.operators.edges import (
    CONNECTION_ENDPOINTS,
    expand_by_endpoint,
    sort_endpoints,
)
from tieweave.plans.ordering import Ordering, descending_sort_key
from tieweave.plans.sizes import with_size_statistics
from tieweave.plans.skew import skew_join

PAGE_SIZE = 1000

_ERROR_MESSAGES = {
    "missing": "no user id was given",
    "not_digits": "a user id consists of the digits 0 to 9 only",
    "too_large": "the user id does not fit in 64 bits",
}


def filter_by_user(connections: DataFrame, user_id: int) -> DataFrame:
    """Return the rows with the user as either endpoint. The predicate is pushed down to the table scan."""
    user_id_lit = lit(validate_user_id(user_id)).cast("long")
    return connections.filter(
        (col("source_user") == user_id_lit) | (col("friend") == user_id_lit)
    )


def get_user_records(connections: DataFrame, user_id: int) -> DataFrame:
    """Return the records for a single user."""
    return (
        _to_bidirectional_connections(filter_by_user(connections, user_id))
        .filter(col("user_id") == user_id)
        .distinct()
    )


def get_records_for_users(connections: DataFrame, users: DataFrame) -> DataFrame:
    """Return the records for ``users`` via one equi-join on ``user_id``. For a small set, only matching rows are shuffled."""
    user_ids = with_size_statistics(users.select("user_id"))
    return skew_join(
        _to_bidirectional_connections(connections), user_ids, "user_id", "left_semi"
    ).distinct()


def get_all_records(connections: DataFrame) -> DataFrame:
    """Return the records for all users, deduplicating per pair before expanding to both endpoints."""
    return expand_by_endpoint(
        connections.select(
            *sort_endpoints(CONNECTION_ENDPOINTS), "connection_strength"
        ).distinct(),
        other="connected_to",
    )


def rank_records(records: DataFrame) -> DataFrame:
    """Add a 1-based ``list_rank`` per user, by descending strength and then id. Hub users are ranked in slices."""
    with_sort_key = records.withColumn(
        "weakness", descending_sort_key(col("connection_strength"))
    )
    return (
        Ordering(["user_id"], ["weakness", "connected_to"])
        .number(with_sort_key, "list_rank")
        .drop("weakness")
    )


def lookup(connections: DataFrame, user_id: int) -> DataFrame:
    """Return a user's connections, ordered by descending strength."""
    return (
        rank_records(get_user_records(connections, user_id))
        .drop("user_id")
        .orderBy("list_rank")
    )


def compute_network_sizes(connections: DataFrame) -> DataFrame:
    """Compute each user's record count (``total_connections``), distinct ``neighbours`` and strongest ``top_connection``.

    A user with a self-loop (``has_loop``) counts as its own neighbour.
    """
    pairs = connections.groupBy(*sort_endpoints(CONNECTION_ENDPOINTS)).agg(
        count_distinct("connection_strength").alias("records"),
        F.max("connection_strength").alias("strongest"),
    )
    sort_key = struct(descending_sort_key(col("strongest")), "connected_to")
    return (
        expand_by_endpoint(pairs, other="connected_to")
        .groupBy("user_id")
        .agg(
            F.sum("records").alias("total_connections"),
            count("*").alias("neighbours"),
            min_by("connected_to", sort_key).alias("top_connection"),
            expr("bool_or(connected_to = user_id) AS has_loop"),
        )
    )


def summarize_records(records: DataFrame) -> DataFrame:
    """Return each user's record count (``total_connections``) and highest-ranked neighbour (``top_connection``)."""
    sort_key = struct(descending_sort_key(col("connection_strength")), "connected_to")
    top_connection = min_by("connected_to", sort_key).alias("top_connection")
    return records.groupBy("user_id").agg(
        count("*").alias("total_connections"), top_connection
    )


def responses(records: DataFrame, users: DataFrame) -> DataFrame:
    """Build one response document per user with its sorted records, or an empty list if it has none.

    Each document is a single row, and Spark limits a value to 2 GB. Use ``paginate_records`` for hub users of any size.
    """
    connection_lists = records.groupBy("user_id").agg(
        _collect_sorted_records().alias("connections")
    )
    joined = users.join(connection_lists, "user_id", "left").withColumn(
        "connections", coalesce("connections", array())
    )
    return joined.selectExpr(
        "'success' AS status", "*", "bigint(size(connections)) AS total_connections"
    )


def paginate_records(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Split each user's sorted records into pages of at most ``page_size``, numbered from 1."""
    page = floor_div(col("list_rank") - 1, page_size) + 1
    return (
        rank_records(records)
        .groupBy("user_id", page.alias("page"))
        .agg(_collect_sorted_records().alias("connections"))
    )


def error_message(status: Column) -> Column:
    """Map a ``request_status`` to its error message, or null for a valid request."""
    return create_map(
        *(lit(text) for entry in _ERROR_MESSAGES.items() for text in entry)
    )[status]


def build_error_responses(validated_requests: DataFrame) -> DataFrame:
    """Build an error response for each request rejected by ``validate_requests``."""
    return validated_requests.filter(col("status") != "ok").select(
        "request_id",
        lit("error").alias("status"),
        error_message(col("status")).alias("message"),
        "raw_user_id",
    )


def _to_bidirectional_connections(connections: DataFrame) -> DataFrame:
    return expand_by_endpoint(
        connections.select(*CONNECTION_ENDPOINTS, "connection_strength"),
        CONNECTION_ENDPOINTS,
        "connected_to",
    )


def _collect_sorted_records() -> Column:
    entry = struct(
        descending_sort_key(col("connection_strength")).alias("weakness"),
        "connected_to",
        "connection_strength",
    )
    return transform(
        sort_array(collect_list(entry)), lambda record: record.dropFields("weakness")
    )
