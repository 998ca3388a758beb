"""Encode and decode edge messages. All functions support both streaming and batch DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, json_object_keys, regexp_replace, size

from tieweave.functions.wire import decode_edge, encode_edge
from tieweave.operators.edges import EDGE_ENDPOINTS

EDGE_FIELDS = (*EDGE_ENDPOINTS, "event_ms")

_WIRE_FIELDS = (*EDGE_ENDPOINTS, "timestamp")


def encode_messages(edges: DataFrame) -> DataFrame:
    """Encode each edge as a ``payload``, dropping edges with a null id or timestamp."""
    return edges.dropna(subset=EDGE_FIELDS).select(
        encode_edge(*map(col, EDGE_FIELDS)).alias("payload")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode ``payload`` and add ``user_id_1``, ``user_id_2``, ``event_ms`` and ``status`` columns.

    The status is ``ok`` if all three fields parse and ``missing_field`` if only some do. Otherwise it is
    ``null_value`` for a null payload and ``malformed`` for anything else.
    """
    status_sql = """CASE
        WHEN user_id_1 IS NOT NULL AND user_id_2 IS NOT NULL AND event_ms IS NOT NULL THEN 'ok'
        WHEN coalesce(user_id_1, user_id_2, event_ms) IS NOT NULL THEN 'missing_field'
        WHEN payload IS NULL THEN 'null_value'
        ELSE 'malformed'
    END"""
    return _with_edge_fields(messages).withColumn("status", expr(status_sql))


def decode_valid_edges(messages: DataFrame) -> DataFrame:
    """Decode messages, keeping only those in which all three fields parse."""
    return _with_edge_fields(messages).dropna(subset=EDGE_FIELDS)


def decode_edges_permissive(messages: DataFrame) -> DataFrame:
    """Decode every message, defaulting unparseable ids to 0 so that edge counts reconcile with message counts."""
    return _with_edge_fields(messages).fillna(0, subset=EDGE_ENDPOINTS)


def repair_invalid_messages(messages: DataFrame) -> DataFrame:
    """Repair and decode the invalid messages that still contain a complete edge.

    Only formatting errors are repaired: a single object wrapped in an array, field names in the wrong case,
    and quoted integers. Values are never inferred, so a message is still rejected if a field is missing,
    fractional, truncated or duplicated under different casing, or if the payload is not valid UTF-8.
    """
    normalized_payload = regexp_replace(
        col("payload").cast("string"), r"(?s)\A\s*\[(.*)\]\s*\z", "$1"
    )
    for field in _WIRE_FIELDS:
        normalized_payload = regexp_replace(
            normalized_payload,
            rf'(?i)"{field}"\s*:\s*(?:"(-?[0-9]+)")?',
            f'"{field}":$1',
        )
    invalid = decode_messages(messages).filter(
        "status <> 'ok' AND is_valid_utf8(string(payload))"
    )
    repaired = invalid.select(*messages.columns).withColumn(
        "payload", normalized_payload
    )
    present_fields = F.filter(
        json_object_keys("payload"), lambda name: name.isin(*_WIRE_FIELDS)
    )
    return decode_valid_edges(
        repaired.filter(size(present_fields) == len(_WIRE_FIELDS))
    )


def _with_edge_fields(messages: DataFrame) -> DataFrame:
    # A projection benefits from codegen, but predicate pushdown would duplicate the parsing in each later filter.
    # A generator blocks pushdown, so follow the projection with one that only unpacks the struct.
    decoded = messages.withColumn("_edge", decode_edge("payload"))
    return decoded.selectExpr(
        "*", f"inline(array(_edge)) AS ({', '.join(EDGE_FIELDS)})"
    ).drop("_edge")
