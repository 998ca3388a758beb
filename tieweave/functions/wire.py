"""JSON serialization and deserialization of edge messages."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json

from tieweave.schemas import WIRE_EDGE

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Matches the canonical format written by ``encode_edge``. Up to 18 digits always fit in 64 bits.
_INTEGER_PATTERN = "-?+(?:0|[1-9][0-9]{0,17}+)"
_CANONICAL_EDGE_PATTERN = rf'\A\{{"user_id_1":{_INTEGER_PATTERN},"user_id_2":{_INTEGER_PATTERN},"timestamp":{_INTEGER_PATTERN}\}}\z'


def encode_edge(sender: Column, receiver: Column, event_ms: Column) -> Column:
    """Serialize an edge as JSON, omitting null fields."""
    return to_json(
        struct(
            sender.alias("user_id_1"),
            receiver.alias("user_id_2"),
            event_ms.alias("timestamp"),
        )
    )


def decode_edge(payload_col: str) -> Column:
    """Parse the JSON in ``payload_col`` into a ``WIRE_EDGE`` struct.

    A field is null unless it is an unquoted 64-bit integer. All fields are null unless the payload is exactly
    one JSON object in valid UTF-8. Nearly all messages use the canonical format and take a fast path that
    extracts the numbers as substrings, which is cheaper than creating a JSON parser per message.
    """
    text_sql = f"string(`{payload_col}`)"
    # The parser fails on 1,000-digit numbers. Truncate to 20 digits, which is still out of range for a bigint.
    json_sql = f"regexp_replace({text_sql}, '([0-9]{{20}})[0-9]++', '$1')"
    return expr(f"""CASE
            WHEN {text_sql} RLIKE r'{_CANONICAL_EDGE_PATTERN}' THEN {_parse_canonical_edge(text_sql)}
            WHEN is_valid_utf8({text_sql}) AND {_is_single_json_value(json_sql)} THEN from_json({json_sql}, '{WIRE_EDGE}', {_STRICT_JSON_OPTIONS})
        END""")


def _parse_canonical_edge(text_sql: str) -> str:
    return f"""struct(
        bigint(substring_index(substring_index({text_sql}, ',', 1), ':', -1)) AS user_id_1,
        bigint(substring_index(substring_index({text_sql}, ',', 2), ':', -1)) AS user_id_2,
        bigint(substring_index(substring_index({text_sql}, ':', -1), '}}', 1)) AS timestamp
    )"""


def _is_single_json_value(text_sql: str) -> str:
    """Build a SQL predicate that rejects content after the first JSON value, which ``from_json`` would ignore.

    The text is wrapped in an array with a trailing sentinel, which is the second element only if exactly one
    value precedes it. The sentinel is the text's own MD5 digest, so the text cannot contain it.
    """
    array_sql = f"""concat('[', {text_sql}, ',{{"last":"', md5({text_sql}), '"}}]')"""
    return f"get(from_json({array_sql}, 'array<struct<last: string>>', {_STRICT_JSON_OPTIONS}), 1).last = md5({text_sql})"
