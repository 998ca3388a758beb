"""Column expressions for user ids, labels, languages and properties."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    lower,
    nullif,
    timestamp_diff,
    trim,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tieweave.functions.time import MAX_BIGINT, floor_div

UNKNOWN_LANGUAGE = "unknown"

_DIGITS_PATTERN = r"\A[0-9]+\z"


def validate_user_id(user_id: object) -> int:
    """Return ``user_id`` if it is a non-negative 64-bit integer, otherwise raise ``ValueError``."""
    if (
        isinstance(user_id, bool)
        or not isinstance(user_id, int)
        or not 0 <= user_id <= MAX_BIGINT
    ):
        raise ValueError(f"a user id is a non-negative 64-bit integer, not {user_id!r}")
    return user_id


def parse_user_id(raw_id: Column) -> Column:
    """Parse a request's user id, returning null unless it is all ASCII digits and fits in a bigint."""
    return when(raw_id.rlike(_DIGITS_PATTERN), raw_id.try_cast("bigint"))


def request_status(raw_id: Column) -> Column:
    """Return the validation status of a raw user id: ``ok``, ``missing``, ``not_digits`` or ``too_large``."""
    return (
        when(raw_id.isNull() | (raw_id == ""), "missing")
        .when(~raw_id.rlike(_DIGITS_PATTERN), "not_digits")
        .when(raw_id.try_cast("bigint").isNull(), "too_large")
        .otherwise("ok")
    )


def node_label(user_id: Column) -> Column:
    """Return a user's display label for graph visualizations."""
    return concat(lit("User "), user_id.cast("string"))


def normalize_language(lang: Column) -> Column:
    """Trim and lowercase a language code, defaulting to ``unknown`` if it is null or blank."""
    return coalesce(nullif(lower(trim(lang)), lit("")), lit(UNKNOWN_LANGUAGE))


def distinct_endpoints(src_col: str, dst_col: str) -> Column:
    """Return an array of an edge's distinct non-null endpoints, or null if both are null."""
    endpoints_sql = f"`{src_col}`, `{dst_col}`"
    return expr(f"""CASE
            WHEN `{src_col}` <> `{dst_col}` THEN array({endpoints_sql})
            WHEN coalesce({endpoints_sql}) IS NOT NULL THEN array(coalesce({endpoints_sql}))
        END""")


def property_text(value: Column, data_type: DataType) -> Column:
    """Convert a property to a string for filter matching. Unset values (null, zero, false or '') become null."""
    if isinstance(data_type, TimestampType):
        return property_text(unix_millis(value), LongType())
    if isinstance(data_type, TimestampNTZType):
        micros = timestamp_diff(
            "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), value
        )
        return property_text(floor_div(micros, 1000), LongType())
    if isinstance(data_type, BooleanType):
        is_set = value
    elif isinstance(data_type, NumericType):
        is_set = value != 0
    else:
        is_set = value.cast("string") != ""
    return when(is_set, value.cast("string"))
