"""Unit tests for decoding, validation and date/time arithmetic. The malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows, messages, encode_payload, get_physical_plan
from tieweave.functions.time import (
    MAX_BIGINT,
    MIN_BIGINT,
    elapsed,
    floor_div,
    floor_to,
    week_start_day,
)
from tieweave.functions.users import validate_user_id, request_status, parse_user_id
from tieweave.operators.messages import (
    EDGE_FIELDS,
    decode_messages,
    encode_messages,
    decode_edges_permissive,
    decode_valid_edges,
)
from tieweave.plans.literals import create_literal_df
from tieweave.sources.dataset import Dataset

NULL_EDGE = (None, None, None)

DECODE_CASES = [
    (b'{"user_id_1":1,"user_id_2":-2,"timestamp":3}', 1, -2, 3, "ok"),
    (
        b'{"user_id_1":-0,"user_id_2":999999999999999999,"timestamp":0}',
        0,
        10**18 - 1,
        0,
        "ok",
    ),
    (
        b'{"user_id_1":9223372036854775807,"user_id_2":2,"timestamp":3}',
        MAX_BIGINT,
        2,
        3,
        "ok",
    ),
    (
        b'{"user_id_1":1,"user_id_2":2,"timestamp":-9223372036854775808}',
        1,
        2,
        MIN_BIGINT,
        "ok",
    ),
    (
        b'{"user_id_1":1,"user_id_2":2,"timestamp":-9223372036854775809}',
        1,
        2,
        None,
        "missing_field",
    ),
    (b'{"user_id_1":1,"user_id_2":2,"timestamp":3}\n', 1, 2, 3, "ok"),
    (b'{"user_id_1":+1,"user_id_2":2,"timestamp":3}', *NULL_EDGE, "malformed"),
    (b'{"user_id_1":-,"user_id_2":2,"timestamp":3}', *NULL_EDGE, "malformed"),
    (b' {"timestamp": 3,\n"user_id_2": 2, "user_id_1": 1}\n', 1, 2, 3, "ok"),
    (
        b'{"via":{"user_id_1":9},"note":"}","user_id_1":1,"user_id_2":2,"timestamp":3}',
        1,
        2,
        3,
        "ok",
    ),
    (
        b'{"user_id_1":"1","user_id_2":2.0,"timestamp":3}',
        None,
        None,
        3,
        "missing_field",
    ),
    (
        b'{"user_id_1":9223372036854775808,"user_id_2":2,"timestamp":1e3}',
        None,
        2,
        None,
        "missing_field",
    ),
    (
        b'{"user_id_1":{"user_id_2":9},"user_id_2":[2],"timestamp":3}',
        None,
        None,
        3,
        "missing_field",
    ),
    (b'{"USER_ID_1":1,"user_id_2":2,"timestamp":null}', None, 2, None, "missing_field"),
    (b'{"user_id_1":1,"user_id_2":2,"timestamp":3', *NULL_EDGE, "malformed"),
    (b'{"user_id_1":1,"user_id_2":2,"timestamp":3,"via":{}', *NULL_EDGE, "malformed"),
    (b'{"user_id_1":1,"user_id_2":2,"timestamp":3}}', *NULL_EDGE, "malformed"),
    (
        b'{"user_id_1":1,"user_id_2":2,"timestamp":3}{"user_id_1":4}',
        *NULL_EDGE,
        "malformed",
    ),
    (b'{"user_id_1":1,"user_id_2":2,"timestamp":3},"more":4', *NULL_EDGE, "malformed"),
    (
        b'{"user_id_1":1,"user_id_2":2,"timestamp":3,"note":"\xff"}',
        *NULL_EDGE,
        "malformed",
    ),
    (b"{'user_id_1':1,'user_id_2':2,'timestamp':3}", *NULL_EDGE, "malformed"),
    (b'{"user_id_1":01,"user_id_2":2,"timestamp":3}', *NULL_EDGE, "malformed"),
    (b'[{"user_id_1":1,"user_id_2":2,"timestamp":3}]', *NULL_EDGE, "malformed"),
    (
        b'{"user_id_1":1,"user_id_2":2,"timestamp":3},{"last":true}] junk',
        *NULL_EDGE,
        "malformed",
    ),
    (encode_payload("9" * 1500, 2, 3), None, 2, 3, "missing_field"),
    (encode_payload(1, 2, f'3,"more":-{"9" * 1500}.{"0" * 1500}'), 1, 2, 3, "ok"),
    (b"{}", *NULL_EDGE, "malformed"),
    (b"", *NULL_EDGE, "malformed"),
    (None, *NULL_EDGE, "null_value"),
]

REQUEST_ID_CASES = [
    ("0", 0, "ok"),
    ("0" * 1500 + "42", 42, "ok"),
    (str(MAX_BIGINT), MAX_BIGINT, "ok"),
    (str(MAX_BIGINT + 1), None, "too_large"),
    ("9" * 1500, None, "too_large"),
    *(
        (raw_id, None, "not_digits")
        for raw_id in ("-1", "+1", " 1", "1\n", "1.0", "1e3", "1L", "４２")
    ),
    ("", None, "missing"),
    (None, None, "missing"),
]


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame([row[:1] for row in DECODE_CASES], "payload binary")


def test_decode_messages_returns_fields_and_status(payloads):
    assert_rows(decode_messages(payloads), DECODE_CASES)


def test_permissive_decoding_defaults_unparseable_ids_to_zero(payloads):
    expected = [(row[1] or 0, row[2] or 0) for row in DECODE_CASES]
    assert_rows(
        decode_edges_permissive(payloads).select("user_id_1", "user_id_2"), expected
    )


def test_encode_decode_round_trip_preserves_valid_edges(spark):
    valid_rows = [(0, -1, 0), (MAX_BIGINT, MIN_BIGINT, 1_743_122_395_247), (0, -1, 0)]
    edges = create_literal_df(
        spark,
        [*valid_rows, (None, 1, 2), (1, 2, None)],
        "user_id_1 long, user_id_2 long, event_ms long",
    )
    assert_rows(
        decode_valid_edges(encode_messages(edges)).select(*EDGE_FIELDS), valid_rows
    )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, small_data):
    messages = Dataset(spark, small_data).read("edge_messages")
    filtered = decode_valid_edges(messages).filter(
        "user_id_1 <> user_id_2 AND event_ms > 0"
    )
    assert get_physical_plan(filtered).count("from_json(StructField(user_id_1") == 1


def test_raw_ids_parse_to_user_id_and_status(spark):
    raw_id = col("raw")
    requests = create_literal_df(
        spark, [row[:1] for row in REQUEST_ID_CASES], "raw string"
    )
    assert_rows(
        requests.select(raw_id, parse_user_id(raw_id), request_status(raw_id)),
        REQUEST_ID_CASES,
    )


@pytest.mark.parametrize(
    "user_id", [-1, MAX_BIGINT + 1, "7", "7 OR 1=1", 7.0, True, None]
)
def test_validate_user_id_requires_non_negative_bigint(user_id):
    with pytest.raises(ValueError, match="non-negative 64-bit"):
        validate_user_id(user_id)


def test_time_arithmetic_is_exact_and_never_overflows(spark):
    values = [MIN_BIGINT, -1001, -1000, -1, 0, 999, 2**53 + 1, MAX_BIGINT]
    value = col("value")
    actual = create_literal_df(spark, zip(values), "value long").select(
        value, floor_div(value, 1000), floor_to(value, 1000), elapsed(value, lit(5))
    )
    assert_rows(
        actual,
        [
            (v, v // 1000, max(v - v % 1000, MIN_BIGINT), min(5 - v, MAX_BIGINT))
            for v in values
        ],
    )


def test_weeks_start_on_monday(spark):
    assert [
        row[0] for row in spark.range(-4, 5).select(week_start_day(col("id"))).collect()
    ] == [-10, *[-3] * 7, 4]
