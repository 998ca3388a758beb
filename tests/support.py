"""Helpers for building small test inputs and comparing results."""

from datetime import datetime, timedelta, timezone
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tieweave.schemas import TABLES

# Disable automatic broadcast joins and partition coalescing so query plans match those for large tables.
CLUSTER_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def utc_datetime(epoch_ms, micros=0):
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(
        milliseconds=epoch_ms, microseconds=micros
    )


def encode_payload(sender, receiver, event_ms):
    return f'{{"user_id_1":{sender},"user_id_2":{receiver},"timestamp":{event_ms}}}'.encode()


def messages(payloads, first_offset=0, arrived_ms=0):
    """Build one message table row per payload, with consecutive offsets."""
    return [
        (offset, 0, utc_datetime(arrived_ms), None, value)
        for offset, value in enumerate(payloads, first_offset)
    ]


def write_table(path, table_name, rows):
    """Write tuples as a Parquet file with the schema of the named table."""
    columns = [column.split() for column in TABLES[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_dataset(path, **tables):
    """Write a dataset directory. Omitted tables are written empty, and tables passed as None are skipped."""
    for table_name in TABLES:
        if (rows := tables.get(table_name, [])) is not None:
            write_table(Path(path) / f"{table_name}.parquet", table_name, rows)
    return str(path)


def run_sql(data_dir, query):
    """Run a DuckDB query over a dataset and return the column names and rows."""
    with duckdb.connect() as conn:
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as plain tuples, sorted for comparison."""
    return sort_rows(df.collect())


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(_normalize_value, rows), key=sort_key)


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order. Floats are compared with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def assert_matches_sql(df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    utc_rows = [
        [v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v for v in row]
        for row in rows
    ]
    assert_rows(df, utc_rows)


def get_physical_plan(df):
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def records_read(spark, action, metric="inputRecords"):
    """Run an action and sum the records its stages read from files or, with another ``metric``, from shuffles."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_desc = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages_desc.hasNext():
            yield stages_desc.next()

    previous_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    action()
    return sum(
        getattr(stage, metric)()
        for stage in takewhile(
            lambda stage: stage.stageId() > previous_stage_id, iter_stages()
        )
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value
