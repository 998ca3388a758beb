"""Test that streaming results are independent of batch boundaries, restarts and replays."""

import inspect
import os
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_rows
from tests.support import (
    assert_matches_sql,
    assert_rows,
    utc_datetime,
    messages,
    encode_payload,
    write_dataset,
    write_table,
)
from tests.topics import crash_once_after_each_table_is_written, restart_until_done
from tieweave.cli import JOBS
from tieweave.functions.time import MAX_BIGINT, MIN_BIGINT, MINUTE_MS
from tieweave.jobs import common, serving, sql, streams
from tieweave.jobs.common import Feed
from tieweave.sources.dataset import Dataset
from tieweave.sources.tables import SchemaMismatchError
from tieweave.streaming.conversations import UserSessions
from tieweave.streaming.ingest import ConnectionIngest, ValidatedIngest
from tieweave.streaming.popularity import HeavyHitters
from tieweave.streaming.serving import RequestServing

STREAMING_JOBS = [
    name
    for name in sql.list_sql_jobs()
    if "feed" in inspect.signature(JOBS[name]).parameters
]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_results_are_unaffected_by_batching_restarts_and_crashes(
    spark, tmp_path, topic, monkeypatch, name
):
    tables = odd_rows.generate_tables()
    rows = tables["edge_messages"]
    data_dir = write_dataset(tmp_path, **{**tables, "edge_messages": None})

    def run_job():
        return JOBS[name](spark, data_dir, tmp_path / "output", Feed(batch_limit=1))

    topic.add_rows(rows[0::3])
    run_job()
    topic.add_rows(rows[1::3])
    topic.add_rows(rows[2::3])
    crashed = crash_once_after_each_table_is_written(monkeypatch)
    assert_matches_sql(restart_until_done(run_job), data_dir, sql.load_statement(name))
    assert crashed


def test_batch_ids_do_not_collide_after_checkpoint_reset(folder, topic):
    topic.add(encode_payload(1, 2, 0))
    ConnectionIngest(folder / "table").catch_up(topic.stream())
    new_job = ConnectionIngest(folder / "table")
    new_job.progress = folder / "other-progress"
    new_job.catch_up(topic.stream())
    assert_rows(new_job.connections.read(), [(1, 2, 1, 0), (1, 2, 1, 1)])


def test_ingest_rejects_table_with_mismatched_schema(tmp_path, folder, topic):
    write_table(tmp_path / "table" / "earlier.parquet", "node_selections", [(1, 2)])
    with pytest.raises(SchemaMismatchError):
        ConnectionIngest(folder / "table").catch_up(topic.stream())


def test_first_non_empty_batch_creates_table(spark, folder, topic, logged):
    job = ConnectionIngest(folder / "table", catalog_name="ingested")
    topic.add()
    job.catch_up(topic.stream())
    assert "batch 0 is empty" in logged.text
    assert not job.connections.exists() and not spark.catalog.tableExists("ingested")

    topic.add(encode_payload(1, 2, 0), encode_payload(1, 2, 9), None)
    job.catch_up(topic.stream())
    assert "batch 1: 3 records received, 2 connections written" in logged.text
    assert_rows(spark.table("ingested"), [(0, 0, 1, 1), (1, 2, 2, 1)])


def test_live_job_skips_backlog_and_stops_on_request(spark, folder, topic):
    job = ConnectionIngest(folder / "table")
    stop_event = threading.Event()
    os.utime(topic.add(encode_payload(1, 2, 0)), (time.time() - 60,) * 2)
    stream = topic.stream(since_ms=job.first_started_ms)

    def send_and_stop():
        time.sleep(1)
        topic.add(encode_payload(3, 4, 0))
        deadline = time.monotonic() + 120
        while not job.connections.exists() and time.monotonic() < deadline:
            time.sleep(0.1)
        stop_event.set()

    threading.Thread(target=send_and_stop, daemon=True).start()
    assert_rows(job.run_until(stop_event, stream, every_seconds=0.2), [(3, 4, 1)])
    assert not spark.streams.active


def test_validation_counts_all_messages_and_quarantines_invalid_payloads_unchanged(
    folder, topic, logged
):
    job = ValidatedIngest(folder / "output")
    topic.add(encode_payload(1, 2, 0), encode_payload(1, 2, 0), *odd_rows.BAD_PAYLOADS)
    job.catch_up(topic.stream())
    assert_rows(job.connections.read(), [(1, 2, 2, 0)])
    assert_rows(job.quarantine.read().select("payload"), zip(odd_rows.BAD_PAYLOADS))
    assert "16 received, 2 accepted, 14 rejected" in logged.text


def test_late_message_merges_two_sessions(folder, topic):
    job = UserSessions(folder / "output")
    topic.add(encode_payload(1, 2, 0), encode_payload(1, 3, 60 * MINUTE_MS))
    assert job.catch_up(topic.stream()).count() == 2
    topic.add(encode_payload(1, 2, 30 * MINUTE_MS))
    assert_rows(job.catch_up(topic.stream()), [(1, 0, 60 * MINUTE_MS, 3, 2)])


def test_extending_session_counts_distinct_receivers_and_preserves_other_sessions(
    folder, topic
):
    job = UserSessions(folder / "output")
    hour_ms = 60 * MINUTE_MS
    topic.add(
        encode_payload(1, 2, 0),
        encode_payload(1, 3, 2 * hour_ms),
        encode_payload(1, 9, 4 * hour_ms),
    )
    topic.add(
        encode_payload(1, 2, 30 * MINUTE_MS),
        encode_payload(1, 3, 40 * MINUTE_MS),
        encode_payload(1, 2, 6 * hour_ms),
    )
    single_event_sessions = [
        (1, start, start, 1, 1) for start in (2 * hour_ms, 4 * hour_ms, 6 * hour_ms)
    ]
    assert_rows(
        job.catch_up(topic.stream(batch_limit=1)),
        [(1, 0, 40 * MINUTE_MS, 3, 2), *single_event_sessions],
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_hourly_strength,
        streams.stream_health_monitor,
        streams.stream_trending_users,
        streams.stream_user_sessions,
        streams.stream_reciprocated_edges,
    ],
)
def test_stream_handles_extreme_event_times(spark, tmp_path, topic, job):
    topic.add(
        encode_payload(1, 2, MIN_BIGINT),
        encode_payload(1, 2, MAX_BIGINT - 1),
        encode_payload(2, 1, MAX_BIGINT),
    )
    assert job(spark, str(tmp_path)).collect()


def test_reciprocated_edges_require_source_with_offsets(spark, tmp_path, empty_data):
    (tmp_path / "lines").write_bytes(encode_payload(1, 2, 0))
    with pytest.raises(StreamingQueryException, match="a source with offsets"):
        streams.stream_reciprocated_edges(spark, empty_data, feed=Feed(str(tmp_path)))


def test_requests_are_deduplicated_across_restarts(spark, tmp_path):
    tables = odd_rows.generate_tables()
    requests = tables["lookup_requests"]
    data_dir = write_dataset(tmp_path, **{**tables, "lookup_requests": None})
    for name, rows in (("first", requests[:150]), ("second", requests[100:])):
        write_table(
            tmp_path / "lookup_requests.parquet" / f"{name}.parquet",
            "lookup_requests",
            rows,
        )
        responses = streams.stream_request_serving(spark, data_dir, tmp_path / "output")
    assert_matches_sql(
        responses, data_dir, sql.load_statement("stream_request_serving")
    )


def test_connection_added_mid_run_appears_in_next_response(spark, tmp_path, folder):
    def add_connection_and_request(record_id):
        for table, row in (
            ("stored_connections", (1, record_id, record_id, 0)),
            ("lookup_requests", (record_id, 0, None, "1")),
        ):
            write_table(tmp_path / f"{table}.parquet" / "_arriving", table, [row])
            (tmp_path / f"{table}.parquet" / "_arriving").rename(
                tmp_path / f"{table}.parquet" / f"{record_id}.parquet"
            )

    add_connection_and_request(2)
    data = Dataset(spark, str(tmp_path))
    job = RequestServing(folder / "output", lambda: data.read("stored_connections"))
    query = job.start(data.stream("lookup_requests"), every_seconds=0.1)
    try:
        query.processAllAvailable()
        add_connection_and_request(3)
        while job.result().count() < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [(2, "success", 1, 1, 2), (3, "success", 1, 2, 3)])


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_live_lookup_uses_completed_intervals_regardless_of_delivery_order(
    spark, tmp_path, topic, order
):
    requests = [
        (time_ms, None, utc_datetime(time_ms), "1")
        for time_ms in (9_999, 10_000, 19_999, 20_000, 20_000)
    ]
    data_dir = write_dataset(
        tmp_path,
        edge_messages=None,
        lookup_requests=requests,
        stored_connections=[(9, 1, 1, 0)],
    )
    arrivals = [
        (encode_payload(1, 5, 0), 0),
        (encode_payload(1, 5, 0), 9_999),
        (encode_payload(3, 1, 0), 10_000),
    ]
    for offset in order:
        topic.add_rows(messages([arrivals[offset][0]], offset, arrivals[offset][1]))
        responses = streams.stream_live_lookups(spark, data_dir, tmp_path / "output")
    expected = [(9_999, 1, 9), (10_000, 2, 5), (19_999, 2, 5), (20_000, 3, 5)]
    assert_rows(
        responses.select("request_id", "total_connections", "top_connection"), expected
    )
    assert serving.lookup_live(spark, tmp_path / "output", 1).first()[:3] == (
        "success",
        1,
        3,
    )
    assert serving.lookup_live(spark, tmp_path / "absent", 1).first().status == "error"


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(
    folder, topic
):
    true_counts = {1: 30_000, 2: 460, 3: 260}
    receivers = [
        *range(100, 30_100),
        *(user for user, count in true_counts.items() for _ in range(count)),
    ]
    receivers += range(40_000, 70_000)
    for start in range(0, len(receivers), 31_000):
        topic.add(
            *(encode_payload(0, user, 0) for user in receivers[start : start + 31_000])
        )

    heavy_hitters = (
        HeavyHitters(folder / "output").catch_up(topic.stream(batch_limit=1)).collect()
    )
    assert {row.user_id for row in heavy_hitters} == {1, 2}
    for user, estimate, total in heavy_hitters:
        assert (
            total == len(receivers)
            and abs(estimate - true_counts[user]) <= 0.001 * total
        )
