"""Tests for the number of records read per live lookup micro-batch."""

from tests.support import (
    assert_rows,
    utc_datetime,
    encode_payload,
    records_read,
    write_dataset,
)
from tieweave.jobs import streams
from tieweave.sources.dataset import Dataset
from tieweave.streaming.serving import LiveLookups

MESSAGE_COUNT = 1000


def test_batch_scans_existing_connections_once_without_rereading_own_writes(
    spark, tmp_path, topic, cluster_plans
):
    data_dir = write_dataset(
        tmp_path,
        edge_messages=None,
        lookup_requests=[(1, None, utc_datetime(10_000), "1")],
    )

    def run_lookups():
        return streams.stream_live_lookups(spark, data_dir, tmp_path / "output")

    topic.add(*(encode_payload(1, 2 + i, 0) for i in range(MESSAGE_COUNT)))
    assert records_read(spark, run_lookups) < 1.1 * MESSAGE_COUNT

    # Each connection is stored twice, once per endpoint.
    topic.add(encode_payload(1, 7, 0))
    assert records_read(spark, run_lookups) < 2.1 * MESSAGE_COUNT
    assert_rows(run_lookups(), [(1, "success", 1, MESSAGE_COUNT, 7, None)])


def test_lookups_handle_edge_cases_and_count_corrections_during_compaction(
    spark, tmp_path, folder, topic
):
    lookups = [(1, "1"), (1, "1"), (2, None), (3, "5"), (4, "6")]
    requests = [
        (request_id, None, utc_datetime(10_000), user) for request_id, user in lookups
    ]
    stored_rows = [(1, 2, 1, 0), (1, 2, 1, 0), (2, 1, 2, 1), (1, 1, 1, 0)]
    data_dir = write_dataset(
        tmp_path,
        edge_messages=None,
        lookup_requests=requests,
        stored_connections=stored_rows,
    )
    dataset = Dataset(spark, data_dir)
    job = LiveLookups(
        folder / "output",
        dataset.read("stored_connections"),
        dataset.stream("lookup_requests"),
    )
    job.connections.compact_every = 1

    # The null and empty payloads are synthetic test cases.
    topic.add(encode_payload(1, 3, 0), encode_payload(5, 5, 0), None, b"")
    topic.add(encode_payload(1, 3, 0), encode_payload(1, 3, 0), encode_payload(2, 1, 0))
    expected = [
        (1, "success", 1, 4, 3, None),
        (2, "error", None, None, None, "no user id was given"),
        (3, "success", 5, 1, 5, None),
        (4, "success", 6, 0, None, None),
    ]
    assert_rows(job.catch_up(topic.stream(batch_limit=1)), expected)
