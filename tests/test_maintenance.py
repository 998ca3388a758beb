"""Tests for the output and idempotency of table maintenance procedures."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import to_timestamp_ntz

from tests.support import (
    assert_matches_sql,
    assert_rows,
    utc_datetime,
    messages,
    encode_payload,
    get_physical_plan,
    write_dataset,
)
from tieweave.jobs import serving, sql, upkeep
from tieweave.maintenance import connections
from tieweave.maintenance.exports import GraphExport, ResponseExport
from tieweave.maintenance.feature_store import FeatureStore
from tieweave.maintenance.history import EdgeHistory
from tieweave.maintenance.property_index import PropertyIndex
from tieweave.maintenance.retention import RetainedEdges
from tieweave.maintenance.serving import ServingTable
from tieweave.operators.filters import compute_visibility
from tieweave.operators.lookups import get_records_for_users, responses
from tieweave.operators.strength import compacted
from tieweave.plans.literals import create_literal_df
from tieweave.schemas import VIEW_FILTERS
from tieweave.sources.dataset import Dataset
from tieweave.sources.tables import IntegrityError, VersionedTable


@pytest.fixture
def data(spark, odd_data):
    return Dataset(spark, odd_data)


def read_json_documents(table):
    files = Path(table.versions()[-1].path).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_compaction_with_strength_mismatch_is_not_published(data, folder, monkeypatch):
    stored_df = data.read("stored_connections")
    table = VersionedTable(folder)
    table.publish(stored_df)
    monkeypatch.setattr(
        connections, "compacted", lambda df: compacted(df.filter("batch_id > 0"))
    )
    with pytest.raises(IntegrityError):
        connections.compact(table.read(), table)
    assert_rows(table.read(), stored_df.collect())


def test_purge_is_idempotent(data, folder, logged):
    table = VersionedTable(folder)
    changes = data.read("feature_changes")
    connections.purge(data.read("stored_connections"), changes, table)
    assert ": 0 rows removed" not in logged.text
    connections.purge(table.read(), changes, table)
    assert ": 0 rows removed" in logged.text


def test_backfill_overwrites_only_affected_batches(spark, tmp_path):
    def run_backfill(name, *arrivals):
        rows = [
            row
            for second, payload in arrivals
            for row in messages([payload], second, second * 1000)
        ]
        data_dir = write_dataset(tmp_path / name, edge_messages=rows)
        return upkeep.batch_partials_backfill(spark, data_dir, tmp_path / "out")

    run_backfill(
        "first",
        (0, encode_payload(1, 2, 0)),
        (10, encode_payload(3, 4, 0)),
        (20, encode_payload(5, 6, 0)),
    )
    corrected = [
        (10, encode_payload(7, 8, 0)),
        (19, encode_payload(7, 8, 0)),
        (18, b""),
        (20, b""),
    ]
    for attempt in ("second", "third"):
        assert_rows(run_backfill(attempt, *corrected), [(0, 1, 2, 1), (1, 7, 8, 2)])


def test_retention_accounts_for_every_row_once(data, folder):
    edges = data.read("initial_edges")
    retained = RetainedEdges(folder)
    for _ in range(2):
        retained.expire(edges, upkeep.RETENTION_START_MS)
    archived_count = (
        retained.archive.read().agg(F.sum("connection_strength")).first()[0]
    )
    assert (
        archived_count
        + retained.kept.read().count()
        + retained.quarantine.read().count()
        == edges.count()
    )
    assert retained.kept.read().columns == [*edges.columns, "epoch_day"]
    assert retained.kept.versions()[-1].names()[0] == "epoch_day=20148"


def test_serving_lookup_prunes_to_one_bucket_of_sorted_files(data, folder):
    ServingTable(folder).build(data.read("stored_connections"), buckets=5)
    table = ServingTable(folder)
    result = table.neighbours_of(500)
    assert_rows(result, [(500, 1000 + i, 1) for i in range(30)])
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(
        result
    ) and "EqualTo(user_id,500)" in get_physical_plan(result)
    for file in table.read().inputFiles():
        user_ids = pq.read_table(urlparse(file).path)["user_id"].to_pylist()
        assert user_ids == sorted(user_ids)


def test_feature_merge_is_order_independent_and_idempotent(data, odd_data, folder):
    store = FeatureStore(folder)
    changes = data.read("feature_changes")
    store.seed(data.read("user_features"))
    for predicate in (
        "change_id >= 100",
        "change_id < 50",
        "change_id BETWEEN 40 AND 110",
    ):
        store.merge(changes.filter(predicate))
    assert store.merge(changes) == (0, 0, 0)
    assert_matches_sql(
        store.read().drop("bio", "created_at", "churned"),
        odd_data,
        sql.load_statement("feature_upsert"),
    )


def test_feature_upsert_logs_insert_update_and_delete_counts(spark, tmp_path, logged):
    features = [
        (user, "name", "en", 1, False, False, None, None, utc_datetime(5))
        for user in (1, 2, 3)
    ]
    changes = [
        (1, 1, utc_datetime(5), False),
        (2, 2, utc_datetime(6), True),
        (3, 3, utc_datetime(4), True),
    ]
    changes += [
        (4, 4, utc_datetime(0), False),
        (5, 5, utc_datetime(0), False),
        (6, 6, utc_datetime(0), True),
    ]
    upkeep.feature_upsert(
        spark, write_dataset(tmp_path, user_features=features, feature_changes=changes)
    )
    assert "2 users inserted, 1 updated, 1 deleted" in logged.text


def test_response_export_replaces_previous_export_and_separates_errors(
    spark, odd_data, tmp_path, folder
):
    requests = [
        (1, None, utc_datetime(0), "05"),
        (2, None, utc_datetime(0), "6"),
        *[(3, None, utc_datetime(0), "-1")] * 2,
    ]
    data_dir = write_dataset(
        tmp_path / "data", lookup_requests=requests, stored_connections=[(1, 5, 2, 0)]
    )
    for source in (odd_data, data_dir):
        serving.connections_response_export(spark, source, tmp_path / "export")

    export = ResponseExport(folder / "export")
    record = {"connected_to": 1, "connection_strength": 2}
    assert sorted(
        read_json_documents(export.responses), key=lambda response: response["user_id"]
    ) == [
        {
            "status": "success",
            "user_id": 5,
            "connections": [record],
            "total_connections": 1,
        },
        {"status": "success", "user_id": 6, "connections": [], "total_connections": 0},
    ]
    (error,) = read_json_documents(export.errors)
    assert (error["request_id"], error["status"], error["raw_user_id"]) == (
        3,
        "error",
        "-1",
    )
    assert "digits" in error["message"]


def test_responses_scan_connections_once(data):
    users = create_literal_df(data.spark, [(501,), (123_456,)], "user_id long")
    result = responses(
        get_records_for_users(data.read("stored_connections"), users), users
    )
    assert get_physical_plan(result).count("FileScan") == 1
    assert all(
        (row.status, row.total_connections) == ("success", len(row.connections))
        for row in result.collect()
    )


@pytest.mark.parametrize(
    "table, user_id, reason",
    [("absent", 1, "does not exist"), ("stored_connections", -1, "-1")],
)
def test_failed_lookup_returns_error_response(spark, odd_data, table, user_id, reason):
    (response,) = serving.lookup_response(
        spark, f"{odd_data}/{table}.parquet", user_id
    ).collect()
    body = json.loads(response.body)
    assert response.status == body["status"] == "error" and reason in body["message"]


def test_edge_history_deduplicates_overlapping_batches(data, odd_data, folder):
    for predicate in ("msg_offset % 3 > 0", "msg_offset % 3 < 2", "true"):
        history = EdgeHistory(folder)
        history.seed(data.read("initial_edges"))
        history.absorb(data.read("edge_messages").filter(predicate))
    assert_matches_sql(
        history.table.read(), odd_data, sql.load_statement("edge_history_consolidation")
    )


def test_any_column_can_be_indexed_and_filtered_on(spark, folder):
    nodes = [(1, "1969-12-31 23:59:59.9985"), (2, None)]
    features = create_literal_df(spark, nodes, "user_id long, seen string").withColumn(
        "seen", to_timestamp_ntz("seen")
    )
    edges = create_literal_df(
        spark,
        [(2, 3, 7), (None, None, 7), (4, 4, 0)],
        "user_id_1 long, user_id_2 long, `a.b` int",
    )
    PropertyIndex(folder).build(features, edges)
    assert_rows(
        PropertyIndex(folder).values().filter("property_name = 'a.b'"),
        [("edge", "a.b", "7", 2, 2)],
    )
    assert_rows(
        serving.select_nodes(spark, folder.path, "edge", "a.b", ["7", "0"]),
        [(2,), (3,)],
    )
    assert_rows(
        serving.select_nodes(spark, folder.path, "node", "seen", ["-2"]), [(1,)]
    )

    filters = create_literal_df(spark, [(1, "edge", "a.b", ["7"])], VIEW_FILTERS)
    assert_rows(
        compute_visibility(filters, features, edges, ["seen"], ["a.b"])
        .filter("hidden")
        .select("node_id"),
        [(1,), (4,)],
    )


def test_request_validation_partitions_by_status_and_preserves_raw_input(
    spark, odd_data, folder
):
    serving.request_validation(spark, odd_data, folder.path)
    (version,) = VersionedTable(folder).versions()
    assert version.names() == [
        "status=missing",
        "status=not_digits",
        "status=ok",
        "status=too_large",
    ]
    too_large_df = spark.read.parquet((version / "status=too_large").path).select(
        "raw_user_id"
    )
    assert_rows(too_large_df, [("9" * 30,), (str(2**63),)])


def test_graph_export_has_expected_fields_and_rejects_dangling_edges(
    spark, data, folder
):
    export = GraphExport(folder)
    export.write(data.read("stored_connections"), data.read("user_features"))
    assert {field for node in read_json_documents(export.nodes) for field in node} == {
        "id",
        "label",
        "lang",
        "bio",
    }
    assert {"from": 700, "to": 700, "connection_strength": 3} in read_json_documents(
        export.edges
    )
    with pytest.raises(IntegrityError):
        export.check_ends(
            create_literal_df(spark, [(700, 123_456)], "`from` long, `to` long")
        )
