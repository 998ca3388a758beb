"""Tests for atomic commits, idempotent writes and by-name column resolution in output tables."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, lit

from tests.support import assert_rows, get_physical_plan
from tieweave.plans.literals import create_literal_df
from tieweave.sources import tables
from tieweave.sources.connections import ConnectionsTable
from tieweave.sources.dataset import MissingTableError
from tieweave.sources.tables import (
    AppendTable,
    IntegrityError,
    KeyedTable,
    SchemaMismatchError,
    VersionedTable,
)

KEY_VALUE_SCHEMA = "key bigint, value bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, KEY_VALUE_SCHEMA)


def test_read_returns_latest_version(folder, pairs):
    table = VersionedTable(folder)
    with pytest.raises(MissingTableError):
        table.read()
    table.publish(pairs((1, 1)))
    snapshot_df = table.read()
    assert table.publish(
        snapshot_df.unionByName(pairs((2, 2))), metrics={"rows": count("*")}
    ) == {"rows": 2}
    assert_rows(VersionedTable(folder).read(), [(1, 1), (2, 2)])
    assert_rows(snapshot_df, [(1, 1)])


def test_failed_write_or_check_keeps_previous_version_and_cleans_staging(folder, pairs):
    def fail_check(written_df):
        raise IntegrityError(f"{written_df.count()} rows are too few")

    table = VersionedTable(folder)
    table.publish(pairs((1, 1)))
    with pytest.raises(IntegrityError):
        table.publish(pairs((2, 2)), check=fail_check)
    with pytest.raises(PySparkException):
        table.publish(pairs((2, 2), (3, 0)).selectExpr("key", "key div value AS value"))
    assert_rows(table.read(), [(1, 1)])
    assert (folder / "_staging").names() == []


def test_append_resolves_columns_by_name_and_skips_replayed_batch(folder, pairs):
    table = AppendTable(folder / "table", KEY_VALUE_SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    table.append(pairs((1, 2)), "a")
    table.append(pairs((3, 4)).select("value", "key"), "b")
    assert table.append(pairs((3, 4)), "b") is None
    assert_rows(table.read(), [(1, 2), (3, 4)])


def test_rejects_schema_mismatch(folder, pairs):
    mismatched_df = pairs((1, 2)).withColumn("value", lit("two"))
    mismatched_df.write.parquet((folder / "table").path)
    table = AppendTable(folder / "table", KEY_VALUE_SCHEMA)
    with pytest.raises(SchemaMismatchError, match="value:bigint"):
        table.check_existing()
    with pytest.raises(SchemaMismatchError):
        table.append(mismatched_df, "a")


def test_first_batch_creates_catalog_table(spark, folder):
    table = ConnectionsTable(folder / "table", catalog_name="appended_pairs")
    assert not spark.catalog.tableExists("appended_pairs")
    for batch_id, row in (("a", (1, 2, 5)), ("b", (3, 4, 6)), ("b", (3, 4, 6))):
        table.append(
            create_literal_df(
                spark, [row], "source_user long, friend long, connection_strength long"
            ),
            batch_id,
        )
    assert_rows(spark.table("appended_pairs"), [(1, 2, 5, 0), (3, 4, 6, 1)])


@pytest.mark.parametrize("compact_every", [2, 64])
def test_upsert_updates_and_deletes_keys(folder, pairs, compact_every):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], compact_every)
    is_tombstone = col("value").isNull()
    table.upsert(pairs((1, 10), (2, 20), (3, 30), (9, None)), "a", remove=is_tombstone)
    table.upsert(pairs((2, 21), (3, None), (4, 40)), "b", remove=is_tombstone)
    table.upsert(pairs((2, 22), (4, None)), "c", remove=is_tombstone)
    assert table.upsert(pairs((1, 99)), "c") is None
    table.upsert(pairs((4, 41)), "d")

    assert_rows(table.read(), [(1, 10), (2, 22), (4, 41)])
    assert_rows(
        table.read(among=pairs((2, 0), (2, 0), (3, 0)).select("key")), [(2, 22)]
    )
    assert len(table.superseded()) == (3 if compact_every == 2 else 0)


def test_upsert_replaces_all_rows_for_key(folder, pairs):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(pairs((1, 10), (1, 11), (2, 20)), "a")
    table.upsert(pairs((1, 12), (1, 13)), "b")
    assert_rows(table.read(), [(1, 12), (1, 13), (2, 20)])


def test_empty_batch_does_not_create_table(folder, pairs):
    table = AppendTable(folder / "table", KEY_VALUE_SCHEMA)
    assert table.append(pairs(), "a") == {"rows": 0}
    assert not table.exists()


def test_compaction_skips_much_larger_commit_and_preserves_tombstones(
    spark, folder, pairs
):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], compact_every=3)
    rng = random.Random(5)
    table.upsert(spark.range(50_000).selectExpr("id AS key", "id AS value"), "start")
    (initial_commit,) = folder.names()
    expected = {key: key for key in range(12)}
    for batch_id in "abcdefg":
        changes = {
            key: rng.choice([None, rng.randrange(100)])
            for key in rng.sample(range(12), 4)
        }
        table.upsert(pairs(*changes.items()), batch_id, remove=col("value").isNull())
        expected.update(changes)

    assert_rows(
        table.read().filter("key < 12"),
        [row for row in expected.items() if row[1] is not None],
    )
    assert table.superseded() and folder / initial_commit not in table.superseded()
    assert table.upsert(pairs((1, 1)), "a") is None


def test_key_filter_is_pushed_down_for_large_table(folder, pairs, monkeypatch):
    monkeypatch.setattr(tables, "_WORTH_PRUNING_BYTES", 0)
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(pairs((-7, 1), (5, 2), (900, 3)), "a")
    table.upsert(pairs((5, 4), (900, 5)), "b")
    result_df = table.read(among=pairs((-7, 0), (900, 0)).select("key"))
    assert_rows(result_df, [(-7, 1), (900, 5)])
    assert "GreaterThanOrEqual(key,-7)" in get_physical_plan(result_df)
    assert table.read(among=pairs().select("key")).isEmpty()


def test_listing_handles_commas_and_excludes_hidden_entries(tmp_path, folder):
    for name in ("b,c", "a", "_hidden", ".hidden"):
        (tmp_path / "x,y" / name).mkdir(parents=True)
    assert (folder / "x,y").names() == ["a", "b,c"]
    assert (folder / "x,y" / "a").names() == (folder / "absent").names() == []


def test_read_with_pending_rows_matches_upsert_result(folder, pairs):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    keys_df = pairs((1, 0), (2, 0), (3, 0), (4, 0), (None, 0)).select("key")
    pending_df = pairs((1, 5), (3, None), (9, 9))
    assert_rows(table.read(keys_df, pending_df), [(1, 5), (3, None)])

    table.upsert(pairs((1, 10), (1, 11), (2, 20), (2, 21), (3, 30), (4, 40)), "first")
    table.upsert(pairs((3, 0), (4, 0)), "second", remove=lit(True))
    expected = [(1, 5), (2, 20), (2, 21), (3, None)]
    assert_rows(table.read(keys_df, pending_df), expected)
    assert_rows(table.read(pending=pending_df), [*expected, (9, 9)])
    assert get_physical_plan(table.read(keys_df, pending_df)).count("FileScan") == 1

    table.upsert(pending_df, "third")
    assert_rows(table.read(keys_df), expected)
    assert_rows(table.read(keys_df, pending_df), expected)
