"""Tests for ingestion, compaction, purge and lookup on the connections table, by path and by catalog name."""

import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    utc_datetime,
    encode_payload,
    write_dataset,
    write_table,
)
from tieweave.jobs import serving, upkeep


@pytest.fixture
def name():
    return f"connections_{uuid.uuid4().hex}"


def write_deletion_dataset(path, user, **tables):
    return write_dataset(
        path / f"deleting-{user}",
        feature_changes=[(1, user, utc_datetime(0), True)],
        **tables,
    )


def lookup_records(spark, table):
    return serving.lookup(spark, str(table), 1).drop("list_rank")


def test_lookup_on_purged_copy_reads_only_latest_version(spark, tmp_path):
    for user in (2, 3):
        data_dir = write_deletion_dataset(
            tmp_path, user, stored_connections=[(1, 3, 1, 0), (1, 4, user, 0)]
        )
        upkeep.deleted_user_purge(spark, data_dir, tmp_path / "copy")
    assert_rows(lookup_records(spark, tmp_path / "copy"), [(4, 3)])


def test_catalog_persists_across_processes(tmp_path, topic, monkeypatch):
    def run_cli(*args):
        command = [sys.executable, "-m", "tieweave", *args, "--catalog-dir", "catalog"]
        return subprocess.run(
            command,
            cwd=tmp_path,
            capture_output=True,
            text=True,
            check=True,
            timeout=600,
        ).stdout

    monkeypatch.setenv("PYTHONPATH", str(Path(__file__).parents[1]))
    topic.add(encode_payload(1, 4711, 0))
    run_cli(
        "ingest",
        "--source",
        topic.path,
        "--table",
        "table",
        "--catalog-name",
        "ties",
        "--no-live",
    )
    assert "4711" in run_cli("lookup", "--table", "ties", "--user-id", "1")
