"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.support import assert_rows, write_dataset
from tieweave import cli


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "words",
    [
        [],
        ["ingest", "--source", "topic"],
        ["ingest", "--table", "connections"],
        ["publish", "--data-dir", "data"],
        ["lookup", "--table", "connections", "--user-id", "seven"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, capsys, words):
    with pytest.raises(SystemExit) as exc_info:
        run(*words)
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_every_job_has_help_and_readme_entry(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    parser = cli.build_parser()
    for name in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--result" in capsys.readouterr().out
        assert f"| `{name}` |" in readme


def test_publish_ingest_and_lookup_end_to_end(spark, run, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data", initial_edges=[(1, 2, 10), (1, 2, 11), (3, 1, 12)]
    )
    topic, table, result = (tmp_path / name for name in ("topic", "table", "result"))
    assert run("publish", "--data-dir", data_dir, "--sink", topic) == 0
    assert run("ingest", "--source", topic, "--table", table, "--no-live") == 0
    assert (
        run(
            "lookup",
            "--table",
            table,
            "--user-id",
            1,
            "--result",
            result,
            "--result-format",
            "json",
        )
        == 0
    )
    assert_rows(spark.read.json(str(result)), [(2, 2, 1), (3, 1, 2)])


def test_streaming_job_accepts_source_override(run, empty_data, odd_data, capsys):
    assert (
        run(
            "approx_heavy_users",
            "--data-dir",
            empty_data,
            "--source",
            f"{odd_data}/edge_messages.parquet",
        )
        == 0
    )
    assert "7929" in capsys.readouterr().out


def test_missing_table_or_invalid_id_exits_with_error(run, odd_data, tmp_path, logged):
    assert run("lookup", "--table", tmp_path / "absent", "--user-id", 1) == 1
    assert run("connections_lookup", "--data-dir", odd_data, "--user-id", -1) == 1
    assert "does not exist" in logged.text and "non-negative" in logged.text
