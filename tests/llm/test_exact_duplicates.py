"""Tests for exact deduplication against a reference implementation that groups by the full text."""

import string
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, length, lit, when

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    edge_case_rows,
)
from tests.support import assert_rows
from tests.topics import crash_once_after_each_table_is_written, restart_until_done
from tieweave.llm.exact_duplicates import (
    ExactDedup,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]

BATCHES = [
    [(5, "Apple"), (1, "pear"), (2, "É"), (3, None), (4, "plum ")],
    [(0, "APPLE"), (7, "é"), (8, ""), (9, "plum"), (9, "plum")],
    [(10, "apple"), (None, "Pear"), (12, "fig")],
]


def expected_dedup_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(ASCII_LOWERCASE_TABLE)].append(doc_id)
    ranked_groups = (
        sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for ids in groups.values()
    )
    return [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked_groups
        for rank, doc_id in enumerate(ids)
    ]


def always_colliding(text):
    return when(length(text) >= 0, lit(b"0"))


@pytest.mark.parametrize("digest", [sha256, always_colliding])
def test_incremental_dedup_handles_restarts_crashes_and_hash_collisions(
    spark, folder, monkeypatch, digest
):
    def run_job():
        job = ExactDedup(folder / "state", folder / "my corpus", digest=digest)
        return job.catch_up(job.new_files())

    crashed_tables = crash_once_after_each_table_is_written(monkeypatch)
    for batch_number, rows in enumerate(BATCHES, start=1):
        create_df(spark, "doc_id int64, text string", rows).write.parquet(
            (folder / "my corpus").path, mode="append"
        )
        crashed_tables.clear()
        assert_rows(
            restart_until_done(run_job).select(DEDUP_COLUMNS),
            expected_dedup_rows(sum(BATCHES[:batch_number], [])),
        )


def test_first_id_is_stable_and_batches_read_only_files_with_matches(
    spark, folder, tmp_path
):
    def ingest_batch(name, *rows):
        create_df(spark, "doc_id int64, text string", rows).coalesce(1).write.parquet(
            str(tmp_path / "corpus" / name)
        )
        job.catch_up(job.new_files())

    job = ExactDedup(folder / "state", folder / "corpus")
    ingest_batch("a", (5, "one"))
    ingest_batch("b", (6, "two"))
    (unrelated_file,) = (tmp_path / "corpus" / "b").glob("*.parquet")
    unrelated_file.write_bytes(b"deliberately corrupted")
    ingest_batch("c", (1, "ONE"), (9, "One"))
    assert_rows(
        job.ledger.read().select("doc_id", "first_id"), [(5, 5), (6, 6), (1, 5), (9, 5)]
    )
    assert (
        "RocksDBStateStoreProvider"
        in next((tmp_path / "state").rglob("offsets/0")).read_text()
    )

    unrelated_file.unlink()
    with pytest.raises(StreamingQueryException, match="are missing"):
        ingest_batch("d", (7, "two"))


def test_invalid_utf8_is_compared_as_raw_bytes(spark):
    raw_df = create_df(
        spark,
        "doc_id int64, text binary",
        [(1, b"A\xff"), (2, b"a\xff"), (3, b"a\xfe")],
    )
    docs_df = raw_df.withColumn("text", col("text").cast("string"))
    assert_rows(
        find_exact_duplicates(docs_df).select("doc_id", "keep_id"),
        [(1, 2), (2, 2), (3, 3)],
    )


def test_handles_hot_key_and_long_texts_with_common_prefix(spark, shuffled_joins):
    texts = [
        *["Hot", "hot"] * 1500,
        *map(str, range(500)),
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT.upper() + "A",
    ]
    assert_rows(
        find_exact_duplicates(create_documents_df(spark, texts)).select(DEDUP_COLUMNS),
        expected_dedup_rows(enumerate(texts)),
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    text_by_id = dict(edge_case_rows())
    deduped_df = drop_exact_duplicates(create_edge_case_documents_df(spark))
    assert deduped_df.columns == create_edge_case_documents_df(spark).columns
    assert_rows(
        deduped_df,
        [
            (doc_id, text_by_id[doc_id], None, *CONFLICTING_COLUMNS)
            for doc_id, *_, is_kept in expected_dedup_rows(edge_case_rows())
            if is_kept
        ],
    )


def test_plain_scan_is_not_copied_and_filters_are_respected(spark, tmp_path):
    create_documents_df(spark, ["a", "A", "b"]).write.parquet(str(tmp_path / "docs"))
    source_df = spark.read.parquet(str(tmp_path / "docs"))
    deduped_df = drop_exact_duplicates(source_df)
    assert set(source_df.inputFiles()) <= set(deduped_df.inputFiles())
    assert_rows(deduped_df, [(1, "A"), (2, "b")])
    assert_rows(
        drop_exact_duplicates(source_df.filter("doc_id <> 1")), [(0, "a"), (2, "b")]
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []
