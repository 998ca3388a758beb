"""Integration tests for the jobs and the corpus pipeline on the sample data."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

import corpus_pipeline
from tests.llm.corpus import library_tokenizer
from tests.support import assert_rows
from tieweave import cli
from tieweave.llm import jobs
from tieweave.plans.scratch import materialize
from tieweave.sources.dataset import Dataset


@pytest.fixture
def data(spark, medium_data):
    return Dataset(spark, medium_data)


def test_html_extraction_returns_article_blocks_for_every_page(
    spark, data, medium_data
):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (page_id, url, extract_article(page))
        for page_id, url, page in data.read_as_stored("pages").collect()
    ]
    assert_rows(
        jobs.html_extraction(spark, medium_data),
        [(*row, len(row[2])) for row in expected],
    )


@pytest.mark.parametrize(
    "job, label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")]
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, data, medium_data, tmp_path, job, label
):
    predictions_df = materialize(job(spark, medium_data))
    labels_df = data.read_as_stored("labels")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions_df.collect()
    )
    eval_df = labels_df.join(predictions_df, "doc_id")
    assert (
        eval_df.filter("held_out")
        .agg(avg((col(label) == col("predicted")).cast("int")))
        .first()[0]
        > 0.95
    )

    flipped_labels_df = eval_df.selectExpr(
        "doc_id", f"if(held_out, 1 - {label}, {label}) AS {label}"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    data.read_as_stored("documents").select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(job(spark, str(tmp_path)), predictions_df.collect())


def test_held_out_languages_are_predicted(spark, data, medium_data):
    eval_rows = (
        jobs.language_id(spark, medium_data)
        .join(data.read_as_stored("documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in eval_rows
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in eval_rows if row.held_out]) > 0.99
    )


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, small_data):
    reference_tokenizer = library_tokenizer(jobs.WORD_TOKENIZER)
    expected = []
    for row in jobs.read_documents(spark, small_data).collect():
        ids = reference_tokenizer.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_rows(jobs.bpe_round_trip(spark, small_data), expected)


@pytest.mark.parametrize(
    "command, column",
    [("chat_examples", "loss_start"), ("fingerprints", "fingerprint")],
)
def test_jobs_run_as_cli_commands(
    spark, small_data, monkeypatch, capsys, command, column
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert cli.main([command, "--data-dir", small_data], jobs.COMMANDS) == 0
    assert column in capsys.readouterr().out


def test_exact_dedup_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
        assert_rows(
            jobs.exact_dedup(spark, medium_data),
            conn.sql(jobs.EXACT_DUPLICATES_SQL).fetchall(),
        )


@pytest.mark.parametrize("job", [jobs.exact_dedup, jobs.near_dedup])
def test_results_are_unchanged_after_shuffle_data_loss(
    spark, request, shuffled_joins, small_data, job
):
    baseline_rows = job(spark, small_data).collect()
    request.getfixturevalue("losing_executor")
    assert_rows(job(spark, small_data), baseline_rows)


def test_each_stage_removes_documents_and_remaining_tokens_are_all_packed(
    spark, medium_data
):
    docs_df = jobs.read_documents(spark, medium_data)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, medium_data))
        assert docs_df.dtypes == previous_df.dtypes and set(docs_df.collect()) < set(
            previous_df.collect()
        )

    reference_tokenizer = library_tokenizer(jobs.BYTE_TOKENIZER)
    token_ids_by_doc = {
        row.doc_id: np.array([*reference_tokenizer.encode(row.text).ids, 1], "<u4")
        for row in docs_df.collect()
    }
    pieces = corpus_pipeline.run(spark, medium_data).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )


@pytest.mark.parametrize(
    "rows", [[], [(None,) * 4, (1, "", None, None), *[(2, "a b c", "en", "web")] * 2]]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    docs_df.withColumns({"quality": lit("x"), "toxic": lit("y")}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = [(None, None, None), (1, None, 0), *[(2, 1, 0)] * 2] if rows else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "doc_tokens")
    assert_rows(packed_df, [(1, 1), (2, 4)] if rows else [])
