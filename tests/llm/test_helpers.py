"""Tests for the text block, n-gram, sampling, join and row locator helpers."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import LONG_TEXT, create_df, generate_text
from tests.support import assert_rows, get_physical_plan
from tieweave.llm import arrays, joins, locators
from tieweave.llm.ngrams import ngram_keys, split_keys
from tieweave.llm.samples import draw_sample, select_labelled_texts
from tieweave.llm.workers import ROW_BITS, iter_blocks, map_texts


def test_blocks_are_bounded_and_never_split_a_text():
    texts = ["abc", "d" * 50, "ef", "gh", *[""] * 9000]
    blocks = [
        block.to_pylist() for block in iter_blocks(pa.array(texts), block_bytes=5)
    ]
    assert sum(blocks, []) == texts
    assert blocks[:2] == [["abc"], ["d" * 50]] and max(map(len, blocks)) == 2**ROW_BITS


def test_key_counts_are_independent_of_merge_frequency(monkeypatch):
    monkeypatch.setattr(arrays, "_UNMERGED_KEYS", 10)
    key_batches = np.random.default_rng(0).integers(100, size=(40, 25))
    assert dict(zip(*arrays.count_keys(key_batches))) == Counter(key_batches.ravel())


def test_ngrams_span_window_boundaries_but_not_word_boundaries():
    texts = ["Ab  c", "", LONG_TEXT[:200_000], "z"]
    keys, counts = arrays.count_keys(ngram_keys(pa.array(texts), (1, 2, 4)))
    for row, text in enumerate(texts):
        padded = " ".join(["", *text.lower().split(), ""])
        ngrams = (
            padded[start : start + size]
            for size in (1, 2, 4)
            for start in range(len(padded) - size + 1)
        )
        expected = Counter(ngram for ngram in ngrams if " " not in ngram[1:-1])
        assert sorted(counts[split_keys(keys)[0] == row]) == sorted(expected.values())


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_utf8_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert_rows(
        invalid_utf8_df.select(map_texts(pc.utf8_upper, "text", "string")),
        [("A\N{REPLACEMENT CHARACTER}B",)],
    )


def test_sample_respects_row_and_size_limits_regardless_of_duplicates_and_partitioning(
    spark,
):
    rows = [
        *((generate_text(20, seed), seed % 2) for seed in range(60)),
        ("no label", None),
        ("other label", 2),
    ]
    rows += rows[:30] * 20
    labelled_df = select_labelled_texts(
        create_df(spark, "text string, mark int32", rows), "text", "mark"
    )
    assert len(draw_sample(labelled_df, 100, 10**6)[0]) == 60
    texts, labels = draw_sample(labelled_df, 40, 10**6)
    assert len(texts) == 40 and set(zip(texts.to_pylist(), labels)) <= set(rows)
    size_limited_texts = draw_sample(labelled_df.repartition(7), 40, 3000)[
        0
    ].to_pylist()
    assert (
        2800 < sum(map(len, size_limited_texts)) <= 3000
        and size_limited_texts == texts.to_pylist()[: len(size_limited_texts)]
    )


def test_join_keys_are_broadcast_only_within_size_limit(
    spark, cluster_plans, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5 * joins.KEY_BYTES)
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_with_keys(spark.range(100), spark.range(5), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        joins.join_with_keys(spark.range(100), spark.range(6), "id")
    )


@pytest.mark.parametrize("bitmaps_per_wave", [100, 4])
def test_rows_are_selected_by_location_without_a_shuffle(
    spark, cluster_plans, monkeypatch, bitmaps_per_wave
):
    monkeypatch.setattr(locators, "_BITMAPS_PER_WAVE", bitmaps_per_wave)
    corpus = locators.Corpus.of(spark.range(0, 350_000, 1, 5))
    predicate = "id % 1001 > 0 AND id < 280000"
    locations_df = corpus.located(col("id")).filter(predicate).drop("id")
    for selected_df, negation in (
        (corpus.fetch(locations_df, col("id")), ""),
        (corpus.without(locations_df), "NOT"),
    ):
        assert "Exchange hashpartitioning" not in get_physical_plan(selected_df)
        expected_df = spark.range(350_000).filter(f"{negation} ({predicate})")
        assert (
            selected_df.select("id").toArrow().sort_by("id")["id"]
            == expected_df.toArrow()["id"]
        )
