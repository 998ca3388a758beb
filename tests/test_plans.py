"""Tests for skew handling, ordering within large groups and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, lead, spark_partition_id

from tests.support import assert_rows, get_physical_plan
from tieweave.plans.literals import create_literal_df
from tieweave.plans.loops import AQE_ENABLED, SHUFFLE_PARTITIONS, tune_shuffle_for_rows
from tieweave.plans.ordering import (
    SLICE_COLUMN,
    Lead,
    Ordering,
    LagNonNull,
    RunningTotal,
)
from tieweave.plans.pruning import compute_covering_ranges, overlaps_ranges
from tieweave.plans.scratch import (
    MaterializedResult,
    materialize,
    scratch_scope,
    get_shared_directory,
)
from tieweave.plans.sizes import with_size_statistics, prune_lookup_table
from tieweave.plans.skew import salted_join, skew_join, top_k
from tieweave.session import overridden


@pytest.fixture
def skewed(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id % 500, 7) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations(
    spark, cluster_plans, skewed, how
):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    counts = skewed.groupBy("key").count().filter("key % 2 = 1")
    # The checksum reads both sides; the optimizer would eliminate an outer join whose columns are unused.
    checksum = F.sum(F.hash("*"))
    with overridden(spark, small_partition_conf):
        result = skew_join(skewed, counts, "key", how).groupBy("key").agg(checksum)
        assert_rows(
            result,
            skewed.join(counts, "key", how).groupBy("key").agg(checksum).collect(),
        )
    assert "skew=true" in get_physical_plan(result)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, cluster_plans, skewed
):
    joined = salted_join(
        skewed,
        create_literal_df(spark, [(7, "hot")], "key long, note string"),
        "key",
        spread_by="value",
    )
    sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == skewed.filter("key = 7").count() and max(sizes) < 0.6 * sum(
        sizes
    )


def test_top_k_limits_groups_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        top_k(skewed, ["key"], ["value"], 3, "place")
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    with pytest.raises(ValueError, match="k must lie"):
        top_k(skewed, ["key"], ["value"], 10**6, "place")


def test_skewed_group_is_split_into_balanced_slices(cluster_plans, skewed):
    sizes = [
        row["count"]
        for row in Ordering(["key"], ["value"])
        .cut(skewed)
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert max(sizes) < 0.35 * sum(sizes)


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.parametrize("by", [None, "at div 7"])
def test_sliced_scan_matches_native_window(spark, cluster_plans, group, by):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 2, 2, 2, 3]), i, i % 5, i if i % 97 == 5 else None)
        for i in range(300)
    ]
    df = create_literal_df(spark, rows, "key long, at long, amount long, rare long")
    ordering = Ordering(group, ["at"])
    window = Window.partitionBy(*group).orderBy("at")

    actual = ordering.scan(
        ordering.cut(df, by and expr(by)),
        total=RunningTotal(col("amount")),
        last_rare=LagNonNull(col("rare")),
        next_at=Lead(col("at")),
    )
    expected = df.select(
        "*",
        F.sum("amount").over(window).alias("total"),
        last("rare", True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("last_rare"),
        lead("at").over(window).alias("next_at"),
    )
    assert_rows(actual.select(expected.columns), expected.collect())


@pytest.mark.parametrize("merge_small_partitions", ["true", "false"])
def test_row_numbers_are_independent_of_slice_count(spark, merge_small_partitions):
    df = spark.range(200).selectExpr("id % 3 AS key", "id")
    with overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_small_partitions}
    ):
        numbered = Ordering(["key"], ["id"]).number(df, "place")
        assert_rows(numbered, [(i % 3, i, i // 3 + 1) for i in range(200)])
    assert numbered.dtypes[-1] == ("place", "bigint")


@pytest.mark.parametrize("column, is_broadcast", [("key", True), ("value", False)])
def test_initial_plan_broadcasts_only_when_measured_size_is_small(
    spark, skewed, column, is_broadcast
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        joined = skewed.join(
            with_size_statistics(skewed.select(column).distinct()), column
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast


def test_large_lookup_table_is_pruned_without_shuffle(spark):
    table = spark.range(100_000).toDF("key")
    keys = create_literal_df(spark, [(5,), (5,), (None,), (-1,)], "key long")
    assert prune_lookup_table(table, keys) is table
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        pruned = prune_lookup_table(table, keys)
        assert_rows(pruned, [(5,)])
    assert "Exchange" not in get_physical_plan(pruned).partition("Range (0, 100000")[0]


@pytest.mark.parametrize(
    "rows, partitions, adaptive", [(100, "1", "false"), (10**9, "4000", "true")]
)
def test_shuffle_config_is_tuned_for_row_count_and_restored(
    spark, rows, partitions, adaptive
):
    with overridden(spark, {SHUFFLE_PARTITIONS: "5000"}):
        with tune_shuffle_for_rows(spark, rows):
            assert (
                spark.conf.get(SHUFFLE_PARTITIONS),
                spark.conf.get(AQE_ENABLED),
            ) == (partitions, adaptive)
        assert (spark.conf.get(SHUFFLE_PARTITIONS), spark.conf.get(AQE_ENABLED)) == (
            "5000",
            "true",
        )


def test_covering_ranges_include_all_values_and_isolate_outlier(spark):
    times = spark.range(500).selectExpr(
        "if(id = 0, -9223372036854775808L, 1000000 + id * id) AS time"
    )
    ranges = compute_covering_ranges(times, "time")
    assert len(ranges) == 32 and ranges[0] == (-(2**63), -(2**63))
    assert times.filter(overlaps_ranges(ranges, "time", "time")).count() == 500


def test_covering_ranges_fall_back_to_full_range_for_high_cardinality(spark):
    assert compute_covering_ranges(spark.range(50_000), "id") == [(-(2**63), 2**63 - 1)]


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_iteration_keeps_only_latest_state_in_shared_directory(spark):
    previous = MaterializedResult(spark.range(5))
    previous_files = get_input_files(previous.rows)
    latest = previous.replaced_by(
        previous.rows.selectExpr("id * 2 AS id"), total=F.sum("id")
    )
    assert latest["total"] == 20
    assert not any(file.exists() for file in previous_files)
    assert all(
        file.is_relative_to(urlparse(get_shared_directory(spark)).path)
        for file in get_input_files(latest.rows)
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = get_input_files(materialize(unscoped_df))
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_directory(session)
