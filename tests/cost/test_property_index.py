"""Tests that the property index is built in tasks of bounded size."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows
from tieweave.maintenance import property_index
from tieweave.maintenance.property_index import PropertyIndex
from tieweave.operators.filters import property_values
from tieweave.plans.literals import create_literal_df
from tieweave.plans.scratch import materialize

ENDPOINT_EXPRESSIONS = {
    "even": ("id % 500", "id % 499"),
    "hot sender": ("if(id % 3 = 0, 7, id % 500)", "id % 499"),
    "hot pair": ("if(id % 3 = 0, 7, id % 500)", "if(id % 3 = 0, 8, id % 499)"),
}


@pytest.mark.parametrize("shape", ENDPOINT_EXPRESSIONS)
def test_task_size_is_bounded_when_indexing_single_large_file(
    spark, folder, cluster_plans, monkeypatch, shape
):
    partition_sizes = []

    def property_values_spy(*args):
        values = property_values(*args)
        partition_sizes.extend(
            count for _, count in values.groupBy(spark_partition_id()).count().collect()
        )
        return values

    monkeypatch.setattr(property_index, "property_values", property_values_spy)
    monkeypatch.setattr(property_index, "_CELLS_PER_TASK", 1000, raising=False)
    sender, receiver = ENDPOINT_EXPRESSIONS[shape]
    ids = spark.range(1, 6001, numPartitions=1)
    features = materialize(ids.selectExpr("id AS user_id", "id AS view_count"))
    edges = materialize(
        ids.selectExpr(
            f"{sender} AS user_id_1", f"{receiver} AS user_id_2", "id AS event_ms"
        )
    )
    original_conf = dict(spark.conf.getAll)

    index = PropertyIndex(folder)
    index.build(features, edges)
    assert max(partition_sizes) < 1000
    assert (
        max(
            count
            for _, count in index.table.read()
            .groupBy("_metadata.file_path")
            .count()
            .collect()
        )
        < 2000
    )
    assert (
        index.values()
        .filter("property_name = 'event_ms' AND matching_rows = 1")
        .count()
        == 6000
    )
    assert dict(spark.conf.getAll) == original_conf


def test_indexes_nulls_self_loops_duplicates_and_maps(spark, folder, cluster_plans):
    features = create_literal_df(
        spark,
        [(1, "en"), (1, "en"), (None, "en"), (2, ""), (3, None)],
        "user_id long, tag string",
    )
    endpoints = [(1, 2), (1, 2), (2, 1), (3, 3), (None, 4), (5, None), (None, None)]
    edges = create_literal_df(
        spark, endpoints, "user_id_1 long, user_id_2 long"
    ).selectExpr("*", "map('a', 1) AS tag")
    index = PropertyIndex(folder)
    index.build(features, edges)
    expected = [("node", "tag", "en", 3, 1), ("edge", "tag", "{a -> 1}", 7, 5)]
    assert_rows(index.values().filter("property_name = 'tag'"), expected)

    index.build(features.limit(0), edges.limit(0))
    assert_rows(index.values(), [])
