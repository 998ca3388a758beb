"""Tests for the number of records the recommendation job writes to scratch storage."""

from collections import Counter

from tests.cost.network import ARC_COUNT, GRAPH, PAIRS, create_edges_df, run_with_metric
from tieweave.learning import recommendations


def test_writes_only_top_candidates(spark, folder):
    edges = create_edges_df(spark).selectExpr(
        "*", "pmod(xxhash64(user_id_1, user_id_2), 100) AS event_ms"
    )
    rows, output_records = run_with_metric(
        spark,
        lambda: recommendations.recommend(edges, 100, folder, count=2, horizon_ms=90),
        "outputRecords",
    )
    assert Counter(row.user_id for row in rows) == {sender: 2 for sender, _ in PAIRS}
    assert (
        not {row[:2] for row in rows} & set(PAIRS)
        and {row.suggested_user for row in rows} <= GRAPH.keys()
    )
    assert output_records < 5 * ARC_COUNT
