"""Tests for the shuffle cost of a multi-level community map."""

from tests.cost.network import (
    ARC_COUNT,
    GRAPH,
    PAIRS,
    materialize_links,
    run_with_metric,
)
from tieweave.graph import communities


def test_user_links_are_not_replicated_per_level(spark):
    users = sorted(GRAPH)
    links = materialize_links(spark)
    sizes = dict(enumerate((75, 150, 300, 600, 1200), 1))
    rows = [
        (level, user, users[i // n * n], n)
        for level, n in sizes.items()
        for i, user in enumerate(users)
    ]
    levels = spark.createDataFrame(
        rows, "level int, user_id long, community_id long, community_size long"
    )
    map_rows, shuffle_records = run_with_metric(
        spark, lambda: communities.community_map(links, levels), "shuffleWriteRecords"
    )
    for level in sizes:
        level_rows = [row for row in map_rows if row.level == level]
        assert 2 * sum(row.links for row in level_rows) == ARC_COUNT
        assert sum(row.connection_strength for row in level_rows) == len(PAIRS)
    assert shuffle_records < 3 * ARC_COUNT
