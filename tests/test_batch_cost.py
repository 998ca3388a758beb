"""Tests that the reads of a micro-batch or late iteration scale with its own size rather than the total state size."""

from itertools import combinations, pairwise
from statistics import median

import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.support import assert_rows, encode_payload, records_read
from tests.topics import Topic
from tieweave.functions.wire import encode_edge
from tieweave.graph import cores, frontier, paths
from tieweave.operators.edges import get_distinct_links, get_weighted_links
from tieweave.plans.literals import create_literal_df
from tieweave.sources import tables
from tieweave.streaming.conversations import UserSessions
from tieweave.streaming.network import (
    IncrementalComponents,
    LiveNetworkSize,
    NewConnections,
)
from tieweave.streaming.strength import HourlyStrength, RunningTotals

EDGE_SCHEMA = "user_id_1 long, user_id_2 long"
STORED_CONNECTION_EXPRESSIONS = (
    "user_id_1 AS source_user",
    "user_id_2 AS friend",
    "1L AS connection_strength",
    "0L AS batch_id",
)

JOBS = {
    "totals": lambda folder, edges: RunningTotals(
        folder, edges.selectExpr(*STORED_CONNECTION_EXPRESSIONS)
    ),
    "new connections": NewConnections,
    "components": IncrementalComponents,
    "network size": lambda folder, edges: LiveNetworkSize(folder),
    "sessions": lambda folder, edges: UserSessions(folder),
}


@pytest.mark.parametrize("name", JOBS)
def test_batch_reads_stay_bounded_when_state_grows_tenfold(
    spark, folder, tmp_path, monkeypatch, name
):
    def measure_batch_reads(pair_count):
        topic = Topic(spark, tmp_path / str(pair_count))
        edges = spark.range(pair_count).selectExpr(
            "2 * id AS user_id_1", "2 * id + 1 AS user_id_2"
        )
        payload_col = (
            encode_edge(col("user_id_1"), col("user_id_2"), lit(0))
            .cast("binary")
            .alias("payload")
        )
        edges.select(payload_col).write.parquet(str(topic.path / "backlog"))
        job = JOBS[name](folder / str(pair_count) / "output", edges)
        job.catch_up(topic.stream())
        topic.add(encode_payload(2, 3, 1), encode_payload(10, 9000, 1))
        return records_read(spark, lambda: job.catch_up(topic.stream()))

    monkeypatch.setattr(tables, "_WORTH_PRUNING_BYTES", 0)
    small_state_reads = measure_batch_reads(10_000)
    large_state_reads = measure_batch_reads(100_000)
    assert large_state_reads < max(2 * small_state_reads, 25_000)


def test_run_expires_superseded_commits(folder, topic):
    job = HourlyStrength(folder / "output")
    job.table.compact_every = 2
    for receiver in range(8):
        topic.add(encode_payload(1, receiver, 0))
    assert job.catch_up(topic.stream(batch_limit=1)).count() == 8
    assert len(job.table.folder.names()) <= 5


def test_iterations_along_chain_do_not_shuffle_dense_subgraph(spark, monkeypatch):
    original_lower_to = frontier.Frontier.lower_to
    shuffle_reads = []

    def instrumented_lower_to(self, candidates):
        shuffle_reads.append(
            records_read(
                spark, lambda: original_lower_to(self, candidates), "shuffleReadRecords"
            )
        )

    monkeypatch.setattr(frontier, "_ROWS_PER_CHANGE", 1)
    monkeypatch.setattr(frontier.Frontier, "lower_to", instrumented_lower_to)
    edges = create_literal_df(
        spark, [*combinations(range(300), 2), *pairwise(range(299, 340))], EDGE_SCHEMA
    )
    distances = [(user, float(max(user - 298, min(user, 1)))) for user in range(340)]
    assert_rows(paths.strongest_paths(get_weighted_links(edges), 0), distances)
    # Some iterations also compact the log, which has one row for each of the 340 users.
    assert (
        len(shuffle_reads) == 42
        and median(shuffle_reads) < 20
        and max(shuffle_reads[2:]) < 360
    )


def test_core_numbers_are_correct_when_only_affected_users_are_recomputed(
    spark, monkeypatch
):
    monkeypatch.setattr(cores, "_ARCS_PER_CHANGE", 1)
    monkeypatch.setattr(frontier, "_ROWS_PER_CHANGE", 1)
    triangle_strip = [(user, user + step) for user in range(30, 46) for step in (1, 2)]
    pairs = [
        *combinations(range(8), 2),
        *pairwise(range(7, 18)),
        *triangle_strip,
        (0, 30),
        (1, 30),
        (1, 31),
    ]
    actual = cores.core_numbers(
        get_distinct_links(create_literal_df(spark, pairs, EDGE_SCHEMA))
    )
    assert_rows(
        actual.drop("degree"),
        brute_force.personalized_page_rank(brute_force.neighbours_of(pairs)).items(),
    )
