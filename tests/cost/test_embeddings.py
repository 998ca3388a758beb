"""Tests for user embeddings across multiple blocks."""

import numpy as np
from pyspark.sql.functions import array, explode

from tests.cost.network import ARC_COUNT, GRAPH, materialize_links, run_with_metric
from tieweave.learning import embeddings


def test_embeddings_match_dense_reference_with_bounded_shuffle(spark, small_blocks):
    links = materialize_links(spark)
    user_index = {user: i for i, user in enumerate(sorted(GRAPH))}
    rows, shuffle_bytes = run_with_metric(spark, lambda: embeddings.embed_users(links))

    adjacency = np.eye(len(user_index))
    for src, dst, weight in links.collect():
        adjacency[user_index[src], user_index[dst]] = adjacency[
            user_index[dst], user_index[src]
        ] = np.log1p(weight)
    users = (
        links.select(explode(array("user_a", "user_b")).alias("id"))
        .distinct()
        .orderBy("id")
    )
    vectors = np.array(
        users.selectExpr(
            *(f"xxhash64(0, 'axis_{axis}', id)" for axis in range(32))
        ).collect(),
        float,
    )
    for _ in range(6):
        vectors = adjacency @ (vectors / np.sqrt(adjacency.sum(axis=1, keepdims=True)))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        np.abs(np.array([vector for _, vector in sorted(rows)]) - vectors).max() < 1e-6
    )
    assert shuffle_bytes < 250 * ARC_COUNT
