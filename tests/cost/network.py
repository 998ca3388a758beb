"""A synthetic graph with communities and a hub, plus helpers for collecting job metrics."""

import random

from tests import brute_force
from tests.support import CLUSTER_PLAN_CONF, records_read
from tieweave.operators.edges import get_weighted_links
from tieweave.plans.scratch import materialize
from tieweave.session import overridden


def generate_pairs():
    rng = random.Random(5)
    ids = rng.sample(range(-1000, 10**6), 1200)
    pairs = [
        (user, user // 30 * 30 + rng.randrange(30))
        for user in range(1200)
        for _ in range(2 + user % 12)
    ]
    pairs += [(user, rng.randrange(1200)) for user in range(0, 1200, 4)]
    pairs += [(user, 0) for user in range(1, 1200, 3)]
    return [
        (ids[sender], ids[receiver]) for sender, receiver in pairs if sender != receiver
    ]


PAIRS = generate_pairs()
GRAPH = brute_force.neighbours_of(PAIRS)
ARC_COUNT = sum(map(len, GRAPH.values()))


def create_edges_df(spark, pairs=PAIRS):
    return materialize(
        spark.createDataFrame(pairs, "user_id_1 long, user_id_2 long").coalesce(1)
    )


def materialize_links(spark, pairs=PAIRS):
    return materialize(get_weighted_links(create_edges_df(spark, pairs)))


def run_with_metric(spark, job, metric="shuffleWriteBytes"):
    """Run a job with cluster planner settings and return its rows and ``metric`` summed over all stages."""
    rows = []
    with overridden(spark, CLUSTER_PLAN_CONF):
        return rows, records_read(spark, lambda: rows.extend(job().collect()), metric)
