"""Incremental graph jobs: new links, network sizes and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tieweave.folders import Folder
from tieweave.graph.components import component_labels
from tieweave.graph.labels import assign_group_ids, relabel, relabel_endpoints
from tieweave.operators.edges import (
    LINK_ENDPOINTS,
    filter_valid_endpoints,
    explode_endpoints,
    expand_by_endpoint,
    get_distinct_links,
    sort_endpoints,
)
from tieweave.operators.explorer import DRAWING_LIMIT
from tieweave.operators.messages import decode_valid_edges
from tieweave.plans.scratch import (
    MaterializedResult,
    cached,
    materialize,
    scratch_scope,
)
from tieweave.plans.skew import skew_join, top_k
from tieweave.sources.tables import KeyedTable
from tieweave.streaming.job import AggregateJob, Batch, StreamJob
from tieweave.streaming.state import aggregate_with_new_key_flag, with_initial_rows


class NewConnections(AggregateJob):
    """Finds links absent from the edge ``history`` and records the time and sender of their first message.

    Known links are loaded into the streaming state, so batches need no table lookup.
    """

    def __init__(self, folder: Folder, history: DataFrame) -> None:
        schema = "user_a bigint, user_b bigint, first_ms bigint, initiator bigint"
        super().__init__(folder, KeyedTable(folder / "new", schema, LINK_ENDPOINTS))
        self.history = history

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages = filter_valid_endpoints(decode_valid_edges(stream_df)).select(
            *sort_endpoints(), "user_id_1", "event_ms"
        )
        known_links = get_distinct_links(self.history).withColumn("known", lit(True))
        return (
            with_initial_rows(messages, known_links, self.progress / "start")
            .groupBy(*LINK_ENDPOINTS)
            .agg(
                expr("min(event_ms) AS first_ms"),
                expr("min(if(user_id_1 = user_a, event_ms, null)) AS first_from_a"),
                expr("count(known) = 0 AS is_new"),
            )
            .filter("is_new")
            .selectExpr(
                *LINK_ENDPOINTS,
                "first_ms",
                "if(first_from_a = first_ms, user_a, user_b) AS initiator"
            )
        )


class LiveNetworkSize(StreamJob):
    """Tracks each user's neighbour count and the event time at which it exceeded ``limit``.

    A link's earliest event time can only decrease, so storing each user's ``limit + 1`` earliest links is enough.
    """

    output_mode = "update"

    def __init__(self, folder: Folder, limit: int = DRAWING_LIMIT) -> None:
        super().__init__(folder)
        self.limit = limit
        self.sizes = KeyedTable(
            folder / "sizes",
            "user_id bigint, neighbours bigint, outgrown_ms bigint, "
            "earliest array<struct<since_ms: bigint, neighbour: bigint>>",
            ["user_id"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_with_new_key_flag(
            filter_valid_endpoints(decode_valid_edges(stream_df)),
            sort_endpoints(),
            F.min("event_ms").alias("since_ms"),
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        directed_edges = expand_by_endpoint(batch_df)
        degree_deltas = directed_edges.groupBy("user_id").agg(
            count_if("is_new").alias("neighbours")
        )
        with cached(
            self.sizes.read(among=degree_deltas.select("user_id"))
        ) as stored_sizes:
            degrees = (
                degree_deltas.unionByName(stored_sizes.select(*degree_deltas.columns))
                .groupBy("user_id")
                .agg(F.sum("neighbours").alias("neighbours"))
            )
            link_times = (
                directed_edges.drop("is_new")
                .unionByName(stored_sizes.select("user_id", inline("earliest")))
                .groupBy("user_id", "neighbour")
                .agg(F.min("since_ms").alias("since_ms"))
            )
            earliest_links = (
                top_k(
                    link_times,
                    ["user_id"],
                    ["since_ms", "neighbour"],
                    self.limit + 1,
                    "place",
                )
                .groupBy("user_id")
                .agg(
                    collect_list(struct("since_ms", "neighbour")).alias("earliest"),
                    F.max(when(col("place") > self.limit, col("since_ms"))).alias(
                        "outgrown_ms"
                    ),
                )
            )
            self.sizes.upsert(degrees.join(earliest_links, "user_id"), batch.label)

    def result(self) -> DataFrame:
        return self.sizes.read().drop("earliest")


class IncrementalComponents(StreamJob):
    """Tracks each linked user's initial and current connected component, identified by its smallest user id.

    Each user is written once, with their component id at that time. A much smaller table maps those ids to current
    ones, so merging components rewrites no user rows. A batch's links are contracted to edges between components
    and only that small graph is labelled; a batch whose links all fall within existing components writes nothing.
    """

    def __init__(self, folder: Folder, history: DataFrame) -> None:
        super().__init__(folder)
        self.history = history
        self.assignments = KeyedTable(
            folder / "assignments",
            "user_id bigint, old_component_id bigint, component_id bigint",
            ["user_id"],
        )
        self.renames = KeyedTable(
            folder / "renames", "user_id bigint, label bigint", ["user_id"]
        )

    def prepare(self) -> None:
        if not self.assignments.exists():
            with scratch_scope():
                initial_labels = _label_components(get_distinct_links(self.history))
                self.assignments.seed(
                    initial_labels.selectExpr(
                        "user_id", "label AS old_component_id", "label AS component_id"
                    )
                )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_endpoints(decode_valid_edges(stream_df)).select(
            *sort_endpoints()
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        users = batch_df.select(explode_endpoints(LINK_ENDPOINTS)).distinct()
        with scratch_scope():
            stored_labels = materialize(
                self.assignments.read(among=users).selectExpr(
                    "user_id", "component_id AS label"
                )
            )
            component_ids = stored_labels.selectExpr("label AS user_id").distinct()
            current_labels = relabel(
                stored_labels, self.renames.read(among=component_ids), "label"
            )
            component_links = MaterializedResult(
                get_distinct_links(
                    relabel_endpoints(batch_df.distinct(), current_labels),
                    LINK_ENDPOINTS,
                ),
                count=count("*"),
            )
            if not component_links["count"]:
                return
            label_mapping = materialize(
                _label_components(component_links.rows).filter("user_id <> label")
            )
            new_users = users.join(stored_labels, "user_id", "left_anti")
            stale_renames = skew_join(
                self.renames.read(),
                label_mapping.selectExpr("user_id AS label"),
                "label",
                "left_semi",
            )
            # Upsert renames first: a replay then sees the merged components and assigns new users the same ids.
            changes = relabel(stale_renames, label_mapping, "label").unionByName(
                label_mapping.join(new_users, "user_id", "left_anti")
            )
            self.renames.upsert(changes, batch.label)
            new_assignments = new_users.selectExpr(
                "user_id", "bigint(null) AS old_component_id", "user_id AS component_id"
            )
            self.assignments.upsert(
                relabel(new_assignments, label_mapping, "component_id"), batch.label
            )

    def result(self) -> DataFrame:
        return relabel(self.assignments.read(), self.renames.read(), "component_id")


def _label_components(links: DataFrame) -> DataFrame:
    """Return each linked user with the smallest user id in their component as ``label``."""
    components = assign_group_ids(component_labels(links), "smallest_id", "size")
    return components.selectExpr("user_id", "smallest_id AS label")
