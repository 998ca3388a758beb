"""An inverted index from each node and edge property value to the nodes selected by a filter on that value."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode_outer,
    xxhash64,
)

from tieweave.folders import Folder
from tieweave.functions.users import distinct_endpoints
from tieweave.operators.edges import EDGE_ENDPOINTS
from tieweave.operators.filters import property_values
from tieweave.plans.loops import SHUFFLE_PARTITIONS
from tieweave.session import overridden
from tieweave.sources.tables import VersionedTable

_INDEX_KEYS = ("item_type", "property_name", "match_value")
_SCHEMA = "match_value string, user_id bigint, counted_rows bigint, item_type string, property_name string"

# Input cells (rows x columns) indexed per task. Each cell produces at most two index entries.
_CELLS_PER_TASK = 1_000_000


class PropertyIndex:
    """Stores one row per value and selected user, partitioned by property and sorted by value for data skipping.

    An edge selects both endpoints but counts toward ``counted_rows`` only for the first, or for a null user if it
    has no endpoints. Files are range-partitioned, which spreads a skewed value across several files.
    """

    def __init__(self, folder: Folder) -> None:
        self.table = VersionedTable(folder, _SCHEMA)

    def build(self, features: DataFrame, edges: DataFrame) -> None:
        """Build and publish the index over all columns of both tables."""
        with _bound_partition_size(features, edges):
            entries = _build_node_entries(features).unionByName(
                _build_edge_entries(edges)
            )
            self.table.publish(
                entries.orderBy(*_INDEX_KEYS, "user_id"), partition_by=_INDEX_KEYS[:2]
            )

    def values(self) -> DataFrame:
        """Return each indexed value with its ``matching_rows`` and ``selected_nodes`` counts."""
        agg_exprs = F.sum("counted_rows").alias("matching_rows"), count(
            "user_id"
        ).alias("selected_nodes")
        return self.table.read().groupBy(*_INDEX_KEYS).agg(*agg_exprs)

    def select(
        self, item_type: str, property_name: str, match_values: Sequence[str]
    ) -> DataFrame:
        """Return the distinct users selected by a single filter."""
        matches_property = (col("item_type") == item_type) & (
            col("property_name") == property_name
        )
        entries = self.table.read().filter(
            matches_property & col("match_value").isin(*match_values)
        )
        return entries.select("user_id").dropna().distinct()


def _bound_partition_size(*dfs: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale shuffle partitions to the input cell count, letting AQE coalesce only small partitions."""
    spark = dfs[0].sparkSession
    num_cells = sum(df.count() * len(df.columns) for df in dfs)
    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), math.ceil(num_cells / _CELLS_PER_TASK)
    )
    conf_overrides = {
        SHUFFLE_PARTITIONS: str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }
    return overridden(spark, conf_overrides)


def _build_node_entries(features: DataFrame) -> DataFrame:
    """Build node index entries, repartitioning by user first so the aggregation needs no further shuffle."""
    values = property_values(
        features.repartition("user_id"), features.columns, "user_id"
    )
    return _count_entries(values.withColumn("is_counted", lit(True)), "node")


def _build_edge_entries(edges: DataFrame) -> DataFrame:
    """Build edge index entries, repartitioning before exploding because a scan task could not hold all its entries.

    Range partitioning by sender colocates edges whose entries aggregate together. A row hash salts hot pairs.
    """
    row_hash = xxhash64(*(col(f"`{name}`").cast("string") for name in edges.columns))
    repartitioned_edges = edges.repartitionByRange(*EDGE_ENDPOINTS, row_hash)
    values = property_values(
        repartitioned_edges,
        edges.columns,
        distinct_endpoints(*EDGE_ENDPOINTS).alias("users"),
    )
    endpoint_values = values.select(
        "*", posexplode_outer("users").alias("end", "user_id")
    )
    return _count_entries(
        endpoint_values.withColumn("is_counted", expr("coalesce(end, 0) = 0")), "edge"
    )


def _count_entries(values: DataFrame, item_type: str) -> DataFrame:
    grouped = values.groupBy(
        "property_name", col("matched_value").alias("match_value"), "user_id"
    )
    return grouped.agg(count_if("is_counted").alias("counted_rows")).select(
        lit(item_type).alias("item_type"), "*"
    )
