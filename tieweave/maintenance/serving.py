"""The serving table: aggregated connection strengths, laid out for per-user lookups without a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, pmod, substring_index, xxhash64

from tieweave.folders import Folder
from tieweave.functions.users import validate_user_id
from tieweave.operators.strength import build_undirected_adjacency
from tieweave.sources.tables import VersionedTable

_COLUMNS = ("user_id", "connected_to", "connection_strength")
_SCHEMA = (
    "user_id bigint, connected_to bigint, connection_strength bigint, bucket string"
)
_MIN_BUCKETS = 8


class ServingTable:
    """Stores each user's total connection strength to every neighbour.

    Rows are hash-bucketed and sorted by user, so a lookup reads one partition and skips row groups that do not
    contain the user. Files are range-partitioned, which spreads a hub across as many files as needed. The bucket
    count is encoded in the partition names, so readers need no extra configuration.
    """

    def __init__(self, folder: Folder) -> None:
        self.table = VersionedTable(folder, _SCHEMA)

    def build(self, connections: DataFrame, buckets: int | None = None) -> None:
        """Publish a new version, by default with one bucket per four cluster cores and at least ``_MIN_BUCKETS``."""
        buckets = buckets or max(
            _MIN_BUCKETS, connections.sparkSession.sparkContext.defaultParallelism // 4
        )
        bucketed_df = build_undirected_adjacency(connections).withColumn(
            "bucket", _bucket(col("user_id"), lit(buckets))
        )
        self.table.publish(
            bucketed_df.orderBy("bucket", "user_id", "connected_to"),
            partition_by=["bucket"],
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*_COLUMNS)

    def neighbours_of(self, user_id: int) -> DataFrame:
        """Return the given user's neighbours and connection strengths."""
        user_id_lit = lit(validate_user_id(user_id)).cast("long")
        buckets = substring_index("bucket", "-of-", -1).cast("int")
        bucket_df = self.table.read().filter(
            col("bucket") == _bucket(user_id_lit, buckets)
        )
        return bucket_df.filter(col("user_id") == user_id_lit).select(*_COLUMNS)


def _bucket(user_id: Column, buckets: Column) -> Column:
    return concat_ws("-of-", pmod(xxhash64(user_id), buckets), buckets)
