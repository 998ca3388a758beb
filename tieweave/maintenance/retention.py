"""Retention of raw edges: recent edges are kept in full and older ones are rolled up into counts per pair."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tieweave.folders import Folder
from tieweave.operators.activity import with_day
from tieweave.operators.edges import CONNECTION_ENDPOINTS
from tieweave.operators.strength import pair_counts
from tieweave.schemas import EDGES
from tieweave.sources.tables import VersionedTable

log = logging.getLogger(__name__)


class RetainedEdges:
    """The kept, archive and quarantine tables, which together account for every row of an edge history."""

    def __init__(self, folder: Folder) -> None:
        self.kept = VersionedTable(folder / "kept", f"{EDGES}, epoch_day bigint")
        self.archive = VersionedTable(folder / "archive")
        self.quarantine = VersionedTable(folder / "quarantine")

    def expire(self, edges: DataFrame, cutoff_ms: int) -> None:
        """Split the history at ``cutoff_ms``. Each table is overwritten, so a rerun does not double-count."""
        is_complete = (
            col("user_id_1").isNotNull()
            & col("user_id_2").isNotNull()
            & col("event_ms").isNotNull()
        )
        is_recent = col("event_ms") >= cutoff_ms
        count_metric = {"rows": count("*")}

        # Rebalancing coalesces a low-volume day into one file while splitting a skewed day across many tasks.
        recent_edges = with_day(edges.filter(is_complete & is_recent)).hint(
            "rebalance", "epoch_day"
        )
        retained = self.kept.publish(
            recent_edges, metrics=count_metric, partition_by=["epoch_day"]
        )
        archived = self.archive.publish(
            pair_counts(edges.filter(is_complete & ~is_recent)),
            metrics={"rows": F.sum("connection_strength")},
        )
        quarantined = self.quarantine.publish(
            edges.filter(~is_complete), metrics=count_metric
        )
        log.info(
            "kept %d edges, archived %d, set aside %d",
            retained["rows"],
            archived["rows"] or 0,
            quarantined["rows"],
        )

    def pair_counts(self) -> DataFrame:
        """Return the ``archived_edges`` and ``kept_edges`` counts for each ordered pair."""
        archived = self.archive.read().withColumnRenamed(
            "connection_strength", "archived_edges"
        )
        retained = pair_counts(self.kept.read()).withColumnRenamed(
            "connection_strength", "kept_edges"
        )
        return archived.join(retained, list(CONNECTION_ENDPOINTS), "full").fillna(
            0, subset=["archived_edges", "kept_edges"]
        )
