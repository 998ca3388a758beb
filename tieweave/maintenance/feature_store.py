"""The user feature table, updated by merging change records that may be late or duplicated."""

from __future__ import annotations

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from tieweave.folders import Folder
from tieweave.operators.features import get_latest_changes
from tieweave.plans.scratch import materialize
from tieweave.schemas import USER_FEATURES
from tieweave.sources.tables import KeyedTable

log = logging.getLogger(__name__)

# Feature columns that change records never update.
_STATIC_COLUMNS = ("display_name", "bio", "created_at", "churned")


class MergeReport(NamedTuple):
    """Counts of the users affected by a merge."""

    inserted: int
    updated: int
    deleted: int


class FeatureStore:
    """Stores one feature row per account.

    Each row records the change that wrote it, and deleted accounts remain as tombstones. A stale change that
    arrives in a later merge can therefore neither overwrite a newer one nor restore a deleted account.
    """

    def __init__(self, folder: Folder) -> None:
        self.table = KeyedTable(
            folder, f"{USER_FEATURES}, change_id bigint, is_delete boolean", ["user_id"]
        )

    def seed(self, features: DataFrame) -> None:
        """Load the initial features unless the store already exists."""
        if not self.table.exists():
            metadata_cols = {
                "change_id": lit(None).cast("long"),
                "is_delete": lit(False),
            }
            self.table.upsert(features.withColumns(metadata_cols), "seed")

    def merge(self, changes: DataFrame) -> MergeReport:
        """Upsert each user's latest change if it is newer than the stored row. Only those rows are written."""
        source_df = materialize(
            get_latest_changes(changes).withColumnRenamed("changed_at", "updated_at")
        )
        version = struct("updated_at", "change_id")
        target_df = self.table.read(among=source_df.select("user_id")).select(
            "user_id",
            *_STATIC_COLUMNS,
            version.alias("stored_version"),
            (~col("is_delete")).alias("existed"),
        )
        newer_changes = source_df.join(target_df, "user_id", "left").filter(
            col("stored_version").isNull() | (version > col("stored_version"))
        )
        existed_before = coalesce("existed", lit(False))
        exists_after = ~col("is_delete")
        merge_metrics = {
            "inserted": count_if(~existed_before & exists_after),
            "updated": count_if(existed_before & exists_after),
            "deleted": count_if(existed_before & ~exists_after),
        }
        report = MergeReport(
            **self.table.upsert(
                newer_changes, f"merge-{uuid.uuid4().hex}", metrics=merge_metrics
            )
        )
        log.info("feature merge: %d users inserted, %d updated, %d deleted", *report)
        return report

    def read(self) -> DataFrame:
        """Return the features of non-deleted accounts, without the change metadata columns."""
        return (
            self.table.read().filter(~col("is_delete")).drop("change_id", "is_delete")
        )
