"""The complete edge history, from which every batch view can be rebuilt."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tieweave.folders import Folder
from tieweave.operators.messages import EDGE_FIELDS, decode_valid_edges
from tieweave.plans.scratch import materialize
from tieweave.plans.sizes import prune_lookup_table
from tieweave.schemas import EDGES
from tieweave.sources.tables import AppendTable

log = logging.getLogger(__name__)


class EdgeHistory:
    """Append-only table of stored edges and edges found only in the topic, each tagged with its ``origin``."""

    def __init__(self, folder: Folder) -> None:
        self.table = AppendTable(folder, f"{EDGES}, origin string")

    def seed(self, edges: DataFrame) -> None:
        """Load the stored edges unchanged unless the history has already been seeded."""
        self.table.check_existing()
        self.table.append(edges.withColumn("origin", lit("history")), "history")

    def absorb(self, messages: DataFrame) -> None:
        """Append valid message edges that are not yet in the history. The append is atomic, so reruns are safe."""
        incoming_edges = materialize(
            decode_valid_edges(messages).select(*EDGE_FIELDS).distinct()
        )
        existing_edges = prune_lookup_table(
            self.table.read().select(*EDGE_FIELDS), incoming_edges
        ).distinct()
        defaults = {
            "kind": lit(None).cast("string"),
            "coins": lit(None).cast("long"),
            "origin": lit("topic"),
        }
        new_edges = incoming_edges.join(
            existing_edges, list(EDGE_FIELDS), "left_anti"
        ).withColumns(defaults)
        log.info(
            "added %d edges to the history",
            self.table.append(new_edges, f"topic-{uuid.uuid4().hex}")["rows"],
        )
