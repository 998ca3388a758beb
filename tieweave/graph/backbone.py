"""Maximum spanning forest: the highest-weight links that keep each component connected."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tieweave.graph.components import component_labels
from tieweave.graph.labels import relabel_endpoints
from tieweave.operators.edges import (
    LINK_ENDPOINTS,
    filter_valid_endpoints,
    explode_endpoints,
    sort_endpoints,
)
from tieweave.plans.loops import tune_shuffle_for_rows
from tieweave.plans.ordering import descending_sort_key
from tieweave.plans.scratch import MaterializedResult, materialize


def spanning_forest(weighted_links_df: DataFrame) -> DataFrame:
    """Return the links of the maximum spanning forest with their ``weight``, breaking ties by smallest ids.

    Uses Boruvka's algorithm: each tree selects its highest-weight outgoing link, and the connected trees are
    contracted into one node. Each iteration at least halves the number of trees and deduplicates parallel links,
    keeping the one with the highest weight.
    """
    sort_key = struct(
        descending_sort_key(col("weight")).alias("weakness"), *LINK_ENDPOINTS
    ).alias("link")
    remaining = MaterializedResult(
        weighted_links_df.select(*LINK_ENDPOINTS, sort_key), count=count("*")
    )
    selected_dfs = [weighted_links_df.select(sort_key).limit(0)]
    while remaining["count"]:
        with tune_shuffle_for_rows(
            weighted_links_df.sparkSession, 2 * remaining["count"]
        ):
            outgoing_df = remaining.rows.select(
                explode_endpoints(LINK_ENDPOINTS),
                struct("link", *LINK_ENDPOINTS).alias("option"),
            )
            best_per_tree_df = outgoing_df.groupBy("user_id").agg(
                F.min("option").alias("choice")
            )
            best_links_df = materialize(best_per_tree_df.select("choice.*").distinct())
            contracted_df = filter_valid_endpoints(
                relabel_endpoints(
                    remaining.rows,
                    component_labels(best_links_df.select(*LINK_ENDPOINTS)),
                ),
                LINK_ENDPOINTS,
            )
            deduplicated_df = contracted_df.groupBy(
                *sort_endpoints(LINK_ENDPOINTS)
            ).agg(F.min("link").alias("link"))
            remaining = remaining.replaced_by(deduplicated_df, count=count("*"))
        selected_dfs.append(best_links_df.select("link"))
    forest_df = reduce(DataFrame.union, selected_dfs).select("link.*")
    return forest_df.select(
        *LINK_ENDPOINTS, descending_sort_key(col("weakness")).alias("weight")
    )
