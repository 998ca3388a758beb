"""Size-limited sampling of labelled texts for models trained in a single process."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from tieweave.llm.workers import release_memory, sanitize_text
from tieweave.session import overridden

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}


def select_labelled_texts(
    examples: DataFrame, text_col: str, label_col: str
) -> DataFrame:
    """Return ``text`` and ``label`` columns for the rows labelled 0 or 1."""
    df = examples.select(
        sanitize_text(text_col).alias("text"),
        col(label_col).try_cast("int").alias("label"),
    )
    return df.filter(col("label").isin(0, 1))


def draw_sample(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample untruncated texts and their labels within both limits, in an order independent of partitioning.

    Rows are sampled and deduplicated by content hash. The first pass sorts only hashes and lengths to find the
    cutoff, so that tasks do not each have to send ``max_rows`` full texts for ranking. Texts of
    ``max_bytes / 16`` bytes or more are skipped.
    """
    hashed_df = labelled_df.filter(octet_length("text") < max_bytes / 16).withColumn(
        "draw", xxhash64("text", "label")
    )
    candidates_df = (
        hashed_df.select("draw", octet_length("text").alias("bytes"))
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    )
    within_limit_df = candidates_df.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= max_bytes
    )
    (cutoff_hash,) = within_limit_df.agg(F.max("draw")).first()
    sampled_df = hashed_df.filter(col("draw") <= cutoff_hash).dropDuplicates(["draw"])
    with overridden(labelled_df.sparkSession, _SMALL_BATCH_CONF):
        sample = (
            sampled_df.orderBy("draw").toArrow().combine_chunks(pa.system_memory_pool())
        )
    release_memory()
    return (
        sample["text"].chunk(0) if len(sample) else pa.array([], pa.string())
    ), sample["label"].to_numpy()
