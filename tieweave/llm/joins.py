"""Join a large DataFrame to a key table, broadcasting small key tables to avoid a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from tieweave.plans.scratch import MaterializedResult
from tieweave.plans.skew import skew_join

MAX_BROADCAST_BYTES = 50_000_000

# Estimated size of a key row: a digest and a few integers.
KEY_BYTES = 100


def join_with_keys(
    rows: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    row_bytes: int = KEY_BYTES,
) -> DataFrame:
    """Join ``rows`` to ``keys`` using a broadcast join if the keys are small enough, or a skew join otherwise.

    ``keys`` is materialized and counted first. ``row_bytes`` is an upper bound on the size of one key row.
    """
    materialized_keys = MaterializedResult(keys, count=count("*"))
    if materialized_keys["count"] * row_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(materialized_keys.rows), on, how)
    return skew_join(rows, materialized_keys.rows, on, how)
