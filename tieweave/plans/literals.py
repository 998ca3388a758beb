"""Create small DataFrames from Python literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Embed a few rows in the plan as a literal. ``createDataFrame`` would start Python workers and hide the row count."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    records_array = from_json(lit(json.dumps(records)), ArrayType(schema))
    df = spark.range(0, 1, 1, 1).select(inline(records_array))
    return df if records else df.limit(0)
