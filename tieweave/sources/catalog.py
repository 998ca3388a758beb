"""Helpers for registering and listing tables in the Spark catalog."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def register_tables(tables: Mapping[str, DataFrame], cache: bool = False) -> None:
    """Create or replace a temporary view for each table and log its summary.

    ``cache`` keeps the tables in executor memory, which only helps if they fit and are read repeatedly.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        if cache:
            df.sparkSession.catalog.cacheTable(name)
    log_table_summaries(tables)


def log_table_summaries(tables: Mapping[str, DataFrame]) -> None:
    """Log each table's row count and schema."""
    for name, df in tables.items():
        log.info("table %s has %d rows: %s", name, df.count(), df.schema.simpleString())


def list_table_names(spark: SparkSession) -> list[str]:
    """Return the sorted names of the tables and views in the current database."""
    return sorted(table.name for table in spark.catalog.listTables())
