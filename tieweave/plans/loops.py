"""Spark configuration tuning for iterative algorithms."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from tieweave.session import get_setting_bytes, overridden

AQE_ENABLED = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SKEW_THRESHOLD = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"

# Rows needed to justify another task while cores are idle, and once all cores are busy, respectively.
_MIN_ROWS_PER_CORE = 20_000
_TARGET_ROWS_PER_TASK = 250_000

# Conservative estimate of the shuffle size of a row with a few numeric columns.
NARROW_ROW_BYTES = 128


def tune_shuffle_for_rows(
    spark: SparkSession,
    row_count: int,
    use_all_cores: bool = False,
    row_bytes: int = NARROW_ROW_BYTES,
) -> AbstractContextManager[None]:
    """Temporarily tune Spark for a loop that shuffles ``row_bytes`` for each of ``row_count`` rows per iteration.

    The partition count is based on the row count and capped by the session setting. All shuffles use the
    same count, so an aggregation can feed the next iteration's join without another shuffle.

    If the whole input fits within the skewed partition threshold, adaptive query execution (AQE) has no
    benefit and is disabled: replanning after every stage would take longer than running the stages.
    """
    cores = spark.sparkContext.defaultParallelism
    active_cores = (
        cores if use_all_cores else min(cores, row_count // _MIN_ROWS_PER_CORE + 1)
    )
    max_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS)
    )
    num_partitions = min(
        max_partitions, max(active_cores, row_count // _TARGET_ROWS_PER_TASK)
    )
    settings = {
        SHUFFLE_PARTITIONS: str(num_partitions),
        _INITIAL_PARTITIONS: str(num_partitions),
        # Omit the codegen stage id from class names so that all iterations reuse one compiled class.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    if row_count * row_bytes <= get_setting_bytes(spark, _SKEW_THRESHOLD):
        settings[AQE_ENABLED] = "false"
    return overridden(spark, settings)
