"""Filter corpus rows by physical location to avoid shuffling document text for a join.

A row's *location* consists of its file path hash and its row index within that file. Sets of locations are encoded
as bitmaps, one bit per row, and broadcast to the scan. If the bitmaps are too large, the files are scanned in
batches ("waves"), each with its own bitmaps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, struct, xxhash64

from tieweave.folders import Folder
from tieweave.llm.joins import join_with_keys
from tieweave.plans.scratch import (
    MaterializedResult,
    materialize,
    create_scratch_folder,
)

LOCATION = ["file", "row"]

# Spark's fixed bitmap size. Each batch of files has 32 MB of bitmaps, enough for 260 million rows.
_BITMAP_BYTES = 4096
_BITMAPS_PER_WAVE = 8000

_SEGMENT = f"row div {8 * _BITMAP_BYTES} AS segment"
_BIT = f"row % {8 * _BITMAP_BYTES}"
_IS_MARKED = f"getbit(int(conv(hex(substring(bitmap, int({_BIT} div 8) + 1, 1)), 16, 10)), int(row % 8)) <=> 1"


def get_location_columns(scan: DataFrame) -> list[Column]:
    """Return the ``file`` and ``row`` location columns for a batch or streaming Parquet scan."""
    metadata = scan.metadataColumn("_metadata")
    return [
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    ]


@dataclass(frozen=True)
class Corpus:
    """The Parquet files at or below ``folder``, and a ``scan`` of them. The files must not change while in use."""

    folder: Folder
    scan: DataFrame

    @classmethod
    def at(cls, folder: Folder) -> Corpus:
        return cls(
            folder, folder.spark.read.parquet(folder.path, recursiveFileLookup=True)
        )

    @classmethod
    def of(cls, docs: DataFrame, *required_cols: str) -> Corpus:
        """Create a corpus containing exactly the rows of ``docs``.

        A plain Parquet scan reuses its source files. Otherwise, ``required_cols`` (all columns by default) are
        written to a scratch folder.
        """
        spark = docs.sparkSession
        plan = docs._jdf.queryExecution().analyzed()
        if (
            plan.nodeName() == "LogicalRelation"
            and (relation := plan.relation()).toString() == "parquet"
        ):
            roots = relation.location().rootPaths()
            if roots.size() == 1 and relation.partitionSchema().isEmpty():
                root = Folder(spark, roots.head().toString())
                full_scan = spark.read.schema(docs.schema).parquet(
                    root.path, recursiveFileLookup=True
                )
                if sorted(full_scan.inputFiles()) == sorted(docs.inputFiles()) != []:
                    return cls(root, docs)
        scratch_folder = create_scratch_folder(spark, "corpus")
        docs.select(*required_cols or "*").write.parquet(scratch_folder.path)
        return cls.at(scratch_folder)

    def located(self, *columns: Column) -> DataFrame:
        """Select the location columns and ``columns`` for every row."""
        return self.scan.select(*get_location_columns(self.scan), *columns)

    def fetch(self, locations: DataFrame, column: Column) -> DataFrame:
        """Select the location columns and ``column`` for the rows at ``locations``, reading only matching files."""
        bitmaps = _build_bitmaps(locations)
        # Safe to collect: at most one hash per file, and the driver has already listed every file to plan the scan.
        files = ", ".join(
            f"{row.file}L" for row in bitmaps.rows.select("file").distinct().collect()
        )
        return _filter_by_bitmaps(
            self.located(column).filter(f"file IN ({files or 'NULL'})"),
            bitmaps,
            keep_marked=True,
        )

    def without(self, locations: DataFrame) -> DataFrame:
        """Return all rows except those at ``locations``, preserving all columns."""
        rows = self.located(struct("*").alias("doc"))
        return _filter_by_bitmaps(
            rows, _build_bitmaps(locations), keep_marked=False
        ).select("doc.*")


def _build_bitmaps(locations: DataFrame) -> MaterializedResult:
    bitmap = expr(f"bitmap_construct_agg({_BIT}) AS bitmap")
    # Repartition before aggregating; otherwise every task would shuffle a nearly empty bitmap for each segment.
    segments = locations.selectExpr(*LOCATION, _SEGMENT).repartition("file", "segment")
    return MaterializedResult(
        segments.groupBy("file", "segment").agg(bitmap), count=count("*")
    )


def _filter_by_bitmaps(
    rows: DataFrame, bitmaps: MaterializedResult, keep_marked: bool
) -> DataFrame:
    num_batches = max(math.ceil(bitmaps["count"] / _BITMAPS_PER_WAVE), 1)

    def filter_batch(batch_idx: int) -> DataFrame:
        in_batch = f"pmod(file, {num_batches}) = {batch_idx}"
        segments = rows.filter(in_batch).selectExpr("*", _SEGMENT)
        joined = join_with_keys(
            segments,
            bitmaps.rows.filter(in_batch),
            ["file", "segment"],
            "left",
            _BITMAP_BYTES,
        )
        return joined.filter(expr(_IS_MARKED) == keep_marked).select(*rows.columns)

    # Materialize all but one batch sequentially so that their broadcasts are not in memory at the same time.
    return reduce(
        DataFrame.union,
        (materialize(filter_batch(i)) for i in range(1, num_batches)),
        filter_batch(0),
    )
