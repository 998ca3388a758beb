"""Exact deduplication of an append-only Parquet corpus using stateful streaming.

Spark's RocksDB state store holds the id and location of the first row seen for each digest, with no TTL. Text is
not stored in the state. To guard against hash collisions, every digest match is verified by fetching both texts
by location and comparing them in full.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    lit,
    sha2,
    struct,
    unhex,
)

from tieweave.folders import Folder
from tieweave.llm.joins import join_with_keys
from tieweave.llm.locators import LOCATION, Corpus, get_location_columns
from tieweave.llm.workers import prepare_workers
from tieweave.plans.scratch import (
    MaterializedResult,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tieweave.plans.skew import skew_join
from tieweave.session import overridden
from tieweave.sources.dataset import ALL_FILES, stream_files
from tieweave.sources.tables import AppendTable, IntegrityError
from tieweave.streaming.job import Batch, StreamJob

# On a hash collision, the row is flagged with ``collides`` and disambiguated by its ``own_text``.
_LEDGER_SCHEMA = "doc_id bigint, file bigint, row bigint, digest binary, first_id bigint, collides boolean, own_text string"
_DEDUP_KEYS = ["digest", "collides", "own_text"]

# Unload state stores on commit; otherwise they hold memory long after a single-batch run has finished.
_UNLOAD_STATE_STORE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other bytes unchanged. Null becomes the empty string.

    ``lower`` would also change non-ASCII letters, and ``translate`` is many times slower than Arrow.
    """
    prepare_workers(SparkSession.active())

    @arrow_udf("binary")
    def lowercase_ascii(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts.cast(pa.string(), safe=False)).cast(pa.binary())

    return lowercase_ascii(coalesce(text, lit("")).cast("binary")).cast("string")


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


class ExactDedup(StreamJob):
    """Finds exact duplicate texts in ``corpus``, a Parquet file or an append-only folder of immutable files.

    Texts of any length are duplicates if they are identical after ``normalise``. Null text equals the empty string.
    All rows are counted, including duplicate rows and those with a null id; other columns are not read. State and
    results are persisted in ``folder``, so later runs read only new files and those their digest matches refer to.
    """

    output_mode = "update"
    caches_batch = False

    def __init__(
        self,
        folder: Folder,
        corpus: Folder,
        doc_id: str = "doc_id",
        text: str = "text",
        normalise: Callable[[Column], Column] = fold_ascii_case,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        super().__init__(folder)
        self.corpus = corpus
        self.doc_id = doc_id
        self.text = text
        self.normalise, self.digest = normalise, digest
        self.ledger = AppendTable(folder / "ledger", _LEDGER_SCHEMA)

    def new_files(self, files_per_batch: int = ALL_FILES) -> DataFrame:
        """Read the corpus as a stream. Larger batches are cheaper, since each batch re-reads from earlier files."""
        return stream_files(
            self.corpus, "parquet", Corpus.at(self.corpus).scan.schema, files_per_batch
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union the new rows with the updated state of each digest that has now been seen more than once."""
        digest = self.digest(self.normalise(col(self.text))).alias("digest")
        entry = struct(
            col(self.doc_id).cast("long").alias("doc_id"), *get_location_columns(stream)
        ).alias("entry")
        # Both branches reuse this shuffle, so the texts are scanned and hashed only once.
        new_rows = (
            stream.select(entry, digest)
            .repartition("entry")
            .select("entry.*", "digest")
        )
        first_seen = F.min(struct("arrived", "doc_id", *LOCATION)).alias("first")
        timestamped = new_rows.withColumn("arrived", current_timestamp())
        state = timestamped.groupBy("digest").agg(first_seen, count("*").alias("seen"))
        return new_rows.unionByName(
            state.filter("seen > 1").drop("seen"), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with scratch_scope():
            materialized = materialize(batch_df)
            duplicate_digests = materialized.filter("first IS NOT NULL").select(
                "digest", "first"
            )
            new_rows = join_with_keys(
                materialized.filter("first IS NULL").drop("first"),
                duplicate_digests,
                "digest",
                "left",
            )
            entries = new_rows.join(
                self._collisions(new_rows), LOCATION, "left"
            ).withColumns(
                {
                    "first_id": expr(
                        "if(first IS NULL OR own_text IS NOT NULL, doc_id, first.doc_id)"
                    ),
                    "collides": col("own_text").isNotNull(),
                    "own_text": coalesce("own_text", lit("")),
                }
            )
            self.ledger.append(entries, batch.label)

    def result(self) -> DataFrame:
        """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and location.

        Exactly one row per duplicate group is kept: one with the largest id, with nulls ranked lowest.
        """
        entries = self.ledger.read()
        row_key = struct("doc_id", *LOCATION)
        groups = entries.groupBy(*_DEDUP_KEYS).agg(
            F.max(row_key).alias("keeper"), count("*").alias("group_size")
        )
        return skew_join(entries, groups, _DEDUP_KEYS).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            row_key.eqNullSafe(col("keeper")).alias("kept"),
            "digest",
            *LOCATION,
        )

    def _collisions(self, new_rows: DataFrame) -> DataFrame:
        """Return the location and ``own_text`` of rows whose text differs from the first row with the same digest."""
        matches = new_rows.filter("first.file <> file OR first.row <> row")
        first_occurrences = matches.select(
            "first.file", "first.row", "digest", lit(True).alias("is_first")
        ).distinct()
        texts = self._with_texts(
            first_occurrences.union(matches.select(*LOCATION, "digest", lit(False)))
        )
        originals = texts.filter("is_first").select(
            "digest", col("own_text").alias("original")
        )
        text_pairs = skew_join(texts.filter("NOT is_first"), originals, "digest")
        return materialize(
            text_pairs.filter("own_text <> original").select(*LOCATION, "own_text")
        )

    def _with_texts(self, locations: DataFrame) -> DataFrame:
        """Add the normalised ``own_text`` for each location.

        Raises ``IntegrityError`` if a text is missing, since it would otherwise be treated as a duplicate.
        """
        requested = MaterializedResult(locations, count=count("*"))
        fetched = Corpus.at(self.corpus).fetch(
            requested.rows, col(self.text).alias("own_text")
        )
        normalised = fetched.withColumn("own_text", self.normalise(col("own_text")))
        found = MaterializedResult(
            join_with_keys(normalised, requested.rows, LOCATION), count=count("*")
        )
        if found["count"] != requested["count"]:
            raise IntegrityError(
                f"files that earlier batches have read are missing from {self.corpus}"
            )
        return found.rows


def find_exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Run ``ExactDedup`` once on a DataFrame and return its result without retaining state."""
    return _run_dedup(Corpus.of(docs, doc_id, text).folder, doc_id, text).drop(
        *LOCATION
    )


def drop_exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate with ``ExactDedup``, preserving all columns regardless of name. Empty input yields no rows."""
    corpus = Corpus.of(docs)
    return corpus.without(_run_dedup(corpus.folder, doc_id, text).filter("NOT kept"))


def _run_dedup(corpus: Folder, doc_id: str, text: str) -> DataFrame:
    job = ExactDedup(
        create_scratch_folder(corpus.spark, "exact-dedup"), corpus, doc_id, text
    )
    with overridden(corpus.spark, _UNLOAD_STATE_STORE_CONF):
        return job.catch_up(job.new_files())
