"""Jobs that run the LLM data operators on a dataset directory. Each takes a SparkSession and the directory path.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Some labelled documents are held out from
training so that the results can be evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, lower, sha2, size

from tieweave.llm import bpe, chat, language, quality, toxicity
from tieweave.llm.exact_duplicates import find_exact_duplicates
from tieweave.llm.fingerprints import add_fingerprints
from tieweave.llm.html.extraction import extract_text
from tieweave.llm.joins import join_with_keys
from tieweave.llm.near_duplicates import NearDuplicates
from tieweave.llm.packing import Packer
from tieweave.plans.scratch import materialize
from tieweave.sources.dataset import Dataset

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEPARATOR_ID = 1

# DuckDB reference query for ``exact_dedup``.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = extract_text(Dataset(spark, data_dir).read_as_stored("pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality and whether it would be kept."""
    model = quality.train_quality(load_training_examples(spark, data_dir, "quality"))
    return _predict_labels(
        read_documents(spark, data_dir),
        quality.quality_score(model),
        quality.MIN_QUALITY,
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained on three quarters of the documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    predictions = language.identify_language(
        docs, language.learn_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def near_dedup(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest document ID."""
    return NearDuplicates(threshold).find(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic and whether it would be dropped."""
    classifier = toxicity.train_toxicity(
        load_training_examples(spark, data_dir, "toxic")
    )
    return _predict_labels(
        read_documents(spark, data_dir),
        toxicity.toxicity_score(classifier),
        toxicity.MAX_TOXICITY,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    encoded = bpe.round_trip(
        read_documents(spark, data_dir),
        bpe.Tokenizer.from_file(WORD_TOKENIZER, tokenizer_dir),
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    matches = find_exact_duplicates(read_documents(spark, data_dir))
    return matches.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, including its trainable text span."""
    return chat.expand_replies(Dataset(spark, data_dir).read_as_stored("conversations"))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte fingerprint per document for estimating pairwise similarity."""
    return add_fingerprints(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document tokens into sequences that each match the corpus's source mixture, and return the manifest."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


COMMANDS = {
    job.__name__: job
    for job in (
        html_extraction,
        quality_scores,
        language_id,
        near_dedup,
        toxicity_scores,
        bpe_round_trip,
        exact_dedup,
        chat_examples,
        fingerprints,
        mixture_packing,
    )
}


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per packed document chunk, with a checksum in place of its token IDs."""
    chunks = Packer(
        bpe.Tokenizer.from_file(BYTE_TOKENIZER, tokenizer_dir), SEPARATOR_ID
    ).pieces(docs)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read_as_stored("documents")


def load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str, max_labels: int = 400_000
) -> DataFrame:
    """Materialize ``text`` and ``label_col`` for the labelled training split in a single corpus scan.

    Labels are downsampled to about ``max_labels`` if there are more, so that the join does not shuffle the corpus.
    """
    all_labels = Dataset(spark, data_dir).read_as_stored("labels")
    train_labels = (
        all_labels.select("doc_id", label_col).filter(~_in_fold(0, of=5)).dropna()
    )
    sampled = train_labels.sample(
        max_labels / max(train_labels.count(), max_labels), seed=0
    ).distinct()
    return materialize(
        join_with_keys(
            read_documents(spark, data_dir).select("doc_id", "text"), sampled, "doc_id"
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the document ID hashes to ``fold``. Documents with a null ID belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
