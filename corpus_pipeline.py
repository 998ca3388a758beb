"""Pipeline that filters, deduplicates and packs a raw corpus into training sequences.

Each stage consumes the output of the previous one. The classifiers are trained on the labelled documents in the
dataset directory, so the models do not depend on which documents earlier stages removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieweave.llm import jobs, quality, toxicity
from tieweave.llm.exact_duplicates import drop_exact_duplicates
from tieweave.llm.near_duplicates import NearDuplicates
from tieweave.plans.scratch import MaterializedResult


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.filter_by_quality(
        docs,
        quality.train_quality(jobs.load_training_examples(spark, sf_dir, "quality")),
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(
        docs,
        toxicity.train_toxicity(jobs.load_training_examples(spark, sf_dir, "toxic")),
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest ID."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each cluster."""
    return NearDuplicates().drop(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest that packs document segments into sequences with the same source mixture."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing intermediate results to Parquet."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    result = MaterializedResult(
        first_stage(spark, jobs.read_documents(spark, sf_dir), sf_dir)
    )
    for _, stage in middle_stages:
        result = result.replaced_by(stage(spark, result.rows, sf_dir))
    return last_stage(spark, result.rows, sf_dir)
