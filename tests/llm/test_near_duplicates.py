"""Tests for signatures, fingerprints and near-duplicate clusters against exact similarity computations."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    create_documents_df,
    replace_words,
    jaccard,
    create_edge_case_documents_df,
    edge_case_rows,
    probability_jaccard,
    generate_text,
    shingles,
)
from tests.support import assert_rows
from tieweave.llm.fingerprints import Fingerprinter, add_fingerprints
from tieweave.llm.near_duplicates import NearDuplicates
from tieweave.llm.probminhash import WeightedSets

BASE = generate_text(300, 0)
REFRAIN = generate_text(8, 5)
VARIANTS = [
    BASE,
    *(replace_words(BASE, changes, changes) for changes in (1, 5, 15, 40)),
    *(BASE + f" {REFRAIN}" * repeats for repeats in (1, 10, 60)),
    generate_text(300, 1),
    "two words",
    "",
]


def expected_clusters(texts):
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if probability_jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    return brute_force.components(
        brute_force.neighbours_of([*edges, *((row, row) for row in range(len(texts)))])
    )


def test_exact_and_estimated_probability_jaccard():
    shingle_sets = WeightedSets.of_shingles(pa.array(VARIANTS), 5)
    signatures = shingle_sets.signatures(4096)
    for row, text in enumerate(VARIANTS):
        expected = [
            probability_jaccard(shingles(text), shingles(other)) for other in VARIANTS
        ]
        assert shingle_sets.similarities(
            row, np.arange(len(VARIANTS))
        ) == pytest.approx(expected)
        assert (signatures == signatures[row]).mean(axis=1) == pytest.approx(
            expected, abs=0.03
        )


def test_early_stopping_does_not_change_signatures():
    texts = [*VARIANTS, LONG_TEXT]
    batch_signatures = WeightedSets.of_shingles(pa.array(texts), 5).signatures(192)
    for text, signature in zip(texts, batch_signatures):
        assert (
            WeightedSets.of_shingles(pa.array([text]), 5).signatures(192)[0]
            == signature
        ).all()


@pytest.mark.parametrize("tile_bytes", [2**21, 30_000])
def test_clusters_match_all_pairs_comparison(spark, shuffled_joins, tile_bytes):
    # The variants share most LSH buckets but fall below the similarity threshold, so each one's near-duplicate is rarely a pivot.
    variants = [replace_words(BASE, 5, seed) for seed in range(70)]
    near_duplicates = [
        replace_words(variant, 5, 100 + seed) for seed, variant in enumerate(variants)
    ]
    overlapping = [
        " ".join(LONG_TEXT[:5000].split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    unrelated = [
        f"{generate_text(60, 7)} {generate_text(40, seed)}" for seed in range(10, 40)
    ]
    texts = [
        *variants,
        *near_duplicates,
        *overlapping,
        *unrelated,
        variants[3],
        variants[4].upper(),
    ]
    assert_rows(
        NearDuplicates(tile_bytes=tile_bytes).find(create_documents_df(spark, texts)),
        expected_clusters(texts),
    )


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    texts = [
        *map(" ".join, (words, words[:84], other_words, other_words[:83])),
        VARIANTS[5],
        VARIANTS[7],
    ]
    assert jaccard(shingles(texts[4]), shingles(texts[5])) > 0.95
    assert_rows(
        NearDuplicates().find(create_documents_df(spark, texts)).drop("class_size"),
        zip(range(6), [0, 0, 2, 3, 4, 5]),
    )


def test_deduplicates_large_clusters_of_exact_and_near_duplicates(spark):
    texts = [
        *[generate_text(50, 1)] * 2000,
        *(replace_words(BASE, 1, seed) for seed in range(2000)),
        generate_text(50, 2),
    ]
    assert_rows(
        NearDuplicates().drop(create_documents_df(spark, texts)).select("doc_id"),
        [(0,), (2000,), (4000,)],
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    text_by_id = dict(edge_case_rows())
    deduped_df = NearDuplicates().drop(create_edge_case_documents_df(spark))
    assert deduped_df.columns == create_edge_case_documents_df(spark).columns
    assert_rows(
        deduped_df,
        [
            (doc_id, text_by_id[doc_id], None, *CONFLICTING_COLUMNS)
            for doc_id in (0, 3, 4, 5, 6, 7, 8, None)
        ],
    )


def test_handles_empty_input(spark):
    assert NearDuplicates().find(create_documents_df(spark, [])).collect() == []
    assert add_fingerprints(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("words, changes", [(12, 1), (60, 3), (3000, 200)])
def test_fingerprint_jaccard_estimate_is_unbiased_regardless_of_empty_bins(
    bits, words, changes
):
    originals = [generate_text(words, seed) for seed in range(150)]
    revisions = [
        replace_words(text, changes, seed) for seed, text in enumerate(originals)
    ]
    fingerprinter = Fingerprinter(bits=bits)
    sketches = [
        fingerprinter.sketch(pa.array(texts)) for texts in (originals, revisions)
    ]
    expected = [
        jaccard(shingles(text), shingles(other))
        for text, other in zip(originals, revisions)
    ]
    errors = fingerprinter.estimate(*sketches) - expected
    assert sketches[0].shape == (150, 32 * bits)
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.08


def test_unrelated_short_texts_have_low_similarity():
    sketches = Fingerprinter().sketch(pa.array(list(map(str, range(1000)))))
    assert Fingerprinter().estimate(sketches[1:], sketches[:-1]).max() < 0.1


def test_fingerprints_handle_edge_case_rows(spark):
    docs_df = add_fingerprints(
        create_edge_case_documents_df(spark).withColumn("fingerprint", lit(1))
    )
    rows = docs_df.select("text", "fingerprint").collect()
    fingerprints = dict(rows)
    assert len(rows) == len(edge_case_rows()) and all(
        fingerprints[text] == fingerprint for text, fingerprint in rows
    )
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints[" \n\t"]
        and len(set(fingerprints.values())) == len(fingerprints) - 2
    )

    similarity = Fingerprinter().likeness
    similarity_df = docs_df.select(
        similarity("fingerprint", "fingerprint"),
        similarity("fingerprint", lit(None).cast("binary")),
    )
    assert_rows(similarity_df.distinct(), [(1.0, None)])


def test_rejects_fingerprint_size_that_is_not_byte_aligned():
    with pytest.raises(ValueError, match="whole bytes"):
        Fingerprinter(bins=3, bits=4)
