"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Two texts are connected by an edge if they share a band and their exact similarity meets the threshold. Clusters are
the connected components of that graph. The result is the same as verifying every pair in every bucket, but without
enumerating all pairs:

1. Identical texts are deduplicated, so each distinct text is bucketed once regardless of its number of copies.
2. Each bucket member is verified against a pivot, the most central member. This resolves most buckets of any size.
3. Buckets that still span multiple clusters are split into bounded-size tiles. A pair is compared only if it spans
   two clusters and has similar signatures, and only in its first shared band. A signature-only pass finds the members
   of these candidate pairs, and a second pass joins in their texts for verification.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tieweave.graph.components import component_labels
from tieweave.graph.labels import relabel
from tieweave.llm.arrays import get_bytes_and_offsets, rows_to_binary_array
from tieweave.llm.joins import join_with_keys
from tieweave.llm.locators import LOCATION, Corpus
from tieweave.llm.probminhash import WeightedSets
from tieweave.llm.shingles import SHINGLE_WORDS
from tieweave.llm.workers import block_slices, map_batches, map_texts, sanitize_text
from tieweave.operators.edges import get_distinct_links
from tieweave.plans.scratch import materialize
from tieweave.plans.skew import skew_join

_LINK_SCHEMA = "node long, other long"

# Accept signature similarity up to this many standard deviations below the threshold.
# This misses about one true match in a million.
_ESTIMATE_MARGIN = 5
_ROUNDING_TOLERANCE = 1e-9

# Overhead added to each member's text size, which bounds the number of members per tile.
_BYTES_PER_MEMBER = 4096


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate detector. The default banding misses a pair at the threshold with probability 6 in 100,000.

    Texts are compared in full, ignoring case and whitespace. A text shorter than one shingle only matches texts with
    the same words. Null, empty and blank texts form one cluster. IDs are integers and may be null or duplicated.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_size: int = 6
    tile_bytes: int = 2**20

    def find(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (its cluster's smallest ID) and ``class_size`` (cluster size).

        Other columns are not read. Empty input produces an empty result.
        """
        rows = self._classify(Corpus.of(docs, doc_id, text), doc_id, text)
        return rows.selectExpr(
            "identity.doc_id", "leader.doc_id AS class_id", "class_size"
        )

    def drop(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep exactly one row with the smallest ID per cluster, preserving all columns regardless of their names."""
        corpus = Corpus.of(docs)
        return corpus.without(
            self._classify(corpus, doc_id, text)
            .filter("identity <> leader")
            .select("identity.*")
        )

    def _classify(self, corpus: Corpus, doc_id: str, text: str) -> DataFrame:
        """Return each row's ``identity``, ``leader`` (the smallest identity in its cluster) and ``class_size``."""
        rows = self._signed_rows(corpus, doc_id, text)
        texts = _deduplicate_texts(rows)
        members = self._shared_buckets(texts)
        candidates = _with_content(texts, members, corpus, text)
        initial_labels = _find_connected_components(
            self._links_to_pivots(members, candidates)
        )
        final_labels = _find_connected_components(
            self._links_within_tiles(members, initial_labels, candidates)
        )

        labelled = texts.selectExpr("digest", "identity", "copies", "node AS label")
        labelled = materialize(
            relabel(relabel(labelled, initial_labels, "label"), final_labels, "label")
        )
        clusters = labelled.groupBy("label").agg(
            F.min("identity").alias("leader"), F.sum("copies").alias("class_size")
        )
        assignments = skew_join(labelled.select("digest", "label"), clusters, "label")
        return skew_join(rows.select("identity", "digest"), assignments, "digest")

    def _signed_rows(self, corpus: Corpus, doc_id: str, text: str) -> DataFrame:
        """Compute each row's digest and signature in a single corpus scan.

        ``identity`` is unique even for duplicate rows, and sorts by document ID with nulls last.
        """

        def compute_signatures(texts: pa.Array) -> pa.Array:
            shingle_sets = WeightedSets.of_shingles(texts, self.shingle_words)
            return rows_to_binary_array(
                shingle_sets.signatures(self.bands * self.band_size)
            )

        rows = corpus.located(
            col(doc_id).cast("long").alias("doc_id"),
            coalesce(text, lit("")).alias("text"),
        )
        signatures = rows.select(
            struct(isnull("doc_id").alias("lacks_id"), "doc_id", *LOCATION).alias(
                "identity"
            ),
            unhex(sha2("text", 256)).alias("digest"),
            map_texts(compute_signatures, "text", "binary").alias("signature"),
            octet_length("text").alias("bytes"),
        )
        return materialize(signatures)

    def _shared_buckets(self, texts: DataFrame) -> DataFrame:
        """Return the members of all LSH buckets containing more than one text, along with the bucket ``size``."""
        bands = (
            substring("signature", 1 + band * self.band_size, self.band_size)
            for band in range(self.bands)
        )
        bucket_keys = array(
            *(xxhash64(lit(band_idx), band) for band_idx, band in enumerate(bands))
        )
        entries = texts.select(
            "node", "bytes", posexplode(bucket_keys).alias("band", "bucket")
        )
        buckets = entries.groupBy("bucket").agg(count("*").alias("size"))
        return materialize(
            join_with_keys(entries, buckets.filter("size > 1"), "bucket")
        )

    def _links_to_pivots(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return verified edges between each bucket's members and its pivot.

        The pivot is the member with the largest total bucket size. Among edited copies, this is the one closest to
        the original.
        """
        centrality = members.groupBy("node").agg(F.sum("size").alias("centrality"))
        most_central = F.max(struct("centrality", "node"))["node"].alias("other")
        pivots = members.join(centrality, "node").groupBy("bucket").agg(most_central)
        pairs = (
            skew_join(members, pivots, "bucket")
            .filter("node <> other")
            .select("node", "other")
            .distinct()
        )
        pairs = skew_join(pairs, candidates.select("node", "text"), "node")
        pairs = skew_join(
            pairs, candidates.selectExpr("node AS other", "text AS other_text"), "other"
        )
        return map_batches(pairs, self._verify_pairs, _LINK_SCHEMA)

    def _verify_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in (batch[rows] for rows in block_slices(batch["text"])):
                texts = pa.concat_arrays(
                    [pairs["text"], pairs["other_text"]]
                ).dictionary_encode()
                shingle_sets = WeightedSets.of_shingles(
                    texts.dictionary, self.shingle_words
                )
                members, pivots = texts.indices.to_numpy().reshape(2, -1)
                is_match = np.zeros(len(pairs), bool)
                for pivot in np.unique(pivots):
                    is_match[pivots == pivot] = self._are_similar(
                        shingle_sets, pivot, members[pivots == pivot]
                    )
                yield pairs.select(["node", "other"]).filter(is_match)

    def _links_within_tiles(
        self, members: DataFrame, labels: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Find edges between clusters that share a bucket. The pivot pass already resolved two-member buckets."""
        members = materialize(
            relabel(
                members.filter("size > 2").withColumn("label", col("node")),
                labels,
                "label",
            )
        )
        signature_tiles = self._tiles(
            members.withColumn("bytes", lit(0)), candidates.drop("text")
        )
        to_verify = signature_tiles.applyInArrow(
            lambda tile: self._suspects(tile), "bucket long, node long"
        ).distinct()
        text_tiles = self._tiles(
            materialize(members.join(to_verify, ["bucket", "node"])), candidates
        )
        return text_tiles.applyInArrow(
            lambda tile: self._verify_tile(tile), _LINK_SCHEMA
        )

    def _tiles(self, members: DataFrame, content: DataFrame) -> GroupedData:
        """Partition each bucket into blocks, join in ``content``, and group by tile (a pair of blocks).

        The core is a bucket's largest cluster. Its blocks are numbered last and are never paired with each other.
        """
        member_bytes = least(col("bytes") + _BYTES_PER_MEMBER, lit(self.tile_bytes))
        cluster_sizes = members.groupBy("bucket", "label").agg(
            F.sum(member_bytes).alias("load")
        )
        layouts = cluster_sizes.groupBy("bucket").agg(
            F.max(struct("load", "label"))["label"].alias("core"),
            ceil((F.sum("load") - F.max("load")) / self.tile_bytes).alias(
                "outer_blocks"
            ),
            ceil(F.max("load") / self.tile_bytes).alias("core_blocks"),
        )
        block = "if(label = core, outer_blocks + pmod(hash(node), core_blocks), pmod(hash(node), outer_blocks))"
        partners = (
            "explode(sequence(0, outer_blocks - 1 + if(label = core, 0, core_blocks)))"
        )
        return (
            skew_join(
                join_with_keys(members, layouts.filter("outer_blocks > 0"), "bucket"),
                content,
                "node",
            )
            .selectExpr(
                "bucket",
                "band",
                "label",
                *content.columns,
                f"{block} AS block",
                f"{partners} AS partner",
            )
            .withColumn("tile", sort_array(array("block", "partner")))
            .groupBy("bucket", "tile")
        )

    def _suspects(self, tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for row, candidates in self._close_pairs(tile, tile["label"].to_numpy()):
            is_candidate[row] = is_candidate[candidates] = True
        return tile.select(["bucket", "node"]).filter(is_candidate)

    def _verify_tile(self, tile: pa.Table) -> pa.Table:
        """Return the edges of a spanning forest over the tile's verified pairs, skipping already connected pairs."""
        shingle_sets = WeightedSets.of_shingles(
            tile["text"].combine_chunks(), self.shingle_words
        )
        labels = tile["label"].to_numpy().copy()
        edges = []
        for row, candidates in self._close_pairs(tile, labels):
            for batch in (candidates[:1], candidates[1:]):
                others = batch[labels[batch] != labels[row]]
                matched = (
                    np.unique(
                        labels[others[self._are_similar(shingle_sets, row, others)]]
                    )
                    if len(others)
                    else ()
                )
                for label in matched:
                    edges.append((labels[row], label))
                    labels[labels == label] = labels[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    def _close_pairs(
        self, tile: pa.Table, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with its candidate matches, most similar first. Each pair is yielded only once.

        ``labels`` is read on every iteration, so in-place updates by the caller take effect.
        """
        (low, high), band, block = (
            tile["tile"][0].as_py(),
            tile["band"][0].as_py(),
            tile["block"].to_numpy(),
        )
        signatures = get_bytes_and_offsets(tile["signature"].combine_chunks())[
            0
        ].reshape(len(tile), -1)
        std_dev = math.sqrt(self.threshold * (1 - self.threshold) * signatures.shape[1])
        min_matches = self.threshold * signatures.shape[1] - _ESTIMATE_MARGIN * std_dev
        high_rows = np.flatnonzero(block == high)
        for row in np.flatnonzero(block == low):
            candidates = high_rows[
                (labels[high_rows] != labels[row]) & ((high_rows > row) | (low != high))
            ]
            is_match = signatures[candidates] == signatures[row]
            match_counts = is_match.view(np.uint8).sum(axis=1, dtype=np.int16)
            similar_idx = np.flatnonzero(match_counts >= min_matches)
            first_shared_band = (
                is_match[similar_idx]
                .reshape(-1, self.bands, self.band_size)
                .all(axis=2)
                .argmax(axis=1)
            )
            if len(similar_idx := similar_idx[first_shared_band == band]):
                yield row, candidates[
                    similar_idx[np.argsort(-match_counts[similar_idx])]
                ]

    def _are_similar(
        self, shingle_sets: WeightedSets, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            shingle_sets.similarities(row, candidates)
            >= self.threshold - _ROUNDING_TOLERANCE
        )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Assign a ``node`` ID to each distinct text. IDs depend on partitioning, so they are materialized immediately."""
    aggs = (first(name).alias(name) for name in ("signature", "bytes"))
    texts = rows.groupBy("digest").agg(
        F.min("identity").alias("identity"), count("*").alias("copies"), *aggs
    )
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _with_content(
    texts: DataFrame, members: DataFrame, corpus: Corpus, text: str
) -> DataFrame:
    """Return ``node``, ``signature`` and ``text`` for each text that shares a bucket with another."""
    candidates = texts.join(members.select("node").distinct(), "node")
    locations = materialize(
        candidates.select("node", "signature", "identity.file", "identity.row")
    )
    fetched = corpus.fetch(locations, col(text).alias("text")).join(locations, LOCATION)
    return materialize(
        fetched.select("node", "signature", sanitize_text("text").alias("text"))
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    return component_labels(get_distinct_links(edges, ("node", "other")))
