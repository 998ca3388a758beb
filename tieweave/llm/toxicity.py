"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and bigrams" (2012). Features record n-gram presence rather than frequency,
so a few abusive words carry the same weight in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, log, when

from tieweave.llm.arrays import sigmoid, count_keys
from tieweave.llm.descent import optimize_adam, noisy_loss_gradient, prior_logit
from tieweave.llm.ngrams import ONE_WINDOW_BYTES, grams_of, ngram_keys, split_keys
from tieweave.llm.samples import draw_sample, select_labelled_texts
from tieweave.llm.workers import block_slices, iter_blocks, map_batches, map_texts
from tieweave.plans.scratch import materialize

MAX_TOXICITY = 0.5

ORDERS = (4, 5, 6, 7, 8)
HASH_BITS = 24

# Feature selection thresholds: minimum absolute log-count ratio and minimum G statistic (p-value of about 1/600).
MIN_RATIO, MIN_EVIDENCE = 1.0, 10.0

_REG_PARAM = 1.0
_NGRAMS_PER_BATCH = 2**19


class NgramSet:
    """A set of hashed n-grams, stored as a bitmap that serializes to 2 MB regardless of cardinality."""

    def __init__(self, ngrams: np.ndarray | slice) -> None:
        is_member = np.zeros(2**HASH_BITS, bool)
        is_member[ngrams] = True
        self._bitmap = np.packbits(is_member, bitorder="little")

    def found_in(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, n-gram) pairs for members of this set that occur in ``block``."""
        return split_keys(
            count_keys(map(self._members, ngram_keys(block, ORDERS, bits=HASH_BITS)))[0]
        )

    def _members(self, keys: np.ndarray) -> np.ndarray:
        ngrams = grams_of(keys)
        return keys[
            (self._bitmap.take(ngrams >> 3) >> (ngrams.astype(np.uint8) & 7) & 1).view(
                bool
            )
        ]


class NgramClassifier:
    """A linear classifier over n-gram hashes in ascending order, each with a log-count ratio and a learned weight."""

    def __init__(self, ngrams: np.ndarray, ratios: np.ndarray) -> None:
        self.grams = ngrams
        self.ratios = ratios
        self._known = NgramSet(ngrams)
        self.weights = np.zeros(len(ngrams))
        self.bias = np.zeros(())

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self._logits(*self._occurrences(texts), len(texts)))

    def fit(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Fit an L2-regularized logistic regression on the scaled features."""
        self.bias[...] = prior_logit(np.append(labels, 0))
        rows, features = self._occurrences(texts)

        def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
            grad_logits = noisy_loss_gradient(
                self._logits(rows, features, len(labels)), labels
            )
            grad_weights = self.ratios * np.bincount(
                features, grad_logits.take(rows), len(self.grams)
            )
            return grad_weights + _REG_PARAM * self.weights, grad_logits.sum()

        if len(np.unique(labels)) > 1:
            optimize_adam(
                [self.weights, self.bias], compute_gradients, steps=200, rate=0.05
            )

    def _occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = [np.empty(0, int)]
        features = [np.empty(0, int)]
        for block in block_slices(texts):
            block_rows, ngrams = self._known.found_in(texts[block])
            rows.append(block_rows + block.start)
            features.append(np.searchsorted(self.grams, ngrams))
        return np.concatenate(rows), np.concatenate(features)

    def _logits(
        self, rows: np.ndarray, features: np.ndarray, num_texts: int
    ) -> np.ndarray:
        return (
            np.bincount(rows, (self.ratios * self.weights).take(features), num_texts)
            + self.bias
        )


def train_toxicity(
    examples: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_features: int = 20_000,
    max_examples: int = 10_000,
    max_bytes: int = 32 * 2**20,
) -> NgramClassifier:
    """Count n-grams over all labelled rows, then fit weights for the ``max_features`` most discriminative ones.

    The weights are fitted on a sample of at most ``max_examples`` rows and ``max_bytes`` of text. Rows without
    a label of 0 or 1 are ignored. If no n-gram separates the classes, every text scores roughly the positive rate.
    With no examples the score is 1/3, so nothing is dropped at the default threshold. ``examples`` is scanned
    several times, so consider persisting it first.
    """
    labelled_df = select_labelled_texts(examples, text, label)
    candidates_df = log_count_ratios(labelled_df).filter(
        (F.abs("ratio") >= MIN_RATIO) & (col("evidence") >= MIN_EVIDENCE)
    )
    features = (
        candidates_df.orderBy(desc("evidence"), "gram")
        .limit(max_features)
        .toArrow()
        .sort_by("gram")
    )
    classifier = NgramClassifier(
        features["gram"].to_numpy().astype(np.uint32), features["ratio"].to_numpy()
    )
    classifier.fit(*draw_sample(labelled_df, max_examples, max_bytes))
    return classifier


def toxicity_score(classifier: NgramClassifier, text: Column | str = "text") -> Column:
    """Return a column with the probability that each text is toxic.

    Scoring is case-insensitive and texts are never truncated. A null or empty text has no n-grams and is
    scored by the bias alone. Identical texts get identical scores.
    """
    return map_texts(
        lambda texts: pa.array(classifier.probabilities(texts)), text, "double"
    )


def drop_toxic(
    docs: DataFrame,
    classifier: NgramClassifier,
    text: str = "text",
    threshold: float = MAX_TOXICITY,
) -> DataFrame:
    """Keep rows with a toxicity score below ``threshold``, preserving duplicates and the schema."""
    return docs.filter(toxicity_score(classifier, text) < threshold)


def log_count_ratios(labelled_df: DataFrame) -> DataFrame:
    """Compute each n-gram's smoothed toxic-to-clean document frequency log ``ratio`` and G statistic (``evidence``).

    Clean texts are the large majority, so they are searched only for n-grams found in at least two toxic texts.
    """
    num_toxic, num_clean = labelled_df.agg(
        *(count_if(col("label") == label) for label in (1, 0))
    ).first()
    num_texts = num_toxic + num_clean
    toxic_counts_df = materialize(
        _count_texts(
            labelled_df.filter("label = 1"), NgramSet(np.s_[:]), "toxic"
        ).filter("toxic > 1")
    )
    candidate_ngrams = NgramSet(
        toxic_counts_df.select("gram").toArrow()["gram"].to_numpy()
    )
    counts_df = toxic_counts_df.join(
        _count_texts(labelled_df.filter("label = 0"), candidate_ngrams, "clean"),
        "gram",
        "left",
    ).fillna(0)

    toxic_freq = col("toxic").cast("double")
    clean_freq = col("clean").cast("double")
    num_present = toxic_freq + clean_freq
    num_absent = num_texts - toxic_freq - clean_freq
    contingency_cells = [
        (toxic_freq, num_present * num_toxic),
        (clean_freq, num_present * num_clean),
        (num_toxic - toxic_freq, num_absent * num_toxic),
        (num_clean - clean_freq, num_absent * num_clean),
    ]
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed * num_texts / margin_product)
        ).otherwise(0)
        for observed, margin_product in contingency_cells
    )
    log_ratio = log((toxic_freq + 1) / (num_toxic + 2)) - log(
        (clean_freq + 1) / (num_clean + 2)
    )
    return counts_df.select(
        "gram", log_ratio.alias("ratio"), g_statistic.alias("evidence")
    )


def _count_texts(
    labelled_df: DataFrame, vocabulary: NgramSet, output_col: str
) -> DataFrame:
    """Compute the document frequency of each n-gram in ``vocabulary``, aggregating per partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**HASH_BITS, np.int32)
        for batch in batches:
            for block in iter_blocks(batch["text"], ONE_WINDOW_BYTES):
                np.add.at(counts, vocabulary.found_in(block)[1], np.int32(1))
        for start in range(0, len(counts), _NGRAMS_PER_BATCH):
            ngrams = start + np.flatnonzero(
                counts[start : start + _NGRAMS_PER_BATCH] > 0
            ).astype(np.int32)
            yield pa.record_batch({"gram": ngrams, "texts": counts[ngrams]})

    partial_counts_df = map_batches(
        labelled_df.select("text"), count_partition, "gram int, texts int"
    )
    return partial_counts_df.groupBy("gram").agg(F.sum("texts").alias(output_col))
