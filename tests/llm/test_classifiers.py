"""Tests for the quality, toxicity and language classifiers on unseen synthetic texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows
from tieweave.llm import language, quality, toxicity
from tieweave.llm.arrays import sigmoid
from tieweave.llm.descent import LABEL_NOISE
from tieweave.llm.ngrams import grams_of, ngram_keys

# Harmless words that stand in for insults.
INSULTS = ["snarfblat", "grumpus", "twerpish"]
SYLLABLES = {
    "aa": "ba be di do ka le".split(),
    "bb": "sch ung ö ber ein ka".split(),
    "cc": "да не ко ли му".split(),
}


def junk(seed, words=120):
    if seed % 4 == 3:
        return "".join(
            f"{word} " * 12 for word in generate_text(words // 12, seed).split()
        )
    return [" | ", "$$$ ", "!! "][seed % 4].join(generate_text(words, seed).split())


def make_toxic_text(text, seed):
    rng, words = random.Random(seed), text.split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words)


def collect_scores(spark, score_col, texts):
    return [
        row[1]
        for row in sorted(
            create_documents_df(spark, texts).select("doc_id", score_col).collect()
        )
    ]


@pytest.fixture(scope="module")
def network(spark):
    good_rows = [(generate_text(5 + seed, seed), 1) for seed in range(200)]
    mislabelled_rows = [(generate_text(100, 999), 0), (junk(999), 1), (None, None)]
    rows = [*good_rows, *((junk(seed), 0) for seed in range(60)), *mislabelled_rows]
    return quality.train_quality(create_df(spark, "text string, quality int32", rows))


@pytest.fixture(scope="module")
def classifier(spark):
    clean_rows = [
        (generate_text(5 + seed, seed), int(seed % 50 == 0)) for seed in range(300)
    ]
    rows = [
        *clean_rows,
        *(
            (make_toxic_text(generate_text(80, seed), seed), 1)
            for seed in range(300, 350)
        ),
        (None, 0),
        ("grumpus", None),
    ]
    return toxicity.train_toxicity(create_df(spark, "text string, toxic int32", rows))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_text(100, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    return language.learn_profiles(
        create_df(
            spark, "text string, lang string", [*rows, (None, "aa"), ("qqq", None)]
        )
    )


def test_quality_filter_drops_unseen_junk_and_keeps_prose(spark, network):
    good_texts = [
        generate_text(num_words, num_words) for num_words in range(300, 3000, 100)
    ]
    docs_df = create_documents_df(spark, [*good_texts, *map(junk, range(100, 130))])
    assert_rows(quality.filter_by_quality(docs_df, network), enumerate(good_texts))


def test_quality_score_weights_start_and_end_of_text_equally(spark, network):
    prose = generate_text(300, 1)
    junk_text = junk(1, 5000)
    prose_first_score, prose_last_score = collect_scores(
        spark,
        quality.quality_score(network),
        [f"{prose} {junk_text}", f"{junk_text} {prose}"],
    )
    assert (
        prose_first_score < quality.MIN_QUALITY
        and prose_first_score == pytest.approx(prose_last_score, abs=0.02)
    )


def test_quality_score_is_independent_of_other_texts_in_batch(network):
    texts = [
        "",
        "a",
        junk(1)[:255],
        junk(1)[:256],
        generate_text(60, 1)[:257],
        generate_text(500, 2),
    ]
    unbatched_scores = [network.probabilities(pa.array([text]))[0] for text in texts]
    assert network.probabilities(pa.array(texts)) == pytest.approx(
        unbatched_scores, abs=1e-5
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [
        weights.shape
        for weights in quality.fit_network(pa.array([""]), np.array([1]), steps=0)
    ]
    weights = quality.ByteNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))
    windows = rng.integers(256, size=(30, 4, quality.FILTER_WIDTH))
    labels = np.array([1, 0])

    def compute_loss(net):
        pooled = (net.embedding[windows].reshape(30, 4, -1) @ net.filters).max(axis=0)
        logits = (
            np.tanh(pooled @ net.hidden + net.hidden_bias) @ net.output
            + net.output_bias
        )
        label_probs = sigmoid(logits.reshape(2, 2).mean(axis=1) * (2 * labels - 1))
        return -np.log(LABEL_NOISE + (1 - 2 * LABEL_NOISE) * label_probs).mean()

    for name, values, gradient in zip(
        weights._fields, weights, weights.gradients(windows, labels)
    ):
        perturbation = rng.normal(0, 1e-7, values.shape)
        loss_delta = compute_loss(
            weights._replace(**{name: values + perturbation})
        ) - compute_loss(weights)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_toxicity_filter_drops_unseen_toxic_text_and_keeps_clean_text(
    spark, classifier
):
    clean_texts = [
        *(generate_text(num_words, num_words) for num_words in range(400, 3000, 100)),
        LONG_TEXT,
    ]
    toxic_texts = [
        *(make_toxic_text(text, seed) for seed, text in enumerate(clean_texts)),
        LONG_TEXT + " SNARFBLAT, Grumpus!",
    ]
    assert_rows(
        toxicity.drop_toxic(
            create_documents_df(spark, [*clean_texts, *toxic_texts]), classifier
        ),
        enumerate(clean_texts),
    )


def test_log_count_ratios_count_an_ngram_once_per_text(spark):
    labelled_df = create_df(
        spark,
        "text string, label int32",
        [("ab ab", 1), ("ab", 1), ("ab", 0), ("b", 0), ("b", 0)],
    )
    (ngram,) = grams_of(
        next(ngram_keys(pa.array(["ab"]), toxicity.ORDERS, bits=toxicity.HASH_BITS))
    )
    row = (
        toxicity.log_count_ratios(labelled_df).filter(col("gram") == int(ngram)).first()
    )
    assert row.ratio == pytest.approx(np.log((3 / 4) / (2 / 5)))


@pytest.mark.parametrize(
    "model, score",
    [("network", quality.quality_score), ("classifier", toxicity.toxicity_score)],
)
def test_scores_all_edge_case_rows(spark, request, model, score):
    docs_df = create_edge_case_documents_df(spark)
    score_col = score(request.getfixturevalue(model))
    scored_rows = (
        docs_df.withColumn("score", score_col).select("text", "score").collect()
    )
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert dict(scored_rows)[None] == pytest.approx(dict(scored_rows)[""])
    assert docs_df.limit(0).select(score_col).collect() == []


def test_filters_preserve_duplicate_rows_and_all_columns(spark, network, classifier):
    docs_df = create_edge_case_documents_df(spark)
    assert_rows(
        toxicity.drop_toxic(
            quality.filter_by_quality(docs_df, network, minimum=0), classifier
        ),
        docs_df.collect(),
    )


@pytest.mark.parametrize(
    "labels, good, toxic",
    [
        ([], 1 / 2, 1 / 3),
        ([None], 1 / 2, 1 / 3),
        ([1, 1], 3 / 4, 3 / 5),
        ([0, 0], 1 / 4, 1 / 5),
    ],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, good, toxic):
    train_df = create_df(
        spark,
        "text string, mark int32",
        [(f"text {i}", label) for i, label in enumerate(labels)],
    )
    network = quality.train_quality(train_df, label="mark")
    classifier = toxicity.train_toxicity(train_df, label="mark")
    for score_col, prior in (
        (quality.quality_score(network), good),
        (toxicity.toxicity_score(classifier), toxic),
    ):
        assert collect_scores(spark, score_col, ["", "other text"]) == pytest.approx(
            [prior] * 2
        )


def test_identifies_language_of_unseen_texts(spark, profiles):
    rows = [
        (generate_text(num_words, num_words, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for num_words in (6, 30, 200, 5000)
    ]
    rows.append(
        (
            f"{generate_text(500, 0, SYLLABLES['aa'])} {generate_text(50_000, 0, SYLLABLES['cc']).upper()}",
            "cc",
        )
    )
    predictions_df = language.identify_language(
        create_df(spark, "text string, lang_pred string", rows), profiles
    )
    assert_rows(predictions_df.drop("lang_score"), rows)


def test_language_score_uses_out_of_place_distance(profiles):
    text = pa.array([generate_text(400, 77, SYLLABLES["bb"] + SYLLABLES["aa"])])
    counts = Counter(
        grams_of(next(ngram_keys(text, language.ORDERS, letters_only=True))).tolist()
    )
    doc_profile = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:50]
    distances = {}
    for lang, ngrams, ranks in zip(profiles.languages, profiles.grams, profiles.ranks):
        rank_by_ngram = dict(zip(ngrams.tolist(), ranks))
        distances[lang] = sum(
            abs(rank_by_ngram[g] - rank) if g in rank_by_ngram else profiles.size
            for rank, g in enumerate(doc_profile)
        )
    closest_lang = min(distances, key=distances.get)
    expected_score = pytest.approx(1 - distances[closest_lang] / (50 * profiles.size))
    assert profiles.closest(text, 50).to_pylist() == [
        {"lang_pred": closest_lang, "lang_score": expected_score}
    ]


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    predictions = language.identify_language(
        create_edge_case_documents_df(spark), profiles
    ).collect()
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= row.lang_score <= 1 for row in predictions
    )
    undetermined = {
        row.text: row.lang_score
        for row in predictions
        if row.lang_pred not in SYLLABLES
    }
    assert undetermined == dict.fromkeys([*EDGE_CASE_TEXTS[:3], "12 34"], 0)


@pytest.mark.parametrize(
    "rows, expected", [([], "und"), ([("same", "zz"), ("same", "yy")], "yy")]
)
def test_language_id_handles_empty_profiles_and_ties(spark, rows, expected):
    learned_profiles = language.learn_profiles(
        create_df(spark, "text string, lang string", rows)
    )
    assert (
        language.identify_language(
            create_documents_df(spark, ["same"]), learned_profiles
        )
        .first()
        .lang_pred
        == expected
    )
    assert (
        language.identify_language(
            create_documents_df(spark, []), learned_profiles
        ).collect()
        == []
    )
