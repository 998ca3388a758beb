"""Synthetic test documents and reference implementations of similarity metrics."""

import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import tokenizers

_SYLLABLES = "ba be di do fa gu ka le lo mi nu pe qui va we zo".split()

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "digest doc file row node label signature position queue ids score _metadata _key_hash a.b".split()


def generate_text(word_count, seed, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def replace_words(text, count, seed):
    """Return the text with ``count`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), count):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = generate_text(150_000, seed=1)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "a",
    "12 34",
    "Ünï çödé 漢字 😀\x00",
    "x" * 70_000,
    LONG_TEXT,
    "same text",
    "same text",
]


def create_df(spark, schema, rows):
    """Create a multi-partition DataFrame, using Arrow to avoid serialising Python rows."""
    fields = [column.split() for column in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    table = pa.table(
        {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(fields, columns)
        }
    )
    return spark.createDataFrame(table).repartition(3)


def create_documents_df(spark, texts):
    return create_df(spark, "doc_id int64, text string", list(enumerate(texts)))


def edge_case_rows():
    """Return a row for each edge-case text, plus a duplicate row and a row with a null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (3, "a"), (None, "no id")]


def create_edge_case_documents_df(spark):
    schema = ", ".join(
        [
            "doc_id int64",
            *(f"{name} string" for name in ["text", "source", *CONFLICTING_COLUMNS]),
        ]
    )
    return create_df(
        spark, schema, [(*row, None, *CONFLICTING_COLUMNS) for row in edge_case_rows()]
    )


def shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard(left, right):
    return len(left.keys() & right.keys()) / len(left.keys() | right.keys())


def probability_jaccard(x, y):
    weight_counts = Counter((x[element], y[element]) for element in x.keys() | y.keys())
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi)
            for (xj, yj), count_j in weight_counts.items()
        )
        for (xi, yi), count_i in weight_counts.items()
        if xi and yi
    )


@cache
def library_tokenizer(name):
    return tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
