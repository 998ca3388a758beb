"""Tests for BPE encoding and decoding against the ``tokenizers`` library and a naive merge implementation."""

import json
import random
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    library_tokenizer,
    create_edge_case_documents_df,
    edge_case_rows,
)
from tests.support import assert_rows, get_physical_plan
from tieweave.llm.arrays import lengths_to_offsets
from tieweave.llm.bpe import Codec, Tokenizer, round_trip
from tieweave.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tieweave.llm.merges import MergeRules, PrefixEncoder

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}.,!'<|>aAeàÉİßΣ漢😀1²\x00",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        "ΟΔΟΣ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def both(request):
    return Tokenizer.from_file(request.param), library_tokenizer(request.param)


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_tokenizers_match(both, texts)


def test_matches_reference_on_latin_and_sampled_unicode_characters(both):
    code_points = [
        *range(0x400),
        *range(0x400, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 97),
    ]
    assert_tokenizers_match(
        both, [f"a{c}b {c}{c} 1{c}. {c}  x" for c in map(chr, code_points)]
    )


def test_matches_reference_on_repeats_with_long_range_merge_dependencies(both):
    assert_tokenizers_match(
        both,
        [
            unit * count
            for unit in ("a", "ha", "-", " ", "0", "é")
            for count in (*range(1, 70), 20_001)
        ],
    )


@pytest.mark.parametrize("seed", range(30))
def test_prefix_encoder_matches_naive_bpe_on_random_merge_rules(seed):
    rng = random.Random(seed)
    vocab = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        left = rng.randrange(len(vocab))
        right = rng.randrange(len(vocab))
        if (
            len(merged_token := vocab[left] + vocab[right]) < 7
            and merged_token not in vocab
        ):
            merges.append((left, right, len(vocab)))
            vocab.append(merged_token)
    words = ["".join(rng.choices(vocab, k=count)) for count in range(60)]
    symbols = np.array(["abc".index(symbol) for symbol in "".join(words)])
    ids, offsets = PrefixEncoder(MergeRules([0, 1, 2], merges)).encode(
        symbols, lengths_to_offsets(list(map(len, words)))
    )

    pair_to_id = {merge[:2]: merge[2] for merge in merges}
    for word, (start, end) in zip(words, pairwise(offsets), strict=True):
        tokens = ["abc".index(symbol) for symbol in word]
        while candidates := [
            (pair_to_id[pair], i)
            for i, pair in enumerate(pairwise(tokens))
            if pair in pair_to_id
        ]:
            token, i = min(candidates)
            tokens[i : i + 2] = [token]
        assert list(ids[start:end]) == tokens


def test_edge_case_rows_round_trip_in_single_pass(spark, both):
    tokenizer, reference = both
    ids = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in edge_case_rows()
    ]
    actual = round_trip(create_edge_case_documents_df(spark), tokenizer).select(
        "doc_id", "ids", "decoded"
    )
    assert get_physical_plan(actual).count("over_blocks") == 1
    assert_rows(
        actual,
        [(*row, reference.decode(row[1], skip_special_tokens=False)) for row in ids],
    )
    assert (
        round_trip(create_edge_case_documents_df(spark).limit(0), tokenizer).collect()
        == []
    )


def test_byte_level_ids_decode_to_original_text(spark, byte_tokenizer):
    decoded = create_edge_case_documents_df(spark).select(
        "doc_id", byte_tokenizer.decode(byte_tokenizer.encode("text"))
    )
    assert_rows(decoded, [(doc_id, text or "") for doc_id, text in edge_case_rows()])


def test_null_and_unknown_ids_are_skipped(spark, both):
    tokenizer, reference = both
    ids_df = spark.sql(
        "SELECT * FROM VALUES (array(500, null, -1, 999999, 127)), (null) AS lists(ids)"
    )
    assert_rows(
        ids_df.select(tokenizer.decode("ids")), [(reference.decode([500, 127]),), ("",)]
    )


@pytest.mark.parametrize(
    "part, value",
    [("normalizer", {"type": "NFKC"}), ("pre_tokenizer", {"type": "Whitespace"})],
)
def test_rejects_unsupported_tokenizer_config(part, value):
    with pytest.raises(ValueError, match="not supported"):
        Codec(
            json.dumps(
                {**json.loads(library_tokenizer(BYTE_TOKENIZER).to_str()), part: value}
            )
        )
