"""Tests for sequence packing, using a window-by-window round-robin simulation and document reconstruction."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import (
    create_df,
    library_tokenizer,
    create_edge_case_documents_df,
    edge_case_rows,
    generate_text,
)
from tieweave.llm.jobs import BYTE_TOKENIZER
from tieweave.llm.packing import ID_TYPE, Packer
from tieweave.llm.round_robin import RoundRobin

DOCUMENT_SCHEMA = "doc_id int64, text string, source string"
SOURCES = ["web"] * 6 + ["books"] * 3 + ["code", None]
ROWS = [
    (doc_id, generate_text(doc_id * 7 % 400, doc_id), SOURCES[doc_id % 11])
    for doc_id in range(220)
]
ROWS.append((220, "a b c", "rare"))


def token_ids(text):
    return [
        *library_tokenizer(BYTE_TOKENIZER)
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]


def concat_token_ids(pieces, offset_col):
    """Concatenate the pieces' token IDs in `offset_col` order, asserting that the pieces are contiguous."""
    pieces = sorted(pieces, key=lambda piece: piece[offset_col])
    assert [piece[offset_col] for piece in pieces] == [
        0,
        *accumulate(piece.length for piece in pieces),
    ][:-1]
    assert all(len(piece.ids) == 4 * piece.length > 0 for piece in pieces)
    return np.frombuffer(b"".join(piece.ids for piece in pieces), ID_TYPE).tolist()


def group_pieces(pieces, key_col):
    groups = defaultdict(list)
    for piece in pieces:
        groups[piece[key_col]].append(piece)
    return groups


def count_tokens_by_source(pieces, sequence_length):
    """Return token counts by source for each sequence, asserting that all sequences but the last are full."""
    sequences = group_pieces(pieces, "sequence_id")
    sizes = [
        len(concat_token_ids(sequences[sequence_id], "offset"))
        for sequence_id in range(len(sequences))
    ]
    assert set(sizes[:-1]) == {sequence_length} and 0 < sizes[-1] <= sequence_length
    return [
        sum((Counter({p.source: p.length}) for p in sequences[sequence_id]), Counter())
        for sequence_id in range(len(sizes))
    ]


def assert_documents_complete(pieces, rows):
    token_ids_by_doc = {
        doc_id: concat_token_ids(doc_pieces, "start")
        for doc_id, doc_pieces in group_pieces(pieces, "doc_id").items()
    }
    assert token_ids_by_doc == {row[0]: token_ids(row[1]) for row in rows}
    assert all(
        piece.doc_tokens == len(token_ids_by_doc[piece.doc_id]) for piece in pieces
    )


def test_random_access_to_windows_matches_sequential_simulation():
    schedule = RoundRobin.plan(np.full(4, 10**6), np.array([0.13, 0.5, 0.003, 0.367]))
    weights = schedule.weights[0].tolist()
    deficits = [Fraction(0)] * 4
    allocated = [0] * 4
    for window in range(1, 300):
        free_slots = 64
        for queue, weight in enumerate(weights):
            tokens, deficits[queue] = divmod(
                deficits[queue] + Fraction(free_slots * weight, sum(weights[queue:])), 1
            )
            allocated[queue] += tokens
            free_slots -= tokens
        assert schedule.given(np.array([64 * window]))[0].tolist() == allocated


@pytest.mark.parametrize("seed", range(20))
def test_each_token_is_scheduled_exactly_once_as_queues_are_exhausted(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(60, size=6) * rng.integers(4, size=6)
    weights = rng.integers(4, size=6) * rng.random(6)
    schedule = RoundRobin.plan(sizes, weights)
    positions = np.arange(sizes.sum())
    allocated = schedule.given(np.arange(sizes.sum() + 1))
    increments = np.diff(allocated, axis=0)
    assert (
        (allocated[-1] == sizes).all()
        and (increments >= 0).all()
        and (increments.sum(axis=1) == 1).all()
    )
    queues = increments.argmax(axis=1)
    assert (schedule.turn_of(queues, allocated[positions, queues]) == positions).all()


def test_hundreds_of_trillions_of_tokens_do_not_overflow():
    sizes = np.array([3 * 10**14, 10**14 + 7, 5])
    schedule = RoundRobin.plan(sizes, sizes)
    last_positions = schedule.turn_of(np.arange(3), sizes - 1)
    assert (
        schedule.given(last_positions + 1).diagonal() == sizes
    ).all() and last_positions.max() == sizes.sum() - 1


@pytest.mark.parametrize("max_sources", [63, 2])
def test_sequences_match_corpus_source_distribution(
    spark, shuffled_joins, byte_tokenizer, max_sources
):
    pieces = (
        Packer(byte_tokenizer, 1, 256, max_sources=max_sources)
        .pieces(create_df(spark, DOCUMENT_SCHEMA, ROWS))
        .collect()
    )
    assert_documents_complete(pieces, ROWS)
    sequences = count_tokens_by_source(pieces, 256)
    totals = sum(sequences, Counter())
    for source in ("web", "books"):
        target = 256 * totals[source] / totals.total()
        cumulative_tokens = accumulate(sequence[source] for sequence in sequences[:-1])
        # Each queue's deficit stays below one token, regardless of how many windows have been filled.
        assert all(
            abs(tokens - count * target) < len(totals)
            for count, tokens in enumerate(cumulative_tokens, start=1)
        )


def test_mixture_applies_until_source_is_exhausted_and_drops_no_tokens(
    spark, byte_tokenizer
):
    packer = Packer(byte_tokenizer, 1, 100, mixture={"code": 3, "web": 1, "absent": 5})
    pieces = packer.pieces(create_df(spark, DOCUMENT_SCHEMA, ROWS)).collect()
    assert_documents_complete(pieces, ROWS)
    sequences = count_tokens_by_source(pieces, 100)
    num_code_sequences = sum(sequences, Counter())["code"] // 75
    assert all(
        abs(sequence["code"] - 75) <= 1 and len(sequence) == 2
        for sequence in sequences[:num_code_sequences]
    )
    assert (
        sequences[num_code_sequences + 1] == {"web": 100} and "web" not in sequences[-1]
    )


def test_sequences_concatenate_pieces_and_add_padding(spark, byte_tokenizer):
    packer = Packer(byte_tokenizer, 1, 128)
    pieces_df = packer.pieces(create_df(spark, DOCUMENT_SCHEMA, ROWS[:20]))
    expected = {
        sequence_id: concat_token_ids(pieces, "offset")
        for sequence_id, pieces in group_pieces(
            pieces_df.collect(), "sequence_id"
        ).items()
    }
    sequences = packer.sequences(pieces_df, padding_id=50256).collect()
    assert sorted(row.sequence_id for row in sequences) == sorted(expected)
    for row in sequences:
        assert sum(row.lengths) == len(expected[row.sequence_id])
        assert (
            np.frombuffer(row.ids, ID_TYPE).tolist()
            == [*expected[row.sequence_id], *[50256] * 128][:128]
        )


def test_packs_all_edge_case_rows(spark, byte_tokenizer):
    pieces = (
        Packer(byte_tokenizer, 1).pieces(create_edge_case_documents_df(spark)).collect()
    )
    assert sum(count_tokens_by_source(pieces, 2048), Counter()) == {
        None: sum(len(token_ids(text)) for _, text in edge_case_rows())
    }
    assert_documents_complete(
        [piece for piece in pieces if piece.doc_id != 3],
        [row for row in edge_case_rows() if row[0] != 3],
    )
    assert (
        Packer(byte_tokenizer, 1)
        .pieces(create_edge_case_documents_df(spark).limit(0))
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "settings",
    [{"sequence_length": 0}, {"mixture": {"web": -1}}, {"mixture": {"web": np.nan}}],
)
def test_rejects_invalid_settings(byte_tokenizer, settings):
    with pytest.raises(ValueError):
        Packer(byte_tokenizer, 1, **settings)
