"""Tests for chat training examples against a plain Python reference, using synthetic conversations."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from tests.llm.corpus import LONG_TEXT, create_df
from tests.support import assert_rows
from tieweave.llm.chat import Template, audit_examples, expand_replies

TURN_SCHEMA = "conv_id int64, turn int64, role string, text string"


def render_turns(turns):
    return "".join(
        f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in turns
    )


def expected_digests(conv_id, turns):
    replies = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript_digest, replies_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, replies)
    )
    return conv_id, len(turns), transcript_digest, len(replies), replies_digest


def make_conversation_rows(conv_id, turns):
    return [(conv_id, 10 * i, *turn) for i, turn in enumerate(turns)]


def test_each_reply_yields_example_with_loss_on_that_reply_only(spark):
    turns = [
        ("system", "Be brief"),
        ("user", "Hi 😀"),
        ("assistant", "Héllo"),
        ("assistant", ""),
        ("user", "Bye"),
    ]
    turns_df = create_df(spark, TURN_SCHEMA, make_conversation_rows(1, turns))
    actual = sorted(expand_replies(turns_df, keep_unanswered=True).collect())
    assert [(row.n_turns, row.text) for row in actual] == [
        (end, render_turns(turns[:end])) for end in (3, 4, 5)
    ]
    assert [row.is_last for row in actual] == [False, False, True]
    assert [row.text[row.loss_start :][: row.loss_length] for row in actual] == [
        "Héllo",
        "",
        "",
    ]
    assert sorted(expand_replies(turns_df).collect()) == actual[:2]


@pytest.mark.parametrize(
    "template", [Template(), Template("[INST]", "[/INST]", "</s>", ())]
)
def test_escaping_is_reversible_and_leaves_no_control_string(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "[",
        "|im_end|>",
        "/s>",
        "$1",
        "\n",
        "a",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(500)]
    text = col("text")
    rendered = concat(template.render(text, text), template.render(lit(""), text))
    actual = create_df(spark, "text string", list(zip(texts))).select(
        text, template.escape(text), template.parse(rendered)
    )
    for original, escaped, turns in actual.collect():
        assert not any(control in escaped for control in template.controls)
        assert turns == [(original, original), ("", original)]


def test_edge_case_conversations_round_trip(spark):
    rows = [
        *[
            (1, 0, "user", None),
            (1, 1, None, "x"),
            (1, 2, "assistant", "a"),
            (1, 2, "assistant", "a"),
        ],
        *[(2, 1, "user", "b"), (2, 1, "assistant", "z"), (2, None, "system", "first")],
        *[
            (None, 0, "user", LONG_TEXT),
            (None, 1, "assistant", "<|im_end|>\\"),
            (3, 0, "user", "unanswered"),
        ],
    ]
    turns_df = create_df(spark, TURN_SCHEMA, rows).withColumns(
        {name: lit(1) for name in ("lane", "conversation", "n_turns")}
    )
    expected = [
        expected_digests(
            1, [("user", ""), ("", "x"), ("assistant", "a"), ("assistant", "a")]
        ),
        expected_digests(2, [("system", "first"), ("assistant", "z"), ("user", "b")]),
        expected_digests(None, [("user", LONG_TEXT), ("assistant", "<|im_end|>\\")]),
        expected_digests(3, [("user", "unanswered")]),
    ]
    assert_rows(
        audit_examples(expand_replies(turns_df, keep_unanswered=True)).drop(
            "formatted_chars"
        ),
        expected,
    )
    assert audit_examples(expand_replies(turns_df.limit(0))).collect() == []


def test_long_conversation_spans_partitions_without_truncation(spark, cluster_plans):
    turns = [("assistant" if i % 2 else "user", f"turn {i}") for i in range(1000)]
    examples = expand_replies(
        create_df(spark, TURN_SCHEMA, make_conversation_rows(7, turns))
    )
    assert examples.select(spark_partition_id()).distinct().count() > 1
    total_chars = sum(len(render_turns(turns[:end])) for end in range(2, 1001, 2))
    assert_rows(audit_examples(examples), [(*expected_digests(7, turns), total_chars)])


@pytest.mark.parametrize("marker", ["#", "##", "<a\\b>", "a<b"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError, match="control strings"):
        Template(turn_end=marker)
