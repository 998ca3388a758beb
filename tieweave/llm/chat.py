"""Convert conversations to training examples: one per assistant reply, with all previous turns as context."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    get,
    least,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tieweave.plans.sizes import with_size_statistics
from tieweave.plans.skew import skew_join

ASSISTANT = "assistant"

# Output size is quadratic in conversation length, so longer conversations have their examples split across tasks.
_TURNS_PER_TASK = 256


@dataclass(frozen=True)
class Template:
    """A chat template: the delimiters around a turn's role and text, plus other ``reserved`` strings to escape.

    Escaping inserts a backslash after the first character of a control string and doubles every backslash, so the
    only control strings in a formatted conversation are those added by the template.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and initials that occur nowhere else"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"\\(\\?)", "$1")

    def header(self, role: Column) -> Column:
        return concat(lit(self.turn_start), self.escape(role), lit(self.role_end))

    def render(self, role: Column, text: Column) -> Column:
        return concat(self.header(role), self.escape(text), lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.role_end, 1), self.turn_start, -1
            )
            text = substring_index(turn, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def expand_replies(
    turns: DataFrame, template: Template = Template(), keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text`` and ``is_last``. The loss mask covers only the
    reply: ``loss_length`` code points from the zero-based offset ``loss_start``. With ``keep_unanswered``, a
    conversation that does not end in a reply gets a final example with an empty loss mask.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows are sorted
    by ``turn`` (nulls first), role and text; duplicate rows count as separate turns. Other columns are ignored, and
    empty input yields no examples. Nothing is truncated, so each conversation, like its last example, must fit in
    a single column value.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = struct("conv_id").alias("conversation")
    keyed_turns = turns.select(
        conversation_key, "turn", role.alias("role"), text.alias("text")
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "turns"
    )
    grouped = (
        _replicate_per_lane(keyed_turns)
        .groupBy("conversation", "lane", "lanes")
        .agg(sorted_turns)
    )
    rendered = grouped.withColumn(
        "rendered",
        transform("turns", lambda turn: template.render(turn.role, turn.text)),
    )
    exploded = rendered.select(
        "*", posexplode("turns.role").alias("place", "role")
    ).filter("place % lanes = lane")

    is_reply = col("role") == ASSISTANT
    is_last = col("place") + 1 == size("rendered")
    template_overhead = length(template.header(lit(ASSISTANT))) + len(template.turn_end)
    examples = exploded.filter(is_reply | (is_last & lit(keep_unanswered))).select(
        "conversation.conv_id",
        (col("place") + 1).cast("long").alias("n_turns"),
        array_join(F.slice("rendered", 1, col("place") + 1), "").alias("text"),
        when(is_reply, length(get("rendered", "place")) - template_overhead)
        .otherwise(0)
        .alias("loss_length"),
        is_last.alias("is_last"),
    )
    loss_start = length("text") - len(template.turn_end) - col("loss_length")
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        loss_start.alias("loss_start"),
        "loss_length",
        "is_last",
    )


def audit_examples(examples: DataFrame, template: Template = Template()) -> DataFrame:
    """Reconstruct each conversation from its examples to verify lossless formatting and correct loss masks.

    Returns the count and SHA-256 digest of the turns in its last example (serialised as role, newline, text,
    newline), the length and digest of all text covered by its loss masks, and the total length of its examples.
    """
    loss_text = template.unescape(
        substring("text", col("loss_start") + 1, col("loss_length"))
    )
    parsed = examples.select(
        "conv_id",
        struct("n_turns", loss_text.alias("text")).alias("reply"),
        when(col("is_last"), template.parse(col("text"))).alias("turns"),
        length("text").alias("chars"),
    )
    transcript = array_join(
        transform("turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
        "",
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(transcript, 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    loss_cols = length("trained").cast("long").alias("loss_chars"), sha2(
        "trained", 256
    ).alias("loss_sha256")
    return conversations.select(
        "conv_id", "n_turns", "turns_sha256", *loss_cols, "formatted_chars"
    )


def _replicate_per_lane(turns: DataFrame) -> DataFrame:
    """Replicate turns once per salt value (``lane``) to mitigate skew. Most conversations have ``lanes = 1``."""
    max_salts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(ceil(count("*") / _TURNS_PER_TASK), lit(max_salts)).alias("lanes")
    long_conversations = with_size_statistics(
        turns.groupBy("conversation").agg(num_salts).filter("lanes > 1")
    )
    with_salt_counts = skew_join(
        turns, long_conversations, "conversation", "left"
    ).fillna({"lanes": 1})
    return with_salt_counts.withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
