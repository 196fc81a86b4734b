"""Chat formatting by prefix-target expansion, using built-in Spark functions.

Each assistant turn produces one example. Its text is the conversation up to and including that turn, and loss is
computed only on that reply.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lead,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tillmart.operators.skew import get_shuffle_partitions
from tillmart.scratch import ScratchDirectory


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of any marker or
    ``reserved`` string. This is reversible and prevents content from being parsed as a marker.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and a first one found inside none"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                self.unescape(substring_index(turn, self.role_end, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        turns = split(
            replace(formatted, lit(self.turn_start)), re.escape(self.turn_end)
        )
        return transform(array_remove(turns, ""), parse_turn)


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    chars_per_task: int = 1 << 28,
) -> DataFrame:
    """Build one training example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``n_turns`` (turns in the example), the formatted ``text``, the reply's offsets
    ``loss_start`` and ``loss_end`` (zero-based code points, end exclusive), and ``is_last``, true if the example
    contains the whole conversation. Turns after the last reply carry no training signal and are dropped by default;
    with ``keep_unanswered`` they produce one extra example with an empty loss span.

    Turns are ordered by ``turn`` (nulls last), then by role and text, and are not deduplicated. A null role or text
    is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored. Nothing is
    truncated, so a conversation, like its last example, must fit in a single row. Output size is quadratic in
    conversation length, so a conversation is split across tasks once its turn count times its length exceeds
    ``chars_per_task``.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    markers = template.turn_start + template.role_end + template.turn_end
    turn_size = octet_length("role") + octet_length("text") + len(markers)
    # Each split replicates the transcript, so cap the number of splits at the number of shuffle partitions.
    num_partitions = get_shuffle_partitions(turns.sparkSession)
    num_splits = (
        least(ceil(count("*") / chars_per_task * F.sum(turn_size)), lit(num_partitions))
        .cast("int")
        .alias("shares")
    )
    split_counts = turns.groupBy(col("conv_id").alias("long_id")).agg(num_splits)
    skewed_keys, num_skewed = ScratchDirectory(
        turns.sparkSession, "chat"
    ).keep_counting(split_counts.filter("shares > 1"))

    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    unskewed_turns = (
        turns.join(skewed_keys, join_condition, "left_anti") if num_skewed else turns
    )
    conversations = _format_transcripts(
        unskewed_turns, template, target_role, keep_unanswered
    )
    if num_skewed:
        skewed = _format_transcripts(
            turns.join(skewed_keys, join_condition, "left_semi"),
            template,
            target_role,
            keep_unanswered,
        )
        salted = skewed.join(skewed_keys, join_condition).withColumn(
            "share", explode(sequence(lit(0), col("shares") - 1))
        )
        split_targets = F.filter(
            "targets", lambda _, index: index % col("shares") == col("share")
        )
        repartitioned = salted.withColumn("targets", split_targets).repartition(
            num_partitions, "conv_id", "share"
        )
        conversations = conversations.union(repartitioned.select(conversations.columns))

    examples = conversations.select(
        "conv_id", "transcript", "all_turns", inline("targets")
    )
    return examples.select(
        "conv_id",
        "n_turns",
        left("transcript", col("end").cast("int")).alias("text"),
        "loss_start",
        "loss_end",
        (col("n_turns") == col("all_turns")).alias("is_last"),
    )


def loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped reply text in an example's loss span."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return template.unescape(substring("text", start + 1, end - start))


def _format_transcripts(
    turns: DataFrame, template: ChatTemplate, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once and collect the end offset and loss span of each of its examples."""
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    body = template.escape(col("text")).alias("body")
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    escaped = turns.repartition("conv_id").select("*", header.alias("opening"), body)
    rendered = concat("opening", "body", lit(template.turn_end)).alias("rendered")
    turns_with_offsets = escaped.select(
        "*",
        row_number().over(turn_window).cast("long").alias("n_turns"),
        lead(lit(False), default=True).over(turn_window).alias("is_last"),
        F.sum(length(rendered))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("end"),
    )

    is_reply = col("role") == target_role
    loss_end = col("end") - len(template.turn_end)
    loss_start = loss_end - when(is_reply, length("body")).otherwise(0)
    target = struct(
        "n_turns", "end", loss_start.alias("loss_start"), loss_end.alias("loss_end")
    )
    sorted_turns = sort_array(collect_list(struct("n_turns", rendered)))
    return turns_with_offsets.groupBy("conv_id").agg(
        array_join(sorted_turns["rendered"], "").alias("transcript"),
        count("*").alias("all_turns"),
        sort_array(
            collect_list(when(is_reply | col("is_last") & keep_unanswered, target))
        ).alias("targets"),
    )
