"""Tests for chat formatting. All chat turns here are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_native_plan,
    generate_prose,
    with_conflicting_columns,
)
from tillmart.llm.chat import ChatTemplate, loss_text, build_prefix_examples
from tillmart.llm.queries import conversation_digests, read_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_examples(examples, template=ChatTemplate()) -> list[tuple]:
    parsed_df = examples.select(
        "conv_id",
        "n_turns",
        template.parse(col("text")).alias("turns"),
        loss_text(template),
    )
    return [
        (conv_id, [tuple(turn.values()) for turn in turns], target_text)
        for conv_id, _, turns, target_text in collect_sorted_rows(parsed_df)
    ]


def test_builds_one_example_per_reply_with_full_history_and_loss_on_reply_only(spark):
    messages = [
        ("user", "Hi 😀"),
        ("assistant", "Yes?"),
        ("user", "Bye"),
        ("assistant", "Ok"),
        ("user", "Wait"),
    ]
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        *reversed([(1, n, *turn) for n, turn in enumerate(messages)]),
    )
    first = "<s>user<|text|>Hi 😀</s><s>assistant<|text|>Yes?</s>"
    second = first + "<s>user<|text|>Bye</s><s>assistant<|text|>Ok</s>"
    examples = collect_sorted_rows(
        build_prefix_examples(turns), "n_turns", "text", "loss_start", "loss_end"
    )
    assert [(n, text, text[start:end]) for n, text, start, end in examples] == [
        (2, first, "Yes?"),
        (4, second, "Ok"),
    ]
    assert parse_examples(
        build_prefix_examples(turns, keep_unanswered=True).filter("is_last")
    ) == [(1, messages, "")]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ())],
)
def test_control_strings_in_roles_and_texts_round_trip_without_injecting_turns(
    spark, template
):
    adversarial_texts = [
        *template.controls,
        "".join(template.controls),
        "\\",
        "<\\/s>\\\\",
        "</",
        "<</s>/s>",
        "$1\n",
        " ",
    ]
    messages = [
        turn
        for text in adversarial_texts
        for turn in ((text, text), ("assistant", text))
    ]
    examples = build_prefix_examples(
        make_df(
            spark, TURNS_SCHEMA, *((1, n, *turn) for n, turn in enumerate(messages))
        ),
        template,
    )
    assert parse_examples(examples, template) == [
        (1, messages[: 2 * n], text) for n, text in enumerate(adversarial_texts, 1)
    ]
    transcript = examples.filter("is_last").first().text
    assert [transcript.count(control) for control in template.controls] == [
        len(messages)
    ] * 3 + [0] * len(template.reserved)


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, None, "assistant", None),
        (None, 0, None, "b"),
        (None, 0, "user", "a"),
        (2, 0, "user", "alone"),
    ]
    rows += [(1, 0, "assistant", "x"), (1, 0, "assistant", "x")]
    turns = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, *rows), "n_turns end targets transcript is_last"
    )
    assert parse_examples(build_prefix_examples(turns, keep_unanswered=True)) == [
        (None, [("", "b"), ("user", "a"), ("assistant", "")], ""),
        (1, [("assistant", "x")], "x"),
        (1, [("assistant", "x")] * 2, "x"),
        (2, [("user", "alone")], ""),
    ]
    assert (
        build_prefix_examples(turns.filter("conv_id = 2")).count()
        == build_prefix_examples(make_df(spark, TURNS_SCHEMA)).count()
        == 0
    )


def test_long_conversation_is_fully_expanded_across_partitions(spark):
    messages = [
        ("assistant" if n % 2 else "user", generate_prose(n, 30_000 if n == 79 else 5))
        for n in range(80)
    ]
    turns = make_df(
        spark, TURNS_SCHEMA, *((1, n, *turn) for n, turn in enumerate(messages))
    )
    examples = build_prefix_examples(turns, chars_per_task=500_000)
    assert parse_examples(examples) == [
        (1, messages[:n], messages[n - 1][1]) for n in range(2, 81, 2)
    ]
    assert len(set(examples.select(spark_partition_id()).collect())) > 4


def test_digests_match_reference_on_sample_data(spark, supplied):
    turns = read_table(spark, supplied, "conversations")
    conversations = {}
    for conv_id, _, role, text in collect_sorted_rows(turns):
        conversations.setdefault(conv_id, []).append((role, text))
    expected = []
    for conv_id, messages in conversations.items():
        transcript, target_text = "".join(f"{r}\n{t}\n" for r, t in messages), "".join(
            t for r, t in messages if r == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, target_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(target_text), digests[1])
        )
    assert [
        row[:5] for row in collect_sorted_rows(conversation_digests(turns))
    ] == expected
    assert_native_plan(spark, lambda: conversation_digests(turns))


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<<END")
