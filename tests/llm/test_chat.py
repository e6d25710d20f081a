"""Test that conversations round-trip through formatting and parsing. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from signalyard.llm.chat import (
    ChatTemplate,
    conversation_digests,
    format_conversations,
    format_in_parts,
    parse_conversations,
)
from tests.builders import make_df
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_consecutive_same_role_turns_merge_and_loss_spans_cover_only_assistant_text(
    spark,
):
    rows = [
        (1, 2, "assistant", "😀</s>"),
        (1, 0, "user", "Hi"),
        (1, 3, "assistant", "\\"),
        (1, 1, "user", "[INST]"),
    ]
    formatted_df = format_conversations(make_df(spark, TURNS_SCHEMA, rows))
    (row,) = collect_dicts(formatted_df)
    assert row["formatted"] == (
        r"<s><|role|>user<|text|>Hi<|more|>[\INST]<|end|><|role|>assistant<|text|>😀<\/s><|more|>\\<|end|></s>"
    )
    assert [
        row["formatted"][span["start"] :][: span["length"]]
        for span in row["loss_spans"]
    ] == [r"😀<\/s>", r"\\"]
    plan = (
        conversation_digests(formatted_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_adversarial_turns_round_trip_and_parts_concatenate_to_full_text(
    spark, any_group_size
):
    rng = random.Random(1)
    fragments = [
        *ChatTemplate().controls,
        "<",
        "<|",
        "|>",
        "\\",
        "s>",
        "$1",
        "\n",
        "é😀",
        "\ufeff",
        "",
    ]
    roles = ["user", "assistant", "assistant", "<|text|>\\"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(5))))
            for _ in range(rng.choice([1, 4, 5, 13]))
        ]
        for conv_id in range(30)
    }
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    shuffled_df = make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))).repartition(
        3
    )
    formatted_df = format_conversations(shuffled_df, part_turns=4)
    for row in collect_dicts(parse_conversations(formatted_df)):
        assert [tuple(turn.values()) for turn in row["turns"]] == conversations[
            row["conv_id"]
        ]
    unsplit_rows = collect_sorted_tuples(format_conversations(shuffled_df))
    assert collect_sorted_tuples(formatted_df) == unsplit_rows
    parts = collect_sorted_tuples(
        format_in_parts(shuffled_df, part_turns=3), "conv_id", "part", "formatted"
    )
    assert "".join(text for _, _, text in parts) == "".join(
        text for _, text, _ in unsplit_rows
    )

    expected = []
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert (
        collect_sorted_tuples(
            conversation_digests(formatted_df).drop("formatted_chars")
        )
        == expected
    )


def test_long_conversation_is_formatted_as_single_string(spark):
    turn_counts = {1: 257, 2: 16_000}
    rows = [
        (conv_id, turn, "assistant", "x")
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    formatted_df = format_conversations(make_df(spark, TURNS_SCHEMA, rows))
    assert collect_sorted_tuples(
        parse_conversations(formatted_df), "conv_id", "formatted", "loss_text"
    ) == [
        (
            conv_id,
            f"<s><|role|>assistant<|text|>{'<|more|>'.join('x' * n_turns)}<|end|></s>",
            "x" * n_turns,
        )
        for conv_id, n_turns in turn_counts.items()
    ]


def test_sample_conversations_round_trip(spark, sample):
    turns_df = spark.read.parquet(f"{sample}/conversations.parquet")
    transcripts = defaultdict(str)
    for conv_id, _, role, text in collect_sorted_tuples(
        turns_df, "conv_id", "turn", "role", "nvl(text, '')"
    ):
        transcripts[conv_id] += f"{role}\n{text}\n"
    digests = collect_sorted_tuples(
        conversation_digests(format_conversations(turns_df)), "conv_id", "turns_sha256"
    )
    assert digests == [
        (conv_id, sha256(transcript)) for conv_id, transcript in transcripts.items()
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, None, None),
    ]
    rows += [(None, 0, "assistant", long_text)] * 2
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "part", "turns", "n_parts", "formatted"
    )
    (row,) = collect_dicts(parse_conversations(format_conversations(turns_df)))
    assert [tuple(turn.values()) for turn in row["turns"]] == [
        *[("assistant", long_text)] * 2,
        ("", ""),
        *(("user", text) for text in ("a", "b", "last")),
    ]
    assert (row["conv_id"], row["loss_text"]) == (None, 2 * long_text)
    assert (
        collect_sorted_tuples(
            conversation_digests(format_conversations(turns_df.where("false")))
        )
        == []
    )


@pytest.mark.parametrize(
    "change", [{"joiner": "\n\n"}, {"end": "<s>"}, {"begin": "<"}, {"role": "<a\\b>"}]
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
