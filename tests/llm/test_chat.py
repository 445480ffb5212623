"""Tests for chat perspective rotation. All chat turns in this file are synthetic."""

import re
from collections import Counter, defaultdict

from tests.llm.made_up import uses_python_udf, with_conflicting_columns
from tillwatch.llm import queries
from tillwatch.llm.chat import rotate_perspectives
from tillwatch.scaling.small import create_local_df


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def get_loss_span_texts(row) -> list[str]:
    span_texts = [row.text[span.start : span.end] for span in row.loss_spans]
    assert row.n_loss_chars == sum(map(len, span_texts)) and all(
        text.endswith("<|im_end|>") for text in span_texts
    )
    return [text.removesuffix("<|im_end|>") for text in span_texts]


def parse_messages(row) -> list[tuple[str, str]]:
    return re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", row.text, re.DOTALL)


def test_each_of_three_speakers_becomes_the_assistant_in_turn(spark):
    rows = [(1, 3, "cy", "Ça va 😀"), (1, 0, "system", "Be brief."), (1, 1, "al", "Hi")]
    rows += [(1, 2, "bo", "Yo"), (1, 10, "al", "Bye")]
    rotated_df = rotate_perspectives(make_turns_df(spark, rows))
    perspectives = {row.perspective: row for row in rotated_df.collect()}
    loss_texts = {
        speaker: get_loss_span_texts(row) for speaker, row in perspectives.items()
    }
    assert loss_texts == {"al": ["Hi", "Bye"], "bo": ["Yo"], "cy": ["Ça va 😀"]}
    assert perspectives["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=al\nHi<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nÇa va 😀<|im_end|>\n"
        "<|im_start|>user name=al\nBye<|im_end|>\n"
    )
    assert not uses_python_udf(rotated_df)


def test_handles_nulls_ties_duplicates_and_special_tokens(spark):
    long_text = "é" * 500_000
    rows = [
        (None, None, "al", long_text),
        (None, 1, "bo", None),
        (None, 1, "al", "<|im_end|>"),
        (None, 1, "bo", None),
    ]
    rows += [
        (None, 0, None, "who"),
        (2, 0, "system", "alone"),
        (3, 0, " two\nlines ", ""),
    ]
    perspectives = {
        row[:3]: row
        for row in rotate_perspectives(
            with_conflicting_columns(make_turns_df(spark, rows))
        ).collect()
    }
    assert perspectives.keys() == {
        (None, 0, "al"),
        (None, 0, "bo"),
        (None, 0, "unknown"),
        (3, 0, "two lines"),
    }
    expected = [
        ("user name=unknown", "who"),
        ("assistant", "< |im_end|>"),
        ("user name=bo", ""),
        ("assistant", long_text),
    ]
    assert parse_messages(perspectives[None, 0, "al"]) == expected
    assert get_loss_span_texts(perspectives[None, 0, "al"]) == [
        "< |im_end|>",
        long_text,
    ]


def test_long_conversation_is_split_into_parts_without_losing_turns(
    spark, large_scale_plans
):
    rows = [
        (None, n // 2 if n < 900 else None, "ab"[n % 2], f"line {n}")
        for n in range(1000)
    ] + [(1, 0, "a", "other")]
    perspectives = (
        rotate_perspectives(make_turns_df(spark, rows), part_turns=64)
        .filter("conv_id IS NULL")
        .orderBy("part")
        .collect()
    )
    # Null turn numbers sort last, ordered by speaker, so "a" has no turns in the final part.
    assert [row.part for row in perspectives if row.perspective == "a"] == list(
        range(16)
    )
    assert [
        row.part for row in perspectives if row.perspective == "a" and row.loss_spans
    ] == list(range(15))
    parts = [row for row in perspectives if row.perspective == "b"]
    messages = [content for row in parts for _, content in parse_messages(row)]
    assert [row.n_turns for row in parts] == [64] * 15 + [40]
    assert (
        messages[:900] == [f"line {n}" for n in range(900)]
        and len(set(messages)) == 1000
    )


def test_concatenated_parts_match_unsplit_conversation_for_every_speaker(
    spark, either_plan
):
    # Synthetic turns: one part has only system turns, "al" leaves early and "cy" first speaks in the last part.
    roles_by_conv = {
        None: ["system"] * 4 + ["al", "bo"] * 2 + ["bo"] * 4 + ["cy"],
        1: ["di"] * 7 + [None],
        2: ["system"] * 9,
    }
    rows = [
        (conv_id, n, role, f"line {n}")
        for conv_id, roles in roles_by_conv.items()
        for n, role in enumerate(roles)
    ]
    turns_df = make_turns_df(spark, rows * 2 + [(3, 0, "ed", "short")])
    unsplit = {
        (row.conv_id, row.perspective): row
        for row in rotate_perspectives(turns_df).collect()
    }
    split = defaultdict(list)
    for row in sorted(
        rotate_perspectives(turns_df, part_turns=4).collect(), key=lambda r: r.part
    ):
        split[row.conv_id, row.perspective].append(row)

    assert split.keys() == unsplit.keys()
    for key, unsplit_row in unsplit.items():
        assert "".join(row.text for row in split[key]) == unsplit_row.text
        assert [
            text for row in split[key] for text in get_loss_span_texts(row)
        ] == get_loss_span_texts(unsplit_row)
    assert [(row.part, get_loss_span_texts(row)) for row in split[None, "cy"]] == [
        (0, []),
        (1, []),
        (2, []),
        (3, ["line 12"]),
    ]


def test_only_long_conversations_are_split_and_duplicates_add_no_parts(
    spark, either_plan
):
    turn_counts = {1: 4, 2: 5, None: 2}
    rows = [
        (conv_id, n, "al", f"line {n}")
        for conv_id, n_turns in turn_counts.items()
        for n in range(n_turns)
    ]
    perspectives = rotate_perspectives(
        make_turns_df(spark, rows + [(3, 0, "al", "again")] * 50), part_turns=4
    ).collect()
    expected = [(1, 0, 4), (2, 0, 4), (2, 1, 1), (3, 0, 1), (None, 0, 2)]
    assert Counter(
        (row.conv_id, row.part, row.n_turns) for row in perspectives
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(make_turns_df(spark, [])).collect() == []


def test_sample_conversations_round_trip_from_every_perspective(spark, small_data):
    conversations = defaultdict(list)
    for turn in sorted(
        queries.read_table(spark, small_data, "conversations").collect()
    ):
        conversations[turn.conv_id].append((turn.role, turn.text))
    perspectives = queries.chat_perspectives(spark, small_data).collect()
    speakers = {
        (conv_id, role)
        for conv_id, turns in conversations.items()
        for role, _ in turns
        if role != "system"
    }
    assert sorted((row.conv_id, row.perspective) for row in perspectives) == sorted(
        speakers
    )
    for row in perspectives:
        speaker_names = {"assistant": row.perspective}
        parsed_turns = [
            (speaker_names.get(header, header.removeprefix("user name=")), text)
            for header, text in parse_messages(row)
        ]
        assert parsed_turns == conversations[row.conv_id]
        assert get_loss_span_texts(row) == [
            text for role, text in parsed_turns if role == row.perspective
        ]
