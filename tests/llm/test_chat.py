"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest

from realyield.llm import chat
from tests.llm.support import documents
from tests.support import rows

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *chat.ChatTemplate().controls,
    "\\",
    "\\\\",
    "[",
    "<",
    "/s>",
    "INST]",
    "[\\INST]",
    "\n",
    " ",
    "é😀",
    "hi",
]


def test_formats_conversation_with_loss_mask_on_assistant_turns(spark):
    turns = [
        (1, 2, "assistant", "Sí</s>"),
        (1, 0, "system", None),
        (1, 1, "user", "a\\b"),
        (1, 3, "tool", "4"),
    ]
    (row,) = chat.format_conversations(documents(spark, turns, SCHEMA)).collect()
    assert (
        row.text
        == r"<s>[SYS][/SYS][INST]a\\b[/INST][ASST]Sí<\/s></s>[ROLE]tool[TURN]4[/TURN]"
    )
    assert [row.text[start:end] for start, end in row.loss] == [r"Sí<\/s>"]


@pytest.mark.parametrize("turns_per_part", [512, 3])
def test_turns_and_loss_mask_round_trip_for_arbitrary_texts_and_roles(
    spark, turns_per_part
):
    rng = random.Random(0)

    def generate_content():
        return rng.choice(
            [None, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))] * 3 + ["x"]
        )

    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "Assistant",
        "[TURN]",
        "\\",
    ]
    turns = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, -5, *range(9)]),
            rng.choice(roles),
            generate_content(),
        )
        for _ in range(900)
    ]
    turns += [*turns[:30], (70, 0, "assistant", "[INST]é" * 700_000)]
    formatted = chat.format_conversations(
        documents(spark, turns, SCHEMA), turns_per_part=turns_per_part
    )

    expected, actual, loss_texts = {}, {}, {}
    for conv_id, _, role, content in sorted(
        turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", content or ""))
    for conv_id, _, _, _, parsed_turns, loss_text in rows(
        chat.parse_formatted_conversations(formatted)
    ):
        assert len(parsed_turns) <= turns_per_part
        actual.setdefault(conv_id, []).extend(map(tuple, parsed_turns))
        loss_texts[conv_id] = loss_texts.get(conv_id, "") + loss_text
    assert actual == expected
    assert loss_texts == {
        key: "".join(content for role, content in value if role == "assistant")
        for key, value in actual.items()
    }


@pytest.mark.parametrize("turns_per_part", [512, 2, 1])
def test_text_and_loss_mask_are_independent_of_turn_numbering_and_part_size(
    spark, turns_per_part
):
    messages = [
        ("user", "¿Q?"),
        ("assistant", "A"),
        ("user", "R"),
        ("assistant", "B😀"),
    ]
    turn_numbers = {
        None: [0, 1, 2, 3],
        1: [511, 512, 513, 2**40],
        2: [None, -7, 5000, 5001],
        3: [700, 701, 702, 1024],
    }
    turns = [
        (conv_id, n, *message)
        for conv_id, numbers in turn_numbers.items()
        for n, message in zip(numbers, messages)
    ]
    formatted = chat.format_conversations(
        documents(spark, turns, SCHEMA), turns_per_part=turns_per_part
    )
    expected_text = "<s>[INST]¿Q?[/INST][ASST]A</s>[INST]R[/INST][ASST]B😀</s>"
    assert rows(chat.join_parts(formatted)) == [
        (conv_id, 4, expected_text, [(25, 26), (50, 52)]) for conv_id in turn_numbers
    ]


def test_empty_input_returns_no_conversations(spark):
    assert chat.parse_formatted_conversations(
        chat.format_conversations(documents(spark, [], SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize("begin", ["<<SYS>>", "<", "<\\s>"])
def test_rejects_control_tokens_that_cannot_be_escaped(begin):
    with pytest.raises(ValueError):
        chat.ChatTemplate(begin=begin)
