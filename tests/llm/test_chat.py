"""Tests for chat formatting and digests. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from daybook.llm.chat import ChatTemplate, format_conversations
from daybook.llm.chat_digests import digest_conversations
from tests.helpers import get_physical_plan

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
GUILLEMET_TEMPLATE = ChatTemplate("«a", "«b", "«c", reserved=(), loss_on_closer=True)


def test_formats_text_and_loss_mask(frame):
    rows = [(1, 1, "assistant", "é😀 </s>", "x", 9), (1, 0, "user", "a\\b", "y", 9)]
    (row,) = format_conversations(
        frame(f"{SCHEMA}, part string, place int", rows)
    ).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>a\\b<|im_end|><|im_start|>assistant<|im_sep|>é😀 <\\/s><|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é😀 <\\/s>"]


def test_handles_nulls_ties_and_duplicates_with_custom_template(frame):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, "user", "a"), (None, 0, None, None), (None, 2, "assistant", "")]
    (row,) = format_conversations(frame(SCHEMA, rows), GUILLEMET_TEMPLATE).collect()
    assert (
        row.text
        == "«a«b«c«auser«ba«c«auser«ba«c«auser«bb«c«aassistant«b«c«auser«blast«c"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["«c"]
    assert digest_conversations(format_conversations(frame(SCHEMA, []))).collect() == []


def test_adversarial_text_round_trips(frame):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [*template.controls, *(control[1:] for control in template.controls)]
    fragments += ["<", "[", "\\", "\\", "\n", "$1", "😀", "<\\"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = [
        rng.choice(["assistant", "user", generate_adversarial_text()])
        for _ in range(900)
    ]
    rows = [
        (n // 3, n, role, generate_adversarial_text()) for n, role in enumerate(roles)
    ]
    rows[4] = (1, 4, "assistant", "<s>é" * 600_000)
    text_col = col("text")
    spans_col = col("loss_spans")
    parsed_df = format_conversations(frame(SCHEMA, rows)).select(
        "conv_id",
        text_col,
        template.read_turns(text_col),
        template.read_loss_texts(text_col, spans_col),
    )
    for conv_id, formatted_text, turns, loss_texts in parsed_df.collect():
        expected_turns = [row[2:] for row in rows[3 * conv_id : 3 * conv_id + 3]]
        assert turns == expected_turns
        assert loss_texts == [
            content for role, content in expected_turns if role == "assistant"
        ]
        assert [formatted_text.count(control) for control in template.controls] == [
            3
        ] * 3 + [0] * 5


def test_large_conversation_is_formatted_in_parts(frame, as_at_scale):
    rows = [(1, n, ["user", "assistant"][n % 2], f"turn é{n}") for n in range(500)]
    formatted_df = format_conversations(frame(SCHEMA, rows[::-1]), turns_per_part=64)
    parts = sorted(formatted_df.collect())
    assert [part.part for part in parts] == list(range(8))
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    loss_text = "".join(row[3] for row in rows[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    formatted_length = sum(len(part.text) for part in parts)
    expected = (1, 500, digests[0], len(loss_text), digests[1], formatted_length)
    assert digest_conversations(formatted_df).collect() == [expected]


def test_skewed_conversation_adds_no_shuffle_after_union(frame, as_at_scale):
    rows = [(min(n, 5), n, "user", "hello") for n in range(200)]
    plan = get_physical_plan(format_conversations(frame(SCHEMA, rows)))
    post_union_plan, _ = plan.split("Union", 1)
    assert "Exchange" not in post_union_plan


def test_digests_are_independent_of_part_boundaries(frame):
    roles = ["user", "assistant"]
    rows = [
        (size, n, roles[n % 2], f"</s>é{n}")
        for size in range(1, 10)
        for n in range(size)
    ]
    unsplit_df = format_conversations(frame(SCHEMA, rows))
    split_df = format_conversations(frame(SCHEMA, rows), turns_per_part=4)
    assert sorted(row.conv_id for row in split_df.where("is_short").collect()) == [
        1,
        2,
        3,
    ]
    assert unsplit_df.where("is_short").count() == 9
    expected = sorted(digest_conversations(unsplit_df).collect())
    assert sorted(digest_conversations(split_df).collect()) == expected


@pytest.mark.parametrize(
    "reserved", ["", "#", "<<SYS>>", "<a\\b>", "<|im_end|>!", "<|im_end|>"]
)
def test_rejects_ambiguous_control_strings(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))
