"""Test that chat formatting round-trips losslessly. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.chat import audit_chats, digest_chats, format_chats
from quotelake.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    ChatSyntaxError,
    ChatTemplate,
    Turn,
)
from tests.compare import collect_rows
from tests.llm.corpus import documents, generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# With these delimiters, text ending in a partial delimiter forms a full one with the delimiter that follows it.
OVERLAPPING_TEMPLATE = ChatTemplate({"user": ("<<", ">>")}, ("@@", "::", "%%"))


@pytest.mark.parametrize(
    "template",
    [INSTRUCTION_TEMPLATE, OVERLAPPING_TEMPLATE],
    ids=["instruction", "overlapping"],
)
@settings(max_examples=300, deadline=None, database=None)
@given(data=st.data())
def test_arbitrary_turns_round_trip(template, data):
    fragments = st.sampled_from(
        [
            *template.controls,
            *"<>[]&#;%:\\\n é",
            "&#60;",
            "&#38;",
            "&#91;",
            "/s>",
            "INST]",
        ]
    )
    texts = st.lists(fragments, max_size=8).map("".join)
    turns = data.draw(
        st.lists(
            st.builds(Turn, st.sampled_from(["user", "assistant"]) | texts, texts),
            max_size=4,
        )
    )
    assert [
        turn for turn, _ in template.parse("".join(map(template.render, turns)))
    ] == turns


def test_only_conflicting_content_is_escaped():
    assert (
        INSTRUCTION_TEMPLATE.render(Turn("user", "a[0] < b & c"))
        == "[INST]a[0] < b & c[/INST]"
    )
    assert (
        INSTRUCTION_TEMPLATE.render(Turn("assistant", "</s>[INST] a[0]"))
        == "<s>&#60;/s>&#91;INST] a[0]</s>"
    )
    assert (
        INSTRUCTION_TEMPLATE.render(Turn("tool", "&#60; &"))
        == "[ROLE]tool[SAYS]&#38;#60; &[/ROLE]"
    )


@pytest.mark.parametrize(
    "broken", ["hello", "[INST]open", "[INST]a</s>", "<s>a</s> ", "[/INST]"]
)
def test_parser_rejects_malformed_input(broken):
    with pytest.raises(ChatSyntaxError):
        INSTRUCTION_TEMPLATE.parse(broken)


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_conversations_round_trip_regardless_of_part_size(spark, turns_per_part):
    tied_turns = [
        (-3, "system", None),
        (1, None, "x"),
        (1, "assistant", "😀"),
        (1, "assistant", "😀"),
        (None, "user", "last"),
    ]
    conversations = {
        None: [(0, "user", "")],
        1: tied_turns,
        2: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "</s>&#60;" + generate_text(1, 40_000)),
        ],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"<s>{turn}") for turn in range(600)
        ],
    }
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        full_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        )
        expected.append(
            (conv_id, len(turns), full_digest, len(assistant_text), assistant_digest)
        )
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    parts_df = format_chats(
        documents(spark, rows, TURNS_SCHEMA), turns_per_part=turns_per_part
    )
    assert collect_rows(digest_chats(parts_df).drop("formatted_chars")) == expected
    assert collect_rows(
        audit_chats(documents(spark, rows, TURNS_SCHEMA), turns_per_part=2)
    ) == collect_rows(digest_chats(parts_df))
    assert parts_df.filter("conv_id = 3").count() == -(-600 // turns_per_part)


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(documents(spark, [], TURNS_SCHEMA)).collect() == []
