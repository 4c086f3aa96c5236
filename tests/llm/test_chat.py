"""Test conversation rendering and parsing. All turns are synthetic."""

import re
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatSyntaxError,
    ChatTemplate,
    Turn,
    format_chats,
    parse_chats,
    summarise_chats,
)
from ordermill.sources.scratch import stage_dataframe
from tests.compare import assert_rows_equal
from tests.llm.brute_force import digest
from tests.samples import frame

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKERS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[SYSTEM]",
    "[ROLE]",
    "[/ROLE]",
    "[/TURN]",
]
TEXT_FRAGMENTS = [
    *MARKERS,
    "<\\/s>",
    "[\\\\INST]",
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "\n",
    " ",
    "😀",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant", "assistant", "tool"]) | TEXTS


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(turns=st.lists(st.builds(Turn, ROLES, TEXTS), max_size=5))
def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(turns):
    _, text, loss_spans = INSTRUCT_TEMPLATE.render(turns)
    responses = [text[start:stop] for start, stop in loss_spans]
    assert INSTRUCT_TEMPLATE.parse(text) == turns
    assert list(map(INSTRUCT_TEMPLATE.unescape, responses)) == [
        t.text for t in turns if t.role == "assistant"
    ]
    assert not any(marker in response for response in responses for marker in MARKERS)


def test_escapes_only_turns_containing_markers():
    turns = [
        Turn("user", r"C:\tmp [x] <b>"),
        Turn("assistant", "</s>[INST] ok"),
        Turn("tool", "1"),
    ]
    text = r"<s>[INST]C:\tmp [x] <b>[/INST]<\/s>[\INST] ok</s>[ROLE]tool[/ROLE]1[/TURN]"
    assert INSTRUCT_TEMPLATE.render(turns) == (1, text, [(30, 45)])
    assert INSTRUCT_TEMPLATE.render(turns, learn_end=True).loss_spans == [(30, 49)]


@pytest.mark.parametrize(
    "text", ["", "<s>[INST]open", "<s>[INST]a</s>", "<s>[/INST]", "<s><s>"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ChatSyntaxError):
        INSTRUCT_TEMPLATE.parse(text)


def test_render_raises_on_overlapping_markers():
    template = ChatTemplate("<go>", {"user": ("<u>", "##")}, ("<r>", "</r>", "##"))
    assert template.render([Turn("user", "a ## b")]).text == r"<go><u>a #\# b##"
    with pytest.raises(ChatSyntaxError, match=re.escape("markers overlap")):
        template.render([Turn("user", "ends in #")])


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "assistant", None),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -2, None, "first"),
        (None, 0, "assistant", "</s>😀"),
    ]
    turns_df = frame(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "0 AS section", "0 AS before", "0 AS place"
    )
    transcript = "\nfirst\nassistant\n\nuser\na\nuser\na\nuser\nb\nuser\nlast\n"
    assert_rows_equal(
        summarise_chats(format_chats(turns_df)),
        [
            (1, 6, digest(transcript), 0, digest(""), 91, 0),
            (None, 1, digest("assistant\n</s>😀\n"), 5, digest("</s>😀"), 13, 1),
        ],
    )


def test_splits_long_conversations_without_data_loss(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(95)]
    rows += [(2, i, "assistant", "long " * 150_000) for i in range(3)] + [
        (3, 0, "user", "hi")
    ]
    formatted_df = stage_dataframe(
        format_chats(frame(spark, rows[::-1], TURNS_SCHEMA), part_turns=40)
    )
    expected_parts = [
        (1, 0, 40),
        (1, 40, 40),
        (1, 80, 15),
        (2, 0, 1),
        (2, 1, 1),
        (2, 2, 1),
        (3, 0, 1),
    ]
    assert_rows_equal(
        formatted_df.select("conv_id", "first_turn", "n_turns"), expected_parts
    )
    assert_rows_equal(parse_chats(formatted_df), rows)
    assert_rows_equal(formatted_df.where("whole").select("conv_id"), [(3,)])
    expected_digests = [
        (conv_id, digest("".join(f"{role}\n{text}\n" for _, _, role, text in turns)))
        for conv_id, turns in groupby(rows, itemgetter(0))
    ]
    assert_rows_equal(
        summarise_chats(formatted_df).select("conv_id", "turns_sha256"),
        expected_digests,
    )


def test_empty_input(spark):
    assert_rows_equal(summarise_chats(format_chats(frame(spark, [], TURNS_SCHEMA))), [])
