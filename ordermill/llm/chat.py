"""Render conversations as training text with a loss mask, validated by round-trip parsing.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST]Hi.</s>[ROLE]tool[/ROLE]42[/TURN]

Text containing a template marker could end its turn early or inject another turn. Each rendered
turn is therefore parsed back, compared with its source, and escaped if they differ. Escaping
inserts a backslash after the marker's first character, so tokenizers do not match it either.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sorting import asc_nulls_last_keys
from ordermill.llm.batches import arrow_schema, split_batches
from ordermill.operators.joins import lookup_join
from ordermill.operators.ordering import with_ranks
from ordermill.sources.scratch import stage_dataframe, stage_with_stats

ASSISTANT = "assistant"

# Longer conversations are split into several rows, each a complete rendering of the template.
MAX_PART_TURNS = 1000
MAX_PART_CHARS = 1 << 20

_ROWS_PER_BATCH = 32
_FORMATTED_SCHEMA = """conv_id bigint, whole boolean, first_turn bigint, n_turns int, n_escaped int,
    text string, loss_spans array<struct<start: int, stop: int>>"""
_SUMMARY_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint, n_escaped bigint"""


class Turn(NamedTuple):
    role: str
    text: str


class RenderedChat(NamedTuple):
    """The escaped turn count, rendered text, and loss mask spans as code point offsets."""

    n_escaped: int
    text: str
    loss_spans: list[tuple[int, int]]


class ChatSyntaxError(ValueError):
    """Raised when text does not conform to the chat template."""


class ChatTemplate:
    """A chat format defined by a start marker and per-role opening and closing markers.

    A role missing from `roles` is written between the first two `other` markers, and the third
    closes its turn. At most one role may have an empty opening marker.
    """

    def __init__(
        self,
        begin: str,
        roles: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
    ):
        self.begin = begin
        self.roles = roles
        self.other = other
        markers = {
            begin,
            *other,
            *(marker for pair in roles.values() for marker in pair),
        } - {""}
        markers = sorted(markers, key=lambda marker: (-len(marker), marker))
        self._marker = re.compile("|".join(map(re.escape, markers)))
        self._opened_by = {opening: role for role, (opening, _) in roles.items()}
        lookarounds = [
            (f"(?<={re.escape(m[0])})", rf"(?=\\*{re.escape(m[1:])})") for m in markers
        ]
        self._gap = re.compile(
            "|".join(behind + ahead for behind, ahead in lookarounds)
        )
        self._escape = re.compile(
            "|".join(rf"{behind}\\{ahead}" for behind, ahead in lookarounds)
        )

    def escape(self, text: str) -> str:
        """Insert a backslash into every marker, even if already escaped. Leave other text as is."""
        return self._gap.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._escape.sub("", text) if "\\" in text else text

    def render(self, turns: Sequence[Turn], learn_end: bool = False) -> RenderedChat:
        """Render turns with loss spans over assistant text, plus its end marker if `learn_end`."""
        pieces = [self.begin]
        loss_spans = []
        position = len(self.begin)
        n_escaped = 0
        for turn in turns:
            segments = self._frame(turn, escaped=False)
            if not self._reads_as(self.begin + "".join(segments), [turn]):
                segments = self._frame(turn, escaped=True)
                n_escaped += 1
            opening_len, content_len, closing_len = map(len, segments)
            if turn.role == ASSISTANT:
                start = position + opening_len
                loss_spans.append(
                    (start, start + content_len + (closing_len if learn_end else 0))
                )
            pieces += segments
            position += opening_len + content_len + closing_len
        text = "".join(pieces)
        if not self._reads_as(text, list(turns)):
            raise ChatSyntaxError(
                "The template's markers overlap, so its texts cannot be parsed"
            )
        return RenderedChat(n_escaped, text, loss_spans)

    def parse(self, text: str) -> list[Turn]:
        """Parse rendered text into turns, with one marker of lookahead and no backtracking."""
        if not text.startswith(self.begin):
            raise ChatSyntaxError(f"Expected {self.begin} at 0")
        turns, position = [], len(self.begin)
        while position < len(text):
            marker = self._marker.match(text, position)
            opening = marker[0] if marker else ""
            if opening == self.other[0]:
                role, position = self._read_until(self.other[1], text, marker.end())
                closing = self.other[2]
            else:
                opening = opening if opening in self._opened_by else ""
                if opening not in self._opened_by:
                    raise ChatSyntaxError(f"Expected the start of a turn at {position}")
                role = self._opened_by[opening]
                position = position + len(opening)
                closing = self.roles[role][1]
            content, position = self._read_until(closing, text, position)
            turns.append(Turn(role, content))
        return turns

    def _read_until(self, closing: str, text: str, position: int) -> tuple[str, int]:
        marker = self._marker.search(text, position)
        if not marker or marker[0] != closing:
            raise ChatSyntaxError(f"Expected {closing} after {position}")
        return self.unescape(text[position : marker.start()]), marker.end()

    def _frame(self, turn: Turn, escaped: bool) -> tuple[str, str, str]:
        role, content = map(self.escape, turn) if escaped else turn
        role_start, role_end, turn_end = self.other
        opening, closing = self.roles.get(
            turn.role, (role_start + role + role_end, turn_end)
        )
        return opening, content, closing

    def _reads_as(self, text: str, expected_turns: list[Turn]) -> bool:
        try:
            return self.parse(text) == expected_turns
        except ChatSyntaxError:
            return False


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        ASSISTANT: ("", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    learn_end: bool = False,
    part_turns: int = MAX_PART_TURNS,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as training text, in ascending turn order.

    Returns conv_id, whole, first_turn, n_turns, n_escaped, text and loss_spans. Each conversation
    yields one row with `whole` set, unless it exceeds `part_turns` turns or `MAX_PART_CHARS`
    characters and is split into parts; `first_turn` is a part's zero-based turn offset.

    Null roles and texts are treated as empty strings. Null turns sort last, ties are broken by role
    and then text, and duplicate rows are kept. Rows with a null conv_id form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, _), section in groupby(rows, itemgetter("conv_id", "section")):
            for is_whole, first_turn, part in _split_section(section, part_turns):
                yield conv_id, is_whole, first_turn, len(part), *template.render(
                    part, learn_end
                )

    sorted_turns = (
        _assign_sections(turns, part_turns)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
    )
    return _map_rows(sorted_turns, render_partition, _FORMATTED_SCHEMA)


def parse_chats(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse formatted chats into (conv_id, turn, role, text) rows, numbering turns from 0."""

    def parse_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            for turn_index, turn in enumerate(
                template.parse(row["text"]), row["first_turn"]
            ):
                yield row["conv_id"], turn_index, *turn

    return _map_rows(
        formatted,
        parse_partition,
        "conv_id bigint, turn bigint, role string, text string",
    )


def summarise_chats(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and checksums for auditing the formatted text.

    `turns_sha256` hashes the role and text of every parsed turn, each followed by a line feed.
    `loss_sha256` hashes the unescaped text in the loss spans. Unsplit conversations are summarised
    without a shuffle. Hashing is order-dependent, so the parts of a split conversation are shuffled
    to a single task and streamed through it in order.
    """

    def summarise_unsplit(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            yield (
                (_summarise_conversation(template, row["conv_id"], [row]), None)
                if row["whole"]
                else (None, row)
            )

    def summarise_split(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            yield _summarise_conversation(template, conv_id, parts)

    staging_schema = (
        f"summary struct<{_SUMMARY_SCHEMA}>, part struct<{_FORMATTED_SCHEMA}>"
    )
    staged = stage_dataframe(_map_rows(formatted, summarise_unsplit, staging_schema))
    split_parts = staged.where("part IS NOT NULL").select("part.*")
    sorted_parts = split_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    unsplit_summaries = staged.where("summary IS NOT NULL").select("summary.*")
    return unsplit_summaries.union(
        _map_rows(sorted_parts, summarise_split, _SUMMARY_SCHEMA)
    )


def _summarise_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterable[dict]
) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = n_chars = n_escaped = 0
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["stop"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        n_chars += len(part["text"])
        n_escaped += part["n_escaped"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_escaped,
    )


def _assign_sections(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations into sections for parallel tasks; `before` is the turn offset."""
    normalised = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    turn_counts = normalised.groupBy("conv_id").count()
    long_conv_ids = stage_with_stats(
        turn_counts.where(F.col("count") > part_turns).select("conv_id")
    )
    indexed = normalised.selectExpr("*", "1L AS place", "true AS whole")
    if long_conv_ids.rows:
        long_convs = lookup_join(
            normalised, long_conv_ids, ["conv_id"], "left_semi", null_safe=True
        )
        sort_keys = [*asc_nulls_last_keys("turn"), "role", "left(text, 32)"]
        ranked = with_ranks(long_convs, sort_keys, {"place": ["conv_id"]}, "bigint")
        short_convs = lookup_join(
            indexed, long_conv_ids, ["conv_id"], "left_anti", null_safe=True
        )
        indexed = short_convs.unionByName(ranked.withColumn("whole", F.lit(False)))
    section_sql = f"(place - 1) DIV {part_turns} AS section"
    return indexed.selectExpr(
        *normalised.columns, "whole", "place - 1 AS before", section_sql
    )


def _split_section(
    section: Iterable[dict], part_turns: int
) -> Iterator[tuple[bool, int, list[Turn]]]:
    """Split a section into size-limited parts, yielding (is_whole, first_turn, turns) for each."""
    is_whole = False
    first_turn = None
    part = []
    n_chars = 0
    for row in section:
        if first_turn is None:
            is_whole, first_turn = row["whole"], row["before"]
        elif len(part) == part_turns or n_chars + len(row["text"]) > MAX_PART_CHARS:
            yield False, first_turn, part
            is_whole = False
            first_turn = first_turn + len(part)
            part = []
            n_chars = 0
        part.append(Turn(row["role"], row["text"]))
        n_chars += len(row["text"])
    yield is_whole, first_turn, part


def _map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream the rows of each partition through a generator."""
    row_type = pa.struct(arrow_schema(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        for results in batched(partition_fn(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_partition, schema)
