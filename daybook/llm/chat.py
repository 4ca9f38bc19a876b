"""Render conversations as training text with a loss mask, and parse that text back into turns.

Spark sorts and escapes the turns. Each task then renders a whole batch at once: it computes offsets
from the segment lengths and uses index arrays to scatter markers, roles and texts into one
preallocated Arrow buffer. This avoids building a string per turn or per conversation.
"""

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
)

from daybook.functions.names import column
from daybook.llm import words
from daybook.llm.frames import integer_divide
from daybook.operators.ordering import Ordered

# The segments of a turn, in order.
_OPENER, _ROLE, _SEPARATOR, _TEXT, _CLOSER = range(5)
_SCATTER_BYTES = 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opener`, role, `separator`, text, `closer`.

    Control strings (these markers and the `reserved` strings) inside a role or text are escaped
    with a backslash after their first character. Occurrences that already look escaped get another
    backslash, which keeps escaping reversible and leaves all other backslashes unchanged.

    The loss mask covers the text of `loss_roles` turns, plus their closers if `loss_on_closer` is set.
    """

    opener: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closer: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_closer: bool = False

    def __post_init__(self) -> None:
        # Ensure control strings cannot overlap or form across a boundary between text and marker.
        forbidden_chars = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            if (
                len(control) < 2
                or control[0] == "\\"
                or forbidden_chars & set(control[1:])
            ):
                raise ValueError(f"{control!r} cannot be escaped safely")
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(f"{control!r} is the start of another control string")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opener, self.separator, self.closer, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control strings in `text`."""
        return regexp_replace(text, self._pattern(r"{first}(?=\\*+{rest})"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        return regexp_replace(
            text, self._pattern(r"\\(?<={first}\\)(?=\\*+{rest})"), ""
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.opener, -1), self.separator, 1
            )
            text = substring_index(turn, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closer)), ""), parse_turn
        )

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each span in the loss mask."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            )

        return transform(loss_spans, extract_span)

    def _pattern(self, regex_template: str) -> str:
        parts = [
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        ]
        return "|".join(
            regex_template.format(first=first, rest=rest) for first, rest in parts
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Format turns into rows of conversation ID, `part`, `text`, `loss_spans` and `is_short`.

    Spans are zero-based, half-open code point ranges [`start`, `end`). Conversations longer than
    `turns_per_part` turns continue in parts 1, 2 and so on, so no task has to hold one in full.
    Concatenating the parts in order gives the full text. `is_short` marks conversations with fewer
    than `turns_per_part` turns, so consumers know there are no other parts.

    Null roles and texts are treated as empty. Turns are sorted by turn number, nulls last, with
    ties broken by role and text. Duplicate rows are kept, and rows with a null ID form a single
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    sort_columns = ["unnumbered", "turn", "role", "text"]
    normalized_df = turns.select(
        column(id_column).alias("id"),
        column(turn_column).isNull().alias("unnumbered"),
        column(turn_column).alias("turn"),
        coalesce(column(role_column), lit("")).alias("role"),
        coalesce(column(text_column), lit("")).alias("text"),
    )
    escaped_columns = [
        template.escape(col(name)).alias(name) for name in ("role", "text")
    ]
    numbered = Ordered.by(normalized_df, "id", sort_columns).running_count(
        lit(True), "place"
    )
    part = integer_divide(col("place") - 1, turns_per_part).alias("part")
    sorted_turns = sort_array(collect_list(struct("place", *escaped_columns))).alias(
        "turns"
    )
    # Aggregate hot keys separately so the remaining conversations avoid a second shuffle.
    branches = [df for df in (numbered.ordinary, numbered.hot) if df is not None]
    parts_df = reduce(
        DataFrame.union, [df.groupBy("id", part).agg(sorted_turns) for df in branches]
    )

    @arrow_udf("text string, loss_spans array<struct<start: int, end: int>>")
    def render_batch(conversations: pa.Array) -> pa.Array:
        return render_conversations(conversations, template)

    is_short = (col("part") == 0) & (size("turns") < turns_per_part)
    return parts_df.withColumns(
        {"formatted": render_batch("turns"), "is_short": is_short}
    ).select(col("id").alias(id_column), "part", "formatted.*", "is_short")


def render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> pa.StructArray:
    """Render lists of escaped turns as `text` and `loss_spans`."""
    turns = conversations.flatten()
    turn_offsets = words.sizes_to_offsets(conversations.value_lengths().to_numpy())
    markers = {
        _OPENER: template.opener,
        _SEPARATOR: template.separator,
        _CLOSER: template.closer,
    }
    contents = {_ROLE: turns.field("role"), _TEXT: turns.field("text")}

    byte_lengths, char_lengths = np.empty((2, len(turns), 5), np.int64)
    for segment, marker in markers.items():
        byte_lengths[:, segment], char_lengths[:, segment] = len(marker.encode()), len(
            marker
        )
    for segment, strings in contents.items():
        byte_lengths[:, segment] = pc.binary_length(strings)
        char_lengths[:, segment] = pc.utf8_length(strings)

    offsets = words.sizes_to_offsets(byte_lengths.ravel())
    starts = offsets[:-1].reshape(-1, 5)
    buffer = pa.allocate_buffer(offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for segment, marker in markers.items():
        marker_bytes = np.frombuffer(marker.encode(), np.uint8)
        output[starts[:, segment, None] + np.arange(len(marker_bytes))] = marker_bytes
    for segment, strings in contents.items():
        _scatter(strings, output, starts[:, segment])

    offset_buffer = pa.py_buffer(offsets[5 * turn_offsets])
    texts = pa.LargeStringArray.from_buffers(len(conversations), offset_buffer, buffer)
    is_loss_role = pc.is_in(
        turns.field("role"), pa.array(template.loss_roles, pa.string())
    )
    spans = _compute_loss_spans(
        char_lengths, turn_offsets, np.flatnonzero(is_loss_role), template
    )
    return pa.StructArray.from_arrays(
        [texts.cast(pa.string()), spans], ["text", "loss_spans"]
    )


def _scatter(strings: pa.Array, output: np.ndarray, starts: np.ndarray) -> None:
    """Copy each string to its start offset in `output`, in chunks of bounded size."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    for low in range(offsets[0], offsets[-1], _SCATTER_BYTES):
        high = min(low + _SCATTER_BYTES, offsets[-1])
        shifts = np.repeat(starts - offsets[:-1], np.diff(offsets.clip(low, high)))
        output[np.arange(low, high) + shifts] = np.frombuffer(data_buffer, np.uint8)[
            low:high
        ]


def _compute_loss_spans(
    char_lengths: np.ndarray,
    turn_offsets: np.ndarray,
    loss_turns: np.ndarray,
    template: ChatTemplate,
) -> pa.ListArray:
    offsets = words.sizes_to_offsets(char_lengths.ravel())
    base_offsets = np.repeat(offsets[5 * turn_offsets[:-1]], np.diff(turn_offsets))[
        loss_turns
    ]
    end_segment = _CLOSER + 1 if template.loss_on_closer else _CLOSER
    bounds = [
        (offsets[5 * loss_turns + segment] - base_offsets).astype(np.int32)
        for segment in (_TEXT, end_segment)
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(loss_turns, turn_offsets).astype(np.int32), spans
    )
