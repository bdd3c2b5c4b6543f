"""Chat formatting: render conversations with a chat template and a loss mask over the assistant's messages.

A batch of conversations is assembled column-wise. Each marker and each text is a *segment*. Segment lengths are
converted to cumulative offsets and then to scatter indices, which copy the bytes into one preallocated Arrow buffer.

Markers inside message text are escaped by inserting a backslash after their first character, so they never appear
in the rendered content. Literal backslashes are doubled, which makes the escaping reversible.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realyield.llm.arrays import (
    chunk_slices,
    from_bytes,
    build_list_array,
    lengths_to_offsets,
    segment_ids,
    ranges,
    to_bytes,
)
from realyield.llm.batches import BLOCK_BYTES, Columns, map_batches
from realyield.llm.columns import text_or_empty
from realyield.operators.series import cumulative_window

TURNS_PER_PART = 512
_TEXT_SEGMENT_INDEX = 4
_FORMATTED_SCHEMA = "conv_id long, section long, part long, n_turns long, text string, loss array<struct<start:long,end:long>>"


def _default_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ASST]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template: the beginning-of-sequence (BOS) marker and the header and footer markers for each role.

    A turn with an unknown role has the role name between the first two `other` markers and ends with the third.
    Markers must have at least two characters and no backslash, and a marker's first character must not appear
    at a later position in any marker.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_default_markers)
    other: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    trained_role: str = "assistant"

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self.controls}
        suffixes = [marker[1:] for marker in self.controls]
        if (
            not all(suffixes)
            or first_chars & set("".join(suffixes))
            or "\\" in "".join(self.controls)
        ):
            raise ValueError("These markers could be formed by texts that are escaped.")

    @cached_property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for marker in self.controls:
            texts = pc.replace_substring(texts, marker, f"{marker[0]}\\{marker[1:]}")
        return texts

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into (role, text) turns."""
        _, *tokens = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        role_by_header = {header: role for role, (header, _) in self.markers.items()}
        turns = []
        for marker, content in zip(tokens[::2], map(self.unescape, tokens[1::2])):
            if marker == self.other[0]:
                role_by_header[self.other[1]] = content
            elif marker in role_by_header:
                turns.append((role_by_header[marker], content))
        return turns

    def segments(
        self, roles: pa.Array, texts: pa.Array, is_first_turn: np.ndarray
    ) -> list[pa.Array]:
        """Return six possibly empty segments per turn: BOS, header, role name, role terminator, text and footer."""
        role_idx = pc.index_in(
            roles, value_set=pa.array(list(self.markers), roles.type)
        )
        headers, footers = (
            pa.array(markers).take(role_idx) for markers in zip(*self.markers.values())
        )
        return [
            pc.if_else(is_first_turn, self.begin, ""),
            headers.fill_null(self.other[0]),
            pc.if_else(role_idx.is_null(), self.escape(roles), ""),
            pc.if_else(role_idx.is_null(), self.other[1], ""),
            self.escape(texts),
            footers.fill_null(self.other[2]),
        ]


def _interleave_segments(segments: list[pa.Array]) -> tuple[pa.Buffer, np.ndarray]:
    """Concatenate the segments turn by turn, returning the buffer and the byte offsets of the turns."""
    sources = [to_bytes(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in sources])
    offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(int(offsets[-1]))
    target = np.frombuffer(buffer, np.uint8)
    for column, (data, _) in enumerate(sources):
        target[ranges(offsets[column : -1 : len(segments)], lengths[:, column])] = data
    return buffer, offsets[:: len(segments)]


def _render_parts(parts: pa.RecordBatch, template: ChatTemplate) -> Columns:
    turns = parts["turns"].flatten()
    n_turns = parts["turns"].value_lengths().to_numpy()
    roles = turns.field("role")
    part_offsets = lengths_to_offsets(n_turns)
    is_first_turn = np.zeros(len(turns), bool)
    is_first_turn[part_offsets[:-1]] = parts["opens"].to_numpy(zero_copy_only=False)
    segments = template.segments(roles, turns.field("text"), is_first_turn)
    buffer, turn_offsets = _interleave_segments(segments)

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    loss_turns = np.flatnonzero(pc.equal(roles, template.trained_role))
    part_idx = segment_ids(n_turns)[loss_turns]
    segment_idx = loss_turns * len(segments) + _TEXT_SEGMENT_INDEX
    part_start = char_offsets[part_offsets[part_idx] * len(segments)]
    starts = char_offsets[segment_idx] - part_start
    ends = char_offsets[segment_idx + 1] - part_start
    loss_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        **{name: parts[name] for name in ("conv_id", "section", "part")},
        "n_turns": n_turns,
        "text": from_bytes(buffer, turn_offsets[part_offsets]),
        "loss": build_list_array(
            loss_spans, np.bincount(part_idx, minlength=len(n_turns))
        ),
    }


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render `turns` (``conv_id``, ``turn``, ``role``, ``text``) as formatted conversations.

    The output columns are ``conv_id``, ``section``, ``part``, ``n_turns``, ``text``, and ``loss``, the code point
    spans of the trained role's texts. A conversation usually fits in one row. To bound the row size per task, turn
    numbers are bucketed into sections of `turns_per_part`, and a section with more rows than that is split into
    parts. Splitting does not affect the content: concatenating by ``section`` and ``part`` gives the same text and
    mask for any turn numbering and part size, and only the first part has the BOS marker. See `join_parts`.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null id are grouped into one conversation.
    """
    normalized_df = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.call_function(
            "div", F.greatest("turn", F.lit(0)), F.lit(turns_per_part)
        ).alias("section"),
        "turn",
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    # A sentinel row with a null role sorts first and marks the first section of each conversation.
    sentinel_df = normalized_df.groupBy("conv_id").agg(
        F.min("section").alias("section")
    )
    section_window = cumulative_window(
        Window.partitionBy("conv_id", "section").orderBy("turn", "role", "text")
    )
    is_turn = F.isnotnull("role")
    parts_df = (
        normalized_df.unionByName(sentinel_df, allowMissingColumns=True)
        .withColumn(
            "place", F.greatest(F.count("role").over(section_window) - 1, F.lit(0))
        )
        .groupBy(
            "conv_id", "section", F.floor(F.col("place") / turns_per_part).alias("part")
        )
        .agg(
            F.sort_array(
                F.collect_list(F.when(is_turn, F.struct("place", "role", "text")))
            ).alias("turns"),
            F.sum(F.octet_length("text")).alias("n_bytes"),
            F.bool_or(~is_turn).alias("opens"),
        )
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block in chunk_slices(batch["n_bytes"].to_numpy(), BLOCK_BYTES):
                yield _render_parts(batch[block], template)

    return map_batches(parts_df, render, _FORMATTED_SCHEMA)


def join_parts(formatted: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation, for consumers that need the full ``text`` and ``loss``."""

    def shift_span(span: Column) -> Column:
        return F.struct(
            *(
                (span[bound] + F.col("before")).alias(bound)
                for bound in ("start", "end")
            )
        )

    conv_window = Window.partitionBy("conv_id").orderBy("section", "part")
    part = F.struct(
        "section", "part", "text", F.transform("loss", shift_span).alias("loss")
    )
    return (
        formatted.withColumn(
            "before", F.sum(F.length("text")).over(conv_window) - F.length("text")
        )
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .withColumns(
            {"text": F.array_join("parts.text", ""), "loss": F.flatten("parts.loss")}
        )
        .drop("parts")
    )


def parse_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each `format_conversations` row into its keys, ``n_chars``, and unescaped ``turns`` and ``loss_text``."""

    def extract_loss_text(text: str, loss_spans: list[dict]) -> str:
        return "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in loss_spans
        )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            yield {
                **{name: batch[name] for name in ("conv_id", "section", "part")},
                "n_chars": pc.utf8_length(batch["text"]),
                "turns": list(map(template.parse, texts)),
                "loss_text": list(
                    map(extract_loss_text, texts, batch["loss"].to_pylist())
                ),
            }

    turns_type = "array<struct<role: string, text: string>>"
    return map_batches(
        formatted,
        parse,
        f"conv_id long, section long, part long, n_chars long, turns {turns_type}, loss_text string",
    )
