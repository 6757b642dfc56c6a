"""Format conversations for training with any chat template, treating the template as a black box.

Templates are called but never inspected. Rendering successive prefixes of a conversation gives the turn boundaries,
and substituting placeholder texts locates each turn's text. If an output does not start with the previous output, the
template rewrites history: the row is flagged, and its turns are located in the final output instead.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadmart.llm import chat_template
from roadmart.llm.batches import Batches, limit_arrow_batch_size
from roadmart.llm.chat_template import Turn
from roadmart.llm.documents import null_to_empty
from roadmart.operators.ordering import number_rows
from roadmart.sources.scratch import materialize

Template = Callable[[Sequence[Turn]], str]

MAX_TURNS_PER_PART = 128

# Turns carried over from the previous part as context, so the template does not treat a part as a new conversation.
_OVERLAP_TURNS = 2

_OUTPUT_BATCH_CHARS = 2**21
_SCHEMA = """
    conv_id bigint, part bigint, formatted string, rewrites_history boolean,
    turns array<struct<role: string, start: int, text_start: int, text_end: int, end: int, loss: boolean>>"""


class Span(NamedTuple):
    """Offsets of a turn, including its markers, and of the text inside it."""

    start: int
    text_start: int
    text_end: int
    end: int


class RenderedConversation(NamedTuple):
    """A template's output, the span of each turn in it, and whether a later turn changed an earlier one's output."""

    formatted: str
    spans: list[Span]
    rewrites_history: bool


def format_conversations(
    turns_df: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to conversations given as rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `formatted`, `rewrites_history`, `turns` and `is_whole`. `turns` holds each turn's
    `role` and `Span` in code points; the loss mask covers the text of turns with `loss` set. Conversations longer than
    `part_turns` (which must be even) are split into parts and formatted in parallel. Concatenating them by `part`
    gives the full output for any template that looks back at most two turns. `is_whole` marks unsplit conversations;
    filtering on it skips the work for the excluded rows.

    Null roles and texts are treated as empty. A null `turn` sorts last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored, and texts are
    never truncated.
    """
    if part_turns < _OVERLAP_TURNS or part_turns % 2:
        raise ValueError(
            "part_turns must be even and positive, so that every part starts with the same speaker"
        )
    limit_arrow_batch_size(turns_df.sparkSession)
    message_cols = [null_to_empty(name).alias(name) for name in ("role", "text")]
    turns_df = turns_df.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *message_cols
    )
    schema = StructType.fromDDL(_SCHEMA)
    format_parts = partial(
        _format_parts,
        template=template,
        loss_roles=loss_roles,
        schema=to_arrow_schema(schema),
    )

    def apply_template(parts_df: DataFrame, is_whole: bool) -> DataFrame:
        sorted_df = parts_df.repartition("conv_id", "part").sortWithinPartitions(
            "conv_id", "part", *_turn_order()
        )
        return sorted_df.mapInArrow(format_parts, schema).withColumn(
            "is_whole", F.lit(is_whole)
        )

    short_df, long_df = _split_by_length(turns_df, part_turns)
    whole_df = apply_template(
        short_df.withColumns(
            {"part": F.lit(0).cast("bigint"), "is_lead": F.lit(False)}
        ),
        is_whole=True,
    )
    return (
        whole_df
        if long_df is None
        else whole_df.union(
            apply_template(_split_into_parts(long_df, part_turns), is_whole=False)
        )
    )


def locate_turns(turns: Sequence[Turn], template: Template) -> RenderedConversation:
    """Find each turn's span by rendering successive prefixes of the conversation and comparing the outputs."""
    output, spans = "", []
    for turn_idx in range(len(turns)):
        prev_output = output
        output = template(turns[: turn_idx + 1])
        if not output.startswith(prev_output):
            return _locate_in_rewritten(turns, template)
        spans.append(
            Span(
                len(prev_output),
                *_find_text_span(turns[: turn_idx + 1], turn_idx, template, output),
                len(output)
            )
        )
    return RenderedConversation(output, spans, rewrites_history=False)


def _locate_in_rewritten(
    turns: Sequence[Turn], template: Template
) -> RenderedConversation:
    """Find turn spans in the final output of a template that rewrites history.

    Prefix outputs are unreliable here, so each span runs from the end of the previous text to the end of its own.
    """
    output, spans, start = template(turns), [], 0
    for turn_idx in range(len(turns)):
        text_start, text_end = _find_text_span(
            turns, turn_idx, template, output, absent_at=start
        )
        end = len(output) if turn_idx == len(turns) - 1 else max(start, text_end)
        spans.append(Span(start, text_start, text_end, end))
        start = end
    return RenderedConversation(output, spans, rewrites_history=True)


def _find_text_span(
    turns: Sequence[Turn],
    turn_idx: int,
    template: Template,
    output: str,
    absent_at: int | None = None,
) -> tuple[int, int]:
    """Return the output range that depends on a turn's text, or an empty range if the template omits the text."""
    probe_a, probe_b = (
        template(
            [
                *turns[:turn_idx],
                turns[turn_idx]._replace(text=text),
                *turns[turn_idx + 1 :],
            ]
        )
        for text in "01"
    )
    if probe_a == probe_b:
        return (len(output) if absent_at is None else absent_at,) * 2
    start = min(
        _common_prefix_length(probe_a, probe_b), _common_prefix_length(probe_a, output)
    )
    suffix_len = min(
        _common_prefix_length(probe_a[::-1], probe_b[::-1]),
        _common_prefix_length(probe_a[::-1], output[start:][::-1]),
    )
    return start, len(output) - suffix_len


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left.startswith(right[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _turn_order() -> list:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _split_by_length(
    turns_df: DataFrame, part_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the turns of conversations that fit in one part, and those of longer ones (None if there are none)."""
    turn_counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = materialize(turn_counts_df.where(F.col("count") > part_turns))
    if long_ids_df.isEmpty():
        return turns_df, None
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    return turns_df.join(long_ids_df, join_condition, "left_anti"), turns_df.join(
        long_ids_df, join_condition, "left_semi"
    )


def _split_into_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a `part`, and copy each part's last turns into the next as overlap flagged `is_lead`."""
    numbered_df = number_rows(
        turns_df.withColumn("conversation", null_to_empty("conv_id")),
        _turn_order(),
        ["conversation"],
    )
    first_part = F.floor((F.col("row_no") - 1) / part_turns)
    last_part = F.floor(
        (F.least(F.col("row_no") + _OVERLAP_TURNS, "group_total") - 1) / part_turns
    )
    exploded_df = numbered_df.withColumn(
        "part", F.explode(F.sequence(first_part, last_part))
    ).withColumn("is_lead", F.col("part") > first_part)
    return exploded_df.select(
        "conv_id", F.col("row_no").alias("turn"), "role", "text", "part", "is_lead"
    )


def _format_parts(
    batches: Batches, template: Template, loss_roles: Collection[str], schema: pa.Schema
) -> Batches:
    buffer, buffered_chars = [], 0
    rows = (row for batch in batches for row in batch.to_pylist())
    for (conv_id, part), part_rows in groupby(rows, itemgetter("conv_id", "part")):
        buffer.append(
            {"conv_id": conv_id, "part": part}
            | _format_part(list(part_rows), template, loss_roles)
        )
        buffered_chars += len(buffer[-1]["formatted"]) + 1
        if buffered_chars > _OUTPUT_BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _format_part(
    rows: list[dict], template: Template, loss_roles: Collection[str]
) -> dict:
    formatted, spans, rewrites_history = locate_turns(
        [Turn(row["role"], row["text"]) for row in rows], template
    )
    overlap_count = sum(row["is_lead"] for row in rows)
    part_start = spans[overlap_count].start
    turns = [
        (
            row["role"],
            *(max(0, offset - part_start) for offset in span),
            row["role"] in loss_roles,
        )
        for row, span in zip(rows[overlap_count:], spans[overlap_count:], strict=True)
    ]
    return {
        "formatted": formatted[part_start:],
        "rewrites_history": rewrites_history,
        "turns": turns,
    }
