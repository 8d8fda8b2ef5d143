"""Convert multi-speaker dialogues into one training example per participant.

In each example, one participant takes the assistant role and the others become named users. Only
assistant messages contribute to the loss. Requires one shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from hingeline.llm.documents import null_safe_key, text
from hingeline.operators.ordering import row_number_per_key
from hingeline.operators.partitioning import split_by_group_size

TURNS_PER_SEGMENT = 512
UNKNOWN_SPEAKER = "unknown"
# Special tokens that delimit a ChatML message.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Build one training example per participant from ``(conv_id, turn, text)`` and a speaker.

    Returns ``(conv_id, segment, perspective, messages, text, mask)``. ``messages`` holds the
    ordered turns, each with its ``role``, ``name`` and ``content`` relative to ``perspective``, and
    ``text`` is their ChatML rendering. ``mask`` lists the ``[start, stop)`` character spans to
    train on: the participant's content, including its end token. ``system_speakers`` get the system
    role and no example. To prevent message injection, ``<|`` in names and content is escaped as
    ``< |``, and whitespace in names is replaced with ``_``.

    Dialogues longer than ``turns_per_segment`` turns are split into consecutive segments using
    distributed row numbering, so no turn is lost and no task holds the whole dialogue. Each segment
    yields an example for every participant who speaks in it. Text is never truncated.

    Null text is treated as empty, a null speaker becomes the user ``unknown`` and gets no example,
    null turn numbers sort last, and turns with a null ``conv_id`` form one dialogue. Rows are
    deduplicated, and remaining ties are broken by speaker and text. Other columns are ignored.
    Empty input produces empty output.
    """
    if turns_per_segment < 1:
        raise ValueError("a segment must hold at least one turn")
    turn_struct = struct(
        col("turn").isNull().alias("is_unnumbered"),
        col("turn"),
        col(speaker_col).cast("string").alias("speaker"),
        text().alias("content"),
    )
    keyed_df = turns_df.select(
        null_safe_key("conv_id").alias("dialogue"), turn_struct.alias("line")
    )
    segments = _assign_segments(keyed_df, turns_per_segment).groupBy(
        "dialogue", "segment"
    )
    segments = segments.agg(sort_array(collect_set("line")).alias("lines"))

    speakers = array_distinct("lines.speaker")
    participants = F.filter(
        speakers, lambda name: name.isNotNull() & ~name.isin(*system_speakers)
    )
    examples_df = segments.select("*", explode(participants).alias("perspective"))
    messages = transform(
        "lines", lambda turn: _build_message(turn, col("perspective"), system_speakers)
    )
    examples_df = examples_df.withColumn("messages", messages)
    examples_df = examples_df.withColumn(
        "rendered", transform("messages", _render_message)
    )
    rendered = transform("rendered", lambda msg: concat(msg.head, msg.body, lit("\n")))
    return examples_df.select(
        col("dialogue.value").alias("conv_id"),
        "segment",
        "perspective",
        "messages",
        array_join(rendered, "").alias("text"),
        _loss_mask_spans(col("rendered")).alias("mask"),
    )


def _assign_segments(turns_df: DataFrame, turns_per_segment: int) -> DataFrame:
    short_df, long_df = split_by_group_size(turns_df, ["dialogue"], turns_per_segment)
    single_segment_df = short_df.withColumn("segment", lit(0).cast("long"))
    if long_df is None:
        return single_segment_df
    numbered_df = row_number_per_key(long_df.distinct(), "dialogue", ["line"])
    segment = floor((col("place") - 1) / turns_per_segment)
    return single_segment_df.unionByName(
        numbered_df.withColumn("segment", segment).drop("place")
    )


def _build_message(
    turn: Column, perspective: Column, system_speakers: Sequence[str]
) -> Column:
    role = (
        when(turn.speaker == perspective, "assistant")
        .when(turn.speaker.isin(*system_speakers), "system")
        .otherwise("user")
    )
    name = when(role == "user", coalesce(turn.speaker, lit(UNKNOWN_SPEAKER)))
    return struct(role.alias("role"), name.alias("name"), turn.content.alias("content"))


def _render_message(message: Column) -> Column:
    name = concat(
        lit("name="),
        _escape_special_tokens(regexp_replace(message["name"], r"\s", "_")),
    )
    header = concat(lit(MESSAGE_START), concat_ws(" ", message.role, name), lit("\n"))
    body = concat(_escape_special_tokens(message.content), lit(MESSAGE_END))
    is_assistant = message.role == "assistant"
    return struct(
        header.alias("head"), body.alias("body"), is_assistant.alias("is_trained")
    )


def _escape_special_tokens(content: Column) -> Column:
    return replace(content, lit("<|"), lit("< |"))


def _loss_mask_spans(rendered: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, message: Column) -> Column:
        start = acc.position + length(message.head)
        stop = start + length(message.body)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), stop.alias("stop"))
        )
        return make_state(
            stop + 1, when(message.is_trained, updated_spans).otherwise(acc.spans)
        )

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, stop: int>>")
    )
    return aggregate(rendered, initial_state, update_state).spans
