"""Convert multi-speaker conversations into training examples, one per speaker."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    floor,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.operators.ranking import with_row_number
from shelfcast.operators.tables import with_materialized_column

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Prefixes and suffixes for a turn's text. ``%s`` in ``user_header`` is replaced with the speaker's name."""

    system_header: str = "<|im_start|>system\n"
    assistant_header: str = "<|im_start|>assistant\n"
    user_header: str = "<|im_start|>user name=%s\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the others as named users.

    ``turns`` must contain ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. Every
    speaker except `SYSTEM_ROLE` is a participant. Turn numbers are only used for ordering. By default a
    conversation is rendered in full as part 0, so it must fit in one row. For very long logs, set
    ``turns_per_part`` to split it into parts of that many turns without collecting the whole
    conversation. Its leading system turns are repeated at the start of every part.

    Returns ``conv_id``, ``perspective``, ``part``, ``n_turns``, ``text`` and two loss masks:
    ``turn_mask`` flags the participant's turns, and ``loss_spans`` holds the ``start`` (inclusive) and
    ``end`` (exclusive) of their texts, including the end-of-turn marker, as zero-based character offsets.

    Null text is treated as empty, and text is never truncated or modified. A null speaker is rendered
    as a user named `UNKNOWN_SPEAKER` and gets no perspective, so a conversation without participants
    produces no rows. Duplicate rows are rendered once, and ties on turn number are broken by speaker,
    then text. A row with a null ``conv_id`` or ``turn`` is treated as its own conversation, with a null
    part. Other columns are ignored, and empty input produces empty output.
    """
    speaker = col(speaker_col).cast("string")
    message = struct(
        "turn", speaker.alias("speaker"), coalesce("text", lit("")).alias("text")
    )
    has_keys = isnotnull("conv_id") & isnotnull("turn")
    # Use structs as join keys, because nulls inside a struct compare equal in a join.
    conversation_key = struct(
        "conv_id", when(~has_keys, xxhash64(message)).alias("stray")
    ).alias("dialogue")
    messages = turns.select(conversation_key, message.alias("line"))
    messages = (
        _split_into_parts(messages, turns_per_part)
        if turns_per_part
        else messages.withColumn("part", lit(0).cast("long"))
    )
    part = when(isnull("dialogue.stray"), col("part")).alias("part")
    messages = messages.select(struct("dialogue", part).alias("place"), "line")

    # Join participants on the part key so that the text is shuffled only once.
    speakers = messages.select(
        "place", "place.dialogue", col("line.speaker").alias("perspective")
    ).distinct()
    participants = (
        speakers.filter(col("perspective") != SYSTEM_ROLE)
        .select("dialogue", "perspective")
        .distinct()
    )
    perspectives = (
        speakers.select("place", "dialogue")
        .distinct()
        .join(participants, "dialogue")
        .drop("dialogue")
    )
    parts = messages.groupBy("place").agg(
        sort_array(collect_set("line")).alias("lines")
    )

    rendered_turns = transform(
        "lines", lambda msg: _render_turn(msg, col("perspective"), template)
    )
    rendered = with_materialized_column(
        parts.join(perspectives, "place"), "pieces", rendered_turns
    )
    texts = transform(
        "pieces",
        lambda turn: concat(turn["header"], turn["body"], lit(template.after_turn)),
    )
    return rendered.select(
        "place.dialogue.conv_id",
        "perspective",
        "place.part",
        size("pieces").alias("n_turns"),
        concat_ws("", texts).alias("text"),
        col("pieces.is_own").alias("turn_mask"),
        _loss_spans(col("pieces"), len(template.after_turn)).alias("loss_spans"),
    )


def _split_into_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each distinct message a ``part`` by rank, and copy the leading system messages into all later parts."""
    ranked = with_row_number(messages.distinct(), ["line"], "rank", by=["dialogue"])
    assigned = ranked.withColumn("part", floor((col("rank") - 1) / turns_per_part))
    first_part = assigned.filter(col("part") == 0)
    window = Window.partitionBy("dialogue").orderBy("rank")
    non_system_count = count_if(~col("line.speaker").eqNullSafe(SYSTEM_ROLE)).over(
        window
    )
    system_prompts = (
        first_part.withColumn("others", non_system_count)
        .filter(col("others") == 0)
        .select("dialogue", "line")
    )
    later_parts = assigned.filter(col("part") > 0).select("dialogue", "part").distinct()
    return assigned.drop("rank").unionByName(
        later_parts.join(system_prompts, "dialogue")
    )


def _render_turn(
    message: Column, perspective: Column, template: ChatTemplate
) -> Column:
    """Render a turn's header and body from one participant's perspective."""
    is_assistant = message["speaker"].eqNullSafe(perspective)
    header = (
        when(is_assistant, template.assistant_header)
        .when(message["speaker"] == SYSTEM_ROLE, template.system_header)
        .otherwise(
            format_string(
                template.user_header, coalesce(message["speaker"], lit(UNKNOWN_SPEAKER))
            )
        )
    )
    body = concat(message["text"], lit(template.end_of_turn))
    return struct(
        header.alias("header"), body.alias("body"), is_assistant.alias("is_own")
    )


def _loss_spans(rendered_turns: Column, separator_length: int) -> Column:
    """Compute loss spans from lengths rather than by searching, so markers quoted in the text cannot shift them."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + length(turn["header"])
        end = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["is_own"], appended).otherwise(acc["spans"])
        return struct((end + separator_length).alias("offset"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<offset long, spans array<struct<start long, end long>>>"
    )
    return aggregate(rendered_turns, initial, accumulate_spans)["spans"]
