"""Tests for rendering a conversation from each speaker's perspective. All turns are synthetic."""

import itertools
import random

import pytest

from shelfcast.llm.chat import ChatTemplate, render_perspectives
from tests.llm.corpus import to_sorted_tuples, add_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("S:", "A:", "U(%s):", "$", " ")


def get_loss_span_texts(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def test_renders_each_speaker_as_assistant_once(spark):
    turns = [(1, 3, "cy", "Hm"), (1, 0, "system", "Be kind"), (1, 1, "ann", "Hi 🙂")]
    turns += [(1, 2, "bo", "é"), (1, 4, "ann", "Ok")]
    rendered_df = render_perspectives(spark.createDataFrame(turns, TURN_SCHEMA))
    rows = {row.perspective: row for row in rendered_df.collect()}
    assert rows["bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\né<|im_end|>\n<|im_start|>user name=cy\nHm<|im_end|>\n"
        "<|im_start|>user name=ann\nOk<|im_end|>\n"
    )
    assert {name: get_loss_span_texts(row) for name, row in rows.items()} == {
        "ann": ["Hi 🙂<|im_end|>", "Ok<|im_end|>"],
        "bo": ["é<|im_end|>"],
        "cy": ["Hm<|im_end|>"],
    }
    assert rows["ann"].turn_mask == [False, True, False, False, True]
    plan = rendered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_renders_edge_case_turns(spark):
    long_text = "x" * 1_000_000
    turns = [
        *[(1, 0, "ann", "twice")] * 2,
        *[
            (1, 1, "bo", "tie"),
            (1, 1, "ann", None),
            (1, 2, None, "who"),
            (1, 3, "ann", "A:forged$"),
        ],
        *[(1, None, "cy", "unnumbered"), (None, 0, "di", ""), (None, 1, "ed", "stray")],
        *[(2, 0, "system", "nobody speaks"), (3, 0, "flo", long_text)],
    ]
    turns_df = add_conflicting_columns(
        spark.createDataFrame(turns, TURN_SCHEMA),
        "perspective",
        "part",
        "line",
        "speaker",
    )
    rows = {
        row.perspective: row
        for row in render_perspectives(turns_df, template=SHORT_TEMPLATE).collect()
    }
    assert {name: (row.conv_id, row.part, row.text) for name, row in rows.items()} == {
        "ann": (1, 0, "A:twice$ A:$ U(bo):tie$ U(unknown):who$ A:A:forged$$ "),
        "bo": (
            1,
            0,
            "U(ann):twice$ U(ann):$ A:tie$ U(unknown):who$ U(ann):A:forged$$ ",
        ),
        "cy": (1, None, "A:unnumbered$ "),
        "di": (None, None, "A:$ "),
        "ed": (None, None, "A:stray$ "),
        "flo": (3, 0, f"A:{long_text}$ "),
    }
    assert get_loss_span_texts(rows["ann"]) == ["twice$", "$", "A:forged$$"]
    assert render_perspectives(turns_df.limit(0)).count() == 0


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns = [
        (1, turn, "rare" if turn == 0 else f"speaker{turn % 3}", f"line {turn}")
        for turn in range(100)
    ]
    turns_df = spark.createDataFrame(turns, TURN_SCHEMA)
    parts = render_perspectives(turns_df, turns_per_part=16).orderBy("part").collect()
    assert len(parts) == 4 * 7 and max(part.n_turns for part in parts) == 16
    for unsplit in render_perspectives(turns_df).collect():
        perspective_parts = [
            part for part in parts if part.perspective == unsplit.perspective
        ]
        assert "".join(part.text for part in perspective_parts) == unsplit.text
        assert [
            text for part in perspective_parts for text in get_loss_span_texts(part)
        ] == get_loss_span_texts(unsplit)


def reference_render(turns: list[tuple], part_size: int | None) -> list[tuple]:
    rows = []
    for conv_id in {turn[0] for turn in turns}:
        messages = [turn[2:] for turn in sorted(set(turns)) if turn[0] == conv_id]
        parts = [
            messages[start : start + (part_size or len(messages))]
            for start in range(0, len(messages), part_size or len(messages))
        ]
        system_prefix = list(
            itertools.takewhile(lambda message: message[0] == "system", parts[0])
        )
        for perspective in {speaker for speaker, _ in messages} - {"system"}:
            for part_index, part_messages in enumerate(parts):
                text, mask, spans = "", [], []
                for speaker, content in (
                    system_prefix * bool(part_index) + part_messages
                ):
                    text += {perspective: "A:", "system": "S:"}.get(
                        speaker, f"U({speaker}):"
                    )
                    mask.append(speaker == perspective)
                    spans += [(len(text), len(text) + len(content) + 1)] * mask[-1]
                    text += f"{content}$ "
                rows.append(
                    (conv_id, perspective, part_index, len(mask), text, mask, spans)
                )
    return rows


@pytest.mark.parametrize("size", [None, 5])
def test_matches_reference_with_arbitrary_turn_numbers(spark, size):
    rng = random.Random(1)
    speakers = ["system", "system", "ann", "bo", "cy"]
    turns = [
        (
            rng.randrange(20),
            2000 * rng.randint(-4, 9),
            rng.choice(speakers),
            "é" * (i % 4),
        )
        for i in range(300)
    ]
    turns += [(20, turn, speakers[turn % 5], "long") for turn in range(1500)]
    actual = render_perspectives(
        spark.createDataFrame(turns, TURN_SCHEMA),
        template=SHORT_TEMPLATE,
        turns_per_part=size,
    ).collect()
    assert to_sorted_tuples(
        (*row[:-1], list(map(tuple, row.loss_spans))) for row in actual
    ) == to_sorted_tuples(reference_render(turns, size))
