"""Test the quality, language and toxicity classifiers on unseen texts. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import language_id, quality, toxicity
from shelfcast.llm.deobfuscation import (
    NUM_STATES,
    NUM_SYMBOLS,
    deobfuscate,
    compute_trigram_costs,
)
from shelfcast.llm.training import (
    TrainingSample,
    SampleLimits,
    select_binary_labels,
    draw_training_sample,
)
from shelfcast.llm.words import WHITESPACE, TokenizedTexts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)

LABELLED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, label int"
# Harmless placeholders for real insults.
INSULTS = ["turnip", "goose", "muppet"]


def score_texts(spark, operator, model, texts: list[str | None]) -> list:
    """Return one scored row per text, using an input DataFrame with null IDs and conflicting column names."""
    docs = spark.createDataFrame(
        [(None, text, i) for i, text in enumerate(texts)],
        f"{DOCUMENT_SCHEMA}, place int",
    )
    rows = (
        operator(
            add_conflicting_columns(docs, "score", "predicted", "lang_pred"), model
        )
        .orderBy("place")
        .collect()
    )
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert operator(docs.limit(0), model).count() == 0
    return rows


def junk(rng: random.Random) -> str:
    words = generate_text(rng, 60).split()
    return rng.choice(
        [
            " ".join(f"{word}###" for word in words),
            "!! ".join(words).upper(),
            f"{words[0]} " * 60,
        ]
    )


def test_quality_model_detects_junk_anywhere_in_text(spark):
    rng = random.Random(13)
    rows = [
        (i, generate_text(rng, rng.randint(3, 150)), 1) if i % 4 else (i, junk(rng), 0)
        for i in range(300)
    ]
    docs = spark.createDataFrame(
        [*rows, *rows[:9], (None, "no id", 0), (300, None, 1), (301, "x", None)],
        LABELLED_DOCUMENT_SCHEMA,
    )
    model = quality.fit_quality_model(docs, docs, "label")

    long_text = generate_text(rng, 30_000)
    good_texts = [long_text, *(generate_text(rng, 80) for _ in range(50))]
    junk_texts = [f"{long_text} {'ha ' * 60}", *(junk(rng) for _ in range(50))]
    null_row, empty_row, *other_rows = score_texts(
        spark, quality.with_quality, model, [None, "", *good_texts, *junk_texts]
    )
    assert [row.predicted for row in other_rows] == [1] * 51 + [
        0
    ] * 51 and null_row.score == pytest.approx(empty_row.score)
    conflicting_df = add_conflicting_columns(docs.filter("doc_id < 300"), "score")
    assert to_sorted_tuples(
        quality.drop_low_quality(conflicting_df, model)
    ) == to_sorted_tuples(conflicting_df.filter("label = 1"))


def test_language_id_predicts_language_and_pools_over_full_text(spark):
    rng = random.Random(14)
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    docs = spark.createDataFrame(
        [*rows, (90, None, "north"), (91, "unlabelled", None)],
        f"{DOCUMENT_SCHEMA}, lang string",
    )
    model = language_id.fit_language_id_model(docs, steps=80)

    expected_langs = [*SYLLABLES] * 20
    mixed_text = (
        f"{generate_text(rng, 10_000, 'north')} {generate_text(rng, 30_000, 'south')}"
    )
    texts = [
        None,
        "",
        "12 + 3 = 15!",
        mixed_text,
        *(generate_text(rng, 8, lang) for lang in expected_langs),
    ]
    predictions = score_texts(spark, language_id.with_language, model, texts)
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + [
        "south",
        *expected_langs,
    ]
    assert model.languages == ["east", "north", "south"] and {
        row.score for row in predictions[:3]
    } == {0}
    assert predictions[3].lang_shares == pytest.approx([0, 0.25, 0.75], abs=0.05)


def test_toxicity_model_detects_obfuscated_insults(spark):
    rng = random.Random(15)

    def embed_in_text(*words: str) -> str:
        return " ".join(
            f"{generate_text(rng, 15)} {word} {generate_text(rng, 15)}"
            for word in words
        )

    rows = [
        (
            (i, generate_text(rng, 62), 0)
            if i % 4
            else (i, embed_in_text(*rng.sample(INSULTS, 2)), 1)
        )
        for i in range(400)
    ]
    docs = spark.createDataFrame(
        [*rows, (400, None, 0), (None, "no id", 1)], LABELLED_DOCUMENT_SCHEMA
    )
    model = toxicity.fit_toxicity_model(docs, docs, "label")

    long_text = generate_text(rng, 100_000)
    clean_texts = [
        None,
        "",
        long_text,
        "same",
        "same",
        *(generate_text(rng, 60) for _ in range(30)),
    ]
    toxic_texts = [
        embed_in_text("TURNIP", "goose"),
        embed_in_text("7urn1p", "g00$e"),
        embed_in_text("t u r n i p", "m.u.p.p.e.t"),
        embed_in_text("gooooose", "muuupppettt"),
        f"{long_text} muppet goose",
    ]
    predictions = score_texts(
        spark, toxicity.with_toxicity, model, clean_texts + toxic_texts
    )
    assert [row.predicted for row in predictions] == [0] * len(clean_texts) + [1] * len(
        toxic_texts
    )
    obfuscated_df = spark.createDataFrame([(1, "mali G00$e tora")], DOCUMENT_SCHEMA)
    assert (
        toxicity.with_restored_text(obfuscated_df, model).first().restored
        == "mali goose tora"
    )


def train_toxicity_model(
    clean_texts: list[str], toxic_texts: list[str]
) -> toxicity.ToxicityModel:
    class_counts = np.array([len(clean_texts), len(toxic_texts)])
    sample = TrainingSample(
        pa.array(clean_texts + toxic_texts),
        np.repeat([0, 1], class_counts),
        [0, 1],
        class_counts,
    )
    return toxicity.train(
        sample, compute_trigram_costs(np.zeros(NUM_STATES * NUM_SYMBOLS))
    )


def test_insult_that_only_cooccurs_in_training_is_detected_alone():
    rng = random.Random(16)
    toxic_texts = [
        f"{generate_text(rng, 40)} turnip" + " muppet" * (i % 4 > 0) for i in range(40)
    ]
    model = train_toxicity_model(
        [generate_text(rng, 40) for _ in range(200)], toxic_texts
    )
    texts = pa.array(
        [
            f"muppet {generate_text(rng, 40)} muppet",
            *(generate_text(rng, 40) for _ in range(50)),
        ]
    )
    insult_score, *clean_scores = model.scores(
        deobfuscate(texts, model.character_costs)
    )
    assert max(clean_scores) < toxicity.TOXICITY_THRESHOLD <= insult_score


def test_toxicity_score_equals_class_prior_when_words_are_uninformative():
    model = train_toxicity_model(["the same text"] * 30, ["the same text"] * 10)
    assert model.scores(pa.array(["the same text", ""])) == pytest.approx(
        [0.25, 0.25], abs=0.01
    )


@pytest.mark.parametrize(
    ("rows", "share"), [([], 0.5), ([(1, "a", 1), (2, "b", 1)], 0.75)]
)
def test_empty_or_single_class_training_set_predicts_smoothed_prior(spark, rows, share):
    docs = spark.createDataFrame(rows, LABELLED_DOCUMENT_SCHEMA)
    for fit, operator in (
        (quality.fit_quality_model, quality.with_quality),
        (toxicity.fit_toxicity_model, toxicity.with_toxicity),
    ):
        assert score_texts(spark, operator, fit(docs, docs, "label"), ["text"])[
            0
        ].score == pytest.approx(share)
    (row,) = score_texts(
        spark,
        language_id.with_language,
        language_id.fit_language_id_model(docs, "label"),
        ["text"],
    )
    assert row.lang_pred == ("1" if rows else "und")


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "rpad(id, 50, '.') AS text", "int(id % 50 = 0) AS label"
    )
    row_limited, repartitioned, byte_limited = (
        draw_training_sample(df, select_binary_labels(df, df, "label"), limits)
        for df, limits in (
            (docs, SampleLimits(rows=80)),
            (docs.repartition(3).union(docs), SampleLimits(rows=80)),
            (docs, SampleLimits(text_bytes=1000)),
        )
    )
    assert (
        np.bincount(row_limited.targets).tolist() == [40, 40]
        and row_limited.texts == repartitioned.texts
    )
    assert np.bincount(byte_limited.targets).tolist() == [
        10,
        10,
    ] and row_limited.totals == pytest.approx([2940, 60], rel=0.1)


def test_training_sample_keeps_shortest_text_when_all_in_class_exceed_byte_limit(spark):
    text_expr = "repeat('long ', if(id < 10, 300 + id, 2)) AS text"
    docs = spark.range(60).selectExpr(
        "id AS doc_id", text_expr, "int(id < 10) AS label"
    )
    sample = draw_training_sample(docs, docs, SampleLimits(text_bytes=2000))
    assert (
        np.bincount(sample.targets).tolist() == [50, 1]
        and sample.texts[-1].as_py() == "long " * 300
    )


def test_toxicity_scores_match_reference_implementation():
    rng = random.Random(17)
    model = train_toxicity_model(
        [generate_text(rng, 40) for _ in range(99)],
        [f"{generate_text(rng, 40)} {word}" for word in INSULTS * 9],
    )
    feature_weights = dict(zip(model.cues.tolist(), model.weights))
    texts = [
        "",
        *(
            f"{generate_text(rng, 20)}, {' '.join(rng.choices([*INSULTS, 'turnips'], k=k))}!"
            for k in range(9)
        ),
    ]
    for text, score in zip(texts, model.scores(pa.array(texts))):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode())
        feature_keys = [
            TokenizedTexts.of(pa.array([word.decode()]), WHITESPACE).hashes().item()
            for word in words
        ]
        feature_keys += [
            int.from_bytes(word[:size], "little")
            for word in words
            for size in (4, 5, 6, 7)
            if len(word) >= size
        ]
        logit = model.bias + sum(
            feature_weights.get(key, 0) * (1 + math.log(n))
            for key, n in Counter(feature_keys).items()
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))
