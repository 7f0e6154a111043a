"""Gradient checks and batch invariance tests for the byte-level CNN and GRU."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import byte_cnn, byte_gru
from shelfcast.llm.batches import PAD_BYTE
from shelfcast.llm.language_id import SEGMENT_BYTES, LanguageIdModel, with_language
from shelfcast.llm.quality import with_quality
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text


def assert_gradients(weights: dict, gradients: dict, loss_fn) -> None:
    """Check gradients against central differences along a random direction for each weight array."""
    rng, step = np.random.default_rng(0), 1e-7
    for name, values in weights.items():
        direction = rng.normal(size=values.shape) * (values != 0)
        loss_plus, loss_minus = (
            loss_fn(weights | {name: values + sign * step * direction})
            for sign in (1, -1)
        )
        assert (gradients[name] * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / (2 * step), rel=1e-3
        ), name


def to_float64_weights(weights: dict) -> dict:
    return {
        name: values.astype(np.float64) + 0.1 * name.endswith("bias")
        for name, values in weights.items()
    }


def test_cnn_gradients_match_finite_differences():
    rng = random.Random(10)
    texts = pa.array(
        [generate_text(rng, 200), "ha ha ha ha ha", "", generate_text(rng, 9)]
    )
    targets = np.array([1, 0, 1, 0])
    weights = to_float64_weights(byte_cnn.init_weights(np.random.default_rng(1)))

    def loss_fn(params):
        return np.logaddexp(
            0, byte_cnn.compute_logits(params, texts) * (1 - 2 * targets)
        ).mean()

    assert_gradients(
        weights, byte_cnn.compute_gradients(weights, texts, targets), loss_fn
    )


def test_cnn_logits_are_invariant_to_chunking_and_batching(monkeypatch):
    rng = random.Random(11)
    texts = pa.array(
        [
            None,
            *(
                generate_text(rng, 500)[:length]
                for length in (1, 440, 448, 449, 896, 2000)
            ),
        ]
    )
    weights = byte_cnn.init_weights(np.random.default_rng(2))
    batched_logits = byte_cnn.compute_logits(weights, texts)
    monkeypatch.setattr(byte_cnn, "WINDOWS_PER_CHUNK", 1000)
    monkeypatch.setattr(byte_cnn, "CHUNK_STRIDE", 1000 * byte_cnn.POOL)
    unbatched_logits = [
        byte_cnn.compute_logits(weights, texts[i : i + 1]).item()
        for i in range(len(texts))
    ]
    assert batched_logits == pytest.approx(unbatched_logits, abs=1e-5)


def test_gru_gradients_match_finite_differences_and_padding_is_ignored():
    rng = np.random.default_rng(3)
    segments = rng.integers(97, 105, (12, 5)).astype(np.uint8)
    targets = np.array([0, 1, 2, 1, 0])
    segments[7:, 1] = PAD_BYTE
    weights = to_float64_weights(byte_gru.initial_weights(rng, classes=3, units=4))

    def loss_fn(params):
        return -np.log(
            byte_gru.probabilities(params, segments)[:, targets, range(5)][
                segments != PAD_BYTE
            ]
        ).mean()

    assert_gradients(weights, byte_gru.gradients(weights, segments, targets), loss_fn)
    unpadded_probs = byte_gru.probabilities(weights, segments[:7, 1:2])
    assert byte_gru.probabilities(weights, segments)[:7, :, 1:2] == pytest.approx(
        unpadded_probs
    )


def reference_quality_logit(weights: dict, text: bytes) -> float:
    num_windows = max(1, math.ceil(len(text) / 8))
    padded = text + bytes([PAD_BYTE]) * 80
    embeddings = []
    for i, byte in enumerate(padded):
        is_repeat = i < len(text) and any(
            padded[j:][:4] == padded[i:][:4] for j in range(max(0, i - 32), i)
        )
        embeddings.append(weights["bytes"][byte] + is_repeat * weights["echo"])
    patches = [
        np.concatenate(embeddings[i : i + 4]) for i in range(8 * num_windows + 56)
    ]
    activations = np.maximum(patches @ weights["narrow"], 0)
    avg_pooled = [
        np.mean(activations[i : i + 8], axis=0) for i in range(0, len(activations), 8)
    ]
    max_pooled = np.max(
        [
            np.concatenate(avg_pooled[i : i + 8]) @ weights["wide"]
            for i in range(num_windows)
        ],
        axis=0,
    )
    return (
        np.maximum(max_pooled + weights["wide_bias"], 0) @ weights["output"]
        + weights["bias"]
    ).item()


def reference_language_probabilities(weights: dict, text: bytes) -> np.ndarray:
    def run_gru(segment: bytes, direction: int) -> list[np.ndarray]:
        states = [np.zeros(weights["state"].shape[-1])]
        for byte in segment:
            input_proj = np.split(
                weights["input"][direction] @ weights["bytes"][:, byte], 3
            )
            hidden_proj = np.split(weights["state"][direction] @ states[-1], 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            states.append(
                update * states[-1]
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    byte_probs = []
    for segment in (
        text[start : start + SEGMENT_BYTES]
        for start in range(0, len(text), SEGMENT_BYTES)
    ):
        for forward, backward in zip(
            run_gru(segment, 0), run_gru(segment[::-1], 1)[::-1]
        ):
            exp_logits = np.exp(
                weights["output"][0] @ forward
                + weights["output"][1] @ backward
                + weights["bias"][:, 0]
            )
            byte_probs.append(exp_logits / exp_logits.sum())
    return np.mean(byte_probs, axis=0)


def test_quality_and_language_scores_match_reference_with_duplicate_rows(spark):
    rng = random.Random(12)
    texts = [
        "a",
        "ha " * 40,
        *(generate_text(rng, num_words, "east") for num_words in (3, 20, 150)),
    ] * 2
    docs = spark.createDataFrame([(1, text) for text in texts], DOCUMENT_SCHEMA)
    cnn_weights = byte_cnn.init_weights(np.random.default_rng(4))
    language_model = LanguageIdModel(
        ["x", "y", "z"],
        byte_gru.initial_weights(np.random.default_rng(5), classes=3, units=4),
    )
    rows = with_language(
        with_quality(docs, cnn_weights).withColumnRenamed("score", "quality"),
        language_model,
    ).collect()
    assert sorted(row.text for row in rows) == sorted(texts)
    for row in rows:
        probs = reference_language_probabilities(
            language_model.weights, row.text.encode()
        )
        assert (
            row.lang_shares == pytest.approx(probs, abs=1e-5)
            and row.lang_pred == "xyz"[probs.argmax()]
        )
        logit = reference_quality_logit(cnn_weights, row.text.encode())
        assert row.quality == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-5)


def test_language_tie_resolves_to_lowest_index(spark):
    weights = byte_gru.initial_weights(np.random.default_rng(6), classes=3, units=4)
    weights["output"][:], weights["bias"][0] = 0, -1
    docs = spark.createDataFrame([(1, "text")], DOCUMENT_SCHEMA)
    row = with_language(docs, LanguageIdModel(["x", "y", "z"], weights)).first()
    assert row.lang_shares[1] == row.lang_shares[2] and row.lang_pred == "y"
