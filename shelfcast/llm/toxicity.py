"""Score documents for toxicity after reversing spelling obfuscation of abusive words.

The deobfuscated text is scored by logistic regression over words and word stems that are
significantly more frequent in toxic documents. Weights are non-negative, so padding an insult with
harmless text cannot lower its score. Each weight includes a pooled component, scaled by how well the
feature indicates toxicity, so an insult seen only alongside others in training also scores on its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm import batches, training
from shelfcast.llm.deobfuscation import fit_character_model, deobfuscate
from shelfcast.llm.training import TrainingSample, SampleLimits, Weights, sigmoid
from shelfcast.llm.words import LOW_BYTE_MASKS, NON_ALPHANUMERIC, TokenizedTexts
from shelfcast.operators.tables import with_materialized_column

TOXICITY_THRESHOLD = 0.7
STEM_LENGTHS = (4, 5, 6, 7)
# Minimum G-test statistic for selecting a feature (one-sided p = 0.005).
CHI_SQUARED_THRESHOLD = 6.63
# Pseudocount, in documents, used to smooth each feature's log odds ratio.
CHANCE_TEXTS = 10
# L1 and L2 regularization strengths, in units of one document's log loss.
LASSO, RIDGE = 0.02, 0.003
STEPS, LEARNING_RATE = 300, 0.2
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus logistic regression weights for the features in ``cues``."""

    character_costs: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, deobfuscated: pa.Array) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        doc_idx, feature_idx, tf = _match_features(deobfuscated, self.cues)
        return sigmoid(
            self.bias
            + np.bincount(doc_idx, tf * self.weights[feature_idx], len(deobfuscated))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit the character model on all of ``docs``, and the classifier on a labelled sample limited by ``bound``.

    ``labels`` holds 0/1 labels keyed by ``doc_id``. If either class is missing, the model predicts
    the smoothed positive rate for every text, which is 0.5 when there are no labels.
    """
    sample = training.draw_training_sample(
        docs, training.select_binary_labels(docs, labels, label), bound
    )
    return train(sample, fit_character_model(docs))


def train(sample: TrainingSample, character_costs: np.ndarray) -> ToxicityModel:
    """Train a model on ``sample``, reweighting each class to match its size before sampling."""
    positive_rate = training.smoothed_positive_rate(sample)
    prior_logit = math.log(positive_rate / (1 - positive_rate))
    if len(sample.classes) < 2:
        return ToxicityModel(
            character_costs, np.empty(0, np.uint64), np.empty(0), prior_logit
        )
    deobfuscated = pa.concat_arrays(
        [
            deobfuscate(texts, character_costs)
            for texts in batches.iter_text_slices(sample.texts)
        ]
    )
    features, confidence = _select_significant_features(deobfuscated, sample.targets)
    doc_idx, feature_idx, tf = _match_features(deobfuscated, features)
    sample_weights = (sample.totals / np.bincount(sample.targets))[sample.targets]
    sample_weights /= sample_weights.min()

    def compute_feature_weights(params: Weights) -> np.ndarray:
        for name in ("own", "pooled"):
            np.maximum(params[name], 0, out=params[name])
        return confidence * (params["own"] + confidence * params["pooled"])

    def compute_gradients(params: Weights) -> Weights:
        logits = params["bias"] + np.bincount(
            doc_idx,
            tf * compute_feature_weights(params)[feature_idx],
            len(deobfuscated),
        )
        errors = sample_weights * (sigmoid(logits) - sample.targets)
        feature_gradients = confidence * np.bincount(
            feature_idx, tf * errors[doc_idx], len(features)
        )
        return {
            "own": feature_gradients + LASSO + RIDGE * params["own"],
            "pooled": feature_gradients @ confidence + RIDGE * params["pooled"],
            "bias": errors.sum(keepdims=True),
        }

    initial_params = {
        "own": np.zeros(len(features)),
        "pooled": np.zeros(1),
        "bias": np.full(1, prior_logit),
    }
    fitted_params = training.minimize_with_adam(
        initial_params, compute_gradients, STEPS, LEARNING_RATE
    )
    weights = compute_feature_weights(fitted_params)
    return ToxicityModel(
        character_costs,
        features[weights > 0],
        weights[weights > 0],
        float(fitted_params["bias"][0]),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 when the score is at least ``threshold``.

    The score depends only on ``text``, which is deobfuscated and scored in full. A null or empty text scores
    like one with no matching features. Duplicate rows get equal scores, and empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_toxicity(texts):
        local_model = ToxicityModel(**model_bc.value)
        return pa.array(
            local_model.scores(deobfuscate(texts, local_model.character_costs))
        )

    scored_df = with_materialized_column(
        docs, "score", batches.apply_text_udf(score_toxicity, "double", SLICE_BYTES)
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def with_restored_text(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``restored``, the lowercased, deobfuscated ``text`` that `with_toxicity` scores."""
    costs_bc = docs.sparkSession.sparkContext.broadcast(model.character_costs)

    def restore_texts(texts):
        return deobfuscate(texts, costs_bc.value)

    return with_materialized_column(
        docs, "restored", batches.apply_text_udf(restore_texts, "string", SLICE_BYTES)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit key for every word and each of its fixed-length stems, and each key's document index."""
    words = TokenizedTexts.of(texts, NON_ALPHANUMERIC)
    word_doc_idx = batches.lengths_to_row_indices(np.diff(words.bounds))
    prefixes = words.leading_bytes()
    keys, doc_idx = [words.hashes()], [word_doc_idx]
    for length in STEM_LENGTHS:
        long_enough = np.flatnonzero(words.lengths >= length)
        keys.append(prefixes[long_enough] & LOW_BYTE_MASKS[length])
        doc_idx.append(word_doc_idx[long_enough])
    return np.concatenate(keys), np.concatenate(doc_idx)


def _match_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, feature index and sublinear term frequency of each matched feature."""
    matches = []
    for start, stop in batches.iter_text_spans(texts):
        keys, doc_idx = _extract_features(texts[start:stop])
        feature_idx = pc.index_in(keys, pa.array(features)).fill_null(-1).to_numpy()
        matches.append(
            (start + doc_idx[feature_idx >= 0]) * len(features)
            + feature_idx[feature_idx >= 0]
        )
    flat_idx, counts = np.unique(np.concatenate(matches), return_counts=True)
    return *np.divmod(flat_idx, max(1, len(features))), 1 + np.log(counts)


def _count_document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct features and the number of documents containing each."""
    doc_features = []
    for chunk in batches.iter_text_slices(texts):
        keys, doc_idx = _extract_features(chunk)
        offsets = batches.lengths_to_offsets(np.bincount(doc_idx, minlength=len(chunk)))
        doc_features.append(
            batches.distinct_per_row(keys[np.argsort(doc_idx, kind="stable")], offsets)[
                0
            ]
        )
    return np.unique(np.concatenate(doc_features), return_counts=True)


def _select_significant_features(
    deobfuscated: pa.Array, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select features overrepresented in toxic texts, using a G-test that accounts for each class's word volume.

    Also returns a confidence from 0 to 1 for each: its log odds ratio divided by the maximum, then squared.
    """
    features, toxic_freq = _count_document_frequencies(
        deobfuscated.filter(targets == 1)
    )
    clean_features, clean_counts = _count_document_frequencies(
        deobfuscated.filter(targets == 0)
    )
    expected = (toxic_freq.sum() + 1) / (toxic_freq.sum() + clean_counts.sum() + 2)
    clean_freq = np.append(clean_counts, 0)[
        pc.index_in(features, pa.array(clean_features)).fill_null(-1).to_numpy()
    ]
    observed = toxic_freq / (toxic_freq + clean_freq)
    g_statistic = 2 * (
        toxic_freq * np.log(observed / expected)
        + clean_freq * np.log(np.maximum(1 - observed, 1e-9) / (1 - expected))
    )
    selected = np.flatnonzero(
        (observed > expected)
        & (g_statistic >= CHI_SQUARED_THRESHOLD)
        & (toxic_freq > 1)
    )
    log_odds_ratio = np.log(
        (toxic_freq[selected] / expected + CHANCE_TEXTS)
        / (clean_freq[selected] / (1 - expected) + CHANCE_TEXTS)
    )
    return features[selected], (log_odds_ratio / log_odds_ratio.max(initial=0)) ** 2
