"""Jointly trained models match individually trained ones, and the ranker uses only within-group differences."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from shelfcast.models import boosting
from shelfcast.models.learners import (
    BoostingConfig,
    Examples,
    ModelSpec,
    UntrainedModel,
    fit,
    fit_classifiers,
    fit_trees,
)
from shelfcast.models.losses import GAIN_PRECISION, GroupCenteredLoss
from shelfcast.models.trees import grid_cells, stack_inputs
from shelfcast.runtime import materialize
from tests import brute_force

SMALL_BOOSTING = BoostingConfig(trees=12, rate=0.2, depth=3, cohort=4)


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(1200, 4))
    labels = features[:, 0] * features[:, 1] + features[:, 2] + rng.normal(size=1200)
    df = spark.createDataFrame(
        np.c_[np.arange(1200), features, labels].tolist(), ["id", *"abcd", "y"]
    )
    return Examples.of(materialize(df.coalesce(2)), col("id") >= 900)


@pytest.fixture
def evaluated(monkeypatch) -> list[list[int]]:
    """Record the number of completed trees that each model sends to the tasks in each pass."""
    tree_counts = []
    original_one_pass = boosting._one_pass

    def one_pass_spy(table, fits):
        tree_counts.append([len(fit_state.errand.new_trees) for fit_state in fits])
        original_one_pass(table, fits)

    monkeypatch.setattr(boosting, "_one_pass", one_pass_spy)
    return tree_counts


def assert_same_model(left, right) -> None:
    np.testing.assert_equal(vars(left.trees), vars(right.trees))
    np.testing.assert_equal(tuple(left.curve), tuple(right.curve))


def test_pass_evaluates_only_new_trees_and_curve_reflects_full_ensemble(
    examples, evaluated
):
    model = fit(
        replace(SMALL_BOOSTING, keep_all=True), examples, array(*"abcd"), col("y")
    )
    assert evaluated == [[0], [0], [0], [4], [4], [4]]
    scored = model.score(examples.rows, "p").toPandas()
    rmse = ((scored.p - scored.y) ** 2).groupby(scored.is_validation).mean() ** 0.5
    assert model.curve.errors[-1] == pytest.approx(rmse.tolist())


def test_models_with_different_labels_weights_and_features_share_passes(
    examples, evaluated
):
    feature_arrays = {"first": array("a", "b"), "second": array("c", "d")}
    specs = [
        ModelSpec(feature_arrays, (col("y") > 0).cast("int")),
        ModelSpec(
            feature_arrays,
            (col("y") > 1).cast("int"),
            1 + F.abs("d"),
            picks={"first": slice(0, 0)},
        ),
        ModelSpec(
            feature_arrays, (col("a") > 0).cast("int"), picks={"second": slice(1, 2)}
        ),
    ]
    joint_models = fit_classifiers(SMALL_BOOSTING, examples, specs)
    assert len(evaluated) == 6
    for model, spec in zip(joint_models, specs):
        assert_same_model(
            model,
            fit(SMALL_BOOSTING, examples, spec.inputs, spec.label, 2, spec.weight),
        )


def test_masking_rows_is_equivalent_to_filtering_them(examples):
    row_id = col("id")
    features = array(*"abcd")
    early_stop_config = replace(SMALL_BOOSTING, patience=2)
    masks = [
        when(row_id < 600, row_id >= 300),
        when(row_id < 300, False),
        col("is_validation"),
        when(row_id >= 900, True),
    ]
    # The first model's validation labels are negated, so it stops early while the others keep training.
    labels = [when(row_id < 300, col("y")).otherwise(-col("y")), *[col("y")] * 3]
    specs = [
        ModelSpec({"all": features}, label, is_validation=mask)
        for label, mask in zip(labels, masks)
    ]
    *trained, untrained = fit_trees(early_stop_config, examples, specs)
    assert isinstance(untrained, UntrainedModel) and len(trained[0].curve.errors) < len(
        trained[1].curve.errors
    )
    for model, label, mask in zip(trained, labels, masks):
        filtered_examples = Examples.of(examples.rows.where(mask.isNotNull()), mask)
        assert_same_model(
            model, fit(early_stop_config, filtered_examples, features, label)
        )


def test_group_centered_loss_is_invariant_to_per_group_score_shift():
    rng = np.random.default_rng(2)
    loss = GroupCenteredLoss(1.0, 2.0**-24)
    weights = np.full(50, 2.0**24)
    labels = (rng.random((14, 50)) < 0.1).astype(float)
    scores = rng.integers(0, 6, (14, 50)) / 8
    shifted = scores + rng.integers(-99, 99, 50)
    assert (
        loss.error(labels, weights, shifted) == loss.error(labels, weights, scores) > 0
    )
    assert (
        loss.slopes(labels, weights, shifted) == loss.slopes(labels, weights, scores)
    ).all()
    assert loss.gain(labels, shifted) == loss.gain(labels, scores)
    gains = [
        brute_force.ndcg(*group) for group in zip(labels.T, scores.T) if group[0].any()
    ]
    assert np.multiply(loss.gain(labels, scores), GAIN_PRECISION) == pytest.approx(
        [sum(gains), len(gains)]
    )


def test_ranker_learns_relevant_item_per_group_and_selects_tree_count_by_validation(
    spark,
):
    rng = np.random.default_rng(3)
    config = replace(SMALL_BOOSTING, trees=24, input_share=1)
    kinds = rng.integers(2, size=(1, 600))
    items = rng.permuted(np.tile(np.arange(4), (600, 1, 1)), axis=2).T
    labels = ((items[:, 0] == 3 * kinds) | (rng.random((4, 600)) < 0.1)).astype(int)
    columns = (
        range(600),
        kinds.T.tolist(),
        items.transpose(2, 0, 1).tolist(),
        labels.T.tolist(),
    )
    df = spark.createDataFrame(zip(*columns), ["id", "kind", "items", "labels"])

    def fit_ranker(input_df, label):
        spec = ModelSpec(
            {"kind": col("kind"), "items": col("items")},
            label,
            is_validation=col("id") >= 400,
        )
        return boosting.boost(input_df, [spec], config, GroupCenteredLoss)[0]

    trees, curve = fit_ranker(df.coalesce(1), col("labels"))
    assert (
        curve[:2] == (400, 200)
        and len(trees) == curve.ndcg.argmax() > 0
        and curve.ndcg.max() > 0.95
    )
    for tree_count, outputs in enumerate(
        trees.steps(stack_inputs([grid_cells(kinds), grid_cells(items)]))
    ):
        scores = outputs.reshape(4, -1)
        errors = [
            split.mean() ** 0.5
            for split in np.split((labels - scores).var(axis=0), [400])
        ]
        ndcg = np.mean(
            [brute_force.ndcg(*group) for group in zip(labels.T[400:], scores.T[400:])]
        )
        assert [*curve.errors[tree_count], curve.ndcg[tree_count]] == pytest.approx(
            [*errors, ndcg]
        )

    np.testing.assert_equal(
        tuple(fit_ranker(df.repartition(7), col("labels"))[1]), tuple(curve)
    )
    empty_ensemble, curve = fit_ranker(
        df.coalesce(1), when(col("id") < 400, col("labels")).otherwise(lit([0] * 4))
    )
    assert len(empty_ensemble) == 0 and np.isnan(curve.ndcg).all()
