"""Learners support regression and classification under any partitioning, and target encoding uses only past rows."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit, when

from shelfcast.errors import InputError
from shelfcast.models.encoding import TargetEncoder, balanced_weight
from shelfcast.models.learners import (
    BoostingConfig,
    Examples,
    Forest,
    Linear,
    ModelSpec,
    TreeModel,
    fit,
    fit_classifiers,
    passthrough_inputs,
)
from shelfcast.models.passes import DIRECT_TASKS
from shelfcast.operators.calendar import DayRange
from shelfcast.runtime import materialize
from tests.builders import day, make_epoch_day

LEARNERS = [
    BoostingConfig(trees=2, rate=1, depth=9, cohort=1, prior_rows=0),
    Forest(2, depth=9, prior_rows=0),
    Linear(),
]
SMALL_BOOSTING = BoostingConfig(trees=30, rate=0.1, depth=3, cohort=5)


@pytest.fixture(scope="module")
def examples(spark):
    """Build examples whose training labels equal x and whose validation labels are twice as far from the mean."""
    df = spark.range(1000, numPartitions=2).selectExpr(
        "id % 10 as x", "if(id < 600, x, 2 * x - 4.5d) as y", "id"
    )
    return Examples.of(df, col("id") >= 600)


@pytest.fixture(scope="module")
def noisy(spark):
    """Build examples with long-tailed features and labels, holding out the last quarter for validation."""
    rng = np.random.default_rng(0)
    features = rng.lognormal(size=(2000, 4)) - [0, 0, 1, 0]
    labels = features[:, 0] * features[:, 1] + 3 * rng.normal(size=2000)
    df = spark.createDataFrame(
        np.c_[np.arange(2000), features, labels].tolist(), ["id", *"abcd", "y"]
    )
    return Examples.of(materialize(df.coalesce(2)), col("id") >= 1500)


@pytest.mark.parametrize("learner", LEARNERS)
def test_validation_rows_are_excluded_from_training(examples, learner):
    regressor = fit(learner, examples, passthrough_inputs("x"), col("y"))
    classifier = fit(
        learner, examples, passthrough_inputs("x"), col("y") > 6, classes=2
    )
    for row in classifier.score(
        regressor.score(examples.rows, "value"), "chance"
    ).collect():
        assert row.value == pytest.approx(row.x, abs=0.01) and (row.chance > 0.5) == (
            row.x > 6
        )


def test_validation_labels_determine_tree_count_and_early_stopping(noisy):
    corrupted_label = when(col("is_validation"), 6 - col("y")).otherwise(col("y"))
    early_stop_config = replace(SMALL_BOOSTING, patience=7)
    baseline, corrupted = (
        fit(early_stop_config, noisy, passthrough_inputs(*"abcd"), y)
        for y in (col("y"), corrupted_label)
    )
    assert len(baseline.trees) == baseline.curve.errors[:, 1].argmin() > 10
    assert (
        len(corrupted.trees) == 0
        and corrupted.curve.errors[:, 0].tolist()
        == baseline.curve.errors[:8, 0].tolist()
    )

    assert baseline.curve[:2] == (1500, 500)
    for tree_count in (0, 3, len(baseline.trees)):
        scored = (
            replace(baseline, trees=baseline.trees.first(tree_count))
            .score(noisy.rows, "p")
            .toPandas()
        )
        rmse = ((scored.p - scored.y) ** 2).groupby(scored.is_validation).mean() ** 0.5
        assert baseline.curve.errors[tree_count] == pytest.approx(rmse.tolist())


@pytest.mark.parametrize("classes", [0, 2])
def test_model_is_identical_regardless_of_partitioning_and_row_order(noisy, classes):
    label = col("y") > 2 if classes else col("y")
    weight = 0.3 + col("d")
    baseline, repartitioned = (
        fit(
            SMALL_BOOSTING,
            Examples(df),
            passthrough_inputs(*"abcd"),
            label,
            classes,
            weight,
        )
        for df in (
            noisy.rows.coalesce(1),
            noisy.rows.repartition(DIRECT_TASKS + 1, "c").sortWithinPartitions("b"),
        )
    )
    np.testing.assert_equal(vars(baseline.trees), vars(repartitioned.trees))
    np.testing.assert_equal(baseline.curve.errors, repartitioned.curve.errors)


def test_tree_model_round_trips_through_table(spark, noisy):
    model = fit(SMALL_BOOSTING, noisy, passthrough_inputs(*"abcd"), col("y"))
    for original in (model, replace(model, trees=model.trees.first(0))):
        restored = TreeModel.from_table(
            original.to_table(spark), passthrough_inputs(*"abcd")
        )
        np.testing.assert_equal(vars(restored.trees), vars(original.trees))
    with pytest.raises(InputError, match="other inputs"):
        TreeModel.from_table(model.to_table(spark), passthrough_inputs("a"))


def test_jointly_trained_logistic_models_match_mllib(noisy):
    shared_features = array("a", "b", lit(7.0))
    extra_features = array("c", 1000 * col("d"), 2 * col("a"))
    specs = [
        ModelSpec({"shared": shared_features}, col("y") > 1, lit(1.0)),
        ModelSpec(
            {"shared": shared_features, "own": extra_features},
            col("y") > 8,
            0.3 + col("d"),
        ),
    ]
    for spec, model in zip(specs, fit_classifiers(Linear(), noisy, specs)):
        scored_df = model.score(noisy.training, "chance").withColumns(
            {
                "features": array_to_vector(spec.inputs),
                "label": spec.label.cast("int"),
                "w": spec.weight,
            }
        )
        mllib_model = LogisticRegression(
            regParam=Linear().penalty, tol=1e-12, weightCol="w"
        ).fit(scored_df)
        for row in mllib_model.transform(scored_df).head(99):
            assert row.chance == pytest.approx(row.probability[1], abs=1e-4)


@pytest.mark.parametrize(
    "learner",
    [BoostingConfig(trees=2, rate=0.3, depth=4), Forest(trees=2, depth=4), Linear()],
)
@pytest.mark.parametrize("only_class", [0, 1])
def test_classifier_trained_on_single_class_predicts_that_class(
    examples, learner, only_class
):
    label = lit(only_class)
    model = fit(
        learner,
        examples,
        passthrough_inputs("x"),
        label,
        2,
        balanced_weight(label, float(only_class)),
    )
    assert {
        round(row.chance) for row in model.score(examples.rows, "chance").collect()
    } == {only_class}


def test_target_encoding_smooths_toward_global_mean_and_uses_only_complete_labels(
    spark,
):
    early_rows = [("common", day(6), 0.0)] * 9 + [("rare", day(6), 10.0)]
    late_rows = [("common", day(27), 12.0)]
    train_df = spark.createDataFrame(
        early_rows + late_rows, "item string, as_of_date date, y double"
    )
    encoder = TargetEncoder.fit(
        train_df,
        DayRange(make_epoch_day(0), make_epoch_day(27)),
        ["item"],
        "y",
        prior_rows=1,
    )
    lookup_keys = [
        (item, day(offset))
        for item in ("common", "rare", "unseen")
        for offset in (20, 21, 41, 42)
    ]
    encoded_df = encoder.attach(
        spark.createDataFrame(lookup_keys, "item string, as_of_date date"), ["item"]
    )
    actual = (
        encoded_df.orderBy("item", "as_of_date")
        .select(encoder.columns()["item"])
        .toPandas()
        .values.reshape(3, 4)
    )
    np.testing.assert_allclose(
        actual, [[1, 0.1, 0.1, 7 / 11], [1, 5.5, 5.5, 3], [1, 1, 1, 1]]
    )
