"""Classifiers that predict whether a customer places an order on a given day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.models.encoding import balanced_weight, positive_weight
from shelfcast.models.forest import ForestModel, grow_forest
from shelfcast.models.learners import (
    Examples,
    Learner,
    LearnerConfig,
    Model,
    ModelInputs,
    fit,
    passthrough_inputs,
    prediction_column,
)
from shelfcast.operators.rfm import RFM_FEATURES
from shelfcast.runtime import run_concurrently
from shelfcast.terms import CUSTOMER_DATE_KEY

NEXT_DAY_FEATURES = (
    "amount_30d",
    "amount_90d",
    "frequency_7d",
    "frequency_30d",
    "frequency_90d",
    "recency",
    "month",
    "amount_rolling_mean_30d",
    "amount_rolling_mean_90d",
    "amount_rolling_std_90d",
)

# Weight of an order day relative to a day without orders, for the boosted candidate in the model comparison.
BOOSTED_POSITIVE_WEIGHT = 10


def fit_balanced_classifier(
    learner: Learner, examples: Examples, inputs: ModelInputs, label_col: str
) -> Model:
    """Fit a binary classifier with class weights balanced on the training rows."""
    (positive_rate,) = examples.training_means(col(label_col))
    return fit(
        learner,
        examples,
        inputs,
        col(label_col),
        classes=2,
        weight=balanced_weight(col(label_col), positive_rate),
    )


def fit_order_forest(learners: LearnerConfig, examples: Examples) -> ForestModel:
    """Fit a random forest to predict ``order_placed``, with class weights balanced on the training rows."""
    inputs = passthrough_inputs(*RFM_FEATURES)
    return grow_forest(
        learners.order_forest,
        examples.training,
        CUSTOMER_DATE_KEY,
        inputs,
        col("order_placed"),
    )


def fit_candidate_classifiers(
    learners: LearnerConfig, examples: Examples
) -> dict[str, Model | ForestModel]:
    """Fit the 'logistic', 'forest' and 'boosted' classifiers for ``order_placed`` concurrently."""
    inputs = passthrough_inputs(*RFM_FEATURES)
    label = col("order_placed")
    logistic, forest, boosted = run_concurrently(
        examples.rows.sparkSession,
        lambda: fit_balanced_classifier(
            learners.order_logistic, examples, inputs, "order_placed"
        ),
        lambda: fit_order_forest(learners, examples),
        lambda: fit(
            learners.order_boosted,
            examples,
            inputs,
            label,
            2,
            positive_weight(label, BOOSTED_POSITIVE_WEIGHT),
        ),
    )
    return {"logistic": logistic, "forest": forest, "boosted": boosted}


def score_classifiers(
    df: DataFrame, models: Mapping[str, Model | ForestModel]
) -> DataFrame:
    """Add a probability column named after each model. Non-forest models share one transfer of the rows to Python."""
    prediction_columns = {}
    for name, model in models.items():
        if isinstance(model, ForestModel):
            df = model.score(df, name)
        else:
            prediction_columns[name] = prediction_column(
                model.predictor(), model.inputs
            )
    return df.withColumns(prediction_columns)
