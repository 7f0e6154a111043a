"""A common interface for the learners, and the hyperparameters of each model in the library."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from shelfcast.errors import InputError
from shelfcast.functions.arrow import chunked_arrow_udf, lists_to_matrix
from shelfcast.models.binned import (
    ModelSpec,
    to_compact_dtype,
    deduplicate_feature_arrays,
)
from shelfcast.models.boosting import BoostingConfig, boost
from shelfcast.models.descent import NetworkTrainer
from shelfcast.models.gini_trees import RandomForest
from shelfcast.models.layers import BatchNorm, Dense, Dropout, Lstm, Rectifier
from shelfcast.models.logistic import fit_logistic, probabilities
from shelfcast.models.losses import LearningCurve, LogisticLoss, SquaredLoss, logistic
from shelfcast.models.passes import BLOCK_SCHEMA, BlockStore, serialize_block
from shelfcast.models.trees import TreeEnsemble
from shelfcast.operators.tables import with_materialized_column

SCORING_BATCH_SIZE = 10_000
# Small enough for a linear model's feature matrix to fit in the CPU cache.
LINEAR_BLOCK_ROWS = 2_500

# Model features: a mapping of names to numeric columns, or a single preassembled array<double> column.
ModelInputs = Mapping[str, Column] | Column
# The prediction function run on executors: maps a feature matrix to one prediction per row.
Predictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Forest:
    """An averaged ensemble of symmetric trees, each trained on all rows with random features and split points.

    Training takes only one pass per tree level, and predictions are explainable. For deep trees, see `RandomForest`.
    """

    trees: int
    depth: int
    prior_rows: float = 20

    def as_one_cohort(self) -> BoostingConfig:
        return BoostingConfig(
            self.trees,
            1 / self.trees,
            self.depth,
            cohort=self.trees,
            prior_rows=self.prior_rows,
        )


@dataclass(frozen=True)
class Linear:
    """Ridge or logistic regression on standardised features. Typically converges well before ``iterations``."""

    iterations: int = 300
    penalty: float = 1e-3


Learner = BoostingConfig | Forest | Linear

DAY_NETWORK_LAYERS = (
    *(
        layer
        for units in (128, 64)
        for layer in (Dense(units), Rectifier(), BatchNorm(), Dropout(0.2))
    ),
    Dense(32),
    Rectifier(),
)
LSTM_HEAD_LAYERS = Dropout(0.3), Dense(32), Rectifier(), Dropout(0.2)


@dataclass(frozen=True)
class LearnerConfig:
    """The learner for each task. A chain is fitted with each ``*_link`` base learner, and validation selects one."""

    order_count: BoostingConfig | Forest = BoostingConfig(trees=200, rate=0.03, depth=6)
    linear_link: Linear = Linear()
    boosted_link: BoostingConfig = BoostingConfig(
        trees=40, rate=0.15, depth=4, cohort=5, keep_all=True
    )
    day_ranker: BoostingConfig = BoostingConfig(trees=60, rate=0.08, depth=5, cohort=10)
    day_network: NetworkTrainer = NetworkTrainer(
        DAY_NETWORK_LAYERS, epochs=10, rate=0.01
    )
    day_distribution: NetworkTrainer = NetworkTrainer(
        (Dense(64), Rectifier(), Dense(32), Rectifier()), epochs=6, rate=0.005
    )
    next_day: Learner = BoostingConfig(trees=200, rate=0.03, depth=6, patience=50)
    order_logistic: Linear = Linear()
    order_forest: RandomForest = RandomForest(trees=50)
    order_boosted: BoostingConfig = BoostingConfig(
        trees=200, rate=0.03, depth=6, patience=50
    )
    order_sequence: NetworkTrainer = NetworkTrainer(
        (Lstm(16), *LSTM_HEAD_LAYERS), epochs=3, rate=0.02
    )
    pair_quantity: BoostingConfig | Forest = BoostingConfig(
        trees=300, rate=0.03, depth=8, patience=250, absolute_error=True
    )
    pair_update: BoostingConfig = BoostingConfig(
        trees=100, rate=0.01, depth=8, prior_rows=200
    )
    pair_purchase: Learner = BoostingConfig(trees=200, rate=0.03, depth=6, patience=50)
    series_quantity: Learner = BoostingConfig(
        trees=500, rate=0.03, depth=8, patience=100
    )
    demand_multiple: Learner = BoostingConfig(
        trees=200, rate=0.03, depth=6, patience=100
    )
    daily_rate: Learner = BoostingConfig(trees=200, rate=0.03, depth=8)


STANDARD_LEARNERS = LearnerConfig()

# Larger models with more iterations and lower learning rates, at the cost of several times as many passes.
THOROUGH_LEARNERS = LearnerConfig(
    order_count=BoostingConfig(trees=500, rate=0.03, depth=6),
    boosted_link=BoostingConfig(
        trees=500, rate=0.05, depth=6, cohort=15, keep_all=True
    ),
    day_ranker=BoostingConfig(trees=500, rate=0.03, depth=8),
    day_network=NetworkTrainer(DAY_NETWORK_LAYERS, epochs=50, rate=0.004),
    next_day=BoostingConfig(trees=1000, rate=0.001, depth=10, cohort=50, patience=50),
    order_forest=RandomForest(trees=200),
    order_boosted=BoostingConfig(
        trees=1000, rate=0.001, depth=10, cohort=50, patience=50
    ),
    order_sequence=NetworkTrainer(
        (Lstm(64), *LSTM_HEAD_LAYERS), epochs=10, rate=0.005, batch_rows=128, patience=3
    ),
    pair_purchase=BoostingConfig(trees=5000, rate=0.03, depth=8, patience=250),
    series_quantity=BoostingConfig(trees=2000, rate=0.03, depth=8, patience=250),
    daily_rate=BoostingConfig(trees=1500, rate=0.08, depth=8, cohort=8),
)


@dataclass(frozen=True)
class Examples:
    """Training and validation data. Rows flagged ``is_validation`` are only used to select the number of trees."""

    rows: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, is_validation: Column | None = None) -> Examples:
        return cls(
            rows.withColumn(
                "is_validation", lit(False) if is_validation is None else is_validation
            )
        )

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(~col("is_validation"))

    def training_means(self, *values: Column) -> list[float]:
        """Return the mean of each column over the training rows, or 0 if there are none."""
        return [mean or 0.0 for mean in self.training.agg(*map(avg, values)).first()]


@dataclass(frozen=True)
class UntrainedModel:
    """A fallback model that always predicts zero, returned when the training set is empty."""

    inputs: ModelInputs

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn(name, lit(0.0))

    def predictor(self) -> Predictor:
        return lambda inputs: np.zeros(len(inputs))

    def importances(self) -> dict[str, float]:
        return dict.fromkeys(self.inputs, 0.0)


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble and its learning curve. The raw output is a 'value', 'log_odds' or a 'share' of positives."""

    inputs: ModelInputs
    trees: TreeEnsemble
    output: str
    curve: LearningCurve | None = None

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a column with the prediction or, for a classifier, the positive-class probability."""
        return with_prediction(rows, name, self.predictor(), self.inputs)

    def predictor(self) -> Predictor:
        trees = replace(self.trees, covers=None)
        inverse_link = {
            "value": np.positive,
            "log_odds": logistic,
            "share": partial(np.clip, a_min=0, a_max=1),
        }[self.output]
        return lambda inputs: inverse_link(trees.output(inputs))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain (the reduction in training loss)."""
        gains = np.bincount(
            self.trees.inputs.ravel(), self.trees.gains.ravel(), len(self.inputs)
        )
        return dict(zip(self.inputs, (gains / (gains.sum() or 1)).tolist()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame that `from_table` can load."""
        metadata_columns = {
            "input_names": lit(list(self.inputs)),
            "output": lit(self.output),
        }
        return spark.createDataFrame(self.trees.to_row()).withColumns(metadata_columns)

    @classmethod
    def from_table(cls, model_df: DataFrame, inputs: Mapping[str, Column]) -> TreeModel:
        """Load a stored model. Raises `InputError` if it was fitted on different ``inputs``."""
        (row,) = model_df.toArrow().to_pylist()
        if row["input_names"] != list(inputs):
            raise InputError(
                "The stored model has other inputs than this version uses. Fit it again."
            )
        return cls(inputs, TreeEnsemble.from_row(row), row["output"])


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression, with one coefficient per feature followed by the intercept."""

    inputs: ModelInputs
    coefficients: np.ndarray

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a column with the positive-class probability."""
        return with_prediction(rows, name, self.predictor(), self.inputs)

    def predictor(self) -> Predictor:
        return partial(probabilities, self.coefficients)


@dataclass(frozen=True)
class RidgeModel:
    """A wrapper around a fitted MLlib linear regression."""

    inputs: ModelInputs
    fitted: Transformer

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a column with the prediction."""
        scored_df = self.fitted.transform(
            rows.withColumn("features", array_to_vector(input_array(self.inputs)))
        )
        return scored_df.select(*rows.columns, col("model_output").alias(name))


Model = UntrainedModel | TreeModel | LogisticModel | RidgeModel


def passthrough_inputs(*names: str) -> dict[str, Column]:
    """Return the named columns as model inputs, without transforming them."""
    return {name: col(name) for name in names}


def input_array(inputs: ModelInputs) -> Column:
    """Assemble the inputs into a single array<double> column."""
    return (inputs if isinstance(inputs, Column) else F.array(*inputs.values())).cast(
        "array<double>"
    )


def prediction_column(predictor: Predictor, inputs: ModelInputs) -> Column:
    """Apply ``predictor`` as a UDF. UDFs in the same projection share a Python worker and any identical inputs."""

    def predict(feature_arrays):
        return pa.array(predictor(lists_to_matrix(feature_arrays)))

    return chunked_arrow_udf(predict, "double", SCORING_BATCH_SIZE)(input_array(inputs))


def with_prediction(
    rows: DataFrame, name: str, predictor: Predictor, inputs: ModelInputs
) -> DataFrame:
    """Add `prediction_column` as a materialized column, so downstream steps can reuse it without recomputation."""
    return with_materialized_column(rows, name, prediction_column(predictor, inputs))


def fit(
    learner: Learner,
    examples: Examples,
    inputs: ModelInputs,
    label: Column,
    classes: int = 0,
    weight: Column | None = None,
) -> Model:
    """Fit a least-squares regressor or, if ``classes`` is 2, a binary classifier on 0/1 labels."""
    label = label.cast("double")
    weight = (lit(1) if weight is None else weight).cast("double")
    if isinstance(learner, Linear) and not classes:
        return _fit_ridge(learner, examples.training, inputs, label, weight)
    fit_fn = fit_classifiers if classes else fit_trees
    (model,) = fit_fn(
        learner, examples, [ModelSpec({"features": input_array(inputs)}, label, weight)]
    )
    return replace(model, inputs=inputs)


def fit_trees(
    learner: BoostingConfig | Forest,
    examples: Examples,
    questions: Sequence[ModelSpec],
    classify: bool = False,
) -> list[Model]:
    """Fit a regressor or binary classifier per model spec, sharing one materialized table and every pass over it."""
    if isinstance(learner, Forest):
        df, config, output_type = (
            examples.training,
            learner.as_one_cohort(),
            "share" if classify else "value",
        )
    else:
        df, config, output_type = (
            examples.rows,
            learner,
            "log_odds" if classify else "value",
        )
    results = boost(
        df,
        questions,
        config,
        LogisticLoss if output_type == "log_odds" else SquaredLoss,
    )
    return [
        (
            TreeModel(spec.inputs, result[0], output_type, result[1])
            if result
            else UntrainedModel(spec.inputs)
        )
        for spec, result in zip(questions, results)
    ]


def fit_classifiers(
    learner: Learner, examples: Examples, questions: Sequence[ModelSpec]
) -> list[Model]:
    """Fit a binary classifier per model spec, sharing one materialized table and every pass over it."""
    if not isinstance(learner, Linear):
        return fit_trees(learner, examples, questions, classify=True)

    arrays, feature_selections = deduplicate_feature_arrays(questions)
    arrays += F.array(*(spec.label for spec in questions)), F.array(
        *(spec.weight for spec in questions)
    )

    def serialize_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), LINEAR_BLOCK_ROWS):
                columns = batch.slice(start, LINEAR_BLOCK_ROWS).columns
                yield serialize_block(
                    *(
                        to_compact_dtype(
                            np.ascontiguousarray(lists_to_matrix(column).T)
                        )
                        for column in columns
                    )
                )

    def iter_design_matrices(block):
        *matrices, labels, weights = block
        for model_idx, selection in enumerate(feature_selections):
            inputs = np.vstack(
                [matrices[array_idx][subset] for array_idx, subset in selection],
                dtype=float,
            )
            yield model_idx, inputs.T, labels[model_idx].astype(float), weights[
                model_idx
            ].astype(float)

    train_df = examples.training.select(
        *(input_array(array).alias(f"array_{i}") for i, array in enumerate(arrays))
    )
    with BlockStore(train_df.mapInArrow(serialize_batches, BLOCK_SCHEMA)) as store:
        if (first_block := store.first()) is None:
            return [UntrainedModel(spec.inputs) for spec in questions]
        feature_counts = [
            inputs.shape[1] for _, inputs, _, _ in iter_design_matrices(first_block)
        ]
        results = fit_logistic(
            store,
            iter_design_matrices,
            feature_counts,
            learner.penalty,
            learner.iterations,
        )
    return [
        LogisticModel(spec.inputs, coefficients)
        for spec, coefficients in zip(questions, results)
    ]


def _fit_ridge(
    learner: Linear,
    train_df: DataFrame,
    inputs: ModelInputs,
    label: Column,
    weight: Column,
) -> Model:
    if train_df.isEmpty():
        return UntrainedModel(inputs)
    params = {
        "maxIter": learner.iterations,
        "regParam": learner.penalty,
        "weightCol": "weight",
        "tol": 1e-6,
    }
    assembled_df = train_df.select(
        array_to_vector(input_array(inputs)), label, weight
    ).toDF("features", "label", "weight")
    return RidgeModel(
        inputs,
        LinearRegression(predictionCol="model_output", **params).fit(assembled_df),
    )
