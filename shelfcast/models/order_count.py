"""The first stage of every order profile: predict a customer's number of order days in the next 14 days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from shelfcast.functions.dates import epoch_day_to_date
from shelfcast.models.learners import (
    BoostingConfig,
    Examples,
    Forest,
    Model,
    ModelSpec,
    fit_trees,
    input_array,
    passthrough_inputs,
    with_prediction,
)
from shelfcast.operators.calendar import DayRange
from shelfcast.operators.customers import (
    CUSTOMER_FEATURES,
    build_customer_panel,
    feature_columns,
    order_labels,
)
from shelfcast.operators.splits import DateSplit, expanding_folds

PREDICTED_COUNT_COL = "predicted_order_count"


def filter_since_first_order(df: DataFrame) -> DataFrame:
    """Drop rows before each customer's first order, where negative tenure would leak future information."""
    return df.filter(col("days_since_first_order") >= 0)


@dataclass(frozen=True)
class RollingCountModels:
    """Walk-forward count models. Each is trained on dates before its ``first_days`` entry and scores from then on."""

    models: Sequence[Model]
    first_days: Sequence[int]

    def turn(self) -> Column:
        """Return the 1-based index of the model that scores the row's date."""
        return sum(
            (col("as_of_date") >= epoch_day_to_date(day)).cast("int")
            for day in self.first_days
        ) + lit(0)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted order count. Rows dated before the earliest of ``first_days`` get no prediction."""
        predictors = [model.predictor() for model in self.models]

        def predict_by_fold(inputs: np.ndarray) -> np.ndarray:
            counts = np.full(len(inputs), np.nan)
            for fold_number, predictor in enumerate(predictors, start=1):
                counts[inputs[:, -1] == fold_number] = predictor(
                    inputs[inputs[:, -1] == fold_number, :-1]
                )
            return counts

        return with_prediction(
            df,
            PREDICTED_COUNT_COL,
            predict_by_fold,
            passthrough_inputs(*CUSTOMER_FEATURES) | {"turn": self.turn()},
        )


@dataclass(frozen=True)
class OrderTimingDataset:
    """Materialized customer histories with a time-based split of their labelled dates."""

    histories: DataFrame
    calendar: DayRange
    split: DateSplit
    features: dict[str, Column]

    @classmethod
    def prepare(
        cls, histories: DataFrame, calendar: DayRange, nested: bool = False
    ) -> OrderTimingDataset:
        """Build the dataset. Raises `InsufficientHistoryError` if there are too few labelled dates to split."""
        split = DateSplit.for_fitting(calendar.labelled().days, nested=nested)
        return cls(
            histories, calendar, split, feature_columns(calendar.first, filled=True)
        )

    def rows(self, dates: DayRange, labels: bool = True) -> DataFrame:
        """Return every customer's features on ``dates``, with missing values filled."""
        return build_customer_panel(
            self.histories, dates, self.features | (order_labels() if labels else {})
        )

    @property
    def folds(self) -> list[DayRange]:
        """The expanding-window folds of the training dates, each of which has earlier dates to train on."""
        return expanding_folds(self.split.train)

    @property
    def folded(self) -> DayRange:
        """The date range covered by all `folds`."""
        return DayRange.over([day for fold in self.folds for day in fold.days])

    def fit_count_model(
        self, learner: BoostingConfig | Forest, started_only: bool = True
    ) -> Model:
        """Fit the order count model on the training dates, selecting the number of trees on the validation dates."""
        return self.fit_count_models(learner, [], started_only=started_only).models[-1]

    def fit_count_models(
        self,
        learner: BoostingConfig | Forest,
        folds: Sequence[DayRange],
        final: bool = True,
        started_only: bool = True,
    ) -> RollingCountModels:
        """Fit one model per fold on all earlier dates and, if ``final``, the `fit_count_model` model for later dates.

        The models share one materialized table and every pass over it. Each masks the dates it must not see.
        """
        validation_flags = [
            when(col("as_of_date") < epoch_day_to_date(fold.first), False)
            for fold in folds
        ]
        first_days = [fold.first for fold in folds]
        if final:
            validation_flags.append(self.split.validation.holds("as_of_date"))
            first_days.append(self.split.held_out.first)
        if not validation_flags:
            return RollingCountModels([], [])
        panel_df = self.rows(
            self.split.fitting
            if final
            else DayRange(self.split.train.first, first_days[-1] - 1)
        )
        inputs = passthrough_inputs(*CUSTOMER_FEATURES)
        label = col("target_order_count")
        specs = [
            ModelSpec({"features": input_array(inputs)}, label, is_validation=flag)
            for flag in validation_flags
        ]
        models = fit_trees(
            learner,
            Examples.of(
                filter_since_first_order(panel_df) if started_only else panel_df,
                validation_flags[-1],
            ),
            specs,
        )
        return RollingCountModels(
            [replace(model, inputs=inputs) for model in models], first_days
        )

    def out_of_fold_counts(self, learner: BoostingConfig | Forest) -> DataFrame:
        """Return training rows with out-of-fold counts, each predicted by a model trained only on earlier dates.

        A second stage trained on in-sample predictions would rely on them too heavily. The first
        block of dates is excluded because it has no earlier data to train on.
        """
        models = self.fit_count_models(learner, self.folds, final=False)
        train_end_days = lit([day - 1 for day in models.first_days]).cast("array<int>")
        scored_df = models.score(self.rows(self.folded)).withColumn(
            "fold", models.turn()
        )
        return scored_df.withColumn(
            "train_end_date", epoch_day_to_date(get(train_end_days, col("fold") - 1))
        )
