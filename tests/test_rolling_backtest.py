"""Tests that a rolling backtest forecasts each period without leaking data from after the period's start."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from shelfcast.models.learners import STANDARD_LEARNERS, BoostingConfig, fit
from shelfcast.plans.demand.jobs import rolling_demand_backtest
from shelfcast.runtime import run_concurrently
from shelfcast.terms import HORIZON_DAYS
from tests.builders import day, write_purchases

pytestmark = pytest.mark.usefixtures("two_partitions")

SMALL_BOOSTING = BoostingConfig(trees=4, rate=0.2, depth=2, input_share=1)


def test_future_demand_does_not_leak_into_earlier_periods(spark, tmp_path):
    learners = replace(
        STANDARD_LEARNERS,
        pair_quantity=SMALL_BOOSTING,
        series_quantity=SMALL_BOOSTING,
        demand_multiple=SMALL_BOOSTING,
    )

    def run_backtest(future_multiplier: int) -> pd.DataFrame:
        daily_demand = [
            (2.0 + offset % 5)
            * (future_multiplier if offset > 60 + HORIZON_DAYS else 1)
            for offset in range(105)
        ]
        purchases = [
            (offset, n, 1, f"item {n}", n * units)
            for offset, units in enumerate(daily_demand)
            for n in (1, 2, 5)
        ]
        metrics_df = rolling_demand_backtest(
            spark,
            write_purchases(tmp_path / str(future_multiplier), purchases),
            learners,
            periods=2,
        )
        return (
            metrics_df.toPandas()
            .set_index(["period_from", "period_to", "approach"])
            .sort_index()
        )

    base_metrics, scaled_metrics = run_concurrently(
        spark, lambda: run_backtest(1), lambda: run_backtest(9)
    )
    first_period = (day(31), day(60))
    second_period = (day(61), day(90))
    assert len(base_metrics) == 12 and (base_metrics.row_count == 90).all()
    pd.testing.assert_frame_equal(
        base_metrics.loc[first_period], scaled_metrics.loc[first_period]
    )
    assert (
        scaled_metrics.loc[second_period].model_mae
        > base_metrics.loc[second_period].model_mae
    ).all()
