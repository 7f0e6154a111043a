"""Tests that the relative demand model generalizes to series of any scale and beats the naive baselines."""

import numpy as np
import pytest
from shelfcast.plans.demand import jobs
from tests.brute_force import read_output_csv
from tests.builders import day, write_purchases

pytestmark = pytest.mark.usefixtures("two_partitions")


def test_plan_scales_to_item_unseen_in_training(spark, tmp_path):
    steady_rows = [
        (offset, scale, 1, f"item {scale}", 10.0 * scale)
        for scale in range(1, 7)
        for offset in range(120)
    ]
    unseen_rows = [(offset, 9, 2, "bulk", 5000.0) for offset in range(91, 120)]
    edge_cases = [
        (119, 9, 2, "first sold today", 9.0),
        (3, 9, 2, "only returned", -4.0),
        (50, 9, 2, None, 7.0),
    ]
    plan = jobs.relative_inventory_plan(
        spark,
        write_purchases(tmp_path, steady_rows + unseen_rows + edge_cases),
        tmp_path / "out",
    ).toPandas()
    expected = {f"item {scale}": 140.0 * scale for scale in range(1, 7)} | {
        "bulk": 70_000.0
    }
    assert dict(zip(plan.item_name, plan.usual_quantity)) == expected
    assert dict(zip(plan.item_name, plan.predicted_quantity)) == pytest.approx(
        expected, rel=0.1
    )
    written_quantities = read_output_csv(tmp_path / "out" / "stock_plan")[
        f"predicted_qty_{day(120)}_to_{day(133)}"
    ]
    assert written_quantities.tolist() == sorted(plan.predicted_quantity, reverse=True)


def test_plan_backtest_beats_both_baselines(spark, data_root, tmp_path):
    plan = jobs.relative_inventory_plan(
        spark, data_root / "sf0.01", tmp_path
    ).toPandas()
    assert plan.notna().all(axis=None) and np.all(plan.predicted_quantity >= 1)
    pooled_metrics = read_output_csv(tmp_path / "reports" / "pooled_metrics").iloc[0]
    assert (
        max(pooled_metrics.mase_historical_mean, pooled_metrics.mase_persistence) < 0.95
    )
