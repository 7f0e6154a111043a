"""Tests for shared storage usage during model training."""

import threading
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array, col, floor, lit, xxhash64

from shelfcast.models import learners
from shelfcast.models.binned import ModelSpec, build_binned_blocks
from shelfcast.models.learners import STANDARD_LEARNERS, BoostingConfig
from shelfcast.plans.demand import jobs


def test_blocks_of_slowly_changing_features_compress(spark):
    features = array(
        *(xxhash64(floor((col("id") + lag) / 30), lit(lag)) / 1e15 for lag in range(16))
    )
    spec = ModelSpec(
        {"features": features}, col("id").cast("double"), is_validation=lit(False)
    )
    (row,) = build_binned_blocks(spark.range(9_999, numPartitions=1), [spec])[
        0
    ].collect()
    assert len(pa.compress(row.block, "lz4")) < 0.3 * len(row.block)


def test_approach_comparison_runs_at_most_two_fits_concurrently(
    spark, habits, monkeypatch
):
    concurrency_deltas = []
    original_boost = learners.boost
    third_fit_started = threading.Event()

    def boost_spy(*args):
        concurrency_deltas.append(1)
        if concurrency_deltas.count(1) > 2:
            third_fit_started.set()
        third_fit_started.wait(2)
        fitted = original_boost(*args)
        concurrency_deltas.append(-1)
        return fitted

    monkeypatch.setattr(learners, "boost", boost_spy)
    stumps = dict.fromkeys(
        ("pair_quantity", "series_quantity", "demand_multiple"),
        BoostingConfig(1, 0.5, 1),
    )
    jobs.forecast_approach_comparison(
        spark, habits, replace(STANDARD_LEARNERS, **stumps)
    )
    assert concurrency_deltas.count(1) == 4 and np.cumsum(concurrency_deltas).max() <= 2
