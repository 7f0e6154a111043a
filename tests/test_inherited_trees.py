"""A warm-started model computes the loss of its initial ensemble once, rather than per tree."""

from dataclasses import replace

from pyspark.sql.functions import array, col, lit, sqrt

from shelfcast.models.binned import ModelSpec
from shelfcast.models.boosting import BoostingConfig, boost
from shelfcast.models.losses import SquaredLoss


def test_warm_start_computes_loss_once_per_learning_curve_point(spark):
    error_calls = spark.sparkContext.accumulator(0)

    class CallCountingLoss(SquaredLoss):
        def error(self, *args):
            error_calls.add(1)
            return super().error(*args)

    df = spark.range(200, numPartitions=1)
    row_id = col("id")
    spec = ModelSpec(
        {"features": array(row_id % 7, row_id)},
        sqrt(row_id) * (row_id % 7),
        is_validation=lit(False),
    )
    ((initial_trees, initial_curve),) = boost(
        df, [spec], BoostingConfig(trees=20, rate=0.03, depth=1), SquaredLoss
    )
    ((trees, curve),) = boost(
        df,
        [replace(spec, start=initial_trees)],
        BoostingConfig(2, 0.03, 1),
        CallCountingLoss,
    )
    assert len(trees) == 22 and curve.errors[0, 0] == initial_curve.errors[-1, 0]
    assert error_calls.value == len(curve.errors) == 3
