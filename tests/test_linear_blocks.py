"""Linear classifiers store training rows in small blocks, using one byte per flag."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.functions.arrow import deserialize_arrays
from shelfcast.models import learners
from shelfcast.models.learners import Examples, Linear, ModelSpec, fit_classifiers


def test_flags_are_stored_as_bytes_and_training_uses_all_rows(spark, monkeypatch):
    blocks = []
    original_fit_logistic = learners.fit_logistic

    def fit_logistic_spy(passes, *args):
        blocks.extend(deserialize_arrays(row.block) for row in passes.blocks.collect())
        return original_fit_logistic(passes, *args)

    monkeypatch.setattr(learners, "fit_logistic", fit_logistic_spy)
    row_id, num_rows = col("id"), 6_001
    feature_arrays = {
        "flags": F.array(row_id % 2, row_id % 3),
        "amounts": F.array(row_id / 7),
    }
    spec = ModelSpec(feature_arrays, (row_id % 10 * 600 < row_id).cast("int"))
    (model,) = fit_classifiers(
        Linear(), Examples.of(spark.range(num_rows, numPartitions=1)), [spec]
    )
    assert (
        sum(array.nbytes for block in blocks for array in block)
        == num_rows * (2 + 8 + 1 + 1)
        and len(blocks) == 3
    )

    ids = np.arange(num_rows)
    probabilities = model.predictor()(np.column_stack([ids % 2, ids % 3, ids / 7]))
    assert probabilities.mean() == pytest.approx((ids % 10 * 600 < ids).mean())
