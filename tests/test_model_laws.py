"""On noisy sample data, the default learners are reproducible, avoid data leakage and meet accuracy thresholds."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import rand
from shelfcast.operators.facts import filter_valid_date_orders
from shelfcast.plans.demand import jobs as demand
from shelfcast.plans.inputs import JobInputs
from shelfcast.plans.order_timing import jobs as order_timing
from tests.brute_force import read_output_csv, list_versions
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("two_partitions")


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.001"


def with_partitions(spark, num_partitions: int):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


@pytest.fixture(scope="module")
def plan(spark, sample):
    return demand.inventory_plan(with_partitions(spark, 4), sample).toArrow()


@pytest.mark.parametrize(
    "job",
    [
        demand.inventory_plan,
        demand.run_rate_inventory_plan,
        order_timing.order_count_model,
    ],
)
def test_results_are_independent_of_partitioning_and_row_order(
    spark, sample, plan, tmp_path, job
):
    for table_name in ("order_headers", "order_lines"):
        shuffled_df = (
            JobInputs(spark, sample)
            .table(table_name)
            .repartition(3)
            .sortWithinPartitions(rand(1))
        )
        shuffled_df.write.parquet(str(tmp_path / table_name))
    expected = (
        plan
        if job is demand.inventory_plan
        else job(with_partitions(spark, 4), sample).toArrow()
    )
    assert len(expected) > 0
    assert_same_rows(job(with_partitions(spark, 16), tmp_path).toArrow(), expected)


def check_validation_improvements(curves: pd.DataFrame) -> dict[str, float]:
    """Check each model's learning curve and return its best relative validation error reduction over zero trees."""
    improvements = {}
    for model_name, curve in curves.sort_values("tree_count").groupby("model_name"):
        errors = curve.validation_error.to_numpy()
        assert curve.tree_count.tolist() == list(
            range(len(curve))
        ) and curve.notna().all(axis=None)
        assert curve.tree_count[curve.is_best].tolist() == [errors.argmin()]
        improvements[model_name] = 1 - errors.min() / errors[0]
    return improvements


def test_demand_models_improve_with_boosting_without_test_set_leakage(
    spark, sample, tmp_path
):
    inputs = JobInputs(spark, sample)
    recent_orders = filter_valid_date_orders(inputs.orders()).where(
        inputs.calendar.tail(10).holds("order_date")
    )
    earlier_orders = filter_valid_date_orders(inputs.orders()).exceptAll(recent_orders)
    recent_lines = (
        inputs.lines()
        .join(recent_orders, "order_id", "left_semi")
        .join(earlier_orders, "order_id", "left_anti")
    )
    inputs.lines().unionByName(recent_lines).write.parquet(str(tmp_path / "lines"))
    perturbed_sources = {
        "order_headers": sample / "order_headers.parquet",
        "order_lines": tmp_path / "lines",
    }

    curves = demand.boosted_demand_training(spark, sample, tmp_path).toArrow()
    assert_same_rows(
        demand.boosted_demand_training(spark, perturbed_sources).toArrow(), curves
    )
    improvements = check_validation_improvements(curves.to_pandas())
    assert improvements["pair_quantity"] > 0.3 and improvements["series_quantity"] > 0
    assert set(
        read_output_csv(tmp_path / "reports" / "series_quantity_errors").part
    ) == {"validation", "test"}


def test_order_models_improve_with_boosting(spark, sample, tmp_path):
    improvements = check_validation_improvements(
        order_timing.boosted_order_training(spark, sample, tmp_path).toPandas()
    )
    assert improvements["order_count"] > 0.4 and improvements["next_day"] > 0.05
    assert (
        read_output_csv(tmp_path / "order_probabilities")
        .probability.between(0, 1)
        .all()
    )
    assert list_versions(tmp_path / "models" / "order_count") and list_versions(
        tmp_path / "models" / "next_day"
    )
