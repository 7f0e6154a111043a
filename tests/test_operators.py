"""Tests for ranking, quantile and lookup operators, and for jobs with approximate or sampled results."""

import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from shelfcast.operators import routes, stock
from shelfcast.operators.profiling import exact_quantiles
from shelfcast.operators.ranking import (
    sample_rows,
    with_row_number,
    with_running_totals,
)
from shelfcast.operators.tables import LookupTable
from shelfcast.plans.pairs.jobs import pair_label_audit
from shelfcast.plans.profiling.jobs import approx_outlier_fences
from shelfcast.plans.series.jobs import approx_rolling_customers, top_series_extract
from shelfcast.plans.signals.jobs import (
    cross_warehouse_lead,
    spike_alignment,
    warehouse_lead_matrix,
)
from tests.builders import day, write_purchases
from tests.comparison import run_sql_definition


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def test_running_totals_accumulate_per_group_across_partitions(spark, many_partitions):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "hot", "a", None]), position, rng.randrange(9))
        for position in range(2000)
    ]
    df = spark.createDataFrame(rows, "g string, place int, n int")
    actual = (
        with_running_totals(df, [desc("place")], ["n"], ["g"])
        .orderBy(desc("place"))
        .collect()
    )
    assert len(actual) == len(rows)
    for group in ("hot", "a", None):
        group_rows = [row for row in actual if row.g == group]
        expected_totals = list(itertools.accumulate(row.n for row in group_rows))
        assert [row.n_so_far for row in group_rows] == expected_totals
        assert {row.n_overall for row in group_rows} == {expected_totals[-1]}


def test_row_numbers_are_consecutive(spark, many_partitions):
    actual = with_row_number(spark.range(500), [desc("id")], "position").collect()
    assert sorted(actual) == [(row_id, 500 - row_id) for row_id in range(500)]


def test_exact_quantiles_match_numpy(spark, many_partitions):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(size=3001),
        "tied": np.r_[np.zeros(900), rng.random(1100)],
        "one": np.array([4.5]),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("one", None)]
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "high": 1.0}
    actual = exact_quantiles(
        spark.createDataFrame(rows, "g string, x double"), "x", probabilities, ["g"]
    ).collect()
    assert len(actual) == len(groups)
    for name, *values in actual:
        assert values == pytest.approx(
            np.quantile(groups[name], list(probabilities.values())), rel=1e-12
        )


def test_lookup_result_is_unchanged_above_broadcast_limit(spark):
    lookup_df = spark.createDataFrame(
        [("hot", 1.5), ("", 2.5)], "item string, code double"
    )
    df = spark.createDataFrame(
        list(enumerate(["hot"] * 50 + ["", "unknown"])), "n int, item string"
    )
    broadcast_lookup = LookupTable.of(lookup_df, "item")
    oversized_lookup = LookupTable.of(lookup_df, "item", limit_bytes=1)
    assert broadcast_lookup.fits_in_memory and not oversized_lookup.fits_in_memory
    expected = sorted(broadcast_lookup.attach(df, ["n"]).collect())
    assert (
        len(expected) == 52
        and sorted(oversized_lookup.attach(df, ["n"]).collect()) == expected
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(1000)
    sampled = sorted(sample_rows(df, ["id"], 10).collect())
    assert sampled == sorted(
        sample_rows(
            df.repartition(5).sortWithinPartitions(desc("id")), ["id"], 10
        ).collect()
    )
    assert sampled != sorted(sample_rows(df, ["id"], 10, seed=1).collect())


def test_smaller_sample_is_prefix_of_larger_sample(spark):
    df = spark.range(5000)
    small_sample, large_sample, all_rows = (
        sample_rows(df, ["id"], n).collect() for n in (50, 700, 9000)
    )
    assert (
        len(all_rows) == 5000
        and all_rows[:700] == large_sample
        and large_sample[:50] == small_sample
    )


def test_stock_plan_sums_fractional_quantities_before_rounding(spark):
    rows = [(customer_id, "A", 1, 0.3) for customer_id in range(4)] + [
        (0, "B", 1, 0.99)
    ]
    forecast_df = spark.createDataFrame(
        rows,
        "customer_id long, item_name string, warehouse_id long, predicted_quantity double",
    )
    assert stock.stock_plan(forecast_df).collect() == [(1, "A", 1.2, 4, 0)]
    assert stock.listed_pairs(forecast_df).isEmpty()


def test_route_windows_can_exclude_current_day(spark):
    rows = [(1, "A", 1, day(offset), float(offset), 2.0, 0.1) for offset in range(10)]
    columns = "customer_id item_name warehouse_id order_date quantity price_per_unit discount_amount".split()
    panel_df = routes.build_price_demand_panel(
        spark.createDataFrame(rows, columns), include_current=False
    ).orderBy("trend")
    assert [row.rolling_7 for row in panel_df.collect()] == [0] * 7 + [3, 4, 5]


def test_audited_labels_match_purchases(spark, awkward):
    audit = pair_label_audit(spark, awkward, size=200).toPandas()
    labels = run_sql_definition(awkward, "pair_labels").to_pandas().merge(audit)
    assert len(labels) == len(audit.drop_duplicates()) == 200 and audit.agrees.all()
    assert (labels.recomputed_quantity == labels.quantity_next14d).all()
    assert (
        (labels.purchase_day_count > 0) == labels.mode_warehouse_next14d.notna()
    ).all()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approx_quartiles_are_within_tolerance_and_counts_are_exact(
    spark, data_root, awkward, tables
):
    input_dir = awkward if tables == "awkward" else data_root / "sf0.1"
    orders = pq.read_table(input_dir / "order_headers.parquet")
    for row in approx_outlier_fences(spark, input_dir).collect():
        values = orders[row.column_name].drop_null().to_numpy()
        tolerance = 0.001 * len(values) + 1
        for quartile, probability in ((row.q1, 0.25), (row.q3, 0.75)):
            assert quartile in values
            assert (
                (values < quartile).sum() + 1 - tolerance
                <= probability * len(values)
                <= (values <= quartile).sum() + tolerance
            )
        assert row.value_count == len(values)
        assert (row.below_count, row.above_count) == (
            (values < row.lower_fence).sum(),
            (values > row.upper_fence).sum(),
        )


def test_detects_three_day_lag_between_warehouses(spark, tmp_path):
    rng = random.Random(5)
    demand = [float(rng.randrange(1, 50)) for _ in range(63)]
    purchases = [(offset, 1, 1, "A", demand[offset + 3]) for offset in range(60)]
    purchases += [(offset, 2, 2, "A", demand[offset]) for offset in range(60)]
    input_dir = write_purchases(
        tmp_path, purchases + [(offset, 3, 1, "flat", 0.1) for offset in range(60)]
    )
    leads = {
        (row.warehouse_id, row.item_name): row
        for row in cross_warehouse_lead(spark, input_dir).collect()
    }
    assert set(leads) == {(1, "A"), (2, "A")}
    assert (leads[2, "A"].best_lag_days, leads[2, "A"].best_corr) == (3, 1)
    assert (1, 2, 1, 1, 3) in warehouse_lead_matrix(spark, input_dir).collect()


def test_detects_single_demand_spike(spark, tmp_path):
    baseline = [
        (offset, 1, 1, item, 200.0)
        for offset in range(100)
        for item in ("burst", "flat")
    ]
    rows = spike_alignment(
        spark, write_purchases(tmp_path, [*baseline, (80, 2, 1, "burst", 5000.0)])
    ).collect()
    assert {(row.item_name, row.spike_date, row.threshold) for row in rows} == {
        ("burst", day(80), 1400)
    }
    assert sorted(row.relative_day for row in rows) == list(range(-30, 20))


def test_top_series_extract_returns_all_ties_or_requested_series(spark, tmp_path):
    input_dir = write_purchases(
        tmp_path,
        [
            (0, 1, 1, "A", 5.0),
            (0, 1, 2, "B", 7.0),
            (1, 2, 2, "B", -2.0),
            (0, 1, 1, "C", 1.0),
        ],
    )
    assert sorted(
        row.item_name for row in top_series_extract(spark, input_dir).collect()
    ) == ["A", "B", "B"]
    requested_df = spark.createDataFrame(
        [(1, "C")], "warehouse_id long, item_name string"
    )
    assert top_series_extract(spark, input_dir, chosen=requested_df).collect() == [
        (1, "C", day(0), 1, 1, 1)
    ]
