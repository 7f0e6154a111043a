"""Tests for input readers, file sinks and keyed tables with idempotent upserts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from shelfcast.plans.day_scores.jobs import top_k_order_days
from shelfcast.plans.stock.jobs import publish_stock_plan, trailing_rate_stock_plan
from shelfcast.runtime import materialize, get_shared_dir
from shelfcast.sources.readers import read_csv, read_table
from shelfcast.sources.sinks import JobOutput
from shelfcast.sources.stored import KeyedTable
from tests.brute_force import read_output_csv, list_versions
from tests.builders import EDGE_CASE_NAMES, to_csv_lines, day, line, order, write_tables

PERIOD_COLUMN = "predicted_qty_2025-01-02_to_2025-01-15"


@pytest.fixture
def csv_inputs(tmp_path):
    """Write two CSV exports with the subset of schema columns that demand jobs need, in a non-standard order."""
    orders = to_csv_lines(
        ["warehouse_id", "order_date", "note", "order_id", "customer_id"],
        [order(1, -1, 7), order(2, 0, 7)],
    )
    lines = to_csv_lines(
        ["quantity", "item_name", "order_id"],
        [line(1, EDGE_CASE_NAMES[4], 30.0), line(2, None, 1.0)],
    )
    paths = {
        "order_headers": tmp_path / "orders.csv",
        "order_lines": tmp_path / "items.csv",
    }
    for path, csv_lines in zip(paths.values(), (orders, lines)):
        path.write_text("\n".join(csv_lines), encoding="utf-8")
    return paths


def test_catalog_table_is_cast_to_declared_schema(spark):
    spark.sql("select 1 as order_id, '2.5' as quantity").createOrReplaceTempView(
        "some_lines"
    )
    lines_df = read_table(
        spark,
        {"order_lines": "table:some_lines"},
        "order_lines",
        "quantity",
        "order_id",
    )
    assert lines_df.dtypes == [
        ("quantity", "double"),
        ("order_id", "bigint"),
    ] and lines_df.collect() == [(2.5, 1)]


def test_publish_preserves_item_names_and_writes_new_version_on_rerun(spark, tmp_path):
    def make_plan_rows(item_names):
        base_row = {"customer_id": 1, "as_of_date": day(0), "warehouse_id": 1}
        return [
            base_row | {"item_name": name, "planned_quantity": 50.0 - rank}
            for rank, name in enumerate(item_names)
        ]

    output_dir = tmp_path / "out"
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("not ours")
    publish_stock_plan(
        spark,
        write_tables(tmp_path / "old", planner_quantities=make_plan_rows(["stale"])),
        output_dir,
    )
    publish_stock_plan(
        spark,
        write_tables(
            tmp_path / "new", planner_quantities=make_plan_rows(EDGE_CASE_NAMES)
        ),
        output_dir,
    )
    plan = read_output_csv(output_dir / "stock_plan")
    assert (
        list(plan.columns) == ["warehouse_id", "item_name", PERIOD_COLUMN]
        and list(plan.item_name) == EDGE_CASE_NAMES
    )
    forecast_df = read_csv(
        spark, str(list_versions(output_dir / "customer_item_forecast")[-1])
    )
    assert forecast_df.columns == [
        "customer_id",
        "item_name",
        "warehouse_id",
        PERIOD_COLUMN,
    ]
    assert sorted(row.item_name for row in forecast_df.collect()) == sorted(
        EDGE_CASE_NAMES
    )
    assert (output_dir / "notes.txt").exists()
    assert list(read_output_csv(output_dir / "stock_plan", version=-2).item_name) == [
        "stale"
    ]


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = JobOutput(spark, "plan", tmp_path)
    output.csv("stock_plan", spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        output.csv(
            "stock_plan",
            spark.range(1000).selectExpr(
                "if(id < 999, id, raise_error('stopped midway')) AS id"
            ),
        )
    assert (
        read_csv(spark, output.current("stock_plan")).count()
        == len(read_output_csv(tmp_path / "stock_plan"))
        == 3
    )
    output.csv("stock_plan", spark.range(5))
    assert read_csv(spark, output.current("stock_plan")).count() == 5


def test_writes_calendar_for_latest_run_of_each_model(spark, tmp_path):
    base_row = {
        "customer_id": 1,
        "expected_orders": 1.0,
        "day_scores": [0.9] + [0.1] * 13,
    }
    runs = [("a/b", 0), ("a/b", 5), ("..", 2)]
    scores = [
        base_row | {"model_name": model, "as_of_date": day(offset)}
        for model, offset in runs
    ]
    scores.append(scores[0] | {"customer_id": 2, "day_scores": None})
    top_k_order_days(
        spark, write_tables(tmp_path, planner_day_scores=scores), tmp_path / "out"
    )
    for model_dir, offset in (("model-a%2Fb", 5), ("model-..", 2)):
        calendar = read_output_csv(tmp_path / "out" / "calendars" / model_dir)
        assert list(calendar.columns) == [
            "customer_id",
            *(day(offset + step).isoformat() for step in range(1, 15)),
        ]
        assert calendar.values.tolist() == [[1, 1] + [0] * 13]
    assert read_output_csv(
        tmp_path / "out" / "reports" / "incomplete_rows"
    ).customer_id.tolist() == [2]


def test_materialize_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    original_dir = get_shared_dir(spark)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        assert materialize(session.range(3)).count() == 3
    finally:
        spark.sparkContext.setCheckpointDir(original_dir)
    assert list(tmp_path.rglob("part-*"))


def test_keyed_table_ignores_uncommitted_and_replayed_batches(spark, tmp_path):
    schema = "key int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    table.create(
        spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "b")], schema)
    )
    # Simulate the partial output of an interrupted write.
    (tmp_path / "changes" / "batch=1").mkdir(parents=True)
    (tmp_path / "changes" / "batch=1" / "part-0.parquet").write_text("cut off")
    assert table.read().count() == 4
    for batch_id, rows in [
        (1, [(1, "c")]),
        (1, [(1, "again")]),
        (2, [(3, "d")]),
        (3, [(3, "e")]),
        (2, [(3, "again")]),
    ]:
        table.upsert(batch_id, spark.createDataFrame(rows, schema))
    assert sorted(table.read().collect()) == [(1, "c"), (2, "b"), (2, "b"), (3, "e")]
    assert table.snapshots.batches() == [0, 2]


def test_partitioned_table_prunes_reads_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    schema = "key int, value string"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], part=expr("key div 10"), snapshot_every=2
    )
    for batch_id, rows in enumerate(
        [[(1, "a"), (11, "b")], [(21, "c")], [(11, "d")], [(12, "e")], [(21, "f")]]
    ):
        table.upsert(batch_id, spark.createDataFrame(rows, schema))
    assert sorted(table.read().collect()) == [(1, "a"), (11, "d"), (12, "e"), (21, "f")]
    assert table.snapshots.latest_of_parts() == {0: 1, 1: 3, 2: 1}
    # Deliberately corrupt partitions 0 and 1 so that a read fails unless it prunes them.
    for path in tmp_path.glob("*/batch=*/part=[01]/*.parquet"):
        path.write_text("cut off")
    assert table.read([2]).collect() == [(21, "f")]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read([1]).collect()


def test_partitioned_table_handles_initial_rows_and_empty_or_uncommitted_batches(
    spark, tmp_path
):
    schema = "key int, value string"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], part=expr("key div 10"), snapshot_every=2
    )
    table.create(spark.createDataFrame([(-11, "a"), (1, "b")], schema))
    for batch_id in (1, 2):
        table.upsert(batch_id, spark.createDataFrame([], schema))
        assert sorted(table.read().collect()) == [(-11, "a"), (1, "b")]
    spark.createDataFrame([(1, "unfinished")], schema).write.parquet(
        str(tmp_path / "changes/batch=3/part=0")
    )
    assert table.read([0]).collect() == [(1, "b")]
    table.upsert(3, spark.createDataFrame([(-11, "c")], schema))
    assert sorted(table.read().collect()) == [(-11, "c"), (1, "b")]
    assert (
        table.read([-1]).collect() == [(-11, "c")]
        and table.read([]).isEmpty()
        and table.read([7]).isEmpty()
    )
