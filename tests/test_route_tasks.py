"""Tests that daily route rows are sorted in partitions of bounded size."""

from pyspark.sql.functions import spark_partition_id

from shelfcast.operators import routes


def test_days_per_task_bounds_partition_size_without_changing_features(
    spark, two_partitions, monkeypatch
):
    sparse_df = spark.range(1000).selectExpr(
        "id div 5 as customer_id",
        "if(id < 500, 'rice', 'oats') as item_name",
        "id div 250 as warehouse_id",
        "date_from_unix_date(int(19000 + id % 5 * 10)) as order_date",
        "double(id % 7) as quantity",
        "2.5d as price_per_unit",
        "0.1d as discount_amount",
    )
    expected = sorted(routes.build_price_demand_panel(sparse_df).collect())
    monkeypatch.setattr(routes, "DAYS_PER_TASK", 1000)
    panel_df = routes.build_price_demand_panel(sparse_df)
    assert len(expected) == 200 * 41 and sorted(panel_df.collect()) == expected
    assert (
        max(
            row["count"]
            for row in panel_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )
