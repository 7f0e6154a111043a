"""Aggregate orders and order lines into the daily fact tables used by all downstream steps.

These are the only steps that read raw rows. All of them use map-side aggregation, so skewed keys
such as a walk-in account or a staple item are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when
from pyspark.sql.types import StringType

from shelfcast.functions.dates import parse_order_date
from shelfcast.functions.numbers import cents, null_to_zero
from shelfcast.operators.tables import with_materialized_column
from shelfcast.terms import PAIR_KEY, ROUTE_KEY

# Maps each monetary order column to the name of its daily sum.
DAILY_MONETARY_COLUMNS = {
    "net_order_amount": "net_order_amount",
    "profit": "net_profit",
}
LINE_MONETARY_COLUMNS = ("discount_amount", "amount", "profit")


def order_date(orders: DataFrame) -> Column:
    """Return ``order_date`` as a date, parsing it if it is stored as a string; null if unparseable."""
    is_string = isinstance(orders.schema["order_date"].dataType, StringType)
    return parse_order_date(col("order_date")) if is_string else col("order_date")


def with_order_dates(orders: DataFrame) -> DataFrame:
    """Convert ``order_date`` to a date, keeping all orders."""
    return orders.withColumn("order_date", order_date(orders))


def filter_valid_date_orders(orders: DataFrame) -> DataFrame:
    """Convert ``order_date`` to a date and drop the orders where it is null or unparseable."""
    return with_materialized_column(orders, "order_date", order_date(orders)).filter(
        col("order_date").isNotNull()
    )


def count_unparseable_dates(orders: DataFrame) -> DataFrame:
    """Count the rows for each raw date value that `filter_valid_date_orders` drops."""
    date_counts = orders.groupBy("order_date").agg(count("*").alias("row_count"))
    return date_counts.filter(order_date(orders).isNull())


def enrich_lines(orders: DataFrame, lines: DataFrame, how: str = "left") -> DataFrame:
    """Join each line to every row of its order; ``has_order`` flags the matched lines."""
    headers = with_order_dates(orders).withColumn("has_order", lit(True))
    return lines.join(headers.hint("merge"), "order_id", how).fillna(
        {"has_order": False}
    )


def customer_days(orders: DataFrame) -> DataFrame:
    """Return one row per customer and order date, with ``num_orders`` and sums of the available monetary columns."""
    monetary_cols = {
        column: name
        for column, name in DAILY_MONETARY_COLUMNS.items()
        if column in orders.columns
    }
    return (
        filter_valid_date_orders(orders)
        .groupBy("customer_id", "order_date")
        .agg(
            count("*").alias("num_orders"),
            *(
                (F.sum(cents(column)) / 100).alias(name)
                for column, name in monetary_cols.items()
            ),
        )
    )


def purchase_lines(
    orders: DataFrame, lines: DataFrame, per_warehouse: bool = False
) -> DataFrame:
    """Join lines that have an item name to their order's customer, date, warehouse and ``copies`` count.

    Lines count once per duplicate order row. Orders are deduplicated into a ``copies`` count before
    the join to avoid row fan-out. Unless ``per_warehouse`` is set, duplicates with different
    warehouses are also merged, keeping the highest ``warehouse_id``.
    """
    grain = ["order_id", "customer_id", "order_date"]
    copies = count("*").alias("copies")
    valid_orders = filter_valid_date_orders(orders)
    if per_warehouse:
        headers = valid_orders.groupBy(*grain, "warehouse_id").agg(copies)
    else:
        headers = valid_orders.groupBy(*grain).agg(
            copies, F.max("warehouse_id").alias("warehouse_id")
        )
    # Force a sort-merge join: orders keep growing, and compress so well that Spark would broadcast millions of rows.
    return lines.filter(col("item_name").isNotNull()).join(
        headers.hint("merge"), "order_id"
    )


def purchase_days(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per pair and date, attributing the total quantity to the warehouse of the day's last order."""
    return (
        purchase_lines(orders, lines)
        .groupBy(*PAIR_KEY, "order_date")
        .agg(
            F.sum(null_to_zero("quantity") * col("copies")).alias("quantity"),
            max_by("warehouse_id", "order_id").alias("warehouse_id"),
        )
    )


def route_days(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate daily quantity, mean price and monetary totals per pair and actual shipping warehouse."""
    copies = col("copies")
    price = col("price_per_unit")
    return (
        purchase_lines(orders, lines, per_warehouse=True)
        .groupBy(*ROUTE_KEY, "order_date")
        .agg(
            F.sum(null_to_zero("quantity") * copies).alias("quantity"),
            (F.sum(price * copies) / F.sum(when(price.isNotNull(), copies))).alias(
                "price_per_unit"
            ),
            *(
                (F.sum(cents(name) * copies) / 100).alias(name)
                for name in LINE_MONETARY_COLUMNS
            ),
        )
    )


def daily_demand(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the quantity per key and date."""
    return purchases.groupBy(*keys, "order_date").agg(
        F.sum("quantity").alias("quantity")
    )
