"""Reference fact tables, data profiles and customer features built from raw order headers and lines."""

import math
import re
from itertools import product

import numpy as np
import pandas as pd

from tests.recomputed.common import days, pearson, compute_summary_stats

AMOUNT_COLUMNS = ["amount", "discount", "net_order_amount", "profit"]


def _load_orders(table) -> pd.DataFrame:
    orders = table("order_headers")
    has_valid_format = [
        bool(re.fullmatch(r"\d\d?/\d\d?/\d{4}", text or "", re.ASCII))
        for text in orders.order_date
    ]
    dates = pd.to_datetime(
        orders.order_date.where(has_valid_format), format="%d/%m/%Y", errors="coerce"
    )
    return orders.assign(order_date=dates.dt.date)


def customer_days(table):
    aggregations = {
        "num_orders": ("order_id", "size"),
        "net_order_amount": ("net_order_amount", "sum"),
    }
    by_customer_day = _load_orders(table).groupby(
        ["customer_id", "order_date"], as_index=False
    )
    return by_customer_day.agg(**aggregations, net_profit=("profit", "sum"))


def enriched_order_lines(table):
    joined_df = table("order_lines").merge(
        _load_orders(table).drop(columns=AMOUNT_COLUMNS), on="order_id", how="left"
    )
    return joined_df.assign(has_order=joined_df.customer_id.notna())


def clean_orders(table):
    orders = _load_orders(table)
    for column in AMOUNT_COLUMNS:
        q1, q3 = orders[column].quantile([0.25, 0.75])
        orders[column] = orders[column].clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    for column in ("order_status", "warehouse_name", "customer_name", "poc_name"):
        orders[column] = orders[column].str.lower()
    return orders.groupby(list(orders), dropna=False).size().reset_index(name="copies")


def order_column_profile(table):
    for table_name in ("order_headers", "order_lines"):
        for column, values in table(table_name).items():
            null_stats = {
                "null_count": values.isna().sum(),
                "null_percent": 100 * values.isna().mean(),
            }
            counts = {
                "row_count": len(values),
                "distinct_count": len(set(values.dropna())),
            }
            yield {
                "table_name": table_name,
                "column_name": column,
            } | null_stats | counts


def order_amount_summary(table):
    orders = table("order_headers")
    for column, (scope, group) in product(
        AMOUNT_COLUMNS, [("all", orders), *orders.groupby("warehouse_id")]
    ):
        yield {"column_name": column, "scope": str(scope)} | compute_summary_stats(
            group[column]
        )


def order_amount_histogram(table):
    for column in AMOUNT_COLUMNS:
        values = table("order_headers")[column].dropna()
        min_value = values.min()
        value_range = values.max() - values.min()
        bins = np.floor((values - min_value) * 100 / value_range).clip(upper=99)
        for i in range(100):
            edges = {
                "bin_start": min_value + i * value_range / 100,
                "bin_end": min_value + (i + 1) * value_range / 100,
            }
            yield {
                "column_name": column,
                "bin": i,
                "value_count": (bins == i).sum(),
            } | edges


def order_amount_correlations(table):
    for column_a, column_b in product(AMOUNT_COLUMNS, AMOUNT_COLUMNS):
        non_null_df = table("order_headers").dropna(subset=[column_a, column_b])
        correlation = pearson(non_null_df[column_a], non_null_df[column_b])
        yield {
            "column_a": column_a,
            "column_b": column_b,
            "row_count": len(non_null_df),
            "correlation": correlation,
        }
