"""Find the purchase days affected by corrections, diff two fact table snapshots, and apply the change set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from shelfcast.operators.key_ranges import rows_with_keys
from shelfcast.operators.tables import union_all
from shelfcast.terms import PAIR_DAY_KEY

CUSTOMER_DAY_KEYS = ["customer_id", "order_date"]
VALUE_COLUMNS = ("quantity", "warehouse_id")
# Smaller quantity differences are floating-point noise caused by summation order.
QUANTITY_TOLERANCE = 1e-9


def find_affected_orders(
    new_orders: DataFrame, new_lines: DataFrame, old_lines: DataFrame
) -> DataFrame:
    """Return the ``order_id`` of every order that is new or corrected, or has a line added, updated or removed."""
    replaced_lines = rows_with_keys(old_lines, new_lines, "order_item_id")
    return union_all(
        df.select("order_id") for df in (new_orders, new_lines, replaced_lines)
    ).distinct()


def find_affected_days(
    order_ids: DataFrame, old_orders: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Return the distinct customer and date keys of the affected orders, both before and after the update."""
    previous_orders = rows_with_keys(old_orders, order_ids, "order_id")
    return (
        previous_orders.select(CUSTOMER_DAY_KEYS)
        .union(new_orders.select(CUSTOMER_DAY_KEYS))
        .dropna()
        .distinct()
    )


def diff_facts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each purchase day that was 'inserted', 'deleted' or 'updated', with its old and new values."""

    def pack_values(fact_df: DataFrame, side: str) -> DataFrame:
        return fact_df.select(*PAIR_DAY_KEY, struct(*VALUE_COLUMNS).alias(side))

    is_updated = (
        F.abs(col("old.quantity") - col("new.quantity")) > QUANTITY_TOLERANCE
    ) | (col("old.warehouse_id") != col("new.warehouse_id"))
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(is_updated, "updated")
    )
    value_cols = (
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in VALUE_COLUMNS
        for side in ("old", "new")
    )
    joined_df = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(PAIR_DAY_KEY), "full"
    )
    return joined_df.select(
        *PAIR_DAY_KEY, change_type.alias("change"), *value_cols
    ).filter(isnotnull("change"))


def retracted_rows(changes: DataFrame) -> DataFrame:
    """Return the old values of the deleted and updated rows in a `diff_facts` change set."""
    return changes.filter(col("change") != "inserted").select(
        *PAIR_DAY_KEY, *_values("old")
    )


def upserted_rows(changes: DataFrame) -> DataFrame:
    """Return the new values of the inserted and updated rows in a `diff_facts` change set."""
    return changes.filter(col("change") != "deleted").select(
        *PAIR_DAY_KEY, *_values("new")
    )


def _values(side: str) -> list[Column]:
    return [col(f"{side}_{name}").alias(name) for name in VALUE_COLUMNS]


def apply_changes(fact_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a `diff_facts` change set by removing every changed key and appending the upserted rows."""
    return fact_df.join(changes, list(PAIR_DAY_KEY), "left_anti").unionByName(
        upserted_rows(changes)
    )
