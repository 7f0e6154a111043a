"""Job input tables, each read or computed at most once per job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import facts
from shelfcast.operators.calendar import DayRange
from shelfcast.runtime import run_concurrently, materialize
from shelfcast.sources.readers import (
    Source,
    conform_to_schema,
    read_raw_table,
    read_table,
)
from shelfcast.terms import SERIES_KEY

ORDER_KEY_COLUMNS = ("order_id", "order_date", "customer_id", "warehouse_id")
LINE_QUANTITY_COLUMNS = ("order_id", "item_name", "quantity")


@dataclass
class JobInputs:
    """Lazy accessors for orders, order lines and derived fact tables. Each reads only the columns it needs."""

    spark: SparkSession
    data: Source

    def table(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.data, name, *columns)

    @cached_property
    def _raw_orders(self) -> DataFrame:
        return read_raw_table(self.spark, self.data, "order_headers")

    def orders(self, *columns: str) -> DataFrame:
        return conform_to_schema(self._raw_orders, "order_headers", columns)

    def lines(self, *columns: str) -> DataFrame:
        return self.table("order_lines", *columns)

    @cached_property
    def calendar(self) -> DayRange:
        """The range from the first to the last order date. Every job uses the last as its as-of date."""
        return DayRange.of(facts.filter_valid_date_orders(self.orders("order_date")))

    @cached_property
    def customer_days(self) -> DataFrame:
        return facts.customer_days(
            self.orders("customer_id", "order_date", "net_order_amount")
        )

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return facts.purchase_lines(
            self.orders(*ORDER_KEY_COLUMNS), self.lines("order_id", "item_name")
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """The purchase fact table, read from its path if one is given, otherwise built by joining orders and lines."""
        if isinstance(self.data, Mapping) and "purchase_days" in self.data:
            return self.table("purchase_days")
        return facts.purchase_days(
            self.orders(*ORDER_KEY_COLUMNS), self.lines(*LINE_QUANTITY_COLUMNS)
        )

    @cached_property
    def stored_purchases(self) -> DataFrame:
        return self.store(self.purchases)

    @cached_property
    def series_days(self) -> DataFrame:
        return facts.daily_demand(self.purchases, SERIES_KEY)

    @cached_property
    def route_days(self) -> DataFrame:
        lines_df = self.lines(
            *LINE_QUANTITY_COLUMNS, "price_per_unit", *facts.LINE_MONETARY_COLUMNS
        )
        return facts.route_days(self.orders(*ORDER_KEY_COLUMNS), lines_df)

    def store(self, fact_df: DataFrame) -> DataFrame:
        """Materialize a fact table that the job reads more than once, computing `calendar` concurrently."""
        materialized_df, _ = run_concurrently(
            self.spark, lambda: materialize(fact_df), lambda: self.calendar
        )
        return materialized_df
