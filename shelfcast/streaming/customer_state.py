"""Maintain per-customer order statistics from a stream of orders that may arrive out of order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    get,
    max_by,
    sort_array,
    struct,
    unix_date,
    weekday,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfcast.functions.arrow import register_pickle_by_value
from shelfcast.functions.numbers import cents
from shelfcast.operators.customers import RECENT_ORDERS
from shelfcast.operators.facts import filter_valid_date_orders
from shelfcast.operators.history import with_running_mode
from shelfcast.runtime import spread
from shelfcast.sources.schemas import to_ddl
from shelfcast.sources.stored import KeyedTable
from shelfcast.streaming.queries import with_materialized_batch, start_foreach_batch

ORDER_DAYS_SCHEMA = "customer_id bigint, day int, cents double"
ORDER_HISTORY_STATE_SCHEMA = "days array<int>, cents array<double>"

CUSTOMER_STATE_SCHEMA = {
    "customer_id": "bigint",
    "total_orders": "int",
    "first_order_date": "date",
    **{f"last_{k}_order_date": "date" for k in RECENT_ORDERS},
    **{f"last_{k}_net_order_amount": "double" for k in RECENT_ORDERS},
    "mean_net_order_amount": "double",
    "peak_order_day": "int",
    "days": "array<struct<order_date: date, net_order_amount: double>>",
}

register_pickle_by_value(__name__)


def build_customer_state(order_days: DataFrame) -> DataFrame:
    """Compute each customer's order statistics and ``days`` history (one entry per date, latest first)."""
    days_with_weekday = spread(order_days, "customer_id").withColumn(
        "weekday", weekday("order_date")
    )
    state = (
        with_running_mode(days_with_weekday, ["customer_id"], "weekday", "peak")
        .groupBy("customer_id")
        .agg(
            count("*").cast("int").alias("total_orders"),
            F.min("order_date").alias("first_order_date"),
            (F.sum(cents("net_order_amount")) / 100 / count("*")).alias(
                "mean_net_order_amount"
            ),
            max_by("peak", "order_date").alias("peak_order_day"),
            sort_array(
                collect_list(struct("order_date", "net_order_amount")), asc=False
            ).alias("days"),
        )
    )
    recent_order_columns = {
        f"last_{k}_{field}": get("days", k - 1)[field]
        for field in ("order_date", "net_order_amount")
        for k in RECENT_ORDERS
    }
    return state.withColumns(recent_order_columns).select(*CUSTOMER_STATE_SCHEMA)


class CustomerStatePipeline:
    """Upserts customers with incoming orders into the ``customers`` table.

    Late orders are always accepted, so there is no watermark or state timeout. State holds one total per
    customer and day, bounded by the date range. A micro-batch updates state and rows only for its own customers.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = output_dir
        self.customers = KeyedTable(
            spark,
            f"{output_dir}/customers",
            to_ddl(CUSTOMER_STATE_SCHEMA),
            ["customer_id"],
        )

    def start(self, orders: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        valid_orders = filter_valid_date_orders(orders).select(
            "customer_id", unix_date("order_date"), cents("net_order_amount")
        )
        daily_totals = (
            valid_orders.toDF("customer_id", "day", "cents")
            .mapInArrow(_preaggregate_orders, ORDER_DAYS_SCHEMA)
            .groupBy("customer_id")
            .applyInPandasWithState(
                _update_order_days_state,
                ORDER_DAYS_SCHEMA,
                ORDER_HISTORY_STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return start_foreach_batch(
            daily_totals,
            with_materialized_batch(self.apply_batch),
            f"{self.folder}/checkpoints/customers",
            **trigger,
        )

    def apply_batch(self, daily_totals: DataFrame, batch_id: int) -> None:
        """Idempotently upsert order statistics for a micro-batch's customers, given their full daily history."""
        order_days = daily_totals.selectExpr(
            "customer_id",
            "date_from_unix_date(day) AS order_date",
            "cents / 100 AS net_order_amount",
        )
        self.customers.upsert(batch_id, build_customer_state(order_days))

    def habits(self) -> DataFrame:
        """Read the stored customer statistics without the ``days`` history column."""
        return self.customers.read().drop("days")


def _preaggregate_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum order amounts by customer and day before the shuffle, to reduce skew from high-volume customers."""
    for batch in batches:
        subtotals = (
            pa.table(batch)
            .group_by(["customer_id", "day"], use_threads=False)
            .aggregate([("cents", "sum")])
        )
        yield from subtotals.rename_columns({"cents_sum": "cents"}).to_batches()


def _update_order_days_state(
    key: tuple[int], frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge subtotals into a customer's daily totals in state, and emit the full history."""
    daily_totals = Counter(dict(zip(*state.get)) if state.exists else {})
    for pdf in frames:
        for day, amount in zip(pdf["day"].tolist(), pdf["cents"].tolist()):
            daily_totals[day] += amount
    state.update((list(daily_totals), list(daily_totals.values())))
    yield pd.DataFrame(
        {
            "customer_id": key[0],
            "day": list(daily_totals),
            "cents": list(daily_totals.values()),
        }
    )
