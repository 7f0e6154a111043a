"""Streaming state for pair features, and the logic that updates it with new purchases.

A pair's state is bounded in size regardless of message volume. It holds running totals, the purchase
days that are within the longest trailing window or still open, and a count for each warehouse used.
"""

from __future__ import annotations

import bisect
import json
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    explode,
    from_json,
    inline,
    lit,
    map_values,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from shelfcast.functions.arrow import register_pickle_by_value
from shelfcast.operators.pairs import PAIR_FEATURES, USUAL_WAREHOUSE_COL
from shelfcast.terms import PAIR_KEY, TRAILING_DAYS

MILLIS_PER_DAY = 86_400_000
SUBTOTAL_COLUMNS = ("day", "item_name", "quantity")
ID_COLUMNS = ("customer_id", "order_id", "warehouse_id")

# State per customer bucket and item shard. Both strings are JSON, keyed by customer: ``open_days`` holds item
# totals per open day, and ``closed_days`` the count of finalized purchase days and each item's `PAIR_STATE_SCHEMA`.
SHARD_STATE_SCHEMA = "first_open_day int, open_days string, closed_days string"
# ``visit`` is the ordinal of the pair's last purchase day among all of the customer's purchase days.
PAIR_STATE_SCHEMA = (
    "struct<purchases int, first_day int, last_day int, visit int, last_quantity double, last_warehouse bigint, "
    "total double, largest double, recent_days array<int>, recent_quantities array<double>, "
    "tallies map<string, struct<times int, last_day int, warehouse_id bigint>>>"
)
INITIAL_PAIR_STATE = {
    "purchases": 0,
    "total": 0.0,
    "largest": 0.0,
    "recent_days": [],
    "recent_quantities": [],
    "tallies": {},
}
# Emitted per pair when days are finalized. ``closing`` is JSON with the state for each interval of as-of dates.
FINALIZED_ROWS_SCHEMA = "customer_id bigint, closing string"
FINALIZED_ITEM_SCHEMA = (
    "item_name string, earlier_visits int, visits array<int>, "
    f"stretches array<struct<from_day int, to_day int, state {PAIR_STATE_SCHEMA}>>"
)

MEAN_GAP_EXPR = "try_divide(state.last_day - state.first_day, state.purchases - 1)"
FEATURE_EXPRS = {
    "purchase_day_count_of_this_item": "state.purchases",
    "days_since_last_order_of_this_item": "day - state.last_day",
    "days_since_first_order_of_this_item": "day - state.first_day",
    "last_quantity_of_this_item": "state.last_quantity",
    "mean_quantity_of_this_item_till_now": "state.total / state.purchases",
    "total_quantity_of_this_item_till_now": "state.total",
    "max_quantity_of_this_item": "state.largest",
    **{
        f"item_quantity_last{n}d": f"aggregate(recent, 0d, (q, p) -> q + if(p.day >= day - {n}, p.quantity, 0))"
        for n in TRAILING_DAYS
    },
    "avg_days_between_item_orders": MEAN_GAP_EXPR,
    "stop_ratio": f"try_divide(day - state.last_day, {MEAN_GAP_EXPR})",
    "orders_since_last_purchase_of_item": "earlier_visits + size(filter(visits, v -> v < day)) - state.visit",
    USUAL_WAREHOUSE_COL: "usual_warehouse",
    "last_warehouse_of_this_item": "state.last_warehouse",
}

register_pickle_by_value(__name__)


def preaggregate_by_shard(messages_df: DataFrame, num_shards: int) -> DataFrame:
    """Pre-aggregate messages by pair and ``day`` within each task, tagging each sum with its item shard (``lane``).

    Each of the customer's shards also gets a marker row with a null item, which signals that the customer
    made a purchase that day. Aggregating map-side reduces a high-volume customer's rows before the shuffle.
    """
    shard = pmod(xxhash64("item_name"), lit(num_shards)).alias("lane")
    sharded_df = messages_df.fillna({"quantity": 0.0}).select(
        "noon", shard, *SUBTOTAL_COLUMNS, *ID_COLUMNS
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        visit_key = ["customer_id", "noon", "day"]
        aggregations = {"quantity": "sum", "order_id": "last", "warehouse_id": "last"}
        for batch in batches:
            lines = pa.table(batch).sort_by(
                [("order_id", "ascending"), ("warehouse_id", "ascending")]
            )
            subtotals = lines.group_by(
                [*visit_key, "lane", "item_name"], use_threads=False
            ).aggregate(list(aggregations.items()))
            subtotals = subtotals.rename_columns(
                {f"{name}_{func}": name for name, func in aggregations.items()}
            )
            visits = subtotals.group_by(visit_key, use_threads=False).aggregate([])
            indices, shard_ids = np.divmod(
                np.arange(len(visits) * num_shards), num_shards
            )
            placeholders = {name: np.zeros_like(indices) for name in aggregations} | {
                "item_name": pa.nulls(len(indices))
            }
            markers = pa.table(
                {name: visits[name].take(indices) for name in visit_key}
                | {"lane": shard_ids}
                | placeholders
            )
            for table in (subtotals, markers):
                yield from table.select(batch.column_names).cast(
                    batch.schema
                ).to_batches()

    return sharded_df.mapInArrow(aggregate_batches, sharded_df.schema)


def group_by_state_key(subtotals_df: DataFrame, num_buckets: int) -> GroupedData:
    """Group the output of `preaggregate_by_shard` by state key: customer bucket and item shard.

    Customers share keys because the per-key overhead exceeds the cost of processing a customer.
    IDs are cast to strings because a single null would make pandas convert the column to doubles.
    """
    bucket = (
        pmod(xxhash64("customer_id"), lit(num_buckets))
        .cast("int")
        .alias("customer_group")
    )
    id_cols = (col(name).cast("string") for name in ID_COLUMNS)
    return subtotals_df.select(
        bucket, "lane", "noon", *SUBTOTAL_COLUMNS, *id_cols
    ).groupBy("customer_group", "lane")


def close_days(
    key: tuple[int, int], frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new subtotals into a shard's state and emit `FINALIZED_ROWS_SCHEMA` rows for days behind the watermark."""
    watermark_day = state.getCurrentWatermarkMs() // MILLIS_PER_DAY
    prev_watermark_day, open_days, closed_days = (
        state.get if state.exists else (watermark_day, "[]", "[]")
    )
    open_days = {customer: dict(days) for customer, days in json.loads(open_days)}
    for pdf in frames:
        ids = (
            [
                int(value) if isinstance(value, str) else math.nan
                for value in pdf[name].tolist()
            ]
            for name in ID_COLUMNS
        )
        for day, item, quantity, customer, *order in zip(
            *(pdf[name].tolist() for name in SUBTOTAL_COLUMNS), *ids
        ):
            if day >= watermark_day:
                item_totals = open_days.setdefault(
                    None if math.isnan(customer) else customer, {}
                ).setdefault(day, {})
                if isinstance(item, str):
                    running_total, last_order = item_totals.get(item, (0.0, order))
                    item_totals[item] = running_total + quantity, max(last_order, order)

    finalized_rows = []
    if watermark_day > prev_watermark_day:
        history = dict(json.loads(closed_days))
        for customer in history | open_days:
            (visit_count, item_states), days = history.get(
                customer, (0, {})
            ), open_days.get(customer, {})
            ready_days = {
                day: days.pop(day) for day in sorted(days) if day < watermark_day
            }
            finalized_rows += (
                (customer, payload)
                for payload in _finalize_days(
                    item_states,
                    visit_count,
                    ready_days,
                    prev_watermark_day,
                    watermark_day,
                )
            )
            history[customer] = visit_count + len(ready_days), item_states
        closed_days = json.dumps(list(history.items()))

    remaining_open_days = [
        (customer, list(days.items())) for customer, days in open_days.items() if days
    ]
    state.update((watermark_day, json.dumps(remaining_open_days), closed_days))
    state.setTimeoutTimestamp((watermark_day + 1) * MILLIS_PER_DAY - 1)
    if finalized_rows:
        yield pd.DataFrame(
            finalized_rows, columns=["customer_id", "closing"], dtype=object
        )


def build_pair_features(finalized_df: DataFrame) -> DataFrame:
    """Compute `PAIR_FEATURES` for every as-of date covered by the `FINALIZED_ROWS_SCHEMA` rows."""
    pairs_df = finalized_df.select(
        "customer_id", inline(array(from_json("closing", FINALIZED_ITEM_SCHEMA)))
    )
    recent_purchases = arrays_zip(
        col("state.recent_days").alias("day"),
        col("state.recent_quantities").alias("quantity"),
    )
    usual_warehouse = array_max(map_values("state.tallies"))["warehouse_id"]
    intervals_df = pairs_df.select("*", inline("stretches")).withColumns(
        {"recent": recent_purchases, "usual_warehouse": usual_warehouse}
    )
    daily_df = intervals_df.withColumn("day", explode(sequence("from_day", "to_day")))
    feature_exprs = (f"{FEATURE_EXPRS[name]} AS {name}" for name in PAIR_FEATURES)
    return daily_df.selectExpr(
        *PAIR_KEY, "date_from_unix_date(day) AS as_of_date", *feature_exprs
    )


def _finalize_days(
    item_states: dict,
    visit_count: int,
    ready_days: dict,
    prev_watermark_day: int,
    watermark_day: int,
) -> Iterator[str]:
    """Apply a customer's ``ready_days`` to ``item_states`` in place and yield `FINALIZED_ITEM_SCHEMA` JSON per item."""
    changes = {
        item: [(prev_watermark_day + 1, item_state)]
        for item, item_state in item_states.items()
    }
    for visit_number, (day, item_totals) in enumerate(
        ready_days.items(), start=visit_count + 1
    ):
        for item, (quantity, (_, warehouse)) in item_totals.items():
            item_states[item] = _apply_purchase_day(
                item_states.get(item, INITIAL_PAIR_STATE),
                day,
                visit_number,
                quantity,
                warehouse,
            )
            changes.setdefault(item, []).append((day + 1, item_states[item]))
    for item, item_changes in changes.items():
        payload = {
            "item_name": item,
            "earlier_visits": visit_count,
            "visits": list(ready_days),
        }
        yield json.dumps(
            payload
            | {"stretches": _build_validity_intervals(item_changes, watermark_day)}
        )


def _apply_purchase_day(
    state: dict, day: int, visit_number: int, quantity: float, warehouse: int
) -> dict:
    """Return the pair state after a purchase day. The maximum entry in ``tallies`` identifies the usual warehouse."""
    warehouse_purchases = (
        state["tallies"].get(str(warehouse), {"times": 0})["times"] + 1
    )
    num_expired = bisect.bisect_right(state["recent_days"], day - max(TRAILING_DAYS))
    return {
        "purchases": state["purchases"] + 1,
        "first_day": state.get("first_day", day),
        "last_day": day,
        "visit": visit_number,
        "last_quantity": quantity,
        "last_warehouse": warehouse,
        "total": state["total"] + quantity,
        "largest": max(state["largest"], quantity),
        "recent_days": [*state["recent_days"][num_expired:], day],
        "recent_quantities": [*state["recent_quantities"][num_expired:], quantity],
        "tallies": state["tallies"]
        | {
            str(warehouse): {
                "times": warehouse_purchases,
                "last_day": day,
                "warehouse_id": warehouse,
            }
        },
    }


def _build_validity_intervals(
    changes: Sequence[tuple[int, dict]], last_day: int
) -> list[dict]:
    """Convert (effective day, state) changes into inclusive validity intervals."""
    end_days = [*(day - 1 for day, _ in changes[1:]), last_day]
    return [
        {"from_day": day, "to_day": end, "state": state}
        for (day, state), end in zip(changes, end_days)
        if day <= end
    ]
