"""Reference aggregates, features and leading indicators for warehouse-item time series."""

from itertools import permutations

import numpy as np
import pandas as pd

from tests.recomputed.common import (
    SERIES_KEY,
    dates_between,
    days,
    add_row_number,
    over,
    pearson,
    compute_summary_stats,
)


def _sum_by_day(
    purchases: pd.DataFrame, dates: list, column: str = "quantity"
) -> np.ndarray:
    return (
        purchases.groupby("order_date")[column]
        .sum()
        .reindex(dates, fill_value=0)
        .to_numpy()
    )


def _rolling_7d_sum(daily: np.ndarray) -> np.ndarray:
    return np.array([daily[: i + 1][-7:].sum() for i in range(len(daily))])


def _compute_demand_features(purchases: pd.DataFrame, end_date):
    """Yield the daily features of one series for all feature tables, from its first date through ``end_date``."""
    dates = dates_between(purchases.order_date.min(), end_date)
    daily = _sum_by_day(purchases, dates)
    customers_by_date = purchases.groupby("order_date").customer_id.agg(set).to_dict()
    daily_customers = [customers_by_date.get(date, set()) for date in dates]
    for i, date in enumerate(dates):
        history = daily[:i]
        days_since_purchase = i - np.flatnonzero(daily[:i] > 0)
        row = {"as_of_date": date, "weekday": date.weekday()}
        row["days_since_last_purchase"] = min(days_since_purchase, default=None)
        row["days_since_first_purchase"] = max(days_since_purchase, default=None)
        for n, name in ((1, "yesterday"), (7, "7_days_ago"), (14, "14_days_ago")):
            row[f"quantity_{name}"] = history[-n] if i >= n else 0
        for n in (7, 14, 30):
            row |= {
                f"quantity_last{n}d": history[-n:].sum(),
                f"purchase_days_last{n}d": (days_since_purchase <= n).sum(),
            }
            row[f"max_daily_quantity_last{n}d"] = max(history[-n:], default=0)
            row[f"std_last{n}d"] = row[f"std_daily_quantity_last{n}d"] = (
                history[-n:].std(ddof=1) if i > 1 else 0
            )
            customer_count, prev_customer_count = (
                len(set().union(*window))
                for window in (
                    daily_customers[:i][-n:],
                    daily_customers[:i][-2 * n : -n],
                )
            )
            row[f"unique_customers_last{n}d"] = customer_count
            row[f"unique_customers_growth_{n}_vs_prev{n}"] = customer_count / max(
                prev_customer_count, 1
            )
            row[f"growth_{n}_vs_prev{n}"] = history[-n:].sum() / max(
                history[-2 * n : -n].sum(), 1
            )
        for name, short_window, long_window in (
            ("active", 14, 30),
            ("recent", 7, 14),
            ("trend", 7, 30),
        ):
            row[f"{name}_ratio"] = history[-short_window:].sum() / max(
                history[-long_window:].sum(), 1
            )
        yield row


def series_sparsity(table):
    sizes = (
        table("series_features")
        .groupby(SERIES_KEY)
        .size()
        .sort_values(kind="stable")
        .reset_index(name="history_rows")
    )
    return sizes.assign(
        **{f"under_{n}": sizes.history_rows < n for n in (30, 60)},
        among_sparsest=sizes.index < 20,
    )


def item_demand_summary(table):
    by_item = table("series_features").groupby("item_name").quantity_last14d
    return [
        {"item_name": item} | compute_summary_stats(values) for item, values in by_item
    ]


def series_feature_correlations(table):
    df = table("series_features").merge(table("series_baselines"))
    features = sorted(set(table("series_features").columns[3:]) - {"weekday"})
    correlations = pd.DataFrame(
        {"feature": feature, "correlation": pearson(df[feature], df.actual_quantity)}
        for feature in features
    )
    return add_row_number(
        correlations.sort_values("correlation", ascending=False, kind="stable"),
        "feature_rank",
    )


def _iter_timelines(table):
    for key, series_df in (
        table("dense_series_demand").sort_values("order_date").groupby(SERIES_KEY)
    ):
        yield dict(zip(SERIES_KEY, key)), series_df.reset_index(drop=True)


def _curve(signal, demand) -> pd.Series:
    return pd.Series(
        pearson(signal[: len(signal) - lag], demand[lag:], least=10)
        for lag in range(31)
    )


def _compute_lead_lag_stats(signal, demand) -> dict:
    correlations = _curve(signal, demand)
    return {
        "best_corr": correlations.max(),
        "best_lag_days": correlations.fillna(-2).argmax(),
        **correlations.add_prefix("corr_lag"),
    }


def lead_lag_curves(table):
    for key, series_df in _iter_timelines(table):
        for lag, correlation in _curve(
            series_df.other_quantity, series_df.local_quantity
        ).items():
            yield key | {
                "lag_days": lag,
                "points": len(series_df) - lag,
                "correlation": correlation,
            }


def cross_warehouse_lead(table):
    for key, series_df in _iter_timelines(table):
        demand_df = pd.DataFrame(
            {"local": series_df.local_quantity, "other": series_df.other_quantity}
        )
        if (demand_df.nunique() > 1).all():
            totals = {
                **demand_df.sum().add_suffix("_total"),
                **(demand_df != 0).sum().add_suffix("_nonzero_days"),
            }
            yield key | totals | _compute_lead_lag_stats(
                demand_df.other, demand_df.local
            )


def warehouse_lead_matrix(table):
    active_series = [
        (key, series_df.local_quantity)
        for key, series_df in _iter_timelines(table)
        if (series_df.local_quantity != 0).sum() >= 5
    ]
    lead_lag_df = pd.DataFrame(
        {
            "source_warehouse_id": source_key["warehouse_id"],
            "destination_warehouse_id": dest_key["warehouse_id"],
        }
        | _compute_lead_lag_stats(source_demand, dest_demand)
        for (source_key, source_demand), (dest_key, dest_demand) in permutations(
            active_series, 2
        )
        if source_key["item_name"] == dest_key["item_name"]
    )
    aggregations = {
        "mean_best_corr": ("best_corr", "mean"),
        "mean_best_lag": ("best_lag_days", "mean"),
    }
    by_pair = lead_lag_df.dropna(subset="best_corr").groupby(
        list(lead_lag_df)[:2], as_index=False
    )
    return by_pair.agg(item_count=("best_corr", "size"), **aggregations)


def spike_alignment(table):
    for _, series_df in _iter_timelines(table):
        threshold = max(1000, series_df.local_7d.quantile(0.9))
        for spike_index in series_df.index[series_df.local_7d > threshold + 1e-9][:1]:
            aligned_df = series_df.assign(
                relative_day=series_df.index - spike_index,
                spike_date=series_df.order_date[spike_index],
                threshold=threshold,
            )
            yield from aligned_df[aligned_df.relative_day.abs() <= 30].to_dict(
                "records"
            )
