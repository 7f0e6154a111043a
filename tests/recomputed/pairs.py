"""Reference implementations of the customer-item pair and route tables."""

import math

import pandas as pd

from tests.recomputed.common import (
    PAIR_KEY,
    ROUTE_KEY,
    compute_class_metrics,
    days,
    add_row_number,
    pearson,
    compute_summary_stats,
)


def _load_labelled_features(table) -> pd.DataFrame:
    return table("pair_features").merge(table("pair_labels"))


def pair_feature_invariants(table):
    df = table("pair_features")
    checks = {
        "negative_recency": "days_since_last_order_of_this_item < 0",
        "negative_age": "days_since_first_order_of_this_item < 0",
        "no_purchase_days": "purchase_day_count_of_this_item == 0",
        "last_above_total": "last_quantity_of_this_item > total_quantity_of_this_item_till_now + 1e-9",
        "week_above_fortnight": "item_quantity_last7d > item_quantity_last14d + 1e-9",
        "fortnight_above_month": "item_quantity_last14d > item_quantity_last30d + 1e-9",
    }
    for name, condition in checks.items():
        violations = df.query(condition)
        counts = {
            "violations": len(violations),
            "pairs_affected": len(violations.drop_duplicates(PAIR_KEY)),
        }
        yield {"check_name": name, "rows_checked": len(df)} | counts


def pair_feature_profile(table):
    df = _load_labelled_features(table)
    negative_df, positive_df = (
        df[df.will_purchase_next14d == label] for label in (0, 1)
    )
    for feature in table("pair_features").columns[3:-2]:
        means = {
            "mean_without_purchase": negative_df[feature].mean(),
            "mean_with_purchase": positive_df[feature].mean(),
        }
        correlation = pearson(positive_df[feature], positive_df.quantity_next14d)
        yield {
            "feature": feature,
            "null_share": df[feature].isna().mean(),
            "correlation": correlation,
        } | means


def pair_class_summary(table):
    for label, group in _load_labelled_features(table).groupby("will_purchase_next14d"):
        for column in (
            "quantity_next14d",
            "purchase_day_count_of_this_item",
            "stop_ratio",
        ):
            yield {
                "column_name": column,
                "will_purchase_next14d": label,
            } | compute_summary_stats(group[column])


def pair_label_distribution(table):
    df = table("pair_labels")
    for column in ("will_purchase_next14d", "mode_warehouse_next14d"):
        for value, quantities in df.groupby(column, dropna=False).quantity_next14d:
            label = {
                "label_name": column,
                "label_value": "none" if pd.isna(value) else str(int(value)),
            }
            quantity_stats = {
                "mean_quantity": quantities.mean(),
                "max_quantity": quantities.max(),
            }
            yield label | quantity_stats | {
                "row_count": len(quantities),
                "share": len(quantities) / len(df),
            }


def _split_by_date(df: pd.DataFrame, nested: bool = False) -> dict[str, pd.DataFrame]:
    dates = sorted(set(df.as_of_date))
    val_end = int(0.85 * len(dates))
    train_end = int(0.85 * val_end if nested else 0.7 * len(dates))
    splits = {
        "train": dates[:train_end],
        "validation": dates[train_end:val_end],
        "test": dates[val_end:],
    }
    return {
        split: df[df.as_of_date.isin(split_dates)]
        for split, split_dates in splits.items()
    }


def temporal_split(table):
    for scheme in ("70_15_15", "nested_85"):
        for split, split_df in _split_by_date(
            table("pair_labels"), scheme == "nested_85"
        ).items():
            date_stats = split_df.as_of_date.agg(
                first_date="min",
                last_date="max",
                date_count="nunique",
                row_count="size",
            )
            yield {
                "scheme": scheme,
                "part": split,
                "positive_rate": split_df.will_purchase_next14d.mean(),
                **date_stats,
            }


def warehouse_rule_accuracy(table):
    splits = _split_by_date(
        _load_labelled_features(table).query("quantity_next14d > 0")
    )
    for split in ("validation", "test"):
        actual, predicted = (
            splits[split].mode_warehouse_next14d,
            splits[split].general_warehouse_of_this_item_till_now,
        )
        metrics = pd.DataFrame(
            compute_class_metrics(actual, predicted, w) | {"warehouse_id": w}
            for w in {*actual, *predicted}
        )
        yield from metrics.assign(
            part=split, predicted_rows=metrics.called, macro_f1=metrics.f1.mean()
        ).to_dict("records")


def ordered_holdout(table):
    df = add_row_number(
        table("price_demand_features").sort_values([*ROUTE_KEY, "order_date"]),
        "row_position",
    )
    holdout_size = math.ceil(len(df) / 5)
    return df.assign(
        part=["train"] * (len(df) - holdout_size) + ["holdout"] * holdout_size
    )
