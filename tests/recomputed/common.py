"""Date and statistics helpers shared by the reference implementations."""

from datetime import timedelta

import numpy as np
import pandas as pd

PAIR_KEY = ["customer_id", "item_name"]
SERIES_KEY = ["warehouse_id", "item_name"]
ROUTE_KEY = [*PAIR_KEY, "warehouse_id"]


def days(count: int) -> timedelta:
    return timedelta(days=int(count))


def dates_between(start_date, end_date) -> list:
    return [
        start_date + days(offset) for offset in range((end_date - start_date).days + 1)
    ]


def over(numerator, denominator, default=np.nan):
    """Return the ratio if the denominator is positive, otherwise ``default``."""
    return numerator / denominator if denominator > 0 else default


def pearson(x, y, least: int = 2) -> float:
    pairs = np.array([x, y], float)
    pairs = pairs[:, ~np.isnan(pairs).any(axis=0)]
    return (
        np.corrcoef(pairs)[0, 1].round(9)
        if pairs.shape[1] >= least and np.ptp(pairs, axis=1).all()
        else np.nan
    )


def compute_summary_stats(values: pd.Series) -> dict:
    non_null = values.dropna().astype(float)
    stat_names = [
        "value_count",
        "mean",
        "std",
        "minimum",
        "p25",
        "p50",
        "p75",
        "maximum",
    ]
    return dict(zip(stat_names, non_null.describe())) | {
        "zero_share": (non_null == 0).mean()
    }


def compute_class_metrics(actual: pd.Series, predicted: pd.Series, label) -> dict:
    support = (actual == label).sum()
    predicted_positives = (predicted == label).sum()
    true_positives = ((actual == label) & (predicted == label)).sum()
    metrics = {
        "precision": over(true_positives, predicted_positives, 0),
        "recall": over(true_positives, support, 0),
    }
    metrics["f1"] = over(2 * true_positives, support + predicted_positives, 0)
    return {
        "support": support,
        "called": predicted_positives,
        "hits": true_positives,
        "accuracy": (actual == predicted).mean(),
    } | metrics


def add_row_number(df: pd.DataFrame, column: str) -> pd.DataFrame:
    return df.assign(**{column: range(1, len(df) + 1)})
