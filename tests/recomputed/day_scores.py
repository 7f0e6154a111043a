"""Reference implementations for evaluating the planner's day scores."""

from itertools import product

import numpy as np
import pandas as pd

from tests.brute_force import tolerant_jaccard, top_k
from tests.recomputed.common import compute_class_metrics, days, over


def _load_labelled_scores(table) -> pd.DataFrame:
    df = table("planner_day_scores").dropna(subset=["expected_orders", "day_scores"])
    df = df[
        [len(scores) == 14 and not np.isnan(scores).any() for scores in df.day_scores]
    ]
    order_counts = df.expected_orders.round().clip(0, 14).astype(int)
    return df.assign(
        order_count=order_counts,
        predicted_days=list(map(top_k, df.day_scores, order_counts)),
    )


def _compute_tolerant_metrics(actual: np.ndarray, predicted: np.ndarray) -> dict:
    return {
        "tolerant_jaccard": np.mean(list(map(tolerant_jaccard, actual, predicted))),
        "flagged_days": predicted.sum(),
    }


def _flag_best_trial(trials: list[dict], metric: str) -> list[dict]:
    best = max(trials, key=lambda trial: round(trial[metric], 9))
    return [trial | {"is_best": trial is best} for trial in trials]


def top_k_order_days(table):
    return _load_labelled_scores(table)
