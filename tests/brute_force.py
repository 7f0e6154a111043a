"""Brute-force reference implementations used to verify the Spark metrics."""

import math
import statistics
from pathlib import Path

import pandas as pd


def tolerant_jaccard(true_flags, predicted_flags, tolerance: int = 1) -> float:
    unmatched_true_days = [day for day, flag in enumerate(true_flags) if flag]
    unmatched_predictions = 0
    for predicted_day in (day for day, flag in enumerate(predicted_flags) if flag):
        candidates = [
            day for day in unmatched_true_days if abs(day - predicted_day) <= tolerance
        ]
        if candidates:
            unmatched_true_days.remove(candidates[0])
        else:
            unmatched_predictions += 1
    union_size = sum(true_flags) + unmatched_predictions
    return (
        (sum(true_flags) - len(unmatched_true_days)) / union_size if union_size else 1.0
    )


def top_k(scores, k: int) -> list[int]:
    top_days = sorted(
        range(len(scores)), key=lambda day: (scores[day], day), reverse=True
    )[:k]
    return [int(day in top_days) for day in range(len(scores))]


def average_precision(labels, scores) -> float:
    precisions = []
    for threshold in (score for score, label in zip(scores, labels) if label):
        retrieved_labels = [
            label for score, label in zip(scores, labels) if score >= threshold
        ]
        precisions.append(sum(retrieved_labels) / len(retrieved_labels))
    return sum(precisions) / len(precisions)


def ndcg(labels, scores) -> float:
    ranked_scores = sorted(scores, reverse=True)
    discounts = [1 / math.log2(rank + 2) for rank in range(len(scores))]
    positive_scores = [score for score, label in zip(scores, labels) if label]
    tied_discounts = (
        [
            discount
            for discount, other in zip(discounts, ranked_scores)
            if other == score
        ]
        for score in positive_scores
    )
    return sum(map(statistics.fmean, tied_discounts)) / sum(
        discounts[: len(positive_scores)]
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = int((labels == 1).sum())
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def rank_correlation(x: pd.Series, y: pd.Series) -> float:
    return x.rank().corr(y.rank())


def list_versions(folder: Path) -> list[Path]:
    """List the committed versions of an output, oldest first."""
    return sorted(marker.parent for marker in Path(folder).glob("version-*/_SUCCESS"))


def read_output_csv(folder: Path, version: int = -1) -> pd.DataFrame:
    """Read a CSV output as an external consumer would: part files in name order, with no NA conversion."""
    parts = [
        pd.read_csv(part, keep_default_na=False)
        for part in sorted(list_versions(folder)[version].glob("part-*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)
