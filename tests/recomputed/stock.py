"""Reference backtests of the planner's quantity forecasts."""

import pandas as pd

from tests.recomputed.common import SERIES_KEY, add_row_number, over

QUANTITY_COLUMNS = [
    f"{name}_quantity" for name in ("actual", "predicted", "useful", "excess", "missed")
]
BUCKET_UPPER_BOUNDS = {
    "0": 0,
    "1-10": 10,
    "11-50": 50,
    "51-100": 100,
    "101-500": 500,
    "501-1000": 1000,
    "1000+": float("inf"),
}


def forecast_alignment(table):
    forecasts = table("planner_quantities")
    actuals = table("series_baselines")
    join_keys = [*SERIES_KEY, "as_of_date"]
    clipped_df = forecasts.assign(
        predicted_quantity=forecasts.planned_quantity.clip(lower=0)
    )
    df = actuals.merge(
        clipped_df.groupby(join_keys, as_index=False).predicted_quantity.sum(),
        how="outer",
    ).fillna(0)
    df = df[df.as_of_date.isin(set(forecasts.as_of_date) & set(actuals.as_of_date))]
    actual = df.actual_quantity
    predicted = df.predicted_quantity
    fulfilled = actual.clip(upper=predicted)
    excess = (predicted - actual).clip(lower=0)
    positive_demand = actual.where(actual > 0)
    return df.assign(
        useful_quantity=fulfilled,
        excess_quantity=excess,
        missed_quantity=actual - fulfilled,
        abs_error=(predicted - actual).abs(),
        fill_rate=fulfilled / positive_demand,
        overstock_ratio=excess / positive_demand,
        relative_error=(predicted - actual).abs() / positive_demand,
        excess_share=excess / predicted.where(predicted > 0),
    )


def _compute_pooled_metrics(df: pd.DataFrame) -> dict:
    actual, predicted, fulfilled, excess, missed = totals = df[QUANTITY_COLUMNS].sum()
    metrics = totals.to_dict() | {
        "row_count": len(df),
        "model_mae": df.abs_error.mean(),
    }
    metrics |= {
        "vfr": over(fulfilled, actual),
        "osr": over(excess, actual),
        "bias": over(predicted - actual, actual),
    }
    metrics |= {
        "miss_rate": over(missed, actual),
        "excess_share": over(excess, predicted),
    }
    for baseline in ("persistence", "historical_mean"):
        baseline_errors = (df[f"{baseline}_baseline"] - df.actual_quantity).abs()
        metrics[f"{baseline}_mae"] = baseline_errors.mean()
        metrics[f"mase_{baseline}"] = over(df.abs_error.sum(), baseline_errors.sum())
        metrics[f"wins_{baseline}_percent"] = (
            100 * (baseline_errors - df.abs_error > 1e-9).mean()
        )
    return (
        metrics
        | df[["fill_rate", "relative_error", "overstock_ratio"]]
        .mean()
        .add_prefix("mean_")
        .to_dict()
    )


def inventory_metrics(table):
    return [_compute_pooled_metrics(table("forecast_alignment"))]


def daily_inventory_metrics(table):
    for date, group in table("forecast_alignment").groupby("as_of_date"):
        if group.actual_quantity.sum() > 0:
            yield {
                "as_of_date": date,
                "series_count": len(group),
            } | _compute_pooled_metrics(group)


def stock_scorecard(table):
    for level, group_columns in {
        "series": SERIES_KEY,
        "item": ["item_name"],
        "warehouse": ["warehouse_id"],
    }.items():
        for key, group in table("forecast_alignment").groupby(group_columns):
            yield {"level": level, "days_present": group.as_of_date.nunique()} | dict(
                zip(group_columns, key)
            ) | _compute_pooled_metrics(group)


def bucket_scorecard(table):
    remaining_df = table("forecast_alignment")
    for bucket_order, (bucket, upper_bound) in enumerate(
        BUCKET_UPPER_BOUNDS.items(), start=1
    ):
        bucket_df = remaining_df[remaining_df.actual_quantity <= upper_bound]
        remaining_df = remaining_df[remaining_df.actual_quantity > upper_bound]
        if len(bucket_df):
            stats = {
                "median_actual": bucket_df.actual_quantity.median(),
                "mean_actual": bucket_df.actual_quantity.mean(),
            }
            stats |= {
                "mean_prediction": bucket_df.predicted_quantity.mean(),
                "mae": bucket_df.abs_error.mean(),
            }
            yield {
                "bucket": bucket,
                "bucket_order": bucket_order,
            } | stats | _compute_pooled_metrics(bucket_df)


def _sort_descending(df: pd.DataFrame, metric: str) -> pd.DataFrame:
    return df.sort_values(
        [metric, *SERIES_KEY], ascending=[False, True, True], ignore_index=True
    )


def zero_demand_report(table):
    df = table("forecast_alignment")
    zero_demand_forecasts = (
        df[df.actual_quantity == 0].groupby(SERIES_KEY).predicted_quantity
    )
    report = _sort_descending(
        zero_demand_forecasts.agg(
            zero_dates="size", predicted_quantity="sum"
        ).reset_index(),
        "predicted_quantity",
    )
    return report.assign(
        row_share=report.zero_dates / len(df),
        excess_share=report.predicted_quantity / df.excess_quantity.sum(),
        among_worst=report.index < 20,
    )


def worst_stock_offenders(table):
    scorecard = table("stock_scorecard")
    for level in ("series", "item"):
        for metric in ("missed", "excess"):
            level_df = scorecard[scorecard.level == level].assign(
                measure=metric, quantity=scorecard[f"{metric}_quantity"]
            )
            yield from add_row_number(
                _sort_descending(level_df, "quantity")[:20], "offender_rank"
            ).to_dict("records")


def missed_series_history(table):
    top_missed_df = table("worst_stock_offenders").query(
        "level == 'series' and measure == 'missed' and offender_rank <= 4"
    )
    return table("forecast_alignment").merge(top_missed_df[SERIES_KEY])


def pair_forecast_errors(table):
    labelled_df = (
        table("planner_quantities")
        .dropna(subset="planned_quantity")
        .merge(table("pair_labels"))
    )
    for scope, group in [("all", labelled_df), *labelled_df.groupby("warehouse_id")]:
        errors = group.planned_quantity.clip(lower=0) - group.quantity_next14d
        r2 = 1 - over((errors**2).mean(), group.quantity_next14d.var(ddof=0))
        metrics = {"mae": errors.abs().mean(), "rmse": (errors**2).mean() ** 0.5}
        yield {"scope": str(scope), "row_count": len(group), "r2": r2} | metrics


def prediction_collapse(table):
    predictions = table("planner_quantities").planned_quantity.dropna()
    counts = (
        predictions.groupby(predictions.round(3).rename("rounded_value"))
        .size()
        .reset_index(name="row_count")
    )
    top_values = add_row_number(
        counts.sort_values("row_count", ascending=False, kind="stable")[:30],
        "value_rank",
    )
    return top_values.assign(
        share=top_values.row_count / len(predictions),
        distinct_predictions=predictions.nunique(),
    )
