"""Column profiling for any DataFrame: quantiles, histograms, null counts and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.aggregates import (
    correlation,
    fraction_where,
    has_multiple_values,
)
from shelfcast.functions.numbers import null_to_zero, safe_divide
from shelfcast.operators.ranking import top_n_per_group, with_running_totals
from shelfcast.operators.tables import (
    literal_table,
    name_table,
    alias_columns,
    union_all,
)
from shelfcast.runtime import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _cumulative_value_counts(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the count (``copies``) and sum (``mass``) of each distinct value, with running totals of both.

    Nulls get a count of 0 but keep their row, so all-null groups still appear in the output.
    """
    counts_df = df.groupBy(*by, value_col).agg(
        F.count(value_col).alias("copies"), F.sum(value_col).alias("mass")
    )
    return with_running_totals(counts_df, [value_col], ["copies", "mass"], by)


def _quantile(value_col: str, probability: float) -> Column:
    """Build an aggregate over `_cumulative_value_counts` that interpolates a quantile between adjacent values."""
    position = (col("copies_overall") - 1) * probability
    lower, upper = (
        F.min(when(col("copies_so_far") > round_fn(position), col(value_col)))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null values, one row per group.

    Spark's ``percentile`` collects every distinct value of a group in one task. This function
    instead counts the values and ranks them with a distributed sort.
    """
    quantile_exprs = {
        name: _quantile(value_col, probability)
        for name, probability in quantiles.items()
    }
    return (
        _cumulative_value_counts(df, value_col, by)
        .groupBy(*by)
        .agg(*alias_columns(quantile_exprs))
    )


def describe(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample stddev, min, max, exact quartiles and share of zeros in one pass over ``df``."""
    frequency = col("copies")
    count = null_to_zero(F.sum("copies"))
    mean = try_divide("mass_overall", "copies_overall")
    sum_sq_dev = when(
        has_multiple_values(value_col),
        F.sum(frequency * F.pow(col(value_col) - mean, 2)),
    ).otherwise(0.0)
    aggregates = {
        "value_count": count,
        "mean": F.max(mean),
        "std": sqrt(safe_divide(sum_sq_dev, count - 1)),
        "minimum": F.min(value_col),
        **{
            name: _quantile(value_col, probability)
            for name, probability in QUARTILES.items()
        },
        "maximum": F.max(value_col),
        "zero_share": safe_divide(
            F.sum(when(col(value_col) == 0, frequency).otherwise(0)), count
        ),
    }
    return (
        _cumulative_value_counts(df, value_col, by)
        .groupBy(*by)
        .agg(*alias_columns(aggregates))
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 100) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins."""
    bounds = df.agg(
        *(array(F.min(name), F.max(name)).alias(name) for name in columns)
    ).first()
    mins, maxs = (
        {name: lit(bounds[name][i]).cast("double") for name in columns} for i in (0, 1)
    )

    def bin_index(name: str) -> Column:
        scaled = try_divide((col(name) - mins[name]) * bins, maxs[name] - mins[name])
        return when(
            col(name).isNotNull(), least(floor(null_to_zero(scaled)), lit(bins - 1))
        )

    def bin_edges(name: str) -> Column:
        start, end = (
            mins[name] + (col("id") + offset) * (maxs[name] - mins[name]) / bins
            for offset in (0, 1)
        )
        return struct(
            lit(name).alias("column_name"),
            start.alias("bin_start"),
            end.alias("bin_end"),
        )

    binned_df = df.select(
        *(bin_index(name).cast("int").alias(name) for name in columns)
    )
    counts_df = (
        binned_df.unpivot([], list(columns), "column_name", "bin")
        .groupBy("column_name", "bin")
        .count()
    )
    all_bins_df = (
        df.sparkSession.range(bins, numPartitions=1)
        .select(
            col("id").cast("int").alias("bin"), inline(array(*map(bin_edges, columns)))
        )
        .filter(col("bin_start").isNotNull())
    )
    return all_bins_df.join(counts_df, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        "bin_start",
        "bin_end",
        null_to_zero("count").alias("value_count"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute the row count, null count and exact distinct count of every column.

    Columns of the same type are unpivoted and counted together. This shuffles two narrow fields per
    distinct value, whereas multiple ``count_distinct`` calls would shuffle rows as wide as the table.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    value_counts_df = union_all(
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .select("column_name", col("value").isNull().alias("is_null"), "count")
        for columns in columns_by_type.values()
    )
    stats_df = value_counts_df.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("is_null"), col("count"))).alias("null_count"),
        count_if(~col("is_null")).alias("distinct_count"),
    )
    names_df = name_table(df.sparkSession, "column_name", df.columns)
    null_percent = try_divide(col("null_count") * 100, col("row_count")).alias(
        "null_percent"
    )
    return (
        names_df.join(stats_df, "column_name", "left")
        .fillna(0)
        .select(
            "column_name", "row_count", "null_count", null_percent, "distinct_count"
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass, with one row per ordered pair of columns."""

    def build_cell(col_a: str, col_b: str) -> Column:
        x, y = (col(name) for name in sorted((col_a, col_b)))
        return struct(
            lit(col_a).alias("column_a"),
            lit(col_b).alias("column_b"),
            count_if(x.isNotNull() & y.isNotNull()).alias("row_count"),
            correlation(x, y).alias("correlation"),
        )

    cells = array(*(build_cell(col_a, col_b) for col_a in columns for col_b in columns))
    return df.agg(cells.alias("cells")).select(inline("cells"))


def feature_summary(
    df: DataFrame,
    features: Sequence[str],
    extra_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Aggregate over ``value`` and ``extra_cols``, returning one row per feature even if ``df`` is empty."""
    values = posexplode(array(*features).cast("array<double>")).alias(
        "position", "value"
    )
    summary_df = (
        df.select(*extra_cols, values)
        .groupBy("position")
        .agg(*alias_columns(aggregates))
    )
    names_df = literal_table(
        df.sparkSession, ["position", "feature"], enumerate(features)
    )
    return names_df.join(summary_df, "position", "left").drop("position")


def rank_by_correlation(
    df: DataFrame, features: Sequence[str], target_col: str
) -> DataFrame:
    """Rank features by descending signed correlation with ``target_col``, nulls last."""
    pearson = correlation(col("value"), col(target_col))
    summary_df = feature_summary(df, features, [target_col], correlation=pearson)
    return top_n_per_group(
        summary_df,
        [desc_nulls_last("correlation"), "feature"],
        len(features),
        "feature_rank",
    )


def class_profile(
    df: DataFrame, features: Sequence[str], label_col: str, target_col: str
) -> DataFrame:
    """Compute each feature's null share, mean per class, and correlation with ``target_col`` on positive rows."""
    value = col("value")
    is_positive = col(label_col) == 1
    return feature_summary(
        df,
        features,
        [label_col, target_col],
        null_share=fraction_where(value.isNull()),
        mean_without_purchase=avg(when(~is_positive, value)),
        mean_with_purchase=avg(when(is_positive, value)),
        correlation=correlation(value, when(is_positive, col(target_col))),
    )


def label_distribution(
    df: DataFrame, label_cols: Sequence[str], quantity_col: str
) -> DataFrame:
    """Compute the frequency and the mean and max quantity for each value of a few categorical labels."""
    grouped_df = df.groupBy(*label_cols).agg(
        F.count("*").alias("row_count"),
        F.sum(quantity_col).alias("total"),
        F.max(quantity_col).alias("largest"),
    )
    stringified_df = grouped_df.withColumns(
        {name: coalesce(col(name).cast("string"), lit("none")) for name in label_cols}
    )
    counts_df = (
        stringified_df.unpivot(
            ["row_count", "total", "largest"],
            list(label_cols),
            "label_name",
            "label_value",
        )
        .groupBy("label_name", "label_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            (F.sum("total") / F.sum("row_count")).alias("mean_quantity"),
            F.max("largest").alias("max_quantity"),
        )
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("label_name"))
    return counts_df.select(
        "label_name",
        "label_value",
        "row_count",
        share.alias("share"),
        "mean_quantity",
        "max_quantity",
    )


def most_frequent_values(
    df: DataFrame, value_col: str, decimals: int = 3, n: int = 30
) -> DataFrame:
    """Return the ``n`` most frequent values after rounding, with the distinct count before rounding."""
    rounded_df = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(value_col)
        .count()
        .groupBy((bround(value_col, decimals) + 0.0).alias("rounded_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_values"))
    )
    total_count, distinct_count = rounded_df.agg(
        F.sum("row_count"), F.sum("distinct_values")
    ).first()
    return top_n_per_group(
        rounded_df, [desc("row_count"), "rounded_value"], n, "value_rank"
    ).select(
        "value_rank",
        "rounded_value",
        "row_count",
        (col("row_count") / lit(total_count)).alias("share"),
        lit(distinct_count).cast("long").alias("distinct_predictions"),
    )


def count_violations(
    df: DataFrame, checks: Mapping[str, Column], keys: Sequence[str]
) -> DataFrame:
    """Count the failing rows and their distinct keys for each check, in one pass.

    Keys are nulled out on passing rows, so map-side aggregation reduces valid data to one row per task.
    """
    flagged_df = df.select(
        *keys, *(is_violation.alias(name) for name, is_violation in checks.items())
    )
    has_violation = greatest(lit(False), *checks)
    per_key_df = flagged_df.groupBy(
        *(when(has_violation, col(key)).alias(key) for key in keys)
    ).agg(
        F.count("*").alias("row_count"),
        *(count_if(name).alias(name) for name in checks),
    )
    results = (
        struct(
            lit(name).alias("check_name"),
            null_to_zero(F.sum("row_count")).alias("rows_checked"),
            null_to_zero(F.sum(name)).alias("violations"),
            count_if(col(name) > 0).alias("keys_affected"),
        )
        for name in checks
    )
    return per_key_df.agg(array(*results).alias("results")).select(inline("results"))
