"""Jobs that profile the raw exports before cleaning and modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from shelfcast.operators import cleaning, profiling
from shelfcast.operators.tables import name_table, unpivot_columns, union_all
from shelfcast.sources.readers import Source, read_table
from shelfcast.sources.schemas import ORDER_AMOUNT_COLUMNS


def _read_order_amounts(
    spark: SparkSession, data: Source, *extra_cols: str
) -> DataFrame:
    return read_table(spark, data, "order_headers", *ORDER_AMOUNT_COLUMNS, *extra_cols)


def order_column_profile(spark: SparkSession, data: Source) -> DataFrame:
    """Count the nulls and distinct values in every column of the order and line exports."""
    return union_all(
        profiling.column_profile(read_table(spark, data, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("order_headers", "order_lines")
    )


def order_amount_summary(spark: SparkSession, data: Source) -> DataFrame:
    """Compute summary statistics for order amounts, discounts and profit, overall and per warehouse."""
    scope_col = explode(array(lit("all"), col("warehouse_id").cast("string")))
    amounts_df = _read_order_amounts(spark, data, "warehouse_id").withColumn(
        "scope", scope_col
    )
    # Add a null placeholder per column so the summary includes the overall rows even when the input is empty.
    placeholder_df = name_table(spark, "column_name", ORDER_AMOUNT_COLUMNS).withColumn(
        "scope", lit("all")
    )
    long_df = unpivot_columns(
        amounts_df, ORDER_AMOUNT_COLUMNS, "column_name", ["scope"]
    ).unionByName(placeholder_df, allowMissingColumns=True)
    return profiling.describe(long_df, "value", ["column_name", "scope"])


def order_amount_histogram(
    spark: SparkSession, data: Source, bins: int = 100
) -> DataFrame:
    """Compute equal-width histograms of order amounts, discounts and profit."""
    return profiling.histogram(
        _read_order_amounts(spark, data), ORDER_AMOUNT_COLUMNS, bins
    )


def order_amount_correlations(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the correlation matrix of order amount, discount, net amount and profit."""
    return profiling.correlation_matrix(
        _read_order_amounts(spark, data), ORDER_AMOUNT_COLUMNS
    )


def approx_outlier_fences(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate the quartiles and outlier bounds of the order amounts in two scans, without shuffling rows."""
    return cleaning.approximate_fences(
        _read_order_amounts(spark, data), ORDER_AMOUNT_COLUMNS
    )
