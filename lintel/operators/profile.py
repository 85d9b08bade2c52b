"""Column profiling for wide tables. Each statistic takes one scan regardless of column count.

Null and NaN both count as missing. Reports have one row per `col_name`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, stddev_pop

from lintel.functions.sql import array_of, literal, quoted
from lintel.operators.columns import (
    count_values,
    add_missing_report_rows,
    melt_numbers,
    melt_categoricals,
    get_numeric_columns,
    get_string_columns,
    nan_to_null_expr,
)
from lintel.operators.rows import union_with_origin

# 2^15 registers give the HyperLogLog sketch a standard error of about 0.6%.
SKETCH_BITS = 15


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `n_rows` and `n_columns` for each table, with the table name in `step_name`."""
    shapes = {
        name: df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")
        for name, df in tables.items()
    }
    return union_with_origin(shapes, "step_name")


def count_missing(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `n_missing` and `missing_pct` per group and column. Supports streaming."""
    count_exprs = ", ".join(
        f"count({nan_to_null_expr(df.schema[name])})" for name in columns
    )
    agg_df = df.groupBy(*by).agg(
        count("*").alias("n_rows"), expr(f"array({count_exprs})").alias("counts")
    )
    return agg_df.selectExpr(
        "*", "posexplode_outer(counts) AS (column_no, n_present)"
    ).selectExpr(
        *map(quoted, by),
        f"{array_of(map(literal, columns), 'STRING')}[column_no] AS col_name",
        "n_rows",
        "n_rows - n_present AS n_missing",
        "try_divide(100D * (n_rows - n_present), n_rows) AS missing_pct",
    )


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact distinct count, `n_levels`, of each categorical column."""
    counts_df = count_values(melt_categoricals(df, columns))
    cardinality_df = counts_df.groupBy("col_name").agg(count("*").alias("n_levels"))
    return add_missing_report_rows(cardinality_df, columns, zeros=["n_levels"])


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact `n_present` and an HLL `approx_distinct`, shuffling only the sketches."""

    def stats_expr(name: str) -> str:
        value = nan_to_null_expr(df.schema[name])
        # Hash the values first: hll_sketch_agg rejects doubles and ignores empty strings.
        sketch = f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {SKETCH_BITS})"
        return (
            f"named_struct('col_name', {literal(name)}, 'n_present', count({value}), "
            f"'approx_distinct', hll_sketch_estimate({sketch}))"
        )

    return df.selectExpr(
        f"array({', '.join(map(stats_expr, columns))}) AS figures"
    ).selectExpr("inline_outer(figures)")


def compute_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_values`, the mean `mu`, and population `sigma` and `skew` of non-missing values.

    `mu` and `sigma` are the maximum-likelihood normal fit. `skew` is null for a constant column.
    """
    moments_df = (
        melt_numbers(df, columns)
        .groupBy("col_name")
        .agg(
            count("value").alias("n_values"),
            avg("value").alias("mu"),
            stddev_pop("value").alias("sigma"),
            expr("IF(min(value) < max(value), skewness(value), NULL)").alias("skew"),
        )
    )
    return add_missing_report_rows(moments_df, columns, zeros=["n_values"])


def compute_skewness(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Compute `n_values`, `skew` and `is_skewed` (absolute skew above `threshold`) per column."""
    is_skewed = coalesce(F.abs("skew") > threshold, lit(False))
    return compute_moments(df, columns).select(
        "col_name", "n_values", "skew", is_skewed.alias("is_skewed")
    )


def find_skewed_columns(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> list[str]:
    """Return the sorted names of the columns flagged by `compute_skewness`."""
    skewed_rows = compute_skewness(df, columns, threshold).filter("is_skewed").collect()
    return sorted(row.col_name for row in skewed_rows)


def compute_group_means(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute `n_values` and `mean_value` per non-null group and numeric column."""
    return (
        melt_numbers(df.filter(col(group_col).isNotNull()), columns, keep=[group_col])
        .groupBy(group_col, "col_name")
        .agg(count("value").alias("n_values"), avg("value").alias("mean_value"))
    )


def compute_modes(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's mode from value counts (`value`, `n`).

    Returns the mode as `value`, its count as `n_top` and the group's total count as `n_present`.
    Ties resolve to the smallest value.
    """
    return counts_df.groupBy(*keys).agg(
        expr("min(struct(-n, value)).value").alias("value"),
        F.max("n").alias("n_top"),
        F.sum("n").alias("n_present"),
    )


def find_dominant_values(df: DataFrame) -> DataFrame:
    """Return each column's mode (`top_text` or `top_number`) and its frequency, `top_share`."""

    def get_modes(long_df: DataFrame, alias: str) -> DataFrame:
        return compute_modes(count_values(long_df), ["col_name"]).withColumnRenamed(
            "value", alias
        )

    string_modes_df = get_modes(
        melt_categoricals(df, get_string_columns(df)), "top_text"
    )
    numeric_modes_df = get_modes(
        melt_numbers(df, get_numeric_columns(df)), "top_number"
    )
    return string_modes_df.unionByName(
        numeric_modes_df, allowMissingColumns=True
    ).selectExpr(
        "col_name",
        "top_text",
        "top_number",
        "n_top",
        "n_present",
        "n_top / n_present AS top_share",
    )
