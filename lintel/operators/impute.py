"""Imputation with constants, modes and group medians. Non-missing values are never overwritten."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

from lintel.functions.sql import Value, literal, quoted
from lintel.functions.transforms import to_nullable_double
from lintel.operators.columns import (
    assign,
    count_values,
    melt_numbers,
    melt_categoricals,
    get_numeric_columns,
    nan_to_null_expr,
)
from lintel.operators.folds import FOLD_COLUMN, N_FOLDS, sum_out_of_fold
from lintel.operators.joins import join_lookup
from lintel.operators.ordering import exact_quantiles
from lintel.operators.profile import compute_modes


def fill_from_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Fill missing values in each given column from a SQL expression, preserving the column type."""

    def build_fill_expr(name: str) -> str:
        field = df.schema[name]
        replacement = f"CAST({expressions[name]} AS {field.dataType.simpleString()})"
        return f"coalesce({nan_to_null_expr(field)}, {replacement})"

    return assign(df, {name: build_fill_expr(name) for name in expressions})


def fill_constants(df: DataFrame, fill_values: Mapping[str, Value]) -> DataFrame:
    """Fill missing values with a constant per column; 0 is cast to '0' in a string column."""
    return fill_from_expressions(
        df, {name: literal(value) for name, value in fill_values.items()}
    )


def learn_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Value]:
    """Return each column's mode, taking the smallest value on ties and omitting all-missing columns."""
    return {
        row.col_name: row.value
        for counts_df in _count_values_by_type(df, columns)
        for row in compute_modes(counts_df, ["col_name"]).collect()
    }


def fill_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in each column with that column's mode."""
    return fill_constants(df, learn_modes(df, columns))


def fill_modes_out_of_fold(
    df: DataFrame, columns: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Fill missing values in each `fold` with modes computed from the other folds."""
    modes = {name: ["NULL"] * n_folds for name in columns}
    for fold_counts_df in _count_values_by_type(df, columns, keep=[FOLD_COLUMN]):
        oof_counts_df = sum_out_of_fold(
            fold_counts_df, ["col_name", "value"], ["n"], n_folds
        )
        for row in compute_modes(oof_counts_df, [FOLD_COLUMN, "col_name"]).collect():
            modes[row.col_name][row.fold] = literal(row.value)
    return fill_from_expressions(
        df,
        {name: f"array({', '.join(modes[name])})[{FOLD_COLUMN}]" for name in columns},
    )


def compute_group_medians(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Compute the column's exact `median` for each non-null group with at least one value."""
    counts_df = _count_values_by_group(df, column, [group_col])
    return exact_quantiles(counts_df, [group_col], {"median": 0.5}).select(
        group_col, "median"
    )


def compute_approx_group_medians(
    df: DataFrame, column: str, group_col: str
) -> DataFrame:
    """Compute `approx_median` and exact `n_present` and `n_missing` counts per non-null group."""
    value = expr(to_nullable_double(quoted(column)))
    return (
        df.filter(col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(
            count(value).alias("n_present"),
            count_if(value.isNull()).alias("n_missing"),
            percentile_approx(value, 0.5).alias("approx_median"),
        )
    )


def fill_group_median(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Fill missing values with the exact group median and flag imputed rows in `was_filled`.

    Values remain missing if the group key is null or the group has no non-missing values.
    """
    return _fill_with_medians(
        df, column, compute_group_medians(df, column, group_col), [group_col]
    )


def fill_group_median_out_of_fold(
    df: DataFrame, column: str, group_col: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Like `fill_group_median`, but compute the medians for each `fold` from the other folds."""
    fold_counts_df = _count_values_by_group(df, column, [FOLD_COLUMN, group_col])
    oof_counts_df = sum_out_of_fold(
        fold_counts_df, [group_col, "value"], ["n"], n_folds
    )
    medians_df = exact_quantiles(
        oof_counts_df, [FOLD_COLUMN, group_col], {"median": 0.5}
    )
    return _fill_with_medians(df, column, medians_df, [FOLD_COLUMN, group_col])


def _fill_with_medians(
    df: DataFrame, column: str, medians_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    value_expr = to_nullable_double(quoted(column))
    joined_df = join_lookup(
        df, medians_df.select(*join_keys, col("median").alias("_median")), join_keys
    )
    fill_exprs = {
        column: f"coalesce({value_expr}, _median)",
        "was_filled": f"{value_expr} IS NULL AND _median IS NOT NULL",
    }
    return assign(joined_df, fill_exprs).selectExpr(
        *map(quoted, df.columns), "was_filled"
    )


def _count_values_by_group(
    df: DataFrame, column: str, group_cols: Sequence[str]
) -> DataFrame:
    values_df = df.selectExpr(
        *map(quoted, group_cols), f"{to_nullable_double(quoted(column))} AS value"
    )
    return count_values(values_df.dropna(subset=list(group_cols)))


def _count_values_by_type(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield value counts for numeric and non-numeric columns separately, as they sort differently."""
    all_numeric_cols = set(get_numeric_columns(df))
    if numeric_cols := [name for name in columns if name in all_numeric_cols]:
        yield count_values(melt_numbers(df, numeric_cols, keep))
    if categorical_cols := [name for name in columns if name not in all_numeric_cols]:
        yield count_values(melt_categoricals(df, categorical_cols, keep))
