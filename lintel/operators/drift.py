"""Per-column distribution drift between a reference dataset and a current one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, when

from lintel.operators.columns import (
    add_missing_report_rows,
    melt_numbers,
    melt_categoricals,
    get_string_columns,
)
from lintel.operators.ordering import running_totals
from lintel.operators.rows import union_with_origin

SIDES = ("known", "new")


def compute_column_drift(
    reference_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's `col_kind`, missing percentage per dataset and exact drift `distance`.

    The distance compares the distributions of non-missing values and ranges from 0 to 1. It is the
    Kolmogorov-Smirnov distance for numeric columns and the total variation distance for string
    columns. It is null if either dataset has no values for the column.
    """
    combined_df = union_with_origin(
        dict(zip(SIDES, (reference_df, current_df))), "_side"
    )
    string_cols = [name for name in get_string_columns(combined_df) if name in columns]
    numeric_cols = [name for name in columns if name not in string_cols]
    count_exprs = [count_if(col("_side") == side).alias(side) for side in SIDES]

    def count_by_side(long_df: DataFrame, value_alias: str) -> DataFrame:
        return long_df.groupBy("col_name", col("value").alias(value_alias)).agg(
            *count_exprs
        )

    counts_df = count_by_side(
        melt_numbers(combined_df, numeric_cols, ["_side"]), "number"
    ).unionByName(
        count_by_side(melt_categoricals(combined_df, string_cols, ["_side"]), "level"),
        allowMissingColumns=True,
    )
    counts_df = counts_df.selectExpr(
        "*",
        *(
            f"IF(number IS NULL AND level IS NULL, 0, {side}) AS n_{side}"
            for side in SIDES
        ),
    )
    totals_df = running_totals(
        counts_df, ["col_name"], ["number", "level"], [*SIDES, "n_known", "n_new"]
    )

    def abs_diff_expr(suffix: str) -> str:
        proportions = (
            f"try_divide(n_{side}{suffix}, n_{side}_total)" for side in SIDES
        )
        return f"abs({' - '.join(proportions)})"

    is_text = col("col_name").isin(string_cols)
    tv_distance = expr(f"sum({abs_diff_expr('')}) / 2")
    ks_distance = expr(f"max({abs_diff_expr('_through')})")
    distance = when(is_text, tv_distance).otherwise(ks_distance)
    report_df = totals_df.groupBy("col_name").agg(
        *(
            expr(
                f"try_divide(100D * sum({side} - n_{side}), sum({side})) AS {side}_missing_pct"
            )
            for side in SIDES
        ),
        when(distance > 1, 1.0).otherwise(distance).alias("distance"),
    )
    col_kind = when(is_text, "text").otherwise("numeric").alias("col_kind")
    return add_missing_report_rows(report_df, columns, zeros=[]).select(
        "col_name", col_kind, *report_df.columns[1:]
    )
