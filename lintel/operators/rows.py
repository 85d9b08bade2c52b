"""Helpers to filter, union, split and rank rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number

ORIGIN_COLUMN = "origin"


def drop_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where `condition` is true, keeping rows where it is null."""
    return df.filter(~coalesce(condition, lit(False)))


def union_with_origin(
    tables: Mapping[str, DataFrame], origin_col: str = ORIGIN_COLUMN
) -> DataFrame:
    """Union tables by column name, recording each row's source table in `origin_col`.

    Duplicates are kept, and columns missing from a table are filled with null.
    """
    tagged_dfs = (
        df.select(lit(name).alias(origin_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def filter_by_origin(
    df: DataFrame, origin: str, origin_col: str = ORIGIN_COLUMN
) -> DataFrame:
    """Return one source table's rows from a union. Spark prunes the scans of the other tables."""
    return df.filter(col(origin_col) == origin).drop(origin_col)


def rank_report_rows(
    report_df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, `place`, to a report.

    Each window partition is sorted in a single task, so use this only for small reports with one
    row per column, feature or trial. Use `ordering.rank_within` for groups that grow with the data.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return report_df.withColumn("place", row_number().over(window))


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top k rows with their `place`. Scales to any size, as each task keeps only k."""
    return rank_report_rows(df.orderBy(*order_by).limit(k), order_by)
