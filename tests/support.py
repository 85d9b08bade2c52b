"""Helpers for reading the tables without Spark and comparing results."""

import math

import duckdb
import numpy as np
import pandas as pd

from lintel.plans.homes import TABLES


def run_sql(data_dir: str, sql: str):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def load_homes_without_outliers(data_dir: str) -> pd.DataFrame:
    train_df = read(data_dir, "homes_train")
    return train_df[
        ~((train_df.gr_liv_area > 4000) & (train_df.sale_price < 300000))
    ].set_index("id")


def load_combined_homes(data_dir: str) -> pd.DataFrame:
    train_df = (
        load_homes_without_outliers(data_dir).reset_index().drop(columns="sale_price")
    )
    return pd.concat([train_df, read(data_dir, "homes_score")], ignore_index=True)


def load_features_and_labels(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return the numeric features and log-price labels of homes with a valid label."""
    homes = (
        load_homes_without_outliers(data_dir)
        .query("sale_price > -1")
        .select_dtypes("number")
    )
    return homes.drop(columns="sale_price").astype(float), np.log1p(homes.sale_price)


def to_tuples(table) -> list[tuple]:
    """Convert a Spark DataFrame, an Arrow table or a list of rows to a list of tuples."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if hasattr(table, "to_pylist"):
        return [tuple(row.values()) for row in table.to_pylist()]
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Floats use a relative tolerance; NaN is not null."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value) for value in row if not isinstance(value, (float, list, type(None)))
    ]
    return exact_values, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        items_match = all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
        return items_match and len(actual) == len(expected)
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
