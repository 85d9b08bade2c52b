"""Column selection, validation and reshaping for wide tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from lintel.functions.sql import array_of, literal, quoted
from lintel.functions.transforms import to_nullable_double


def get_numeric_columns(rows: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return _get_columns_of_type(rows, NumericType, without)


def get_string_columns(rows: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns in schema order."""
    return _get_columns_of_type(rows, StringType, without)


def _get_columns_of_type(
    rows: DataFrame, data_type: type, without: Collection[str]
) -> list[str]:
    return [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, data_type) and f.name not in without
    ]


def require_columns(
    rows: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise a `ValueError` listing all missing required columns, if there are any."""
    missing_cols = sorted(set(required_cols) - set(rows.columns))
    if missing_cols:
        raise ValueError(f"{table_name} lacks the column(s) {', '.join(missing_cols)}")


def assign(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    if not expressions:
        return rows
    projection = {name: quoted(name) for name in rows.columns}
    # Avoid aliasing a column to itself: each such alias doubles the optimizer's constraints.
    changed = {
        name: sql for name, sql in expressions.items() if sql != projection.get(name)
    }
    projection.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in changed.items()}
    )
    return rows.selectExpr(*projection.values())


def nan_to_null_expr(field: StructField) -> str:
    """Return a SQL expression that replaces NaN with null and preserves the column's type."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"nanvl({quoted(field.name)}, NULL)"
    return quoted(field.name)


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return assign(rows, {field.name: nan_to_null_expr(field) for field in rows.schema})


def cast_columns(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Missing values become null; integer casts truncate."""
    casts = {
        name: f"CAST({nan_to_null_expr(rows.schema[name])} AS {dtype})"
        for name, dtype in column_types.items()
    }
    return assign(rows, casts)


def pack_values(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Pack columns not in `keep` into `numeric_values` and `text_values` arrays, sorted by name."""
    numeric_array = array_of(
        map(quoted, sorted(get_numeric_columns(rows, keep))), "DOUBLE"
    )
    string_array = array_of(
        map(quoted, sorted(get_string_columns(rows, keep))), "STRING"
    )
    return rows.selectExpr(
        *map(quoted, keep),
        f"{numeric_array} AS numeric_values",
        f"{string_array} AS text_values",
    )


def select_features(
    features_df: DataFrame, feature_names: Sequence[str], selected: Sequence[str]
) -> DataFrame:
    """Subset the `features` array, labelled by `feature_names`, to `selected` in that order."""
    element_exprs = (f"features[{feature_names.index(name)}]" for name in selected)
    return assign(features_df, {"features": array_of(element_exprs, "DOUBLE")})


def melt(
    rows: DataFrame,
    expressions: Mapping[str, str],
    value_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one (`*keep`, `col_name`, `value`) row per input row and expression, keeping nulls.

    The long format lets one grouped aggregation cover any number of columns in a single scan.
    """
    id_cols = [quoted(name) for name in keep]
    values_array = array_of(expressions.values(), value_type)
    names_array = array_of(map(literal, expressions), "STRING")
    long_df = rows.selectExpr(
        *id_cols, f"posexplode({values_array}) AS (_column_no, value)"
    )
    return long_df.selectExpr(
        *id_cols, f"{names_array}[_column_no] AS col_name", "value"
    )


def melt_numbers(
    rows: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, with all missing values normalized to null."""
    return melt(
        rows,
        {name: to_nullable_double(quoted(name)) for name in columns},
        "DOUBLE",
        keep,
    )


def melt_categoricals(
    rows: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns as strings; integers use their decimal representation."""
    string_exprs = {
        name: f"CAST({nan_to_null_expr(rows.schema[name])} AS STRING)"
        for name in columns
    }
    return melt(rows, string_exprs, "STRING", keep)


def melt_features(features_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode `features` into one (`*keep`, `slot_no`, `value`) row per element."""
    # With plain posexplode, Spark would add a size filter that builds every array a second time.
    return features_df.selectExpr(
        *map(quoted, keep), "posexplode_outer(features) AS (slot_no, value)"
    )


def count_values(long_df: DataFrame) -> DataFrame:
    """Return the distinct long-format rows with a non-null `value`, each with its count `n`.

    Counts are partially aggregated before the shuffle, so even a heavily skewed value costs only
    one row per task. All exact order statistics in this package are computed from these counts.
    """
    return (
        long_df.filter("value IS NOT NULL")
        .groupBy(*long_df.columns)
        .agg(count("*").alias("n"))
    )


def add_missing_report_rows(
    report_df: DataFrame, columns: Iterable[str], zeros: Sequence[str]
) -> DataFrame:
    """Add a report row for each missing `col_name`, with 0 for `zeros` and null for other metrics."""
    names_array = array_of(map(literal, columns), "STRING")
    placeholder_df = report_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode({names_array}) AS col_name"
    )
    agg_exprs = [
        expr(f"coalesce(max({name}), 0)" if name in zeros else f"max({name})").alias(
            name
        )
        for name in report_df.columns
        if name != "col_name"
    ]
    return (
        report_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("col_name")
        .agg(*agg_exprs)
    )
