"""Lossless reading and writing of well-formed CSV files that share a header.

See `deliveries` for files with inconsistent headers or malformed lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lintel.functions.sql import quoted
from lintel.functions.text import MISSING_TOKENS, infer_column_type, null_if_missing
from lintel.operators.columns import (
    assign,
    cast_columns,
    melt_categoricals,
    nan_to_null,
    require_columns,
)
from lintel.storage import Folder

# RFC 4180: quotes inside a field are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so cap the number of rows written to each
# file.
ROWS_PER_FILE = 500_000


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    **options: str | bool,
) -> DataFrame:
    """Read CSV with a header, converting values in `missing_tokens` to null.

    Without `types`, one extra scan infers bigint, double or string from all of a column's values.
    `options` are passed to Spark's reader; fields containing line breaks need `multiLine=True`.
    """
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    raw_df = spark.read.options(**(_CSV_OPTIONS | strict_options | options)).csv(path)
    normalized_df = assign(
        raw_df,
        {
            name: null_if_missing(quoted(name), missing_tokens)
            for name in raw_df.columns
        },
    )
    if types is None:
        values_by_column = melt_categoricals(
            normalized_df, normalized_df.columns
        ).groupBy("col_name")
        types = dict(values_by_column.agg(expr(infer_column_type("value"))).collect())
    require_columns(normalized_df, types, path)
    return cast_columns(normalized_df, types)


def write_csv(df: DataFrame, folder: Folder, name: str) -> None:
    """Overwrite the CSV export `name`, writing a header to each file.

    Missing values are written as empty fields. Spark marks a complete export with `_SUCCESS`.
    """
    writer = (
        nan_to_null(df).write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n")
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(folder.child(name))


def read_export(
    folder: Folder, name: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read an export written by `write_csv`, including multiline fields."""
    return read_csv(
        folder.spark, folder.child(name), types, multiLine=True, lineSep="\n"
    )
