"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

# Composite key that identifies a row even when ids are null or duplicated.
ROW_KEY = ["doc_order", "version"]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def row_key_columns() -> list[Column]:
    """Return the non-null `ROW_KEY` columns, which sort by id with null ids last."""
    return [
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc_order"),
        xxhash64("doc_id", "text").alias("version"),
    ]


def join_annotations(
    documents_df: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join narrow annotations on `ROW_KEY`, nesting the document columns in a `row` struct.

    The annotations are the build side of a shuffle hash join, so the texts are never sorted.
    """
    keyed_df = documents_df.select(struct("*").alias("row"), *row_key_columns())
    return keyed_df.join(annotations_df.hint("shuffle_hash"), ROW_KEY, how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
