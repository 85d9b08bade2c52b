"""Deduplicate and upsert versioned rows, keeping the latest regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from lintel.functions.sql import quoted
from lintel.operators.rows import union_with_origin


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by `version_cols`, treating null as oldest.

    Partial aggregation emits one row per key from each task, so hot keys add no shuffle cost.
    """
    return df.groupBy(*keys).agg(_latest(df.columns, version_cols)).select("_latest.*")


def upsert(
    target_df: DataFrame, changes_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert full-row changes into the target table and record each key's `outcome`.

    The outcome is 'updated' for keys on both sides, 'inserted' for new keys and 'untouched'
    otherwise. The result retains the version columns (null where the target had none), so further
    upserts are idempotent: duplicate or late-arriving older versions never overwrite a row.
    """
    matched_df, unmatched_df = split_by_keys(target_df, changes_df, [key])
    union_df = union_with_origin({"table": matched_df, "changes": changes_df}, "_side")
    outcome = expr("IF(every(_side = 'changes'), 'inserted', 'updated') AS outcome")
    merged_df = union_df.groupBy(key).agg(
        _latest(union_df.drop("_side").columns, version_cols), outcome
    )
    return merged_df.select("_latest.*", "outcome").unionByName(
        unmatched_df.withColumn("outcome", lit("untouched")), allowMissingColumns=True
    )


def get_upserted_rows(
    merged_df: DataFrame, changes_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return only the rows that `changes_df` inserts or updates in a previous `upsert` result."""
    matched_df, _ = split_by_keys(merged_df, changes_df, [key])
    existing_df = matched_df.select(
        key, struct(*version_cols).alias("_held"), "outcome"
    )
    return (
        get_latest_versions(changes_df, [key], version_cols)
        .join(existing_df, key, "left")
        .filter(col("_held").isNull() | (struct(*version_cols) > col("_held")))
        .withColumn("outcome", expr("IF(outcome <> 'inserted', 'updated', 'inserted')"))
        .select(*map(quoted, merged_df.columns))
    )


def split_by_keys(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the target into rows whose key appears in `changes_df` and rows whose key does not.

    Spark broadcasts the keys when the change files are small enough, so a small change set does
    not shuffle a large target table.
    """
    keys_df = changes_df.select(struct(*keys).alias("_changed")).distinct()
    join_cond = struct(*keys) == col("_changed")
    return target_df.join(keys_df, join_cond, "semi"), target_df.join(
        keys_df, join_cond, "anti"
    )


def _latest(columns: Sequence[str], version_cols: Sequence[str]) -> Column:
    row_fields = ", ".join(map(quoted, columns))
    version_fields = ", ".join(map(quoted, version_cols))
    return expr(f"max_by(struct({row_fields}), struct({version_fields}))").alias(
        "_latest"
    )
