"""Skew-aware lookup joins and submission template joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, struct

from lintel.storage import checkpoint, stored

# A lookup table is broadcast only if it is within both of these limits.
BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 32 * 2**20

# Number of most frequent keys to join separately. No remaining key can then account for 0.1% of
# the rows.
HOT_KEYS = 1000


def join_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table that has one row per key, avoiding skew from hot keys.

    A small table is broadcast in full. For a larger one, rows with hot keys are broadcast-joined
    to the matching lookup entries, and only the remaining rows are shuffled.
    """
    if (local_df := _collect_if_small(table)) is not None:
        return rows.join(broadcast(local_df), list(keys), "left")

    table = checkpoint(table)
    # Wrapping the key in a struct makes equality null-safe, so null can be detected as a hot key.
    key_struct = struct(*keys)
    key_counts_df = rows.groupBy(key_struct.alias("_hot_key")).count()
    hot_keys_df = broadcast(
        checkpoint(key_counts_df.orderBy(desc("count")).limit(HOT_KEYS).drop("count"))
    )
    is_hot = key_struct == col("_hot_key")
    hot_lookup_df = broadcast(table.join(hot_keys_df, is_hot, "left_semi"))
    hot_joined_df = rows.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup_df, list(keys), "left"
    )
    cold_joined_df = rows.join(hot_keys_df, is_hot, "left_anti").join(
        table, list(keys), "left"
    )
    return hot_joined_df.unionByName(cold_joined_df)


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Materialize a lookup table: inline it in the plan if small, otherwise write it to storage."""
    local_df = _collect_if_small(table)
    return stored(table) if local_df is None else local_df


def join_submission_template(
    template_df: DataFrame, predictions_df: DataFrame, key: str
) -> DataFrame:
    """Full-outer-join predictions to the template's keys and add an `in_template` flag.

    Rows are matched by key, so row order and the template's placeholder values are ignored.
    """
    template_keys_df = template_df.select(key, lit(True).alias("in_template"))
    return template_keys_df.join(predictions_df, key, "full").fillna(
        {"in_template": False}
    )


def _collect_if_small(table: DataFrame) -> DataFrame | None:
    head = table.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_ROWS or head.nbytes > BROADCAST_BYTES:
        return None
    return table.sparkSession.createDataFrame(head, table.schema)
