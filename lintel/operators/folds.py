"""Deterministic key-based cross-validation folds, independent of row order and cluster size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, shiftright, xxhash64

from lintel.functions.hashing import seeded_number
from lintel.functions.sql import quoted
from lintel.runtime import small_table

N_FOLDS = 5
SEED = 241
FOLD_COLUMN = "fold"


def with_stable_fold(
    df: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a `fold` by hashing the key. Assignments are stable, but sizes are only roughly equal."""
    fold_expr = f"CAST({seeded_number(quoted(key), seed)} % {n_folds:d} AS INT)"
    return df.withColumn(FOLD_COLUMN, expr(fold_expr))


def with_balanced_fold(
    df: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a `fold` by round-robin assignment, so that fold sizes differ by at most one.

    Rows are ordered by a seeded hash of the unique key and split into even buckets by the hash's
    leading bits. A row's global position is its row number within its bucket plus the total size
    of the preceding buckets. The bucket count scales with the number of shuffle partitions and
    does not affect the order.
    """
    spark = df.sparkSession
    n_bits = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 4, 20
    )
    key_hash = xxhash64(lit(seed), key)
    bucketed_df = df.withColumn("_bucket", shiftright(key_hash, 64 - n_bits))

    bucket_sizes = dict(sorted(bucketed_df.groupBy("_bucket").count().collect()))
    bucket_offsets = zip(bucket_sizes, accumulate(bucket_sizes.values(), initial=0))
    offsets_df = small_table(spark, bucket_offsets, "_bucket BIGINT, _before BIGINT")

    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(key_hash, key)
    )
    fold = ((col("_before") + row_number - 1) % n_folds).cast("int").alias(FOLD_COLUMN)
    return (
        bucketed_df.join(broadcast(offsets_df), "_bucket")
        .select("*", fold)
        .drop("_bucket", "_before")
    )


def sum_out_of_fold(
    totals_df: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Convert totals per (`fold`, `*keys`) to out-of-fold totals, summed over all other folds."""
    other_folds = expr(
        f"explode(array_remove(sequence(0, {n_folds - 1:d}), {FOLD_COLUMN}))"
    ).alias(FOLD_COLUMN)
    return (
        totals_df.select(other_folds, *keys, *sum_cols)
        .groupBy(FOLD_COLUMN, *keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
