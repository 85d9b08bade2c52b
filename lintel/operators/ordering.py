"""Exact running totals, ranks and quantiles that split large groups across tasks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct, zeroifnull

from lintel.functions.sql import literal
from lintel.storage import checkpoint

# Groups of up to WINDOW_ROWS rows are sorted in a single task. Larger inputs are range-partitioned
# with a target of at most RANGE_ROWS rows per partition.
WINDOW_ROWS = 250_000
RANGE_ROWS = 2_000_000

# Maximum number of sorted positions exploded from a single row when expanding a tied value.
PLACES_PER_RUN = 4096


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum `<amount>_through` and the group sum `<amount>_total`.

    `order` must be unique within a group, as it is for value counts. Groups of up to `WINDOW_ROWS`
    rows use a single window. Larger inputs are range-partitioned, and each partition's cumulative
    sum is offset by the total of the preceding partitions. `range_no` holds the partition ID, so
    downstream steps can also process bounded partitions by (`keys`, `range_no`).

    The input is checkpointed and counted first, unless `largest_group` gives an upper bound on the
    group size that is within `WINDOW_ROWS`.
    """
    if largest_group is None or largest_group > WINDOW_ROWS:
        rows = checkpoint(rows)
        n_rows = rows.count()
        if n_rows > WINDOW_ROWS:
            ranged_df = assign_ranges(rows, [*keys, *order], n_rows)
            return running_totals_by_range(ranged_df, keys, order, amounts, n_rows)
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        lit(0).alias("range_no"),
        *(
            F.sum(amount).over(running_window).alias(f"{amount}_through")
            for amount in amounts
        ),
        *(
            F.sum(amount).over(full_window).alias(f"{amount}_total")
            for amount in amounts
        ),
    )


def assign_ranges(rows: DataFrame, order: Sequence[str], n_rows: int) -> DataFrame:
    """Range-partition by `order` into bounded partitions and add the partition ID as `range_no`."""
    ranged_df = rows.repartitionByRange(_get_range_count(rows, n_rows), *order)
    # Range boundaries are randomly sampled; checkpoint so that all consumers see the same ones.
    return checkpoint(ranged_df.withColumn("range_no", spark_partition_id()))


def _get_range_count(rows: DataFrame, n_rows: int) -> int:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(4 * parallelism, math.ceil(n_rows / RANGE_ROWS))


def running_totals_by_range(
    ranged_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Compute `running_totals` for a DataFrame that already has a `range_no` column."""
    range_key = struct(*keys, "range_no").alias("_piece")
    window = Window.partitionBy(*keys).orderBy("range_no")
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        ranged_df.groupBy(*keys, "range_no")
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
        .select(
            range_key,
            *(
                zeroifnull(F.sum(a).over(prior_window)).alias(f"_{a}_before")
                for a in amounts
            ),
            *(F.sum(a).over(full_window).alias(f"{a}_total") for a in amounts),
        )
    )
    running = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = ranged_df.select("*", range_key).repartition(
        _get_range_count(ranged_df, n_rows), "_piece"
    )
    return df.join(offsets_df, "_piece").select(
        *ranged_df.columns,
        *(
            (F.sum(a).over(running) + col(f"_{a}_before")).alias(f"{a}_through")
            for a in amounts
        ),
        *(f"{amount}_total" for amount in amounts),
    )


def rank_within(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number per group in ascending `order`. Scales to groups of any size."""
    totals_df = running_totals(rows.withColumn("_one", lit(1)), keys, order, ["_one"])
    return totals_df.select(*rows.columns, col("_one_through").alias(rank_col))


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `n_values` and each named quantile per group from value counts (`value`, `n`).

    Quantile q is linearly interpolated at the zero-based position q * (n - 1). The median of an
    even count is therefore the mean of the middle two values, and 0 and 1 give the min and max.
    """

    def value_at_expr(position: str) -> str:
        return f"min(IF(n_through > {position}, value, NULL))"

    def quantile_expr(q: float) -> str:
        position = f"{literal(float(q))} * (n_total - 1)"
        lower = value_at_expr(f"floor({position})")
        upper = value_at_expr(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return (
        running_totals(counts, keys, ["value"], ["n"])
        .groupBy(*keys)
        .agg(
            F.max("n_total").alias("n_values"),
            *(expr(quantile_expr(q)).alias(name) for name, q in quantiles.items()),
        )
    )


def expand_sorted_positions(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode value counts to one row per occurrence, with its 1-based `place` and `n_total`.

    Only distinct values are sorted. Ties are split into small chunks of positions and
    repartitioned before exploding, so a very frequent value does not cause data skew.
    """
    totals_df = running_totals(counts, keys, ["value"], ["n"])
    chunks_df = totals_df.select(
        *keys,
        "value",
        "n_through",
        "n_total",
        expr(
            f"explode(sequence(n_through - n + 1, n_through, {PLACES_PER_RUN}L)) AS first_place"
        ),
    )
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_end = f"least(n_through, first_place + {PLACES_PER_RUN - 1})"
    return chunks_df.repartition(n_partitions, *keys, "first_place").select(
        *keys,
        "value",
        "n_total",
        expr(f"explode(sequence(first_place, {chunk_end})) AS place"),
    )
