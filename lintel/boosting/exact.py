"""Small regression trees fitted by exact greedy split search, as DataFrame jobs.

Every distinct value is a candidate threshold. A split sends values up to and including the
threshold left, larger values right, and all missing values to one side. A node with n rows scores
(sum of residuals)^2 / (n + L2), and a split's gain is half the difference between its children's
combined score and the parent's (Chen and Guestrin, 2016). Labels must be non-null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, struct

from lintel.functions.sql import array_of, literal, quoted
from lintel.functions.transforms import to_nullable_double
from lintel.operators import ordering
from lintel.operators.columns import melt_features, melt_numbers
from lintel.runtime import cached, small_table, repartition_if_small
from lintel.storage import checkpoint, revisions

L2 = 1.0

# Relative tolerance within which gains are tied, so floating-point error cannot change the chosen
# split. Ties are broken by feature name, then threshold (both ascending), then missing-left first.
TIE = 1e-9

# Takes the same DataFrame, key, ordering and sum column arguments as `ordering.running_totals`.
RunningTotalsFn = Callable[..., DataFrame]


def find_best_split_per_feature(
    rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return the highest-gain split for each feature with at least two distinct values."""
    mean = rows.agg(avg(label)).first()[0]
    residuals_df = rows.selectExpr(
        "*", "1 AS node_no", f"{quoted(label)} - {literal(mean)} AS residual"
    )
    return _select_best_splits(
        _score_split_candidates(_aggregate_residuals_by_value(residuals_df, features)),
        per="feature",
    ).select("feature", "threshold", "missing_left", "n_left", "n_right", "gain")


def fit_pruned_tree(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    max_depth: int,
    min_leaf: int,
    min_gain_per_row: float,
) -> DataFrame:
    """Grow a tree to `max_depth`, prune low-gain splits bottom-up, and return one row per node.

    A low-gain split is kept if it has a high-gain descendant. Node k has children 2k (left) and
    2k + 1 (right). All nodes in a level share one aggregation.
    """
    splits: dict[int, Row] = {}
    with cached(_prepare_training_rows(rows, features, label)) as train_df:
        n_rows, mean = train_df.selectExpr("count(*)", "avg(_label)").first()
        level_df = train_df.selectExpr(
            "*", "1 AS node_no", f"_label - {literal(mean)} AS residual"
        )
        totals_fn = _make_running_totals_fn(train_df, features, n_rows)
        for _ in range(max_depth):
            candidates_df = _score_split_candidates(
                _aggregate_residuals_by_value(level_df, features), min_leaf, totals_fn
            )
            best_splits = _select_best_splits(candidates_df, per="node_no").collect()
            if not best_splits:
                break
            splits.update({split.node_no: split for split in best_splits})
            when_clauses = " ".join(
                f"WHEN {s.node_no} THEN IF({_left_split_condition(s)}, 0, 1)"
                for s in best_splits
            )
            child_node = expr(f"2 * node_no + CASE node_no {when_clauses} END")
            level_df = level_df.withColumn("node_no", child_node).filter(
                "node_no IS NOT NULL"
            )

    for node_no in sorted(splits, reverse=True):
        children_are_leaves = (
            2 * node_no not in splits and 2 * node_no + 1 not in splits
        )
        if children_are_leaves and splits[node_no].gain <= n_rows * min_gain_per_row:
            del splits[node_no]
    return small_table(
        rows.sparkSession,
        _build_node_rows(splits, n_rows),
        "node_no INT, is_leaf BOOLEAN, n_rows BIGINT, node_weight DOUBLE, "
        "feature STRING, threshold DOUBLE, missing_left BOOLEAN, gain DOUBLE",
    )


def fit_boosted_stumps(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    n_stumps: int,
    learning_rate: float,
) -> DataFrame:
    """Boost decision stumps from the mean label; return one row per stump with the training RMSE.

    Residuals are aggregated by feature value once. Each stump then updates those sums incrementally,
    using only the rows on its smaller side.
    """
    stumps = []
    with (
        cached(_prepare_training_rows(rows, features, label)) as train_df,
        revisions(rows.sparkSession) as save_revision,
    ):
        label_stats_df = train_df.selectExpr(
            "count(*)", "avg(_label)", "var_pop(_label)"
        )
        n_rows, mean, mse = label_stats_df.first()
        totals_fn = _make_running_totals_fn(train_df, features, n_rows)
        residual_expr = f"_label - {literal(mean)} AS residual"
        sums_df = _aggregate_residuals_by_value(
            train_df.selectExpr("*", "1 AS node_no", residual_expr), features
        )
        for round_no in range(1, n_stumps + 1):
            sums_df = save_revision(sums_df)
            best_splits = _select_best_splits(
                _score_split_candidates(sums_df, totals=totals_fn), per="node_no"
            ).collect()
            if not best_splits:
                break
            split, leaf_values = best_splits[0], []
            for n, residual_sum in (
                (split.n_left, split.sum_left),
                (split.n_right, split.sum_right),
            ):
                leaf_value = learning_rate * residual_sum / (n + L2)
                # Derive the MSE reduction from the leaf's sums to avoid another pass over the data.
                mse -= leaf_value * (2 * residual_sum - n * leaf_value) / n_rows
                leaf_values.append(leaf_value)
            sums_df = _update_residual_sums(
                sums_df, train_df, features, split, *leaf_values
            )
            rmse = math.sqrt(max(mse, 0.0))
            stumps.append(
                (
                    round_no,
                    split.feature,
                    split.threshold,
                    split.missing_left,
                    *leaf_values,
                    rmse,
                )
            )
    return small_table(
        rows.sparkSession,
        stumps,
        "round_no INT, feature STRING, threshold DOUBLE, missing_left BOOLEAN, "
        "left_value DOUBLE, right_value DOUBLE, train_rmse DOUBLE",
    )


def _prepare_training_rows(
    rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    return repartition_if_small(
        rows.selectExpr(*map(quoted, features), f"double({quoted(label)}) AS _label")
    )


def _left_split_condition(split: Row) -> str:
    value_expr = to_nullable_double(quoted(split.feature))
    return f"coalesce({value_expr} <= {literal(split.threshold)}, {split.missing_left})"


def _make_running_totals_fn(
    train_df: DataFrame, features: Sequence[str], n_rows: int
) -> RunningTotalsFn:
    """Build a reusable running-totals function. Values never change, so ranges are assigned once."""
    n_values = n_rows
    if n_rows > ordering.WINDOW_ROWS:
        values_df = checkpoint(melt_numbers(train_df, features).distinct())
        n_values = values_df.count()
    if n_values <= ordering.WINDOW_ROWS:
        return lambda *args: ordering.running_totals(*args, largest_group=n_values)
    join_key = struct("col_name", "value").alias("entry")
    ranges_df = ordering.assign_ranges(values_df, values_df.columns, n_values).select(
        join_key, "range_no"
    )

    def compute_running_totals(sums_df: DataFrame, *args: Sequence[str]) -> DataFrame:
        joined_df = sums_df.select("*", join_key).join(ranges_df.hint("merge"), "entry")
        return ordering.running_totals_by_range(joined_df, *args, n_values)

    return compute_running_totals


def _aggregate_residuals_by_value(
    residuals_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the row count `n` and residual `sum` per node, feature and value."""
    return (
        melt_numbers(residuals_df, features, keep=["node_no", "residual"])
        .groupBy("node_no", "col_name", "value")
        .agg(expr("count(*) AS n"), expr("sum(residual) AS sum"))
    )


def _update_residual_sums(
    sums_df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    split: Row,
    left_value: float,
    right_value: float,
) -> DataFrame:
    """Subtract the larger leaf's value from all residuals, then correct the smaller leaf's rows."""
    is_left_smaller = split.n_left <= split.n_right
    minority_value, majority_value = (
        (left_value, right_value) if is_left_smaller else (right_value, left_value)
    )
    features_expr = array_of(
        (to_nullable_double(quoted(name)) for name in features), "DOUBLE"
    )
    minority_df = train_df.filter(
        f"{_left_split_condition(split)} = {is_left_smaller}"
    ).selectExpr(f"{features_expr} AS features")
    corrections_df = (
        melt_features(minority_df)
        .groupBy("slot_no", "value")
        .count()
        .selectExpr(
            "1 AS node_no",
            f"{array_of(map(literal, features), 'STRING')}[slot_no] AS col_name",
            "value",
            "0L AS n",
            f"count * double({literal(majority_value - minority_value)}) AS sum",
        )
    )
    return (
        sums_df.withColumn("sum", col("sum") - col("n") * majority_value)
        .unionByName(corrections_df)
        .groupBy("node_no", "col_name", "value")
        .agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    )


def _score_split_candidates(
    sums_df: DataFrame,
    min_leaf: int = 1,
    totals: RunningTotalsFn = ordering.running_totals,
) -> DataFrame:
    """Compute the gain of each node's split candidates from running totals over distinct values."""
    sums_df = sums_df.selectExpr(
        "*",
        "IF(value IS NULL, n, 0) AS n_missing",
        "IF(value IS NULL, sum, 0) AS sum_missing",
    )
    # Nulls sort first, so the running totals include missing values on the left side.
    sum_cols = ["n", "sum", "n_missing", "sum_missing"]
    cumulative_df = totals(sums_df, ["node_no", "col_name"], ["value"], sum_cols)

    def score_expr(side: str) -> str:
        return f"sum_{side} * sum_{side} / (n_{side} + {literal(L2)})"

    return (
        cumulative_df.filter("value IS NOT NULL AND n_through < n_total")
        .selectExpr("*", "explode(array(true, false)) AS missing_left")
        .selectExpr(
            "*",
            "col_name AS feature",
            "value AS threshold",
            "n_through - IF(missing_left, 0, n_missing_total) AS n_left",
            "sum_through - IF(missing_left, 0, sum_missing_total) AS sum_left",
            "n_total - n_left AS n_right",
            "sum_total - sum_left AS sum_right",
            f"({score_expr('left')} + {score_expr('right')} - {score_expr('total')}) / 2 AS gain",
        )
        .filter(f"least(n_left, n_right) >= {min_leaf:d}")
    )


def _select_best_splits(candidates_df: DataFrame, per: str) -> DataFrame:
    """Select the best split per node or feature, first within each value range and then overall."""

    def filter_near_max_gain(rows: DataFrame, partition_by: str) -> DataFrame:
        with_max_df = rows.selectExpr(
            "*", f"max(gain) OVER (PARTITION BY {partition_by}) AS best"
        )
        return with_max_df.filter(f"gain >= best - {literal(TIE)} * abs(best)")

    split_struct = (
        "struct(feature, threshold, NOT missing_left AS missing_right, missing_left, "
        "node_no, n_left, n_right, sum_left, sum_right, gain)"
    )
    local_best_df = (
        filter_near_max_gain(candidates_df, "node_no, col_name, range_no")
        .groupBy("node_no", "feature", "gain")
        .agg(expr(f"min({split_struct}) AS choice"))
    )
    best_df = (
        filter_near_max_gain(local_best_df, per)
        .groupBy(per)
        .agg(expr("min(choice) AS choice"))
    )
    return best_df.select("choice.*")


def _build_node_rows(splits: Mapping[int, Row], n_rows: int) -> list[tuple]:
    node_totals = {1: (n_rows, 0.0)}
    for node_no, split in splits.items():
        node_totals[2 * node_no] = (split.n_left, split.sum_left)
        node_totals[2 * node_no + 1] = (split.n_right, split.sum_right)

    def build_row(node_no: int) -> tuple:
        n, residual_sum = node_totals[node_no]
        split = splits.get(node_no)
        fields = ("feature", "threshold", "missing_left", "gain")
        split_values = [split[field] if split else None for field in fields]
        return (node_no, split is None, n, residual_sum / (n + L2), *split_values)

    return [build_row(node_no) for node_no in sorted(node_totals)]
