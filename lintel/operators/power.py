"""Maximum-likelihood estimation of the Box-Cox power (lambda) for each column.

For the n values x above -1, the log-likelihood of a power L is
(L - 1) * sum(ln(1 + x)) - n / 2 * ln(variance of the transformed values).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from lintel.functions.sql import array_of, literal
from lintel.operators.columns import count_values, add_missing_report_rows, melt_numbers
from lintel.operators.folds import FOLD_COLUMN, N_FOLDS, sum_out_of_fold
from lintel.runtime import materialize_report, small_table
from lintel.storage import checkpoint

POWERS = tuple(tenths / 10 for tenths in range(-10, 21))

# Grid steps per refinement. Keeping one step on each side of the best point narrows the search
# interval by a factor of 8.
SEARCH_STEPS = 16
MAX_REFINEMENTS = 16


def find_best_power(
    df: DataFrame, columns: Sequence[str], powers: Sequence[float] = POWERS
) -> DataFrame:
    """Grid-search `powers` and return each column's `best_lambda` and its `log_likelihood`.

    Ties resolve to the smallest power. Both are null for columns with under two distinct values.
    """
    counts_df = checkpoint(count_values(melt_numbers(df, columns).filter("value > -1")))
    stats_df = materialize_report(_compute_log_means(counts_df, ["col_name"]))
    grid_expr = array_of(map(literal, powers), "DOUBLE")
    candidates_df = stats_df.filter("varies").selectExpr("*", f"{grid_expr} AS powers")
    best_df = (
        _compute_log_likelihoods(counts_df, candidates_df, ["col_name"])
        .groupBy("col_name")
        .agg(
            expr("min_by(power, struct(-per_value, power))").alias("best_lambda"),
            expr("max(per_value * n_values)").alias("log_likelihood"),
        )
    )
    report = stats_df.select("col_name", "n_values").unionByName(
        best_df, allowMissingColumns=True
    )
    return add_missing_report_rows(report, columns, zeros=["n_values"])


def find_best_power_out_of_fold(
    df: DataFrame,
    columns: Sequence[str],
    bounds: tuple[float, float] = (POWERS[0], POWERS[-1]),
    tolerance: float = 1e-6,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Estimate `best_lambda` within `bounds` for each `fold` and column from the other folds.

    The log-likelihood is concave in the power, so its maximum is adjacent to the best point of a
    uniform grid and exceeds it by at most the drop to a neighbouring point. Grids are refined for
    all folds and columns together until that error bound, per value, is within `tolerance`.
    """
    spark = df.sparkSession
    keys = [FOLD_COLUMN, "col_name"]
    fold_counts_df = count_values(
        melt_numbers(df, columns, keep=[FOLD_COLUMN]).filter("value > -1")
    )
    counts_df = checkpoint(
        sum_out_of_fold(fold_counts_df, ["col_name", "value"], ["n"], n_folds)
    )
    stats = {
        (row.fold, row.col_name): row
        for row in _compute_log_means(counts_df, keys).collect()
    }

    best_powers: dict[tuple[int, str], float] = {}
    brackets = {key: bounds for key, group_stats in stats.items() if group_stats.varies}
    for _ in range(MAX_REFINEMENTS):
        if not brackets:
            break
        grids = {
            key: np.linspace(*bracket, SEARCH_STEPS + 1)
            for key, bracket in brackets.items()
        }
        candidates_df = small_table(
            spark,
            [(*key, stats[key].centre, grid.tolist()) for key, grid in grids.items()],
            "fold INT, col_name STRING, centre DOUBLE, powers ARRAY<DOUBLE>",
        )
        scores = {
            (row.fold, row.col_name, row.power): row.per_value
            for row in _compute_log_likelihoods(
                counts_df, candidates_df, keys
            ).collect()
        }
        brackets = {}
        for key, grid in grids.items():
            grid_scores = np.array([scores[(*key, power)] for power in grid])
            peak_idx = int(grid_scores.argmax())
            left = max(peak_idx - 1, 0)
            right = min(peak_idx + 1, SEARCH_STEPS)
            best_powers[key] = float(grid[peak_idx])
            if _bound_peak_error(grid_scores, peak_idx) > tolerance:
                brackets[key] = (grid[left], grid[right])
    if brackets:
        raise ValueError(
            f"no power within a tolerance of {tolerance} for {sorted(brackets)}"
        )

    estimates = [
        (*key, stats[key].n_values if key in stats else 0, best_powers.get(key))
        for key in product(range(n_folds), columns)
    ]
    return small_table(
        spark,
        estimates,
        "fold INT, col_name STRING, n_values BIGINT, best_lambda DOUBLE",
    )


def _bound_peak_error(scores: np.ndarray, peak_idx: int) -> float:
    """Return an upper bound on how far a concave function exceeds its maximum on a uniform grid."""
    if 0 < peak_idx < len(scores) - 1:
        return scores[peak_idx] - min(scores[peak_idx - 1], scores[peak_idx + 1])
    edge, second, third = scores[:3] if peak_idx == 0 else scores[:-4:-1]
    return 2 * second - third - edge


def _compute_log_means(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*keys).agg(
        F.sum("n").alias("n_values"),
        expr("sum(n * log1p(value)) / sum(n)").alias("centre"),
        expr("count(*) > 1").alias("varies"),
    )


def _compute_log_likelihoods(
    counts_df: DataFrame, candidates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the mean log-likelihood, `per_value`, for each group's candidate `powers`.

    `candidates_df` must have one row per group. Values are first divided by their geometric mean,
    which removes the power from the Jacobian term and keeps the variance numerically stable when
    the transformed values are tightly clustered (e.g. years).
    """
    variance_expr = "sum(n * z * z) / sum(n) - pow(sum(n * z) / sum(n), 2)"
    likelihood_expr = f"nanvl(-max(centre) - ln({variance_expr}) / 2, NULL)"
    return (
        counts_df.join(
            broadcast(candidates_df.select(*keys, "centre", "powers")), list(keys)
        )
        .selectExpr(*keys, "n", "centre", "powers", "log1p(value) - centre AS offset")
        .selectExpr("* EXCEPT (powers)", "explode(powers) AS power")
        .selectExpr(
            "*", "coalesce(try_divide(expm1(power * offset), power), offset) AS z"
        )
        .groupBy(*keys, "power")
        .agg(
            F.sum("n").alias("n_values"),
            expr(f"coalesce({likelihood_expr}, double('-inf'))").alias("per_value"),
        )
    )
