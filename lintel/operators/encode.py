"""Categorical encoding, and audits of the information that encoding would lose.

Levels are matched exactly: case, whitespace and Unicode normalization form are significant, and the
empty string is a valid level. Integer columns are matched by their decimal representation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    min_by,
)

from lintel.functions.sql import Value, literal, map_lookup, quoted
from lintel.functions.transforms import to_nullable_double
from lintel.operators.columns import assign, count_values, melt, melt_categoricals
from lintel.operators.folds import FOLD_COLUMN, N_FOLDS, sum_out_of_fold
from lintel.operators.joins import join_lookup
from lintel.operators.ordering import rank_within
from lintel.operators.rows import rank_report_rows
from lintel.runtime import materialize_report, small_table

CategoryCodes = Mapping[str, Mapping[str, float]]

# The level imputed when an attribute is absent; the natural base level for dummy encoding.
ABSENT_LEVEL = "0"

_MEAN_TARGET_EXPR = "target_sum / n_rows AS mean_target"


def apply_codes(df: DataFrame, codes: CategoryCodes) -> DataFrame:
    """Replace the levels of each column in `codes` with their codes, or null if null or unmapped."""
    return assign(df, {name: code_lookup_expr(name, codes) for name in codes})


def code_lookup_expr(column: str, codes: CategoryCodes) -> str:
    """Return a SQL expression that maps the column's level to its code."""
    return map_lookup(quoted(column), codes[column])


def count_unmapped_levels(
    df: DataFrame, codes: CategoryCodes, keep: Sequence[str] = ()
) -> DataFrame:
    """Count the levels that `apply_codes` would map to null, as (`*keep`, `col_name`, `value`, `n`)."""
    unmapped_exprs = {
        name: f"IF({code_lookup_expr(name, codes)} IS NULL, CAST({quoted(name)} AS STRING), NULL)"
        for name in codes
    }
    return count_values(melt(df, unmapped_exprs, "STRING", keep))


def find_unseen_levels(
    reference_df: DataFrame, current_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return the levels found only in `current_df`, each with its `n_rows` and `first_key`."""
    reference_levels_df = melt_categoricals(reference_df, columns)
    current_levels_df = melt_categoricals(current_df, columns, keep=[key])
    return (
        current_levels_df.unionByName(reference_levels_df, allowMissingColumns=True)
        .filter("value IS NOT NULL")
        .groupBy("col_name", "value")
        .agg(
            count(key).alias("n_rows"),
            F.min(key).alias("first_key"),
            count("*").alias("n_all"),
        )
        .filter("n_rows = n_all")
        .drop("n_all")
    )


def compare_codes_with_target(
    df: DataFrame, codes: CategoryCodes, target: str
) -> DataFrame:
    """Return each mapped level's `code_value`, `mean_target` and rank by that mean (`place`).

    The mean and rank are null for levels that have no rows with a target.
    """
    codes_df = small_table(
        df.sparkSession,
        [
            (name, level, code)
            for name, mapping in codes.items()
            for level, code in mapping.items()
        ],
        "col_name STRING, value STRING, code_value DOUBLE",
    )
    totals_df = aggregate_target(
        melt_categoricals(df, codes, keep=[target]), ["col_name", "value"], target
    )
    report_df = codes_df.join(totals_df, ["col_name", "value"], "left").selectExpr(
        "col_name",
        "value",
        "code_value",
        "coalesce(n_rows, 0) AS n_rows",
        _MEAN_TARGET_EXPR,
    )
    ranked_df = rank_report_rows(
        report_df, [asc_nulls_last("mean_target"), "value"], ["col_name"]
    )
    return ranked_df.withColumn("place", expr("IF(n_rows > 0, place, NULL)"))


def aggregate_target(df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Compute `n_rows` and `target_sum` per non-null key, skipping missing targets. Supports streaming."""
    return (
        df.selectExpr(
            *map(quoted, keys), f"{to_nullable_double(quoted(target))} AS _target"
        )
        .dropna()
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"), F.sum("_target").alias("target_sum"))
    )


def rank_by_mean(
    totals_df: DataFrame, level_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `mean_target` and its ascending `rank` to `aggregate_target` output; smaller level wins ties."""
    ranked_df = rank_within(
        totals_df.selectExpr("*", _MEAN_TARGET_EXPR),
        partition_cols,
        ["mean_target", level_col],
        "rank",
    )
    return ranked_df.withColumn("rank", col("rank").cast("int"))


def rank_encode(
    df: DataFrame,
    train_df: DataFrame,
    column: str,
    target: str,
    output_col: str,
    stand_ins: Mapping[Value, Value] | None = None,
) -> DataFrame:
    """Add `output_col`, the rank of each row's level by mean target in `train_df`.

    An unranked level uses the rank of its fallback level in `stand_ins`, if any, or else gets null.
    """
    ranks_df = rank_by_mean(aggregate_target(train_df, [column], target), column)
    level_col = quoted(column)
    level_exprs = [level_col] + [
        f"IF({level_col} = {literal(fallback)}, {literal(level)}, NULL)"
        for level, fallback in (stand_ins or {}).items()
    ]
    codes_df = (
        ranks_df.selectExpr(
            "rank",
            f"posexplode(array({', '.join(level_exprs)})) AS (_borrowed, {level_col})",
        )
        .dropna()
        .groupBy(column)
        .agg(min_by("rank", "_borrowed").alias(output_col))
    )
    return join_lookup(df, codes_df, [column])


def rank_encode_out_of_fold(
    df: DataFrame, output_cols: Mapping[str, str], target: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Rank-encode each column into its output column, fitting each `fold` on the other folds."""
    encoded_df = df
    for column, output_col in output_cols.items():
        fold_totals_df = aggregate_target(df, [FOLD_COLUMN, column], target)
        oof_totals_df = sum_out_of_fold(
            fold_totals_df, [column], ["n_rows", "target_sum"], n_folds
        )
        codes_df = rank_by_mean(oof_totals_df, column, [FOLD_COLUMN]).select(
            FOLD_COLUMN, column, col("rank").alias(output_col)
        )
        encoded_df = join_lookup(encoded_df, codes_df, [FOLD_COLUMN, column])
    return encoded_df


def get_base_levels(levels_df: DataFrame) -> DataFrame:
    """Return the dropped `base` level per `col_name`: `ABSENT_LEVEL` if present, else the min `value`."""
    base_level = expr(
        f"min(struct(value <> {literal(ABSENT_LEVEL)}, value)).value"
    ).alias("base")
    return levels_df.groupBy("col_name").agg(base_level)


def dummy_encode_sparse(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Dummy-encode in sparse format, with one (`*keep`, `col_name`, `feature`) row per nonzero entry.

    Only each column's base level is collected to the driver, so there is no limit on cardinality.
    """
    base_levels_df = materialize_report(
        get_base_levels(count_values(melt_categoricals(df, columns)))
    )
    return (
        melt_categoricals(df, columns, keep)
        .join(broadcast(base_levels_df), "col_name")
        .filter("value <> base")
        .select(*keep, "col_name", concat_ws("_", "col_name", "value").alias("feature"))
    )
