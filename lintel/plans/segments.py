"""Jobs that fit trees on unimputed numeric features, learning how to route missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.boosting import exact
from lintel.boosting.settings import Settings
from lintel.boosting.training import training_data
from lintel.functions.sql import array_of, quoted
from lintel.operators.folds import FOLD_COLUMN, with_stable_fold
from lintel.plans.homes import KEY, Homes
from lintel.runtime import repartition_if_small

REGULARIZED = Settings(
    n_trees=100, learning_rate=0.1, max_depth=3, l1=0.1, l2=1.0, min_gain=0.01
)


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each numeric feature's highest-gain split for predicting the log price."""
    tables = Homes(spark, data_dir)
    return exact.find_best_split_per_feature(
        tables.labelled, tables.numeric_features, "label"
    )


def pruned_tree(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = 5,
    min_leaf: int = 3,
    min_gain_per_home: float = 1 / 5000,
) -> DataFrame:
    """Fit a regularized tree to `max_depth` and post-prune it into interpretable price segments."""
    tables = Homes(spark, data_dir)
    tree = exact.fit_pruned_tree(
        tables.labelled,
        tables.numeric_features,
        "label",
        max_depth,
        min_leaf,
        min_gain_per_home,
    )
    return tree.withColumnRenamed("n_rows", "n_homes")


def boosted_stumps(
    spark: SparkSession, data_dir: str, n_stumps: int = 25, learning_rate: float = 0.2
) -> DataFrame:
    """Fit an interpretable, exactly reproducible additive price model of decision stumps."""
    tables = Homes(spark, data_dir)
    return exact.fit_boosted_stumps(
        tables.labelled, tables.numeric_features, "label", n_stumps, learning_rate
    )


def regularized_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = REGULARIZED,
) -> DataFrame:
    """Train with L1/L2 regularization and pruning, holding out one fold; score all labelled homes.

    Saves the model and a `trees` table that shows each split's direction for missing values.
    """
    tables = Homes(spark, data_dir)
    feature_names = sorted(tables.numeric_features)
    matrix = with_stable_fold(tables.labelled, KEY).selectExpr(
        KEY,
        f"{FOLD_COLUMN} = 0 AS is_held_out",
        "label",
        f"{array_of(map(quoted, feature_names), 'DOUBLE')} AS features",
    )
    with training_data(
        repartition_if_small(matrix.filter("NOT is_held_out")), feature_names
    ) as data:
        model = data.fit(settings)
    out = tables.output("regularized_boosting", out_dir)
    model.save(out)
    out.write_table("trees", model.nodes(spark))
    return model.predict(matrix, feature_names).drop("features")
