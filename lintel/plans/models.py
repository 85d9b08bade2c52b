"""Jobs that fit, apply and cross-validate the gradient-boosted price model."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lintel.boosting.model import Model
from lintel.boosting.settings import Settings
from lintel.boosting.training import TrainingData, training_data
from lintel.boosting.tuning import refit_on_top_features
from lintel.boosting.validation import (
    Trial,
    Validator,
    fold_errors,
    held_out_predictions,
)
from lintel.functions.transforms import from_log_label
from lintel.operators.columns import select_features
from lintel.operators.folds import (
    FOLD_COLUMN,
    N_FOLDS,
    with_balanced_fold,
    with_stable_fold,
)
from lintel.operators.preparation import Preparation
from lintel.operators.recipe import Recipe
from lintel.operators.rows import ORIGIN_COLUMN
from lintel.plans.homes import KEY, MODEL_TABLES, PRICE, Homes, with_label
from lintel.runtime import run_concurrently, small_table, repartition_if_small
from lintel.storage import stored

# Maximum trees per training batch (wave) for models with 500 or more trees. A wave size of 1
# gives exact boosting, but costs thousands of passes over the data per model.
WAVE_SIZE = 64

# Hyperparameters of the final model.
FINAL = Settings(
    n_trees=1400,
    learning_rate=0.03,
    max_depth=3,
    min_leaf=3,
    subsample=0.6,
    wave_size=WAVE_SIZE,
)

# Baseline: gradient boosting without regularization or subsampling.
PLAIN = Settings(n_trees=100, learning_rate=0.1, max_depth=3, l2=0.0)


@dataclass(frozen=True)
class Setup:
    """Model job options: hyperparameters, selected feature count, fold count and Box-Cox power."""

    settings: Settings = FINAL
    kept_features: int = 130
    n_folds: int = N_FOLDS
    power: float = Recipe.power


def build_training_matrix(tables: Homes, preparation: Preparation) -> DataFrame:
    """Build the feature matrix of the labelled homes, including their key and label."""
    return preparation.matrix(
        repartition_if_small(tables.labelled), keep=[KEY, "label"]
    )


def build_cv_matrix(tables: Homes, preparation: Preparation, n_folds: int) -> DataFrame:
    """Build the training matrix with balanced folds, assigned by id and shared by all trials."""
    fold_assignments = stored(
        with_balanced_fold(tables.labelled.select(KEY), KEY, n_folds)
    )
    folded_df = stored(
        repartition_if_small(tables.labelled).join(fold_assignments, KEY)
    )
    return preparation.matrix(folded_df, keep=[KEY, FOLD_COLUMN, "label"])


def prepare_cv_data(
    tables: Homes, setup: Setup
) -> AbstractContextManager[TrainingData]:
    """Return a context manager for the preprocessed training data with cross-validation folds."""
    preparation = tables.learn()
    matrix = build_cv_matrix(tables, preparation, setup.n_folds)
    return training_data(matrix, preparation.feature_names)


def fit_final(tables: Homes, preparation: Preparation, settings: Settings) -> Model:
    """Fit a model on all labelled homes using all features."""
    with training_data(
        build_training_matrix(tables, preparation), preparation.feature_names
    ) as data:
        return data.fit(settings)


def fit_selected(
    matrix: DataFrame, preparation: Preparation, setup: Setup
) -> tuple[Model, tuple[str, ...]]:
    """Refit on an initial model's most important features; return the new model and their names."""
    with training_data(matrix, preparation.feature_names) as data:
        initial_model = data.fit(setup.settings)
        k = setup.kept_features
        return refit_on_top_features(
            data, initial_model, k
        ), initial_model.top_features(k)


def load_or_fit_model(
    tables: Homes, out_dir: str | None, setup: Setup, refit: bool = False
) -> tuple[Preparation, Model]:
    """Return the recipe fitted on these tables and the saved model trained on all its features.

    If no saved model exists or `refit` is set, first fit the model and save it with the recipe.
    """
    out = tables.output("boosted_fit", out_dir, MODEL_TABLES, setup)
    preparation = tables.learn()
    if refit or not Model.is_saved(out):
        model = fit_final(tables, preparation, setup.settings)
        preparation.save(out)
        model.save(out)
    return preparation, Model.load(out)


def predict_home_prices(
    rows: DataFrame, preparation: Preparation, model: Model, keep: list[str]
) -> DataFrame:
    """Score raw home records, returning the `keep` columns, `log_prediction` and the price."""
    predictions = model.predict(
        preparation.matrix(repartition_if_small(rows), keep), preparation.feature_names
    )
    return predictions.selectExpr(
        *keep,
        "prediction AS log_prediction",
        f"{from_log_label('prediction')} AS {PRICE}",
    )


def build_importance_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return the model's features with their `importance` and rank (`place`)."""
    rows = [(*feature, rank) for rank, feature in enumerate(model.importances(), 1)]
    return small_table(spark, rows, "feature STRING, importance DOUBLE, place INT")


def boosted_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    setup: Setup = Setup(),
) -> DataFrame:
    """Fit and save the final model on all features, then reload it and score the labelled homes."""
    tables = Homes(spark, data_dir, power=setup.power)
    preparation, model = load_or_fit_model(tables, out_dir, setup, refit=True)
    matrix = build_training_matrix(tables, preparation)
    return model.predict(matrix, preparation.feature_names).drop("features")


def predict_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    setup: Setup = Setup(),
) -> DataFrame:
    """Score the unsold homes with the model saved by `boosted_fit`, fitting it if necessary."""
    tables = Homes(spark, data_dir, power=setup.power)
    return predict_home_prices(
        tables.unsold, *load_or_fit_model(tables, out_dir, setup), keep=[KEY]
    )


def feature_importance(
    spark: SparkSession, data_dir: str, setup: Setup = Setup()
) -> DataFrame:
    """Rank all preprocessed features by their mean split gain in the final model."""
    tables = Homes(spark, data_dir, power=setup.power)
    return build_importance_table(
        spark, fit_final(tables, tables.learn(), setup.settings)
    )


def selected_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    setup: Setup = Setup(),
) -> DataFrame:
    """Write all homes' top features (130 by default) in importance order, for other estimators."""
    tables = Homes(spark, data_dir, power=setup.power)
    out = tables.output("selected_feature_matrix", out_dir)
    preparation = tables.learn()
    top_features = fit_final(tables, preparation, setup.settings).top_features(
        setup.kept_features
    )
    out.write_json("kept_features.json", top_features)
    matrix = preparation.matrix(
        repartition_if_small(with_label(tables.stacked)),
        keep=[ORIGIN_COLUMN, KEY, "label"],
    )
    selected_matrix = select_features(matrix, preparation.feature_names, top_features)
    return out.write_table("selected_matrix", selected_matrix)


def cv_rmse(spark: SparkSession, data_dir: str, setup: Setup = Setup()) -> DataFrame:
    """Compute the cross-validated log price RMSE (five folds and `FINAL` by default)."""
    with prepare_cv_data(Homes(spark, data_dir, power=setup.power), setup) as data:
        (score,) = Validator(data).score([Trial(setup.settings)])
    rows = [
        (*fold_and_size, rmse_curve[-1], score.rmse)
        for fold_and_size, rmse_curve in zip(data.fold_sizes.items(), score.held_out)
    ]
    return small_table(
        spark, rows, "fold INT, n_homes BIGINT, fold_rmse DOUBLE, rmse DOUBLE"
    )


def plain_boosting_cv(
    spark: SparkSession, data_dir: str, setup: Setup = Setup(PLAIN)
) -> DataFrame:
    """Cross-validate the baseline boosting model and return each home's out-of-fold prediction."""
    tables = Homes(spark, data_dir, power=setup.power)
    preparation = tables.learn()
    matrix = build_cv_matrix(tables, preparation, setup.n_folds)
    with training_data(matrix, preparation.feature_names) as data:
        fold_results = dict(
            zip(data.fold_sizes, data.fit_folds(setup.settings, list(data.fold_sizes)))
        )
    rmse = sum(result.held_out_rmse[-1] for result in fold_results.values()) / len(
        fold_results
    )
    predictions = held_out_predictions(
        matrix,
        data.feature_names,
        {fold: result.model for fold, result in fold_results.items()},
    )
    return predictions.drop("features").withColumn("rmse", lit(rmse))


def leak_free_cv(
    spark: SparkSession, data_dir: str, setup: Setup = Setup()
) -> DataFrame:
    """Cross-validate with imputation, encoding, binning and feature selection fitted per fold."""
    tables = Homes(spark, data_dir, power=setup.power)
    recipe = tables.recipe
    folded_df = with_stable_fold(tables.labelled, KEY, setup.n_folds)

    def predict_fold(fold: int) -> DataFrame:
        train_df = folded_df.filter(col(FOLD_COLUMN) != fold)
        validation_df = folded_df.filter(col(FOLD_COLUMN) == fold)
        preparation = Preparation.learn(train_df, recipe)
        model, _ = fit_selected(
            preparation.matrix(train_df, keep=[KEY, "label"]), preparation, setup
        )
        fold_predictions = model.predict(
            preparation.matrix(validation_df, keep=[FOLD_COLUMN, "label"]),
            preparation.feature_names,
        )
        return fold_predictions.withColumn("n_features", lit(len(preparation.features)))

    folds = [row.fold for row in folded_df.select(FOLD_COLUMN).distinct().collect()]
    predictions = reduce(
        DataFrame.unionByName, run_concurrently(spark, predict_fold, folds, N_FOLDS)
    )
    errors = fold_errors(predictions, keep=["n_features"])
    return errors.selectExpr(
        FOLD_COLUMN, "n_rows AS n_homes", "n_features", "fold_rmse", "rmse"
    )
