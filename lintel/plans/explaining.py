"""Jobs that explain the saved price model's predictions and detect feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lintel.boosting.explain import Explainer
from lintel.operators.drift import compute_column_drift
from lintel.plans.homes import KEY, PRICE, Homes
from lintel.plans.models import Setup, build_training_matrix, load_or_fit_model
from lintel.runtime import repartition_if_small


def explain_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    setup: Setup = Setup(),
) -> DataFrame:
    """Decompose each unsold home's predicted log price into per-feature Shapley values.

    The contributions are in feature order. Adding them to `base_value`, the mean prediction over
    the labelled homes, gives the home's prediction.
    """
    tables = Homes(spark, data_dir, power=setup.power)
    preparation, model = load_or_fit_model(tables, out_dir, setup)
    feature_names = preparation.feature_names
    explainer = Explainer(
        model, build_training_matrix(tables, preparation), feature_names
    )
    predictions = model.predict(
        preparation.matrix(repartition_if_small(tables.unsold), keep=[KEY]),
        feature_names,
    )
    return explainer.contributions(predictions).select(
        KEY,
        lit(explainer.mean_prediction).alias("base_value"),
        "contributions",
        col("prediction").alias("log_prediction"),
    )


def feature_effect_curves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    setup: Setup = Setup(),
) -> DataFrame:
    """Compute per-feature partial dependence of the predicted log price over the labelled homes."""
    tables = Homes(spark, data_dir, power=setup.power)
    preparation, model = load_or_fit_model(tables, out_dir, setup)
    background = build_training_matrix(tables, preparation)
    return Explainer(model, background, preparation.feature_names).effect_curves()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training (sold) and scoring (unsold) homes."""
    tables = Homes(spark, data_dir)
    drift = compute_column_drift(
        tables.kept, tables.unsold, tables.sold.drop(KEY, PRICE).columns
    )
    return drift.withColumnsRenamed(
        {
            "known_missing_pct": "train_missing_pct",
            "new_missing_pct": "score_missing_pct",
        }
    )
