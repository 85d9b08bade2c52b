"""Jobs that impute missing values in the home data, one strategy per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.operators import impute
from lintel.operators.folds import FOLD_COLUMN, with_stable_fold
from lintel.operators.rows import ORIGIN_COLUMN
from lintel.plans.homes import FRONTAGE, KEY, NEIGHBORHOOD, Homes


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute constants where a missing value means an absent amenity or typical functionality."""
    tables = Homes(spark, data_dir)
    constants = tables.rules.constants
    df = tables.stacked.select(ORIGIN_COLUMN, KEY, *tables.in_table_order(constants))
    return impute.fill_constants(df, constants)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the mode in categorical columns where a missing value just means unrecorded."""
    tables = Homes(spark, data_dir)
    mode_columns = tables.in_table_order(tables.rules.filled_by("mode"))
    return impute.fill_modes(
        tables.stacked.select(ORIGIN_COLUMN, KEY, *mode_columns), mode_columns
    )


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lot frontage with the exact median of the home's neighborhood."""
    frontage_df = Homes(spark, data_dir).stacked.select(
        ORIGIN_COLUMN, KEY, NEIGHBORHOOD, FRONTAGE
    )
    return impute.fill_group_median(frontage_df, FRONTAGE, NEIGHBORHOOD)


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each neighborhood's median frontage with a quantile sketch to avoid a sort."""
    return impute.compute_approx_group_medians(
        Homes(spark, data_dir).stacked, FRONTAGE, NEIGHBORHOOD
    )


def out_of_fold_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each fold with the other folds' modes and medians to prevent data leakage."""
    tables = Homes(spark, data_dir)
    mode_columns = tables.in_table_order(tables.rules.filled_by("mode"))
    folded_df = with_stable_fold(
        tables.kept.select(KEY, NEIGHBORHOOD, FRONTAGE, *mode_columns), KEY
    )
    mode_imputed_df = impute.fill_modes_out_of_fold(folded_df, mode_columns)
    imputed_df = impute.fill_group_median_out_of_fold(
        mode_imputed_df, FRONTAGE, NEIGHBORHOOD
    )
    return imputed_df.select(KEY, FOLD_COLUMN, FRONTAGE, *mode_columns)
