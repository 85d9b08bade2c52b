"""Tests for the `pyspark.ml` stages, using Spark's GBTRegressor as an independent baseline."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql.functions import expr

from lintel.ml import BoostedTreeRegressor, FeaturePreparer
from lintel.plans.homes import Homes
from lintel.storage import checkpoint
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def homes(spark, small_dir) -> Homes:
    return Homes(spark, small_dir)


def test_pipeline_stages_support_tuning_and_persistence(homes, out):
    recipe = homes.recipe.only(["overall_qual", "total_sf", "ms_zoning"])
    train_df = homes.labelled.select("id", "label", *recipe.inputs)
    regressor = BoostedTreeRegressor(n_trees=6, max_depth=2, wave_size=6)
    cross_validator = CrossValidator(
        estimator=Pipeline(stages=[FeaturePreparer(recipe), regressor]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(regressor.learning_rate, [0.01, 0.3])
        .build(),
        evaluator=RegressionEvaluator(),
        numFolds=2,
    )
    best_model = cross_validator.fit(train_df).bestModel
    assert best_model.stages[-1].state.settings.learning_rate == 0.3
    best_model.save(out.path)
    assert_same_rows(
        PipelineModel.load(out.path).transform(train_df),
        best_model.transform(train_df),
        tolerance=0,
    )


def test_held_out_rmse_is_no_worse_than_spark_gbt_baseline(homes):
    matrix = checkpoint(
        FeaturePreparer(homes.recipe).fit(homes.labelled).transform(homes.labelled)
    )
    vector_df = matrix.withColumn(
        "features", array_to_vector(expr("transform(features, x -> nvl(x, -9))"))
    )

    def compute_held_out_rmse(estimator, df) -> float:
        model = estimator.fit(df.filter("pmod(hash(id), 4) > 0"))
        return RegressionEvaluator().evaluate(
            model.transform(df.filter("pmod(hash(id), 4) = 0"))
        )

    # Spark's squared loss has twice the gradient, so halve stepSize to match the learning rate.
    baseline_rmse = compute_held_out_rmse(
        GBTRegressor(maxIter=25, stepSize=0.1, maxDepth=3, seed=1), vector_df
    )
    rmse = compute_held_out_rmse(
        BoostedTreeRegressor(n_trees=25, learning_rate=0.2), matrix
    )
    assert rmse < 1.02 * baseline_rmse
