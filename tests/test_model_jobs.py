"""End-to-end tests of the model jobs and their outputs, using small model configurations."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from lintel.boosting.settings import Settings
from lintel.plans import explaining, folding_sql, models
from lintel.plans.models import Setup
from tests.support import load_features_and_labels, read, run_sql

FAST_CONFIG = Setup(
    Settings(n_trees=4, learning_rate=0.3, max_depth=2, wave_size=4),
    kept_features=3,
    n_folds=3,
)
COLUMNS = (
    """id sale_price overall_qual gr_liv_area total_bsmt_sf first_flr_sf second_flr_sf
    lot_frontage neighborhood ms_zoning ms_sub_class""".split()
)


@pytest.fixture(scope="module")
def tables(small_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the sample tables with column rules limited to COLUMNS."""
    data_dir = shutil.copytree(
        small_dir,
        tmp_path_factory.mktemp("short") / "data",
        copy_function=shutil.copyfile,
    )
    rules = pq.read_table(
        data_dir / "column_rules.parquet", filters=[("col_name", "in", COLUMNS)]
    )
    pq.write_table(rules, data_dir / "column_rules.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def short_rmse(spark, tables) -> float:
    """Return the cross-validated RMSE of FAST_CONFIG, which every search must reproduce."""
    cv_pdf = models.cv_rmse(spark, tables, FAST_CONFIG).toPandas()
    labels = load_features_and_labels(tables)[1]
    assert list(cv_pdf.fold) == [0, 1, 2] and cv_pdf.n_homes.sum() == len(labels)
    assert list(cv_pdf.rmse) == pytest.approx([cv_pdf.fold_rmse.mean()] * 3)
    assert cv_pdf.rmse[0] < 0.8 * labels.std()
    return pytest.approx(cv_pdf.rmse[0], abs=1e-5)


def test_held_out_fold_does_not_leak_into_training(
    spark, tables, tmp_path, monkeypatch
):
    fold_by_id = dict(
        zip(*run_sql(tables, folding_sql.STABLE_FOLD_ASSIGN).to_pandas().values.T[:2])
    )
    modified_dir = shutil.copytree(tables, tmp_path / "data")
    train_pdf = read(tables, "homes_train")
    is_held_out = train_pdf.id.map(fold_by_id) == 0
    train_pdf.loc[is_held_out, ["lot_frontage", "first_flr_sf", "sale_price"]] *= 7
    train_pdf.loc[is_held_out, "ms_zoning"] = "new"
    schema = pq.read_schema(f"{tables}/homes_train.parquet")
    pq.write_table(
        pa.Table.from_pandas(train_pdf, schema), modified_dir / "homes_train.parquet"
    )

    fit_selected = models.fit_selected
    fitted_states = []

    def fit_selected_spy(matrix, preparation, setup):
        model, selected = fit_selected(matrix, preparation, setup)
        medians = sorted(preparation.medians.entries.collect())
        fitted_states.append(
            repr((medians, preparation.modes, model.feature_names, model.trees))
        )
        return model, selected

    monkeypatch.setattr(models, "fit_selected", fit_selected_spy)
    for data_dir in (tables, str(modified_dir)):
        cv_df = models.leak_free_cv(
            spark, data_dir, Setup(Settings(n_trees=1, max_depth=2))
        )
    assert sorted(row.fold for row in cv_df.collect()) == [0, 1, 2, 3, 4]
    assert len(set(fitted_states[:5]) & set(fitted_states[5:])) == 1


def test_contributions_sum_to_saved_model_predictions(spark, tables, monkeypatch):
    mean_prediction = (
        models.boosted_fit(spark, tables, setup=FAST_CONFIG)
        .toPandas()
        .prediction.mean()
    )
    monkeypatch.delattr(models, "fit_final")
    explanations_pdf = explaining.explain_prices(
        spark, tables, setup=FAST_CONFIG
    ).toPandas()
    assert sorted(explanations_pdf.id) == sorted(read(tables, "homes_score").id)
    assert np.allclose(explanations_pdf.base_value, mean_prediction)
    assert np.allclose(
        mean_prediction + explanations_pdf.contributions.map(sum),
        explanations_pdf.log_prediction,
    )

    curves_pdf = explaining.feature_effect_curves(
        spark, tables, setup=FAST_CONFIG
    ).toPandas()
    assert curves_pdf[curves_pdf.feature == "overall_qual"].effect.iloc[-1] > 0.15
    assert np.allclose(
        curves_pdf[curves_pdf.feature == "lot_frontage"].mean_prediction,
        [mean_prediction] * 19,
    )
