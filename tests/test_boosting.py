"""Tests for the boosted tree learner, using synthetic data with a known signal."""

from copy import copy
from dataclasses import replace

import numpy as np
import pytest

from lintel.boosting import training
from lintel.boosting.explain import Explainer
from lintel.boosting.model import Model
from lintel.boosting.settings import Settings
from lintel.boosting.training import training_data
from lintel.boosting.trees import Trees
from lintel.boosting.waves import TreeWave
from lintel.runtime import small_table
from tests import brute_force

FEATURE_NAMES = ["a", "b", "gappy", "flag", "noise", "constant", "empty"]
SCHEMA = "id BIGINT, fold INT, label DOUBLE, features ARRAY<DOUBLE>"
N_ROWS = 900


@pytest.fixture(scope="module")
def planted() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    a, b, nullable, noise = rng.integers(0, 12, (4, N_ROWS)) / 11
    flag = 1.0 * (rng.random(N_ROWS) < 0.1)
    labels = (
        10 * np.sin(np.pi * a * b)
        + 8 * nullable
        + 4 * flag
        + rng.normal(0, 0.5, N_ROWS)
    )
    nullable[nullable > 0.8] = np.nan
    return (
        np.column_stack(
            [a, b, nullable, flag, noise, np.ones(N_ROWS), np.full(N_ROWS, np.nan)]
        ),
        labels,
    )


def make_training_matrix(spark, features, labels):
    """Build a training DataFrame with missing values as NaN in even rows and null in odd rows."""
    rows = [
        (
            index,
            index % 3,
            label,
            [None if index % 2 and np.isnan(x) else x for x in values],
        )
        for index, (values, label) in enumerate(zip(features.tolist(), labels))
    ]
    return small_table(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def matrix(spark, planted):
    return make_training_matrix(spark, *planted)


@pytest.fixture(scope="module")
def data(matrix):
    with training_data(matrix, FEATURE_NAMES) as binned:
        yield binned


def collect_predictions(model: Model, matrix) -> np.ndarray:
    predictions = model.predict(matrix, model.feature_names).toPandas()
    return predictions.sort_values("id").prediction.to_numpy()


def leaves_by_tree(spark, model: Model, features):
    """Traverse the model's node table and yield each tree's (leaf value, row mask) pairs."""
    for _, nodes in model.nodes(spark).toPandas().groupby("tree_no"):
        node_masks = {1: np.ones(len(features), bool)}
        leaves = []
        for node in nodes.itertuples():
            mask = node_masks[node.node_no]
            if node.feature is None:
                leaves.append((node.leaf_value, mask))
                continue
            left = brute_force.goes_left(
                features[:, FEATURE_NAMES.index(node.feature)],
                node.threshold,
                node.missing_left,
            )
            node_masks.update(
                {2 * node.node_no: mask & left, 2 * node.node_no + 1: mask & ~left}
            )
        yield leaves


@pytest.mark.parametrize(
    "penalties", [{"l2": 0.0}, {"l1": 5.0, "l2": 3.0, "min_gain": 40.0, "min_leaf": 25}]
)
def test_defaults_to_sequential_boosting(data, matrix, planted, penalties):
    features, labels = planted
    params = Settings(n_trees=4, learning_rate=0.5, **penalties)
    columns = dict(zip(FEATURE_NAMES, features.T))
    options = {
        name: getattr(params, name) for name in ("min_gain", "min_leaf", "l1", "l2")
    }
    thresholds = {
        name: np.unique(brute_force.sorted_non_nan(values))[:-1]
        for name, values in columns.items()
    }
    expected = np.full(N_ROWS, labels.mean())
    for _ in range(params.n_trees):
        _, step = brute_force.build_tree(
            columns, labels - expected, 3, thresholds=thresholds, **options
        )
        expected += 0.5 * step
    assert collect_predictions(data.fit(params), matrix) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("wave_size", [1, 2])
def test_outlier_label_is_not_clipped(spark, wave_size):
    matrix = spark.range(150_000).selectExpr(
        "id",
        "IF(id = 0, 1e6, 1500 * (id % 2)) AS label",
        "array(id % 2, int(id = 0)) AS features",
    )
    with training_data(matrix, ["common", "rare"]) as data:
        model = data.fit(Settings(n_trees=1, max_depth=1, l2=0, wave_size=wave_size))
    assert model.top_features(1) == ("rare",)
    assert model.trees.gain.item() == pytest.approx(5e11, rel=0.002)


def test_wave_leaf_values_match_sequential_boosting(spark, data, matrix, planted):
    features, labels = planted
    model = data.fit(
        Settings(n_trees=60, min_leaf=10, l1=0.5, min_gain=2.0, wave_size=64)
    )
    fitted = np.full(N_ROWS, labels.mean())
    leaf_counts = []
    for leaves in leaves_by_tree(spark, model, features):
        leaf_counts.append(len(leaves))
        for value, mask in leaves:
            assert mask.sum() >= 10
            assert value == pytest.approx(
                0.1 * brute_force.weight((labels - fitted)[mask], l1=0.5), abs=1e-6
            )
            fitted[mask] += value
    assert len(leaf_counts) == 60 and min(leaf_counts) < max(leaf_counts) == 8
    assert collect_predictions(model, matrix) == pytest.approx(fitted, abs=1e-6)


def test_per_tree_rmse_matches_truncated_model(data, matrix, planted):
    params = Settings(n_trees=40, subsample=0.6, wave_size=64)
    held_out = np.arange(N_ROWS) % 3 == 1
    fit = data.fit_folds(params, [0, 1])[1]
    (truncated_fit,) = data.fit_folds(replace(params, n_trees=17), [1])
    squared_errors = (
        collect_predictions(truncated_fit.model, matrix) - planted[1]
    ) ** 2
    assert np.array_equal(
        fit.model.first(17).trees.value, truncated_fit.model.trees.value
    )
    assert fit.held_out_rmse[16] == pytest.approx(
        np.sqrt(squared_errors[held_out].mean())
    )
    assert fit.train_rmse[16] == pytest.approx(
        np.sqrt(squared_errors[~held_out].mean())
    )


def assert_same_model(actual: Model, expected: Model) -> None:
    assert actual.base == expected.base
    assert all(map(np.array_equal, actual.thresholds, expected.thresholds))
    assert all(
        map(np.array_equal, vars(actual.trees).values(), vars(expected.trees).values())
    )


def test_held_out_rows_do_not_leak_into_training(spark, data, planted):
    features, labels = (values.copy() for values in planted)
    features[::3], labels[::3] = (
        1.05 * np.nan_to_num(features[::3], nan=-3) - 0.2,
        90 * labels[::3],
    )
    features[::6, 0] = np.nan
    with training_data(
        make_training_matrix(spark, features, labels), FEATURE_NAMES
    ) as perturbed:
        for params in (
            Settings(n_trees=3, max_bins=5),
            Settings(max_bins=5, wave_size=64),
        ):
            fit, perturbed_fit = (
                dataset.fit_folds(params, [0])[0] for dataset in (data, perturbed)
            )
            assert_same_model(fit.model, perturbed_fit.model)
            assert max(map(len, fit.model.thresholds)) <= 4
            assert fit.held_out_rmse[-1] < perturbed_fit.held_out_rmse[-1]


@pytest.mark.parametrize(("n_trees", "wave_size"), [(3, 1), (20, 64)])
def test_distributed_training_produces_same_model(
    data, matrix, monkeypatch, n_trees, wave_size
):
    params = Settings(n_trees=n_trees, subsample=0.5, wave_size=wave_size)
    expected = data.fit(params)
    limits = {
        "training.PARTITION_ROWS": (1, 100),
        "rows.BATCH_VALUES": 40 * len(FEATURE_NAMES),
        "rows.SETTLING_COST": (0, 0),
        "rows.SETTLINGS_PER_CHECKPOINT": 2,
        "sequential.COLLECTED_PARTITIONS": 2,
        "waves.MERGE_FAN_IN": 2,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"lintel.boosting.{name}", value)
    with training_data(matrix.orderBy("label"), FEATURE_NAMES) as partitioned:
        assert partitioned.n_partitions >= 9 and partitioned.signature == data.signature
        assert_same_model(partitioned.fit(params), expected)


def test_multi_partition_waves_collect_only_trees(data, matrix, monkeypatch):
    params = Settings(n_trees=8, subsample=0.5, wave_size=64)
    expected = data.fit(params)
    to_arrow = type(matrix).toArrow
    collected_columns = set()

    def spy_to_arrow(df):
        collected_columns.update(df.columns)
        return to_arrow(df)

    monkeypatch.setattr(
        "lintel.boosting.training.PARTITION_ROWS", (N_ROWS, N_ROWS // 4)
    )
    monkeypatch.setattr(type(matrix), "toArrow", spy_to_arrow)
    with training_data(matrix, FEATURE_NAMES) as partitioned:
        assert partitioned.n_partitions == 4
        assert_same_model(partitioned.fit(params), expected)
    assert "cut" in collected_columns and "sums" not in collected_columns


def test_clearing_cache_during_training_does_not_change_model(
    spark, matrix, monkeypatch
):
    monkeypatch.setattr("lintel.boosting.rows.SETTLING_COST", (0, 0))
    params = Settings(n_trees=30, wave_size=64)
    with training_data(matrix, FEATURE_NAMES) as data:
        (expected,) = data.fit_folds(params, [0])
        (actual,) = data.fit_folds(
            params, [0], stop=lambda errors: spark.catalog.clearCache()
        )
    assert_same_model(actual.model, expected.model)


def test_each_tree_uses_distinct_row_subsample(data):
    samples = TreeWave(0, Trees.unsplit(60), np.zeros(60)).samples(
        Settings(subsample=0.6)
    )
    assert set(samples.sum(axis=1)) == {60} and len(np.unique(samples, axis=0)) == 60
    stump_params = Settings(n_trees=20, learning_rate=1e-4, max_depth=1, wave_size=64)
    full_gain = data.fit(stump_params).trees.gain.mean()
    for wave_size in (1, 64):
        gains = data.fit(
            replace(stump_params, subsample=0.6, wave_size=wave_size)
        ).trees.gain
        assert (
            gains.mean() / full_gain == pytest.approx(0.6, abs=0.05)
            and gains.std() > 0.01 * full_gain
        )


def test_shapley_values_and_partial_dependence_match_brute_force(
    spark, data, matrix, planted
):
    model = data.fit(Settings(n_trees=8, min_gain=30, wave_size=64))
    features = planted[0]
    nodes = model.nodes(spark).toPandas().set_index("node_no")
    trees = [tree_nodes for _, tree_nodes in nodes.groupby("tree_no")]
    background = dict(zip(FEATURE_NAMES, features.T))
    explainer = Explainer(model, matrix, FEATURE_NAMES)
    for row in explainer.contributions(matrix.where("id < 6")).collect():
        expected = brute_force.shapley_values(
            trees, dict(zip(FEATURE_NAMES, features[row.id])), background
        )
        assert row.contributions == pytest.approx(expected, abs=1e-9)

    curves = explainer.effect_curves(n_parts=4).toPandas()
    for name, values in background.items():
        grid, curve = brute_force.sorted_non_nan(values), curves[curves.feature == name]
        if len(set(grid)) > 4:
            grid = grid[-(-np.arange(1, 4) * len(grid) // 4) - 1]
        means = [
            model.base
            + sum(
                brute_force.tree_expected_value(tree, {}, perturbed) for tree in trees
            )
            for perturbed in (
                background | {name: np.full(N_ROWS, x)} for x in np.unique(grid)
            )
        ]
        assert list(curve.feature_value) == list(np.unique(grid))
        assert list(curve.mean_prediction) == pytest.approx(means)
        assert list(curve.effect) == pytest.approx(
            [mean - means[0] for mean in means], abs=1e-9
        )


def test_importances_rank_informative_features_first(data):
    importances = dict(data.fit(Settings(n_trees=40, wave_size=64)).importances())
    assert set(list(importances)[:4]) == {"a", "b", "gappy", "flag"}
    assert importances["constant"] == importances["empty"] == 0
    assert sum(importances.values()) == pytest.approx(1)


def test_model_splits_only_on_selected_features(data):
    importances = data.fit(
        Settings(n_trees=10, wave_size=64), ["b", "noise"]
    ).importances()
    assert {name for name, importance in importances if importance} == {"b", "noise"}


def test_loaded_model_preserves_predictions_and_rejects_mismatched_features(
    data, matrix, out
):
    model = data.fit(Settings(n_trees=10, wave_size=64))
    model.save(out)
    loaded = Model.load(out)
    assert loaded.settings == model.settings
    assert np.array_equal(
        collect_predictions(loaded, matrix), collect_predictions(model, matrix)
    )
    with pytest.raises(ValueError, match="features differ"):
        loaded.predict(matrix, FEATURE_NAMES[::-1])


@pytest.mark.parametrize("labels", [[3.0], [3.0, 3.0, 3.0], [2.0, 4.0]])
def test_predicts_mean_when_features_are_constant(spark, labels):
    constant_df = make_training_matrix(spark, np.ones((len(labels), 1)), labels)
    with training_data(constant_df, ["constant"]) as binned:
        model = binned.fit(Settings(n_trees=2, max_depth=2))
    assert list(collect_predictions(model, constant_df)) == [3.0] * len(labels)
    assert model.importances() == [("constant", 0.0)]


def test_training_rmse_decreases_monotonically_at_max_depth(data):
    (fit,) = data.fit_folds(Settings(n_trees=6, max_depth=8), [0])
    assert (np.diff(fit.train_rmse) < 0).all()


@pytest.mark.parametrize(
    "setting",
    [{"n_trees": 0}, {"max_depth": 9}, {"subsample": 0}, {"l2": -1}, {"max_bins": 1}],
)
def test_rejects_invalid_params(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Settings(**setting)
