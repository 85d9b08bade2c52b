"""Tests for the per-row cost of model explanations, using synthetic trees and features."""

import numpy as np
import pytest

from lintel.boosting.explain import Explainer
from lintel.boosting.model import Model
from lintel.boosting.settings import Settings
from lintel.boosting.trees import NO_CUT, Trees
from lintel.runtime import small_table

FEATURE_NAMES = ["grade", "size", "age", "rooms"]


@pytest.mark.parametrize(("depth", "most_visits"), [(1, 1), (3, 3), (5, 24), (8, 384)])
def test_explainer_visits_rows_once_per_branch(spark, depth, most_visits):
    rng = np.random.default_rng(depth)
    trees = Trees.unsplit(4, depth)
    trees.feature[:] = rng.integers(len(FEATURE_NAMES), size=trees.cut.shape)
    trees.cut[:] = rng.integers(1, 4, trees.cut.shape)
    trees.missing_left[:] = rng.integers(2, size=trees.cut.shape)
    trees.cut[3], trees.missing_left[3] = NO_CUT, True
    trees.value[:] = rng.normal(size=trees.value.shape)
    model = Model(
        Settings(4, max_depth=depth),
        FEATURE_NAMES,
        [np.arange(1.0, 4)] * len(FEATURE_NAMES),
        0,
        trees,
    )
    bins = rng.integers(5, size=(len(FEATURE_NAMES), 200))
    rows = [([float(bin_index) or None for bin_index in row],) for row in bins.T]
    matrix = small_table(spark, rows, "features ARRAY<DOUBLE>").coalesce(2)

    explainer = Explainer(model, matrix, FEATURE_NAMES)
    assert len(explainer._branches) <= most_visits
    for leaf, counts in zip(explainer._leaves, explainer._counts, strict=True):
        bits = (
            cond.is_met(bins[cond.feature]) << bit
            for bit, cond in enumerate(leaf.demands)
        )
        bitmasks = sum(bits, np.zeros(len(rows), int))
        assert np.array_equal(
            counts, np.bincount(bitmasks, minlength=2 ** len(leaf.demands))
        )
    for row in explainer.contributions(model.predict(matrix, FEATURE_NAMES)).collect():
        assert explainer.mean_prediction + sum(row.contributions) == pytest.approx(
            row.prediction
        )
