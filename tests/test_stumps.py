"""Tests that boosted stumps avoid repeated full-table aggregation and clean up temporary files."""

import numpy as np

from lintel.boosting import exact
from lintel.runtime import small_table
from lintel.storage import get_shared_folder
from tests import brute_force
from tests.support import assert_same_rows


def test_only_first_stump_aggregates_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 9, (2, 200)).astype(float)
    labels = 3 * (a > 6) + 2 * (b < 2) + rng.normal(0, 0.3, 200)
    b[b == 1] = np.nan
    features, residuals, expected = {"a": a, "b": b}, labels - labels.mean(), []
    for stump_no in range(1, 5):
        feature, threshold, missing_left, _ = brute_force.find_best_split(
            features, residuals
        )
        left_mask = brute_force.goes_left(features[feature], threshold, missing_left)
        leaf_values = [
            0.5 * brute_force.weight(residuals[mask])
            for mask in (left_mask, ~left_mask)
        ]
        residuals = residuals - np.where(left_mask, *leaf_values)
        rmse = np.sqrt((residuals**2).mean())
        expected.append(
            (stump_no, feature, threshold, missing_left, *leaf_values, rmse)
        )

    melt_numbers = exact.melt_numbers
    input_row_counts = []

    def melt_numbers_spy(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return melt_numbers(df, *args, **kwargs)

    monkeypatch.setattr(exact, "melt_numbers", melt_numbers_spy)
    train_df = small_table(spark, zip(a, b, labels), "a DOUBLE, b DOUBLE, label DOUBLE")
    entries_before = get_shared_folder(spark).names()
    assert_same_rows(
        exact.fit_boosted_stumps(train_df, ["a", "b"], "label", 4, 0.5), expected
    )
    assert input_row_counts == [200]
    assert get_shared_folder(spark).names() == entries_before
