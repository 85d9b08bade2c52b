"""Test statistical jobs that have no SQL equivalent against brute-force NumPy implementations."""

import hashlib

import numpy as np
import pytest

from lintel.plans import filling, segments
from tests import brute_force
from tests.brute_force import sorted_non_nan
from tests.support import (
    assert_same_rows,
    load_features_and_labels,
    read,
    load_combined_homes,
)


def digest(home_id: int) -> str:
    return hashlib.md5(f"241:{home_id}".encode()).hexdigest()


def numeric_values(homes) -> dict[str, np.ndarray]:
    return {
        name: sorted_non_nan(values)
        for name, values in homes.select_dtypes("number").items()
    }


def test_pruned_tree(spark, data_dir):
    features, labels = load_features_and_labels(data_dir)
    columns = {name: values.to_numpy() for name, values in features.items()}
    expected, _ = brute_force.build_tree(
        columns, (labels - labels.mean()).to_numpy(), 5, len(labels) / 5000, min_leaf=3
    )
    assert_same_rows(segments.pruned_tree(spark, data_dir), expected)


def test_boosted_stumps(spark, rough_dir):
    features, labels = load_features_and_labels(rough_dir)
    columns = {name: values.to_numpy() for name, values in features.items()}
    residuals, expected = (labels - labels.mean()).to_numpy(), []
    for stump_no in range(1, 26):
        name, threshold, missing_left, _ = brute_force.find_best_split(
            columns, residuals
        )
        left = brute_force.goes_left(columns[name], threshold, missing_left)
        values = [0.2 * brute_force.weight(residuals[mask]) for mask in (left, ~left)]
        residuals = residuals - np.where(left, *values)
        expected.append(
            (
                stump_no,
                name,
                threshold,
                missing_left,
                *values,
                np.sqrt((residuals**2).mean()),
            )
        )
    assert_same_rows(segments.boosted_stumps(spark, rough_dir), expected)


@pytest.fixture(params=["medium_dir", "rough_dir"])
def sketched_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_group_median(spark, sketched_dir):
    groups = dict(
        iter(load_combined_homes(sketched_dir).groupby("neighborhood").lot_frontage)
    )
    estimates = filling.approx_group_median(spark, sketched_dir).collect()
    assert len(estimates) == len(groups)
    for name, n_present, n_missing, median in estimates:
        x = sorted_non_nan(groups[name])
        assert (n_present, n_missing) == (len(x), len(groups[name]) - len(x))
        assert (
            max((x < median).mean(), (x > median).mean()) <= 0.51
            if len(x)
            else median is None
        )
