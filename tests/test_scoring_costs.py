"""Tests for the per-row cost of ensemble scoring, using synthetic trees."""

import numpy as np
import pytest

from lintel.boosting.trees import Trees


@pytest.mark.parametrize(
    ("depth", "n_lookups"), [(1, 2), (2, 3), (3, 5), (4, 5), (5, 9), (8, 9)]
)
def test_shallow_trees_share_leaf_value_lookups(depth, n_lookups):
    rng = np.random.default_rng(depth)
    trees = Trees.unsplit(9, depth)
    lookups = []
    trees.feature[:], trees.cut[:] = rng.integers(1, 4, (2, *trees.cut.shape))
    trees.value[:] = rng.integers(-1000, 1000, trees.value.shape) / 1024
    bins = rng.integers(5, size=(4, 300), dtype=np.uint8)
    expected = np.take_along_axis(trees.value, trees.leaves(bins), axis=1).sum(axis=0)

    class SpyArray(np.ndarray):
        def take(self, *args, **kwargs):
            lookups.append(self.size)
            return np.asarray(self).take(*args, **kwargs)

    instrumented_trees = Trees(**vars(trees) | {"value": trees.value.view(SpyArray)})
    assert np.array_equal(instrumented_trees.total(bins), expected)
    assert len(lookups) == n_lookups
