"""Regression trees over binned features, stored as arrays for vectorized evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lintel.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Bin 0 holds missing values. No bin exceeds `NO_CUT`, so it is the sentinel for an unsplit node.
MISSING_BIN = 0
NO_CUT = 2**16 - 1

_TREES_AT_ONCE = 64
_RULES_AT_ONCE = 16
_ROWS_AT_ONCE = 128

# Up to this many thresholds, a linear scan is faster than a binary search.
_MAX_LINEAR_SCAN_THRESHOLDS = 40


def to_feature_matrix(features: pa.ListArray, n_features: int) -> np.ndarray:
    """Convert feature arrays to a [feature, row] matrix, with NaN for missing values."""
    lengths = features.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != n_features).any():
        raise ValueError(f"every row must have exactly {n_features} feature values")
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features).T


def to_feature_major(columns: np.ndarray) -> np.ndarray:
    """Copy a [feature, row] matrix so that each feature's values are contiguous in memory."""
    copy = np.empty(columns.shape, columns.dtype)
    for start in range(0, columns.shape[1], _ROWS_AT_ONCE):
        copy[:, start : start + _ROWS_AT_ONCE] = columns[
            :, start : start + _ROWS_AT_ONCE
        ]
    return copy


def get_bin_dtype(n_bins: int) -> np.dtype:
    """Return the smallest dtype that can hold `n_bins`, which makes tree traversal fastest."""
    return np.min_scalar_type(n_bins)


def to_bins(columns: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Bin a [feature, row] matrix. The k-th threshold is the inclusive upper bound of bin k."""
    bins = np.empty(columns.shape, get_bin_dtype(max(map(len, thresholds)) + 1))
    for feature_bins, values, edges in zip(bins, to_feature_major(columns), thresholds):
        if len(edges) > _MAX_LINEAR_SCAN_THRESHOLDS:
            feature_bins[:] = np.where(
                np.isnan(values), MISSING_BIN, np.searchsorted(edges, values) + 1
            )
            continue
        feature_bins[:] = ~np.isnan(values)
        for edge in edges:
            feature_bins += (values > edge).view(np.uint8)
    return bins


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of equal depth, as [tree, node] and [tree, leaf] arrays.

    Internal nodes are stored in level order. Bins 1 to `cut` of the node's `feature` go left, as do
    missing values if `missing_left` is set. An unsplit node sends every row left. `gain` is the
    reduction in training loss from a split.
    """

    feature: np.ndarray
    cut: np.ndarray
    missing_left: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, depth: int = 0) -> Trees:
        """Create trees with no splits that predict zero for every row."""
        internal_shape = (n_trees, 2**depth - 1)
        return cls(
            feature=np.zeros(internal_shape, np.int32),
            cut=np.full(internal_shape, NO_CUT, np.uint16),
            missing_left=np.ones(internal_shape, bool),
            gain=np.zeros(internal_shape),
            value=np.zeros((n_trees, 2**depth)),
        )

    def __len__(self) -> int:
        return len(self.value)

    def __getitem__(self, index) -> Trees:
        return Trees(*(array[index] for array in vars(self).values()))

    def __add__(self, other: Trees) -> Trees:
        return Trees(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )

    @property
    def depth(self) -> int:
        """The number of splits between the root and a leaf."""
        return self.value.shape[-1].bit_length() - 1

    def deepened(self, splits: np.ndarray, leaf_values: np.ndarray) -> Trees:
        """Return the trees extended by one level of [tree, leaf] splits, with new leaf values."""
        split_arrays = (
            np.concatenate([getattr(self, name), splits[name]], axis=1)
            for name in ("feature", "cut", "missing_left")
        )
        return Trees(
            *split_arrays, np.zeros((len(self), leaf_values.shape[1] - 1)), leaf_values
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the [tree, row] leaf indices for a [feature, row] bin matrix."""
        node_ids = np.zeros((len(self), bins.shape[1]), np.uint8)
        path_bits = []
        goes_right, rule_ids = self._decisions(bins)
        for level in range(self.depth):
            decisions = goes_right[rule_ids[2**level - 1 : 2 ** (level + 1) - 1]]
            # Each earlier branch decision eliminates half of the nodes at this level.
            for branch_bits in path_bits:
                left = decisions[: len(decisions) // 2]
                right = decisions[len(decisions) // 2 :]
                decisions = left ^ ((left ^ right) & branch_bits)
            path_bits.append(decisions[0])
            node_ids += node_ids
            node_ids += np.unpackbits(decisions[0], axis=1, count=bins.shape[1])
        return node_ids

    def _decisions(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a bitmap of rows going right per distinct rule, and [node, tree] rule indices."""
        keys = (
            self.feature.astype(np.int64) * (NO_CUT + 1) + self.cut
        ) * 2 + self.missing_left
        _, unique_idx, rule_ids = np.unique(
            keys.ravel(), return_index=True, return_inverse=True
        )
        # Subtracting one underflows the unsigned missing bin, which puts it right of every cut.
        offset = (~self.missing_left.take(unique_idx)).astype(bins.dtype)[:, None]
        cut = np.minimum(self.cut.take(unique_idx), np.int64(np.iinfo(bins.dtype).max))
        feature = self.feature.take(unique_idx)
        cut = cut.astype(bins.dtype)[:, None] - offset
        goes_right = np.empty((len(unique_idx), (bins.shape[1] + 7) // 8), np.uint8)
        for start in range(0, len(unique_idx), _RULES_AT_ONCE):
            chunk = slice(start, start + _RULES_AT_ONCE)
            goes_right[chunk] = np.packbits(
                bins[feature[chunk]] - offset[chunk] > cut[chunk], axis=1
            )
        return goes_right, rule_ids.reshape(keys.shape).T

    def values_at(self, tree_idx: int, leaf_ids: np.ndarray) -> np.ndarray:
        """Return one tree's prediction for each row, given the rows' leaf indices."""
        # Indices are always in range; "wrap" just skips a bounds check that would double the time.
        return self.value[tree_idx].take(leaf_ids, mode="wrap")

    def total(self, bins: np.ndarray) -> np.ndarray:
        """Return the sum of all trees' predictions for each row."""
        total = np.zeros(bins.shape[1])
        for start in range(0, len(self), _TREES_AT_ONCE):
            chunk = self[start : start + _TREES_AT_ONCE]
            total += chunk.total_at(chunk.leaves(bins))
        return total

    def total_at(self, leaf_ids: np.ndarray) -> np.ndarray:
        """Compute `total` from [tree, row] leaf indices.

        Trees whose leaf indices can be packed into one byte share a single table lookup.
        """
        total = np.zeros(leaf_ids.shape[1])
        trees_per_lookup = 8 // max(self.depth, 1)
        for start in range(0, len(self), trees_per_lookup):
            packed_ids = leaf_ids[start]
            lookup_table = self.value[start]
            for tree_idx in range(start + 1, min(start + trees_per_lookup, len(self))):
                packed_ids = packed_ids * 2**self.depth + leaf_ids[tree_idx]
                lookup_table = np.add.outer(lookup_table, self.value[tree_idx])
            total += lookup_table.take(packed_ids, mode="wrap")
        return total
