"""Histogram-based split finding and tree pruning.

A node with n rows and residual sum G has weight G / (n + l2) and score G^2 / (n + l2), with G
soft-thresholded by l1. A split's gain is half the increase in score (Chen and Guestrin, 2016).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lintel.boosting.bins import NODE_TOTAL_SLOT
from lintel.boosting.rows import FitSpec
from lintel.boosting.settings import Settings
from lintel.boosting.trees import NO_CUT, Trees
from lintel.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(Settings.__module__)


class SplitFinder:
    """Finds the best splits for one model, using only the features enabled in `feature_mask`."""

    def __init__(
        self, settings: Settings, spec: FitSpec, feature_mask: Sequence[bool]
    ) -> None:
        self.settings, self.target = settings, spec
        candidates = spec.layout.candidates
        self.candidates = candidates[
            np.array(feature_mask)[candidates["feature"]]
            | (candidates["cut"] == NO_CUT)
        ]
        self._after = self.candidates["after_slot"].astype(np.intp)
        self._last = self.candidates["last_slot"].astype(np.intp)

    def best(self, counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's best candidate index and its [node, side] counts and residual sums.

        Ties go to the first candidate.
        """
        n_in = self.in_range(counts)
        sum_in = self.in_range(sums)
        n_out = counts[:, NODE_TOTAL_SLOT, None] - n_in
        sum_out = sums[:, NODE_TOTAL_SLOT, None] - sum_in
        score = self.weigh(n_in, sum_in)[1] + self.weigh(n_out, sum_out)[1]
        # If no candidate satisfies `min_leaf`, argmax picks the first, which leaves the node unsplit.
        score *= np.minimum(n_in, n_out) >= self.settings.min_leaf
        best_idx = score.argmax(axis=1)
        index = (np.arange(len(best_idx)), best_idx)
        is_left = self.candidates["range_is_left"][best_idx]
        child_stats = np.array(
            [[n_in[index], n_out[index]], [sum_in[index], sum_out[index]]]
        )
        return best_idx, *np.where(is_left, child_stats, child_stats[:, ::-1]).swapaxes(
            1, 2
        )

    def in_range(self, histograms: np.ndarray) -> np.ndarray:
        """Sum the histograms over each candidate's slot range."""
        prefix_sums = histograms.cumsum(axis=-1)
        return prefix_sums.take(self._last, axis=-1) - prefix_sums.take(
            self._after, axis=-1
        )

    def weigh(
        self, counts: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute regularized node weights and scores from row counts and residual sums."""
        l1, l2 = self.settings.l1, self.settings.l2
        thresholded_sums = sums - np.clip(sums, -l1, l1) if l1 else sums
        weights = thresholded_sums / (counts + l2 if l2 else np.maximum(counts, 1))
        return weights, weights * thresholded_sums

    def finish(self, tree: Trees, counts: np.ndarray, sums: np.ndarray) -> Trees:
        """Prune a fully grown tree and compute leaf values from leaf row counts and residual sums.

        All leaves under a pruned node take that node's value.
        """
        weights, scores = self.weigh(counts, sums)
        has_split, split_masks, gains = np.zeros(len(counts), bool), [], []
        while len(counts) > 1:
            counts, sums, split_scores, child_has_split = (
                values[::2] + values[1::2]
                for values in (counts, sums, scores, has_split)
            )
            parent_weights, scores = self.weigh(counts, sums)
            gain = (split_scores - scores) / 2
            leaves_per_node = len(weights) // len(counts)
            has_split = child_has_split | (gain > self.settings.min_gain)
            split_masks.insert(0, has_split)
            gains.insert(0, gain * has_split)
            weights = np.where(
                has_split.repeat(leaves_per_node),
                weights,
                parent_weights.repeat(leaves_per_node),
            )
        is_split = np.concatenate(split_masks)
        unit = self.target.unit
        return Trees(
            tree.feature,
            np.where(is_split, tree.cut, NO_CUT),
            tree.missing_left | ~is_split,
            np.concatenate(gains)[None],
            np.trunc(weights * self.settings.learning_rate / unit)[None] * unit,
        )
