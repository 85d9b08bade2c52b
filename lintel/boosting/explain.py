"""SHAP values and partial dependence for a fitted model, using its training rows as background.

Each leaf constrains the few features on its decision path. A row's pattern at a leaf is a bitmask
of the constraints it satisfies. A single aggregation counts rows per leaf and pattern, and both
explanations are computed exactly from these counts, whose size depends only on the model. Leaves
are grouped into branches so that rows are scanned once per branch rather than once per leaf.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from lintel.boosting.model import Model
from lintel.boosting.trees import MISSING_BIN, NO_CUT, to_feature_matrix, to_bins
from lintel.operators.columns import count_values, melt_features
from lintel.operators.ordering import running_totals
from lintel.runtime import register_pickle_by_value, small_table

register_pickle_by_value(__name__)

# A row's left/right decisions within a branch must fit in a one-byte bitmask.
MAX_BRANCH_SPLITS = 8


@dataclass(frozen=True)
class PathConstraint:
    """A path's constraint on a feature: a bin in [`low`, `high`], or a missing value if allowed."""

    feature: int
    low: int = 1
    high: int = NO_CUT
    takes_missing: bool = True

    def is_met(self, bins: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bins that satisfy the constraint."""
        in_range = (bins >= self.low) & (bins <= self.high)
        return in_range | (bins == MISSING_BIN) if self.takes_missing else in_range


@dataclass(frozen=True)
class Leaf:
    """A reachable leaf and its path constraints. Node k has children 2k and 2k + 1."""

    tree_no: int
    node_no: int
    value: float
    demands: tuple[PathConstraint, ...]

    def path(self) -> dict[tuple[int, int], bool]:
        """Map each ancestor's (tree, node) to whether the leaf is in its left subtree."""
        path_nodes = (
            self.node_no >> shift for shift in range(self.node_no.bit_length() - 1)
        )
        return {
            (self.tree_no, node_no // 2): node_no % 2 == 0 for node_no in path_nodes
        }


@dataclass(frozen=True)
class Branch:
    """Consecutive leaves under a few `splits`, with a [leaf, decision mask] table of `patterns`."""

    splits: tuple[PathConstraint, ...]
    patterns: np.ndarray

    def turns(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's decision mask from [feature, row] bins; a set bit means go left."""
        decision_masks = np.zeros(bins.shape[1], np.uint8)
        for split in reversed(self.splits):
            decision_masks += decision_masks + split.is_met(bins[split.feature]).view(
                np.uint8
            )
        return decision_masks


class Explainer:
    """Explains a model's predictions relative to a background dataset."""

    def __init__(
        self, model: Model, background_df: DataFrame, feature_names: Sequence[str]
    ) -> None:
        model.require_features(feature_names)
        self._model = model
        self._background = background_df.select("features")
        self._leaves = [
            leaf
            for tree_no in range(len(model.trees))
            for leaf in self._walk(tree_no, 1, {})
        ]
        self._branches = list(self._gather_branches())
        self._counts = self._count_patterns()
        self._n_rows = self._counts[0].sum()
        if not self._n_rows:
            raise ValueError("an explanation needs at least one background row")
        weighted_values = (
            leaf.value * counts[-1] for leaf, counts in zip(self._leaves, self._counts)
        )
        self.mean_prediction = float(model.base + sum(weighted_values) / self._n_rows)

    def contributions(self, features_df: DataFrame) -> DataFrame:
        """Add a `contributions` array with each feature's SHAP value (Lundberg et al., 2020).

        Uses path-dependent TreeSHAP: splits on features in a coalition follow the row, and other
        splits average their children, weighted by background row count. The values sum to the
        prediction minus `mean_prediction`.
        """
        tables = list(self._branch_tables())
        thresholds = self._model.thresholds

        @arrow_udf("array<double>")
        def shapley_values(features: pa.Array) -> pa.Array:
            bins = to_bins(to_feature_matrix(features, len(thresholds)), thresholds)
            values = np.zeros(bins.shape)
            for branch, shap_by_feature in tables:
                decision_masks = branch.turns(bins).astype(np.intp)
                for feature, shap_by_mask in shap_by_feature.items():
                    values[feature] += shap_by_mask.take(decision_masks, mode="wrap")
            offsets = np.arange(0, values.size + 1, len(values), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, values.T.ravel())

        return features_df.withColumn("contributions", shapley_values("features"))

    def effect_curves(self, n_parts: int = 20) -> DataFrame:
        """Compute partial dependence: the background `mean_prediction` at each feature grid point.

        The grid is a feature's distinct values if it has at most `n_parts`, and otherwise the
        quantiles that divide it into `n_parts` equal parts. `effect` is relative to the first point.
        """
        grid_points = self._points(n_parts)
        bins = [
            np.searchsorted(*pair) + 1
            for pair in zip(self._model.thresholds, grid_points)
        ]
        curves = [np.full(len(values), self.mean_prediction) for values in grid_points]
        for leaf, counts in zip(self._leaves, self._counts):
            for bit, constraint in enumerate(leaf.demands):
                n_matching_others = counts[-1] + counts[-1 - 2**bit]
                count_delta = (
                    n_matching_others * constraint.is_met(bins[constraint.feature])
                    - counts[-1]
                )
                curves[constraint.feature] += leaf.value * count_delta / self._n_rows
        return small_table(
            self._background.sparkSession,
            [
                (name, point_no, value, mean, mean - curve[0])
                for name, values, curve in zip(
                    self._model.feature_names, grid_points, curves
                )
                for point_no, (value, mean) in enumerate(zip(values, curve), 1)
            ],
            "feature STRING, point_no INT, feature_value DOUBLE, mean_prediction DOUBLE, "
            "effect DOUBLE",
        )

    def _walk(
        self, tree_no: int, node_no: int, constraints: dict[int, PathConstraint]
    ) -> Iterator[Leaf]:
        trees = self._model.trees
        idx = (tree_no, node_no - 1)
        if node_no >= 2 ** trees.depth or trees.cut[idx] == NO_CUT:
            leftmost_leaf = (
                node_no << (trees.depth + 1 - node_no.bit_length())
            ) - 2**trees.depth
            value = float(trees.value[tree_no, leftmost_leaf])
            yield Leaf(tree_no, node_no, value, tuple(constraints.values()))
            return
        feature = int(trees.feature[idx])
        cut = int(trees.cut[idx])
        current = constraints.get(feature, PathConstraint(feature))
        missing_left = bool(trees.missing_left[idx])
        left = replace(
            current,
            high=min(current.high, cut),
            takes_missing=current.takes_missing and missing_left,
        )
        right = replace(
            current,
            low=max(current.low, cut + 1),
            takes_missing=current.takes_missing > missing_left,
        )
        for child, constraint in enumerate((left, right), 2 * node_no):
            yield from self._walk(tree_no, child, constraints | {feature: constraint})

    def _gather_branches(self) -> Iterator[Branch]:
        leaves, nodes = [], set()
        for leaf in self._leaves:
            if len(nodes.union(leaf.path())) > MAX_BRANCH_SPLITS:
                yield self._branch(leaves, sorted(nodes))
                leaves, nodes = [], set()
            leaves.append(leaf)
            nodes.update(leaf.path())
        yield self._branch(leaves, sorted(nodes))

    def _branch(
        self, leaves: Sequence[Leaf], nodes: Sequence[tuple[int, int]]
    ) -> Branch:
        trees = self._model.trees
        decision_masks = np.arange(2 ** len(nodes))
        splits = tuple(
            PathConstraint(
                int(trees.feature[idx]),
                1,
                int(trees.cut[idx]),
                bool(trees.missing_left[idx]),
            )
            for idx in ((tree_no, node_no - 1) for tree_no, node_no in nodes)
        )
        patterns = np.empty((len(leaves), len(decision_masks)), np.uint8)
        for leaf, leaf_patterns in zip(leaves, patterns):
            features = [constraint.feature for constraint in leaf.demands]
            violated_bits = 0
            for node, is_left in leaf.path().items():
                bit = nodes.index(node)
                violated_bits |= (
                    decision_masks >> bit & 1 != is_left
                ) << features.index(splits[bit].feature)
            leaf_patterns[:] = 2 ** len(features) - 1 - violated_bits
        return Branch(splits, patterns)

    def _count_patterns(self) -> list[np.ndarray]:
        branches = self._branches
        thresholds = self._model.thresholds
        offsets = np.cumsum([0, *(2 ** len(branch.splits) for branch in branches)])

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(offsets[-1], np.int64)
            for batch in batches:
                bins = to_bins(
                    to_feature_matrix(batch["features"], len(thresholds)), thresholds
                )
                for branch, branch_counts in zip(
                    branches, np.split(counts, offsets[1:-1])
                ):
                    branch_counts += np.bincount(
                        branch.turns(bins), minlength=len(branch_counts)
                    )
            yield pa.record_batch(
                {"turns_no": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts_df = self._background.mapInArrow(
            count_partition, "turns_no BIGINT, n BIGINT"
        )
        indices, totals = (
            partial_counts_df.groupBy("turns_no").sum("n").toArrow().columns
        )
        counts = np.zeros(offsets[-1], np.int64)
        counts[indices.to_numpy()] = totals.to_numpy()
        return [
            np.bincount(patterns, branch_counts).astype(np.int64)
            for branch, branch_counts in zip(branches, np.split(counts, offsets[1:-1]))
            for patterns in branch.patterns
        ]

    def _branch_tables(self) -> Iterator[tuple[Branch, dict[int, np.ndarray]]]:
        """Yield each branch with its leaves' summed SHAP values, by feature and decision mask."""
        leaf_tables = self._shapley_tables()
        for branch in self._branches:
            shap_by_feature: dict[int, np.ndarray] = {}
            for patterns, (leaf, shap_by_pattern) in zip(branch.patterns, leaf_tables):
                for constraint, shap_by_mask in zip(
                    leaf.demands, shap_by_pattern.take(patterns, axis=1)
                ):
                    shap_by_feature[constraint.feature] = (
                        shap_by_feature.get(constraint.feature, 0) + shap_by_mask
                    )
            yield branch, shap_by_feature

    def _shapley_tables(self) -> Iterator[tuple[Leaf, np.ndarray]]:
        """Yield each leaf with its [constraint, pattern] table of SHAP values.

        The Shapley-weighted sum is a polynomial integral, so Gauss-Legendre quadrature is exact.
        """
        trees = self._model.trees
        covers = np.zeros((len(trees), 2 ** (trees.depth + 1)))
        for leaf, counts in zip(self._leaves, self._counts):
            covers[
                leaf.tree_no, leaf.node_no >> np.arange(leaf.node_no.bit_length())
            ] += counts[-1]
        points, weights = np.polynomial.legendre.leggauss((trees.depth + 1) // 2)
        for leaf in self._leaves:
            features = [constraint.feature for constraint in leaf.demands]
            cover_ratios = np.ones((len(features), 1, 1))
            node_no = leaf.node_no
            while node_no > 1:
                node_cover, parent_cover = covers[leaf.tree_no, [node_no, node_no // 2]]
                node_no //= 2
                constraint_idx = features.index(
                    trees.feature[leaf.tree_no, node_no - 1]
                )
                cover_ratios[constraint_idx] *= (
                    node_cover / parent_cover if parent_cover else 0.5
                )
            # The arrays below broadcast to [constraint, pattern, quadrature point].
            patterns = np.arange(2 ** len(features))[:, None]
            is_met = patterns >> np.arange(len(features))[:, None, None] & 1
            factors = cover_ratios + (points + 1) / 2 * (is_met - cover_ratios)
            is_diagonal = np.eye(len(features), dtype=bool)[..., None, None]
            product_of_others = np.where(is_diagonal, 1, factors).prod(axis=1)
            yield leaf, leaf.value * ((is_met - cover_ratios) * product_of_others) @ (
                weights / 2
            )

    def _points(self, n_parts: int) -> list[list[float]]:
        counts_df = count_values(
            melt_features(self._background).filter("NOT isnan(value)")
        )
        cumulative_df = running_totals(
            counts_df.withColumn("one", lit(1)),
            ["slot_no"],
            ["value"],
            ["n", "one"],
            self._n_rows,
        )
        # A value is the k-th quantile, at rank ceil(k * n_total / n_parts), for each k greater than
        # the right-hand side of this comparison and at most the left-hand side.
        is_quantile = (
            f"least({n_parts:d} * n_through DIV n_total, {n_parts - 1:d})"
            f" > {n_parts:d} * (n_through - n) DIV n_total"
        )
        points_df = cumulative_df.filter(
            f"one_total <= {n_parts:d} OR {is_quantile}"
        ).select("slot_no", "value")
        grid_points: list[list[float]] = [[] for _ in self._model.feature_names]
        for slot_no, value in sorted(points_df.collect()):
            grid_points[slot_no].append(value)
        return grid_points
