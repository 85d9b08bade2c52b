"""A fitted gradient-boosted tree model: scoring, feature importance and persistence."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lintel.boosting.settings import Settings
from lintel.boosting.trees import NO_CUT, Trees, to_feature_matrix, to_bins
from lintel.runtime import small_table
from lintel.storage import Folder

MODEL_FILE = "model.json"

_TREE_DTYPES = {name: array.dtype for name, array in vars(Trees.unsplit(0)).items()}


@dataclass(frozen=True)
class Model:
    """An additive model that predicts `base` plus the sum of a row's leaf values across `trees`.

    A node's cut is a 1-based index into its feature's `thresholds`.
    """

    settings: Settings
    feature_names: list[str]
    thresholds: list[np.ndarray]
    base: float
    trees: Trees

    @classmethod
    def is_saved(cls, folder: Folder) -> bool:
        """Return whether the folder contains a saved model."""
        return folder.has(MODEL_FILE)

    @classmethod
    def load(cls, folder: Folder) -> Model:
        """Load a model written by `save`. Its predictions are identical to the original's."""
        state = folder.read_json(MODEL_FILE)
        return cls(
            settings=Settings(**state["settings"]),
            feature_names=state["feature_names"],
            thresholds=[np.array(edges) for edges in state["thresholds"]],
            base=state["base"],
            trees=Trees(
                **{
                    name: np.array(state["trees"][name], dtype)
                    for name, dtype in _TREE_DTYPES.items()
                }
            ),
        )

    def save(self, folder: Folder) -> None:
        """Write the trees, feature names and hyperparameters to a single JSON file."""
        state = {
            "settings": asdict(self.settings),
            "feature_names": self.feature_names,
            "thresholds": [edges.tolist() for edges in self.thresholds],
            "base": self.base,
            "trees": {
                name: getattr(self.trees, name).tolist() for name in _TREE_DTYPES
            },
        }
        folder.write_json(MODEL_FILE, state)

    def first(self, n_trees: int) -> Model:
        """Return the model truncated to its first `n_trees` trees."""
        settings = replace(self.settings, n_trees=min(n_trees, len(self.trees)))
        return replace(self, settings=settings, trees=self.trees[:n_trees])

    def predict(
        self, features_df: DataFrame, feature_names: Sequence[str]
    ) -> DataFrame:
        """Add a non-null `prediction` column from `features`. Supports streaming DataFrames.

        `feature_names` describes the `features` array and must match the training features.
        """
        score_batch = self.scorer(feature_names)

        @arrow_udf("double")
        def boosted_trees(features: pa.Array) -> pa.Array:
            return pa.array(score_batch(features))

        return features_df.withColumn("prediction", boosted_trees("features"))

    def require_features(self, feature_names: Sequence[str]) -> None:
        """Raise `ValueError` unless `feature_names` matches the training features, in order."""
        if list(feature_names) != self.feature_names:
            mismatched = sorted(set(feature_names) ^ set(self.feature_names))
            raise ValueError(
                f"the model's features differ from the matrix's: {mismatched or 'in order'}"
            )

    def scorer(
        self, feature_names: Sequence[str]
    ) -> Callable[[pa.ListArray], np.ndarray]:
        """Return a batch scoring function for executors that captures only the state it needs."""
        self.require_features(feature_names)
        used_features, remapped_features = np.unique(
            self.trees.feature, return_inverse=True
        )
        trees = replace(self.trees, feature=remapped_features)
        thresholds = [self.thresholds[feature] for feature in used_features]
        base, n_features = self.base, len(feature_names)

        def score_batch(features: pa.ListArray) -> np.ndarray:
            return base + trees.total(
                to_bins(
                    to_feature_matrix(features, n_features)[used_features], thresholds
                )
            )

        return score_batch

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's mean gain per split, normalized to sum to 1.

        Results are sorted by descending importance, with ties broken by name.
        """
        is_split = self.trees.cut != NO_CUT
        n_features = len(self.feature_names)
        split_features = self.trees.feature[is_split]
        total_gains = np.bincount(
            split_features, self.trees.gain[is_split], n_features
        ).clip(min=0)
        mean_gains = total_gains / np.bincount(
            split_features, minlength=n_features
        ).clip(min=1)
        normalized_gains = (mean_gains / (mean_gains.sum() or 1)).tolist()
        return sorted(
            zip(self.feature_names, normalized_gains),
            key=lambda item: (-item[1], item[0]),
        )

    def top_features(self, k: int) -> tuple[str, ...]:
        """Return the names of the `k` most important features, or all of them if there are fewer."""
        return tuple(name for name, _ in self.importances()[:k])

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree node. Node k has children 2k (left) and 2k + 1 (right)."""
        rows = [
            row
            for tree_no in range(len(self.trees))
            for row in self._subtree(tree_no, 1)
        ]
        return small_table(
            spark,
            rows,
            "tree_no INT, node_no INT, feature STRING, threshold DOUBLE, missing_left BOOLEAN, "
            "gain DOUBLE, leaf_value DOUBLE",
        )

    def _subtree(self, tree_no: int, node_no: int) -> list[tuple]:
        tree, node_idx = self.trees[tree_no], node_no - 1
        if node_idx >= len(tree.cut) or tree.cut[node_idx] == NO_CUT:
            leftmost_leaf = (node_no << (tree.depth + 1 - node_no.bit_length())) - len(
                tree.value
            )
            return [
                (
                    tree_no + 1,
                    node_no,
                    None,
                    None,
                    None,
                    None,
                    tree.value[leftmost_leaf],
                )
            ]
        feature = tree.feature[node_idx]
        split_rule = (
            self.feature_names[feature],
            self.thresholds[feature][tree.cut[node_idx] - 1],
        )
        split_row = (
            tree_no + 1,
            node_no,
            *split_rule,
            tree.missing_left[node_idx],
            tree.gain[node_idx],
            None,
        )
        return [
            split_row,
            *self._subtree(tree_no, 2 * node_no),
            *self._subtree(tree_no, 2 * node_no + 1),
        ]
