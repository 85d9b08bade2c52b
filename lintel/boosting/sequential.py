"""Sequential gradient boosting, with every split chosen on exact residuals.

Each tree level takes one aggregation, shared by all models: the count and residual sum per model,
node and slot. Only the smaller child of a split is aggregated; its sibling is derived by histogram
subtraction from the parent. The last level's histograms also provide the leaf values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lintel.boosting.rows import BinnedBatch, BoostingDataset, build_histograms
from lintel.boosting.splits import SplitFinder
from lintel.boosting.trees import Trees

SUMS_SCHEMA = "model BIGINT, node BIGINT, slot BIGINT, n BIGINT, total DOUBLE"

# Sentinel node whose slots 0 and 1 hold the squared errors of the training and held-out rows.
ERROR_NODE = -1

# Up to this many partitions, collect the partial aggregates directly to avoid a shuffle per level.
COLLECTED_PARTITIONS = 16


@dataclass
class _GrowingTree:
    """A partial tree, the mask of nodes to aggregate next (`wanted`) and parent `histograms`."""

    draft: Trees
    wanted: np.ndarray
    histograms: np.ndarray | None = None


def boost_in_turn(
    rows: BoostingDataset, splitters: Sequence[SplitFinder]
) -> Iterator[tuple[list[Trees], np.ndarray]]:
    """Yield all models' trees and the [model, 1, (training, held out)] squared errors per round."""
    settings = splitters[0].settings
    finished_trees = [Trees.unsplit(0, settings.max_depth) for _ in splitters]
    while True:
        tree_idx = len(finished_trees[0])
        pending_trees = rows.recent(finished_trees, settings.max_depth)
        growing_trees = [
            _GrowingTree(Trees.unsplit(1), np.ones(1, bool)) for _ in splitters
        ]
        for level in range(settings.max_depth):
            hist = _compute_level_histograms(
                rows, splitters, pending_trees, growing_trees, tree_idx
            )
            if tree_idx and not level:
                yield list(finished_trees), hist[:, 1, None, ERROR_NODE, :2]
            for model_idx, (splitter, tree) in enumerate(zip(splitters, growing_trees)):
                counts, sums = _split_leaves(
                    tree, splitter, hist[model_idx, :, :ERROR_NODE]
                )
                if level == settings.max_depth - 1:
                    finished_trees[model_idx] += splitter.finish(
                        tree.draft, counts.ravel(), sums.ravel()
                    )


def _compute_level_histograms(
    rows: BoostingDataset,
    splitters: Sequence[SplitFinder],
    pending_trees: Sequence[Trees],
    growing_trees: Sequence[_GrowingTree],
    tree_idx: int,
) -> np.ndarray:
    """Build the [model, (count, sum), node, slot] histograms of the `wanted` nodes in one pass.

    The last node holds the squared errors.
    """
    settings = splitters[0].settings
    specs = [splitter.target for splitter in splitters]
    tree_states = [(tree.draft, tree.wanted) for tree in growing_trees]
    n_slots = max(2, *(spec.layout.n_slots for spec in specs))
    shape = (len(specs), 2, len(growing_trees[0].wanted) + 1, n_slots)
    cells_shape = len(growing_trees[0].wanted), len(specs[0].layout.slot_of_cell)

    def aggregate_partition(batches: Iterable[BinnedBatch]) -> Iterator[pa.RecordBatch]:
        hist = np.zeros(shape)
        cell_hist = np.zeros((len(specs), 2, *cells_shape))
        for batch in batches:
            is_sampled = batch.lottery(settings.seed, tree_idx) < settings.subsample
            for model_idx, (spec, (tree, node_mask)) in enumerate(
                zip(specs, tree_states)
            ):
                residuals = batch.residuals(model_idx, spec, pending_trees[model_idx])
                is_held_out = batch.folds == spec.held_out
                node_ids = tree.leaves(batch.bins)[0]
                row_indices = np.flatnonzero(
                    node_mask.take(node_ids) & is_sampled & ~is_held_out
                )
                cell_hist[model_idx] += build_histograms(
                    batch.cells,
                    batch.lengths,
                    row_indices,
                    residuals,
                    spec.unit,
                    node_ids,
                    cells_shape,
                )
                if not tree.depth:
                    hist[model_idx, 0, ERROR_NODE, :2] += np.bincount(
                        is_held_out, minlength=2
                    )
                    hist[model_idx, 1, ERROR_NODE, :2] += np.bincount(
                        is_held_out, residuals**2, 2
                    )
        for spec, model_hist, model_cell_hist in zip(specs, hist, cell_hist):
            model_hist[:, :ERROR_NODE, : spec.layout.n_slots] = spec.layout.by_slot(
                model_cell_hist
            )
        nonzero = np.nonzero(hist[:, 0])
        columns = [*nonzero, hist[:, 0][nonzero].astype(np.int64), hist[:, 1][nonzero]]
        yield pa.record_batch(columns, names=["model", "node", "slot", "n", "total"])

    hist_df = rows.map(aggregate_partition, SUMS_SCHEMA)
    if rows.n_partitions > COLLECTED_PARTITIONS:
        hist_df = hist_df.groupBy("model", "node", "slot").agg(
            F.sum("n"), F.sum("total")
        )
    model_ids, node_ids, slot_ids, *stats = (
        column.to_numpy() for column in hist_df.toArrow().columns
    )
    hist = np.zeros(shape)
    for stat_idx, values in enumerate(stats):
        flat_indices = np.ravel_multi_index(
            (model_ids, stat_idx, node_ids, slot_ids), shape
        )
        hist += np.bincount(flat_indices, values, hist.size).reshape(shape)
    return hist


def _split_leaves(
    tree: _GrowingTree, splitter: SplitFinder, hist: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split every leaf in place and return the new leaves' row counts and residual sums."""
    if tree.histograms is not None:
        hist[:, ~tree.wanted] = tree.histograms - hist[:, tree.wanted]
    best_idx, counts, sums = splitter.best(*hist)
    tree.draft = tree.draft.deepened(
        splitter.candidates[best_idx][None], np.zeros((1, counts.size))
    )
    tree.wanted = (counts.argmin(axis=1)[:, None] == [0, 1]).ravel()
    tree.histograms = hist
    return counts, sums
