"""Quantile binning for split thresholds, and the histogram layout used to score splits.

Each cross-validation model computes bin edges from its own training rows. Rows are binned once, on
the union of all those edges, and each model maps the shared bins through its own `HistogramLayout`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lintel.boosting.trees import (
    MISSING_BIN,
    NO_CUT,
    to_feature_major,
    to_feature_matrix,
)
from lintel.operators.folds import FOLD_COLUMN
from lintel.operators.ordering import running_totals
from lintel.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Histogram slot 0 holds the total over all rows in a node.
NODE_TOTAL_SLOT = 0

_SPLIT_CANDIDATE_DTYPE = np.dtype(
    [
        ("feature", np.int32),
        ("cut", np.uint16),
        ("missing_left", bool),
        ("range_is_left", bool),
        ("after_slot", np.int32),
        ("last_slot", np.int32),
    ]
)

# A feature's bins in ascending order, as (max value, row count) pairs.
FeatureBins = Sequence[tuple[float, int]]


def learn_bins(
    features_df: DataFrame,
    n_features: int,
    train_sizes: Mapping[int, int],
    max_bins: int,
) -> dict[int, list[FeatureBins]]:
    """For each held-out fold, bin `features` at exact quantiles of the other folds' rows.

    `train_sizes` maps each held-out fold to its training row count. Low-cardinality features get
    one bin per distinct value. Each value's weight is capped at the target bin size, so that a
    near-constant feature still has bins left for its other values.
    """
    bin_sizes_sql = ", ".join(
        f"{fold:d}, {n // max_bins + 1:d}" for fold, n in train_sizes.items()
    )
    counts_df = (
        _count_feature_values(features_df, n_features)
        .groupBy(FOLD_COLUMN, "slot_no", "value")
        .agg(F.sum("count").alias("count"))
        .selectExpr("*", f"explode(map({bin_sizes_sql})) AS (held_out, bin_rows)")
        .filter(f"held_out != {FOLD_COLUMN}")
        .groupBy("held_out", "bin_rows", "slot_no", "value")
        .agg(F.sum("count").alias("n"))
        .selectExpr("*", "1 AS one", "least(n, bin_rows) AS weight")
    )
    bin_expr = (
        f"IF(one_total <= {max_bins:d}, one_through, "
        f"{max_bins:d} * (weight_through - weight) DIV weight_total)"
    )
    group_keys = ["held_out", "slot_no"]
    max_rows = max(train_sizes.values())
    bins_df = (
        running_totals(counts_df, group_keys, ["value"], ["one", "weight"], max_rows)
        .groupBy(*group_keys, expr(bin_expr))
        .agg(F.max("value"), F.sum("n"))
    )
    bins = defaultdict(list)
    for held_out, slot_no, _, max_value, n in sorted(bins_df.collect()):
        bins[held_out, slot_no].append((max_value, n))
    return {
        fold: [bins[fold, slot_no] for slot_no in range(n_features)]
        for fold in train_sizes
    }


def _count_feature_values(features_df: DataFrame, n_features: int) -> DataFrame:
    """Pre-aggregate each batch to a `count` per fold, `slot_no` and `value` to reduce row volume."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_feature_matrix(batch["features"], n_features).T
            folds = batch[FOLD_COLUMN].to_numpy()
            for fold in np.unique(folds):
                in_fold = folds == fold
                values = to_feature_major((rows if in_fold.all() else rows[in_fold]).T)
                values.sort()
                is_run_start = np.ones(values.shape, bool)
                is_run_start[:, 1:] = values[:, 1:] != values[:, :-1]
                run_starts = np.flatnonzero(is_run_start)
                columns = {
                    FOLD_COLUMN: np.full(len(run_starts), fold, np.int32),
                    "slot_no": run_starts // values.shape[1],
                    "value": values.take(run_starts),
                    "count": np.diff(run_starts, append=values.size),
                }
                yield pa.record_batch(columns).filter(~np.isnan(columns["value"]))

    schema = f"{FOLD_COLUMN} INT, slot_no BIGINT, value DOUBLE, count BIGINT"
    return features_df.select(FOLD_COLUMN, "features").mapInArrow(count_batches, schema)


@dataclass(frozen=True)
class BinGrid:
    """Per-feature `thresholds` shared by all models. A cell is a bin's index across all features.

    Rows are stored sparsely: cells in a feature's default bin (`usual_bin`) are omitted, so the most
    common values cost nothing. The choice of default bin does not affect any model. Cell 0 is
    padding.
    """

    thresholds: list[np.ndarray]
    first_cell: np.ndarray
    usual_bin: np.ndarray

    @classmethod
    def of(cls, bins_by_model: Sequence[Sequence[FeatureBins]]) -> BinGrid:
        """Build a grid from the union of all models' thresholds."""
        thresholds = [
            np.unique(np.concatenate(list(map(_get_bin_edges, bins))))
            for bins in zip(*bins_by_model)
        ]
        if max(map(len, thresholds)) >= NO_CUT - 1:
            raise ValueError(
                "the folds have too many bins between them; lower max_bins"
            )
        first_cell = np.cumsum([1, *(len(edges) + 2 for edges in thresholds)])
        return cls(
            thresholds,
            first_cell,
            np.array(list(map(_find_default_bin, bins_by_model[-1], thresholds))),
        )


@dataclass(frozen=True)
class HistogramLayout:
    """One model's mapping from grid cells to histogram slots, and its split candidates.

    The bin containing zero has no slot. A feature's slots are ordered as the bins above zero, the
    missing bin, then the bins below zero. One side of every candidate is therefore the contiguous
    slot range (`after_slot`, `last_slot`], and the other side is the rest of the node. A candidate's
    cut is a 1-based index into the grid's thresholds. Candidate 0 means no split.

    Rows omit their default bins, so during aggregation each of the `usual_slots` accumulates its
    feature's zero bin instead. `complete` then recovers the default bin's sum by subtracting from
    the node total.
    """

    slot_of_cell: np.ndarray
    slot_feature: np.ndarray
    slot_share: np.ndarray
    usual_slots: np.ndarray
    candidates: np.ndarray

    @property
    def n_slots(self) -> int:
        """The number of slots in a histogram."""
        return len(self.slot_feature)

    def complete(self, histograms: np.ndarray) -> None:
        """Fill in the default-bin slots of [node, slot] sums over the stored cells, in place."""
        run_starts, default_runs = self._runs
        stored_sums = np.add.reduceat(histograms, run_starts, axis=1)[:, default_runs]
        histograms[:, self.usual_slots] = (
            histograms[:, NODE_TOTAL_SLOT, None] - stored_sums
        )

    def by_slot(self, cell_sums: np.ndarray) -> np.ndarray:
        """Convert [..., cell] sums to complete histograms. Cell 0 must hold the node total."""
        flat = cell_sums.reshape(-1, len(self.slot_of_cell))
        histograms = np.array(
            [np.bincount(self.slot_of_cell, sums, self.n_slots) for sums in flat]
        )
        histograms[:, NODE_TOTAL_SLOT] = flat[:, 0]
        self.complete(histograms)
        return histograms.reshape(*cell_sums.shape[:-1], -1)

    @cached_property
    def _runs(self) -> tuple[np.ndarray, np.ndarray]:
        _, run_starts, run_of_slot = np.unique(
            self.slot_feature, return_index=True, return_inverse=True
        )
        return run_starts, run_of_slot[self.usual_slots]

    @classmethod
    def of(
        cls, bins_by_feature: Sequence[FeatureBins], n_rows: int, grid: BinGrid
    ) -> HistogramLayout:
        """Build a model's layout from its bins and training row count."""
        slot_of_cell = np.full(grid.first_cell[-1], NODE_TOTAL_SLOT, np.int32)
        slots, default_slots = [(-1, n_rows)], []
        candidates = [(0, NO_CUT, True, False, NODE_TOTAL_SLOT, NODE_TOTAL_SLOT)]
        for feature, (bins, grid_edges) in enumerate(
            zip(bins_by_feature, grid.thresholds)
        ):
            if len(bins) < 2:
                continue
            edges = _get_bin_edges(bins)
            offset = len(slots) - 1
            bin_sizes = [n_rows - sum(n for _, n in bins), *(n for _, n in bins)]
            zero_bin = _find_zero_bin(edges)
            grid_cuts = np.searchsorted(grid_edges, edges) + 1
            for cut, *side_flags, after_slot, last_slot in _iter_split_ranges(
                bin_sizes, zero_bin
            ):
                candidates.append(
                    (
                        feature,
                        grid_cuts[cut - 1],
                        *side_flags,
                        offset + after_slot,
                        offset + last_slot,
                    )
                )
            missing_bins = [MISSING_BIN] if bin_sizes[MISSING_BIN] else []
            bin_order = [
                *range(zero_bin + 1, len(bin_sizes)),
                *missing_bins,
                *range(1, zero_bin),
            ]
            slot_of_bin = np.full(len(bin_sizes), NODE_TOTAL_SLOT)
            slot_of_bin[bin_order] = len(slots) + np.arange(len(bin_order))
            grid_to_model_bin = [
                MISSING_BIN,
                *np.searchsorted(edges, grid_edges) + 1,
                len(bins),
            ]
            default_bin = grid_to_model_bin[grid.usual_bin[feature]]
            if slot_of_bin[default_bin] != NODE_TOTAL_SLOT:
                default_slots.append(slot_of_bin[default_bin])
                slot_of_bin[[zero_bin, default_bin]] = slot_of_bin[
                    [default_bin, zero_bin]
                ]
            slot_of_cell[slice(*grid.first_cell[feature : feature + 2])] = slot_of_bin[
                grid_to_model_bin
            ]
            slots += [(feature, bin_sizes[bin_no]) for bin_no in bin_order]
        slot_feature, slot_size = np.array(slots).T
        downcast_slots = slot_of_cell.astype(np.min_scalar_type(len(slots)))
        splits = np.array(candidates, _SPLIT_CANDIDATE_DTYPE)
        return cls(
            downcast_slots,
            slot_feature,
            slot_size / n_rows,
            np.array(default_slots, int),
            splits,
        )


def _get_bin_edges(bins: FeatureBins) -> np.ndarray:
    return np.array([max_value for max_value, _ in bins[:-1]], float)


def _find_zero_bin(edges: np.ndarray) -> int:
    return int(np.searchsorted(edges, 0)) + 1


def _find_default_bin(bins: FeatureBins, edges: np.ndarray) -> int:
    max_value, _ = max(bins, key=lambda item: item[1], default=(None, 0))
    return (
        MISSING_BIN if max_value is None else int(np.searchsorted(edges, max_value)) + 1
    )


def _iter_split_ranges(
    bin_sizes: Sequence[int], zero_bin: int
) -> Iterator[tuple[int, bool, bool, int, int]]:
    """Yield a feature's split candidates, with 1-based slot ranges local to that feature.

    The candidate that sends missing values to the largest bin's side comes first, so it wins ties.
    """
    n_missing_slots = int(bin_sizes[MISSING_BIN] > 0)
    largest_bin = 1 + int(np.argmax(bin_sizes[1:]))
    n_above_zero = len(bin_sizes) - 1 - zero_bin
    below_zero_offset = n_above_zero + n_missing_slots
    for cut in range(1, len(bin_sizes) - 1):
        for missing_left in (cut >= largest_bin, cut < largest_bin)[
            : 1 + n_missing_slots
        ]:
            missing_in_range = n_missing_slots * (missing_left == (cut < zero_bin))
            if cut < zero_bin:
                yield cut, missing_left, True, below_zero_offset - missing_in_range, below_zero_offset + cut
            else:
                yield cut, missing_left, False, cut - zero_bin, n_above_zero + missing_in_range
