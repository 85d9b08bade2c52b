"""Gradient boosting in waves of trees, for models too large to train one tree at a time.

Sequential boosting takes 4,200 passes for 1,400 trees of depth 3. Here each pass starts up to
`wave_size` trees and grows the earlier waves by one level, so about 30 passes are enough.

- Splits are approximate. Each is chosen on all of its tree's rows, using residuals net of the
  finished trees, the drafts of earlier unfinished trees, and the estimated effect of those trees'
  latest splits. A split can therefore differ from the one sequential boosting would choose.
- Leaf values are exact: they match sequential boosting for a tree of the same structure. Residuals
  are linear in the earlier leaf values, so they can be derived from leaf co-occurrence counts.

Wave sizes depend only on the settings. No tree depends on a later one, so the first n trees of a
model equal the model trained with n trees. The statistics aggregated in a pass are quadratic in a
wave's number of leaves, so use small waves for deep trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr, spark_partition_id

from lintel.boosting.bins import NODE_TOTAL_SLOT
from lintel.boosting.rows import (
    BinnedBatch,
    BoostingDataset,
    BatchSlots,
    encode_binary_column,
)
from lintel.boosting.settings import Settings
from lintel.boosting.splits import SplitFinder
from lintel.boosting.trees import Trees
from lintel.runtime import register_pickle_by_value
from lintel.storage import shuffle_cleanup

register_pickle_by_value(__name__)

# Lower and upper bound on the sum of a wave's learning rates. Within them, a wave has a third as
# many trees as were started before it, since residuals change fastest early in training.
WAVE_RATE_RANGE = (0.6, 2.0)

# For each wave, rows are hashed into this many strata, and each tree samples whole strata.
N_STRATA = 100

# Correlation between slots is estimated from their counts over N_GROUPS random row groups. A split's
# effect is propagated to features correlated above LEAST_CORRELATION, which excludes random noise.
N_GROUPS = 256
LEAST_CORRELATION = 0.25

# A row's leaves in consecutive trees are packed into one code covering at most this many levels.
COMBINED_LEVELS = 6

# Maximum number of partial aggregates that one task merges.
MERGE_FAN_IN = 16

# Each partition produces megabytes of statistics per pass. They are collected to the driver only for
# a single model on at most this many partitions; otherwise the executors return just the trees.
COLLECTED_PARTITIONS = 2

# Part 0 of a model holds its per-group counts and latest errors; the remaining parts are its waves.
SUMS_SCHEMA = "model BIGINT, part BIGINT, counts BINARY, sums BINARY"
TREES_SCHEMA = (
    "model BIGINT, part BIGINT, feature ARRAY<INT>, cut ARRAY<INT>, missing_left ARRAY<BOOLEAN>, "
    "gain ARRAY<DOUBLE>, value ARRAY<DOUBLE>, largest ARRAY<BIGINT>"
)

CountsAndSums = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TreeWave:
    """Consecutive trees starting at `first_tree`, held as a `draft` with provisional leaf values.

    Rows in a tree's `largest` leaf, usually the majority, are never scanned for that tree: their
    sums are derived by subtraction from totals shared by the whole wave.
    """

    first_tree: int
    draft: Trees
    largest: np.ndarray

    def samples(self, settings: Settings) -> np.ndarray:
        """Return the [tree, stratum] sample mask. The last (holdout) stratum is never sampled."""
        rng = np.random.default_rng([settings.seed, self.first_tree, N_STRATA])
        permutations = rng.random((len(self.draft), N_STRATA)).argsort(axis=1)
        return np.pad(
            permutations < round(settings.subsample * N_STRATA), ((0, 0), (0, 1))
        )


def boost_in_waves(
    rows: BoostingDataset, splitters: Sequence[SplitFinder]
) -> Iterator[tuple[list[Trees], np.ndarray]]:
    """Yield each model's trees and the new [model, tree, (training, holdout)] errors per pass."""
    settings = splitters[0].settings
    min_size, max_size = (
        round(rate / settings.learning_rate) for rate in WAVE_RATE_RANGE
    )
    finished = [Trees.unsplit(0, settings.max_depth) for _ in splitters]
    waves: list[list[TreeWave]] = [[] for _ in splitters]
    n_started = n_scored = 0
    while True:
        size = min(settings.wave_size, max_size, max(min_size, n_started // 3))
        if size := min(size, settings.n_trees - n_started):
            new_wave = TreeWave(n_started, Trees.unsplit(size), np.zeros(size, int))
            waves, n_started = [
                [*model_waves, new_wave] for model_waves in waves
            ], n_started + size
        recent = rows.recent([trees[:n_scored] for trees in finished])
        unscored, n_scored = [trees[n_scored:] for trees in finished], len(finished[0])
        results = _run_training_pass(rows, splitters, recent, unscored, waves)
        errors = [
            results[model, 0]["value"].reshape(-1, 2) for model in range(len(splitters))
        ]
        yield list(finished), np.array(errors)
        for model, model_waves in enumerate(waves):
            waves[model] = []
            for part, wave in enumerate(model_waves, 1):
                arrays = results[model, part]
                largest = arrays.pop("largest")
                trees = Trees(
                    *(arr.reshape(len(largest), -1) for arr in arrays.values())
                )
                trees = replace(trees, cut=trees.cut.astype(np.uint16))
                if wave.draft.depth == settings.max_depth:
                    finished[model] += trees
                else:
                    waves[model].append(TreeWave(wave.first_tree, trees, largest))


def _run_training_pass(
    rows: BoostingDataset,
    splitters: Sequence[SplitFinder],
    recent: Sequence[Trees],
    unscored: Sequence[Trees],
    waves: Sequence[Sequence[TreeWave]],
) -> dict[tuple[int, int], dict[str, np.ndarray]]:
    """Aggregate statistics per partition, merge them by model, and advance each model's waves."""
    count_type = np.int32 if rows.n_partitions <= MERGE_FAN_IN else np.int64

    def aggregate_partition(batches: Iterable[BinnedBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            ((model, part), sums)
            for batch in batches
            for model, model_args in enumerate(zip(splitters, recent, unscored, waves))
            for part, sums in enumerate(
                _compute_batch_statistics(batch, model, *model_args)
            )
        )
        for key, (counts, sums) in _merge_partial_sums(partial_sums).items():
            yield _serialize_sums(key, counts.astype(count_type, copy=False), sums)

    def compute_totals(table: pa.Table) -> dict[tuple[int, int], CountsAndSums]:
        return _merge_partial_sums(_deserialize_sums(table, count_type))

    def merge_group(table: pa.Table) -> pa.Table:
        ((key, (counts, sums)),) = compute_totals(table.drop_columns("source")).items()
        row = pa.table(_serialize_sums(key, counts, sums))
        return row.append_column("source", table["source"][:1])

    def advance_model(table: pa.Table) -> pa.Table:
        model = table["model"][0].as_py()
        totals = compute_totals(table)
        (group_counts, errors), *wave_totals = (
            totals[model, part] for part in range(len(totals))
        )
        results = [(replace(Trees.unsplit(0), value=errors), np.zeros(0, int))]
        results += _advance_waves(
            splitters[model], waves[model], group_counts, wave_totals
        )
        return pa.Table.from_batches(
            _serialize_arrays(
                (model, part),
                **vars(trees) | {"cut": trees.cut.astype(np.int32)},
                largest=largest,
            )
            for part, (trees, largest) in enumerate(results)
        )

    sums_df = rows.map(aggregate_partition, SUMS_SCHEMA)
    n_sources = rows.n_partitions
    if len(splitters) == 1 and n_sources <= COLLECTED_PARTITIONS:
        return dict(_deserialize_arrays(advance_model(sums_df.toArrow())))
    sums_df = sums_df.withColumn("source", spark_partition_id())
    while n_sources > MERGE_FAN_IN:
        n_sources = math.ceil(n_sources / MERGE_FAN_IN)
        sums_df = (
            sums_df.withColumn("source", expr(f"source DIV {MERGE_FAN_IN}"))
            .groupBy("model", "part", "source")
            .applyInArrow(merge_group, f"{SUMS_SCHEMA}, source BIGINT")
        )
    by_model_df = sums_df.drop("source").repartitionById(
        len(splitters), expr("int(model)")
    )

    def advance_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from advance_model(pa.Table.from_batches(batches)).to_batches()

    with shuffle_cleanup(sums_df.sparkSession):
        return dict(
            _deserialize_arrays(
                by_model_df.mapInArrow(advance_partition, TREES_SCHEMA).toArrow()
            )
        )


def _serialize_arrays(key: tuple[int, int], **arrays: np.ndarray) -> pa.RecordBatch:
    list_arrays = (
        pa.ListArray.from_arrays([0, arr.size], arr.ravel()) for arr in arrays.values()
    )
    return pa.record_batch(
        {"model": key[:1], "part": key[1:], **dict(zip(arrays, list_arrays))}
    )


def _deserialize_arrays(
    table: pa.Table,
) -> Iterator[tuple[tuple[int, int], dict[str, np.ndarray]]]:
    for model, part, *list_scalars in zip(*table.columns):
        arrays = (
            scalar.values.to_numpy(zero_copy_only=False) for scalar in list_scalars
        )
        yield (model.as_py(), part.as_py()), dict(zip(table.column_names[2:], arrays))


def _serialize_sums(
    key: tuple[int, int], counts: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    counts, sums = (encode_binary_column(arr, [0, arr.size]) for arr in (counts, sums))
    return pa.record_batch(
        {"model": key[:1], "part": key[1:], "counts": counts, "sums": sums}
    )


def _deserialize_sums(
    table: pa.Table, count_type: type
) -> Iterator[tuple[tuple[int, int], CountsAndSums]]:
    for model, part, counts, sums in zip(*table.columns):
        arrays = np.frombuffer(counts.as_buffer(), count_type), np.frombuffer(
            sums.as_buffer()
        )
        yield (model.as_py(), part.as_py()), arrays


def _merge_partial_sums(
    partial_sums: Iterable[tuple[tuple[int, int], CountsAndSums]],
) -> dict[tuple[int, int], CountsAndSums]:
    totals = {}
    for key, sums in partial_sums:
        if key in totals:
            for total, partial in zip(totals[key], sums):
                total += partial
        else:
            totals[key] = tuple(map(np.array, sums))
    return totals


def _compute_batch_statistics(
    batch: BinnedBatch,
    model: int,
    splitter: SplitFinder,
    recent: Trees,
    unscored: Trees,
    waves: Sequence[TreeWave],
) -> Iterator[CountsAndSums]:
    """Yield one batch's partial counts and sums for each part of a model."""
    settings = splitter.settings
    target = splitter.target
    residuals = batch.residuals(model, target, recent)
    is_held_out = batch.folds == target.held_out
    eval_masks = np.array([~is_held_out, is_held_out], float)
    errors = np.empty((len(unscored), 2))
    for tree, leaf in enumerate(unscored.leaves(batch.bins)):
        residuals -= unscored.values_at(tree, leaf)
        errors[tree] = eval_masks @ (residuals * residuals)
    slots = BatchSlots(batch, target)
    draft_residuals = residuals.copy()
    group = batch.lottery(settings.seed, 0, 1) * N_GROUPS
    group_counts, _ = slots.histograms(
        np.flatnonzero(~is_held_out), residuals, group, N_GROUPS
    )
    yield group_counts.astype(np.int32), errors

    for wave in waves:
        random_draws = batch.lottery(settings.seed, wave.first_tree)
        stratum = np.where(
            is_held_out, N_STRATA, (random_draws * N_STRATA).astype(np.intp)
        )
        sample_mask = wave.samples(settings)
        leaves = wave.draft.leaves(batch.bins)
        rows_by_tree = _iter_rows_to_visit(leaves, wave.largest, stratum, sample_mask)
        wave_args = wave, leaves, rows_by_tree, stratum, sample_mask.astype(float)
        if wave.draft.depth == settings.max_depth:
            yield _compute_leaf_statistics(*wave_args, residuals)
            draft_residuals -= wave.draft.total_at(leaves)
        else:
            yield _compute_node_histograms(
                *wave_args, draft_residuals, slots, target.layout.n_slots
            )


def _iter_rows_to_visit(leaves, largest, stratum, sample_mask) -> Iterator[np.ndarray]:
    """Yield the indices of each tree's sampled rows outside its largest leaf.

    The sample mask is bit-packed, so one lookup covers eight trees.
    """
    for tree, (leaf, largest_leaf) in enumerate(zip(leaves, largest.tolist())):
        if tree % 8 == 0:
            flags = np.packbits(
                sample_mask[tree : tree + 8], axis=0, bitorder="little"
            ).take(stratum)
        yield np.flatnonzero((flags & (1 << tree % 8) != 0) & (leaf != largest_leaf))


def _compute_node_histograms(
    wave, leaves, rows_by_tree, stratum, sample_mask, draft_residuals, slots, n_slots
) -> CountsAndSums:
    """Compute [tree, node, slot] counts and residual sums.

    Each draft tree's predictions are subtracted from `draft_residuals` in place. The entry for the
    largest node holds the totals of the tree's whole sample, using residuals from before the wave.
    """
    n_trees, n_nodes = wave.draft.value.shape
    counts, sums = (
        np.empty((n_trees, n_nodes, n_slots), dtype) for dtype in (np.int32, float)
    )
    stratum_totals = slots.histograms(
        np.flatnonzero(stratum < N_STRATA), draft_residuals, stratum, N_STRATA + 1
    )
    for tree, rows in enumerate(rows_by_tree if n_nodes > 1 else ()):
        counts[tree], sums[tree] = slots.histograms(
            rows, draft_residuals, leaves[tree], n_nodes
        )
        draft_residuals -= wave.draft.values_at(tree, leaves[tree])
    for histogram, by_stratum in zip((counts, sums), stratum_totals):
        histogram[np.arange(n_trees), wave.largest] = (
            sample_mask @ np.ascontiguousarray(by_stratum)
        )
    return counts, sums


def _compute_leaf_statistics(
    wave, leaves, rows_by_tree, stratum, sample_mask, residuals
) -> CountsAndSums:
    """Compute leaf co-occurrence counts and per-leaf residual sums over the sampled rows.

    Each tree has a [leaf, leaves up to and including this tree] matrix of shared row counts. The
    matrices are flattened and concatenated.
    """
    n_trees, n_leaves = wave.draft.value.shape
    leaf_codes, code_to_leaves = _encode_leaf_combinations(leaves, wave.draft.depth)

    def count_by_leaf(
        group: np.ndarray, n_groups: int, members: np.ndarray, n_columns: int
    ) -> np.ndarray:
        n_blocks = math.ceil(n_columns / code_to_leaves.shape[1])
        counts = _crossed(
            group, n_groups, members[:, :n_blocks], n_blocks * len(code_to_leaves)
        )
        if len(code_to_leaves) > n_leaves:
            counts = (
                counts.reshape(-1, len(code_to_leaves)).astype(float) @ code_to_leaves
            )
        return counts.reshape(n_groups, -1)[:, :n_columns]

    total_counts = sample_mask @ count_by_leaf(
        stratum, N_STRATA + 1, leaf_codes, n_trees * n_leaves
    )
    total_sums = sample_mask @ np.bincount(stratum, residuals, N_STRATA + 1)
    cooccurrences = []
    sums = np.empty((n_trees, n_leaves))
    for tree, (rows, largest) in enumerate(zip(rows_by_tree, wave.largest)):
        leaf, n_columns = leaves[tree][rows], (tree + 1) * n_leaves
        counts = count_by_leaf(leaf, n_leaves, leaf_codes.take(rows, axis=0), n_columns)
        counts[largest] = total_counts[tree, :n_columns] - counts.sum(axis=0)
        cooccurrences.append(counts.ravel())
        sums[tree] = np.bincount(leaf, residuals[rows], n_leaves)
        sums[tree, largest] = total_sums[tree] - sums[tree].sum()
    return np.concatenate(cooccurrences), sums


def _encode_leaf_combinations(
    leaves: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return [row, tree block] packed leaf codes and the [code, leaf] indicator matrix."""
    block_size = max(COMBINED_LEVELS // depth, 1)
    n_leaves = 2**depth
    n_combinations = n_leaves**block_size
    n_blocks = math.ceil(len(leaves) / block_size)
    code_dtype = np.min_scalar_type(n_blocks * n_combinations)
    codes = (np.arange(n_blocks) * n_combinations).astype(code_dtype)[:, None] + leaves[
        ::block_size
    ]
    for offset in range(1, block_size):
        codes[: len(leaves[offset::block_size])] += (
            leaves[offset::block_size] << depth * offset
        )
    decoded_leaves = (
        np.arange(n_combinations)[:, None] >> depth * np.arange(block_size)
    ) % n_leaves
    return codes.T.copy(), np.eye(n_leaves)[decoded_leaves].reshape(n_combinations, -1)


def _crossed(
    group: np.ndarray, n_groups: int, members: np.ndarray, width: int
) -> np.ndarray:
    """Cross-tabulate [group, member] counts for rows with one group and several members each."""
    indices = (group.astype(np.min_scalar_type(n_groups * width)) * width).repeat(
        members.shape[1]
    )
    indices = indices + members.ravel()
    return np.bincount(indices, minlength=n_groups * width).reshape(n_groups, width)


def _advance_waves(
    splitter: SplitFinder,
    waves: Sequence[TreeWave],
    group_counts: np.ndarray,
    totals: Sequence[CountsAndSums],
) -> Iterator[tuple[Trees, np.ndarray]]:
    """Yield each wave, oldest first, finalized or grown by one level, with its largest leaves."""
    tracker = _SplitEffectTracker(splitter, group_counts.reshape(N_GROUPS, -1))
    unit = splitter.target.unit
    for wave, (counts, sums) in zip(waves, totals, strict=True):
        if wave.draft.depth == splitter.settings.max_depth:
            yield _finished(splitter, wave.draft, counts, sums), wave.largest
            continue
        splits = [
            tracker.split(*histograms)
            for histograms in _iter_tree_histograms(wave, counts, sums)
        ]
        best_splits, sizes, deltas = (
            np.array(field).reshape(len(splits), -1) for field in zip(*splits)
        )
        values = wave.draft.value.repeat(2, axis=1) + np.rint(deltas / unit) * unit
        yield wave.draft.deepened(
            splitter.candidates[best_splits], values
        ), sizes.argmax(axis=1)


def _finished(
    splitter: SplitFinder, draft: Trees, cooccurrences: np.ndarray, sums: np.ndarray
) -> Trees:
    """Fit and prune each tree of a fully grown wave on the residuals of the preceding trees."""
    n_trees, n_leaves = draft.value.shape
    sums = sums.reshape(n_trees, n_leaves)
    values = np.zeros((n_trees, n_leaves))
    trees = []
    for tree, flat_counts in enumerate(
        np.split(cooccurrences, np.cumsum(np.arange(1, n_trees) * n_leaves**2))
    ):
        overlap = flat_counts.reshape(n_leaves, -1).astype(float)
        residual_sums = sums[tree] - overlap @ values[: tree + 1].ravel()
        sizes = overlap[:, -n_leaves:].diagonal()
        trees.append(splitter.finish(draft[tree : tree + 1], sizes, residual_sums))
        values[tree] = trees[-1].value
    return reduce(Trees.__add__, trees)


def _iter_tree_histograms(
    wave: TreeWave, all_counts: np.ndarray, all_sums: np.ndarray
) -> Iterator[CountsAndSums]:
    """Yield each tree's [node, slot] counts and sums, deriving the largest node by subtraction.

    The whole-sample sums use residuals from before the wave, so they are first corrected by the
    per-slot mean prediction of the wave's earlier drafts.
    """
    shape = (*wave.draft.value.shape, -1)
    draft_means = 0.0
    by_tree = (arr.astype(float).reshape(shape) for arr in (all_counts, all_sums))
    for counts, sums, largest, values in zip(*by_tree, wave.largest, wave.draft.value):
        if wave.draft.depth:
            total_counts = counts[largest].copy()
            counts[largest] = 2 * total_counts - counts.sum(axis=0)
            sums[largest] = (
                2 * sums[largest] - sums.sum(axis=0) - draft_means * total_counts
            )
            draft_means += values @ counts / np.maximum(total_counts, 1)
        yield counts, sums


class _SplitEffectTracker:
    """Track the mean change in prediction per slot caused by the splits chosen so far in a pass."""

    def __init__(self, splitter: SplitFinder, group_counts: np.ndarray) -> None:
        layout = splitter.target.layout
        self._splitter = splitter
        self._lifts = np.zeros(layout.n_slots)
        self._starts = np.unique(layout.slot_feature, return_index=True)[1]
        self._widths = np.diff(self._starts, append=layout.n_slots)
        fractions = splitter.in_range(layout.slot_share)
        self._variance = fractions * (1 - fractions)
        self._sizes = group_counts.sum(axis=0)
        self._n_zeros = self._sizes[NODE_TOTAL_SLOT] - np.add.reduceat(
            self._sizes, self._starts
        )
        centered_counts = (
            group_counts - group_counts[:, NODE_TOTAL_SLOT, None] * layout.slot_share
        )
        self._surplus = centered_counts.astype(np.float32)
        self._range_surplus = splitter.in_range(centered_counts).T.copy()
        self._noise = LEAST_CORRELATION * np.linalg.norm(self._range_surplus, axis=1)
        self._feature = (
            np.searchsorted(self._starts, splitter.candidates["last_slot"], "right") - 1
        )

    def split(self, counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split one tree's nodes on residuals adjusted for the effects of earlier splits.

        Return the chosen candidate indices, the child node sizes and the changes in leaf value.
        """
        splitter = self._splitter
        n_rows = np.maximum(counts[:, NODE_TOTAL_SLOT, None], 1)
        # Center the effects: a split only redistributes residual among the bins of one feature.
        means = np.add.reduceat(counts * self._lifts, self._starts, axis=1) / n_rows
        adjusted_sums = sums + counts * (
            means.repeat(self._widths, axis=1) - self._lifts
        )
        best_splits, sizes, totals = splitter.best(counts, adjusted_sums)
        value_diff = (
            splitter.settings.learning_rate * splitter.weigh(sizes, totals)[0] @ [1, -1]
        )

        # Scale each split's effect by its node's share of the split's contrast over all rows.
        contrast = sizes.prod(axis=1) / n_rows[:, 0]
        total_contrast = np.maximum(sizes.sum() * self._variance[best_splits], contrast)
        effects = value_diff * contrast / np.maximum(total_contrast, 0.5)
        effects *= np.where(splitter.candidates["range_is_left"][best_splits], 1, -1)
        for (*_, after_slot, last_slot), effect in zip(
            splitter.candidates[best_splits].tolist(), effects
        ):
            self._lifts[after_slot + 1 : last_slot + 1] += effect
        self._carry_over(best_splits, effects)
        return (
            best_splits,
            sizes,
            value_diff[:, None] * sizes[:, ::-1] / n_rows * [1, -1],
        )

    def _carry_over(self, best_splits: np.ndarray, effects: np.ndarray) -> None:
        """Propagate effects to correlated features so later trees do not refit the same signal."""
        group_effects = effects @ self._range_surplus[best_splits]
        # Use einsum: BLAS threading would only slow down a product this small.
        covariance = np.einsum(
            "g,gs", group_effects.astype(np.float32), self._surplus
        ).astype(float)
        is_correlated = abs(
            self._splitter.in_range(covariance)
        ) > self._noise * np.linalg.norm(group_effects)
        feature_mask = np.zeros(len(self._starts), bool)
        feature_mask[self._feature[is_correlated]] = True
        feature_mask[self._feature[best_splits]] = False
        if feature_mask.any():
            zero_bin_effects = -np.add.reduceat(covariance, self._starts) / np.maximum(
                self._n_zeros, 1
            )
            slot_effects = covariance / self._sizes - zero_bin_effects.repeat(
                self._widths
            )
            self._lifts += feature_mask.repeat(self._widths) * slot_effects
