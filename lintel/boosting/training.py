"""Train gradient-boosted trees on a feature matrix.

Rows are binned once, checkpointed and cached. Recovering from a lost executor only requires
re-reading its partitions and re-evaluating the trees added since the last checkpoint.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bit_xor, col, count, lit, var_pop, xxhash64

from lintel.boosting.bins import BinGrid, HistogramLayout, learn_bins
from lintel.boosting.model import Model
from lintel.boosting.rows import BoostingDataset, FitSpec, bin_features, compact_rows
from lintel.boosting.sequential import boost_in_turn
from lintel.boosting.settings import Settings
from lintel.boosting.splits import SplitFinder
from lintel.boosting.trees import NO_CUT, Trees
from lintel.boosting.waves import MERGE_FAN_IN, boost_in_waves
from lintel.operators.folds import FOLD_COLUMN
from lintel.runtime import cached, configured
from lintel.storage import checkpoint

# Residuals are quantized to roughly this fraction of the labels' standard deviation.
RESIDUAL_RESOLUTION = 2.0**-26

# Approximate (minimum, maximum) number of rows per partition.
PARTITION_ROWS = (4_000, 1_000_000)

# Unless the limit has this value, Spark checks an Arrow batch's size after every row, which costs
# more than copying a short row. Training disables the check if no batch can reach
# `UNLIMITED_ARROW_BATCH_MAX_BYTES`.
UNLIMITED_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}
UNLIMITED_ARROW_BATCH_MAX_BYTES = 192 * 2**20

_NO_FOLD = -1


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its training and held-out RMSE after each tree."""

    model: Model
    train_rmse: list[float]
    held_out_rmse: list[float]


@contextmanager
def training_data(
    matrix: DataFrame, feature_names: Sequence[str], key: str = "id"
) -> Iterator[TrainingData]:
    """Yield the labelled rows of a feature matrix as `TrainingData`, releasing its caches on exit.

    The matrix must have `key`, `label` and `features` columns, and may have a `fold` column. The
    key determines which trees sample a row and is not used as a feature.
    """
    labelled_df = matrix.filter("NOT isnan(label) AND label IS NOT NULL").select(
        xxhash64(key).alias("key_hash"),
        (col(FOLD_COLUMN) if FOLD_COLUMN in matrix.columns else lit(0))
        .cast("int")
        .alias(FOLD_COLUMN),
        col("label").cast("double"),
        col("features").cast("array<double>"),
    )
    with ExitStack() as cache_stack:
        yield TrainingData(labelled_df, feature_names, cache_stack)


class TrainingData:
    """Labelled rows shared across any number of fits; see `training_data`.

    A model's held-out fold never leaks into it, including its bin thresholds, base prediction and
    quantization unit.
    """

    def __init__(
        self, rows: DataFrame, feature_names: Sequence[str], cache_stack: ExitStack
    ) -> None:
        self.spark = rows.sparkSession
        self.feature_names = list(feature_names)
        fold_stats_df = rows.groupBy(FOLD_COLUMN).agg(
            count("*"), avg("label"), var_pop("label")
        )
        self._folds = {
            fold: moments for fold, *moments in sorted(fold_stats_df.collect())
        }
        if not self._folds or not self.feature_names:
            raise ValueError("training needs at least one labelled row and one feature")
        self.fold_sizes = {fold: n for fold, (n, *_) in self._folds.items()}
        self.n_rows = sum(self.fold_sizes.values())
        min_rows, max_rows = PARTITION_ROWS
        cores = self.spark.sparkContext.defaultParallelism
        min_partitions = self.n_rows / max_rows
        # A pass ends only when its last task does, so give every core the same number of tasks.
        min_partitions = (
            cores * math.ceil(min_partitions / cores)
            if min_partitions > cores
            else math.ceil(min_partitions)
        )
        self.n_partitions = max(2, min(cores, self.n_rows // min_rows), min_partitions)
        self._rows = rows
        self._caches = cache_stack
        self._lock = threading.Lock()
        self._binnings: dict[int, tuple[DataFrame, BinGrid, dict[int, FitSpec]]] = {}
        self._compact: dict[int, DataFrame] = {}

    @cached_property
    def signature(self) -> str:
        """A fingerprint of the rows, which prevents reuse of results recorded for other data."""
        digest = self._rows.agg(bit_xor(xxhash64(*self._rows.columns))).first()[0]
        return f"{self.n_rows}:{digest}"

    def fit(self, settings: Settings, features: Collection[str] | None = None) -> Model:
        """Fit one model on all rows, optionally restricting splits to the given features."""
        return self.fit_folds(settings, [_NO_FOLD], features)[0].model

    def fit_folds(
        self,
        settings: Settings,
        held_out_folds: Sequence[int],
        features: Collection[str] | None = None,
        stop: Callable[[Sequence[float]], bool] | None = None,
    ) -> list[FitResult]:
        """Fit one model per held-out fold on the remaining folds, sharing passes over the data.

        `stop` is an early-stopping callback that receives the history of mean held-out RMSE, with
        one value per tree.
        """
        n_held_out = np.array([self.fold_sizes.get(fold, 0) for fold in held_out_folds])
        if n_held_out.max() == self.n_rows:
            raise ValueError(
                "holding out the only fold leaves no labelled rows to train on"
            )
        feature_mask = self.is_among(features)
        binned_df, grid, specs_by_fold = self._cached_binning(settings.max_bins)
        specs = [
            specs_by_fold.get(fold, specs_by_fold[_NO_FOLD]) for fold in held_out_folds
        ]
        splitters = [SplitFinder(settings, spec, feature_mask) for spec in specs]
        boost = boost_in_turn if settings.wave_size == 1 else boost_in_waves

        # Both arrays are indexed by [model, tree, (training rows, held-out rows)].
        row_counts = np.stack(
            [self.n_rows - n_held_out, n_held_out.clip(min=1)], axis=-1
        )[:, None]
        rmse = np.empty((len(held_out_folds), 0, 2))
        with (
            configured(
                self.spark,
                (
                    UNLIMITED_ARROW_BATCH_CONF
                    if self._has_small_batches(settings, specs)
                    else {}
                ),
            ),
            BoostingDataset(binned_df, self.n_rows, self.n_partitions, grid) as dataset,
        ):
            for finished_trees, squared_errors in boost(dataset, splitters):
                rmse = np.concatenate(
                    [rmse, np.sqrt(squared_errors / row_counts)], axis=1
                )
                if rmse.shape[1] == settings.n_trees or (
                    stop and stop(rmse[..., 1].mean(axis=0))
                ):
                    break
        return [
            FitResult(
                self._model(settings, spec, grid, trees).first(len(curves)),
                *curves.T.tolist(),
            )
            for spec, trees, curves in zip(specs, finished_trees, rmse)
        ]

    def is_among(self, features: Collection[str] | None) -> list[bool]:
        """Return a mask over `feature_names` selecting the given features, or all if None."""
        selected = set(self.feature_names if features is None else features)
        if unknown := selected.difference(self.feature_names):
            raise ValueError(
                f"the training data lacks the feature(s) {', '.join(sorted(unknown))}"
            )
        return [name in selected for name in self.feature_names]

    def _has_small_batches(self, settings: Settings, specs: Sequence[FitSpec]) -> bool:
        """Check that row batches and the histograms merged per task stay below the size limit."""
        max_records = int(
            self.spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        )
        n_leaves = settings.wave_size * 2**settings.max_depth
        n_slots = max(spec.layout.n_slots for spec in specs)
        histogram_bytes = MERGE_FAN_IN * n_leaves * (4 * n_leaves + 16 * n_slots)
        batch_bytes = 8 * max_records * (len(self.feature_names) + len(specs))
        return (
            max_records > 0
            and max(histogram_bytes, batch_bytes) < UNLIMITED_ARROW_BATCH_MAX_BYTES
        )

    def _cached_binning(
        self, max_bins: int
    ) -> tuple[DataFrame, BinGrid, dict[int, FitSpec]]:
        """Return the `_binning` result with its rows compacted and cached on the executors."""
        binned_df, grid, specs_by_fold = self._binning(max_bins)
        with self._lock:
            if max_bins not in self._compact:
                self._compact[max_bins] = self._caches.enter_context(
                    cached(compact_rows(binned_df, grid))
                )
            return self._compact[max_bins], grid, specs_by_fold

    def _binning(self, max_bins: int) -> tuple[DataFrame, BinGrid, dict[int, FitSpec]]:
        """Bin the rows on first use. Only binned rows are shuffled, never the raw features."""
        with self._lock:
            if max_bins not in self._binnings:
                n_remaining = {
                    fold: self.n_rows - n for fold, n in self.fold_sizes.items()
                }
                n_training = {fold: n for fold, n in n_remaining.items() if n} | {
                    _NO_FOLD: self.n_rows
                }
                bins = learn_bins(
                    self._rows, len(self.feature_names), n_training, max_bins
                )
                grid = BinGrid.of(list(bins.values()))
                specs_by_fold = {
                    fold: self._target(fold, HistogramLayout.of(bins[fold], n, grid))
                    for fold, n in n_training.items()
                }
                binned_df = checkpoint(bin_features(self._rows, grid))
                repartitioned_df = binned_df.repartition(
                    self.n_partitions, "key_hash", "label"
                )
                self._binnings[max_bins] = repartitioned_df, grid, specs_by_fold
            return self._binnings[max_bins]

    def _target(self, held_out_fold: int, layout: HistogramLayout) -> FitSpec:
        train_moments = [
            moments for fold, moments in self._folds.items() if fold != held_out_fold
        ]
        counts, means, variances = np.array(train_moments).T
        mean = np.average(means, weights=counts)
        stddev = math.sqrt(np.average(variances + (means - mean) ** 2, weights=counts))
        unit = RESIDUAL_RESOLUTION * 2.0 ** math.frexp(stddev)[1]
        return FitSpec(held_out_fold, round(mean / unit) * unit, unit, layout)

    def _model(
        self, settings: Settings, spec: FitSpec, grid: BinGrid, trees: Trees
    ) -> Model:
        """Build an ensemble from the trees, keeping only the thresholds used by their splits."""
        cut, thresholds = trees.cut.copy(), []
        for feature, edges in enumerate(grid.thresholds):
            uses_feature = (trees.feature == feature) & (trees.cut != NO_CUT)
            used_cuts, inverse = np.unique(trees.cut[uses_feature], return_inverse=True)
            cut[uses_feature] = inverse + 1
            thresholds.append(edges[used_cuts - 1])
        return Model(
            settings, self.feature_names, thresholds, spec.base, replace(trees, cut=cut)
        )
