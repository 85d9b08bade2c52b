"""Binned training data and per-task histogram aggregation.

Each row has a `key_hash`, `fold` and `label`, the grid `cells` (global bin indices) of its
features, and a `fitted` column with each model's sum over the trees materialized so far. Labels and
leaf values are quantized to integer multiples of a small unit. Their sums are therefore exact in
any order, so a model does not depend on partitioning or task retries. (Beyond about a hundred
million rows, a sum may be rounded in its last digits.)

Spark transfers arrays to Python element by element, but binary values in a single copy. Arrays that
are transferred in every pass are therefore stored as raw bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size
from pyspark.sql.types import StructType

from lintel.boosting.bins import NODE_TOTAL_SLOT, BinGrid, HistogramLayout
from lintel.boosting.trees import Trees, get_bin_dtype, to_feature_matrix, to_bins
from lintel.runtime import register_pickle_by_value
from lintel.storage import checkpoint

register_pickle_by_value(__name__)

BINNED_SCHEMA = "key_hash BIGINT, fold INT, label DOUBLE, cells {}"

# Target number of feature values and maximum number of rows per batch. Each batch incurs the cost
# of a full set of histograms, which is tens of megabytes for a wave of deep trees.
BATCH_VALUES, BATCH_ROWS = 2**24, 2**17

# Accumulate histograms in chunks of this many rows so that their entries stay in the CPU cache.
SUM_CHUNK_ROWS = 1024

# Estimated cost of materializing trees into `fitted`, in tree evaluations (per row, per task).
# Finished trees are re-evaluated in every pass until the cumulative cost exceeds this estimate.
SETTLING_COST = (1000, 50_000_000)

# A deep tree counts as one evaluation per this many leaves.
LEAVES_PER_REPLAY = 16

# Each materialization extends the lineage, so checkpoint after this many to truncate it.
SETTLINGS_PER_CHECKPOINT = 6

_parse_schema = cache(StructType.fromDDL)


@dataclass(frozen=True)
class FitSpec:
    """A model's held-out fold, base prediction, quantization unit and histogram layout."""

    held_out: int
    base: float
    unit: float
    layout: HistogramLayout


def encode_binary_column(values: np.ndarray, offsets: Sequence[int]) -> pa.BinaryArray:
    """Encode the values between each pair of consecutive offsets as one row of a binary column."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.ravel())]
    return pa.BinaryArray.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def decode_binary_column(
    column: pa.Array, dtype: type[np.number]
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_binary_column` into flat values and per-row lengths."""
    _, offsets, data = (large_column := column.cast(pa.large_binary())).buffers()
    starts = np.frombuffer(
        offsets, np.int64, len(large_column) + 1, 8 * large_column.offset
    )
    itemsize = dtype().itemsize
    return (
        np.frombuffer(data[starts[0] : starts[-1]], dtype),
        np.diff(starts) // itemsize,
    )


class BinnedBatch:
    """A `compact_rows` batch as arrays: padded [row, entry] `cells` and [feature, row] `bins`."""

    def __init__(
        self, table: pa.RecordBatch, first_cell: np.ndarray, default_bin: np.ndarray
    ) -> None:
        self.table = table
        self.n_cells = first_cell[-1]
        n_rows = len(table)
        self.folds = table["fold"].to_numpy()
        self.labels = table["label"].to_numpy()
        cells, self.lengths = decode_binary_column(
            table["cells"], _get_cell_dtype(self.n_cells)
        )
        self.cells = np.zeros((n_rows, self.lengths.max()), cells.dtype)
        cell_feature = np.repeat(
            np.arange(-1, len(default_bin)), np.diff(first_cell, prepend=0)
        )
        bin_dtype = get_bin_dtype(np.diff(first_cell).max())
        cell_bin = (np.arange(len(cell_feature)) - first_cell[cell_feature]).astype(
            bin_dtype
        )
        self.bins = np.empty((len(default_bin), n_rows), bin_dtype)
        self.bins[:] = default_bin.astype(bin_dtype)[:, None]
        feature_offsets = cell_feature * n_rows
        offsets = np.append(0, self.lengths.cumsum())
        for row_slice, entry_slice in self.blocks():
            block = self.cells[row_slice, entry_slice]
            block[:] = cells[
                offsets[row_slice.start] : offsets[row_slice.stop]
            ].reshape(block.shape)
            cell_indices = block.astype(np.intp)
            flat_indices = feature_offsets.take(cell_indices, mode="wrap")
            flat_indices += np.arange(row_slice.start, row_slice.stop)[:, None]
            self.bins.ravel()[flat_indices.ravel()] = cell_bin.take(
                cell_indices.ravel(), mode="wrap"
            )

    def blocks(self) -> Iterator[tuple[slice, slice]]:
        """Yield (row, entry) slices of `cells` for chunks of equal-length rows, without padding."""
        boundaries = np.flatnonzero(np.diff(self.lengths, append=-1)) + 1
        n_rows = len(self.lengths)
        for start, end in pairwise(
            np.union1d(boundaries, np.arange(0, n_rows, SUM_CHUNK_ROWS))
        ):
            yield slice(start, end), slice(self.lengths[start])

    def fitted(self, model_idx: int, pending_trees: Trees) -> np.ndarray:
        """Return the per-row sum of a model's materialized and pending trees."""
        total = pending_trees.total(self.bins)
        if "fitted" in self.table.schema.names:
            materialized, _ = decode_binary_column(self.table["fitted"], np.float64)
            total += materialized.reshape(len(total), -1)[:, model_idx]
        return total

    def residuals(
        self, model_idx: int, spec: FitSpec, pending_trees: Trees
    ) -> np.ndarray:
        """Return the quantized labels minus the model's current predictions."""
        labels = np.rint(self.labels / spec.unit) * spec.unit
        return labels - spec.base - self.fitted(model_idx, pending_trees)

    def lottery(self, *seeds: int) -> np.ndarray:
        """Return a pseudorandom value in [0, 1) per row, based only on its key and the seeds."""
        multiplier = np.random.default_rng(seeds).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        return (
            self.table["key_hash"].to_numpy().view(np.uint64) * multiplier >> 32
        ) / 2**32


class BatchSlots:
    """A batch's cells mapped to one model's histogram slots."""

    def __init__(self, batch: BinnedBatch, spec: FitSpec) -> None:
        self._layout = spec.layout
        self._unit = spec.unit
        self._lengths = batch.lengths
        self._slots = np.full_like(
            batch.cells, NODE_TOTAL_SLOT, spec.layout.slot_of_cell.dtype
        )
        for block in batch.blocks():
            self._slots[block] = spec.layout.slot_of_cell.take(
                batch.cells[block], mode="wrap"
            )

    def histograms(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        node_ids: np.ndarray,
        n_nodes: int,
    ) -> np.ndarray:
        """Build [(count, residual sum), node, slot] histograms for the given row indices."""
        shape = n_nodes, self._layout.n_slots
        hist = build_histograms(
            self._slots, self._lengths, rows, residuals, self._unit, node_ids, shape
        )
        self._layout.complete(hist.reshape(2 * n_nodes, -1))
        return hist


def build_histograms(
    entries: np.ndarray,
    lengths: np.ndarray,
    rows: np.ndarray,
    residuals: np.ndarray,
    unit: float,
    node_ids: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Build [(count, residual sum), node, entry] histograms for `rows`. Entry 0 is the node total.

    Each residual is an integer number of units. It is shifted left and packed with the count in the
    low bits, so one addition accumulates both. If the sums might not be exact in a double, the rows
    are split in half recursively.
    """
    shift = 2.0 ** len(rows).bit_length()
    packed = residuals.take(rows) / unit * shift + 1
    if len(rows) > 1 and np.abs(packed).sum() >= 2**53:
        halves = np.array_split(rows, 2)
        return np.add(
            *(
                build_histograms(
                    entries, lengths, half, residuals, unit, node_ids, shape
                )
                for half in halves
            )
        )
    hist, node_ids, lengths = (
        np.zeros(shape),
        node_ids.take(rows).astype(np.intp),
        lengths.take(rows),
    )
    offsets = (node_ids * shape[1]).astype(np.min_scalar_type(hist.size))
    for start in range(0, len(rows), SUM_CHUNK_ROWS):
        chunk = slice(start, start + SUM_CHUNK_ROWS)
        width = lengths[chunk].max()
        flat_indices = offsets[chunk].repeat(width)
        flat_indices += entries.take(rows[chunk], axis=0)[:, :width].ravel()
        hist += np.bincount(
            flat_indices, packed[chunk].repeat(width), hist.size
        ).reshape(shape)
    hist[:, NODE_TOTAL_SLOT] = np.bincount(node_ids, packed, len(hist))
    n_units = np.floor(hist / shift)
    return np.array([hist - n_units * shift, n_units * unit])


def bin_features(features_df: DataFrame, grid: BinGrid) -> DataFrame:
    """Replace the `features` column with sparse `cells`, omitting each feature's default bin."""
    sql_type, cell_dtype = (
        ("SMALLINT", np.int16) if grid.first_cell[-1] < 2**15 else ("INT", np.int32)
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_features = len(grid.thresholds)
        batch_size = max(BATCH_VALUES // n_features, 1)
        for batch in (
            b[i : i + batch_size] for b in batches for i in range(0, len(b), batch_size)
        ):
            bins = to_bins(
                to_feature_matrix(batch["features"], n_features), grid.thresholds
            ).T.copy()
            flat_indices = np.flatnonzero(bins != grid.usual_bin.astype(bins.dtype))
            offsets = np.searchsorted(
                flat_indices, np.arange(0, bins.size + 1, n_features)
            ).astype(np.int32)
            cells = (bins + grid.first_cell[:-1].astype(cell_dtype)).take(flat_indices)
            column = pa.ListArray.from_arrays(offsets, cells.astype(cell_dtype))
            yield batch.drop_columns("features").append_column("cells", column)

    return features_df.mapInArrow(encode, BINNED_SCHEMA.format(f"ARRAY<{sql_type}>"))


def compact_rows(rows: DataFrame, grid: BinGrid) -> DataFrame:
    """Encode `cells` as binary, sorting each partition by cell count to minimize batch padding."""
    cell_dtype = _get_cell_dtype(grid.first_cell[-1])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cells"].flatten().to_numpy()
            offsets = batch["cells"].offsets.to_numpy()
            column = encode_binary_column(
                cells.astype(cell_dtype), offsets - offsets[0]
            )
            yield batch.drop_columns("cells").append_column("cells", column)

    sorted_df = rows.sortWithinPartitions(size("cells"))
    return sorted_df.mapInArrow(encode, BINNED_SCHEMA.format("BINARY"))


def _get_cell_dtype(n_cells: int) -> type[np.number]:
    return np.min_scalar_type(n_cells).type


class BoostingDataset:
    """One fit's `compact_rows` output and materialized predictions. Use as a context manager."""

    def __init__(
        self, rows: DataFrame, n_rows: int, n_partitions: int, grid: BinGrid
    ) -> None:
        self.n_partitions = n_partitions
        self._shared = self._rows = rows
        self._numbering = grid.first_cell, grid.usual_bin
        self._n_settled = self._n_settlings = self._n_replayed = 0
        cost_per_row, cost_per_task = SETTLING_COST
        self._most_replayed = cost_per_row + cost_per_task * n_partitions / n_rows

    def __enter__(self) -> BoostingDataset:
        return self

    def __exit__(self, *_) -> None:
        self._switch_to(self._shared)

    def map(
        self, func: Callable[[Iterable[BinnedBatch]], Iterable], schema: str
    ) -> DataFrame:
        """Apply `func` to each partition's binned batches; it must yield Arrow record batches."""
        first_cell, default_bin = self._numbering

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = _rebatch(batches, len(default_bin))
            yield from func(
                BinnedBatch(table, first_cell, default_bin) for table in tables
            )

        return self._rows.mapInArrow(map_partition, _parse_schema(schema))

    def recent(self, finished_trees: Sequence[Trees], n_passes: int = 1) -> list[Trees]:
        """Return each model's trees not yet in `fitted`, materializing them first if it is cheaper.

        `n_passes` is the number of passes in which the caller will re-evaluate the returned trees.
        """
        pending_trees = [trees[self._n_settled :] for trees in finished_trees]
        cost_per_tree = max(2 ** pending_trees[0].depth // LEAVES_PER_REPLAY, 1)
        self._n_replayed += cost_per_tree * n_passes * sum(map(len, pending_trees))
        if self._n_replayed <= self._most_replayed:
            return pending_trees

        def update_fitted(batches: Iterable[BinnedBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                fitted = np.column_stack(
                    [batch.fitted(*args) for args in enumerate(pending_trees)]
                )
                column = encode_binary_column(
                    fitted, np.arange(0, fitted.size + 1, len(pending_trees))
                )
                yield batch.table.select(range(4)).append_column("fitted", column)

        fitted_df = self.map(
            update_fitted, f"{self._shared.schema.toDDL()}, fitted BINARY"
        )
        self._n_settled, self._n_settlings = (
            len(finished_trees[0]),
            self._n_settlings + 1,
        )
        self._n_replayed = 0
        if self._n_settlings % SETTLINGS_PER_CHECKPOINT == 0:
            fitted_df = checkpoint(fitted_df)
        fitted_df.persist().count()
        self._switch_to(fitted_df)
        return [trees[:0] for trees in finished_trees]

    def _switch_to(self, rows: DataFrame) -> None:
        if self._rows is not self._shared:
            self._rows.unpersist()
        self._rows = rows


def _rebatch(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> Iterator[pa.RecordBatch]:
    batch_size = min(max(BATCH_VALUES // n_features, 1), BATCH_ROWS)
    buffer = []
    for batch in batches:
        while len(batch) >= (n_needed := batch_size - sum(map(len, buffer))):
            yield pa.concat_batches([*buffer, batch[:n_needed]])
            buffer, batch = [], batch[n_needed:]
        if batch:
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
