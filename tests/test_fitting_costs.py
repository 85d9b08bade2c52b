"""Tests for the per-row cost of fitting boosted trees, using synthetic features."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size, spark_partition_id

from lintel.boosting import bins, waves
from lintel.boosting.rows import (
    BinnedBatch,
    BoostingDataset,
    BatchSlots,
    FitSpec,
    _rebatch,
    encode_binary_column,
    decode_binary_column,
    build_histograms,
)
from lintel.boosting.settings import Settings
from lintel.boosting.training import training_data
from lintel.boosting.trees import Trees, to_bins
from tests.support import assert_same_rows

NAMES, N_ROWS = ["grade", "flag"], 2000


@pytest.fixture(scope="module")
def matrix(spark):
    """Build two features, each dominated by one nonzero value, with all rows in one partition."""
    grade_expr = "CASE id % 20 WHEN 0 THEN -1 WHEN 1 THEN 0 WHEN 2 THEN NULL WHEN 3 THEN 9 ELSE 5D END"
    return (
        spark.range(0, 40 * N_ROWS, 1, 40)
        .filter(f"id < {N_ROWS}")
        .selectExpr(
            "id",
            "int(id % 3) AS fold",
            f"array({grade_expr}, int(id % 7 > 0)) AS features",
        )
        .withColumn("label", expr("coalesce(features[0], 20)"))
    )


def test_sparse_rows_omit_most_frequent_values(matrix):
    with training_data(matrix, NAMES) as data:
        model = data.fit(Settings(n_trees=1, learning_rate=1, max_depth=4, l2=0))
        binned_df, *_ = data._binning(Settings.max_bins)
        n_stored = binned_df.agg(F.sum(size("cells"))).first()[0]
    assert n_stored == sum((n % 20 < 4) + (n % 7 == 0) for n in range(N_ROWS))
    assert (
        model.predict(matrix, NAMES).filter("abs(prediction - label) > 1e-5").isEmpty()
    )


@pytest.mark.parametrize(("depth", "n_runs"), [(1, 2), (2, 3), (3, 4), (4, 7)])
def test_leaf_cooccurrence_counts_are_batched_across_trees(monkeypatch, depth, n_runs):
    rng = np.random.default_rng(3)
    n_trees = 7
    n_leaves = 2**depth
    widths = []
    wave = waves.TreeWave(0, Trees.unsplit(n_trees, depth), np.zeros(n_trees, int))
    leaves = rng.integers(n_leaves, size=(n_trees, N_ROWS), dtype=np.uint8)
    stratum = rng.integers(waves.N_STRATA, size=N_ROWS)
    original_fn = waves._crossed
    samples = wave.samples(Settings(subsample=0.6))
    visited_rows = list(map(np.flatnonzero, samples[:, stratum] & (leaves > 0)))
    monkeypatch.setattr(
        waves,
        "_crossed",
        lambda *args: widths.append(len(args[2].T)) or original_fn(*args),
    )
    actual, _ = waves._compute_leaf_statistics(
        wave, leaves, visited_rows, stratum, 1.0 * samples, np.ones(N_ROWS)
    )
    one_hot = np.eye(n_leaves)[leaves]
    expected = [
        (one_hot[tree].T * samples[tree, stratum]) @ np.hstack(one_hot[: tree + 1])
        for tree in range(n_trees)
    ]
    assert np.array_equal(
        actual, np.concatenate([counts.ravel() for counts in expected])
    )
    assert max(widths) == n_runs


def test_predictions_are_materialized_at_replay_cost_threshold(matrix, monkeypatch):
    original_recent = BoostingDataset.recent
    n_replayed = []

    def spy_recent(*args):
        trees = original_recent(*args)
        n_replayed.append(len(trees[0]))
        return trees

    monkeypatch.setattr("lintel.boosting.rows.SETTLING_COST", (8, 0))
    monkeypatch.setattr(BoostingDataset, "recent", spy_recent)
    with training_data(matrix.coalesce(2), NAMES) as data:
        data.fit(Settings(n_trees=6, max_depth=2))
    assert n_replayed == [0, 1, 2, 0, 1, 2, 0]


def test_skewed_partitions_are_rebalanced_across_cores(spark, matrix, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "lintel.boosting.training.PARTITION_ROWS", (1, N_ROWS / (n_cores + 0.5))
    )
    with training_data(matrix, NAMES) as data:
        binned_df, *_ = data._binning(Settings.max_bins)
        sizes = [
            n for _, n in binned_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert len(sizes) == 2 * n_cores and max(sizes) < 2 * N_ROWS / len(sizes)


def test_preaggregated_value_counts_match_exploded_counts(matrix):
    counts_df = bins._count_feature_values(matrix.coalesce(2), len(NAMES))
    keys = ["fold", "slot_no", "value"]
    exploded_df = matrix.selectExpr(
        "fold", "posexplode(features) AS (slot_no, value)"
    ).dropna()
    assert_same_rows(counts_df, exploded_df.groupBy(*keys).count().collect())


def test_training_passes_read_binary_columns_instead_of_arrays(matrix, monkeypatch):
    original_map, dtypes = BoostingDataset.map, {}

    def spy_map(dataset, *args):
        dtypes.update(dataset._rows.dtypes)
        return original_map(dataset, *args)

    monkeypatch.setattr("lintel.boosting.rows.SETTLING_COST", (0, 0))
    monkeypatch.setattr(BoostingDataset, "map", spy_map)
    with training_data(matrix.coalesce(2), NAMES) as data:
        data.fit(Settings(n_trees=2, max_depth=1))
    assert dtypes["cells"] == dtypes["fitted"] == "binary"


def test_decode_binary_column_respects_slice_offsets():
    column = encode_binary_column(np.arange(7, dtype=np.uint16), [0, 2, 2, 5, 7])
    values, lengths = decode_binary_column(column[1:3], np.uint16)
    assert (values.tolist(), lengths.tolist()) == ([2, 3, 4], [0, 3])


@pytest.mark.parametrize("bits", [20, 40])
def test_build_histograms_returns_exact_counts_and_sums(bits):
    rng, unit = np.random.default_rng(5), 2.0**-27
    entries = rng.integers(1, 4, (N_ROWS, 2), np.uint8) + np.array([0, 3], np.uint8)
    lengths, node = rng.integers(3, size=(2, N_ROWS))
    entries[np.arange(2) >= lengths[:, None]] = 0
    residuals = rng.integers(-(2**bits), 2**bits, N_ROWS) * unit
    rows = np.arange(300, N_ROWS)
    expected = np.zeros((2, 3, 7))
    for row in rows:
        for entry in {0, *entries[row]}:
            expected[:, node[row], entry] += 1, residuals[row]
    assert np.array_equal(
        build_histograms(entries, lengths, rows, residuals, unit, node, (3, 7)),
        expected,
    )


def test_shared_grid_histograms_match_per_fold_histograms(matrix):
    with training_data(matrix.coalesce(2), NAMES) as data:
        binned_df, grid, specs = data._cached_binning(3)
        (record_batch,) = binned_df.toArrow().combine_chunks().to_batches()
    batch = BinnedBatch(record_batch, grid.first_cell, grid.usual_bin)
    node = np.arange(N_ROWS) % 2
    for fold, spec in specs.items():
        train_rows = np.flatnonzero(batch.folds != fold)
        residuals = batch.residuals(0, spec, Trees.unsplit(0))
        actual = build_histograms(
            batch.cells,
            batch.lengths,
            train_rows,
            residuals,
            spec.unit,
            node,
            (2, batch.n_cells),
        )
        expected = BatchSlots(batch, spec).histograms(train_rows, residuals, node, 2)
        assert np.array_equal(spec.layout.by_slot(actual), expected)


def test_wave_aggregates_are_shuffled_as_binary_columns(matrix, monkeypatch):
    original_map, dtypes = BoostingDataset.map, {}

    def spy_map(*args):
        sums_df = original_map(*args)
        dtypes.update(sums_df.dtypes)
        return sums_df

    monkeypatch.setattr(BoostingDataset, "map", spy_map)
    with training_data(matrix.coalesce(2), NAMES) as data:
        params = Settings(n_trees=4, max_depth=2, wave_size=4)
        (collected,), (shuffled, _) = (
            data.fit_folds(params, folds) for folds in ([0], [0, 1])
        )
    assert dtypes["counts"] == dtypes["sums"] == "binary"
    assert np.array_equal(collected.model.trees.value, shuffled.model.trees.value)


@pytest.mark.parametrize("depth", [0, 1, 3, 8])
def test_duplicate_split_conditions_are_evaluated_once(depth):
    rng = np.random.default_rng(depth)
    trees = Trees.unsplit(5, depth)
    row_bins = rng.integers(4, size=(2, 43), dtype=np.uint8)
    trees.feature[:], trees.missing_left[:] = rng.integers(
        2, size=(2, *trees.cut.shape)
    )
    trees.cut[:] = rng.integers(1, 3, trees.cut.shape)
    expected = np.zeros((5, 43), int)
    for tree, row, level in np.ndindex(5, 43, depth):
        node = tree, 2**level - 1 + expected[tree, row]
        bin_index = row_bins[trees.feature[node], row]
        goes_right = (
            bin_index > trees.cut[node] if bin_index else not trees.missing_left[node]
        )
        expected[tree, row] += expected[tree, row] + goes_right
    assert np.array_equal(trees.leaves(row_bins), expected)
    assert len(trees._decisions(row_bins)[0]) <= 8


def test_batched_subsample_lookup_matches_per_tree_masks():
    rng = np.random.default_rng(6)
    wave = waves.TreeWave(0, Trees.unsplit(19, 2), rng.integers(4, size=19))
    leaves = rng.integers(4, size=(19, N_ROWS), dtype=np.uint8)
    stratum = rng.integers(waves.N_STRATA + 1, size=N_ROWS)
    samples = wave.samples(Settings(subsample=0.6))
    expected = samples[:, stratum] & (leaves != wave.largest[:, None])
    actual = waves._iter_rows_to_visit(leaves, wave.largest, stratum, samples)
    assert [rows.tolist() for rows in actual] == [
        np.flatnonzero(mask).tolist() for mask in expected
    ]


def test_predictions_are_materialized_sooner_for_deep_trees(matrix, monkeypatch):
    monkeypatch.setattr("lintel.boosting.rows.SETTLING_COST", (8, 0))
    with training_data(matrix.coalesce(2), NAMES) as data:
        binned_df, grid, _ = data._cached_binning(Settings.max_bins)
        for depth, n_replayed in {3: 4, 6: 0}.items():
            with BoostingDataset(
                binned_df, data.n_rows, data.n_partitions, grid
            ) as dataset:
                assert len(dataset.recent([Trees.unsplit(4, depth)])[0]) == n_replayed


def test_binning_skips_binary_search_for_few_thresholds(monkeypatch):
    values = np.tile([np.nan, -np.inf, 0, 0.5, 1, np.inf], (2, 50))
    monkeypatch.delattr(np, "searchsorted")
    actual = to_bins(values, [np.array([0.0, 1.0]), np.array([])])
    assert actual.tolist() == [[0, 1, 1, 2, 2, 3] * 50, [0, 1, 1, 1, 1, 1] * 50]


@pytest.mark.parametrize(("wave_size", "is_measured"), [(1, False), (4096, True)])
def test_arrow_byte_limit_applies_only_to_potentially_large_batches(
    spark, matrix, wave_size, is_measured
):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    observed_limits = set()
    original_limit = spark.conf.get(conf_key)
    params = Settings(2, max_depth=1, wave_size=wave_size)
    with training_data(matrix.coalesce(2), NAMES) as data:
        data.fit_folds(
            params, [0], stop=lambda _: observed_limits.add(spark.conf.get(conf_key))
        )
    assert observed_limits == {original_limit if is_measured else str(2**31 - 1)}
    assert spark.conf.get(conf_key) == original_limit


@pytest.mark.parametrize("width", [2, 200])
def test_rebatch_merges_batches_up_to_size_limit(width):
    input_batches = pa.table({"key_hash": np.arange(160_000)}).to_batches(10_000)
    batches = list(_rebatch(input_batches, width))
    assert len(batches) == 2
    assert pa.concat_batches(batches) == pa.concat_batches(input_batches)


def test_cell_decoding_has_bounded_peak_memory():
    rng = np.random.default_rng(8)
    width = 30
    n_rows = 20_000
    features = [[(0.0, 2), (1.0, 1), (2.0, 1)]] * width
    grid = bins.BinGrid.of([features])
    layout = bins.HistogramLayout.of(features, 4, grid)
    expected = rng.integers(1, 4, (n_rows, width))
    expected[:5], expected[5:5000] = grid.usual_bin, 3
    is_stored = expected != grid.usual_bin
    cells = (expected + grid.first_cell[:-1])[is_stored].astype(np.uint8)
    column = encode_binary_column(cells, np.append(0, is_stored.sum(axis=1).cumsum()))
    record_batch = pa.record_batch(
        {"fold": [0] * n_rows, "label": np.zeros(n_rows), "cells": column}
    )
    batch = BinnedBatch(record_batch, grid.first_cell, grid.usual_bin)
    tracemalloc.start()
    slots = BatchSlots(batch, FitSpec(0, 0.0, 1.0, layout))._slots
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(batch.bins.T, expected)
    assert np.array_equal(slots, layout.slot_of_cell[batch.cells])
    assert peak_bytes < 3 * slots.nbytes
