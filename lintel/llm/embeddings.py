"""Near-duplicate vector detection using sorted random-projection LSH (Charikar, 2002).

Each pass sorts and compares only sign hashes. A full vector is shuffled only to tiles that contain
a neighbour with a similar hash, so a vector with no near duplicate costs a few bytes per pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, shiftright, struct

from lintel.llm.classes import (
    TILE_SUMMARY_SCHEMA,
    assign_duplicate_classes,
    summarize_tile_links,
)
from lintel.operators.ordering import running_totals
from lintel.storage import Store, scratch, stored

HASH_BITS = 62
# A tile compares two blocks of this many consecutive ranks from the same sort order.
TILE_SIDE = 1024

# Only vectors with the same label and dimension are compared, so each pass sorts them per group.
ORDER = ["pass_no", "label", "n_dims"]
TILE = [*ORDER, "low", "high"]


@dataclass(frozen=True)
class LshConfig:
    """Parameters for LSH candidate generation.

    Each pass sorts the vectors by the sign hash of its own random projections and compares each
    vector with the next `window` vectors. A large cluster of near duplicates can exceed any window,
    so vectors that share the first `run_bits` bits (a run) are compared regardless of rank. A
    compared pair becomes a candidate unless its Hamming distance exceeds a cutoff, chosen to reject
    at most a `screen_miss` fraction of the pairs at the similarity threshold.

    Runs alone find a pair at angle t with probability about
    1 - (1 - (1 - t / pi) ** run_bits) ** n_passes: by default 0.993 at cosine 0.98 and 0.9997 at
    0.99, regardless of dataset size.
    """

    n_passes: int = 16
    window: int = 64
    run_bits: int = 20
    seed: int = 0
    screen_miss: float = 0.001

    def __post_init__(self):
        is_valid = (
            self.n_passes > 0 and self.window >= 0 and 0 <= self.run_bits <= HASH_BITS
        )
        if not is_valid or not 0 <= self.screen_miss < 1:
            raise ValueError(f"{self} is out of range")

    def max_distance(self, min_cosine: float) -> int:
        """Return the maximum Hamming distance between the hashes of a candidate pair."""
        flip_prob = math.acos(min_cosine) / math.pi
        probabilities = (
            math.comb(HASH_BITS, n) * flip_prob**n * (1 - flip_prob) ** (HASH_BITS - n)
            for n in range(HASH_BITS, 0, -1)
        )
        return HASH_BITS - sum(
            tail < self.screen_miss for tail in accumulate(probabilities)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.98, passes: LshConfig = LshConfig()
) -> DataFrame:
    """Cluster near-duplicate vectors and return `n_links`, `component_id` and `kept` per `vec_id`.

    Two vectors in `embedding` are linked if they have the same `label` and dimension, are a
    candidate pair in some pass, and have a double-precision cosine similarity of at least
    `min_cosine`. Identical vectors are deduplicated before comparison. `component_id` is the
    smallest id in the connected component.

    A vector is never linked if its label is null, or if it is null, empty, zero or has a null or
    non-finite element. Rows with the same id count as one vector; if several valid ones differ, one
    is chosen by hash. Rows with a null id produce a single row, unlinked and kept. Other columns
    are ignored, and empty input produces empty output.
    """
    input_df = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    vectors = input_df.filter(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
           AND forall(embedding, x -> x IS NOT NULL AND abs(x) < DOUBLE('Infinity'))"""
    ).selectExpr(
        "*",
        "size(embedding) AS n_dims",
        "array(xxhash64(label, embedding), xxhash64(embedding, label)) AS digest",
    )
    max_distance = passes.max_distance(min_cosine)
    with scratch(embeddings.sparkSession) as store:
        signatures = store(
            _compute_signatures(vectors, passes)
            .groupBy("vec_id")
            .agg(F.min(struct("digest", "label", "n_dims", "hashes")).alias("one"))
            .select("vec_id", "one.*")
        )
        node_struct = struct(col("vec_id").alias("node"), "label", "n_dims", "hashes")
        nodes = store(
            signatures.groupBy("digest")
            .agg(F.min(node_struct).alias("first"), count("*").alias("copies"))
            .select("digest", "copies", "first.*")
        )
        tiles = _assign_tiles(_rank_by_hash(nodes, store), passes, store)
        candidates = store(
            tiles.groupBy(*TILE).applyInArrow(
                lambda tile: _filter_tile_candidates(tile, max_distance), tiles.schema
            )
        )
        tile_summaries = (
            _join_vectors(candidates, nodes, vectors)
            .groupBy(*TILE)
            .applyInArrow(
                lambda tile: _verify_tile_pairs(tile, max_distance, min_cosine),
                TILE_SUMMARY_SCHEMA,
            )
        )
        members = signatures.join(nodes, "digest").select("vec_id", "node", "copies")
        invalid_ids = (
            input_df.select("vec_id").distinct().join(signatures, "vec_id", "left_anti")
        )
        all_members = members.union(invalid_ids.select("vec_id", "vec_id", lit(1)))
        classes = stored(
            assign_duplicate_classes(all_members, store(tile_summaries), store)
        )
    return classes.selectExpr(
        "vec_id", "n_links", "class_id AS component_id", "vec_id <=> class_id AS kept"
    )


def _compute_signatures(vectors: DataFrame, passes: LshConfig) -> DataFrame:
    """Replace `embedding` with a `hashes` array holding one sign hash per pass."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["n_dims"].to_numpy()
            for n_dims in np.unique(lengths):
                same_dim_batch = batch.filter(pa.array(lengths == n_dims))
                hashes = _compute_sign_hashes(
                    _normalize_vectors(same_dim_batch["embedding"]), passes
                )
                hash_lists = pa.FixedSizeListArray.from_arrays(
                    hashes.ravel(), passes.n_passes
                )
                keys = same_dim_batch.drop_columns("embedding")
                yield keys.append_column(
                    "hashes", hash_lists.cast(pa.list_(pa.int64()))
                )

    schema = f"{vectors.drop('embedding').schema.toDDL()}, hashes array<long>"
    return vectors.mapInArrow(hash_batches, schema)


def _rank_by_hash(nodes: DataFrame, store: Store) -> DataFrame:
    """Return each node's `hash` per pass and its global `rank` across all sort groups."""
    sort_keys = [*ORDER, "hash", "node"]
    sorted_df = store(
        nodes.selectExpr(
            "node", "label", "n_dims", "posexplode(hashes) AS (pass_no, hash)"
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            *sort_keys,
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS id",
        )
    )
    partition_stats = sorted_df.groupBy("part").agg(
        count("*").alias("n"), F.min("id").alias("first_id")
    )
    offsets = running_totals(partition_stats, [], ["part"], ["n"]).selectExpr(
        "part", "n_through - n - first_id AS shift"
    )
    return sorted_df.join(store(offsets), "part").selectExpr(
        *sort_keys, "id + shift AS rank"
    )


def _assign_tiles(ranked: DataFrame, passes: LshConfig, store: Store) -> DataFrame:
    """Replicate each row to every tile it needs, adding the `last` rank it is compared with."""
    ranked = ranked.withColumn("run", shiftright("hash", HASH_BITS - passes.run_bits))
    runs = ranked.groupBy(*ORDER, "run").agg(
        F.min("rank").alias("lo"), F.max("rank").alias("hi")
    )
    oversized_runs = store(runs.filter(col("hi") - col("lo") > passes.window))
    position_cols = [*ORDER, "node", "hash", "rank"]
    return (
        ranked.join(oversized_runs, [*ORDER, "run"], "left")
        .selectExpr(
            *position_cols,
            f"greatest(least(rank - {passes.window:d}, lo), 0) AS first",
            f"greatest(rank + {passes.window:d}, hi) AS last",
            f"rank DIV {TILE_SIDE} AS own",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {TILE_SIDE}, last DIV {TILE_SIDE})) AS other",
        )
        .selectExpr(
            *position_cols,
            "last",
            "own",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
        )
    )


def _join_vectors(
    candidates: DataFrame, nodes: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Attach each candidate's vector and its positions in `earlier` passes where it was paired."""
    candidate_nodes = (
        candidates.groupBy("node")
        .agg(collect_set(struct("pass_no", "rank", "last", "hash")).alias("places"))
        .join(nodes.select("node", "digest", "copies"), "node")
    )
    candidate_vectors = (
        vectors.selectExpr("vec_id AS node", "digest", "embedding")
        .join(candidate_nodes, ["node", "digest"])
        .dropDuplicates(["node", "digest"])
    )
    return candidates.join(candidate_vectors, "node").selectExpr(
        *candidates.columns,
        "copies",
        "embedding",
        "filter(places, place -> place.pass_no < pass_no) AS earlier",
    )


def _find_candidate_pairs(
    tile: pa.Table, max_distance: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high blocks and a [low, high] candidate mask."""
    rank, last, hashes, block = (
        tile[name].to_numpy() for name in ("rank", "last", "hash", "own")
    )
    low_rows, high_rows = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    in_range = (rank[low_rows, None] < rank[high_rows]) & (
        rank[high_rows] <= last[low_rows, None]
    )
    is_close = (
        np.bitwise_count(hashes[low_rows, None] ^ hashes[high_rows]) <= max_distance
    )
    return low_rows, high_rows, in_range & is_close


def _filter_tile_candidates(tile: pa.Table, max_distance: int) -> pa.Table:
    """Return the rows of a tile that belong to at least one candidate pair."""
    low_rows, high_rows, is_candidate = _find_candidate_pairs(tile, max_distance)
    return tile.take(
        np.union1d(
            low_rows[is_candidate.any(axis=1)], high_rows[is_candidate.any(axis=0)]
        )
    )


def _verify_tile_pairs(
    tile: pa.Table, max_distance: int, min_cosine: float
) -> pa.Table:
    """Verify a tile's candidate pairs by cosine similarity and summarize the links.

    A pair counts only in the first pass that finds it, so counts can be summed across passes.
    """
    tile = tile.sort_by("node").combine_chunks()
    low_rows, high_rows, is_candidate = _find_candidate_pairs(tile, max_distance)
    vectors = _normalize_vectors(tile["embedding"].chunk(0))
    left, right = np.nonzero(
        is_candidate & (vectors[low_rows] @ vectors[high_rows].T >= min_cosine)
    )
    left, right = low_rows[left], high_rows[right]
    for rank, last, hashes in _unpack_positions_by_pass(tile["earlier"].chunk(0)):
        is_new = (rank[left] > last[right]) | (rank[right] > last[left])
        is_new |= np.bitwise_count(hashes[left] ^ hashes[right]) > max_distance
        left, right = left[is_new], right[is_new]
    return summarize_tile_links(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), left, right
    )


def _unpack_positions_by_pass(positions: pa.ListArray) -> np.ndarray:
    """Unpack positions into a dense array indexed by [pass, (rank, last, hash), row].

    A row with no position in a pass gets `last` = -1, so no rank falls within its range.
    """
    pass_no, *field_values = (
        field.to_numpy() for field in positions.flatten().flatten()
    )
    by_pass = np.zeros(
        (pass_no.max(initial=-1) + 1, len(field_values), len(positions)), np.int64
    )
    by_pass[:, 1] = -1
    by_pass[pass_no, :, positions.value_parent_indices().to_numpy()] = np.column_stack(
        field_values
    )
    return by_pass


def _compute_sign_hashes(vectors: np.ndarray, passes: LshConfig) -> np.ndarray:
    rng = np.random.default_rng(passes.seed)
    hyperplanes = rng.standard_normal((passes.n_passes, vectors.shape[1], HASH_BITS))
    bit_values = 1 << np.arange(HASH_BITS)
    return np.stack(
        [(vectors @ normals > 0) @ bit_values for normals in hyperplanes], axis=1
    )


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    # Scaling by a power of two is exact, and keeps the squares of extreme values finite.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
