"""Document self-join on the Jaccard similarity of word n-grams, using MinHash banding.

Documents with identical n-gram sets are deduplicated into one node. Nodes that share a band hash
are candidates, and are verified against their full sets in tiles. Near duplicates share many bands,
so one tile per bucket would shuffle each text dozens of times. Instead, each candidate is assigned
to one block, co-located with its likely matches, and is replicated once for each other block in
which it has a candidate match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lintel.llm.classes import (
    TILE_SUMMARY_SCHEMA,
    assign_duplicate_classes,
    summarize_tile_links,
)
from lintel.llm.columns import ROW_KEY, join_annotations, row_key_columns, text_or_empty
from lintel.llm.workers import GOLDEN_RATIO, split_batches_by_size
from lintel.storage import Store, scratch, stored

# Target number of n-grams per block. Each text counts as at least `LEAST_WEIGHT` n-grams.
BLOCK_WEIGHT = 2**18
LEAST_WEIGHT = 2**10

# Rounds of pointer jumping. Each replaces a node's anchor with that anchor's own anchor, which
# consolidates clusters of near duplicates.
ANCHOR_JUMPS = 2

# Hash n-grams in slices small enough for their products to fit in the CPU cache.
SLICE_NGRAMS = 512


@dataclass(frozen=True)
class JaccardConfig:
    """Parameters for Jaccard similarity matching and MinHash banding.

    Texts are linked if their sets of `n_words`-grams have a Jaccard similarity of at least
    `threshold`. A pair exactly at the threshold becomes a candidate with probability at least
    `recall`, and more similar pairs with a higher probability. At most `max_hashes` MinHash values
    are computed to achieve this.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 256
    seed: int = 0

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(f"{self} is out of range")

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using as many rows as possible to limit false positives."""
        for n_rows in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**n_rows
            min_bands = (
                math.log1p(-self.recall) / math.log1p(-collision_prob)
                if 0 < collision_prob < 1
                else 1
            )
            if collision_prob > 0 and min_bands <= self.max_hashes // n_rows:
                return math.ceil(min_bands), n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot give a recall of {self.recall}"
        )


def find_similar_documents(
    documents: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Cluster similar documents and return `class_id`, `n_links` and `kept` per `doc_id`.

    Text is lowercased and split on whitespace, and n-grams are compared by 64-bit hash. A text with
    fewer than `n_words` words forms a single n-gram. Texts are never truncated. `class_id` is the
    smallest id in the connected component, and `n_links` counts the other documents that are
    directly linked, including exact duplicates.

    A null or blank text is never linked. Rows with the same id count as one document; if their
    texts differ, one is chosen by hash. Rows with a null id produce a single row, unlinked and
    kept. Other columns are ignored, and empty input produces empty output.
    """
    return _cluster_documents(documents, config).selectExpr(
        "doc_id", "class_id", "n_links", "doc_id <=> class_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return the smallest-id row of each duplicate class and all rows with a null id, unchanged."""
    representatives = _cluster_documents(documents, config).filter("doc_id = class_id")
    keys = representatives.selectExpr("doc_id AS doc_order", "version")
    deduplicated = (
        join_annotations(documents, keys, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )
    return deduplicated.union(documents.filter("doc_id IS NULL"))


def hash_ngrams(text: str, n_words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's word n-grams."""
    words = text.lower().split()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    ngrams = hashes[: max(len(words) - n_words + 1, 1)].copy()
    for offset in range(1, min(n_words, len(words))):
        ngrams *= GOLDEN_RATIO
        ngrams += hashes[offset : offset + len(ngrams)]
    ngrams.sort()
    return np.append(ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]])


def _cluster_documents(documents: DataFrame, config: JaccardConfig) -> DataFrame:
    texts = documents.select(
        col("doc_id").cast("long"), *row_key_columns(), text_or_empty().alias("text")
    )
    texts = texts.drop("doc_order")
    with scratch(documents.sparkSession) as store:
        signatures = store(
            _compute_signatures(texts, config)
            .groupBy("doc_id")
            .agg(F.min(struct("version", "digest", "n_ngrams", "bands")).alias("one"))
            .select("doc_id", "one.*")
        )
        can_link = expr("doc_id IS NOT NULL AND n_ngrams > 0")
        node_struct = struct(
            col("doc_id").alias("node"), "version", "n_ngrams", "bands"
        )
        nodes = store(
            signatures.filter(can_link)
            .groupBy("digest")
            .agg(F.min(node_struct).alias("first"), count("*").alias("copies"))
            .select("digest", "copies", "first.*")
        )
        block_assignments = store(_assign_blocks(nodes, store)).join(
            nodes.drop("digest", "n_ngrams"), "node"
        )
        tile_summaries = (
            texts.withColumnRenamed("doc_id", "node")
            .join(block_assignments.hint("shuffle_hash"), ["node", "version"])
            .dropDuplicates(["node", "version", "partner"])
            .selectExpr(
                "node",
                "copies",
                "bands",
                "text",
                "block <= partner AS is_low",
                "block >= partner AS is_high",
                "concat_ws(' ', least(block, partner), greatest(block, partner)) AS tile",
            )
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _verify_tile_pairs(tile, config), TILE_SUMMARY_SCHEMA
            )
        )
        members = signatures.filter(can_link).join(
            nodes.select("digest", "node", "copies"), "digest"
        )
        singletons = signatures.filter(~can_link).select(
            "doc_id", "version", "doc_id", lit(1)
        )
        all_members = members.select("doc_id", "version", "node", "copies").union(
            singletons
        )
        return stored(
            assign_duplicate_classes(all_members, store(tile_summaries), store)
        )


def _compute_signatures(texts: DataFrame, config: JaccardConfig) -> DataFrame:
    """Replace each text with the `digest`, size and band hashes of its n-gram set."""
    n_bands, n_rows = config.banding()
    rng = np.random.default_rng(config.seed)
    # Odd multipliers permute the 32-bit integers; the second set combines a band's rows into one hash.
    permutations = rng.integers(2**32, size=n_bands * n_rows, dtype=np.uint32) | 1
    band_multipliers = rng.integers(2**63, size=(n_bands, n_rows), dtype=np.int64) | 1

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            ngram_sets = [
                hash_ngrams(text, config.n_words) for text in batch["text"].to_pylist()
            ]
            minhashes = np.full(
                (len(ngram_sets), len(permutations)), 2**32 - 1, np.uint32
            )
            for signature, ngrams in zip(minhashes, ngram_sets):
                keys = (ngrams >> 32).astype(np.uint32)[:, None] | 1
                for start in range(0, len(keys), SLICE_NGRAMS):
                    permuted = keys[start : start + SLICE_NGRAMS] * permutations
                    np.minimum(signature, permuted.min(axis=0), out=signature)
            bands = (minhashes.reshape(-1, n_bands, n_rows) * band_multipliers).sum(
                axis=2
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "digest": [
                        xxh3_128_digest(ngrams.tobytes()) for ngrams in ngram_sets
                    ],
                    "n_ngrams": [len(ngrams) for ngrams in ngram_sets],
                    "bands": pa.array(list(bands), pa.list_(pa.int64())),
                }
            )

    schema = (
        "doc_id long, version long, digest binary, n_ngrams long, bands array<long>"
    )
    return texts.mapInArrow(hash_batches, schema)


def _assign_blocks(nodes: DataFrame, store: Store) -> DataFrame:
    """Assign a `block` to each node that shares a bucket, with one row per `partner` block.

    Nodes are grouped by anchor, initially the smallest node in any of their buckets. Large groups
    are split across several blocks.
    """
    entries = nodes.selectExpr("node", "n_ngrams", "explode(bands) AS bucket")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    members = store(entries.join(store(buckets.filter("n > 1").drop("n")), "bucket"))
    anchors = store(
        members.groupBy("node", "n_ngrams").agg(F.min("leader").alias("anchor"))
    )
    for _ in range(ANCHOR_JUMPS):
        next_anchors = anchors.join(
            anchors.selectExpr("node AS anchor", "anchor AS next"), "anchor"
        )
        anchors = store(next_anchors.selectExpr("node", "n_ngrams", "next AS anchor"))
    weight = F.sum(greatest("n_ngrams", lit(LEAST_WEIGHT)))
    block_counts = store(
        anchors.groupBy("anchor").agg(ceil(weight / BLOCK_WEIGHT).alias("n_blocks"))
    )
    node_blocks = anchors.join(block_counts, "anchor").selectExpr(
        "node", "concat(anchor, '.', pmod(xxhash64(node), n_blocks)) AS block"
    )
    member_blocks = members.select("bucket", "node").join(node_blocks, "node")
    bucket_blocks = store(
        member_blocks.groupBy("bucket", "block").agg(
            collect_list("node").alias("nodes")
        )
    )
    return (
        bucket_blocks.join(
            bucket_blocks.selectExpr("bucket", "block AS partner"), "bucket"
        )
        .filter("partner != block OR size(nodes) > 1")
        .groupBy("block", "partner")
        .agg(expr("array_distinct(flatten(collect_set(nodes))) AS nodes"))
        .selectExpr("explode(nodes) AS node", "block", "partner")
    )


def _verify_tile_pairs(tile: pa.Table, config: JaccardConfig) -> pa.Table:
    """Verify the pairs that share a band by exact Jaccard similarity and summarize the links.

    Pairs are taken across the tile's two blocks, or within the block if it has only one.
    """
    tile = tile.sort_by("node").combine_chunks()
    ngram_sets = [
        hash_ngrams(text, config.n_words) for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    vocabulary, codes = np.unique(np.concatenate(ngram_sets), return_inverse=True)
    encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
    bands = tile["bands"].chunk(0).flatten().to_numpy().reshape(len(ngram_sets), -1)
    is_eligible = tile["is_high"].to_numpy().copy()
    in_current_set = np.zeros(len(vocabulary), bool)
    linked = np.zeros((len(ngram_sets), len(ngram_sets)), bool)
    for i in np.flatnonzero(tile["is_low"].to_numpy()):
        is_eligible[i] = False
        candidates = np.flatnonzero(is_eligible & (bands == bands[i]).any(axis=1))
        if len(candidates):
            in_current_set[encoded_sets[i]] = True
            hits = in_current_set[np.concatenate([encoded_sets[j] for j in candidates])]
            in_current_set[encoded_sets[i]] = False
            intersection = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            union = sizes[i] + sizes[candidates] - intersection
            linked[i, candidates] = intersection / union >= config.threshold
    return summarize_tile_links(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), *np.nonzero(linked)
    )
