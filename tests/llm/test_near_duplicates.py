"""Tests for near-duplicate document and vector clustering against an all-pairs reference."""

import math
import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from lintel.llm import embeddings, jaccard
from lintel.llm.embeddings import LshConfig, find_near_duplicate_vectors
from lintel.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    find_similar_documents,
)
from lintel.runtime import configured, small_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_words,
    make_edge_case_rows,
    find_connected_components,
    apply_random_edits,
)
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, node STRING"


def expected_cluster_rows(nodes, edges) -> list[tuple]:
    """Return the expected (node, degree, cluster id, kept flag) row for each node."""
    degrees = Counter(chain(*edges))
    roots = find_connected_components(nodes, edges)
    return [(node, degrees[node], root, node == root) for node, root in roots.items()]


def five_grams(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize(
    "block_weight", [jaccard.BLOCK_WEIGHT, 4 * jaccard.LEAST_WEIGHT]
)
def test_document_clusters_match_brute_force(spark, monkeypatch, block_weight):
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", block_weight)
    rng, texts = random.Random(5), []
    for n_variants in (60, 8, 3, 2, 1, 1):
        words = generate_words(rng, 120)
        texts += [
            apply_random_edits(rng, words, rng.randint(0, 3)) for _ in range(n_variants)
        ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    # Boundary cases: Jaccard similarity of exactly 0.8, and just below it.
    words = generate_words(rng, 104)
    texts += [words, words[:84], words[21:]]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts, -5)]
    ngrams = {doc_id: five_grams(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(ngrams, 2)
        if 5 * len(ngrams[a] & ngrams[b]) >= 4 * len(ngrams[a] | ngrams[b])
    ]
    actual = find_similar_documents(make_corpus_df(spark, rows)).select(
        "doc_id", "n_links", "class_id", "kept"
    )
    assert_same_rows(actual, expected_cluster_rows(ngrams, edges))


def test_handles_edge_case_documents(spark):
    rows = [
        *make_edge_case_rows(),
        (20, None),
        (21, ""),
        (22, " ONE\n"),
        (23, f"{EDGE_CASE_TEXTS[8]} more"),
    ]
    expected = [
        *expected_cluster_rows([*range(9), *range(20, 24)], [(4, 22), (8, 23)]),
        (None, 0, None, True),
    ]
    actual = find_similar_documents(make_corpus_df(spark, rows)).select(
        "doc_id", "n_links", "class_id", "kept"
    )
    assert_same_rows(actual, expected)
    expected_deduped = [
        (*row, *CONFLICTING_COLUMNS) for row in set(rows) if row[0] not in (22, 23)
    ]
    assert_same_rows(
        drop_near_duplicates(make_corpus_df(spark, rows)), expected_deduped
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1])
def test_banding_uses_max_rows_per_band_that_meets_target_recall(threshold):
    def recall(bands: int, rows: int) -> float:
        return 1 - (1 - threshold**rows) ** bands

    bands, rows = JaccardConfig(threshold=threshold).banding()
    assert bands * rows <= 256
    assert recall(bands, rows) >= 0.999 > recall(256 // (rows + 1), rows + 1)


def find_similar_pairs(vectors: np.ndarray, labels: np.ndarray) -> list[list[int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None]), 1
        )
    ).tolist()


def make_vector_df(spark, vectors: np.ndarray, labels: np.ndarray):
    rows = [
        (n, *row, "extra")
        for n, row in enumerate(zip(vectors.tolist(), labels.tolist()))
    ]
    return small_table(spark, rows, VECTOR_SCHEMA)


def test_finds_all_edges_in_cluster_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_SIDE", 16)
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(103, 32)).repeat([100, 12, 2, *[1] * 100], axis=0)
    vectors = centroids + rng.normal(0, 0.04, centroids.shape)
    vectors = rng.permutation(np.vstack([vectors, vectors[95:105], 3 * vectors[-2:]]))
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    actual = find_near_duplicate_vectors(
        make_vector_df(spark, vectors, labels), passes=LshConfig(window=4)
    )
    assert_same_rows(
        actual,
        expected_cluster_rows(range(len(vectors)), find_similar_pairs(vectors, labels)),
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(7)
    originals = rng.normal(size=(1500, 64))
    vectors = np.vstack([originals, originals + rng.normal(0, 0.2, originals.shape)])
    labels = np.zeros(len(vectors), int)
    expected_ids = set(chain(*find_similar_pairs(vectors, labels)))
    actual = find_near_duplicate_vectors(make_vector_df(spark, vectors, labels))
    rows = actual.filter("n_links > 0").collect()
    assert 1000 < len(expected_ids) < 2000
    assert {row.vec_id for row in rows} <= expected_ids and len(rows) >= 0.99 * len(
        expected_ids
    )


def test_hamming_filter_miss_rate_is_within_limit_at_threshold():
    distances = np.random.default_rng(8).binomial(
        embeddings.HASH_BITS, math.acos(0.98) / math.pi, 1_000_000
    )
    cutoff = LshConfig().max_distance(0.98)
    assert (
        np.mean(distances > cutoff)
        < LshConfig().screen_miss
        <= np.mean(distances >= cutoff)
    )
    assert LshConfig(screen_miss=0).max_distance(0.98) == embeddings.HASH_BITS


def test_counts_edges_once_across_partitions_and_passes_with_lossy_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "TILE_SIDE", 32)
    rng = np.random.default_rng(9)
    centroids = rng.normal(size=(20, 48)).repeat(5, axis=0)
    vectors = centroids + rng.normal(0, 0.13, centroids.shape)
    labels = np.zeros(len(vectors), int)
    config = LshConfig(n_passes=21, window=len(vectors), screen_miss=0.5)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = find_near_duplicate_vectors(
            make_vector_df(spark, vectors, labels), passes=config
        )
    assert_same_rows(
        actual,
        expected_cluster_rows(range(len(vectors)), find_similar_pairs(vectors, labels)),
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    rows += [(14, [1.0, 2.0], 1), (14, [1.0, 2.0], 1), (15, [1e300, 2e300], 1)]
    rows += [(16, [1.0, 2.0], 2), (17, [1.0, 2.0, 0.0], 1), (18, [1.0] * 5000, 1)]
    actual = find_near_duplicate_vectors(
        small_table(spark, [(*row, "extra") for row in rows], VECTOR_SCHEMA)
    )
    assert_same_rows(
        actual, [*expected_cluster_rows(range(19), [(14, 15)]), (None, 0, None, True)]
    )
