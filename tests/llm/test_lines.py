"""Tests for line deduplication against a brute-force, all-pairs reference."""

import math
import random
import re
import struct
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from xxhash import xxh64_intdigest

from lintel.llm import lines
from lintel.llm.components import connected_components
from lintel.llm.edits import are_similar, char_histogram, passes_histogram_filter
from lintel.llm.lines import LineDedupConfig, dedup_lines
from lintel.runtime import configured, small_table
from lintel.storage import scratch
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus_df,
    generate_words,
    uses_python_udf,
    find_connected_components,
    apply_random_edits,
)
from tests.support import assert_same_rows

SPARK_HASH_SEED = 42


def spark_hash(*values: str | int) -> int:
    seed = SPARK_HASH_SEED
    for value in values:
        content = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        seed = xxh64_intdigest(content, seed)
    return (seed + 2**63) % 2**64 - 2**63


def simhash(line: str, n_blocks: int = LineDedupConfig.blocks) -> int:
    hashes = [spark_hash(word) for word in set(line.split())]
    hashes_by_block = [[] for _ in range(n_blocks)]
    for h in hashes:
        hashes_by_block[spark_hash(h) % n_blocks].append(h)
    mean = math.trunc(Fraction(sum(h >> 32 for h in hashes), len(hashes)))
    line_hash = spark_hash(min(hashes), mean)

    def is_set(bit: int) -> bool:
        if not (block_hashes := hashes_by_block[bit % n_blocks]):
            return bool(line_hash >> bit & 1)
        vote_sum = sum(1 if h >> bit & 1 else -1 for h in block_hashes)
        return vote_sum > 0 if vote_sum else bool(min(block_hashes) >> (bit + 1) & 1)

    return sum(is_set(bit) << bit for bit in range(64))


@cache
def is_similar(one: str, other: str, least: float) -> bool:
    if min(len(one), len(other)) / max(len(one), len(other)) < least - 1e-12:
        return False
    row = offsets = np.arange(len(other) + 1)
    other_chars = np.array(list(other))
    for n, char in enumerate(one, 1):
        row = np.append(n, np.minimum(row[1:] + 1, row[:-1] + (other_chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return 1 - row[-1] / max(len(one), len(other)) >= least - 1e-12


def brute_force_remove_lines(rows: list[tuple], config: LineDedupConfig) -> list[tuple]:
    normalised = {
        (doc_id, line_no): " ".join(re.findall(r"[^\W_]+", line.lower()))
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
    }
    line_keys = [key for key, line in normalised.items() if line]
    edges = [
        (a, b)
        for a, b in combinations(line_keys, 2)
        if is_similar(normalised[a], normalised[b], config.min_similarity)
    ]
    removed = {
        key
        for key, root in find_connected_components(line_keys, edges).items()
        if key != root
    }
    return [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if (doc_id, n) not in removed
            ),
            sorted(n for line_doc_id, n in removed if line_doc_id == doc_id),
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def variants() -> list[tuple]:
    """Build documents of near-duplicate lines and dissimilar permutations with the same SimHash."""
    rng, pool = random.Random(1), ["", "---", "---"]
    for _ in range(12):
        words = generate_words(rng, rng.choice([3, 25, 45]))
        for base in (words, rng.sample(words, len(words))):
            pool += [
                " ".join(apply_random_edits(rng, base, n)) for n in (0, 0, 1, 1, 1, 2)
            ]
        pool.append(f" {', '.join(words).upper()}!")
    rng.shuffle(pool)
    return [(100 - n, "\n".join(pool[n::25])) for n in range(25)]


@pytest.mark.parametrize("is_large", [False, True])
def test_keeps_one_line_per_connected_component(spark, variants, monkeypatch, is_large):
    if is_large:
        for name, value in {
            "SCREENED_PER_KEY": 0,
            "BROADCAST_LINES": 0,
            "SLICE_LINES": 2,
        }.items():
            monkeypatch.setattr(lines, name, value)
    expected = brute_force_remove_lines(variants, LineDedupConfig())
    exact_only = brute_force_remove_lines(variants, LineDedupConfig(min_similarity=1))
    assert (
        sum(len(row[2]) for row in expected)
        > sum(len(row[2]) for row in exact_only) + 20
    )
    deduped_df = dedup_lines(make_corpus_df(spark, variants))
    assert_same_rows(deduped_df.select("doc_id", "text", "removed_lines"), expected)
    assert not uses_python_udf(deduped_df)


def test_comparisons_are_linear_for_large_bucket_of_mixed_lengths(spark, monkeypatch):
    rng = random.Random(6)
    n_lines = 1200
    pair_counts = []
    words = generate_words(rng, 8)
    repeats = (2, 3, 4, 6, 8, 11, 15, 20)
    texts = [" ".join([*words * repeats[n % 8], f"w{n:04}"]) for n in range(n_lines)]
    similar_pairs = lines._similar_pairs

    def spy_similar_pairs(candidates_df, *args):
        pair_counts.append(candidates_df.count())
        return similar_pairs(candidates_df, *args)

    monkeypatch.setattr(lines, "_similar_pairs", spy_similar_pairs)
    deduped_df = dedup_lines(make_corpus_df(spark, list(enumerate(texts))))
    assert_same_rows(
        deduped_df.filter("text != ''").select("doc_id"), [(n,) for n in range(8)]
    )
    assert sum(pair_counts) < 10 * n_lines


@pytest.mark.parametrize("slice_lines", [lines.SLICE_LINES, 16])
def test_deduplicates_lines_with_common_suffix_without_enumerating_all_pairs(
    spark, monkeypatch, slice_lines
):
    rng = random.Random(10)
    pair_counts = []
    similar_pairs = lines._similar_pairs
    suffix = " ".join(generate_words(rng, 40))
    prefixes = [" ".join(generate_words(rng, 14 + n % 10)) for n in range(400)]
    texts = [f"{prefix} {suffix}" for prefix in prefixes]

    def spy_similar_pairs(candidates_df, *args):
        pair_counts.append(candidates_df.count())
        return similar_pairs(candidates_df, *args)

    monkeypatch.setattr(lines, "_similar_pairs", spy_similar_pairs)
    monkeypatch.setattr(lines, "SLICE_LINES", slice_lines)
    # A common suffix does not affect edit distance, so compare only the prefixes.
    prefix_rows = [(n, prefixes[n], len(text)) for n, text in enumerate(texts)]
    prefixes_df = small_table(spark, prefix_rows, "a BIGINT, start STRING, length INT")
    pairs_df = prefixes_df.join(
        prefixes_df.toDF("b", "other", "other_length"), expr("a < b")
    )
    edges_df = pairs_df.filter(
        "5 * levenshtein(start, other) <= greatest(length, other_length)"
    )
    roots = find_connected_components(
        range(len(texts)), edges_df.select("a", "b").collect()
    )
    expected = [(root,) for root in set(roots.values())]
    assert 100 < len(expected) < 380
    deduped_df = dedup_lines(make_corpus_df(spark, list(enumerate(texts))))
    assert_same_rows(deduped_df.filter("text != ''").select("doc_id"), expected)
    assert sum(pair_counts) < 20 * len(texts)


def test_large_bucket_join_output_is_bounded_by_line_count(spark):
    rng, join_row_counts = random.Random(11), []
    suffix = generate_words(rng, 30)
    # The first 70 lines are similar (60 already share a component), as are the last two.
    texts = [[*generate_words(rng, 1 if n < 70 else 30), *suffix] for n in range(119)]
    texts.append([*texts[-1], "too"])
    words_df = small_table(spark, enumerate(texts), "node BIGINT, words ARRAY<STRING>")
    constant_columns = {"bucket": 0, "simhash": 0, "largest": 0, "n_crowd_slices": 2}

    def count_join_rows(plan) -> int:
        n_child_rows = sum(
            count_join_rows(plan.children().apply(n))
            for n in range(plan.children().size())
        )
        is_join = "Join" in plan.nodeName()
        return n_child_rows + (
            plan.metrics().apply("numOutputRows").value() if is_join else 0
        )

    def spy_store(df):
        rows = df.collect()
        join_row_counts.append(count_join_rows(df._jdf.queryExecution().executedPlan()))
        return spark.createDataFrame(rows, df.schema)

    sketch = (lit(0).cast("long").alias(name) for name in lines.grams.SKETCH_COLUMNS)
    bucket_df = (
        words_df.selectExpr("node", "length(concat_ws(' ', words)) AS length")
        .withColumns({name: lit(value) for name, value in constant_columns.items()})
        .withColumn("root", expr("IF(node < 60, 0, node)"))
        .withColumn("outline", F.struct("length", lit("").alias("short"), *sketch))
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        edges = lines._link_large_buckets(
            bucket_df, words_df, LineDedupConfig(), spy_store
        ).collect()
    assert max(join_row_counts) <= len(texts)
    expected = [*combinations([0, *range(60, 70)], 2), (118, 119)]
    assert sorted(tuple(sorted(edge)) for edge in edges) == expected


def test_removes_single_word_edits_with_high_recall_and_keeps_originals(spark):
    rng = random.Random(8)
    originals = [generate_words(rng, rng.randint(25, 60)) for _ in range(300)]
    edited = [[*words[:9], "changed", *words[10:]] for words in originals]
    rows = [
        (n, "\n".join(map(" ".join, text)))
        for n, text in enumerate([originals, edited])
    ]
    removed = dict(
        dedup_lines(make_corpus_df(spark, rows))
        .select("doc_id", "removed_lines")
        .collect()
    )
    assert removed[0] == [] and len(removed[1]) >= 0.97 * len(edited)


def test_removes_similar_lines_regardless_of_word_overlap(spark):
    # The lines and their misspellings are synthetic test data.
    rng = random.Random(5)
    pairs = [("lantern", "lanterns"), ("harbour lights", "harbor light")]
    for n_words in [8, 16, 40, 120, 300] * 8:
        words = generate_words(rng, n_words)
        pairs.append(
            (
                " ".join(words),
                " ".join(apply_random_edits(rng, words, n_words // 9 or 1)),
            )
        )
        line = "".join(generate_words(rng, n_words))
        pairs.append(
            (line, "".join("x" if i % 40 == 9 else char for i, char in enumerate(line)))
        )
    pairs = [pair for pair in pairs if is_similar(*pair, 0.8)]
    assert len(pairs) > 75
    rows = [(n, "\n".join(text)) for n, text in enumerate(zip(*pairs))]
    removed = dict(
        dedup_lines(make_corpus_df(spark, rows))
        .select("doc_id", "removed_lines")
        .collect()
    )
    assert removed == {0: [], 1: list(range(len(pairs)))}


@pytest.mark.parametrize(
    "rule", [LineDedupConfig(), LineDedupConfig(blocks=4, equal_blocks=2)]
)
def test_packed_simhash_matches_reference_with_duplicate_rows(spark, rule):
    texts = [
        " ".join(f"w{n}x{i}" for i in range(n)) for n in (*range(1, 40), 16_383, 16_384)
    ]
    rows = [*enumerate(texts), *enumerate(texts[:20])]
    with scratch(spark) as store:
        fingerprints = lines.compute_fingerprints(
            make_corpus_df(spark, rows), rule, store
        ).collect()
    actual = [(row.doc_order, row.simhash % 2**64) for row in fingerprints]
    assert_same_rows(
        actual, [(n, simhash(text, rule.blocks)) for n, text in enumerate(texts)]
    )


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(70_000))
    rows = [
        (None, "Shared line\nmine"),
        (1, None),
        (2, ""),
        (3, "shared line.\n\nSHARED  line\n"),
        (3, "shared line.\n\nSHARED  line\n"),
        (4, "Shared, line"),
        (5, long_line),
        (
            6,
            long_line.replace(" w500 ", " w500 more ").replace(" w60000 ", " other ")
            + "\nend",
        ),
    ]
    expected = [
        (None, "mine", [0]),
        (1, None, []),
        (2, "", []),
        (3, "shared line.\n\n", [2]),
        (3, "shared line.\n\n", [2]),
        (4, "", [0]),
        (5, long_line, []),
        (6, "end", [0]),
    ]
    assert_same_rows(
        dedup_lines(make_corpus_df(spark, rows)),
        [(*row[:2], *CONFLICTING_COLUMNS, row[2]) for row in expected],
    )


def test_similarity_fast_paths_match_edit_distance(spark):
    rng, pairs = random.Random(2), []
    for _ in range(400):
        words = generate_words(rng, rng.randint(6, 20))
        pairs.append((words, apply_random_edits(rng, words, rng.randint(0, 5))))
    pairs_df = small_table(spark, pairs, "a ARRAY<STRING>, b ARRAY<STRING>")
    actual = [
        row[0]
        for row in pairs_df.select(are_similar(col("a"), col("b"), 0.8)).collect()
    ]
    assert actual == [is_similar(" ".join(a), " ".join(b), 0.8) for a, b in pairs]
    assert 100 < sum(actual) < 350


def test_histogram_filter_rejects_only_dissimilar_lines(spark):
    rng = random.Random(7)
    pairs = [(["äöü", "日本語"], ["äöü", "日本人"])]
    for i in range(300):
        words = generate_words(rng, 12)
        pairs.append((words, [*words[i % 6 :], *["ñéß日9"] * (i % 6)]))
    pairs_df = small_table(spark, pairs, "a ARRAY<STRING>, b ARRAY<STRING>")
    is_candidate = passes_histogram_filter(
        char_histogram(col("a")), char_histogram(col("b")), 0.8
    )
    rejected = pairs_df.filter(~is_candidate).collect()
    assert len(rejected) > 100
    assert not any(is_similar(" ".join(a), " ".join(b), 0.8) for a, b in rejected)


def test_no_pair_of_lines_is_compared_twice(spark, monkeypatch):
    rng = random.Random(9)
    compared_pairs = []
    similar_pairs = lines._similar_pairs
    words = generate_words(rng, 40)
    texts = [" ".join(rng.sample(words, len(words))) for _ in range(6)]

    def spy_similar_pairs(candidates_df, *args):
        compared_pairs.extend(candidates_df.collect())
        return similar_pairs(candidates_df, *args)

    monkeypatch.setattr(lines, "_similar_pairs", spy_similar_pairs)
    assert (
        dedup_lines(make_corpus_df(spark, list(enumerate(texts))))
        .filter("text = ''")
        .isEmpty()
    )
    assert len(compared_pairs) == len(set(compared_pairs)) == math.comb(len(texts), 2)


def test_words_are_not_shuffled_per_pair(spark):
    texts = [(n, ["alike" * 9 if n < 5 else f"{n}" * 40, f"{n}"]) for n in range(9)]
    words_df = small_table(spark, texts, "node BIGINT, words ARRAY<STRING>")
    pairs_df = small_table(spark, combinations(range(9), 2), "a BIGINT, b BIGINT")
    with configured(spark, lines.BY_BLOCK):
        edges_df = lines._similar_pairs(pairs_df, words_df, 0.8)
        plan = edges_df._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(edges_df, list(combinations(range(5), 2)))
    assert plan.index("Generate") < plan.index("Exchange")


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(300, 400)), (500, 500)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with scratch(spark) as store:
        actual = connected_components(
            small_table(spark, edges, "a BIGINT, b BIGINT"), store
        )
        assert_same_rows(
            actual, [(node, root) for node, root in roots.items() if node != root]
        )
