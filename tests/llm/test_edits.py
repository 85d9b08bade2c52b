"""Tests for the upper bound that avoids most exact edit distances, using synthetic words."""

import random

from pyspark.sql.functions import col, concat_ws, levenshtein

from lintel.llm.edits import piecewise_distance
from lintel.runtime import small_table
from tests.llm.corpora import generate_words, apply_random_edits

PAIR_SCHEMA = "a ARRAY<STRING>, b ARRAY<STRING>"


def test_piecewise_distance_is_upper_bound_on_edit_distance(spark):
    rng = random.Random(3)
    pairs = [(["one"], ["other"]), (["same"], ["same"])]
    for _ in range(200):
        words = rng.choices(generate_words(rng, 40), k=rng.randint(12, 90))
        pairs.append((words, apply_random_edits(rng, words, rng.randint(0, 10))))
        pairs.append((words, rng.sample(words, rng.randint(1, len(words)))))
    distance = levenshtein(concat_ws(" ", "a"), concat_ws(" ", "b"))
    is_upper_bound = piecewise_distance(col("a"), col("b")) >= distance
    assert small_table(spark, pairs, PAIR_SCHEMA).filter(is_upper_bound).count() == len(
        pairs
    )


def test_bound_is_tight_for_scattered_edits_in_long_line(spark):
    rng, n_edits = random.Random(4), 300
    words = generate_words(rng, 8000)
    pair_df = small_table(
        spark, [(words, apply_random_edits(rng, words, n_edits))], PAIR_SCHEMA
    )
    bound = pair_df.select(piecewise_distance(col("a"), col("b"))).first()[0]
    assert n_edits <= bound <= n_edits * (max(map(len, words)) + 1)
