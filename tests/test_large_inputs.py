"""Test the query plans for large or skewed inputs on small data by lowering size thresholds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lintel.boosting.exact import find_best_split_per_feature, fit_boosted_stumps
from lintel.operators import joins, ordering
from lintel.operators.columns import count_values
from lintel.operators.folds import with_balanced_fold
from lintel.runtime import small_table
from tests import brute_force
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate skewed rows: 1/3 share a hot key, 1/3 have a null key and about 1/3 have value 0."""
    rng = np.random.default_rng(5)
    values = np.where(rng.random(600) < 1 / 3, 0, rng.normal(size=600).round(3))
    return [
        (index, ["hot", None, f"k{index % 40}"][index % 3], value)
        for index, value in enumerate(values)
    ]


@pytest.fixture(scope="module")
def skewed(spark, rows):
    return small_table(spark, rows, "id BIGINT, key STRING, value DOUBLE")


@pytest.fixture(autouse=True)
def low_thresholds(monkeypatch):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 20)
    monkeypatch.setattr(ordering, "RANGE_ROWS", 20)
    monkeypatch.setattr(ordering, "PLACES_PER_RUN", 7)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)


def test_running_totals_range_partition_large_groups(skewed, rows):
    totals = ordering.running_totals(
        skewed.withColumn("n", lit(1)), ["key"], ["value", "id"], ["n"]
    ).collect()
    running_counts = Counter()
    group_sizes = Counter(key for _, key, _ in rows)
    for row in sorted(totals, key=lambda row: (row.value, row.id)):
        running_counts[row.key] += 1
        assert (row.n_through, row.n_total) == (
            running_counts[row.key],
            group_sizes[row.key],
        )
    assert running_counts == group_sizes
    assert max(Counter((row.key, row.range_no) for row in totals).values()) <= 40


def test_quantiles_are_exact_on_skewed_input(skewed, rows):
    quantiles = {"low": 0, "third": 1 / 3, "median": 0.5, "high": 1}
    groups = {
        key: [value for _, row_key, value in rows if row_key == key]
        for _, key, _ in rows
    }
    expected = [
        (key, len(x), *np.quantile(x, list(quantiles.values())))
        for key, x in groups.items()
    ]
    assert_same_rows(
        ordering.exact_quantiles(count_values(skewed.drop("id")), ["key"], quantiles),
        expected,
    )


def test_finds_best_split_across_range_partitions(skewed, rows):
    ids, _, labels = map(np.array, zip(*rows))
    expected = brute_force.find_best_split(
        {"id": ids.astype(float)}, labels - labels.mean()
    )
    actual = find_best_split_per_feature(
        skewed.withColumnRenamed("value", "y"), ["id"], "y"
    )
    assert_same_rows(actual.drop("n_left", "n_right"), [expected])


def test_range_partitions_are_computed_once_for_all_stumps(skewed, monkeypatch):
    train_df = skewed.withColumnRenamed("value", "y")
    checkpoint = ordering.checkpoint
    calls = []
    monkeypatch.setattr(
        ordering, "checkpoint", lambda df: calls.append(df) or checkpoint(df)
    )
    stumps = fit_boosted_stumps(train_df, ["id"], "y", n_stumps=3, learning_rate=0.5)
    assert len(calls) == 1
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 1000)
    assert_same_rows(
        stumps, fit_boosted_stumps(train_df, ["id"], "y", n_stumps=3, learning_rate=0.5)
    )


def test_lookup_join_above_broadcast_threshold_preserves_all_rows(spark, skewed, rows):
    codes = {"hot": -1, **{f"k{i}": i for i in range(30)}}
    lookup_df = small_table(spark, [*codes.items(), (None, 99)], "key STRING, code INT")
    expected = [(key, index, value, codes.get(key)) for index, key, value in rows]
    assert_same_rows(joins.join_lookup(skewed, lookup_df, ["key"]), expected)


def test_balanced_folds_are_independent_of_row_order_and_partition_count(spark, skewed):
    expected = with_balanced_fold(skewed.select("id"), "id").collect()
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "100")
    assert_same_rows(
        with_balanced_fold(new_session.range(599, -1, -1, 3), "id"), expected
    )
