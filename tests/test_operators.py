"""Unit tests for the operators, using small DataFrames with hand-computed expected results."""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import desc

from lintel.boosting import exact
from lintel.operators import (
    columns,
    encode,
    impute,
    power,
)
from lintel.operators.drift import compute_column_drift
from lintel.operators.preparation import Preparation
from lintel.operators.recipe import ColumnRule, Recipe
from lintel.operators.rows import union_with_origin, top_k, filter_by_origin
from lintel.operators.versions import upsert
from lintel.runtime import small_table
from tests.support import assert_same_rows

RECIPE = Recipe(
    [
        ColumnRule("id", "bigint", treatment="key"),
        ColumnRule("area", "double", fill="group_median"),
        ColumnRule("rooms", "int", fill="mode"),
        ColumnRule("grade", "string", fill="mode", treatment="coded"),
        ColumnRule("zone", "string", fill="zero", treatment="dummy"),
    ],
    codes={"grade": {"Fa": 1.0, "Gd": 3.0}},
    sums={"both": ["area", "rooms"]},
    median_group="zone",
    power=1.0,
)
RECIPE_SCHEMA = "id BIGINT, area DOUBLE, rooms INT, grade STRING, zone STRING"
RECIPE_ROWS = [
    (1, 1.0, 9, "Gd", "A"),
    (2, 2.0, 10, "Fa", "A"),
    (3, math.nan, None, None, "A"),
    (4, 90.0, 11, "unlisted", "a"),
    (5, None, 12, None, None),
    (6, 3.0, 13, None, "!"),
]


@pytest.fixture
def table(spark):
    return partial(small_table, spark)


def test_columns_are_selected_by_type_and_cast(table):
    df = table(
        [(1, 2.9, "a", True), (2, math.nan, "b", False)],
        "id INT, x DOUBLE, s STRING, b BOOLEAN",
    )
    assert columns.get_numeric_columns(df, without=["id"]) == ["x"]
    assert columns.get_string_columns(df) == ["s"]
    assert_same_rows(
        columns.cast_columns(df, {"x": "int"}).select("id", "x"), [(1, 2), (2, None)]
    )
    with pytest.raises(ValueError, match=r"homes lacks the column\(s\) y, z"):
        columns.require_columns(df, ["x", "z", "y"], "homes")


def test_union_matches_columns_by_name_and_can_be_split_by_origin(table):
    union_df = union_with_origin(
        {
            "a": table([(1, "x"), (1, "x")], "n INT, s STRING"),
            "b": table([("y",)], "s STRING"),
        }
    )
    assert_same_rows(filter_by_origin(union_df, "a"), [(1, "x"), (1, "x")])
    assert_same_rows(filter_by_origin(union_df, "b"), [(None, "y")])


def test_top_k_sorts_nulls_last(table):
    df = table([("a", 1), ("d", 5), ("b", None), ("c", 5)], "name STRING, n INT")
    assert_same_rows(
        top_k(df, [desc("n"), "name"], 3), [("c", 5, 1), ("d", 5, 2), ("a", 1, 3)]
    )


def test_median_imputation_skips_groups_without_a_median(table):
    input_rows = [
        (1, "a", 1),
        (2, "a", 2),
        (3, "a", None),
        (4, "b", None),
        (5, None, 5),
        (6, None, None),
    ]
    imputed_df = impute.fill_group_median(
        table(input_rows, "id INT, g STRING, x INT"), "x", "g"
    )
    assert_same_rows(
        imputed_df,
        [(3, "a", 1.5, True) if row[0] == 3 else (*row, False) for row in input_rows],
    )


def test_mode_breaks_ties_by_smallest_value(table):
    input_rows = [
        ("\U0001f3e0", 10, None),
        ("￮", 9, None),
        (None, None, None),
        (None, None, None),
    ]
    df = table(input_rows, "s STRING, n INT, empty STRING")
    assert impute.learn_modes(df, df.columns) == {"s": "￮", "n": 9}


def test_rank_encoding_uses_fallback_only_for_unranked_levels(table):
    train_df = table(
        [(1, 5.0), (2, 5.0), (3, 1.0), (4, math.nan), (None, 0.0)],
        "level INT, y DOUBLE",
    )
    encoded_df = encode.rank_encode(
        train_df.drop("y"), train_df, "level", "y", "code", stand_ins={4: 2, 1: 3}
    )
    assert_same_rows(encoded_df, [(1, 2), (2, 3), (3, 1), (4, 3), (None, None)])


def test_tree_fitting_handles_no_candidate_splits(table):
    df = table([(1.0, 1.0), (None, 3.0)], "x DOUBLE, y DOUBLE")
    assert exact.find_best_split_per_feature(df, ["x"], "y").isEmpty()
    assert exact.fit_boosted_stumps(df, ["x"], "y", 3, 0.2).isEmpty()
    assert_same_rows(
        exact.fit_pruned_tree(df, ["x"], "y", 3, 1, 0),
        [(1, True, 2, 0.0, None, None, None, None)],
    )


def test_pruning_keeps_zero_gain_split_with_high_gain_children(table):
    df = table(
        [(a, b, float(a != b)) for a in (0, 1) for b in (0, 1)] * 5,
        "a INT, b INT, y DOUBLE",
    )
    nodes = (
        exact.fit_pruned_tree(df, ["b", "a"], "y", 2, 1, 0.01)
        .orderBy("node_no")
        .collect()
    )
    assert [node.feature for node in nodes] == ["a", "b", "b", None, None, None, None]
    assert nodes[0].gain == 0


def test_upsert_ignores_stale_and_duplicate_versions(table):
    schema = "id INT, x STRING, version INT"
    changes_df = table(
        [(2, "new", 5), (2, "new", 5), (3, None, 2), (3, "old", 1)], schema
    )
    merged_df = upsert(
        table([(1, "a"), (2, "b")], "id INT, x STRING"), changes_df, "id", ["version"]
    )
    assert_same_rows(
        merged_df,
        [
            (1, "a", None, "untouched"),
            (2, "new", 5, "updated"),
            (3, None, 2, "inserted"),
        ],
    )
    replayed_df = upsert(
        merged_df.drop("outcome"),
        changes_df.union(table([(2, "late", 4)], schema)),
        "id",
        ["version"],
    )
    assert_same_rows(replayed_df.drop("outcome"), merged_df.drop("outcome"))


def test_fitted_recipe_imputes_sums_and_encodes_columns(table, out):
    Preparation.learn(table(RECIPE_ROWS, RECIPE_SCHEMA), RECIPE).save(out)
    loaded_recipe = Preparation.load(out)
    assert loaded_recipe.feature_names == [
        "area",
        "both",
        "grade",
        "rooms",
        "zone_!",
        "zone_A",
        "zone_a",
    ]
    score_df = table([*RECIPE_ROWS[2:5], (7, None, 1, "Gd", "unseen")], RECIPE_SCHEMA)
    expected = [
        (3, [1.5, 10.5, 1.0, 9.0, 0.0, 1.0, 0.0]),
        (4, [90.0, 101.0, None, 11.0, 0.0, 0.0, 1.0]),
        (5, [None, None, 1.0, 12.0, 0.0, 0.0, 0.0]),
        (7, [None, None, 3.0, 1.0, 0.0, 0.0, 0.0]),
    ]
    assert_same_rows(loaded_recipe.matrix(score_df, keep=["id"]), expected)
    with pytest.raises(ValueError, match="lacks the column.* grade"):
        loaded_recipe.matrix(score_df.drop("grade"), keep=["id"])


def test_skew_threshold_limits_power_transform(table):
    fitted_recipe = Preparation.learn(
        table(RECIPE_ROWS, RECIPE_SCHEMA), replace(RECIPE, skew_threshold=0.75)
    )
    assert fitted_recipe.transformed == ["area", "both", "grade"]


def test_fitted_recipe_handles_high_cardinality_columns(spark, out):
    df = spark.range(120_000).selectExpr(
        "id",
        "IF(id % 2 = 0, double(id), NULL) AS area",
        "1 AS rooms",
        "'Gd' AS grade",
        "format_string('%05d', id DIV 2) AS zone",
    )
    Preparation.learn(df, RECIPE).save(out)
    loaded_recipe = Preparation.load(out)
    index_pdf = loaded_recipe.feature_index(df).toPandas().sort_values("slot_no")
    assert list(index_pdf.slot_no) == list(range(4 + 59_999))
    assert list(index_pdf.raw_level[4:]) == [f"{zone:05d}" for zone in range(1, 60_000)]
    assert set(index_pdf.n_nonzero[4:]) == {2} and set(index_pdf.n_missing) == {0}
    (features,) = loaded_recipe.matrix(df.where("id = 70001"), keep=[]).first()
    expected = {0: 70_000, 1: 70_001, 2: 3, 3: 1, 3 + 35_000: 1}
    assert {slot: value for slot, value in enumerate(features) if value} == expected


def test_drift_compares_distributions_of_non_missing_values(table):
    schema = "x DOUBLE, t STRING, gone INT"
    reference_df = table(
        [(1.0, "a", 1), (2.0, "a", 1), (3.0, "", 1), (math.nan, None, 1)], schema
    )
    current_df = table([(2.0, "A", None), (4.0, "", None)], schema)
    expected = [
        ("x", "numeric", 25.0, 0.0, 0.5),
        ("t", "text", 25.0, 0.0, 2 / 3),
        ("gone", "numeric", 0.0, 100.0, None),
    ]
    assert_same_rows(
        compute_column_drift(reference_df, current_df, reference_df.columns), expected
    )
    assert_same_rows(
        compute_column_drift(reference_df, current_df.limit(0), ["t"]),
        [("t", "text", 25.0, None, None)],
    )


def test_column_rule_rejects_unknown_fill_strategy():
    with pytest.raises(ValueError, match="column area: 'mean'"):
        ColumnRule("area", "double", fill="mean")
