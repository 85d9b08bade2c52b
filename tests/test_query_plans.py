"""Tests for the physical plan properties that keep the jobs efficient at scale."""

import re

import pytest

from lintel.operators.rows import filter_by_origin
from lintel.operators.versions import upsert
from lintel.plans import filling, models
from lintel.plans.homes import FEED_VERSION_COLUMNS, SCORE, Homes


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_imputation_prunes_columns_and_avoids_shuffle(spark, small_dir, plan_of):
    plan = plan_of(filling.impute_group_median(spark, small_dir))
    lot_columns = {"id", "neighborhood", "lot_frontage"}
    assert get_scanned_columns(plan) == [
        lot_columns | {"gr_liv_area", "sale_price"},
        lot_columns,
    ]
    assert "Exchange" not in get_plan_operators(plan)


def test_training_features_are_not_shuffled(spark, small_dir, plan_of):
    homes = Homes(spark, small_dir)
    plan = plan_of(models.build_cv_matrix(homes, homes.learn(), n_folds=5))
    assert set(get_plan_operators(plan)) <= {"Scan", "ColumnarToRow", "Project"}


def test_small_upsert_does_not_shuffle_unchanged_rows(spark, small_dir, plan_of):
    homes = Homes(spark, small_dir)
    merged_df = upsert(
        homes.unsold, homes.table("home_feed"), "id", FEED_VERSION_COLUMNS
    )
    plan = plan_of(merged_df)
    assert get_plan_operators(plan).count("BroadcastHashJoin") == 2
    assert get_plan_operators(plan.rpartition("LeftAnti")[2]) == [
        "Project",
        "Union",
        "AdaptiveSparkPlan",
    ]


def test_filtering_union_by_origin_scans_one_table(spark, small_dir, plan_of):
    plan = plan_of(
        filter_by_origin(Homes(spark, small_dir).stacked, SCORE).filter("id = 7")
    )
    assert len(get_scanned_columns(plan)) == 1 and "EqualTo(id,7)" in plan
