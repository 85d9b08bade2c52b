"""Tests for file I/O: CSV, raw input files, state files and live tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from lintel.runtime import small_table
from lintel.sources.csv import read_csv, read_export, write_csv
from lintel.sources.live import KeyedTable, LiveTable
from lintel.sources.parquet import compute_fingerprint
from tests.support import assert_same_rows


def test_csv_schema_is_inferred_from_all_values(spark, tmp_path):
    path = tmp_path / "homes.csv"
    path.write_text(
        "whole,1st.floor,kind,gaps\n5,1,None,NA\nnan,2.5,7,\n,N/A,null,NaN\n"
    )
    df = read_csv(spark, str(path))
    assert df.dtypes == [
        ("whole", "bigint"),
        ("1st.floor", "double"),
        ("kind", "string"),
        ("gaps", "double"),
    ]
    assert_same_rows(df, [(5, 1.0, "None", None), (None, 2.5, "7", None), (None,) * 4])


def test_export_overwrites_only_the_previous_export(spark, out):
    out.write_json("notes.json", ["kept"])
    write_csv(spark.range(100), out, "ids")
    write_csv(spark.range(2), out, "ids")
    assert_same_rows(read_export(out, "ids"), [(0,), (1,)])
    assert out.read_json("notes.json") == ["kept"]


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_write_table_rejects_unsafe_entry_names(spark, out, name):
    with pytest.raises(ValueError, match="not the name of an entry"):
        out.write_table(name, spark.range(1))


def test_fingerprint_changes_only_when_inputs_change(spark, out):
    out.write_table("homes.parquet", spark.range(1))
    fingerprint_before = compute_fingerprint(out, ["homes", "absent"])
    assert compute_fingerprint(out, ["homes", "absent"]) == fingerprint_before
    spark.range(1).write.mode("append").parquet(out.child("homes.parquet"))
    assert compute_fingerprint(out, ["homes", "absent"]) != fingerprint_before


def test_failed_replace_leaves_live_table_unchanged(spark, out):
    table = LiveTable(out)
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(
            spark.range(9).filter(
                assert_true(col("id") < 8, "stopped on purpose").isNull()
            )
        )
    assert_same_rows(table.read(), [(1,), (2,)])


def test_keyed_table_keeps_latest_versions_with_bounded_storage(spark, out):
    table = KeyedTable(out, keys=["id"], version=["version"], max_parts=2)
    for version in (3, None, 5, 4, 5, 1):
        table.upsert(
            small_table(
                spark,
                [(0, version), (version or 9, 0), (version or 9, 0)],
                "id INT, version INT",
            )
        )
    assert_same_rows(table.read(), [(0, 5), (1, 0), (3, 0), (4, 0), (5, 0), (9, 0)])
    assert len(list(Path(out.path).glob("rows-*"))) <= 4
