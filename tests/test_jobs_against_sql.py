"""Test that each job with a reference SQL query returns the same schema and rows as the query."""

import importlib
import importlib.util

import pytest

from lintel.cli import jobs
from tests.support import assert_same_rows, run_sql


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def get_column_types(table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


@pytest.mark.parametrize(
    "job", [job for job in jobs().values() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(data_dir, get_reference_sql(job))
    actual = job(spark, data_dir).toArrow()
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected, tolerance=1e-8)
