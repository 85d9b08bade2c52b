"""Test scalar SQL expressions against Python arithmetic and parsing."""

import csv
import io
import math

import numpy as np
import pytest
from lintel.functions.sql import literal, map_lookup, quoted
from lintel.functions.text import split_csv_line, parse_as_type
from lintel.functions.transforms import box_cox, from_log_label, log_label
from lintel.runtime import small_table
from tests.rough_tables import EDGE_CASE_TEXTS


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(
        expression: str, values: list, data_type: str = "DOUBLE"
    ) -> list:
        df = small_table(spark, zip(values), f"x {data_type}")
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def assert_close(actual: list, expected: list, tolerance: float) -> None:
    assert [value is None for value in actual] == [value is None for value in expected]
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=tolerance
    )


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = [*EDGE_CASE_TEXTS, "\\%_\x00", 0.1 + 0.2, -1e-300, -(2**63), None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(f"1 AS {quoted('a.b `c`')}").columns == ["a.b `c`"]


def test_map_lookup_requires_exact_key_match(evaluate):
    codes = {"GdWo": 3, "0": 0}
    assert evaluate(
        map_lookup("x", codes), ["GdWo", "0", "gdwo", "GdWo ", None], "STRING"
    ) == [3, 0, None, None, None]
    assert evaluate(map_lookup("x", codes), [0, 1], "INT") == [0, None]


def test_box_cox_edge_cases(evaluate):
    values = [0.0, 1.0, 100.0, -1.0, -2.0, math.nan, None]
    assert evaluate(box_cox("x", 0.3), values) == pytest.approx(
        [0, 0.770481, 9.976578, -1 / 0.3, None, None, None]
    )
    assert evaluate(box_cox("x", 0), values) == pytest.approx(
        [0, math.log(2), math.log(101), None, None, None, None]
    )
    assert evaluate(box_cox("x", -1), values) == pytest.approx(
        [0, 0.5, 100 / 101, None, None, None, None]
    )
    assert evaluate(box_cox("x", 2), values) == pytest.approx(
        [0, 1.5, 5100, -0.5, None, None, None]
    )


def test_log_label_round_trips(evaluate):
    restored = evaluate(
        from_log_label(log_label("x")), [250000.0, 1e-12, -1.0, math.nan]
    )
    assert_close(restored, [250000.0, 1e-12, None, None], 1e-14)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_csv_line_parses_csv_writer_output(evaluate, quoting):
    records = (
        np.random.default_rng(3)
        .choice([*EDGE_CASE_TEXTS, ",", '""', '","'], (200, 4))
        .tolist()
    )
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert evaluate(split_csv_line("x"), lines, "STRING") == records


def test_split_csv_line_returns_null_for_malformed_quoting(evaluate):
    assert (
        evaluate(split_csv_line("x"), ['"a', 'a"b', '"a"b', '"a" ,b', '"""'], "STRING")
        == [None] * 5
    )


def test_numeric_parsing_is_strict(evaluate):
    texts = ["+7", "-0.5e1", "7 ", "7\n", "1e999", "NaN", "2147483648"]
    assert evaluate(parse_as_type("x", "int"), texts, "STRING") == [7, *[None] * 6]
    assert evaluate(parse_as_type("x", "double"), texts, "STRING") == [
        7,
        -5,
        None,
        None,
        None,
        None,
        2**31,
    ]
