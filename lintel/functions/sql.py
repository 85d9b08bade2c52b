"""Helpers for safely quoting identifiers and literals in SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

# Characters that must be escaped from the SQL parser and its variable substitution.
_SPECIAL_CHARS_PATTERN = re.compile(r"['\\$\x00-\x1f]")

Value = str | int | float | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Floats become full-precision doubles."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _SPECIAL_CHARS_PATTERN.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)"
    return f"({value})"


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build an array expression that has the given element type even when it is empty."""
    return f"CAST(array({', '.join(expressions)}) AS ARRAY<{element_type}>)"


def map_lookup(key: str, mapping: Mapping[str, float]) -> str:
    """Look up the key, cast to string, in `mapping`. A null or unmapped key gives null."""
    if not mapping:
        return "CAST(NULL AS DOUBLE)"
    entries = ", ".join(
        f"{literal(map_key)}, {literal(float(mapping[map_key]))}" for map_key in mapping
    )
    return f"try_element_at(map({entries}), CAST({key} AS STRING))"


def polynomial(coefficients: Sequence[float], x: str) -> str:
    """Build a polynomial in `x` using Horner's rule. Coefficients are highest power first."""
    expr = literal(coefficients[0])
    for coefficient in coefficients[1:]:
        expr = f"({expr} * {x} + {literal(coefficient)})"
    return expr
