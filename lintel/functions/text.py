"""Strict parsing of CSV fields, missing-value tokens and numbers. Whitespace is never trimmed."""

from __future__ import annotations

from collections.abc import Sequence

from lintel.functions.sql import literal

# Tokens treated as missing values. 'None' is excluded because it is a valid category.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long input.
_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]++\z")
_DECIMAL_PATTERN = literal(
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def null_if_missing(text: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Replace the text with null if it exactly matches one of the tokens."""
    return (
        f"IF({text} IN ({', '.join(map(literal, tokens))}), NULL, {text})"
        if tokens
        else text
    )


def parse_as_type(text: str, column_type: str) -> str:
    """Cast the text to `column_type`. Malformed, non-finite and out-of-range numbers give null."""
    if column_type in ("tinyint", "smallint", "int", "bigint"):
        return f"IF({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS {column_type}), NULL)"
    value = f"try_cast({text} AS {column_type})"
    if column_type in ("float", "double"):
        return f"IF({text} RLIKE {_DECIMAL_PATTERN} AND abs({value}) < double('inf'), {value}, NULL)"
    return value


def infer_column_type(text: str) -> str:
    """Build an aggregate that picks the first of 'bigint', 'double' and 'string' to fit all values.

    Nulls are ignored. A column with no non-null values is treated as missing numbers: 'double'.
    """
    type_rank = (
        f"CASE WHEN {text} IS NULL THEN NULL WHEN {parse_as_type(text, 'bigint')} IS NOT NULL THEN 1 "
        f"WHEN {parse_as_type(text, 'double')} IS NOT NULL THEN 2 ELSE 3 END"
    )
    return f"elt(coalesce(max({type_rank}), 2), 'bigint', 'double', 'string')"


def strip_carriage_return(line: str) -> str:
    """Remove one trailing carriage return from the line, if present."""
    return f"IF(endswith({line}, chr(13)), left({line}, length({line}) - 1), {line})"


def split_csv_line(line: str) -> str:
    """Split a CSV line into unquoted fields. Malformed quoting gives null.

    `from_csv` is unsuitable: it needs one schema for all lines and silently repairs bad quoting.
    """
    terminated_line = f"concat({line}, ',')"
    line_pattern = literal(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)++\z")
    raw_fields = f"regexp_extract_all({terminated_line}, {literal(f'({_CSV_FIELD_PATTERN}),')}, 1)"
    unquoted = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1) """
        f"WHEN {terminated_line} RLIKE {line_pattern} THEN transform({raw_fields}, f -> {unquoted}) END"
    )
