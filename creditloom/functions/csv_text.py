"""Expressions for strict CSV parsing and type conversion, so that malformed records can be detected."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, elt, lit, regexp_extract_all, replace, when

# Field values treated as null, whether quoted or not.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "<NA>")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'
_LOADABLE_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,\\n]*+)'
_MISSING_PATTERN = "|".join(map(re.escape, MISSING_TOKENS))
_NUMBER_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}


def is_valid_record(line: Column, max_fields: int | None = None) -> Column:
    """Return whether every field either has no double quotes or is fully quoted with inner quotes doubled."""
    quantifier = "*+" if max_fields is None else f"{{0,{max_fields - 1}}}+"
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z")


def is_loadable(record: Column, max_fields: int) -> Column:
    """Like ``is_valid_record``, but allow double quotes inside a field that doesn't start with one."""
    return record.rlike(
        rf"\A{_LOADABLE_FIELD_PATTERN}(?:,{_LOADABLE_FIELD_PATTERN}){{0,{max_fields - 1}}}+\z"
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a record's first line ends in an unclosed quoted field, indicating a multiline record."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_LOADABLE_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def matches_schema(line: Column, data_types: Sequence[str]) -> Column:
    """Return whether a line is a valid record with no extra fields and only well-formed or missing numeric values."""
    pattern = ""
    for data_type in reversed(data_types):
        field_pattern = (
            _FIELD_PATTERN
            if data_type == "string"
            else '(?:"(?:{0})"|{0})'.format(
                f"{_NUMBER_PATTERNS[data_type]}|{_MISSING_PATTERN}"
            )
        )
        pattern = rf"(?>{field_pattern}(?=,|\z))" + (
            f"(?:,{pattern})?" if pattern else ""
        )
    return line.rlike(rf"\A{pattern}\z")


def split_record(line: Column) -> Column:
    """Split a record into unquoted fields. Missing values become empty strings and inner quotes stay doubled."""
    missing_pattern = rf'(?:"(?:{_MISSING_PATTERN})"|{_MISSING_PATTERN})(?=,|\z)'
    value_pattern = f'"?((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?'
    return regexp_extract_all(
        concat(lit(","), line), lit(f",(?:{missing_pattern}|{value_pattern})"), 1
    )


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a field from ``split_record``, returning null if it is missing or out of range for its numeric type."""
    text = when(field != "", field)
    if data_type == "string":
        return replace(text, lit('""'), lit('"'))
    number = text.try_cast(data_type)
    return number if data_type == "bigint" else when(F.abs(number) < math.inf, number)


def missing_token_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)


def infer_narrowest_type(text: Column) -> Column:
    """Return an aggregate that infers the narrowest type for a string column whose missing values are null.

    A column of 64-bit integers with no nulls is ``bigint``. Finite decimal numbers such as
    ``5.``, ``.5`` or ``-1e3`` are ``double``, and anything else is ``string``.
    """

    def parses_as(data_type: str) -> Column:
        return (
            text.rlike(rf"\A{_NUMBER_PATTERNS[data_type]}\z")
            & parse_field(text, data_type).isNotNull()
        )

    type_rank = (
        when(text.isNull(), 2)
        .when(parses_as("bigint"), 1)
        .when(parses_as("double"), 2)
        .otherwise(3)
    )
    return elt(F.max(type_rank), lit("bigint"), lit("double"), lit("string"))
