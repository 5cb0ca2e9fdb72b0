"""Expressions for parsing CSV lines.

Spark's CSV reader does not report why a line is malformed, and parses ``1d`` or ``0x1p3`` as
numbers. These expressions preserve every field and accept only decimal numbers.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# Column types, ordered from narrowest to widest.
TYPES = ("int", "bigint", "double", "string")

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'( *+"{_QUOTED_CONTENT}" *+|[^,]*+),'
_QUOTED_FIELD = rf'\A( *+)"({_QUOTED_CONTENT})"( *+)\z'
# Characters a JSON parser skips or reads as the end of an array, plus quotes, which may enclose commas.
_JSON_UNSAFE_CHARS = '\t\r]"'


def _unquote(field: Column) -> Column:
    inner = replace(regexp_replace(field, _QUOTED_FIELD, "$1$2$3"), lit('""'), lit('"'))
    return when(field.rlike(_QUOTED_FIELD), inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, preserving surrounding whitespace."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    unquoted = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def first_field(line: Column) -> Column:
    """Return the first element of ``split_fields`` without splitting the rest of the line."""
    raw_field = regexp_extract(concat(line, lit(",")), _FIELD_AND_COMMA, 1)
    return when(line.contains('"'), _unquote(raw_field)).otherwise(
        substring_index(line, ",", 1)
    )


def decimal_number(field: Column) -> Column:
    """Parse a decimal number as a double, or return null if invalid. May overflow to infinity."""
    return when(field.rlike(rf"\A *+{_DECIMAL} *+\z"), field.cast("double"))


def parse_trailing_numbers(line: Column) -> Column:
    """Parse the fields after the first as doubles; non-decimal fields become null or non-finite.

    On nearly every line these fields can be parsed as a JSON array, which is twice as fast as
    splitting and casting. Only the remaining lines fall back to per-field parsing.
    """
    json_safe = reduce(
        operator.and_, (~line.contains(char) for char in _JSON_UNSAFE_CHARS)
    )
    rest = substr(line, instr(line, ",") + 1)
    json_array = from_json(concat(lit("["), rest, lit("]")), "array<double>")
    fast_path = when(json_safe & rest.contains(","), json_array)
    fallback = transform(
        F.filter(split_fields(line), lambda _, i: i > 0), decimal_number
    )
    return coalesce(fast_path, fallback)


def infer_type_index(field: Column) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that fits the field, or null if empty.

    As in Spark's schema inference, a space-padded integer is inferred as a double.
    """
    integer_type = (
        when(field.try_cast("int").isNotNull(), TYPES.index("int"))
        .when(field.try_cast("bigint").isNotNull(), TYPES.index("bigint"))
        .otherwise(TYPES.index("double"))
    )
    return (
        when(field.rlike(r"\A[+-]?\d++\z"), integer_type)
        .when(
            field.rlike(rf"\A *+(?:{_DECIMAL}|NaN|-?Infinity) *+\z"),
            TYPES.index("double"),
        )
        .when(field != "", TYPES.index("string"))
    )
