"""Parsing rules for landing text fields, as built-in column expressions.

Landing CSV fields arrive as text. An empty field means no value. Flags and
vault ids must be integer literals once surrounding white space is trimmed
(``1.0`` is not one); hours must be a decimal number, where ``NaN`` and other
text mean no value and negative numbers are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\f\v"
# An optionally signed integer literal.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def empty_to_null(text: Column) -> Column:
    """An empty field is no value; anything else is kept byte for byte."""
    return F.when(text != "", text)


def trimmed_text(text: Column) -> Column:
    """The text without surrounding white space; NULL if nothing is left."""
    return empty_to_null(F.trim(text, F.lit(WHITE_SPACE)))


def parse_int_text(text: Column, kind: str = "int") -> Column:
    """Trimmed integer literal to an integer type; anything else, or an overflow, is NULL."""
    t = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(kind))


def parse_decimal_text(text: Column) -> Column:
    """Trimmed decimal number to double; NaN and unparsable text are NULL."""
    t = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
