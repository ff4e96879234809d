"""Reading-time parsing and day formatting as built-in column expressions.

A reading's time is text such as ``2023-04-04T00:00:00.000000``. Only the
full form counts: four-digit year, ``T``, seconds and a fraction of 1 to 6
digits, naming a real calendar time. A bare cast would accept ``2023`` or a
date without time, so the text's shape is checked before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid reading time: yyyy-MM-ddTHH:mm:ss plus a 1-6 digit fraction.
READING_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z"

# Day formats of the reports: day-month-year (the published report) and ISO.
DAY_MONTH_YEAR = "dd-MM-yyyy"
ISO_DAY = "yyyy-MM-dd"


def parse_reading_time(text: Column) -> Column:
    """Text to ``timestamp_ntz``; NULL unless the text has the full shape and a real time."""
    return F.when(text.rlike(READING_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def reading_day(time: Column) -> Column:
    """Calendar day of a reading time."""
    return F.to_date(time)


def format_day(day: Column, pattern: str = DAY_MONTH_YEAR) -> Column:
    """Render a date or timestamp as text with a datetime pattern."""
    return F.date_format(day, pattern)


def reading_time_text(ts: Column) -> Column:
    """A ``timestamp_ntz`` as full reading-time text (``yyyy-MM-ddTHH:mm:ss.ffffff``).

    Built from the value's fields, so the text never depends on the session zone.
    """
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.concat(
        F.date_format(F.to_date(ts), "yyyy-MM-dd"),
        F.lit("T"),
        two(F.hour(ts)),
        F.lit(":"),
        two(F.minute(ts)),
        F.lit(":"),
        two(F.floor(micros / 1_000_000)),
        F.lit("."),
        F.lpad((micros % 1_000_000).cast("string"), 6, "0"),
    )


def format_date(text: Column, pattern: str = DAY_MONTH_YEAR) -> Column:
    """Reading-time text to its day as text; NULL when the text is not a full reading time."""
    return format_day(parse_reading_time(text), pattern)


def week_start(day: Column) -> Column:
    """The Monday on or before a day."""
    return F.date_sub(F.next_day(day, "Mon"), 7)


def format_date_sql_body(pattern: str = DAY_MONTH_YEAR) -> str:
    """SQL expression over a text argument ``s`` rendering a reading time's day."""
    # Backslashes are escape characters inside SQL string literals.
    pattern_literal = READING_TIME_PATTERN.replace("\\", "\\\\")
    return (
        f"CASE WHEN s RLIKE '{pattern_literal}' "
        f"THEN date_format(try_cast(s AS TIMESTAMP_NTZ), '{pattern}') END"
    )


def register_format_date(spark, name: str = "format_date", pattern: str = DAY_MONTH_YEAR) -> None:
    """Register ``name(text)`` as a session SQL function returning the formatted day.

    It is a SQL function, so Catalyst inlines it into the plan and it runs in
    generated code; no Python worker is involved.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        f"RETURN {format_date_sql_body(pattern)}"
    )
