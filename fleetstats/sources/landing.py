"""Landing CSV files: reading them by header and typing their lines.

Landing files are CSV with a header naming every field; files may differ in the
order and number of their columns, as a fleet adds fields over time. Only the six report
fields are kept, selected by header name wherever they stand; the placement
and further SMART fields are dropped. Every field is read as text and typed
by the ingest rules (``fleetstats.functions``):

* ``date``: the full reading-time text only, else NULL;
* ``failure``, ``vault_id``: a trimmed integer literal, else NULL;
* ``s9_power_on_hours``: a trimmed decimal number, else NULL (negatives kept);
* ``serial_number``, ``model``: byte for byte, padding kept; empty is NULL.

The same rules type the lines of a landing table whose columns are text.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstats.functions.dates import parse_reading_time
from fleetstats.functions.text import empty_to_null, parse_decimal_text, parse_int_text
from fleetstats.sources.curated import REPORT_COLUMNS

# Reading landing CSV: every field as text, white space kept, header names bind the columns.
LANDING_CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
}


def typed_report_columns() -> list[Column]:
    """The six canonical columns typed from text columns of the same names."""
    return [
        parse_reading_time(F.col("date")).alias("date"),
        empty_to_null(F.col("serial_number")).alias("serial_number"),
        empty_to_null(F.col("model")).alias("model"),
        parse_int_text(F.col("failure")).alias("failure"),
        parse_int_text(F.col("vault_id")).alias("vault_id"),
        parse_decimal_text(F.col("s9_power_on_hours")).alias("s9_power_on_hours"),
    ]


def type_landing_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Canonical observation rows from text landing lines, plus any ``keep`` columns first."""
    missing = [c for c in REPORT_COLUMNS if c not in lines.columns]
    if missing:
        raise ValueError(f"landing lines lack fields {missing}")
    return lines.select(*(keep or []), *typed_report_columns())


def file_path() -> Column:
    """The current file's path as it is named; Spark's metadata column escapes it like a URL."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _files_by_header(spark: SparkSession, paths: str | list[str]) -> dict[str, list[str]]:
    """The header lines found in CSV files, each with its files.

    The driver receives file names, which Spark's own listing holds there too.
    """
    starts = (
        spark.read.text(paths)
        .select("value", file_path().alias("file"), F.col("_metadata.file_block_start").alias("start"))
        .where("start = 0 and trim(value) != ''")
        .withColumn("line", F.monotonically_increasing_id())
    )
    found = defaultdict(list)
    for row in starts.groupBy("file").agg(F.min_by("value", "line").alias("header")).orderBy("file").collect():
        found[row["header"]].append(row["file"])
    return found


def read_raw_csv(
    spark: SparkSession, paths: str | list[str], extra: dict[str, Column] | None = None, line_breaks: bool = False
) -> DataFrame:
    """Raw observation CSV file(s) with a header, every field as text, columns bound by header name.

    Files with the same header are read together, and a column that only some files have is
    NULL for the others. A file without one of the report columns is an error. ``extra`` adds
    columns, which may use the file's ``_metadata``. ``normalize_observations`` applies the
    ingest rules to the text layout, so the result feeds every report directly.

    ``line_breaks`` lets quoted fields hold line breaks; each file is then read by one task, so leave
    it out for very large files.
    """
    options = LANDING_CSV_OPTIONS | {"multiLine": str(line_breaks).lower()}
    parts = []
    for header, files in _files_by_header(spark, paths).items():
        names = next(csv.reader([header]))
        missing = [c for c in REPORT_COLUMNS if c not in names]
        if missing:
            raise ValueError(f"{files[0]} lacks fields {missing}")
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        parts.append(spark.read.schema(schema).options(**options).csv(files).withColumns(extra or {}))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in (*REPORT_COLUMNS, *(extra or {}))))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def landing_glob(root: str) -> str:
    """Glob of the landing files below ``root``: ``landing/<arrival day>/<file>.csv``."""
    return f"{root.rstrip('/')}/landing/*/*.csv"


def read_landing_csv(spark: SparkSession, root: str) -> DataFrame:
    """All landing CSV files below ``root`` with every field as text, plus ``drop_file``.

    ``drop_file`` is the file's path relative to ``root``, e.g.
    ``landing/2023-05-26/vault-1005.csv``.
    """
    return read_raw_csv(spark, landing_glob(root), {"drop_file": relative_drop_file(root)}, line_breaks=True)


# One CSV field behind its comma; a quoted field may hold commas and doubled quotes.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


# One CSV line; a quoted field may hold line breaks.
CSV_LINE = r'((?:"[^"]*+"|[^"\r\n]++|")++)'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of text."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))
    inner = lambda f: F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.rlike(r'(?s)^".*"\z'), inner(f)).otherwise(f))


def lines_by_name(files: DataFrame, columns: list[str], distinct: bool = False) -> DataFrame:
    """CSV lines of whole files (``drop_file``, ``value``), with ``columns`` found by each file's own header.

    Works on streams, where files with further columns turn up while the stream runs. A file is
    one row, so it has to fit into a task; a landing file holds one vault's day. A file without
    one of the ``columns`` is an error. ``distinct`` keeps one of the lines that a file repeats.
    """
    header = csv_fields(F.get("lines", F.lit(0)))
    places = F.transform(F.array(*map(F.lit, columns)), lambda name: F.array_position(header, name).cast("int"))
    complete = (F.size("lines") < 2) | ~F.array_contains("places", 0)
    problem = F.concat(F.lit(f"a field of {columns} is missing in "), "drop_file")
    lines = F.regexp_extract_all("value", F.lit(CSV_LINE), F.lit(1))
    return (
        files.select("drop_file", (F.array_distinct(lines) if distinct else lines).alias("lines"))
        .withColumn("places", places)
        .withColumn("places", F.when(complete, F.col("places")).otherwise(F.raise_error(problem)))
        .select("drop_file", "places", F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line"))
        .where(F.trim("line") != "")
        .select("drop_file", "places", csv_fields(F.col("line")).alias("fields"))
        .select("drop_file", *[F.get("fields", F.get("places", F.lit(i)) - 1).alias(c) for i, c in enumerate(columns)])
    )


def _strip_scheme(path: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/")


def relative_drop_file(root: str) -> Column:
    """The current file's path relative to the folder ``root`` (scheme and host ignored)."""
    prefix = _strip_scheme(root) + "/"
    path = F.regexp_replace(file_path(), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))).otherwise(path)


def read_drive_log(spark: SparkSession, path: str) -> DataFrame:
    """The landing table: one row per delivered landing line, every field as text."""
    return spark.read.parquet(path)
