"""Landing lines that ingest rejects only for their form: values recovered, unusable lines set apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.functions.text import WHITE_SPACE
from fleetstats.functions.validation import CHECKED_FIELDS, field_problem
from fleetstats.plans.landing import LINE
from fleetstats.session import table_path, work_folder
from fleetstats.sources.curated import REPORT_COLUMNS
from fleetstats.sources.landing import read_drive_log, typed_report_columns

# A day as yyyy-MM-dd, or a time with 'T' or one blank before it and at most six digits of a second.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
# A whole number written as a decimal one, such as 1.0.
WHOLE_NUMBER = r"^([+-]?[0-9]+)\.0+\z"


def _repaired(field: str) -> Column:
    """The value that a rejected field means; NULL if it has no known form."""
    text = F.trim(field, F.lit(WHITE_SPACE))
    if field == "date":
        iso = F.when(text.rlike(DAY_FIRST), F.regexp_replace(text, DAY_FIRST, "$3-$2-$1")).when(text.rlike(ISO_TIME), text)
        return iso.try_cast("timestamp_ntz")
    if field in ("failure", "vault_id"):
        number = F.when(text.rlike(WHOLE_NUMBER), F.regexp_extract(text, WHOLE_NUMBER, 1)).try_cast("int")
        return F.when(number.isin(0, 1), number) if field == "failure" else number
    return F.lit(None)


def repair_landing_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per landing line with a field that fails the ingest rules, typed, with failing values repaired if possible.

    ``repaired`` and ``unrepaired`` name those fields; an unrepaired value is NULL. A line without a
    usable disk or time is ``quarantined``. ``keep`` names columns of the lines to carry along unchanged.
    """
    typed = dict(zip(CHECKED_FIELDS, typed_report_columns(), strict=True))
    fails = {f: field_problem(f, F.col(f)).isNotNull() for f in CHECKED_FIELDS}
    checked = lines.select("*", F.struct(*[fails[f].alias(f) for f in CHECKED_FIELDS]).alias("_fails"))
    failing = checked.where(F.array_contains(F.array("_fails.*"), True))
    values = [F.when(F.col(f"_fails.{f}"), _repaired(f)).otherwise(typed[f]).alias(f"_{f}") for f in CHECKED_FIELDS]
    rows = failing.select(*LINE, *(keep or []), "_fails", *values).distinct()
    named = lambda known: F.array_sort(F.array_compact(F.array(*[
        F.when(F.col(f"_fails.{f}") & (F.col(f"_{f}").isNotNull() == known), F.lit(f)) for f in CHECKED_FIELDS
    ])))
    found = rows.select(
        *LINE, *(keep or []), *[F.col(f"_{f}").alias(f) for f in CHECKED_FIELDS],
        named(True).alias("repaired"), named(False).alias("unrepaired"),
    )
    lost = F.array_contains("unrepaired", "serial_number") | F.array_contains("unrepaired", "date")
    return found.withColumn("quarantined", lost)


def repair_landing_lines_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Repair the landing table of ``data_dir``; returns every line that had a failing field.

    Below ``folder``, ``curated`` gets the usable ones, typed and with their arrival, ready to merge into the
    history, and ``quarantine`` the others with their original text.
    """
    folder = folder or work_folder(spark, "repaired_lines")
    lines = read_drive_log(spark, table_path(data_dir, "drive_log_raw"))
    repair_landing_lines(lines, keep=["arrived_at"]).write.mode("overwrite").parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    usable = found.where("not quarantined").select("arrived_at", *LINE, *REPORT_COLUMNS)
    usable.write.mode("overwrite").parquet(f"{folder}/curated")
    set_apart = lines.join(found.where("quarantined").select(*LINE), LINE, "left_semi").distinct()
    set_apart.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return found.drop("arrived_at")
