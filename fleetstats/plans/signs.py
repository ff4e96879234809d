"""What disks' SMART error counters said before failures: last values, warning patterns, separate effects."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.functions.dates import parse_reading_time, reading_day
from fleetstats.functions.text import parse_int_text, trimmed_text
from fleetstats.operators.asof import newest_before
from fleetstats.plans.fleet import FAILURE_SIGNS, counter_days, days_before
from fleetstats.plans.landing import LINE, merge_drops_into_history, typed_landing
from fleetstats.session import table_path
from fleetstats.sources.curated import observations
from fleetstats.sources.landing import read_drive_log


def counters_before_failure(merged: DataFrame, lines: DataFrame) -> DataFrame:
    """Every day on which a disk failed, with the error counters of its newest landing line from an earlier day.

    ``merged`` is the history after a merge. An unreadable counter of that line is NULL; no older line fills it.
    """
    disk = trimmed_text(F.col("serial_number")).alias("serial_number")
    failures = merged.where("failure = 1").select(disk, reading_day(F.col("date")).alias("day"))
    time = parse_reading_time(F.col("date"))
    typed = lines.select(
        disk, reading_day(time).alias("day"), time.alias("time"), "arrived_at", *LINE,
        *[parse_int_text(F.col(c), "bigint").alias(c) for c in FAILURE_SIGNS],
    )
    known = "serial_number is not null and day is not null"
    found = newest_before(
        failures.where(known), typed.where(known), "serial_number", "day", ["time", "arrived_at", *LINE], FAILURE_SIGNS
    )
    return found.select(
        "serial_number",
        F.col("day").alias("failure_day"),
        F.col("found.day").alias("line_day"),
        F.datediff("day", "found.day").alias("days_before"),
        *[F.col(f"found.{c}").alias(c) for c in FAILURE_SIGNS],
    )


def warning_sequences(lines: DataFrame) -> DataFrame:
    """Disks and counters that rose above zero, cleared and rose again, with the first day of each step.

    Along a counter's known days every change starts a new stretch: the first one above zero is number 1,
    the first clear one after it 2, the next one above zero 3.
    """
    signs = F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), (F.col(c) > 0).alias("raised")) for c in FAILURE_SIGNS]))
    days = counter_days(lines).select("disk", "day", "failed", signs.alias("s")).select("disk", "day", "failed", "s.*")
    in_order = Window.partitionBy("disk", "counter").orderBy("day")
    before = F.last("raised", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changed = F.coalesce(F.col("raised") != F.coalesce(before, F.lit(False)), F.lit(False))
    stretches = days.withColumn("changed", changed).withColumn("stretch", F.sum(F.col("changed").cast("int")).over(in_order))
    first = lambda n: F.min(F.when(F.col("changed") & (F.col("stretch") == n), F.col("day")))
    found = stretches.groupBy("disk", "counter").agg(
        first(1).alias("raised_day"),
        first(2).alias("cleared_day"),
        first(3).alias("raised_again_day"),
        F.min(F.when(F.col("failed") & (F.col("stretch") >= 3), F.col("day"))).alias("failure_day"),
    )
    return found.where("raised_again_day is not null").withColumnRenamed("disk", "serial_number")


def _hazard_coefficients(cases: list[tuple], size: int) -> np.ndarray:
    """Newton's method for the penalized partial likelihood; ``cases`` are (day, disk-days, failures, flags...)."""
    table = np.array([[float(v) for v in c[1:]] for c in cases])
    disks, failures, flags = table[:, 0], table[:, 1], table[:, 2:]
    _, day = np.unique([c[0].toordinal() for c in cases], return_inverse=True)
    total = lambda values: np.array([np.bincount(day, v) for v in values.T]).T
    fails = np.bincount(day, failures)
    value = lambda b: fails @ np.log(np.bincount(day, disks * np.exp(flags @ b))) - failures @ (flags @ b) + b @ b / 2
    b = np.zeros(size)
    for _ in range(100):
        weight = disks * np.exp(flags @ b)
        mean = total(weight[:, None] * flags) / np.bincount(day, weight)[:, None]
        spread = flags - mean[day]
        per_case = (fails / np.bincount(day, weight))[day] * weight
        slope = fails @ mean - failures @ flags + b
        step = np.linalg.solve((spread * per_case[:, None]).T @ spread + np.eye(size), slope)
        while value(b - step) > value(b) + 1e-12 * abs(value(b)):
            step = step / 2
        b = b - step
        if np.abs(step).max() < 1e-10:
            break
    return b


def failure_hazard_by_counter(lines: DataFrame) -> DataFrame:
    """How much each error counter above zero raises a disk's risk to fail the next day, the others staying equal.

    A proportional-hazards fit: disks are compared with those of the same day, so swings of the whole
    fleet cancel out. Half the squared coefficients is added to the loss. Spark counts the disks of each
    day by which counters are raised, at most 16 cases a day; the fit needs nothing else.
    """
    known = " and ".join(f"{c} is not null" for c in FAILURE_SIGNS)
    flags = [(F.col(c) > 0).cast("int").alias(c) for c in FAILURE_SIGNS]
    watched = days_before(counter_days(lines)).where(known).select("day", "fails", *flags)
    counts = [F.count(F.lit(1)).alias("disks"), F.count(F.when(F.col("fails"), 1)).alias("failures")]
    cases = watched.groupBy("day", *FAILURE_SIGNS).agg(*counts).select("day", "disks", "failures", *FAILURE_SIGNS).collect()
    ratios = np.exp(_hazard_coefficients(cases, len(FAILURE_SIGNS))) if cases else np.ones(len(FAILURE_SIGNS))
    rows = [
        (name, float(ratio), sum(c["failures"] for c in cases if c[name])) for name, ratio in zip(FAILURE_SIGNS, ratios, strict=True)
    ]
    return lines.sparkSession.createDataFrame(rows, "counter string, hazard_ratio double, raised_failures bigint")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_drive_log(spark, table_path(data_dir, "drive_log_raw"))


def counters_before_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return counters_before_failure(merge_drops_into_history(observations(spark, data_dir), typed_landing(lines)), lines)


def warning_sequences_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return warning_sequences(_lines(spark, data_dir))


def failure_hazard_by_counter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_hazard_by_counter(_lines(spark, data_dir))
