"""Daily series made from the readings: unbroken power-on hours, and distinct disks of any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.functions.dates import reading_day
from fleetstats.session import work_folder
from fleetstats.sources.curated import observations

#: Size of the sketches: 2**14 registers count with a standard error of 0.8 %, and small numbers exactly.
SKETCH_SIZE = 14


def daily_hours_filled(obs: DataFrame) -> DataFrame:
    """Every disk's power-on hours on every day from its first to its last, missing ones interpolated.

    ``source`` is 'measured', 'interpolated' between the nearest measured days, or 'missing' where one side has
    none or the counter was reset in between.
    """
    known = obs.where("serial_number is not null and date is not null")
    days = known.groupBy("serial_number", reading_day(F.col("date")).alias("day")).agg(F.max("s9_power_on_hours").alias("hours"))
    in_order = Window.partitionBy("serial_number").orderBy("day")
    measured = F.when(F.col("hours").isNotNull(), F.struct("day", "hours"))
    around = days.select(
        "serial_number", F.col("day").alias("read"), "hours",
        F.last(measured, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.first(measured, ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("b"),
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), "day").alias("until"),
    )
    every = around.select("*", F.explode(F.sequence("read", "until")).alias("day"))
    share = F.datediff("day", "a.day") / F.datediff("b.day", "a.day")
    between = F.when(F.col("b.hours") >= F.col("a.hours"), F.col("a.hours") + (F.col("b.hours") - F.col("a.hours")) * share)
    is_measured = (F.col("day") == F.col("read")) & F.col("hours").isNotNull()
    filled = every.select("serial_number", "day", F.when(is_measured, F.col("hours")).otherwise(between).alias("hours"), is_measured.alias("m"))
    source = F.when(F.col("m"), "measured").when(F.col("hours").isNotNull(), "interpolated").otherwise("missing")
    return filled.select("serial_number", "day", "hours", source.alias("source"))


def store_disk_sketches(obs: DataFrame, folder: str) -> None:
    """Write one mergeable sketch of the disks per vault and day, replacing the days that ``obs`` has and no others."""
    known = obs.where("serial_number is not null and date is not null and vault_id is not null")
    sketches = known.groupBy("vault_id", reading_day(F.col("date")).alias("day")).agg(
        F.hll_sketch_agg("serial_number", SKETCH_SIZE).alias("disks")
    )
    # A day's sketches come together first, so that its folder gets few files.
    writer = sketches.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(folder)


def read_disk_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("vault_id int, disks binary, day date").parquet(folder)


def disks_in_range(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """How many different disks each vault held from ``first_day`` to ``last_day`` (ISO dates, both included)."""
    chosen = sketches.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return chosen.groupBy("vault_id").agg(F.hll_sketch_estimate(F.hll_union_agg("disks")).alias("disks"))


def disks_seen_up_to_each_day(sketches: DataFrame, widths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per vault and day with readings, the different disks of the ``widths`` days that end with it."""
    by_day = Window.partitionBy("vault_id").orderBy(F.unix_date("day"))
    seen = [
        F.hll_sketch_estimate(F.hll_union_agg("disks").over(by_day.rangeBetween(1 - width, 0))).alias(f"disks_{width}_days")
        for width in widths
    ]
    return sketches.select("vault_id", "day", *seen)


def daily_hours_filled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_hours_filled(observations(spark, data_dir))


def disks_seen_in_any_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = work_folder(spark, "disk_sketches")
    store_disk_sketches(observations(spark, data_dir), folder)
    return disks_seen_up_to_each_day(read_disk_sketches(spark, folder))
