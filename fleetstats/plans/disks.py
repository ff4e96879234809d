"""Per-disk histories and data-quality findings.

These reports look at each disk's sequence of days: its lifecycle, missing
days, disks that report again after a failure, disks that change vault,
power-on counters that go backwards, and disk-days reported more than once.

Per-disk outputs are left unsorted: they hold a row per disk (or more), and
a global sort would add a range shuffle only for presentation.

Plan shape: rows with a NULL serial are left out (they belong to no real
disk), then the readings are shuffled once by serial number. The per-day
aggregate, the per-disk window over days and the per-disk aggregate all
reuse that partitioning, and a disk's window holds at most one row per day
of the time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.functions.dates import reading_day
from fleetstats.functions.ordering import newest_first_key
from fleetstats.operators.runs import day_gaps
from fleetstats.session import table_path, work_folder
from fleetstats.sources.curated import REPORT_COLUMNS, observations, read_drive_days

DISK = "serial_number"
HOURS = "s9_power_on_hours"
# Leading and trailing white space (Unicode-aware) around a model name.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _by_disk(obs: DataFrame, *required: str) -> DataFrame:
    """Readings of known disks (and known ``required`` columns), with ``day``, shuffled by disk."""
    kept = obs.filter(F.col(DISK).isNotNull())
    for c in required:
        kept = kept.filter(F.col(c).isNotNull())
    return kept.withColumn("day", reading_day(F.col("date"))).repartition(DISK)


def disk_lifecycle(obs: DataFrame) -> DataFrame:
    """One row per disk: first and last day, readings, distinct days, failure rows, last state."""
    known = obs.filter(F.col(DISK).isNotNull()).withColumn("day", reading_day(F.col("date")))
    last = F.min(F.struct(newest_first_key().alias("k"), F.col("failure").alias("f"), F.col("vault_id").alias("v")))
    return (
        known.groupBy(DISK)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("readings"),
            F.size(F.collect_set("day")).cast("long").alias("days_observed"),
            F.count(F.when(F.col("failure") == 1, 1)).alias("failure_readings"),
            last.alias("_last"),
        )
        .select(
            DISK,
            "first_day",
            "last_day",
            "readings",
            "days_observed",
            "failure_readings",
            F.col("_last.f").alias("last_failure"),
            F.col("_last.v").alias("last_vault_id"),
        )
    )


def duplicate_disk_days(obs: DataFrame) -> DataFrame:
    """Disk-days with more than one row: row count, distinct readings and the flags seen."""
    rows = obs.filter(F.col(DISK).isNotNull() & F.col("date").isNotNull()).withColumn(
        "day", reading_day(F.col("date"))
    )
    return (
        rows.groupBy(DISK, "day")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.size(F.collect_set(F.struct(*REPORT_COLUMNS))).cast("long").alias("distinct_readings"),
            F.array_sort(F.collect_set("failure")).alias("failure_flags"),
        )
        .filter(F.col("row_count") > 1)
    )


def observation_gaps(obs: DataFrame) -> DataFrame:
    """Runs of missing days strictly inside each disk's observed period."""
    days = _by_disk(obs, "date").select(DISK, "day").distinct()
    return day_gaps(days, [DISK], "day")


def recovered_disks(obs: DataFrame) -> DataFrame:
    """Disks that reported a failure and later reported again with flag 0."""
    per_day = _by_disk(obs, "date").groupBy(DISK, "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((F.col("failure") == 1).cast("int")).alias("f1"),
        F.max((F.col("failure") == 0).cast("int")).alias("f0"),
    )
    first_failure = F.min(F.when(F.col("f1") == 1, F.col("day"))).over(Window.partitionBy(DISK))
    marked = per_day.withColumn("first_failure_day", first_failure).filter(F.col("first_failure_day").isNotNull())
    after = F.col("day") > F.col("first_failure_day")
    return (
        marked.groupBy(DISK, "first_failure_day")
        .agg(
            F.max("day").alias("last_day"),
            F.sum(F.when(after, F.col("rows")).otherwise(0)).cast("long").alias("readings_after"),
            F.max(F.when(after, F.col("f0")).otherwise(0)).alias("_recovered"),
        )
        .filter(F.col("_recovered") == 1)
        .select(DISK, "first_failure_day", "last_day", "readings_after")
    )


def vault_moves(obs: DataFrame) -> DataFrame:
    """Disks seen in more than one vault, with their vaults ascending."""
    return (
        obs.filter(F.col(DISK).isNotNull() & F.col("vault_id").isNotNull())
        .groupBy(DISK)
        .agg(F.array_sort(F.collect_set("vault_id")).alias("vault_ids"))
        .withColumn("vault_count", F.size("vault_ids").cast("long"))
        .filter(F.col("vault_count") >= 2)
    )


def hours_regressions(obs: DataFrame) -> DataFrame:
    """Days on which a disk's largest hours reading is below its previous day's."""
    per_day = _by_disk(obs, "date", HOURS).groupBy(DISK, "day").agg(F.max(HOURS).alias("hours"))
    w = Window.partitionBy(DISK).orderBy("day")
    return (
        per_day.withColumn("previous_day", F.lag("day").over(w))
        .withColumn("previous_hours", F.lag("hours").over(w))
        .filter(F.col("hours") < F.col("previous_hours"))
        .select(DISK, "day", "previous_day", "hours", "previous_hours")
    )


def model_key(model: Column) -> Column:
    """A model's text without case or surrounding white space: spellings of one model share it."""
    return F.lower(F.regexp_replace(model, _EDGE_SPACE, ""))


def model_name_variants(stored: DataFrame) -> DataFrame:
    """Model spellings that differ only in case or surrounding white space."""
    spellings = (
        stored.filter(F.col("model").isNotNull())
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("model_key", model_key(F.col("model")))
    )
    return (
        spellings.groupBy("model_key")
        .agg(F.array_sort(F.collect_list("model")).alias("variants"), F.sum("_rows").cast("long").alias("readings"))
        .filter(F.size("variants") >= 2)
        .orderBy("model_key")
    )


def model_variant_failures(obs: DataFrame) -> DataFrame:
    """Readings and failure readings per model with its spellings merged by ``model_key``.

    The per-model failure counts split one model across spellings that
    differ only in case or surrounding white space; this report counts them
    together and says how many spellings each key merged. Readings without a
    model are left out. One scan and one aggregate by key with a partial
    combine (the spelling count adds a distinct (key, model) step, whose size
    is the number of spellings, not readings).
    """
    keyed = obs.filter(F.col("model").isNotNull()).withColumn("model_key", model_key(F.col("model")))
    return (
        keyed.groupBy("model_key")
        .agg(
            F.countDistinct("model").alias("spellings"),
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("failure") == 1, 1)).alias("failure_count"),
        )
        .orderBy(F.col("failure_count").desc(), "model_key")
    )

def dedupe_observations(stored: DataFrame) -> DataFrame:
    """One copy of each distinct stored row; rows differing in any field, ``member1`` included, stay."""
    # Shuffled first, so that no task holds the distinct rows of a whole file split, which compresses well.
    return stored.repartition(*stored.columns).distinct()


# Jobs over a folder of tables -------------------------------------------------------------


def dedupe_observations_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the deduplicated history as Parquet and return the written table."""
    target = output or work_folder(spark, "drive_days_deduplicated")
    dedupe_observations(read_drive_days(spark, table_path(data_dir, "drive_days"))).write.mode(
        "overwrite"
    ).parquet(target)
    return spark.read.parquet(target)


def disk_lifecycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return disk_lifecycle(observations(spark, data_dir))


def duplicate_disk_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_disk_days(observations(spark, data_dir))


def observation_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return observation_gaps(observations(spark, data_dir))


def recovered_disks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovered_disks(observations(spark, data_dir))


def vault_moves_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return vault_moves(observations(spark, data_dir))


def hours_regressions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours_regressions(observations(spark, data_dir))


def model_variant_failures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_variant_failures(observations(spark, data_dir))


def model_name_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_name_variants(read_drive_days(spark, table_path(data_dir, "drive_days")))
