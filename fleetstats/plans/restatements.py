"""What a merge of landing readings changes: disk-days of the history and lines of the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.functions.dates import reading_day
from fleetstats.operators.failures import count_by_day_vault, keep_counts
from fleetstats.plans.daily import REPORTED_COUNTS
from fleetstats.plans.landing import LINE, landing_winners, merge_drops_into_history, typed_landing
from fleetstats.session import table_path
from fleetstats.sources.curated import observations
from fleetstats.sources.landing import read_drive_log

COMPARED = ["date", "failure", "model", "s9_power_on_hours", "vault_id"]


def merge_change_log(history: DataFrame, typed: DataFrame) -> DataFrame:
    """Per merged disk-day: added, corrected (and in which columns) or confirmed, and by which landing line."""
    winners = landing_winners(typed, keep=LINE)
    old = history.select(
        F.col("serial_number").alias("_disk"), reading_day(F.col("date")).alias("_day"), *[F.col(c).alias(f"_{c}") for c in COMPARED[1:]],
        F.col("date").alias("_date"),
    )
    joined = winners.join(old, (F.col("serial_number") == F.col("_disk")) & (F.col("day") == F.col("_day")), "left")
    differs = lambda c: F.max(F.col("_disk").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_{c}")))
    log = joined.groupBy("serial_number", "day", *LINE).agg(
        F.count("_disk").alias("history_rows"),
        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in COMPARED])).alias("changed_columns"),
    )
    change = (
        F.when(F.col("history_rows") == 0, "added").when(F.size("changed_columns") == 0, "confirmed").otherwise("corrected")
    )
    return log.select("serial_number", "day", change.alias("change"), "changed_columns", "history_rows", *LINE)


def report_restatements(history: DataFrame, merged: DataFrame) -> DataFrame:
    """Lines of the daily vault failure report that differ between two states of the history."""
    count = lambda obs, name: keep_counts(count_by_day_vault(obs), REPORTED_COUNTS).select(
        "day", "vault_id", *[(F.col("failure_count") if n == name else F.lit(None).cast("long")).alias(n) for n in ("old", "new")]
    )
    both = count(history, "old").union(count(merged, "new"))
    lines = both.groupBy("day", "vault_id").agg(F.max("old").alias("old_count"), F.max("new").alias("new_count"))
    change = F.when(F.col("old_count").isNull(), "added").when(F.col("new_count").isNull(), "withdrawn").otherwise("changed")
    return lines.where(~F.col("old_count").eqNullSafe(F.col("new_count"))).select(
        "day", "vault_id", change.alias("change"), "old_count", "new_count"
    )


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_landing(read_drive_log(spark, table_path(data_dir, "drive_log_raw")))


def merge_change_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_change_log(observations(spark, data_dir), _typed(spark, data_dir))


def report_restatements_report(spark: SparkSession, data_dir: str) -> DataFrame:
    history = observations(spark, data_dir)
    return report_restatements(history, merge_drops_into_history(history, _typed(spark, data_dir)))
