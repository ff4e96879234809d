"""Failures that belong together: disks side by side in a vault, shifts of a vault's failure rate, models."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.functions.dates import reading_day, week_start
from fleetstats.functions.text import trimmed_text
from fleetstats.operators.intervals import overlapping
from fleetstats.plans.fleet import disk_vault_days, placements
from fleetstats.sources.curated import failure_observations, observations


def _failure_days(obs: DataFrame) -> DataFrame:
    failed = obs.where("failure = 1 and serial_number is not null and date is not null")
    return failed.select(F.col("serial_number"), reading_day(F.col("date")).alias("failure_day")).distinct()


def exposure_to_failures(obs: DataFrame, days: int = 7) -> DataFrame:
    """Per vault with a failure: disks that failed there, pairs of disks that were together around a failure, and
    pairs in which both failed there at most ``days`` apart.

    A disk was around a failure if the vault held it on any day from ``days`` before to ``days`` after it. Vaults
    hold a limited number of disks, so their pairs grow with the number of failures.
    """
    periods = placements(disk_vault_days(obs)).select(
        "serial_number", "vault_id", "valid_from", F.coalesce("valid_to", "last_day").alias("valid_to")
    )
    within = F.col("failure_day").between(F.col("valid_from"), F.col("valid_to"))
    stays = (
        periods.join(_failure_days(obs), "serial_number", "left")
        .groupBy("serial_number", "vault_id", "valid_from", "valid_to")
        .agg(F.collect_set(F.when(within, F.col("failure_day"))).alias("failure_days"))
    )
    failures = stays.select(F.col("serial_number").alias("failed"), "vault_id", F.explode("failure_days").alias("failure_day"))
    around = failures.select(
        "*", F.date_sub("failure_day", days).alias("first_day"), F.date_add("failure_day", days).alias("last_day")
    )
    together = overlapping(
        around, stays, "vault_id", ("first_day", "last_day"), ("valid_from", "valid_to"), width=2 * days + 1
    ).where("failed <> serial_number")
    near = F.exists("failure_days", lambda day: F.abs(F.datediff(day, F.col("failure_day"))) <= days)
    pairs = together.groupBy("vault_id", F.least("failed", "serial_number"), F.greatest("failed", "serial_number")).agg(
        F.max(near).alias("joint")
    )
    counts = pairs.groupBy("vault_id").agg(F.count(F.lit(1)).alias("exposed_pairs"), F.count(F.when(F.col("joint"), 1)).alias("joint_pairs"))
    disks = failures.groupBy("vault_id").agg(F.count_distinct("failed").alias("failed_disks"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return disks.join(counts, "vault_id", "left").select("vault_id", "failed_disks", zero("exposed_pairs"), zero("joint_pairs"))


def steady_runs(failures: np.ndarray, disks: np.ndarray) -> list[int]:
    """Starts of the runs of days that explain a series of daily failures among disks at the lowest cost.

    A run with F failures among N disk-days costs ln(days of the series) - F ln(F / N). Of equal totals
    (within 1e-9) the one with fewer runs counts, then the one whose first different run starts earlier.
    """
    days = len(failures)
    failed, seen = (np.r_[0, np.cumsum(v)].astype(float) for v in (failures, disks))
    best, runs, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for start in range(days - 1, -1, -1):
        f, n = failed[start + 1 :] - failed[start], seen[start + 1 :] - seen[start]
        total = np.log(days) - f * np.log(np.where(f > 0, f, 1) / np.where(f > 0, n, 1)) + best[start + 1 :]
        equal = np.flatnonzero(total <= total.min() + 1e-9)
        end = equal[np.argmin(runs[start + 1 + equal])]
        best[start], runs[start], following[start] = total[end], runs[start + 1 + end] + 1, start + 1 + end
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def failure_rate_changes(obs: DataFrame) -> DataFrame:
    """Each vault's days split into runs with a steady failure rate; a new run marks a shift.

    Spark counts every vault's disks and failures per day. The search then works on one row per day,
    at most as many as the time span has.
    """
    failed = _failure_days(obs).withColumnRenamed("failure_day", "day").withColumn("failed", F.lit(1))
    series = (
        disk_vault_days(obs).join(failed, ["serial_number", "day"], "left")
        .groupBy("vault_id", "day").agg(F.count("failed").alias("failures"), F.count(F.lit(1)).alias("disk_days"))
    )

    def split(vault: pd.DataFrame) -> pd.DataFrame:
        vault = vault.sort_values("day")
        starts = steady_runs(vault["failures"].to_numpy(), vault["disk_days"].to_numpy())
        run = np.searchsorted(starts, np.arange(len(vault)), side="right")
        found = vault.groupby(run).agg(
            vault_id=("vault_id", "first"), from_day=("day", "first"), to_day=("day", "last"),
            failures=("failures", "sum"), disk_days=("disk_days", "sum"),
        )
        return found.assign(failure_rate=found["failures"] / found["disk_days"])

    return series.groupBy("vault_id").applyInPandas(
        split, "vault_id int, from_day date, to_day date, failures bigint, disk_days bigint, failure_rate double"
    )


def models_failing_together(obs: DataFrame, least_percent: int = 2) -> DataFrame:
    """Sets of models that fail in the same vault in the same week, as rules from the other models to each one.

    A set counts if at least ``least_percent`` of all vault-weeks with a failure, and at least two, hold it.
    """
    model: Column = F.lower(trimmed_text(F.col("model")))
    weeks = (
        obs.where("failure = 1 and date is not null and vault_id is not null")
        .select("vault_id", week_start(reading_day(F.col("date"))).alias("week"), model.alias("model"))
        .where("model is not null")
        .groupBy("vault_id", "week").agg(F.collect_set("model").alias("models"))
    )
    total = weeks.count()
    least = max(2, -(-total * least_percent // 100))
    # Half a vault-week less keeps the share from being rounded up to the next whole number.
    share = min(1.0, (least - 0.5) / max(total, 1))
    rules = FPGrowth(itemsCol="models", minSupport=share, minConfidence=0.0).fit(weeks).associationRules
    found = rules.where(F.round(F.col("support") * total) >= least)
    return found.select(
        F.array_sort("antecedent").alias("other_models"),
        F.col("consequent")[0].alias("model"),
        F.round(F.col("support") * total).cast("long").alias("vault_weeks"),
        "confidence",
        "lift",
    )


def exposure_to_failures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure_to_failures(observations(spark, data_dir))


def failure_rate_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_rate_changes(observations(spark, data_dir))


def models_failing_together_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return models_failing_together(failure_observations(spark, data_dir))
