"""Day-level failure reports: vault-days with clustered failures and related counts.

The headline report finds vaults with exactly 2, 3 or 4 failure readings on
one day: several disks of one vault failing together points at a shared
cause (power, cooling, a bad batch). The other reports here slice the same
failure readings by day, week, model and vault.

Plan shape: the scan reads only ``date``, ``failure.member0`` and
``vault_id.member0`` with the flag test pushed into Parquet; one hash
aggregate with a partial step per (day, vault); the count filter and the day
text are applied to the small aggregate, never to the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats import schema
from fleetstats.functions.dates import DAY_MONTH_YEAR, ISO_DAY, format_day, reading_day, register_format_date, week_start
from fleetstats.operators.failures import count_by_day_vault, count_failures, dated_failures, keep_counts
from fleetstats.operators.ordered import RUNNING, running_total
from fleetstats.operators.runs import consecutive_runs
from fleetstats.plans.common import load_sql, publish_csv, sql_over_view
from fleetstats.session import table_path
from fleetstats.sources.curated import failure_observations, observations, read_drive_days

# Failure counts per vault-day that the report keeps.
REPORTED_COUNTS = (2, 3, 4)


def daily_vault_failures(
    obs: DataFrame,
    counts: Sequence[int] = REPORTED_COUNTS,
    day_format: str = DAY_MONTH_YEAR,
    order: str = "calendar",
    strict: bool = False,
) -> DataFrame:
    """Vault-days whose failure count is in ``counts``, day as text.

    ``order="calendar"`` sorts by day then vault; ``order="text"`` sorts by the
    day *text* (so with dd-MM-yyyy, 1 May comes before 30 April). With
    ``strict=True`` a failure reading without a valid reading time fails the
    job instead of being left out; the check runs inside the plan, after the
    flag filter, so it costs no extra pass.
    """
    if strict:
        bad = F.col("date").isNull() & (F.col("failure") == 1)
        obs = obs.withColumn(
            "date", F.when(bad, F.raise_error(F.lit("failure reading without a valid reading time"))).otherwise(F.col("date"))
        )
    report = keep_counts(count_by_day_vault(obs), counts).select(
        "day", format_day(F.col("day"), day_format).alias("date"), "vault_id", "failure_count"
    )
    first = F.col("date") if order == "text" else F.col("day")
    return report.orderBy(first, F.col("vault_id").asc_nulls_last()).select("date", "vault_id", "failure_count")


def sort_by_day_text(obs: DataFrame) -> DataFrame:
    """The daily vault failure report in the order of its day text, with each row's position from 1.

    Each day is numbered on its own and moved behind the days before it, so no task holds the whole report.
    """
    order = [F.col("date"), F.col("vault_id")]
    numbered = running_total(daily_vault_failures(obs), [], order, bands=[F.col("date")])
    return numbered.select(F.col(RUNNING).alias("position"), "date", "vault_id", "failure_count").orderBy("position")


def daily_vault_failures_iso(obs: DataFrame) -> DataFrame:
    """The daily vault failure report with ISO day text."""
    return daily_vault_failures(obs, day_format=ISO_DAY)


def daily_vault_failures_by_count(obs: DataFrame, counts: Sequence[int] = REPORTED_COUNTS) -> DataFrame:
    """The same vault-days as one list: most failures first, each block in date order."""
    return (
        keep_counts(count_by_day_vault(obs), counts)
        .orderBy(F.col("failure_count").desc(), F.col("day"), F.col("vault_id").asc_nulls_last())
        .select("vault_id", F.col("day").alias("date"), "failure_count")
    )


def failure_count_histogram(obs: DataFrame) -> DataFrame:
    """How many vault-days had each failure count."""
    return (
        count_by_day_vault(obs)
        .groupBy("failure_count")
        .agg(F.count(F.lit(1)).alias("vault_days"))
        .orderBy("failure_count")
    )


def daily_top_vault(obs: DataFrame) -> DataFrame:
    """Per day, every vault whose failure count equals that day's maximum.

    The day maxima hold one row per day, bounded by the time span and not by
    the number of readings, so they are broadcast to the per-vault counts
    instead of shuffling the counts by day (which would cap parallelism at the
    number of days).
    """
    counts = count_by_day_vault(obs)
    day_max = counts.groupBy("day").agg(F.max("failure_count").alias("day_max"))
    return (
        counts.join(F.broadcast(day_max), "day")
        .filter(F.col("failure_count") == F.col("day_max"))
        .select("day", "vault_id", "failure_count")
    )


def weekly_vault_failures(obs: DataFrame) -> DataFrame:
    """Failure readings per (week starting Monday, vault)."""
    return count_failures(
        dated_failures(obs).withColumn("week_start", week_start(F.col("day"))), ["week_start", "vault_id"]
    )


def model_daily_failures(obs: DataFrame) -> DataFrame:
    """Failure readings per (day, exact model text)."""
    return count_failures(dated_failures(obs), ["day", "model"])


def vault_failure_runs(obs: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of consecutive days on which a vault had failure readings every day."""
    pairs = count_by_day_vault(obs).filter(F.col("vault_id").isNotNull())
    runs = consecutive_runs(pairs, ["vault_id"], "day", {"failures": F.sum("failure_count")})
    return (
        runs.filter(F.col("days") >= min_days)
        .select("vault_id", "run_start", "run_end", "days", F.col("failures").cast("long").alias("failures"))
    )


def daily_fleet_census(obs: DataFrame) -> DataFrame:
    """Per day: readings, distinct disks reporting, and failure readings."""
    return (
        obs.filter(F.col("date").isNotNull())
        .groupBy(reading_day(F.col("date")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("serial_number").alias("disks"),
            F.count(F.when(F.col("failure") == 1, 1)).alias("failures"),
        )
        .orderBy("day")
    )


def _poisson_upper_tail(k: Column, lam: Column) -> Column:
    """P(X >= k) for X ~ Poisson(lam), k >= 1.

    The terms from k on are added up themselves: as one minus the terms below, a small
    probability would drown in rounding. Past the mean, ten standard deviations suffice.
    """
    log_factorial = F.aggregate(F.sequence(F.lit(1).cast("long"), k), F.lit(0.0), lambda acc, i: acc + F.ln(i))
    first = F.exp(-lam + k * F.ln(lam) - log_factorial)
    terms = F.greatest(lam - k, F.lit(0.0)) + 10 * F.sqrt(lam) + 50
    start = F.struct(first.alias("term"), first.alias("total"))

    def step(acc: Column, i: Column) -> Column:
        term = acc["term"] * lam / (k + i)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    steps = F.sequence(F.lit(1).cast("long"), F.ceil(terms).cast("long"))
    return F.least(F.lit(1.0), F.aggregate(steps, start, step, lambda acc: acc["total"]))


def vault_day_failure_clusters(obs: DataFrame, max_p_value: float = 0.001, min_failures: int = 2) -> DataFrame:
    """Vault-days with far more failure readings than the vault's own daily rate explains.

    ``expected`` is the vault's failure readings per observed day (days on
    which it reported any reading). A vault-day with at least
    ``min_failures`` failure readings is reported when the chance of that
    many or more under a Poisson count with that mean, ``p_value``, is below
    ``max_p_value``. Unlike the fixed 2-to-4 band of the daily report, this
    adapts to large vaults, where a few failures a day are normal, and small
    ones, where two are not. Readings without a date or vault are left out.

    Plan shape: one scan aggregated to (day, vault) with a partial combine,
    so a hot vault sends one row per day per partition; the per-vault rate is
    a window over that small table and the tail sum runs JVM-side over at
    most ``failures`` terms per row.
    """
    dated = obs.filter(F.col("date").isNotNull() & F.col("vault_id").isNotNull())
    days = dated.groupBy(reading_day(F.col("date")).alias("day"), "vault_id").agg(
        F.count(F.when(F.col("failure") == 1, 1)).alias("failure_count")
    )
    vault = Window.partitionBy("vault_id")
    rated = days.withColumn("expected", F.sum("failure_count").over(vault) / F.count(F.lit(1)).over(vault))
    tested = rated.filter(F.col("failure_count") >= min_failures).withColumn(
        "p_value", _poisson_upper_tail(F.col("failure_count"), F.col("expected"))
    )
    return (
        tested.filter(F.col("p_value") < max_p_value)
        .select("day", "vault_id", "failure_count", "expected", "p_value")
        .orderBy("day", "vault_id")
    )

def daily_vault_failures_sql(spark: SparkSession, stored: DataFrame) -> DataFrame:
    """The daily vault failure report in Spark SQL over a view of the stored history."""
    register_format_date(spark)
    return sql_over_view(spark, stored, "drive_days", load_sql("daily_vault_failures"))


# Jobs over a folder of tables -------------------------------------------------------------


def daily_vault_failures_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the daily vault failure report as one CSV file and return the file's rows."""
    result = daily_vault_failures(failure_observations(spark, data_dir))
    return publish_csv(spark, result, schema.DAILY_VAULT_FAILURES, output, "daily_vault_failures")


def daily_vault_failures_sql_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The SQL form of the daily report, written as one CSV file; returns the file's rows."""
    stored = read_drive_days(spark, table_path(data_dir, "drive_days"))
    result = daily_vault_failures_sql(spark, stored)
    return publish_csv(spark, result, schema.DAILY_VAULT_FAILURES, output, "daily_vault_failures_sql")


def daily_vault_failures_iso_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_vault_failures_iso(failure_observations(spark, data_dir))


def daily_vault_failures_by_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_vault_failures_by_count(failure_observations(spark, data_dir))


def count_by_day_vault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_day_vault(failure_observations(spark, data_dir))


def failure_count_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_count_histogram(failure_observations(spark, data_dir))


def daily_top_vault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_top_vault(failure_observations(spark, data_dir))


def weekly_vault_failures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_vault_failures(failure_observations(spark, data_dir))


def model_daily_failures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_daily_failures(failure_observations(spark, data_dir))


def vault_failure_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return vault_failure_runs(failure_observations(spark, data_dir))


def daily_fleet_census_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_fleet_census(observations(spark, data_dir))



def vault_day_failure_clusters_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return vault_day_failure_clusters(observations(spark, data_dir))


def normalize_observations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical observation rows of the curated history."""
    return observations(spark, data_dir)


def sort_by_day_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_by_day_text(failure_observations(spark, data_dir))
