"""Power-on hours at each disk's last reading: failed versus healthy, by model, by band.

A disk's cohort is the failure flag of its *last* reading (see
``fleetstats.functions.ordering``), not whether it ever failed. Disks whose
last flag is 1 form the failed cohort and those with 0 the healthy one; other
flags join neither. The summary always has both rows, failed first, even
when a cohort is empty.

Plan shape: one scan, the newest reading per disk (a rank-1 window that
Spark limits per partition before the shuffle), then one small aggregate per
cohort or model. The
cohort list is a two-row literal table joined to the aggregate, which keeps
empty cohorts without a second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats import schema
from fleetstats.functions.ordering import newest_first
from fleetstats.operators.failures import failure_rows
from fleetstats.operators.latest import latest_observation, number_observations
from fleetstats.operators.quantiles import (
    APPROX_ACCURACY,
    QUARTILES,
    QUARTILE_NAMES,
    approx_quartile_columns,
    exact_quantiles,
    expand_quartiles,
)
from fleetstats.plans.common import load_sql, publish_csv, sql_over_view
from fleetstats.session import table_path
from fleetstats.sources.curated import failure_observations, observations, read_drive_days

HOURS = "s9_power_on_hours"
# Hours band width of the histogram.
BAND_HOURS = 5000.0


def _cohorts(spark: SparkSession) -> DataFrame:
    """The two summary cohorts in report order: failed (1) then healthy (0)."""
    return spark.createDataFrame([(1, 0), (0, 1)], "failure bigint, _pos int")


def _summary(spark: SparkSession, stats: DataFrame, count_col: str = "count") -> DataFrame:
    out = _cohorts(spark).join(F.broadcast(stats), "failure", "left").orderBy("_pos")
    return out.select(
        "failure",
        "min",
        *QUARTILE_NAMES,
        "max",
        F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias("count"),
    )


def last_readings(obs: DataFrame) -> DataFrame:
    """Each disk's last reading."""
    return latest_observation(obs)


def power_on_hours_summary(obs: DataFrame) -> DataFrame:
    """Failed-versus-healthy hours at the last reading: min, approximate quartiles, max, count."""
    spark = obs.sparkSession
    last = last_readings(obs).filter(F.col("failure").isin(0, 1))
    stats = expand_quartiles(
        last.groupBy(F.col("failure").cast("long").alias("failure")).agg(*approx_quartile_columns(HOURS))
    )
    return _summary(spark, stats)


def keep_earlier_quartiles(summary: DataFrame, obs: DataFrame, earlier: DataFrame) -> DataFrame:
    """`summary` of `obs`, with the quartiles of an `earlier` summary that its allowed error still covers.

    Quartile p of n hours may be any of them whose rank is at most ceil(n / 10000) from ceil(p * n).
    """
    old = earlier.where("failure in (0, 1)").groupBy("failure").agg(*[F.min(q).alias(f"_{q}") for q in QUARTILE_NAMES])
    last = last_readings(obs).select(F.col("failure").cast("long").alias("failure"), F.col(HOURS).alias("_hours"))
    ranks = last.join(F.broadcast(old), "failure").groupBy("failure", *[f"_{q}" for q in QUARTILE_NAMES]).agg(
        F.count("_hours").alias("_n"),
        *[F.count_if(F.col("_hours") < F.col(f"_{q}")).alias(f"_below_{q}") for q in QUARTILE_NAMES],
        *[F.count_if(F.col("_hours") <= F.col(f"_{q}")).alias(f"_upto_{q}") for q in QUARTILE_NAMES],
    )
    error, kept = F.ceil(F.col("_n") / APPROX_ACCURACY), {}
    for p, q in zip(QUARTILES, QUARTILE_NAMES, strict=True):
        below, upto, rank = F.col(f"_below_{q}"), F.col(f"_upto_{q}"), F.ceil(F.col("_n") * p)
        covered = (below < upto) & (below + 1 <= rank + error) & (upto >= rank - error)
        kept[q] = F.when(covered, F.col(f"_{q}")).otherwise(F.col(q))
    return summary.join(ranks, "failure", "left").select(*[kept.get(c, F.col(c)).alias(c) for c in summary.columns])


def power_on_hours_summary_exact(obs: DataFrame) -> DataFrame:
    """The summary with exact interpolated quartiles; count covers every last reading."""
    spark = obs.sparkSession
    last = last_readings(obs).filter(F.col("failure").isin(0, 1)).withColumn(
        "failure", F.col("failure").cast("long")
    )
    exact = exact_quantiles(last, ["failure"], HOURS).drop("n")
    sizes = last.groupBy("failure").agg(F.count(F.lit(1)).alias("_rows"))
    stats = sizes.join(exact, "failure", "left")
    return _summary(spark, stats, "_rows")


def power_on_hours_summary_sql(spark: SparkSession, stored: DataFrame) -> DataFrame:
    """The summary in Spark SQL over a view of the stored history."""
    return sql_over_view(spark, stored, "drive_days", load_sql("power_on_hours_summary"))


def power_on_hours_histogram(obs: DataFrame, band: float = BAND_HOURS) -> DataFrame:
    """Disks per hours band at their last reading, failed versus not."""
    last = last_readings(obs).filter(F.col("failure").isin(0, 1) & F.col(HOURS).isNotNull())
    bucket = (F.floor(F.col(HOURS) / band) * band).cast("double")
    return (
        last.groupBy("failure", bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("disks"))
        .orderBy("failure", "bucket_start")
    )


def last_flag_cohorts(obs: DataFrame) -> DataFrame:
    """Disks per failure flag of their last reading, NULL and odd flags included."""
    return (
        last_readings(obs)
        .groupBy("failure")
        .agg(F.count(F.lit(1)).alias("disks"), F.count(HOURS).alias("hours_known"))
        .orderBy(F.col("failure").asc_nulls_last())
    )


def power_on_hours_by_model(obs: DataFrame) -> DataFrame:
    """Per model of the last reading: known-hours count, min, approximate quartiles, max."""
    stats = expand_quartiles(last_readings(obs).groupBy("model").agg(*approx_quartile_columns(HOURS)))
    return stats.select(
        "model", F.col("count").alias("disks"), "min", *QUARTILE_NAMES, "max"
    ).orderBy(F.col("model").asc_nulls_last())


def power_on_hours_by_model_exact(obs: DataFrame) -> DataFrame:
    """Per model of the last reading: exact interpolated quartiles of the known hours."""
    last = last_readings(obs)
    models = last.groupBy("model").agg(F.count(HOURS).alias("disks"))
    exact = exact_quantiles(last, ["model"], HOURS).drop("n")
    exact = exact.withColumnRenamed("model", "_m")
    joined = models.join(exact, models["model"].eqNullSafe(exact["_m"]), "left")
    return joined.select("model", "disks", "min", *QUARTILE_NAMES, "max").orderBy(
        F.col("model").asc_nulls_last()
    )


def failed_disk_hours(obs: DataFrame) -> DataFrame:
    """Per model: failure readings, how many carry hours, and min, exact median and max hours."""
    failures = failure_rows(obs)
    counts = failures.groupBy("model").agg(
        F.count(F.lit(1)).alias("failures"), F.count(HOURS).alias("hours_known")
    )
    median = exact_quantiles(failures, ["model"], HOURS, [0.5], ["median_hours"]).withColumnRenamed("model", "_m")
    joined = counts.join(median, counts["model"].eqNullSafe(median["_m"]), "left")
    return joined.select(
        "model",
        "failures",
        "hours_known",
        F.col("min").alias("min_hours"),
        "median_hours",
        F.col("max").alias("max_hours"),
    ).orderBy(F.col("model").asc_nulls_last())


def failure_age_by_model(obs: DataFrame) -> DataFrame:
    """Per model: how many disks failed and the exact quartiles of their hours at first failure.

    A disk's first failure is its failure reading with the earliest date (ties
    take the largest hours); the model is that reading's model text. Picking
    it is a rank-1 window with a partial limit before the shuffle.
    """
    failures = failure_rows(obs).filter(F.col("serial_number").isNotNull() & F.col("date").isNotNull())
    first = Window.partitionBy("serial_number").orderBy(F.col("date"), F.col(HOURS).desc_nulls_last())
    firsts = failures.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1).drop("_rank")
    disks = firsts.groupBy("model").agg(F.count(F.lit(1)).alias("failed_disks"))
    exact = exact_quantiles(firsts, ["model"], HOURS).drop("n").withColumnRenamed("model", "_m")
    joined = disks.join(exact, disks["model"].eqNullSafe(exact["_m"]), "left")
    return joined.select("model", "failed_disks", "min", *QUARTILE_NAMES, "max").orderBy(
        F.col("model").asc_nulls_last()
    )



def disk_failure_survival(obs: DataFrame, band: float = BAND_HOURS) -> DataFrame:
    """Per model: the share of disks that pass each hours band without failing.

    A product-limit (Kaplan-Meier) estimate over power-on hours bands. Each
    disk with a serial number leaves observation once, among its dated
    readings: at its first failure reading (earliest date, ties to the largest
    hours) or, if it never failed, at its last reading, which censors it
    rather than counting it as a survivor of later bands. The model is that
    exit reading's model text; exits without known hours are left out. For
    each band in which a model's disks leave, ``at_risk`` counts its disks
    leaving in this band or later, ``failed`` and ``censored`` those leaving
    in it, and ``survival`` is the product of ``1 - failed / at_risk`` over
    this band and all earlier ones.

    Plan shape: one scan and one rank-1 window by disk whose order puts
    failure readings first (earliest, then largest hours) and otherwise
    follows the newest-first order, so rank 1 is the exit reading in both
    cases. Readings are shuffled by disk before they are sorted for it, so a
    task sorts one shuffle partition and not a whole file split. The
    (model, band) aggregate combines partially before its shuffle, so a hot
    model sends one row per band per partition; only that small table feeds
    the running windows by model.
    """
    dated = obs.filter(F.col("serial_number").isNotNull() & F.col("date").isNotNull())
    failed = F.col("failure") == 1
    exit_order = Window.partitionBy("serial_number").orderBy(
        F.when(failed, 0).otherwise(1),
        F.when(failed, F.col("date")).asc_nulls_last(),
        F.when(failed, F.col(HOURS)).desc_nulls_last(),
        *newest_first(),
    )
    exits = (
        dated.repartition("serial_number").withColumn("_rank", F.row_number().over(exit_order))
        .filter((F.col("_rank") == 1) & F.col(HOURS).isNotNull())
        .select("model", HOURS, F.when(failed, 1).otherwise(0).alias("_failed"))
    )
    start = (F.floor(F.col(HOURS) / band) * band).cast("double")
    bands = exits.groupBy("model", start.alias("band_start_hours")).agg(
        F.sum("_failed").alias("failed"), F.count(F.lit(1)).alias("_leaving")
    )
    later = Window.partitionBy("model").orderBy(F.col("band_start_hours").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = Window.partitionBy("model").orderBy("band_start_hours").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_risk = bands.withColumn("at_risk", F.sum("_leaving").over(later))
    factor = F.lit(1.0) - F.col("failed") / F.col("at_risk")
    steps = at_risk.withColumn("_zero", F.when(factor <= 0, 1).otherwise(0)).withColumn(
        "_log", F.when(factor > 0, F.ln(factor)).otherwise(F.lit(0.0))
    )
    survival = F.when(F.sum("_zero").over(earlier) > 0, F.lit(0.0)).otherwise(F.exp(F.sum("_log").over(earlier)))
    return steps.select(
        "model",
        "band_start_hours",
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("failed").cast("long").alias("failed"),
        (F.col("_leaving") - F.col("failed")).cast("long").alias("censored"),
        survival.alias("survival"),
    ).orderBy(F.col("model").asc_nulls_last(), "band_start_hours")

# Jobs over a folder of tables -------------------------------------------------------------


def power_on_hours_summary_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the hours summary as one CSV file and return the file's rows."""
    result = power_on_hours_summary(observations(spark, data_dir))
    return publish_csv(spark, result, schema.POWER_ON_HOURS_SUMMARY, output, "power_on_hours_summary")


def power_on_hours_summary_sql_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The SQL form of the hours summary, written as one CSV file; returns the file's rows."""
    stored = read_drive_days(spark, table_path(data_dir, "drive_days"))
    result = power_on_hours_summary_sql(spark, stored)
    return publish_csv(spark, result, schema.POWER_ON_HOURS_SUMMARY, output, "power_on_hours_summary_sql")


def power_on_hours_summary_exact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return power_on_hours_summary_exact(observations(spark, data_dir))


def latest_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_observation(observations(spark, data_dir))


def number_observations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_observations(observations(spark, data_dir))


def failed_disk_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_disk_hours(failure_observations(spark, data_dir))


def power_on_hours_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return power_on_hours_histogram(observations(spark, data_dir))


def last_flag_cohorts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_flag_cohorts(observations(spark, data_dir))


def power_on_hours_by_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return power_on_hours_by_model(observations(spark, data_dir))


def failure_age_by_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_age_by_model(failure_observations(spark, data_dir))


def disk_failure_survival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return disk_failure_survival(observations(spark, data_dir))


def power_on_hours_by_model_exact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return power_on_hours_by_model_exact(observations(spark, data_dir))
