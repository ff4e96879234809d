"""Which disk models and which vaults fail most.

Models are compared by exact text: a trailing space or another case makes a
different model (``fleetstats.plans.disks.model_name_variants`` finds such
spellings). Rankings break ties by key ascending with NULL last, so the
top-ten cut is deterministic.

Plan shape: every ranking is one hash aggregate with a partial step (a hot
model or vault is combined map-side), then ``orderBy(...).limit(k)``, which
Spark runs as a per-partition top-k (``TakeOrderedAndProject``) instead of a
full sort. Sets of models per vault are bounded by the number of models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats import schema
from fleetstats.functions.lists import join_models, render_model_list
from fleetstats.operators.failures import count_failures, failure_rows
from fleetstats.plans.common import load_sql, publish_csv, sql_over_view
from fleetstats.session import table_path
from fleetstats.sources.curated import failure_observations, observations, read_drive_days

# Length of the published top lists.
TOP_K = 10


def sorted_models(models) -> F.Column:
    """Distinct non-NULL model texts of a group, ascending by code point."""
    return F.array_sort(F.collect_set(models))


def sum_by_model(obs: DataFrame) -> DataFrame:
    """Sum of the failure flag per exact model text (NULL when every flag is NULL)."""
    return obs.groupBy("model").agg(F.sum("failure").cast("long").alias("failures_count"))


def top_models(obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` models with the highest summed failure flag."""
    return (
        sum_by_model(obs)
        .orderBy(F.col("failures_count").desc_nulls_last(), F.col("model").asc_nulls_last())
        .limit(k)
    )


def top_failed_models(obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` models with most failure rows; models that never failed cannot appear."""
    return (
        count_failures(failure_rows(obs), ["model"])
        .orderBy(F.col("failure_count").desc(), F.col("model").asc_nulls_last())
        .limit(k)
    )


def failures_by_vault(obs: DataFrame) -> DataFrame:
    """Failure rows per vault (NULL vault is a vault of its own)."""
    return count_failures(failure_rows(obs), ["vault_id"]).orderBy(F.col("vault_id").asc_nulls_last())


def distinct_models_by_vault(obs: DataFrame) -> DataFrame:
    """Per vault with a failure: the distinct models of its failure rows."""
    return (
        failure_rows(obs)
        .groupBy("vault_id")
        .agg(sorted_models("model").alias("models"))
        .orderBy(F.col("vault_id").asc_nulls_last())
    )


def failures_by_vault_model(obs: DataFrame) -> DataFrame:
    """Failure rows per (vault, model) pair."""
    return count_failures(failure_rows(obs), ["vault_id", "model"])


def top_vaults(obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` vaults with most failure rows, with their failed models joined by commas."""
    return (
        failure_rows(obs)
        .groupBy("vault_id")
        .agg(
            F.count(F.lit(1)).alias("total_failures"),
            join_models(sorted_models("model")).alias("unique_models"),
        )
        .orderBy(F.col("total_failures").desc(), F.col("vault_id").asc_nulls_last())
        .limit(k)
    )


def top_vault_models_lookup(obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank vaults first, then look up the failed models of the ``k`` winners only.

    The winners table has at most ``k`` rows, so it is broadcast; the model
    sets are then collected for those vaults alone.
    """
    failures = failure_rows(obs)
    winners = (
        count_failures(failures, ["vault_id"])
        .orderBy(F.col("failure_count").desc(), F.col("vault_id").asc_nulls_last())
        .limit(k)
        .withColumnRenamed("vault_id", "_winner")
    )
    picked = failures.join(F.broadcast(winners), F.col("vault_id").eqNullSafe(F.col("_winner")), "inner")
    return (
        picked.groupBy("vault_id")
        .agg(F.first("failure_count").alias("failure_count"), sorted_models("model").alias("models"))
        .orderBy(F.col("failure_count").desc(), F.col("vault_id").asc_nulls_last())
    )


def top_vault_models_text(obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` vaults with most failure rows, with their failed models as one readable text."""
    return top_vault_models_lookup(obs, k).withColumn("models", render_model_list(F.col("models")))


def top_models_per_vault(obs: DataFrame, k: int = 3) -> DataFrame:
    """Per vault, the ``k`` models with most failure rows, ranked 1..k.

    The window runs over the (vault, model) counts, at most one row per model
    per vault, and Spark applies the rank limit before its shuffle.
    """
    counts = count_failures(failure_rows(obs), ["vault_id", "model"])
    w = Window.partitionBy("vault_id").orderBy(F.col("failure_count").desc(), F.col("model").asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("vault_id", "rank", "model", "failure_count")
    )


def vault_model_mix(obs: DataFrame) -> DataFrame:
    """Per vault: distinct disks, distinct models, the model with most disks and its share."""
    in_vault = obs.filter(F.col("vault_id").isNotNull())
    # Distinct (vault, model, disk) triples: a partial hash aggregate, so repeated readings
    # of a disk collapse before the shuffle.
    triples = in_vault.select("vault_id", "model", "serial_number").distinct()
    # Unknown models rank last instead of being filtered out, so both uses of the triples share one shuffle.
    known = F.when(F.col("model").isNotNull(), F.count("serial_number"))
    per_model = triples.groupBy("vault_id", "model").agg(known.alias("_disks"))
    # One row per model of a vault: the window is bounded by the number of models.
    by_vault = Window.partitionBy("vault_id")
    ranked = per_model.withColumn(
        "_rank", F.row_number().over(by_vault.orderBy(F.col("_disks").desc_nulls_last(), F.col("model")))
    ).withColumn("models", F.count("model").over(by_vault))
    main = ranked.filter(F.col("_rank") == 1).select(
        F.col("vault_id").alias("_v"), "models", F.col("model").alias("main_model"), "_disks"
    )
    disks = triples.groupBy("vault_id").agg(F.countDistinct("serial_number").alias("disks"))
    return disks.join(main, F.col("vault_id") == F.col("_v"), "left").select(
        "vault_id",
        "disks",
        F.coalesce("models", F.lit(0)).cast("long").alias("models"),
        "main_model",
        F.try_divide(F.col("_disks"), F.col("disks")).cast("double").alias("main_share"),
    )


def top_models_sql(spark: SparkSession, stored: DataFrame) -> DataFrame:
    return sql_over_view(spark, stored, "drive_days", load_sql("top_models"))


def top_vaults_sql(spark: SparkSession, stored: DataFrame) -> DataFrame:
    return sql_over_view(spark, stored, "drive_days", load_sql("top_vaults"))


# Jobs over a folder of tables -------------------------------------------------------------


def top_models_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the top models as CSV and return the written rows."""
    result = top_models(observations(spark, data_dir))
    return publish_csv(spark, result, schema.TOP_MODELS, output, "top_models", single_file=False)


def top_models_sql_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    stored = read_drive_days(spark, table_path(data_dir, "drive_days"))
    return publish_csv(
        spark, top_models_sql(spark, stored), schema.TOP_MODELS, output, "top_models_sql", single_file=False
    )


def top_vaults_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the top vaults as CSV (model lists quoted) and return the written rows."""
    result = top_vaults(failure_observations(spark, data_dir))
    return publish_csv(spark, result, schema.TOP_VAULTS, output, "top_vaults", single_file=False)


def top_vaults_sql_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    stored = read_drive_days(spark, table_path(data_dir, "drive_days"))
    return publish_csv(
        spark, top_vaults_sql(spark, stored), schema.TOP_VAULTS, output, "top_vaults_sql", single_file=False
    )


def sum_by_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sum_by_model(observations(spark, data_dir))


def top_failed_models_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_failed_models(failure_observations(spark, data_dir))


def failures_by_vault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures_by_vault(failure_observations(spark, data_dir))


def distinct_models_by_vault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_models_by_vault(failure_observations(spark, data_dir))


def failures_by_vault_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures_by_vault_model(failure_observations(spark, data_dir))


def top_vault_models_lookup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_vault_models_lookup(failure_observations(spark, data_dir))


def top_models_per_vault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_models_per_vault(failure_observations(spark, data_dir))


def vault_model_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return vault_model_mix(observations(spark, data_dir))


def failure_rate(obs: DataFrame, key: str) -> DataFrame:
    """Annualized failure rate per ``key``: failed disk-days over observed disk-days, x 365 x 100.

    Disk-days are distinct (disk, calendar day) pairs, so repeated or tied
    readings count once; a pair fails when any of its rows has failure 1.
    """
    pairs = (
        obs.filter(F.col("serial_number").isNotNull() & F.col("date").isNotNull())
        .groupBy(key, "serial_number", F.to_date("date").alias("day"))
        .agg(F.max((F.col("failure") == 1).cast("int")).alias("_failed"))
    )
    return (
        pairs.groupBy(key)
        .agg(F.count(F.lit(1)).alias("drive_days"), F.sum(F.coalesce("_failed", F.lit(0))).cast("long").alias("failures"))
        .withColumn("annualized_failure_rate", F.col("failures") / F.col("drive_days") * 365.0 * 100.0)
        .orderBy(F.col(key).asc_nulls_last())
    )


def model_failure_rate(obs: DataFrame) -> DataFrame:
    """Annualized failure rate per exact model text."""
    return failure_rate(obs, "model")


def vault_failure_rate(obs: DataFrame) -> DataFrame:
    """Annualized failure rate per vault: a vault failing above the fleet rate points at its environment."""
    return failure_rate(obs, "vault_id")


def daily_failure_rate(obs: DataFrame) -> DataFrame:
    """Fleet-wide annualized failure rate per calendar day, over distinct disk-days."""
    pairs = (
        obs.filter(F.col("serial_number").isNotNull() & F.col("date").isNotNull())
        .groupBy(F.to_date("date").alias("day"), "serial_number")
        .agg(F.max((F.col("failure") == 1).cast("int")).alias("_failed"))
    )
    return (
        pairs.groupBy("day")
        .agg(F.count(F.lit(1)).alias("drive_days"), F.sum(F.coalesce("_failed", F.lit(0))).cast("long").alias("failures"))
        .withColumn("annualized_failure_rate", F.col("failures") / F.col("drive_days") * 365.0 * 100.0)
        .orderBy("day")
    )


def model_failure_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_failure_rate(observations(spark, data_dir))


def daily_failure_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_failure_rate(observations(spark, data_dir))


def vault_failure_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return vault_failure_rate(observations(spark, data_dir))


def render_model_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_vault_models_text(failure_observations(spark, data_dir))
