"""The fleet as it stands: silent disks, placements over time, disks to replace, capacity by place.

A disk's newest line or reading is taken with one ``max`` or ``min`` aggregate per disk,
so lines combine before the shuffle. Later steps work on one row per disk, or per disk and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.functions.dates import parse_reading_time, reading_day
from fleetstats.functions.ordering import newest_first_key
from fleetstats.functions.text import WHITE_SPACE, empty_to_null, parse_int_text, trimmed_text
from fleetstats.operators.latest import latest_observation
from fleetstats.plans.landing import merge_drops_into_history, typed_landing
from fleetstats.session import table_path
from fleetstats.sources.curated import observations
from fleetstats.sources.landing import read_drive_log

# Counters above zero at a disk's newest line, and the reason each gives to replace it.
BAD_SECTOR_COUNTERS = {
    "reallocated": "s5_reallocated_sector_count",
    "uncorrectable": "s187_reported_uncorrectable_errors",
    "pending": "s197_current_pending_sector",
}
# Counters whose next-day failure risk is measured.
FAILURE_SIGNS = [
    "s5_reallocated_sector_count",
    "s187_reported_uncorrectable_errors",
    "s188_command_timeout",
    "s197_current_pending_sector",
]
PLACE = ["datacenter", "cluster_id", "vault_id"]


def _disk() -> Column:
    """The serial number without surrounding white space; NULL if nothing is left."""
    return trimmed_text(F.col("serial_number"))


def vanished_disks(merged: DataFrame) -> DataFrame:
    """Disks that never reported a failure and are silent on the newest day of a merged history."""
    rows = merged.withColumn("serial_number", _disk()).where("serial_number is not null and date is not null")
    last = F.min(F.struct(newest_first_key().alias("k"), "model", "vault_id"))
    disks = rows.groupBy("serial_number").agg(
        F.to_date(F.max("date")).alias("last_day"),
        F.coalesce(F.max(F.col("failure") == 1), F.lit(False)).alias("failed"),
        last.alias("last"),
    )
    newest = disks.agg(F.max("last_day").alias("newest"))  # a single row
    silent = disks.where(~F.col("failed")).join(F.broadcast(newest), F.col("last_day") < F.col("newest"))
    days = F.datediff("newest", "last_day").alias("silent_days")
    return silent.select("serial_number", "last.model", "last.vault_id", "last_day", days)


def disk_vault_days(obs: DataFrame) -> DataFrame:
    """The vault that held each disk on each day with a reading: that of the day's newest reading."""
    known = obs.where("serial_number is not null and date is not null and vault_id is not null")
    # One shuffle serves the days and whatever follows by disk; no task sorts the readings of a whole file split.
    return known.repartition("serial_number").groupBy("serial_number", reading_day(F.col("date")).alias("day")).agg(
        F.min(F.struct(newest_first_key().alias("k"), "vault_id"))["vault_id"].alias("vault_id")
    )


def placements(daily: DataFrame) -> DataFrame:
    """Periods of disks in vaults from ``disk_vault_days``; ``last_day`` is the disk's last one there is a vault for."""
    by_day, by_start = (Window.partitionBy("serial_number").orderBy(c) for c in ("day", "valid_from"))
    before = F.lag("vault_id").over(by_day)
    last_day = F.max("day").over(Window.partitionBy("serial_number"))
    starts = daily.select("*", (~before.eqNullSafe(F.col("vault_id"))).alias("moved"), last_day.alias("last_day")).where("moved")
    periods = starts.select("serial_number", "vault_id", F.col("day").alias("valid_from"), "last_day")
    return periods.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_start), 1))


def disk_placement_periods(obs: DataFrame) -> DataFrame:
    """From when to when each vault held each disk; the last period is open (``valid_to`` NULL)."""
    return placements(disk_vault_days(obs)).select("serial_number", "vault_id", "valid_from", "valid_to")


def newest_lines(lines: DataFrame) -> DataFrame:
    """Each disk's newest landing line (all fields, typed flag, vault and time) and its largest known capacity."""
    typed = lines.withColumns(
        {
            "serial_number": _disk(),
            "date": parse_reading_time(F.col("date")),
            "failure": parse_int_text(F.col("failure")),
            "vault_id": parse_int_text(F.col("vault_id")),
            "capacity_bytes": parse_int_text(F.col("capacity_bytes"), "bigint"),
        }
    ).where("serial_number is not null and date is not null")
    fields = ["failure", "vault_id", "datacenter", "cluster_id", "pod_id", "pod_slot_num", *BAD_SECTOR_COUNTERS.values()]
    newest = F.max(F.struct("date", "arrived_at", "drop_file", "line_no", *fields)).alias("line")
    capacity = F.max(F.when(F.col("capacity_bytes") > 0, F.col("capacity_bytes"))).alias("capacity_bytes")
    return typed.groupBy("serial_number").agg(newest, capacity).select("serial_number", "line.*", "capacity_bytes")


def replacement_worklist(lines: DataFrame) -> DataFrame:
    """Disks that are failed or have bad sectors at their newest landing line, with the reasons and the place."""
    above_zero = lambda c: parse_int_text(F.col(c), "decimal(38,0)") > 0
    reasons = F.array(
        F.when(F.col("failure") == 1, F.lit("failed")),
        *[F.when(above_zero(c), F.lit(reason)) for reason, c in BAD_SECTOR_COUNTERS.items()],
    )
    text = lambda c: empty_to_null(F.col(c)).alias(c)
    return (
        newest_lines(lines)
        .select(
            "serial_number", reading_day(F.col("date")).alias("day"), F.array_compact(reasons).alias("reasons"),
            text("datacenter"), text("cluster_id"), "vault_id", text("pod_id"), text("pod_slot_num"),
        )
        .where(F.size("reasons") > 0)
    )


def fleet_capacity_rollup(lines: DataFrame) -> DataFrame:
    """Disks, failed disks and capacity of the fleet and of each datacenter, cluster and vault."""
    disks = newest_lines(lines).withColumns({c: empty_to_null(F.col(c)) for c in PLACE[:2]})
    level = F.element_at(
        F.create_map(*[F.lit(x) for x in (0, "vault", 1, "cluster", 3, "datacenter", 7, "fleet")]), F.col("grouping").cast("int")
    )
    totals = disks.rollup(*PLACE).agg(
        F.grouping_id().alias("grouping"),
        F.count(F.lit(1)).alias("disks"),
        F.count(F.when(F.col("failure") == 1, 1)).alias("failed_disks"),
        F.coalesce(F.sum("capacity_bytes"), F.lit(0)).cast("long").alias("capacity_bytes"),
    )
    return totals.select(level.alias("level"), *PLACE, "disks", "failed_disks", "capacity_bytes")


def counter_days(lines: DataFrame) -> DataFrame:
    """One row per disk and day: whether it failed and the largest value of each of ``FAILURE_SIGNS``, NULL if unknown."""
    typed = lines.select(
        _disk().alias("disk"),
        reading_day(parse_reading_time(F.col("date"))).alias("day"),
        (parse_int_text(F.col("failure")) == 1).alias("failed"),
        *[parse_int_text(F.col(c), "decimal(38,0)").alias(c) for c in FAILURE_SIGNS],
    ).where("disk is not null and day is not null")
    return typed.groupBy("disk", "day").agg(
        F.coalesce(F.max("failed"), F.lit(False)).alias("failed"), *[F.max(c).alias(c) for c in FAILURE_SIGNS]
    )


def days_before(days: DataFrame) -> DataFrame:
    """The days without a failure whose next day is known too, with ``fails``: whether the disk fails then."""
    following = F.lead(F.struct("day", "failed")).over(Window.partitionBy("disk").orderBy("day"))
    watched = days.withColumn("next", following).where(~F.col("failed") & (F.datediff("next.day", "day") == 1))
    return watched.select("disk", "day", *FAILURE_SIGNS, F.col("next.failed").alias("fails"))


def smart_failure_signs(lines: DataFrame) -> DataFrame:
    """Per error counter: how much likelier a working disk fails the next day when the counter is above zero."""
    watched = days_before(counter_days(lines))
    signs = F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("value")) for c in FAILURE_SIGNS]))
    count = lambda on: F.count(F.when(on, 1))
    raised, fails = F.col("value") > 0, F.col("fails")
    counts = (
        watched.select(signs.alias("s"), "fails")
        .select("s.counter", "s.value", "fails")
        .groupBy("counter")
        .agg(
            count(raised).alias("raised_days"),
            count(raised & fails).alias("raised_failures"),
            count(~raised).alias("clear_days"),
            count(~raised & fails).alias("clear_failures"),
        )
    )
    share = lambda kind: F.try_divide(F.col(f"{kind}_failures"), F.col(f"{kind}_days"))
    return counts.withColumn("relative_risk", F.try_divide(share("raised"), share("clear")))


def _poisson_quantile(mean: Column, probability: float) -> Column:
    """Smallest k with P(X <= k) >= probability for X ~ Poisson(mean); 0 for mean 0."""
    start = F.struct((-mean).alias("log_term"), F.exp(-mean).alias("below"), (F.exp(-mean) < probability).cast("long").alias("k"))

    def step(acc: Column, i: Column) -> Column:
        log_term = acc["log_term"] + F.ln(mean) - F.ln(i)
        below = acc["below"] + F.exp(log_term)
        return F.struct(
            log_term.alias("log_term"), below.alias("below"), (acc["k"] + (below < probability).cast("long")).alias("k")
        )

    most = F.ceil(mean + 10 * F.sqrt(mean) + 10).cast("long")
    found = F.aggregate(F.sequence(F.lit(1).cast("long"), most), start, step, lambda acc: acc["k"])
    return F.when(mean > 0, found).otherwise(F.lit(0).cast("long"))


def spare_disk_demand(obs: DataFrame, days: int = 30, probability: float = 0.95) -> DataFrame:
    """Spare disks per model that cover the failures of the next ``days`` with the given probability."""
    known = obs.where("serial_number is not null and date is not null").withColumn(
        "kind", F.lower(F.trim("model", F.lit(WHITE_SPACE)))
    )
    rates = (
        known.groupBy("kind", "serial_number", reading_day(F.col("date")).alias("day"))
        .agg(F.coalesce(F.max((F.col("failure") == 1).cast("int")), F.lit(0)).alias("failed"))
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("disk_days"), F.sum("failed").alias("failures"))
    )
    in_service = latest_observation(known).where("failure is null or failure <> 1")
    disks = in_service.groupBy(F.col("kind").alias("model")).agg(F.count(F.lit(1)).alias("disks"))
    expected = days * F.col("disks") * F.col("failures") / F.col("disk_days")
    return (
        disks.join(rates, F.col("model").eqNullSafe(F.col("kind")))
        .select("model", "disks", expected.cast("double").alias("expected_failures"))
        .withColumn("spares", _poisson_quantile(F.col("expected_failures"), probability))
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_drive_log(spark, table_path(data_dir, "drive_log_raw"))


def vanished_disks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    history = observations(spark, data_dir)
    return vanished_disks(merge_drops_into_history(history, typed_landing(_lines(spark, data_dir))))


def disk_placement_periods_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return disk_placement_periods(observations(spark, data_dir))


def replacement_worklist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return replacement_worklist(_lines(spark, data_dir))


def fleet_capacity_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_capacity_rollup(_lines(spark, data_dir))


def smart_failure_signs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return smart_failure_signs(_lines(spark, data_dir))


def spare_disk_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return spare_disk_demand(observations(spark, data_dir))
