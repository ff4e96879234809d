"""Runs and gaps of calendar days per key (gaps-and-islands).

Both operators work on one row per (key, day) - already aggregated input -
so a key's window holds at most one row per day of the time span, however
many readings the key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(
    days: DataFrame, keys: Sequence[str], day: str, aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Maximal runs of consecutive days per key.

    ``days`` has one row per (key, day). Within a run, day minus its position
    is constant, which labels the run without comparing neighbours.
    Returns the keys, ``run_start``, ``run_end``, ``days`` and any extra
    aggregates over the run's rows.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    labelled = days.withColumn("_run", F.date_sub(F.col(day), F.row_number().over(w)))
    extra = [c.alias(n) for n, c in (aggs or {}).items()]
    return labelled.groupBy(*keys, "_run").agg(
        F.min(day).alias("run_start"),
        F.max(day).alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        *extra,
    ).drop("_run")


def day_gaps(days: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Maximal runs of missing days strictly between a key's first and last day.

    ``days`` has one row per (key, day). Returns the keys, ``gap_start``,
    ``gap_end`` and ``missing_days``.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    nxt = days.select(*keys, F.col(day).alias("_day"), F.lead(day).over(w).alias("_next"))
    return nxt.filter(F.datediff("_next", "_day") > 1).select(
        *keys,
        F.date_add("_day", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "_day") - 1).alias("missing_days"),
    )
