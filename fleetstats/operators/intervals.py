"""Join rows whose periods of days overlap, by cutting time into bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overlapping(
    left: DataFrame, right: DataFrame, key: str, left_days: tuple[str, str], right_days: tuple[str, str], width: int
) -> DataFrame:
    """Pairs of rows with the same ``key`` whose periods (first and last day, both included) share a day.

    Both sides are copied into every bin of ``width`` days that they touch and joined on key and bin, so
    only rows near each other in time meet. A pair that shares several bins counts in the first. The columns
    of both sides must differ but for ``key``.
    """
    bin_of = lambda day: F.floor(F.unix_date(day) / width)
    bins = lambda days: F.explode(F.sequence(bin_of(F.col(days[0])), bin_of(F.col(days[1])))).alias("_bin")
    both = left.select("*", bins(left_days)).join(right.select("*", bins(right_days)), [key, "_bin"])
    start: Column = F.greatest(left_days[0], right_days[0])
    end: Column = F.least(left_days[1], right_days[1])
    return both.where((start <= end) & (F.col("_bin") == bin_of(start))).drop("_bin")
