"""For rows at a point in time, the newest row of another table from before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_before(points: DataFrame, rows: DataFrame, key: str, moment: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each distinct (``key``, ``moment``) of ``points`` with ``found``, the newest of ``rows`` from an earlier moment.

    ``found`` has the earlier moment, ``order`` and ``values``; it is NULL where nothing is
    earlier. Of the rows at one moment the last in ``order`` counts, and a ``max`` picks it before
    any shuffle. So however many rows a key has, its window gets one per moment, which
    for days is bounded by the time span.
    """
    newest = rows.groupBy(key, moment).agg(F.max(F.struct(moment, *order, *values)).alias("found"))
    asked = points.select(key, moment, F.lit(True).alias("asked"))
    both = asked.unionByName(newest, allowMissingColumns=True).groupBy(key, moment).agg(
        F.max("asked").alias("asked"), F.max("found").alias("found")
    )
    earlier = Window.partitionBy(key).orderBy(moment).rowsBetween(Window.unboundedPreceding, -1)
    return both.withColumn("found", F.last("found", ignorenulls=True).over(earlier)).where("asked").drop("asked")
