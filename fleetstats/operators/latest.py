"""Each disk's newest reading, and the newest-first numbering of all readings.

``latest_observation`` filters ``row_number() = 1`` over the newest-first
order. Spark plans this as a partial ``WindowGroupLimit`` before the shuffle
and a final one after it, so each input partition sends at most one
candidate per disk: even a disk key holding a third of all rows (NULL
serials are one disk) moves one row per partition. (Streaming jobs, which
cannot use row windows, take the same reading with a ``min`` aggregate over
``newest_first_key``.)

``number_observations`` needs every row's position. A real disk has about one
reading a day, but all readings without a serial count as one disk; its rows
are numbered in pieces by day, flag and hours, see ``fleetstats.operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.functions.ordering import newest_first, newest_first_key
from fleetstats.operators.ordered import RUNNING, running_total

DISK = "serial_number"


def latest_observation(obs: DataFrame, key: str = DISK) -> DataFrame:
    """One row per disk: its first reading in newest-first order (NULL disks are one disk)."""
    w = Window.partitionBy(key).orderBy(*newest_first())
    return obs.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


# Width in hours of the pieces in which readings without a serial are numbered.
HOURS_BAND = 1000


def number_observations(obs: DataFrame) -> DataFrame:
    """Every reading with ``rank``: its 1-based position among its disk's readings, newest first."""
    key = newest_first_key()
    order = [key.getField(f"k{i}") for i in range(10)]
    pieces = [*order[:5], F.floor(order[5] / HOURS_BAND)]
    numbered = running_total(obs, [DISK], order, bands=[F.when(F.col(DISK).isNull(), c) for c in pieces])
    return numbered.select(*obs.columns, F.col(RUNNING).cast("int").alias("rank"))
