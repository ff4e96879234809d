"""Failure readings and their counts per day, vault and model.

A failure reading is a canonical observation whose ``failure`` is 1; NULL and
other values are not failures. Counts are of rows, so a repeated reading
counts each time and disks are not deduplicated. A NULL grouping value forms
its own group. Every count here is a hash aggregate with a partial
(map-side) step, so a hot vault or model is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.functions.dates import reading_day


def failure_rows(obs: DataFrame) -> DataFrame:
    """Readings whose failure flag is 1."""
    return obs.filter(F.col("failure") == 1)


def dated_failures(obs: DataFrame) -> DataFrame:
    """Failure readings with a known date and their calendar ``day``."""
    return (
        failure_rows(obs)
        .filter(F.col("date").isNotNull())
        .withColumn("day", reading_day(F.col("date")))
    )


def count_failures(obs: DataFrame, keys: Sequence[str], name: str = "failure_count") -> DataFrame:
    """Number of failure rows per key, over readings that already carry the keys."""
    return obs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_day_vault(obs: DataFrame) -> DataFrame:
    """Failure rows per (calendar day, vault); only pairs with at least one failure appear."""
    return count_failures(dated_failures(obs), ["day", "vault_id"])


def keep_counts(counts: DataFrame, allowed: Sequence[int] = (2, 3, 4)) -> DataFrame:
    """Keep groups whose count is one of ``allowed``."""
    return counts.filter(F.col("failure_count").isin(*allowed))
