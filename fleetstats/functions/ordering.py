"""The newest-first order of a disk's readings, as sort specs and as a struct key.

A disk's readings are ordered by date descending, then failure descending,
then power-on hours descending, then model and vault ascending, NULL last in
each. The first reading in this order is the disk's last reading.

``newest_first_key`` encodes the same order as a struct whose *minimum* is the
first reading, so "last reading per disk" becomes a plain ``min`` aggregate.
Unlike a window, an aggregate combines rows map-side before the shuffle, so a
disk key holding a large share of the rows (all NULL serials are one disk)
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBSERVATION_COLUMNS = ["date", "serial_number", "model", "failure", "vault_id", "s9_power_on_hours"]


def newest_first() -> list[Column]:
    """Sort specs putting a disk's last reading first."""
    return [
        F.col("date").desc_nulls_last(),
        F.col("failure").desc_nulls_last(),
        F.col("s9_power_on_hours").desc_nulls_last(),
        F.col("model").asc_nulls_last(),
        F.col("vault_id").asc_nulls_last(),
    ]


def _time_ordinal(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, computed from its fields.

    Converting to an instant (or formatting) goes through the session zone,
    where a daylight-saving gap maps two wall-clock times to one instant;
    the extracted day, hour, minute and second fields do not.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts) * 1_000_000
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + seconds.cast("long")
    )


def newest_first_key() -> Column:
    """Struct key whose ascending order equals ``newest_first``."""
    date, failure, hours = F.col("date"), F.col("failure"), F.col("s9_power_on_hours")
    model, vault = F.col("model"), F.col("vault_id")
    return F.struct(
        date.isNull().alias("k0"),
        (-_time_ordinal(date)).alias("k1"),
        failure.isNull().alias("k2"),
        (-failure.cast("long")).alias("k3"),
        hours.isNull().alias("k4"),
        (-hours).alias("k5"),
        model.isNull().alias("k6"),
        model.alias("k7"),
        vault.isNull().alias("k8"),
        vault.alias("k9"),
    )
