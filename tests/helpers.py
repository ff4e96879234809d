"""Small helpers: hand-made wrapped history rows and order-insensitive comparison."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import types as T

WRAPPED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("serial_number", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("failure", T.StructType([T.StructField("member0", T.LongType()), T.StructField("member1", T.StringType())])),
        T.StructField("vault_id", T.StructType([T.StructField("member0", T.LongType()), T.StructField("member1", T.StringType())])),
        T.StructField(
            "s9_power_on_hours",
            T.StructType([T.StructField("member0", T.DoubleType()), T.StructField("member1", T.StringType())]),
        ),
    ]
)


def wrapped(spark, rows):
    """History rows in the stored layout from (date, serial, model, failure, vault, hours) tuples."""
    def w(v):
        return None if v is None else (v, None)

    data = [(d, s, m, w(f), w(v), w(h)) for d, s, m, f, v, h in rows]
    return spark.createDataFrame(data, WRAPPED_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_set(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))
