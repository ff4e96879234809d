"""The curated observation history and its normalization to canonical rows.

The curated table holds one reading per disk per day. Its numeric fields may
be wrapped the way a multi-type union lands in Parquet: the value sits in
``member0`` and ``member1`` keeps stray text that never parsed. Every report
reads the canonical form produced here:

========================  =================  ==========================================
column                    type               rule
========================  =================  ==========================================
date                      timestamp_ntz      full reading-time text only, else NULL
serial_number, model      string             copied unchanged
failure, vault_id         int                ``member0`` (or the flat value) as int
s9_power_on_hours         double             ``member0`` (or the flat value); NaN is NULL
========================  =================  ==========================================

Normalization is a pure projection: one output row per input row, so Catalyst
keeps pushing filters and pruning nested fields into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstats.functions.dates import parse_reading_time
from fleetstats.functions.text import parse_decimal_text, parse_int_text
from fleetstats.session import table_path

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("serial_number", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("failure", T.IntegerType()),
        T.StructField("vault_id", T.IntegerType()),
        T.StructField("s9_power_on_hours", T.DoubleType()),
    ]
)

REPORT_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]


def read_drive_days(spark: SparkSession, path: str) -> DataFrame:
    """The curated history as stored (wrapped or flat Parquet)."""
    return spark.read.parquet(path)


def _value(df: DataFrame, name: str) -> tuple[Column, T.DataType]:
    field = df.schema[name]
    if isinstance(field.dataType, T.StructType):
        inner = field.dataType["member0"].dataType
        return F.col(name).getField("member0"), inner
    return F.col(name), field.dataType


def _as_int(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return parse_int_text(value)
    return value.try_cast("int")


def _as_double(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return parse_decimal_text(value)
    v = value.try_cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def _as_time(df: DataFrame) -> Column:
    dtype = df.schema["date"].dataType
    if isinstance(dtype, T.StringType):
        return parse_reading_time(F.col("date"))
    return F.col("date").cast("timestamp_ntz")


def normalize_observations(df: DataFrame) -> DataFrame:
    """Canonical observation rows from the wrapped, flat or text layout of the history."""
    missing = [c for c in REPORT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"observation table lacks columns {missing}")
    failure, failure_t = _value(df, "failure")
    vault, vault_t = _value(df, "vault_id")
    hours, hours_t = _value(df, "s9_power_on_hours")
    return df.select(
        _as_time(df).alias("date"),
        F.col("serial_number").cast("string").alias("serial_number"),
        F.col("model").cast("string").alias("model"),
        _as_int(failure, failure_t).alias("failure"),
        _as_int(vault, vault_t).alias("vault_id"),
        _as_double(hours, hours_t).alias("s9_power_on_hours"),
    )


def failure_filter(df: DataFrame) -> Column:
    """Predicate ``failure = 1`` on the stored layout, so Parquet receives it as a pushed filter.

    On the wrapped layout the int cast of ``member0`` equals 1 exactly when
    ``member0`` itself equals 1, so the predicate can test the stored field.
    """
    value, dtype = _value(df, "failure")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return value == 1
    return _as_int(value, dtype) == 1


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical observations of the ``drive_days`` table in a folder of tables."""
    return normalize_observations(read_drive_days(spark, table_path(data_dir, "drive_days")))


def failure_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical observations with failure 1, filtered at the scan."""
    raw = read_drive_days(spark, table_path(data_dir, "drive_days"))
    return normalize_observations(raw.filter(failure_filter(raw)))
