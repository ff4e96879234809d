"""Normalization of the stored history and typing of landing text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from fleetstats.sources.curated import normalize_observations
from tests.helpers import WRAPPED_SCHEMA


def test_reading_time_needs_full_shape_and_real_time(spark):
    texts = [
        "2023-04-05T00:00:00.000000",
        "2023-04-05T13:14:15.5",
        "2023-04-05T00:00:00",
        "2023-04-05",
        "2023",
        "2023-02-30T00:00:00.000000",
        "31/04/2023",
        "not-a-date",
        None,
    ]
    rows = [(t, "S", "M", (0, None), (1000, None), (1.0, None)) for t in texts]
    got = [r.date for r in normalize_observations(spark.createDataFrame(rows, WRAPPED_SCHEMA)).collect()]
    assert got == [
        dt.datetime(2023, 4, 5),
        dt.datetime(2023, 4, 5, 13, 14, 15, 500000),
        None, None, None, None, None, None, None,
    ]


def test_member0_only_and_nan_hours(spark):
    rows = [
        ("2023-04-05T00:00:00.000000", "S1", "M ", (1, "NA"), (1001, None), (float("nan"), None)),
        ("2023-04-05T00:00:00.000000", "S2", "m", (None, "1"), (None, "V-1043"), (None, "?")),
        ("2023-04-05T00:00:00.000000", None, None, None, None, None),
        ("2023-04-05T00:00:00.000000", "S3", "M", (3_000_000_000, None), (7, None), (-0.0, None)),
    ]
    got = normalize_observations(spark.createDataFrame(rows, WRAPPED_SCHEMA)).collect()
    assert [(r.serial_number, r.model, r.failure, r.vault_id, r.s9_power_on_hours) for r in got] == [
        ("S1", "M ", 1, 1001, None),
        ("S2", "m", None, None, None),
        (None, None, None, None, None),
        ("S3", "M", None, 7, -0.0),
    ]


def test_wrapped_flat_and_csv_layouts_give_the_same_rows(spark):
    from fleetstats.session import work_folder
    from fleetstats.sources.landing import read_raw_csv

    logical = [
        ("2023-04-05T00:00:00.000000", "S1", "M A", 1, 1001, 12.0),
        ("2023-04-06T00:00:00.000000", "S2", "MB ", 0, None, None),
        (None, None, None, None, 1002, 3.5),
    ]
    wrapped_rows = [(d, s, m, None if f is None else (f, None), None if v is None else (v, None),
                     None if h is None else (h, None)) for d, s, m, f, v, h in logical]
    from_wrapped = normalize_observations(spark.createDataFrame(wrapped_rows, WRAPPED_SCHEMA))
    flat = spark.createDataFrame(logical, "date string, serial_number string, model string, failure long, "
                                          "vault_id long, s9_power_on_hours double")
    from_flat = normalize_observations(flat)
    # The same rows as a raw CSV file with extra columns between the report fields.
    folder = work_folder(spark, "raw_csv")
    text = flat.select(
        F.lit("x").alias("capacity_bytes"), "date", "serial_number", F.lit("dc1").alias("datacenter"), "model",
        F.col("failure").cast("string").alias("failure"), F.col("vault_id").cast("string").alias("vault_id"),
        F.col("s9_power_on_hours").cast("string").alias("s9_power_on_hours"),
    )
    text.coalesce(1).write.option("header", "true").option("ignoreTrailingWhiteSpace", "false").csv(folder)
    from_csv = normalize_observations(read_raw_csv(spark, folder))
    expected = sorted(map(tuple, from_wrapped.collect()), key=str)
    assert sorted(map(tuple, from_flat.collect()), key=str) == expected
    assert sorted(map(tuple, from_csv.collect()), key=str) == expected


def test_reading_times_do_not_depend_on_the_session_zone(spark):
    from fleetstats.functions.dates import reading_time_text
    from fleetstats.functions.ordering import newest_first_key

    # Clocks in this zone jumped from 00:00 to 01:00 on 2023-09-03.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        texts = ["2023-09-03T00:30:00.25", "2023-09-03T01:30:00.000001", "1969-12-31T23:59:59.999999"]
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(
            F.col("t").cast("timestamp_ntz").alias("date"),
            F.lit(None).cast("int").alias("failure"),
            F.lit(None).cast("double").alias("s9_power_on_hours"),
            F.lit(None).cast("string").alias("model"),
            F.lit(None).cast("int").alias("vault_id"),
        )
        got = df.select(reading_time_text(F.col("date")).alias("text"), newest_first_key().alias("k")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.text for r in got] == ["2023-09-03T00:30:00.250000", "2023-09-03T01:30:00.000001", "1969-12-31T23:59:59.999999"]
    epoch_micros = [-(r.k.k1) for r in got]
    expected = [
        int((dt.datetime.fromisoformat(t) - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)) for t in texts
    ]
    assert epoch_micros == expected
