"""Fleet state and restatement reports on hand-written rows, and their laws on the test tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetstats.plans import fleet

DAY = lambda d: dt.date(2023, 5, d)


def _obs(spark, rows):
    """Rows (day of May 2023, serial, failure, vault)."""
    df = spark.createDataFrame([(f"2023-05-{d:02d} 00:00:00", s, f, v) for d, s, f, v in rows], "d string, s string, f int, v int")
    return df.selectExpr(
        "cast(d as timestamp_ntz) as date", "s as serial_number", "'M' as model", "f as failure", "v as vault_id",
        "cast(1 as double) as s9_power_on_hours",
    )


def _lines(spark, rows):
    """Landing lines (serial, day, line, failure, vault, reallocated, capacity, datacenter)."""
    names = "serial_number date line_no failure vault_id s5_reallocated_sector_count capacity_bytes datacenter".split()
    df = spark.createDataFrame(
        [(s, f"2023-05-{d:02d}T00:00:00.0", n, *rest) for s, d, n, *rest in rows],
        ", ".join(f"{n} {'long' if n == 'line_no' else 'string'}" for n in names),
    )
    empty = ["cluster_id", "pod_id", "pod_slot_num", "s187_reported_uncorrectable_errors", "s197_current_pending_sector"]
    return df.withColumns(
        {c: F.lit("") for c in empty}
        | {"model": F.lit("M"), "s9_power_on_hours": F.lit("1"), "drop_file": F.lit("f"), "arrived_at": F.lit("2023-06-01").cast("timestamp_ntz")}
    )


def test_vanished_disks(spark):
    rows = [(1, "gone", 0, 7), (3, " gone ", 0, 8), (2, "failed", 1, 7), (9, "here", 0, 7), (9, None, 0, 7), (1, " ", 0, 7)]
    got = [tuple(r) for r in fleet.vanished_disks(_obs(spark, rows)).collect()]
    assert got == [("gone", "M", 8, DAY(3), 6)]


def test_placement_periods(spark):
    rows = [(1, "A", 0, 7), (1, "A", 1, 9), (2, "A", 0, 9), (5, "A", 0, 7), (7, "A", 0, 7), (9, "A", 0, 9), (3, "B", 0, None)]
    got = sorted(map(tuple, fleet.disk_placement_periods(_obs(spark, rows)).collect()), key=lambda r: r[2])
    assert got == [("A", 9, DAY(1), DAY(4)), ("A", 7, DAY(5), DAY(8)), ("A", 9, DAY(9), None)]


def test_worklist_and_capacity(spark):
    lines = _lines(spark, [
        ("A", 1, 2, "1", "7", "0", "100", "x"), (" A", 2, 3, "0", "7", "5", "-1", "x"), ("B", 1, 4, " 1", "8", "9.5", "50", ""),
        ("C", 1, 5, "0", "8", "0", "", "x"), ("", 1, 6, "1", "8", "1", "9", "x"),
    ])
    work = {r["serial_number"]: (r["day"], r["reasons"], r["datacenter"], r["vault_id"]) for r in fleet.replacement_worklist(lines).collect()}
    assert work == {"A": (DAY(2), ["reallocated"], "x", 7), "B": (DAY(1), ["failed"], None, 8)}
    totals = {tuple(r)[:4]: tuple(r)[4:] for r in fleet.fleet_capacity_rollup(lines).collect()}
    assert totals[("fleet", None, None, None)] == (3, 1, 150)
    assert totals[("datacenter", None, None, None)] == (1, 1, 50)
    assert totals[("vault", "x", None, 7)] == (1, 0, 100)
    assert len(totals) == 1 + 2 + 2 + 3


def test_failure_signs(spark):
    counted = [("A", 1, 1, "0", "7", "3"), ("A", 2, 2, "1", "7", "3"), ("A", 3, 3, "1", "7", "3"), ("B", 1, 4, "0", "7", "2"),
               ("B", 2, 5, "0", "7", "x"), ("B", 4, 6, "1", "7", "0"), ("C", 1, 7, "0", "7", "0"), ("C", 2, 8, "1", "7", "0"),
               ("D", 1, 9, "0", "7", "-1"), ("D", 2, 10, "0", "7", "0")]
    lines = _lines(spark, [(*r, "", "") for r in counted]).withColumn("s188_command_timeout", F.lit(""))
    got = {r["counter"]: tuple(r)[1:] for r in fleet.smart_failure_signs(lines).collect()}
    assert got["s5_reallocated_sector_count"] == (2, 1, 2, 1, 1.0)
    assert got["s188_command_timeout"] == (0, 0, 0, 0, None)


def test_spare_disks(spark):
    rows = [(d, s, int(s == "F" and d == 3), 7) for d in (1, 2, 3) for s in "ABCDF"]
    got = [tuple(r) for r in fleet.spare_disk_demand(_obs(spark, rows)).collect()]
    assert got == [("m", 4, 8.0, 13)]  # P(X <= 12) = 0.936 and P(X <= 13) = 0.966 for mean 8


def test_poisson_quantile_at_the_edges(spark):
    means = [0.0, 0.01, 0.06, 1.0, 2000.0]
    got = [spark.range(1).select(fleet._poisson_quantile(F.lit(m), 0.95)).first()[0] for m in means]
    assert got == [0, 0, 1, 3, 2074]
