"""Repair of rejected landing values on hand-written lines, and its law on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from fleetstats.plans.repairs import repair_landing_lines, repair_landing_lines_job

GOOD = ("2023-05-25T00:00:00.000000", "S", "M", "0", "7", "5.5")
TIME = dt.datetime(2023, 5, 25)


def test_forms_that_are_repaired(spark):
    # Each line changes one field of a good one; the second part is the value and whether it was repaired.
    cases = [
        ("date", "2023-05-25", TIME, True), ("date", " 25/05/2023", TIME, True), ("date", "2023-05-25 01:02:03", TIME.replace(hour=1, minute=2, second=3), True),
        ("date", "2023-05-25T00:00:00.1234567", None, False), ("date", "31/04/2023", None, False), ("date", "2023", None, False), ("date", None, None, False),
        ("failure", "1.0", 1, True), ("failure", " 0.00 ", 0, True), ("failure", "2.0", None, False), ("failure", "2", None, False), ("failure", "1.5", None, False),
        ("vault_id", "1043.0", 1043, True), ("vault_id", "99999999999.0", None, False), ("vault_id", "", None, False),
        ("s9_power_on_hours", "-1", None, False), ("serial_number", "  ", None, False), ("model", None, None, False),
    ]
    names = ["date", "serial_number", "model", "failure", "vault_id", "s9_power_on_hours"]
    rows = [(k, *(text if n == field else good for n, good in zip(names, GOOD, strict=True))) for k, (field, text, *_) in enumerate(cases)]
    table = spark.createDataFrame([*rows, *rows[:3], (99, *GOOD)], f"line_no long, {', '.join(f'{n} string' for n in names)}")
    found = {r["line_no"]: r for r in repair_landing_lines(table.selectExpr("'f' as drop_file", "*")).collect()}
    assert sorted(found) == list(range(len(cases)))
    for k, (field, _, value, repaired) in enumerate(cases):
        row = found[k]
        assert row[field] == value
        assert (row["repaired"], row["unrepaired"]) == (([field], []) if repaired else ([], [field]))
        assert row["quarantined"] == (not repaired and field in ("date", "serial_number"))
        assert all(row[n] is not None for n in names if n != field)
