"""Disk and vault reports on a small fleet, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetstats.plans import disks, rankings
from fleetstats.sources.curated import normalize_observations
from tests.helpers import wrapped


def day(n: int) -> dt.date:
    return dt.date(2023, 4, n)


@pytest.fixture(scope="module")
def fleet(spark):
    at = lambda n: f"2023-04-{n:02d}T00:00:00.000000"
    return normalize_observations(wrapped(spark, [
        # A fails on the 2nd, reports the same day with flag 0, and comes back on the 4th in another vault.
        (at(1), "A", "M1", 0, 1, 100.0),
        (at(2), "A", "M1", 1, 1, 124.0),
        (at(2), "A", "M1", 0, 1, 124.0),
        (at(4), "A", "M1", 0, 2, 20.0),
        (at(4), "A", "M1", 0, 2, 20.0),
        # B fails on its last day; a day without hours lies between two with them.
        (at(1), "B", "M2", 0, 1, 50.0),
        (at(2), "B", "M2", None, None, None),
        (at(3), "B", "M2", 1, 1, 49.0),
        # C has no model, and one reading without a usable date.
        ("2023-04-01", "C", None, 0, 3, 1.0),
        (at(1), None, "M2", 1, 1, 9.0),
    ]))


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_recovered_disks(fleet):
    assert rows(disks.recovered_disks(fleet)) == [("A", day(2), day(4), 2)]


def test_hours_regressions(fleet):
    assert rows(disks.hours_regressions(fleet)) == [("A", day(4), day(2), 20.0, 124.0), ("B", day(3), day(1), 49.0, 50.0)]


def test_vault_moves(fleet):
    assert rows(disks.vault_moves(fleet).select("serial_number", "vault_ids", "vault_count")) == [("A", [1, 2], 2)]


def test_duplicate_disk_days(fleet):
    assert rows(disks.duplicate_disk_days(fleet)) == [("A", day(2), 2, 2, [0, 1]), ("A", day(4), 2, 1, [0])]


def test_disk_lifecycle(fleet):
    columns = ["serial_number", "first_day", "last_day", "readings", "days_observed", "failure_readings", "last_failure", "last_vault_id"]
    assert rows(disks.disk_lifecycle(fleet).select(*columns)) == [
        ("A", day(1), day(4), 5, 3, 1, 0, 2),
        ("B", day(1), day(3), 3, 3, 1, 1, 1),
        ("C", None, None, 1, 0, 0, 0, 3),
    ]


def test_vault_model_mix(fleet):
    assert rows(rankings.vault_model_mix(fleet)) == [(1, 2, 2, "M1", 0.5), (2, 1, 1, "M1", 1.0), (3, 1, 0, None, None)]


def test_top_models_per_vault(fleet):
    assert rows(rankings.top_models_per_vault(fleet)) == [(1, 1, "M2", 2), (1, 2, "M1", 1)]


def test_model_failure_rate(fleet):
    got = {r.model: (r.drive_days, r.failures, r.annualized_failure_rate) for r in rankings.model_failure_rate(fleet).collect()}
    assert got == {"M1": (3, 1, pytest.approx(36500 / 3)), "M2": (3, 1, pytest.approx(36500 / 3))}
