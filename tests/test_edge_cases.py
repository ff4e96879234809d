"""The four headline reports on a small hand-made history covering the awkward cases.

The rows cover a month boundary, a NULL model, a disk that fails and later
reports flag 0, a NULL flag, missing hours on a last reading and a model
that never fails.
"""

from __future__ import annotations

import pytest

from fleetstats.plans import daily, hours, rankings
from fleetstats.sources.curated import normalize_observations
from tests.helpers import wrapped

T = "T00:00:00.000000"
EDGE_ROWS = [
    ("2023-04-30" + T, "SN-A1", "MA", 1, 1, 10.0),
    ("2023-04-30" + T, "SN-A2", "MB", 1, 1, 20.0),
    ("2023-05-01" + T, "SN-B1", "MA", 1, 2, 30.0),
    ("2023-05-01" + T, "SN-B2", "MA", 1, 2, 40.0),
    ("2023-05-01" + T, "SN-B3", None, 1, 2, None),
    ("2023-04-30" + T, "SN-C1", "MB", 1, 3, 50.0),
    ("2023-05-01" + T, "SN-C1", "MB", 0, 3, 74.0),
    ("2023-05-01" + T, "SN-D1", "MC", 0, 3, 0.0),
    ("2023-05-01" + T, "SN-E1", "MD", None, 3, 5.0),
    ("2023-04-30" + T, "SN-F1", "MC", 0, 4, 100.0),
    ("2023-05-01" + T, "SN-F1", "MC", 0, 4, None),
    ("2023-05-01" + T, "SN-G1", "MC", 0, 4, 200.0),
]


@pytest.fixture(scope="module")
def obs(spark):
    return normalize_observations(wrapped(spark, EDGE_ROWS))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_vault_failures_in_calendar_order(obs):
    assert rows(daily.daily_vault_failures(obs)) == [("30-04-2023", 1, 2), ("01-05-2023", 2, 3)]


def test_top_models_sums_all_rows(obs):
    assert rows(rankings.top_models(obs)) == [("MA", 3), ("MB", 2), (None, 1), ("MC", 0), ("MD", None)]


def test_top_failed_models_counts_failure_rows(obs):
    assert rows(rankings.top_failed_models(obs)) == [("MA", 3), ("MB", 2), (None, 1)]


def test_top_vaults_join_sorted_models(obs):
    assert rows(rankings.top_vaults(obs)) == [(2, 3, "MA"), (1, 2, "MA,MB"), (3, 1, "MB")]


def test_power_on_hours_summary(obs):
    assert rows(hours.power_on_hours_summary(obs)) == [
        (1, 10.0, 10.0, 20.0, 30.0, 40.0, 4),
        (0, 0.0, 0.0, 74.0, 200.0, 200.0, 3),
    ]


def test_power_on_hours_summary_exact(obs):
    assert rows(hours.power_on_hours_summary_exact(obs)) == [
        (1, 10.0, 17.5, 25.0, 32.5, 40.0, 5),
        (0, 0.0, 37.0, 74.0, 137.0, 200.0, 4),
    ]


def test_summary_keeps_empty_cohorts(spark):
    healthy_only = normalize_observations(wrapped(spark, [("2023-05-01" + T, "SN-X", "MA", 0, 1, 5.0)]))
    assert rows(hours.power_on_hours_summary(healthy_only)) == [
        (1, None, None, None, None, None, 0),
        (0, 5.0, 5.0, 5.0, 5.0, 5.0, 1),
    ]
    empty = normalize_observations(wrapped(spark, []))
    assert rows(hours.power_on_hours_summary_exact(empty)) == [
        (1, None, None, None, None, None, 0),
        (0, None, None, None, None, None, 0),
    ]


def test_text_order_puts_may_first(obs):
    assert rows(daily.daily_vault_failures(obs, order="text")) == [("01-05-2023", 2, 3), ("30-04-2023", 1, 2)]


def test_strict_mode_rejects_failure_without_reading_time(spark, obs):
    bad = normalize_observations(wrapped(spark, EDGE_ROWS + [("2023-02-30" + T, "SN-Z", "MA", 1, 1, 1.0)]))
    assert rows(daily.daily_vault_failures(bad)) == rows(daily.daily_vault_failures(obs))
    with pytest.raises(Exception, match="without a valid reading time"):
        daily.daily_vault_failures(bad, strict=True).collect()
    assert rows(daily.daily_vault_failures(obs, strict=True)) == rows(daily.daily_vault_failures(obs))
