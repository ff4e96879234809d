"""Physical plan checks: pushed filters, pruned columns, top-k without a full sort, no Python rows."""

from __future__ import annotations

import pytest

from fleetstats.plans import daily, disks, fleet, hours, rankings
from fleetstats.sources.curated import failure_observations, observations, read_drive_days


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_report_pushes_flag_filter_and_prunes_columns(spark, sf001):
    text = plan(daily.daily_vault_failures(failure_observations(spark, sf001)))
    assert "EqualTo(failure.member0,1)" in text
    assert "serial_number" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "partial_count" in text


@pytest.mark.parametrize("report", [daily.sort_by_day_text_report, rankings.render_model_list_report])
def test_failure_reports_filter_at_the_scan(spark, sf001, report):
    text = plan(report(spark, sf001))
    assert text.count("EqualTo(failure.member0,1)") == text.count("FileScan") > 0


def test_top_models_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(rankings.top_models(observations(spark, sf001)))


def test_latest_reading_limits_before_the_shuffle(spark, sf001):
    text = plan(hours.power_on_hours_summary(observations(spark, sf001)))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert text.count("FileScan") == 1


@pytest.mark.parametrize(
    "report",
    [
        lambda spark, path: disks.dedupe_observations(read_drive_days(spark, f"{path}/drive_days.parquet")),
        lambda spark, path: fleet.disk_vault_days(observations(spark, path)),
        lambda spark, path: hours.disk_failure_survival(observations(spark, path)),
    ],
    ids=["dedupe_observations", "disk_vault_days", "disk_failure_survival"],
)
def test_readings_are_shuffled_before_they_are_gathered(spark, sf001, report):
    """A file split may hold millions of readings, so nothing sorts or aggregates them in the task that scans it."""
    above_scan = plan(report(spark, sf001)).split("FileScan")[0].rsplit("Exchange", 1)[1]
    assert "Aggregate" not in above_scan and "Sort" not in above_scan and "Window" not in above_scan
