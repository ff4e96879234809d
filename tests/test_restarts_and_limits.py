"""Results that must survive restarts, later merges, other Spark settings and values at the edge."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from fleetstats.functions.dates import parse_reading_time
from fleetstats.functions.text import parse_decimal_text, parse_int_text
from fleetstats.operators.latest import number_observations
from fleetstats.plans.daily import _poisson_upper_tail, daily_vault_failures, sort_by_day_text
from fleetstats.plans.hours import power_on_hours_summary_exact
from fleetstats.sources.curated import observations

OBSERVATION = "date timestamp_ntz, serial_number string, model string, failure int, vault_id int, s9_power_on_hours double"


def test_ranks_and_quartiles_do_not_need_exchange_reuse(spark, sf001):
    found = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        obs = observations(spark, sf001)
        ranks = number_observations(obs).agg(F.sum(F.xxhash64("serial_number", "date", "rank").cast("decimal(38,0)")))
        found.append((ranks.first(), sorted(map(tuple, power_on_hours_summary_exact(obs).collect()))))
    spark.conf.unset("spark.sql.exchange.reuse")
    assert found[0] == found[1]


def test_numbering_takes_any_calendar_year(spark):
    days = ["9999-12-31 00:00:00", "0001-01-01 00:00:00", None]
    rows = spark.createDataFrame([(d, s) for d in days for s in ("A", None)], "d string, serial_number string")
    obs = rows.selectExpr(
        "cast(d as timestamp_ntz) as date", "serial_number", "'M' as model", "0 as failure", "1 as vault_id",
        "cast(5 as double) as s9_power_on_hours",
    )
    got = number_observations(obs).selectExpr("serial_number", "year(date) as y", "rank").collect()
    assert {(r[0], r[1]): r[2] for r in got} == {(s, y): k for s in ("A", None) for k, y in ((1, 9999), (2, 1), (3, None))}


@pytest.mark.parametrize(("k", "mean"), [(12, 0.1), (20, 1.0), (2, 3.5), (90, 100.0), (1, 0.01)])
def test_poisson_tail_keeps_small_probabilities(spark, k, mean):
    direct = math.fsum(math.exp(-mean + i * math.log(mean) - math.lgamma(i + 1)) for i in range(k, k + 400))
    tail = _poisson_upper_tail(F.lit(k).cast("long"), F.lit(mean))
    assert spark.range(1).select(tail).first()[0] == pytest.approx(direct, rel=1e-9)


def test_landing_text_rules_for_white_space(spark):
    row = spark.createDataFrame([("\t1 \r", " 2.5\t", "2023-04-04T00:00:00.000000\n")], "i string, d string, t string")
    got = row.select(parse_int_text(F.col("i")), parse_decimal_text(F.col("d")), parse_reading_time(F.col("t"))).first()
    assert tuple(got) == (1, 2.5, None)


def test_day_text_order_numbers_the_report(spark, sf001):
    obs = observations(spark, sf001)
    got = sorted(map(tuple, sort_by_day_text(obs).collect()))
    expected = sorted(map(tuple, daily_vault_failures(obs).collect()), key=lambda r: (r[0], r[1] is not None, r[1]))
    assert got == [(k, *r) for k, r in enumerate(expected, 1)]


def test_day_text_report_is_numbered_day_by_day(spark):
    obs = spark.createDataFrame([], "date timestamp, vault_id long, failure long")
    plan = sort_by_day_text(obs)._jdf.queryExecution().analyzed().toString()
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    whole = [w for w in windows if " ASC" in w.split(",")[0]]  # no partition before the order
    assert windows and all(w.count(" ASC") == 1 for w in whole)  # only the totals per day


def _landed(spark, rows):
    """Typed landing lines (disk, day of May 2023, flag, day of arrival)."""
    return spark.createDataFrame(rows, "serial_number string, day int, failure int, arrived int").selectExpr(
        "cast(make_date(2023, 5, day) as timestamp_ntz) as date", "serial_number", "'M' as model", "failure", "7 as vault_id",
        "1d as s9_power_on_hours", "cast(make_date(2023, 5, arrived) as timestamp_ntz) as arrived_at", "'f' as drop_file", "2L as line_no",
    )
