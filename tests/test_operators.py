"""Operators checked against brute-force versions on small, skewed inputs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from fleetstats.operators.latest import latest_observation, number_observations
from fleetstats.operators.ordered import RUNNING, running_total
from fleetstats.operators.runs import consecutive_runs, day_gaps
from fleetstats.sources.curated import normalize_observations
from tests.helpers import as_set, wrapped


def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one key (NULL), one key is empty text, the rest spread out.
        key = None if i % 3 == 0 else ("" if i % 17 == 0 else f"k{rnd.randint(0, 40)}")
        rows.append((key, rnd.randint(0, 50), rnd.choice([1, 2, 3])))
    return rows


def test_running_total_matches_brute_force_over_many_bands(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k string, v int, w int")
    got = running_total(df, ["k"], [F.col("v")], weight="w", bands=[F.floor(F.col("v") / 7)]).collect()
    # Rows tied on (k, v) may take any order among themselves; the total after the last of them is fixed.
    last_total = {}
    for r in got:
        key = (r.k, r.v)
        last_total[key] = max(last_total.get(key, 0), r[RUNNING])
    expected = {}
    by_key = {}
    for k, v, w in rows:
        by_key.setdefault(k, []).append((v, w))
    for k, items in by_key.items():
        total = 0
        for v in sorted({v for v, _ in items}):
            total += sum(w for x, w in items if x == v)
            expected[(k, v)] = total
    assert last_total == expected


def test_number_observations_ranks_each_disk_1_to_n(spark):
    rows = []
    for i in range(400):
        serial = None if i % 3 == 0 else f"S{i % 11}"
        day = 1 + (i * 7) % 28
        rows.append((f"2023-04-{day:02d}T00:00:00.000000", serial, "M", i % 2, 1000, float(i)))
    obs = normalize_observations(wrapped(spark, rows))
    numbered = number_observations(obs)
    ranks = {}
    for r in numbered.collect():
        ranks.setdefault(r.serial_number, []).append(r["rank"])
    for serial, got in ranks.items():
        assert sorted(got) == list(range(1, len(got) + 1)), serial
    firsts = numbered.filter("rank = 1").drop("rank")
    assert sorted(map(tuple, firsts.collect()), key=str) == sorted(map(tuple, latest_observation(obs).collect()), key=str)


def test_latest_observation_is_idempotent(spark, sf001):
    obs = normalize_observations(spark.read.parquet(f"{sf001}/drive_days.parquet"))
    once = latest_observation(obs)
    twice = latest_observation(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_runs_and_gaps(spark):
    days = spark.createDataFrame(
        [("v", d) for d in ["2023-04-01", "2023-04-02", "2023-04-03", "2023-04-06", "2023-04-08", "2023-04-09"]],
        "k string, d string",
    ).select("k", F.to_date("d").alias("day"))
    runs = sorted((str(r.run_start), str(r.run_end), r.days) for r in consecutive_runs(days, ["k"], "day").collect())
    assert runs == [("2023-04-01", "2023-04-03", 3), ("2023-04-06", "2023-04-06", 1), ("2023-04-08", "2023-04-09", 2)]
    gaps = sorted((str(r.gap_start), str(r.gap_end), r.missing_days) for r in day_gaps(days, ["k"], "day").collect())
    assert gaps == [("2023-04-04", "2023-04-05", 2), ("2023-04-07", "2023-04-07", 1)]


def _brute_survival(rows, band=5000.0):
    """Product-limit survival per (model, band) computed directly from normalized rows."""
    by_disk = {}
    for r in rows:
        if r.serial_number is not None and r.date is not None:
            by_disk.setdefault(r.serial_number, []).append(r)
    exits = []
    for readings in by_disk.values():
        failures = [r for r in readings if r.failure == 1]
        if failures:
            pick = min(failures, key=lambda r: (r.date, r.s9_power_on_hours is None, -(r.s9_power_on_hours or 0)))
        else:
            pick = max(readings, key=lambda r: r.date)
        if pick.s9_power_on_hours is not None:
            exits.append((pick.model, math.floor(pick.s9_power_on_hours / band) * band, int(pick.failure == 1)))
    out = []
    for model in {m for m, _, _ in exits}:
        mine = [(b, f) for m, b, f in exits if m == model]
        survival = 1.0
        for b in sorted({b for b, _ in mine}):
            at_risk = sum(1 for x, _ in mine if x >= b)
            failed = sum(f for x, f in mine if x == b)
            survival *= 1 - failed / at_risk
            out.append((model, float(b), at_risk, failed, sum(1 for x, _ in mine if x == b) - failed, survival))
    return out


def test_disk_failure_survival_matches_brute_force(spark):
    from fleetstats.plans.hours import disk_failure_survival

    T = "T00:00:00.000000"
    rows = [
        ("2023-04-01" + T, "A", "M1", 0, 1, 100.0),
        ("2023-04-02" + T, "A", "M1", 0, 1, 200.0),
        ("2023-04-02" + T, "A", "M1", 0, 1, 200.0),  # a repeated reading
        ("2023-04-02" + T, "B", "M1", 1, 1, 6000.0),
        ("2023-04-03" + T, "B", "M1", 0, 1, 6100.0),  # reports again after failing
        ("2023-04-01" + T, "C", "M1", 1, 2, 12000.0),
        ("2023-04-03" + T, "C", "M1", 1, 2, 12100.0),
        ("2023-04-01" + T, "D", "M1", 1, 2, None),  # first failure without hours: left out
        ("2023-04-02" + T, "D", "M1", 0, 2, 300.0),
        ("2023-04-05" + T, "E", "M1", 1, 2, 7000.0),  # same-day failures: the larger hours count
        ("2023-04-05" + T, "E", "M1", 1, 2, 9000.0),
        ("2023-04-01" + T, None, "M1", 1, 2, 100.0),
        (None, "F", "M1", 1, 2, 100.0),  # undated failure: F counts as censored
        ("2023-04-02" + T, "F", "M1", 0, 2, 16000.0),
        ("2023-04-02" + T, "G", "M1", 2, 2, 16500.0),  # an odd flag is not a failure
        ("2023-04-01" + T, "H", "M2", 1, 3, 10.0),
        ("2023-04-01" + T, "I", "M2", 1, 3, 20.0),
        ("2023-04-01" + T, "J", "M2", 1, 3, 30.0),
        ("2023-04-01" + T, "K", None, 1, 3, 5500.0),
    ]
    obs = normalize_observations(wrapped(spark, rows))
    got = disk_failure_survival(obs).collect()
    assert as_set(got) == as_set(_brute_survival(obs.collect()))
    by_key = {(r.model, r.band_start_hours): r for r in got}
    assert by_key[("M2", 0.0)].survival == 0.0 and by_key[("M2", 0.0)].at_risk == 3
    assert by_key[("M1", 5000.0)].failed == 2 and by_key[("M1", 15000.0)].censored == 2


def test_vault_day_failure_clusters_match_a_direct_poisson_tail(spark):
    from fleetstats.plans.daily import vault_day_failure_clusters

    def day(d):
        return f"2023-04-{d:02d}T00:00:00.000000"

    rows = []
    # Vault 1: ten quiet days with one failure each and a burst of six on the 12th.
    for d in range(1, 11):
        rows.append((day(d), f"Q{d}", "M", 1, 1, 10.0))
    rows += [(day(12), f"B{i}", "M", 1, 1, 10.0) for i in range(6)]
    rows.append((day(12), "B0", "M", 1, 1, 10.0))  # a repeated failure reading counts again
    # Vault 2: two failures a day every day is its normal rate, never a cluster.
    for d in range(1, 8):
        rows += [(day(d), f"N{d}{i}", "M", 1, 2, 10.0) for i in range(2)] + [(day(d), f"H{d}", "M", 0, 2, 10.0)]
    rows += [
        (day(12), "X", "M", 1, None, 10.0),  # no vault: left out
        (None, "Y", "M", 1, 1, 10.0),  # no date: left out
        (day(13), "Z", "M", 0, 1, 10.0),  # a quiet observed day lowers vault 1's rate
    ]
    got = vault_day_failure_clusters(normalize_observations(wrapped(spark, rows))).collect()

    def tail(k, lam):
        return max(0.0, 1.0 - sum(math.exp(-lam) * lam**i / math.factorial(i) for i in range(k)))

    expected_rate = 17 / 12
    assert [(r.vault_id, r.day.day, r.failure_count) for r in got] == [(1, 12, 7)]
    assert math.isclose(got[0].expected, expected_rate)
    assert math.isclose(got[0].p_value, tail(7, expected_rate), rel_tol=1e-9)
    assert tail(2, 2.0) >= 0.001
