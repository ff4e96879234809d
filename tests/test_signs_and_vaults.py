"""Reports on counters, vaults and daily series against brute force, on small random histories."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetstats.operators.intervals import overlapping
from fleetstats.plans import series, signs, vaults
from fleetstats.plans.fleet import FAILURE_SIGNS
from fleetstats.sources.curated import normalize_observations
from tests.helpers import wrapped

FIRST = dt.date(2023, 4, 1)
DAY = lambda n: FIRST + dt.timedelta(days=n)
TEXT = lambda day: f"{day}T00:00:00.000000"


@pytest.fixture(scope="module")
def rows():
    """Readings (day, disk, model, failure, vault, hours): moves, gaps, repeats, unknown values."""
    draw = random.Random(7)
    found = []
    for disk in range(40):
        vault, hours = draw.choice([1, 1, 2, 3]), draw.choice([None, 100.0, 5000.0])
        for n in range(draw.randint(0, 20), draw.randint(21, 60)):
            vault = draw.choice([1, 2, 3]) if draw.random() < 0.03 else vault
            hours = hours and (hours + 24 if draw.random() > 0.02 else 5.0)
            if draw.random() < 0.15:
                continue
            row = (DAY(n), f"d{disk}", draw.choice(["M", " m", "N", "O", None, " "]), int(draw.random() < 0.06), vault, hours)
            changes = [(4, None), (5, None), (5, math.nan), (3, None)]
            found.append(row if draw.random() > 0.1 else tuple(v if k != (c := draw.choice(changes))[0] else c[1] for k, v in enumerate(row)))
            found += [found[-1]] * (draw.random() < 0.05)
            if draw.random() < 0.03:
                found.append((*row[:3], 1 - row[3], draw.choice([1, 2]), 7.0))
    found += [(DAY(3), None, "M", 1, 1, 1.0), (None, "d1", "M", 1, 1, 1.0), (DAY(200), "single", "M", 0, 9, None)]
    return found


@pytest.fixture(scope="module")
def obs(spark, rows):
    return normalize_observations(wrapped(spark, [(r[0] and TEXT(r[0]), *r[1:]) for r in rows]))


def _placed(rows):
    """(disk, day) to vault, by the newest-first order of a day's readings."""
    last = lambda v: (v is None or v != v, v if v == v else None)
    down = lambda v: (v is None or v != v, -(v or 0) if v == v else 0)
    best = {}
    for day, disk, model, failure, vault, hours in rows:
        if disk and day and vault is not None:
            key = (down(failure), down(hours), (last(model)[0], model or ""), vault)
            best[disk, day] = min(best.get((disk, day), (key, vault)), (key, vault))
    return {k: v[1] for k, v in best.items()}


def _periods(rows):
    found = defaultdict(list)
    for (disk, day), vault in sorted(_placed(rows).items()):
        mine = found[disk]
        if mine and mine[-1][0] == vault:
            mine[-1][2] = day
        else:
            if mine:
                mine[-1][2] = day - dt.timedelta(days=1)
            mine.append([vault, day, day])
    return found


def test_exposure_to_failures(obs, rows):
    periods = _periods(rows)
    failed = {(r[1], r[0]) for r in rows if r[1] and r[0] and r[3] == 1}
    at = {(disk, day, v) for disk, day in failed for v, a, b in periods[disk] if a <= day <= b}
    exposed, joint, disks = defaultdict(set), defaultdict(set), defaultdict(set)
    for disk, day, vault in at:
        disks[vault].add(disk)
        for other, mine in periods.items():
            if other != disk and any(v == vault and (a - day).days <= 7 and (day - b).days <= 7 for v, a, b in mine):
                exposed[vault].add(frozenset((disk, other)))
        joint[vault] |= {frozenset((disk, o)) for o, d, v in at if v == vault and o != disk and abs((d - day).days) <= 7}
    expected = {(v, len(disks[v]), len(exposed[v]), len(joint[v])) for v in disks}
    assert set(map(tuple, vaults.exposure_to_failures(obs).collect())) == expected


def test_overlapping_periods_meet_once(spark):
    draw = random.Random(3)
    span = lambda k: (k, draw.randint(0, 2), (a := draw.randint(0, 90)), a + draw.randint(0, 40))
    a, b = [span(k) for k in range(60)], [span(k) for k in range(60)]
    table = lambda rows, n: spark.createDataFrame([(k, v, DAY(s), DAY(e)) for k, v, s, e in rows], f"{n} int, vault int, {n}1 date, {n}2 date")
    found = [(r["a"], r["b"]) for r in overlapping(table(a, "a"), table(b, "b"), "vault", ("a1", "a2"), ("b1", "b2"), 9).collect()]
    assert sorted(found) == sorted((x[0], y[0]) for x in a for y in b if x[1] == y[1] and x[2] <= y[3] and y[2] <= x[3])


def _all_splits(failures, disks):
    days = len(failures)
    best = None
    for cuts in itertools.product((0, 1), repeat=days - 1):
        starts = [0, *(k + 1 for k, c in enumerate(cuts) if c)]
        cost = 0
        for a, b in zip(starts, [*starts[1:], days], strict=True):
            f, n = sum(failures[a:b]), sum(disks[a:b])
            cost += math.log(days) - (f * math.log(f / n) if f else 0)
        if best is None or cost < best[0] - 1e-9 or (cost < best[0] + 1e-9 and (len(starts), starts) < best[1:]):
            best = (cost, len(starts), starts)
    return best[2]


def test_steady_runs_equal_trying_every_split():
    draw = random.Random(1)
    for _ in range(60):
        days = draw.randint(1, 9)
        disks = [draw.randint(1, 12) for _ in range(days)]
        failures = [draw.choice([0, 0, min(n, 4), min(n, 9)]) for n in disks]
        assert vaults.steady_runs(np.array(failures), np.array(disks)) == _all_splits(failures, disks)


def test_rate_changes_cover_every_disk_day(obs, rows):
    placed = _placed(rows)
    failed = {(r[1], r[0]) for r in rows if r[3] == 1}
    found = vaults.failure_rate_changes(obs).collect()
    for vault in set(placed.values()):
        days = {k for k, v in placed.items() if v == vault}
        runs = sorted((r for r in found if r["vault_id"] == vault), key=lambda r: r["from_day"])
        assert all(a["to_day"] < b["from_day"] for a, b in itertools.pairwise(runs))
        for r in runs:
            mine = [k for k in days if r["from_day"] <= k[1] <= r["to_day"]]
            assert (r["disk_days"], r["failures"]) == (len(mine), len(failed & set(mine)))
            assert r["failure_rate"] == r["failures"] / r["disk_days"]
        assert sum(r["disk_days"] for r in runs) == len(days)


def test_models_failing_together(obs, rows):
    weeks = defaultdict(set)
    for day, _, model, failure, vault, _ in rows:
        if failure == 1 and day and vault is not None and model and model.strip():
            weeks[vault, day - dt.timedelta(days=day.weekday())].add(model.strip().lower())
    support = Counter(s for w in weeks.values() for n in range(1, len(w) + 1) for s in itertools.combinations(sorted(w), n))
    least = max(2, math.ceil(len(weeks) / 50))
    expected = {}
    for items, n in support.items():
        for model in items if len(items) > 1 and n >= least else ():
            others = tuple(m for m in items if m != model)
            confidence = n / support[others]
            expected[others, model] = (n, pytest.approx(confidence), pytest.approx(confidence * len(weeks) / support[(model,)]))
    assert expected
    found = vaults.models_failing_together(obs).collect()
    assert {(tuple(r[0]), r[1]): tuple(r)[2:] for r in found} == expected
    assert vaults.models_failing_together(obs.where("failure = 7")).count() == 0


def test_daily_hours_filled(obs, rows):
    hours = defaultdict(dict)
    for day, disk, _, _, _, h in rows:
        if day and disk:
            known = [v for v in (h, hours[disk].get(day)) if v is not None and v == v]
            hours[disk][day] = max(known, default=None)
    expected = {}
    for disk, days in hours.items():
        measured = sorted(d for d, h in days.items() if h is not None)
        for n in range((max(days) - min(days)).days + 1):
            day = min(days) + dt.timedelta(days=n)
            before, after = ([d for d in measured if (d < day) == side and d != day] for side in (True, False))
            if days.get(day) is not None:
                expected[disk, day] = (days[day], "measured")
            elif before and after and days[after[0]] >= days[before[-1]]:
                a, b = before[-1], after[0]
                value = days[a] + (days[b] - days[a]) * (day - a).days / (b - a).days
                expected[disk, day] = (pytest.approx(value), "interpolated")
            else:
                expected[disk, day] = (None, "missing")
    assert {(r[0], r[1]): (r[2], r[3]) for r in series.daily_hours_filled(obs).collect()} == expected


def test_distinct_disks_from_daily_sketches(spark, obs, rows, tmp_path):
    folder = str(tmp_path / "sketches")
    series.store_disk_sketches(obs.where("date < '2023-04-20'"), folder)
    series.store_disk_sketches(obs.where("date >= '2023-04-20'"), folder)  # later days leave the earlier ones alone
    seen = defaultdict(set)
    for day, disk, _, _, vault, _ in rows:
        if day and disk and vault is not None:
            seen[vault, day].add(disk)
    within = lambda vault, first, last: len(set().union(*(s for (v, d), s in seen.items() if v == vault and first <= d <= last)))
    sketches = series.read_disk_sketches(spark, folder)
    expected = {(v, d, within(v, d - dt.timedelta(days=6), d), within(v, d - dt.timedelta(days=29), d)) for v, d in seen}
    assert set(map(tuple, series.disks_seen_up_to_each_day(sketches).collect())) == expected
    assert dict(map(tuple, series.disks_in_range(sketches, "2023-04-18", "2023-04-25").collect())) == {
        v: within(v, DAY(17), DAY(24)) for v in (1, 2, 3)
    }


@pytest.fixture(scope="module")
def landing():
    """Landing lines (disk, day, line number, failure, the four counters as text)."""
    draw = random.Random(9)
    value = lambda: draw.choice(["0", "0", "0", " 3", "12", "-1", "", "x", "2.5"])
    return [
        (draw.choice([f"d{disk}", f" d{disk} "]), DAY(n), 100 * disk + n, draw.choice(["0"] * 9 + ["1", ""]), *[value() for _ in FAILURE_SIGNS])
        for disk in range(30) for n in range(40) for _ in range(draw.choice([0, 1, 1, 1, 2]))
    ] + [(" ", DAY(1), 1, "1", "1", "1", "1", "1")]


@pytest.fixture(scope="module")
def lines(spark, landing):
    names = ["serial_number", "date", "line_no", "failure", *FAILURE_SIGNS]
    types = ", ".join(f"{n} {'long' if n == 'line_no' else 'string'}" for n in names)
    df = spark.createDataFrame([(r[0], TEXT(r[1]), *r[2:]) for r in landing], types)
    arrival = F.lit("2023-06-01").cast("timestamp_ntz")
    rest = {"model": F.lit("M"), "vault_id": F.lit("1"), "s9_power_on_hours": F.lit("1"), "drop_file": F.lit("f"), "arrived_at": arrival}
    return df.withColumns(rest)


def _number(text):
    try:
        return int(text)
    except ValueError:
        return None


def _counter_days(landing):
    days = {}
    for disk, day, _, failure, *values in landing:
        if disk.strip():
            failed, old = days.get((disk.strip(), day), (False, [None] * 4))
            best = [max((x for x in (a, _number(b)) if x is not None), default=None) for a, b in zip(old, values, strict=True)]
            days[disk.strip(), day] = (failed or failure == "1", best)
    return days


def test_warning_sequences(lines, landing):
    days = _counter_days(landing)
    expected = set()
    for disk in {d for d, _ in days}:
        for k, name in enumerate(FAILURE_SIGNS):
            wanted, steps = True, []
            for day in sorted(d for s, d in days if s == disk):
                value = days[disk, day][1][k]
                if len(steps) < 3 and value is not None and (value > 0) == wanted:
                    steps.append(day)
                    wanted = not wanted
            if len(steps) == 3:
                failures = [d for (s, d), v in days.items() if s == disk and v[0] and d >= steps[2]]
                expected.add((disk, name, *steps, min(failures, default=None)))
    assert len(expected) > 20
    assert set(map(tuple, signs.warning_sequences(lines).collect())) == expected


def test_hazard_ratios_minimize_the_stated_sum(lines, landing):
    days = _counter_days(landing)
    cases = [
        (day, [int(v > 0) for v in values], days[disk, day + dt.timedelta(days=1)][0])
        for (disk, day), (failed, values) in days.items()
        if not failed and (disk, day + dt.timedelta(days=1)) in days and None not in values
    ]

    def loss(b):
        total = sum(v * v for v in b) / 2
        for day, x, fails in cases:
            if fails:
                sums = sum(math.exp(np.dot(b, y)) for d, y, _ in cases if d == day)
                total += math.log(sums) - np.dot(b, x)
        return total

    found = {r[0]: (r[1], r[2]) for r in signs.failure_hazard_by_counter(lines).collect()}
    assert {k: v[1] for k, v in found.items()} == {name: sum(f for _, x, f in cases if x[k]) for k, name in enumerate(FAILURE_SIGNS)}
    best = [math.log(found[name][0]) for name in FAILURE_SIGNS]
    for k in range(4):
        for change in (-0.01, 0.01):
            assert loss([v + change * (i == k) for i, v in enumerate(best)]) > loss(best)
    assert {r[1] for r in signs.failure_hazard_by_counter(lines.where("failure = '0'")).collect()} == {1.0}
