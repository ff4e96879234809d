"""Daily failure probabilities against a direct minimization with Newton's method."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetstats.plans.risk import disk_days, disk_failure_risk
from fleetstats.session import work_folder
from fleetstats.sources.curated import observations


def _newton(days) -> dict[str, float]:
    models = sorted(days["model_key"].unique())
    flags = np.array([[m == k for k in models] for m in days["model_key"]], float)
    x = np.column_stack([np.ones(len(days)), days["age"], days["age_unknown"], flags])
    y = days["failed"].to_numpy()
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    w[0] = np.log(y.mean() / (1 - y.mean()))
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return dict(zip(zip(days["serial_number"], days["day"]), 1 / (1 + np.exp(-x @ w))))


def test_probabilities_are_those_of_the_exact_minimum(spark, sf001):
    obs = observations(spark, sf001)
    days = disk_days(obs).toPandas()
    exact = _newton(days)
    got = disk_failure_risk(obs.union(obs.limit(500)), work_folder(spark, "cases")).collect()
    last = days.sort_values("day").groupby("serial_number").tail(1)
    assert {r.serial_number for r in got} == set(last[last["failed"] == 0]["serial_number"])
    for r in got:
        assert r.failure_probability == pytest.approx(exact[r.serial_number, r.last_day], rel=0.01)


def test_no_failure_means_no_risk(spark, sf001):
    healthy = observations(spark, sf001).where("failure = 0")
    risk = disk_failure_risk(healthy, work_folder(spark, "cases"))
    assert risk.agg(F.max("failure_probability")).first()[0] == 0
    assert disk_failure_risk(healthy.limit(0), work_folder(spark, "cases")).count() == 0
