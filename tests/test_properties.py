"""Property checks: partitioning never changes an exact result."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetstats.operators.ordered import RUNNING, running_total
from fleetstats.plans import daily, disks, rankings
from fleetstats.sources.curated import observations
from tests.helpers import as_set

keys = st.sampled_from([None, "", "a", "b", "hot"])


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(st.tuples(keys, st.integers(0, 6), st.integers(1, 3)), min_size=1, max_size=80),
       width=st.integers(1, 6))
def test_running_total_final_totals(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, v int, w int")
    got = {}
    for r in running_total(df, ["k"], [F.col("v")], weight="w", bands=[F.floor(F.col("v") / width)]).collect():
        got[r.k] = max(got.get(r.k, 0), r[RUNNING])
    expected = {}
    for k, _, w in rows:
        expected[k] = expected.get(k, 0) + w
    assert got == expected


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    obs = observations(spark, sf001)
    shuffled = obs.repartition(7)
    for report in (daily.daily_vault_failures, rankings.top_vaults, disks.observation_gaps, rankings.vault_model_mix):
        assert as_set(report(obs).collect()) == as_set(report(shuffled).collect())
