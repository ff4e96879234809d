"""Published records are corrected in place: nothing stale, nothing doubled."""

from __future__ import annotations

import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetstats.plans import corrections, publish
from fleetstats.plans.hours import keep_earlier_quartiles

READING = "date timestamp_ntz, serial_number string, model string, failure int, vault_id int, s9_power_on_hours double"


def _readings(spark, rows):
    typed = spark.createDataFrame([(f"2023-04-{d:02d} 00:00:00", *rest) for d, *rest in rows], READING.replace("timestamp_ntz", "string"))
    return typed.withColumn("date", F.col("date").cast("timestamp_ntz"))


def _route(number, name, store="documents"):
    return Row(
        route_id=number, result_name=name, form="dataframe", source_folder=f"r{number}", store=store, target_database=f"db{number}",
        target_collection="results", write_mode="append" if store == "documents" else "upsert", export_folder=None,
    )


def _failures(day, vault, count, model="A"):
    return [(day, f"{day}-{vault}-{k}", model, 1, vault, 100.0 * k) for k in range(count)]


def test_stores_end_as_a_first_publication_would_leave_them(spark, tmp_path):
    routes = [
        _route(1, "daily_vault_failures"),
        _route(2, "top_models"),
        _route(3, "power_on_hours_summary"),
        _route(4, "daily_vault_failures_iso", "wide_column"),
    ]
    old = _readings(spark, _failures(1, 7, 2) + _failures(2, 7, 3) + _failures(3, None, 2) + _failures(4, 8, 4, "B"))
    # Day 1 stays, day 2 gets a fourth failure, day 4 a fifth (out of the report), day 5 is new.
    new = _readings(
        spark,
        _failures(1, 7, 2) + _failures(2, 7, 4) + _failures(3, None, 2) + _failures(4, 8, 5, "B") + _failures(5, 9, 2, "C"),
    )

    def first_publication(obs, name):
        publish.make_result_folders(spark, obs, routes, f"{tmp_path}/{name}/results")
        publish.publish_documents(spark, routes, f"{tmp_path}/{name}/results", f"{tmp_path}/{name}/stores")
        publish.write_wide_column(spark, obs, routes, f"{tmp_path}/{name}/stores")

    def held(name):
        documents = publish.published_documents(spark, routes, f"{tmp_path}/{name}/stores").collect()
        table = corrections._stored_records(spark, routes[3], f"{tmp_path}/{name}/stores").drop("delivery").collect()
        records = [(d["route_id"], json.loads(d["document"])) for d in documents]
        return sorted(records, key=repr), sorted(map(tuple, table))

    def correct():
        found = corrections.correct_published_results(spark, new, routes, f"{tmp_path}/again", f"{tmp_path}/a/stores")
        return {r[0]: tuple(r)[2:] for r in found.collect()}

    first_publication(old, "a")
    first_publication(new, "b")
    assert correct() == {1: (2, 1, 1, 1), 2: (0, 2, 1, 0), 3: (1, 1, 0, 0), 4: (1, 1, 1, 1)}
    assert held("a") == held("b")
    assert correct() == {1: (4, 0, 0, 0), 2: (3, 0, 0, 0), 3: (2, 0, 0, 0), 4: (3, 0, 0, 0)}
    # A publication that was sent twice is doubled; the copies go.
    publish.publish_documents(spark, routes[:1], f"{tmp_path}/b/results", f"{tmp_path}/a/stores")
    assert correct()[1] == (4, 0, 0, 4)
    assert held("a") == held("b")


def test_quartiles_stay_only_within_the_allowed_error(spark):
    obs = _readings(spark, [(1, f"s{k}", "A", 0, 1, float(k)) for k in range(1, 101)])
    columns = "failure long, min double, `25th_percentile` double, `50th_percentile` double, `75th_percentile` double"
    summary = spark.createDataFrame([(1, None, None, None, None), (0, 1.0, 25.0, 50.0, 75.0)], columns)
    earlier = spark.createDataFrame([(0, 3.0, 26.0, 48.0, 74.5)], columns)
    kept = {r[0]: tuple(r)[1:] for r in keep_earlier_quartiles(summary, obs, earlier).collect()}
    assert kept == {1: (None,) * 4, 0: (1.0, 26.0, 50.0, 75.0)}
