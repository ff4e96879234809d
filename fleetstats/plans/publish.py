"""Publishing: routed result folders, file exports, document and wide-column delivery, one full run.

``publish_routes`` says where each report result goes: one row per report
and form (DataFrame or SQL) with its result folder, its store (documents or
wide column), destination database and collection, write mode and an
optional export folder. Disabled routes are skipped. The routes table is a
small control table (one row per result), so it is read to the driver to
orchestrate one Spark job per route; the result rows themselves never pass
through the driver.
"""

from __future__ import annotations

import hashlib

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetstats import schema
from fleetstats.functions.dates import ISO_DAY, reading_time_text
from fleetstats.plans import daily, hours, rankings
from fleetstats.plans.common import publish_csv
from fleetstats.plans.landing import merge_history_job, read_history, typed_landing
from fleetstats.sinks.files import write_csv_new, write_csv_single
from fleetstats.sinks.stores import (
    DOCUMENT_MODES,
    document_address,
    read_documents,
    row_key,
    send_wide_column,
    to_document,
    upsert_wide_column,
    wide_column_address,
    write_documents,
)
from fleetstats.sinks.tables import path_exists
from fleetstats.sources.curated import normalize_observations, observations, read_drive_days
from fleetstats.sources.landing import read_landing_csv
from fleetstats.sources.results import read_result_csv
from fleetstats.session import table_path, work_folder

SINGLE_FILE_RESULTS = {"daily_vault_failures", "daily_vault_failures_iso", "power_on_hours_summary"}


def stored_layout(obs: DataFrame) -> DataFrame:
    """Canonical observations in the stored curated layout (reading-time text, wrapped numbers).

    The SQL forms of the reports read the stored layout; this lets them run
    over a merged history too.
    """
    def wrap(c: str, dtype: str) -> F.Column:
        return F.struct(F.col(c).cast(dtype).alias("member0"), F.lit(None).cast("string").alias("member1"))

    return obs.select(
        reading_time_text(F.col("date")).alias("date"),
        "serial_number",
        "model",
        wrap("failure", "bigint").alias("failure"),
        wrap("vault_id", "bigint").alias("vault_id"),
        wrap("s9_power_on_hours", "double").alias("s9_power_on_hours"),
    )


def _report(name: str, form: str) -> Callable[[SparkSession, DataFrame], DataFrame]:
    dataframe_forms = {
        "daily_vault_failures": lambda s, o: daily.daily_vault_failures(o),
        "daily_vault_failures_iso": lambda s, o: daily.daily_vault_failures(o, day_format=ISO_DAY),
        "top_models": lambda s, o: rankings.top_models(o),
        "top_vaults": lambda s, o: rankings.top_vaults(o),
        "power_on_hours_summary": lambda s, o: hours.power_on_hours_summary(o),
    }
    sql_forms = {
        "daily_vault_failures": lambda s, o: daily.daily_vault_failures_sql(s, stored_layout(o)),
        "top_models": lambda s, o: rankings.top_models_sql(s, stored_layout(o)),
        "top_vaults": lambda s, o: rankings.top_vaults_sql(s, stored_layout(o)),
        "power_on_hours_summary": lambda s, o: hours.power_on_hours_summary_sql(s, stored_layout(o)),
    }
    forms = sql_forms if form == "sql" else dataframe_forms
    if name not in forms:
        raise ValueError(f"no {form} form of report {name!r}")
    return forms[name]


def read_routes(spark: SparkSession, path: str, enabled_only: bool = True) -> list[Row]:
    """Publish routes in route order (a small control table)."""
    routes = spark.read.parquet(path)
    if enabled_only:
        routes = routes.filter(F.col("enabled"))
    return routes.orderBy("route_id").collect()


def _folder(root: str, relative: str) -> str:
    return f"{root.rstrip('/')}/{relative.strip('/')}"


def write_result_folder(spark: SparkSession, obs: DataFrame, route: Row, results_root: str) -> DataFrame:
    """Run a route's report over ``obs`` and write it to the route's result folder."""
    result = _report(route["result_name"], route["form"])(spark, obs)
    return publish_csv(
        spark,
        result,
        schema.RESULT_SCHEMAS[route["result_name"]],
        _folder(results_root, route["source_folder"]),
        single_file=route["result_name"] in SINGLE_FILE_RESULTS,
    )


def read_route_result(spark: SparkSession, route: Row, results_root: str) -> DataFrame:
    """A route's result folder read by header with the result's declared types."""
    return read_result_csv(spark, _folder(results_root, route["source_folder"]), schema.RESULT_SCHEMAS[route["result_name"]])


def make_result_folders(spark: SparkSession, obs: DataFrame, routes: list[Row], results_root: str) -> None:
    for route in routes:
        if route["store"] == "documents" or route["export_folder"] is not None:
            write_result_folder(spark, obs, route, results_root)


def _records(df: DataFrame, name: str = "record") -> DataFrame:
    return to_document(df).withColumnRenamed("document", name)


def export_results(spark: SparkSession, routes: list[Row], results_root: str, export_root: str) -> DataFrame:
    """Copy each exported route's result to its export folder as one CSV file, replacing earlier content.

    Returns every exported row, read back from the export folders, as a JSON record.
    """
    out = None
    for route in routes:
        if route["export_folder"] is None:
            continue
        target = _folder(export_root, route["export_folder"])
        write_csv_single(read_route_result(spark, route, results_root), target)
        back = read_result_csv(spark, target, schema.RESULT_SCHEMAS[route["result_name"]])
        rows = _records(back).select(
            F.lit(route["route_id"]).cast("long").alias("route_id"),
            F.lit(route["export_folder"]).alias("export_folder"),
            "record",
        )
        out = rows if out is None else out.unionByName(rows)
    return out if out is not None else spark.createDataFrame([], "route_id bigint, export_folder string, record string")


def publish_documents(
    spark: SparkSession,
    routes: list[Row],
    results_root: str,
    store_root: str | None,
    fmt: str = "json",
    options: dict[str, str] | None = None,
    run: str | None = None,
    mode: str | None = None,
) -> dict[int, int]:
    """Write one document per result row for every document route; returns rows sent per route.

    ``mode`` is ``append`` or ``overwrite`` for all routes, by default each route's own. Without ``store_root``, ``fmt`` names a connector and ``options`` its connection. Publishing
    again under the same ``run`` replaces that run's documents instead of adding to them.
    """
    sent = {}
    for route in routes:
        if route["store"] != "documents":
            continue
        result = read_route_result(spark, route, results_root)
        sent[route["route_id"]] = write_documents(
            result, route["target_database"], route["target_collection"], store_root, fmt, options,
            delivery=run and f"{run}-{route['route_id']}", mode=mode or route["write_mode"],
        )
    return sent


def published_documents(spark: SparkSession, routes: list[Row], store_root: str) -> DataFrame:
    """Documents present in the offline store for the document routes."""
    out = None
    for route in routes:
        if route["store"] != "documents":
            continue
        docs = read_documents(spark, store_root, route["target_database"], route["target_collection"]).select(
            F.lit(route["route_id"]).cast("long").alias("route_id"),
            F.lit(route["target_database"]).alias("target_database"),
            F.lit(route["target_collection"]).alias("target_collection"),
            "document",
        )
        out = docs if out is None else out.unionByName(docs)
    schema_ = "route_id bigint, target_database string, target_collection string, document string"
    return out if out is not None else spark.createDataFrame([], schema_)


def wide_column_rows(report_iso: DataFrame) -> DataFrame:
    """ISO daily report rows keyed ``<day>_<vault>`` with family ``details``."""
    return report_iso.select(
        row_key(F.col("date"), F.col("vault_id")).alias("row_key"),
        F.struct("date", "vault_id", "failure_count").alias("details"),
    )


def write_wide_column(spark: SparkSession, obs: DataFrame, routes: list[Row], store_root: str) -> DataFrame:
    """Upsert the ISO daily report into each wide-column route's table; returns the table rows."""
    table = spark.createDataFrame([], "row_key string, details struct<date:string,vault_id:int,failure_count:bigint>")
    for route in routes:
        if route["store"] != "wide_column":
            continue
        rows = wide_column_rows(_report(route["result_name"], route["form"])(spark, obs))
        table = upsert_wide_column(rows, store_root, route["target_database"], route["target_collection"])
    return table


def publish_through_connectors(
    spark: SparkSession, obs: DataFrame, routes: list[Row], connectors: Callable[[Row], tuple[str, dict[str, str]]]
) -> list[tuple[int, dict[str, str], int]]:
    """Run each route's report over ``obs`` and hand it to the connector of the route's store.

    ``connectors`` gives a route's connector format and connection options, for example
    ``("mongodb", {"connection.uri": ...})``; Spark's ``noop`` format rehearses a publication. Documents
    are appended or replace the collection, and wide-column rows are upserted, as each route says; any other
    write mode is an error, raised before anything is sent. Returns per route its id, the address that its
    connector received and the number of records.
    """
    modes = {"documents": DOCUMENT_MODES, "wide_column": ("upsert",)}
    for route in routes:
        if route["write_mode"] not in modes.get(route["store"], ()):
            raise ValueError(f"route {route['route_id']}: {route['store']} does not take write mode {route['write_mode']!r}")
    sent = []
    for route in routes:
        result = _report(route["result_name"], route["form"])(spark, obs)
        fmt, options = connectors(route)
        place = route["target_database"], route["target_collection"]
        if route["store"] == "documents":
            address = document_address(*place)
            records = write_documents(result, *place, None, fmt, options, mode=route["write_mode"])
        else:
            rows = wide_column_rows(result)
            address = wide_column_address(rows, *place)
            records = send_wide_column(rows, address, fmt, options)
        sent.append((route["route_id"], address, records))
    return sent


def publish_through_connectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rehearse the publication of ``data_dir``: per enabled route, where its connector would write how many records."""
    routes_path = table_path(data_dir, "publish_routes")
    sent = spark.createDataFrame(
        publish_through_connectors(
            spark, observations(spark, data_dir), read_routes(spark, routes_path), lambda route: ("noop", {})
        ),
        "route_id bigint, address map<string,string>, records bigint",
    )
    table = F.from_json(F.col("address")["catalog"], "table struct<namespace:string,name:string>")["table"]
    documents = F.concat_ws(".", F.col("address")["database"], F.col("address")["collection"])
    return sent.join(spark.read.parquet(routes_path), "route_id").select(
        "route_id",
        "store",
        F.when(table.isNotNull(), F.concat_ws(":", table["namespace"], table["name"])).otherwise(documents).alias("target"),
        "write_mode",
        F.col("address")["newtable"].cast("int").alias("regions"),
        "records",
    )


def write_csv_new_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the ISO daily report to a new folder (refusing an existing one) and read it back typed."""
    target = folder or work_folder(spark, "daily_vault_failures_iso")
    obs = normalize_observations(read_drive_days(spark, table_path(data_dir, "drive_days")))
    write_csv_new(daily.daily_vault_failures_iso(obs), target)
    return read_result_csv(spark, target, schema.DAILY_VAULT_FAILURES)


def write_wide_column_job(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert the ISO daily report of ``data_dir`` into the wide-column route's table."""
    obs = normalize_observations(read_drive_days(spark, table_path(data_dir, "drive_days")))
    routes = read_routes(spark, table_path(data_dir, "publish_routes"))
    return write_wide_column(spark, obs, routes, store_root or work_folder(spark, "wide_column_store"))


# One full run --------------------------------------------------------------------------------


def _delivery_path(run_root: str, route_id: int) -> str:
    return f"{run_root}/deliveries/route_{route_id}"


def fleet_report_run(
    spark: SparkSession,
    landing_root: str,
    history_path: str,
    routes_path: str,
    run_root: str,
    document_format: str = "json",
    document_options: dict[str, str] | None = None,
) -> DataFrame:
    """Landing files to published results in one session.

    Landing files name each line's number (``line_no``) and arrival (``arrived_at``) beside
    its fields. Ingests the landing files into a curated landing table, merges it into
    the history (committed once), then for each enabled route writes the
    report's result folder over the merged history, exports it, and appends
    documents or upserts wide-column rows. A route's delivery is recorded
    after it succeeds, so a rerun after a stop resumes with the routes not
    yet delivered; documents of a delivery that was stopped before its record
    are replaced, not doubled. With ``document_options`` the documents go
    through the connector ``document_format``. Returns one row per enabled route.
    """
    curated_landing = f"{run_root}/landing_curated"
    history_root = f"{run_root}/history"
    if read_history(spark, history_root) is None:
        lines = read_landing_csv(spark, landing_root).withColumns(
            {"arrived_at": F.col("arrived_at").cast("timestamp_ntz"), "line_no": F.col("line_no").cast("long")}
        )
        typed_landing(lines).write.mode("overwrite").parquet(curated_landing)
        merge_history_job(spark, history_path, spark.read.parquet(curated_landing), history_root, f"{run_root}/merge")
    merged = read_history(spark, history_root).drop("source")

    routes = read_routes(spark, routes_path)
    results_root, export_root = f"{run_root}/results", f"{run_root}/export"
    store_root = f"{run_root}/stores"
    for route in routes:
        marker = _delivery_path(run_root, route["route_id"])
        if path_exists(spark, f"{marker}/_SUCCESS"):
            continue
        result = write_result_folder(spark, merged, route, results_root)
        result_rows = result.count()
        if route["export_folder"] is not None:
            export_results(spark, [route], results_root, export_root)
        delivered = 0
        if route["store"] == "wide_column":
            rows = wide_column_rows(result)
            upsert_wide_column(rows, store_root, route["target_database"], route["target_collection"])
            delivered = rows.filter(F.col("row_key").isNotNull()).count()
        elif route["store"] == "documents":
            target = None if document_options is not None else store_root
            run = hashlib.sha256(run_root.encode()).hexdigest()[:16]
            sent = publish_documents(spark, [route], results_root, target, document_format, document_options, run)
            delivered = sent[route["route_id"]]
        spark.createDataFrame(
            [(route["route_id"], route["result_name"], route["form"], result_rows, delivered)],
            "route_id bigint, result_name string, form string, result_rows bigint, delivered bigint",
        ).coalesce(1).write.mode("overwrite").json(marker)
    return spark.read.schema(
        "route_id bigint, result_name string, form string, result_rows bigint, delivered bigint"
    ).json(f"{run_root}/deliveries/route_*").orderBy("route_id")

