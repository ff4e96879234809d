"""Bring published reports in line with a corrected history.

Late landing readings change reports that are already in their stores. Publishing again would
append a second copy of every record and keep withdrawn ones. Instead the stored records are
matched with the new report by the report's key, and only what differs is touched: deliveries
with a changed or withdrawn record are written anew, new records are appended, and everything
else stays as it is. Whatever state a stopped run leaves, the next one starts from the records
that it finds, so it ends with the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstats import schema
from fleetstats.plans.hours import keep_earlier_quartiles
from fleetstats.plans.publish import wide_column_rows, write_result_folder
from fleetstats.session import work_folder
from fleetstats.sinks.stores import collection_path, table_root, write_documents
from fleetstats.sinks.tables import commit_table, path_exists, read_committed

CHANGES = ("unchanged", "replaced", "inserted", "deleted")


def compare_records(stored: DataFrame, report: DataFrame, keys: list[str]) -> DataFrame:
    """One row per record: its change, its `delivery`, and its `old` and `new` values.

    `stored` has the columns of `report` and `delivery`. NULL keys match each other. Of stored records with
    the same key one is matched, and the others are deleted.
    """
    values = report.columns
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy("delivery", *values))
    old = stored.select(F.struct(*values).alias("old"), "delivery", copy.alias("copy"))
    new = report.select(F.struct(*values).alias("new"), F.lit(1).alias("wanted"))
    same = F.col("copy") == F.col("wanted")
    for key in keys:
        same = same & F.col("old")[key].eqNullSafe(F.col("new")[key])
    change = (
        F.when(F.col("wanted").isNull(), "deleted")
        .when(F.col("copy").isNull(), "inserted")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("replaced")
    )
    return old.join(new, same, "full").select(change.alias("change"), "delivery", "old", "new")


def _stored_records(spark: SparkSession, route: Row, store_root: str) -> DataFrame:
    """The records that a route's store holds, with the delivery that each came in."""
    place = store_root, route["target_database"], route["target_collection"]
    columns = schema.RESULT_SCHEMAS[route["result_name"]]
    if route["store"] == "wide_column":
        table = read_committed(spark, table_root(*place))
        if table is not None:
            return table.select("details.*", F.lit("").alias("delivery"))
    elif path_exists(spark, collection_path(*place)):
        with_delivery = T.StructType([*columns.fields, T.StructField("delivery", T.StringType())])
        return spark.read.schema(with_delivery).json(collection_path(*place))
    return spark.createDataFrame([], columns).withColumn("delivery", F.lit(""))


def _write_changes(records: DataFrame, changes: dict[str, int], route: Row, store_root: str) -> None:
    place = route["target_database"], route["target_collection"]
    kept = records.where("change <> 'deleted'")
    if route["store"] == "wide_column":
        if changes.keys() - {"unchanged"}:
            commit_table(wide_column_rows(kept.select("new.*")), table_root(store_root, *place))
        return
    touched = records.where("change in ('replaced', 'deleted')").select("delivery").distinct()
    for delivery in [row["delivery"] for row in touched.collect()]:  # one for each earlier publication
        still = kept.where(F.col("delivery") == delivery).select("new.*")
        folder = f"{collection_path(store_root, *place)}/delivery={delivery}"
        still.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)
    if "inserted" in changes:
        write_documents(records.where("change = 'inserted'").select("new.*"), *place, store_root)


def correct_published_results(
    spark: SparkSession, obs: DataFrame, routes: list[Row], results_root: str, store_root: str
) -> DataFrame:
    """Make each route's report over `obs` again and bring its stored records in line with it.

    Returns per route how many records were unchanged, replaced, inserted and deleted. Stored quartiles stay
    while they are within the error that the new report allows. Rows without a row key stay out of wide-column tables.
    """
    counted = []
    for route in routes:
        report = write_result_folder(spark, obs, route, results_root)
        stored = _stored_records(spark, route, store_root)
        if route["store"] == "wide_column":
            report = wide_column_rows(report).where("row_key is not null").select("details.*")
        if route["result_name"] == "power_on_hours_summary":
            report = keep_earlier_quartiles(report, obs, stored)
        # The comparison is written first, because the records it reads are about to be replaced.
        compared = work_folder(spark, "compared_records")
        compare_records(stored, report, schema.RESULT_KEYS[route["result_name"]]).write.parquet(compared)
        records = spark.read.parquet(compared)
        changes = {row["change"]: row["count"] for row in records.groupBy("change").count().collect()}
        _write_changes(records, changes, route, store_root)
        counted.append((route["route_id"], route["result_name"], *[changes.get(c, 0) for c in CHANGES]))
    columns = ", ".join(f"{c} bigint" for c in CHANGES)
    return spark.createDataFrame(counted, f"route_id bigint, result_name string, {columns}")
