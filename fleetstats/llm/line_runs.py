"""Keys met so far, kept as levelled sorted runs, and new batches told apart from them.

Each batch's new keys are written as a run: one file per bucket, sorted by key. A level is a
table of such runs. When it holds `FANOUT` of them, they are merged into one run of the next
level, so a batch meets few runs, and a key is rewritten once per level only. As all levels
are bucketed alike, Spark merges a batch with them without shuffling them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.session import work_folder

#: Runs that a level holds before they are merged.
FANOUT = 2


class LineRuns:
    """Rows (key, last, docs): `last` names who brought the key first, `docs` counts its documents since.

    A key has one row with `known` false, from the batch that brought it, and may have
    further rows with `known` true, which only add to `docs`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        #: Per level, the name of its table and the number of runs in it.
        self.levels: list[tuple[str, int]] = []
        self.tables: list[str] = []

    def add(self, batch: DataFrame) -> None:
        """Take up a batch (key, last, docs) with one row per key."""
        met = []
        for table, runs in self.levels:
            if runs:
                met.append(f"met_{len(met)}")
                held = self.spark.table(table).where("not known").select("key", F.lit(True).alias(met[-1]))
                batch = batch.join(held, "key", "left")
        known = F.coalesce(*met, F.lit(False)) if met else F.lit(False)
        self._write(batch.select("key", "last", "docs", known.alias("known")), 0)
        self._compact()

    def _write(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append(("", 0))
        table, runs = self.levels[level]
        if not runs:
            table = f"line_runs_{uuid.uuid4().hex}"
            self.tables.append(table)
        writer = rows.write.mode("append").partitionBy("known").bucketBy(self.buckets, "key").sortBy("key")
        if not runs:
            writer = writer.option("path", work_folder(self.spark, table))
        writer.saveAsTable(table)
        self.levels[level] = (table, runs + 1)

    def _compact(self) -> None:
        for level, (table, runs) in enumerate(self.levels):
            if runs == FANOUT:
                self._write(_merged(self.spark.table(table), "known"), level + 1)
                self.levels[level] = ("", 0)

    def totals(self) -> DataFrame:
        """(key, last, docs) over all batches. Moves every run up into one table first."""
        *lower, top = [level for level, (_, runs) in enumerate(self.levels) if runs]
        for level in lower:
            self._write(_merged(self.spark.table(self.levels[level][0]), "known"), top)
            self.levels[level] = ("", 0)
        return _merged(self.spark.table(self.levels[top][0]))

    def forget(self) -> None:
        """Take the tables out of the catalog. Their files stay below the shared folder."""
        for table in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merged(rows: DataFrame, *keep: str) -> DataFrame:
    return rows.groupBy("key", *keep).agg(
        F.max(F.when(~F.col("known"), F.col("last"))).alias("last"), F.sum("docs").alias("docs")
    )
