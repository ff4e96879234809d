"""Drop lines that many documents share, keeping each only in the newest document (largest doc_id).

A line's key is the line without white space at its ends, A-Z lower-cased. Only keys of at
least `LEAST_CHARS` code points found in at least `LEAST_DOCS` documents count as repeated;
shorter or rarer lines always stay.

Documents are taken up in batches, newest first. The keys of a batch are merged with the sorted
runs of all keys before it (`fleetstats.llm.line_runs`): a key without a match is new, so the
batch's largest doc_id owns it; the others only add to their count. Every other document of a
frequent key then loses its lines.

Null and empty texts are one empty line. Rows that share a doc_id count as one document and keep
or lose a line together; so do rows without one, as the oldest document of all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import saved, table
from fleetstats.llm.line_runs import LineRuns
from fleetstats.llm.word_hashes import slices

LEAST_CHARS = 20
LEAST_DOCS = 3
#: Batches that a table of documents is taken up in.
BATCHES = 4
#: Stands for a missing doc_id.
OLDEST = -(1 << 63)


def line_key(line: bytes) -> bytes | None:
    """Digest of a line's key; None if it is too short to count."""
    key = line.strip().lower()
    if len(key) < LEAST_CHARS or len(key.decode()) < LEAST_CHARS:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to the distinct keys of each document."""
    for batch in slices(batches, 1):
        ids, keys = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found = {line_key(line) for line in (text or "").encode().split(b"\n")} - {None}
            keys += found
            ids += [OLDEST if doc_id is None else doc_id] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], names=["key", "doc_id"])


def document_lines(docs: DataFrame, batches: int) -> DataFrame:
    """(key, doc_id, batch) of all documents; batch 0 has the largest ids."""
    cuts = docs.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)], F.lit(1000))).first()[0]
    newer = [(F.col("doc_id") <= cut).cast("int") for cut in cuts or ()]
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_keys, "key binary, doc_id bigint")
    return found.withColumn("batch", sum(newer, F.lit(0)))


def frequent_lines(lines: DataFrame, batches: int, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(key, last): the keys found in at least `least_docs` documents, and the largest doc_id that holds each."""
    runs = LineRuns(lines.sparkSession)
    try:
        for number in range(batches):
            pairs = lines.where(F.col("batch") == number)
            runs.add(pairs.groupBy("key").agg(F.max("doc_id").alias("last"), F.count_distinct("doc_id").alias("docs")))
        return saved(runs.totals().where(F.col("docs") >= least_docs).select("key", "last"), "frequent_lines")
    finally:
        runs.forget()


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, keys to drop) to (doc_id, n_lines, n_dropped, kept)."""
    for batch in slices(batches, 1):
        counts, kept = [], []
        for text, drop in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            lines = (text or "").encode().split(b"\n")
            gone = set(drop or ())
            left = [line for line in lines if line_key(line) not in gone] if gone else lines
            counts.append((len(lines), len(lines) - len(left)))
            kept.append(b"\n".join(left))
        columns = [pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *columns, pa.array(kept, pa.binary())], names=["doc_id", "n_lines", "n_dropped", "kept"]
        )


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """One row per document: doc_id, n_lines (before), n_dropped, kept (the text left, in UTF-8)."""
    lines = saved(document_lines(docs, batches), "document_lines")
    frequent = frequent_lines(lines, batches)
    surplus = lines.join(frequent, "key").where("doc_id < last").select("doc_id", "key")
    lists = surplus.groupBy(F.col("doc_id").alias("at")).agg(F.collect_set("key").alias("drop"))
    own = docs.select(F.col("doc_id").cast("long"), "text")
    joined = own.join(lists.hint("shuffle_hash"), F.coalesce("doc_id", F.lit(OLDEST)) == F.col("at"), "left")
    return joined.select("doc_id", "text", "drop").mapInArrow(
        _drop, "doc_id bigint, n_lines bigint, n_dropped bigint, kept binary"
    )


def document_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, the repeated ones dropped, and a digest of the text that is left."""
    left = drop_repeated_lines(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
