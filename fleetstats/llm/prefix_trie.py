"""The trie of conversation prefixes, to see how many tokens shared beginnings would save.

Every distinct beginning of a conversation is a node: the first d turns (role, text) for every d,
from the empty root. The conversations that start with it are its members.

Sums over subtrees run in bands of `BAND` depths. A node adds its own values to its ancestors in its
band only. The tops of the bands form a tree of their own, `BAND` times less deep, which is summed
the same way. Then each completed top adds its total to the ancestors in the band above. So a node
is copied at most `BAND` times per level, and the levels grow with the logarithm of the depth.

Conversations are ordered by turn, null first; equal turn numbers keep a fixed order. Null roles and
texts count as empty. Rows without a conv_id are left out. One conversation's turns are put in order in
one task, which spills but never holds them; no node's members are gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.llm.common import saved, word_count

BAND = 8
#: Conversations whose ids are joined to one text before they are digested: 2**12 neighbouring ids.
ID_BITS = 12
VALUES = ["n_leaves", "saved_tokens"]


def prefix_paths(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, from 0: conv_id, depth, node, parent, words, last.

    `node` is a 128-bit hash of all turns up to the depth. `conv_ids` may add conversations without turns.
    """
    text = F.coalesce("text", F.lit(""))
    turn = [F.coalesce("role", F.lit("")), text]
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(True).alias("spoken"), "turn",
        F.xxhash64(*turn).alias("a"), F.xxhash64(F.lit("second"), *turn).alias("b"), word_count(text).alias("words"),
    )
    ids = turns.select("conv_id")
    if conv_ids is not None:
        ids = ids.union(conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    none = F.lit(None)
    starts = ids.distinct().select(
        "conv_id", F.lit(False).alias("spoken"), none.alias("turn"), none.alias("a"), none.alias("b"), F.lit(0).alias("words")
    )
    order = Window.partitionBy("conv_id").orderBy("spoken", F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    own = [F.when(F.col("spoken"), F.xxhash64("depth", c)).otherwise(F.lit(0)) for c in ("a", "b")]
    placed = turns.union(starts).withColumn("depth", F.row_number().over(order) - 1).select("*", own[0].alias("x"), own[1].alias("y"))
    whole = placed.select("*", F.bit_xor("x").over(so_far).alias("p"), F.bit_xor("y").over(so_far).alias("q"))
    before = F.struct(F.col("p").bitwiseXOR(F.col("x")).alias("p"), F.col("q").bitwiseXOR(F.col("y")).alias("q"))
    return whole.select(
        "conv_id", "depth", F.struct("p", "q").alias("node"), F.when(F.col("spoken"), before).alias("parent"), "words",
        F.lead("depth").over(order).isNull().alias("last"),
    )


def _band_lines(paths: DataFrame, stride: int) -> DataFrame:
    """Per node of every `stride`-th depth: its ancestors in the band with itself (`line`), and for a
    band's top the nodes of the band above that lead to it (`above`)."""
    place = F.col("depth") / stride
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-BAND, 0)
    recent = paths.where(F.col("depth") % stride == 0).select(
        "node", (place % BAND).cast("int").alias("place"), F.collect_list("node").over(before).alias("recent")
    )
    top = F.col("place") == 0
    lines = recent.select(
        "node",
        F.slice("recent", -1 - F.col("place"), F.col("place") + 1).alias("line"),
        F.when(top, F.slice("recent", 1, F.size("recent") - 1)).alias("above"),
    )
    return lines.groupBy("node").agg(F.first("line").alias("line"), F.first("above").alias("above"))


def _passed_on(rows: DataFrame, line: str) -> DataFrame:
    return rows.select(F.explode(line).alias("node"), *VALUES)


def subtree_sums(paths: DataFrame, own: DataFrame, deepest: int, stride: int = 1) -> DataFrame:
    """Sums of `VALUES` over each node's subtree, itself included. `own` has the nodes of every `stride`-th depth."""
    sums = [F.sum(v).alias(v) for v in VALUES]
    rows = own.join(_band_lines(paths, stride), "node")
    if deepest < stride * BAND:
        return _passed_on(rows, "line").groupBy("node").agg(*sums)
    rows = saved(rows, "band_lines")
    within = saved(_passed_on(rows, "line").groupBy("node").agg(*sums), "band_sums")
    tops = rows.where("above is not null").select("node", "above")
    totals = subtree_sums(paths, within.join(tops.select("node"), "node"), deepest, stride * BAND)
    return within.union(_passed_on(totals.join(tops, "node"), "above")).groupBy("node").agg(*sums)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (p, q, ids) sorted by node and id to one digest per node."""
    current, digest = None, None
    for batch in batches:
        out = []
        for p, q, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (p, q) != current:
                if current:
                    out.append((*current, digest.hexdigest()))
                current, digest = (p, q), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(out)
    if current:
        yield _digest_rows([(*current, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["p", "q", "ends"])


def end_digests(paths: DataFrame) -> DataFrame:
    """Per node where conversations end: SHA-256 of their ids, ascending, joined by commas."""
    ends = paths.where("last").select("node.p", "node.q", F.shiftright("conv_id", ID_BITS).alias("piece"), "conv_id")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy("p", "q", "piece").agg(ids.alias("ids"))
    in_order = pieces.repartition("p", "q").sortWithinPartitions("p", "q", "piece").select("p", "q", "ids")
    found = in_order.mapInArrow(_digests, "p bigint, q bigint, ends string")
    return found.select(F.struct("p", "q").alias("node"), F.col("ends").alias("ends_sha256"))


def prefix_trie(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node, named by its smallest member and depth.

    conv_id, depth, parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in the subtree),
    saved_tokens (words that members after the first repeat, over the subtree), ends_sha256 (who ends here).
    """
    paths = saved(prefix_paths(conversations, conv_ids), "prefix_paths")
    nodes = saved(
        paths.groupBy("depth", "node", "parent").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            F.max("words").alias("words"), F.sum(F.col("last").cast("long")).alias("ends"),
        ),
        "prefix_nodes",
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    leaf = (F.col("ends") == F.col("n_convs")).cast("long")
    own = nodes.select("node", leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = (
        nodes.join(subtree_sums(paths, own, deepest), "node")
        .join(children, "node", "left")
        .join(end_digests(paths), "node", "left")
        .join(parents, "parent", "left")
    )
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
