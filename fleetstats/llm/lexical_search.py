"""Rank all documents for each query text by shared terms, exactly, with dense matrix products.

Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A rare term counts
more than a frequent one, and each further occurrence in a document adds less, the less the
longer the document is (the BM25 family, in whole numbers):

    weight(term)         = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    impact(tf, document) = (10**9 * tf) div (1000 * tf + 8 * m),  m = 25 + (75 * n * N) div L

N counts the documents with a term, L their terms, n a document's terms, df the documents that
hold the term. A score is the sum of weight * impact over the query's terms, repeats included.

Queries are taken in tiles, each with the compact vocabulary of its own terms. A task fills tiles
of document impacts and multiplies them with the tile's weights in float64. An impact is at most
10**6, so tiles of terms are cut where a sum could reach 2**53; below that, float64 is exact.
The tiles' products add up as 64-bit integers. Every task keeps its best documents per query;
equal scores go by ascending doc_id, so ties at the edge of a tile lose nobody.

The queries must fit into memory in blocks of `BLOCK_BYTES` of text; each block reads the documents
anew. Query rows with the same id and text count once; with different texts, each is a query of its own.
Null texts have no terms. Documents without a doc_id count in N, L and df but aren't returned.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.llm.common import saved, table
from fleetstats.llm.word_hashes import slices

BEST = 10
IMPACT_LIMIT = 10**6
EXACT = 1 << 53
#: Documents, queries and terms of a tile.
TILE_DOCS = 512
TILE_QUERIES = 256
TILE_TERMS = 4096
#: Text of the queries that go through the documents together.
BLOCK_BYTES = 4 << 20

_FOLD = bytes(
    ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256)
)


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def term_weight(docs: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))


def _counts(vocabulary: frozenset[bytes]):
    """Texts to partial sums (term, n): documents per term of the vocabulary, all documents, all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, docs, total = Counter(), 0, 0
        for batch in slices(batches, 0):
            for text in batch.column(0).to_pylist():
                found = terms(text)
                docs += bool(found)
                total += len(found)
                holding.update(vocabulary.intersection(found))
        names = [*holding, b" documents", b" terms"]
        values = [*holding.values(), docs, total]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(values, pa.int64())], names=["term", "n"])

    return run


class QueryTile:
    """Some queries' term weights as exact matrices: `parts` lists (terms, weights of terms x queries)."""

    def __init__(self, queries: list[Counter], weight: dict[bytes, int]):
        most = EXACT // IMPACT_LIMIT - 1
        columns = []
        for term in sorted(set().union(*queries)):
            whole = np.array([q[term] * weight[term] for q in queries], np.int64)
            while whole.any():  # a weight too large for one column takes several
                columns.append((term, np.minimum(whole, most)))
                whole = whole - columns[-1][1]
        self.parts, held, load = [], [], np.zeros(len(queries), np.int64)
        for term, row in columns:
            if held and (len(held) == TILE_TERMS or (load + row).max() > most):
                self.parts.append(self._part(held))
                held, load = [], np.zeros(len(queries), np.int64)
            held.append((term, row))
            load = load + row
        if held:
            self.parts.append(self._part(held))

    @staticmethod
    def _part(held: list[tuple[bytes, np.ndarray]]) -> tuple[dict[bytes, int], np.ndarray]:
        return {term: k for k, (term, _) in enumerate(held)}, np.array([row for _, row in held], np.float64)

    def scores(self, docs: list[dict[bytes, int]]) -> np.ndarray:
        """Documents (term to impact) x queries."""
        total = 0
        for places, weights in self.parts:
            impacts = np.zeros((len(docs), len(places)))
            for row, doc in zip(impacts, docs, strict=True):
                shared = places.keys() & doc.keys()
                row[[places[t] for t in shared]] = [doc[t] for t in shared]
            total = total + (impacts @ weights).astype(np.int64)
        return total


def _best(scores: np.ndarray, ids: np.ndarray, best: int) -> np.ndarray:
    """Places of the highest scores above 0; equal ones by ascending id."""
    at = np.flatnonzero(scores > 0)
    if len(at) > best:
        edge = np.partition(scores[at], len(at) - best)[len(at) - best]
        at = at[scores[at] >= edge]
    return at[np.lexsort((ids[at], -scores[at]))][:best]


def _rank(queries: list[Counter], weight: dict[bytes, int], docs: int, total: int, best: int):
    """(doc_id, text) to the task's best documents of each query: (query, doc_id, score)."""

    def impacts(found: list[bytes]) -> dict[bytes, int]:
        m = 25 + 75 * len(found) * docs // total
        counts = Counter(found)
        return {t: 10**9 * counts[t] // (1000 * counts[t] + 8 * m) for t in weight.keys() & counts.keys()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [QueryTile(queries[k : k + TILE_QUERIES], weight) for k in range(0, len(queries), TILE_QUERIES)]
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        held = []

        def settle() -> None:
            ids = np.array([doc_id for doc_id, _ in held], np.int64)
            for number, tile in enumerate(tiles):
                if not tile.parts:
                    continue
                for k, scores in enumerate(tile.scores([doc for _, doc in held]).T, number * TILE_QUERIES):
                    old_scores, old_ids = kept[k]
                    all_scores, all_ids = np.r_[old_scores, scores], np.r_[old_ids, ids]
                    at = _best(all_scores, all_ids, best)
                    kept[k] = all_scores[at], all_ids[at]
            held.clear()

        for batch in slices(batches, 1):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = terms(text)
                shared = impacts(found) if found and doc_id is not None else None
                if shared:
                    held.append((doc_id, shared))
                    if len(held) == TILE_DOCS:
                        settle()
        settle()
        rows = [np.repeat(np.arange(len(kept)), [len(ids) for _, ids in kept])]
        rows += [np.concatenate([k[side] for k in kept]) if kept else np.zeros(0, np.int64) for side in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], names=["query", "doc_id", "score"])

    return run


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Distinct (item_id, text) in blocks of about BLOCK_BYTES."""
    block, size = [], 0
    for row in queries.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def _search_block(block: list[tuple], docs: DataFrame, ids: str, best: int) -> DataFrame:
    spark = docs.sparkSession
    queries = [Counter(terms(text)) for _, text in block]
    vocabulary = frozenset().union(*queries)
    sums = docs.select("text").mapInArrow(_counts(vocabulary), "term binary, n bigint").groupBy("term").agg(F.sum("n"))
    holding = {bytes(term): n for term, n in sums.collect()}  # no larger than the block's vocabulary
    n_docs, total = holding.get(b" documents", 0), holding.get(b" terms", 0)
    weight = {t: term_weight(n_docs, holding.get(t, 0)) for t in vocabulary if holding.get(t)}
    known = [Counter({t: n for t, n in q.items() if t in weight}) for q in queries]
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _rank(known, weight, n_docs, total, best), "query bigint, doc_id bigint, score bigint"
    )
    # First the best of a thousand groups of tasks, so that no query gathers every task's in one place.
    order = [F.col("score").desc(), F.col("doc_id")]
    some = Window.partitionBy("query", "group").orderBy(*order)
    every = Window.partitionBy("query").orderBy(*order)
    grouped = found.withColumn("group", F.spark_partition_id() % 1000)
    ranked = grouped.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= best)
    ranked = ranked.withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= best)
    names = spark.createDataFrame([(k, row[0]) for k, row in enumerate(block)], f"query bigint, item_id {ids}")
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(queries: DataFrame, docs: DataFrame, best: int = BEST) -> DataFrame:
    """Queries (item_id, text) and documents to each query's `best` documents: item_id, rank, doc_id, score."""
    ids = queries.schema["item_id"].dataType.simpleString()
    found = None
    for block in _blocks(queries):
        part = saved(_search_block(block, docs, ids, best), "search_results")
        found = part if found is None else found.union(part)
    return found


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item, to judge how much of it the corpus gives away."""
    return search(table(spark, data_dir, "benchmark"), table(spark, data_dir, "documents"))
