"""Link near-duplicate documents: an exact join of word-shingle sets on Jaccard similarity.

Documents with equal sets are merged first. What finds the other pairs depends on the
size of the smaller set, and the boundary is where the costs cross.

* Light (small sets): similar sets of sizes a and b share some fixed number of shingles.
  Each set lists all its subsets of exactly that size. Few other sets have one of them,
  but their number explodes with the size.
* Heavy (large sets): the shingles are dealt by hash into more parts than two similar sets
  can differ in, so at least one part is the same in both. The inverted list of a part
  names the sets that have it.

Scanning a list compares bit sketches, which never reject a similar pair. The documents
that remain are compared shingle by shingle within their group.

No task holds a list or group with very many members. It is split into slices first, and
a few of its members, the pivots, join every slice, so near copies of one text end up in one
part however many they are. Only members outside the largest part are then compared with
all others, in tiles; members of one part need no comparison, as they are linked already.

Null texts and texts without words have an empty set and link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.llm.common import saved, table
from fleetstats.llm.components import connected_components
from fleetstats.llm.word_hashes import Words, grams, mix, slices

WORDS = 3
PERCENT = 90

#: Members of a list or group that one task compares at most with as many others.
TILE = 1000
#: Members of a large list or group that are compared with all its others first.
PIVOTS = 16


def overlap(a: int, b: int, percent: int) -> int:
    """Shingles that sets of sizes a and b must share to be similar: 100 * shared >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(size: int, percent: int, most: int) -> list[tuple[int, int, int]]:
    """(smaller, larger, subset size) of the pairs of sizes for which a set lists subsets; smaller is up to `most`."""
    pairs = {(size, b) for b in range(size, size * 100 // percent + 1)}
    pairs |= {(a, size) for a in range(-(-size * percent // 100), size)}
    return [(a, b, k) for a, b in sorted(pairs) if a <= most and (k := overlap(a, b, percent)) <= a]


def difference(size: int, percent: int) -> int:
    """Most shingles that only one of two similar sets has, the smaller having `size`."""
    return size * (100 - percent) // percent


def part_count(level: int, percent: int) -> int:
    """Parts that sets are dealt into if the smaller has under 2 ** (level + 1) shingles: more than can differ."""
    most = difference((2 << level) - 1, percent)
    return most + 3 + most // 8


def listed_parts(sizes: np.ndarray, level: int, percent: int) -> np.ndarray:
    """How many parts, from the first on, two sets list if the smaller has one of these sizes.

    One more than can differ is enough for a part in common. Some more make up for parts
    without shingles, which are in common too often to be listed.
    """
    m, most = part_count(level, percent), sizes * (100 - percent) // percent
    empty = np.exp(-sizes / m)
    wanted = (most + 1) / (1 - empty) + 4 * np.sqrt((most + 1) * empty)
    return np.clip(np.ceil(wanted).astype(np.int64), most + 1, m)


def light_limit(percent: int) -> int:
    """Largest smaller size for which listing subsets costs less than dealing parts and comparing whole sets."""
    size = 1
    while True:
        listed = sum(comb(size, k) for _, _, k in subset_sizes(size, percent, size))
        if listed > 2 * size + part_count(size.bit_length() - 1, percent):
            return size - 1
        size += 1


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer words than `size` are one shingle."""
    return np.unique(grams(words, min(size, len(words)))) if len(words) else words


def sketch(found: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit, for 2 to 4 bits a shingle."""
    bits = max(64, 2 << len(found).bit_length())
    odd = np.bincount(((found >> np.uint64(20)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _tag(*numbers: int) -> np.uint64:
    return mix(np.array([hash(numbers) & (2**64 - 1)], np.uint64))[0]


def list_keys(found: np.ndarray, percent: int, most: int) -> np.ndarray:
    """The lists that a set of shingles enters."""
    n, keys = len(found), []
    mixed = mix(found)
    if n * percent <= most * 100:
        total = mixed.sum()
        for a, b, k in subset_sizes(n, percent, most):
            left_out = [sum(c) & (2**64 - 1) for c in combinations(mixed.tolist(), n - k)]
            keys.append(mix((total - np.array(left_out, np.uint64)) ^ _tag(a, b)))
    top = n.bit_length() - 1
    for level in (top - 1, top) if n > most else ():
        smaller = np.arange(max(-(-n * percent // 100), 1 << level, most + 1), min(n, (2 << level) - 1) + 1)
        if not len(smaller):
            continue
        m, listed = part_count(level, percent), listed_parts(smaller, level, percent)
        part = ((found >> np.uint64(8)) % np.uint64(m)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        filled = part[order][starts]
        tags = mix(np.arange(m, dtype=np.uint64) ^ _tag(level))
        keys.append((np.add.reduceat(mixed[order], starts) ^ tags[filled])[filled < listed.max()])
        # If so few of the listed parts have shingles that all of them may differ, the others count as well.
        few = np.searchsorted(filled, listed) <= smaller * (100 - percent) // percent
        if few.any():
            keys.append(np.delete(tags, filled)[: max(0, listed[few].max() - np.searchsorted(filled, listed[few].max()))])
    return np.unique(np.concatenate(keys)).view(np.int64) if keys else np.zeros(0, np.int64)


SKETCHES = "doc_id bigint, n bigint, set_a bigint, set_b bigint, sketch binary, keys array<bigint>"


def _sketches(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    most = light_limit(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = Words(batch.column(1), fold=True)
            sets = [shingles(words.of(k), size) for k in range(batch.num_rows)]
            names = [
                np.array([mix(s).sum(), mix(~s).sum()], np.uint64).view(np.int64).tolist() if len(s) else (0, 0) for s in sets
            ]
            keys = [list_keys(s, percent, most) if len(s) else np.zeros(0, np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([x[0] for x in names], pa.int64()),
                pa.array([x[1] for x in names], pa.int64()),
                pa.array([sketch(s) if len(s) else b"" for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SKETCHES.split(", ")])

    return run


def slices_with_pivots(members: DataFrame) -> DataFrame:
    """Tiles (key, low, high, id, part) that hold each member (key, id, members) once, and the pivots of its key."""
    placed = members.withColumn("slices", F.ceil(F.col("members") / TILE).cast("int"))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("id"), "slices").cast("int"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("id", "key"), "id"))
    pivots = placed.where("slices > 1").withColumn("rank", rank).where(F.col("rank") <= PIVOTS)
    copies = pivots.withColumn("low", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).where("low <> own")
    both = placed.select("key", F.col("own").alias("low"), "id").union(copies.select("key", "low", "id"))
    return both.select("key", "low", F.lit(0).alias("high"), "id", F.col("id").alias("part"))


def open_tiles(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Tiles (key, low, high, id, part) in which members outside the largest part of a large key meet all its others.

    `parts` (id, component) says what is linked already. A key whose members are all in one part has no tiles.
    """
    # A member is in many lists. Its part is looked up once for all of them.
    keys = members.where(F.col("members") > TILE).groupBy("id").agg(F.collect_list("key").alias("keys"))
    placed = keys.join(parts, "id", "left").select(F.explode("keys").alias("key"), "id", F.coalesce("component", "id").alias("part"))
    sizes = placed.groupBy("key", "part").agg(F.count("*").alias("rows"))
    blocks = lambda rows: F.ceil(rows * 2 / TILE).cast("int")
    largest = sizes.groupBy("key").agg(
        F.max_by("part", F.struct("rows", "part")).alias("main"),
        blocks(F.sum("rows") - F.max("rows")).alias("open"),
        blocks(F.max("rows")).alias("settled"),
    )
    placed = placed.join(largest.where("open > 0"), "key")
    outside, place = F.col("part") != F.col("main"), F.xxhash64("id")
    own = F.when(outside, F.pmod(place, "open")).otherwise(F.col("open") + F.pmod(place, "settled")).cast("int")
    met = F.col("open") + F.when(outside, F.col("settled")).otherwise(0)
    spread = placed.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
    return spread.where("own <> other").select(
        "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "part"
    )


def _compare_tiles(rows: DataFrame, similar: Callable) -> DataFrame:
    """Rows (key, low, high, id, part, n, data) to links (a, b) that connect the similar ones of each tile.

    Rows of one part are linked already.
    """

    def links(ids: list[int], parts: list[int], sizes: list[int], data: list[bytes]) -> list[tuple[int, int]]:
        group = np.unique(np.array(parts, np.int64), return_inverse=True)[1]
        found = []
        test = similar(np.array(sizes), data)
        for i in range(1, len(ids)):
            while len(rest := np.flatnonzero(group[:i] != group[i])):
                j = test(i, rest)
                if j is None:
                    break
                found.append((ids[i], ids[j]))
                group[group == group[i]] = group[j]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, ([], [], [], [])
        for batch in batches:
            found = []
            for *name, id_, part, n, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != tile:
                    found += links(*held)
                    tile, held = name, ([], [], [], [])
                for column, value in zip(held, (id_, part, n, data), strict=True):
                    column.append(value)
            yield _edges(found)
        yield _edges(links(*held))

    return (
        rows.select("key", "low", "high", "id", "part", "n", "data")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "id")
        .mapInArrow(run, "a bigint, b bigint")
    )


def linked_within(members: DataFrame, data: Callable[[DataFrame], DataFrame], similar: Callable) -> DataFrame:
    """Members (key, id) to the parts (id, component) that links between similar members of a key connect.

    `data` gives the columns id, n and data that `similar` compares, at least for the ids that it is passed.
    """
    counts = members.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = members.join(counts, "key")
    first = slices_with_pivots(members).join(data(members.select("id")), "id")
    parts = connected_components(_compare_tiles(first, similar))
    rest = saved(open_tiles(members, parts), "open_tiles")
    if rest.isEmpty():
        return parts
    more = _compare_tiles(rest.join(data(rest.select("id")), "id"), similar)
    return connected_components(parts.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _by_sketch(percent: int) -> Callable:
    """Test whether sketches differ in no more bits than similar sets can differ in shingles."""

    def prepare(sizes: np.ndarray, data: list[bytes]) -> Callable:
        width = min(map(len, data), default=0)
        bits = np.stack([_folded(np.frombuffer(d, "<u8"), width // 8) for d in data]) if data else None

        def test(i: int, rest: np.ndarray) -> int | None:
            both = sizes[rest] + sizes[i]
            allowed = both - 2 * -(-percent * both // (100 + percent))
            apart = np.bitwise_count(bits[rest] ^ bits[i]).sum(1)
            fits = np.flatnonzero((apart <= allowed) & (np.abs(sizes[rest] - sizes[i]) <= allowed))
            return int(rest[fits[0]]) if len(fits) else None

        return test

    return prepare


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    while len(bits) > width:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def _by_shingles(percent: int) -> Callable:
    """Test the similarity itself on sorted shingle hashes."""

    def prepare(sizes: np.ndarray, data: list[bytes]) -> Callable:
        sets = [np.frombuffer(d, np.uint64) for d in data]

        def test(i: int, rest: np.ndarray) -> int | None:
            for j in rest.tolist():
                need = overlap(int(sizes[i]), int(sizes[j]), percent)
                if need <= min(sizes[i], sizes[j]) and len(np.intersect1d(sets[i], sets[j], True)) >= need:
                    return j
            return None

        return test

    return prepare


def _contents(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = Words(batch.column(1), fold=True)
            sets = [shingles(words.of(k), size) for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets])],
                names=["id", "n", "data"],
            )

    return run


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id linked with it, over any steps)."""
    own = docs.select("doc_id", "text")
    sketches = saved(own.mapInArrow(_sketches(words, percent), SKETCHES), "sketches")
    name = ["set_a", "set_b"]
    sets = sketches.where("n > 0").groupBy(*name).agg(F.min("doc_id").alias("id"), F.any_value("sketch").alias("data"))
    sets = saved(sets, "shingle_sets")
    of_doc = saved(sketches.select("doc_id", "n", *name).join(sets.select(*name, "id"), name, "left"), "set_of_document")

    entries = sketches.select(F.explode("keys").alias("key"), "doc_id")
    shared = entries.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key")
    listed = entries.join(shared, "key").join(of_doc.where("id is not null").select("doc_id", "id"), "doc_id")
    listed = saved(listed.select("key", "id").distinct(), "lists")
    own_size = of_doc.where("doc_id = id").groupBy("id").agg(F.max("n").alias("n"))
    signatures = sets.select("id", "data").join(own_size, "id")
    groups = saved(linked_within(listed, lambda ids: signatures, _by_sketch(percent)), "candidates")

    def contents(ids: DataFrame) -> DataFrame:
        texts = own.join(ids, F.col("doc_id") == F.col("id"), "left_semi")
        return texts.mapInArrow(_contents(words), "id bigint, n bigint, data binary")

    linked = linked_within(groups.select(F.col("component").alias("key"), "id"), contents, _by_shingles(percent))
    return of_doc.join(linked, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those linked to one with a smaller doc_id, with all their columns."""
    kept = near_duplicates(docs, words, percent).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(table(spark, data_dir, "documents"))
