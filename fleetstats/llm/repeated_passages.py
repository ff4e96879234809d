"""Remove passages that already occur earlier in the corpus, word for word.

A passage is any window of `WINDOW` words. It is repeated if the same words also start in
a document with a smaller doc_id, or earlier in the same document.

1. Every window has an anchor, its smallest hash of `GRAM` neighbouring words. Equal windows
   have equal anchors, and neighbouring windows mostly share one, so a document falls into
   short segments. Segments whose anchor occurs once in the corpus can't repeat anything.
2. Segments that are equal as a whole are merged; all but the first are repeated throughout.
3. Anchors with different segments are dealt to shards. Each shard builds a compressed
   FM-index and streams its segments through it. Where at least `WINDOW` words match, the
   index names the first place they start at, and later ones are removed.

Anchors with over `HOT_ANCHOR` segments would fill a shard, so their segments are cut into
single windows, which step 2 settles alone. Tasks know these anchors by a table of `HOT_BITS`
bits, whose size doesn't depend on the corpus. An anchor that shares its bit with a frequent one
is cut too, which costs time but changes no result.

Null texts have no words. Texts of under `WINDOW` words stay as they are. Rows with the same
doc_id count as one document; they lose what is repeated in any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import saved, table
from fleetstats.llm.fm_index import FMIndex
from fleetstats.llm.word_hashes import Words, grams, mix, slices

WINDOW = 20
GRAM = 5
#: Most windows of a segment; so its first and last window together cover all its words.
SEGMENT = WINDOW - GRAM + 1
#: Most segments of an anchor that go into a shard.
HOT_ANCHOR = 2_000
#: Bits of the table of frequent anchors (8 MiB), a power of two.
HOT_BITS = 1 << 26
#: Words after which a shard is full; it also takes the rest of its last anchor.
SHARD_WORDS = 1 << 18

SEGMENTS = "anchor bigint, content bigint, loops boolean, hot boolean, doc_id bigint, start bigint, windows bigint"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def frequent_anchors(counts: DataFrame) -> np.ndarray:
    """The table of anchors that have over `HOT_ANCHOR` segments in `counts` (anchor, n); empty if none has."""
    bit = F.col("anchor").bitwiseAND(F.lit(HOT_BITS - 1))
    pages = (
        counts.where(F.col("n") > HOT_ANCHOR)
        .groupBy(F.shiftright(bit, 15).alias("page"))  # a bitmap of Spark has 2^15 bits
        .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
        .collect()
    )
    if not pages:
        return np.zeros(0, np.uint8)
    table = np.zeros((HOT_BITS >> 15, 1 << 12), np.uint8)
    for page, bits in pages:
        table[page] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _is_hot(anchor: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(anchor), bool)
    bit = anchor & np.uint64(8 * len(table) - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def segments(words: Words, hot: np.ndarray) -> dict[str, np.ndarray]:
    """The segments of several texts; `doc` is the place of the text. Those with a hot anchor are single windows."""
    n = len(words.hashes) - WINDOW + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("anchor", "content", "loops", "hot", "doc", "start", "windows")}
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:n]
    inside = np.arange(n) + WINDOW <= words.first[doc + 1]
    anchor = _lowest(grams(words.hashes, GRAM), SEGMENT)
    whole = grams(words.hashes, WINDOW)
    at = np.flatnonzero(inside)
    doc, anchor, whole = doc[at], anchor[at], whole[at]
    if not len(at):
        return segments(Words(pa.array([], pa.string())), hot)
    fresh = np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]
    place = np.arange(len(at))
    run = place - np.maximum.accumulate(np.where(fresh, place, 0))
    is_hot = _is_hot(anchor, hot)
    starts = np.flatnonzero((run % SEGMENT == 0) | is_hot)
    owner = np.cumsum((run % SEGMENT == 0) | is_hot) - 1
    loops = np.zeros(len(starts), bool)
    for k in range(1, SEGMENT):
        loops[owner[k:][(whole[k:] == whole[:-k]) & (owner[k:] == owner[:-k])]] = True
    windows = np.diff(starts, append=len(at))
    single = is_hot[starts]
    content = mix(whole[starts] * np.uint64(3) + whole[starts + windows - 1] + windows.astype(np.uint64))
    return {
        "anchor": np.where(single, whole[starts], anchor[starts]).view(np.int64),
        "content": content.view(np.int64),
        "loops": loops,
        "hot": single,
        "doc": doc[starts],
        "start": at[starts] - words.first[doc[starts]],
        "windows": windows,
    }


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 0):
        found = segments(Words(batch.column(0)), np.zeros(0, np.uint8))
        twice = found["anchor"][found["loops"].astype(bool)]  # a segment that repeats itself needs no other
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[found["anchor"], twice], pa.int64())], names=["anchor"])


def _segments(hot: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = segments(Words(batch.column(1)), hot)
            found["doc_id"] = batch.column(0).take(pa.array(found.pop("doc"), pa.int64()))
            kinds = {"loops": pa.bool_(), "hot": pa.bool_()}
            names = [c.split()[0] for c in SEGMENTS.split(", ")]
            columns = [pa.array(found[c]).cast(kinds.get(c, pa.int64())) for c in names[:4]]
            columns += [found["doc_id"], *(pa.array(found[c], pa.int64()) for c in names[5:])]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _segment_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with a list of their segments to one row per segment with its word hashes."""
    for batch in slices(batches, 1):
        lists = batch.column(2)
        if lists.null_count == len(lists):
            continue
        words = Words(batch.column(1))
        ids, rows = batch.column(0).to_pylist(), lists.to_pylist()
        out = [
            (s["anchor"], ids[k], s["start"], words.of(k)[s["start"] : s["start"] + s["windows"] + WINDOW - 1].tobytes())
            for k, found in enumerate(rows)
            for s in found or ()
        ]
        columns = zip(*out, strict=True) if out else ((), (), (), ())
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["anchor", "doc_id", "start", "words"]
        )


def repeated_words(doc_id: np.ndarray, start: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the index of a shard, stream its segments through it, and return (segment, begin, end) of repeats."""
    index = FMIndex(words, lengths)
    segment = np.repeat(np.arange(len(lengths)), lengths)
    offset = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    length, low, high = index.matching_statistics(words, WINDOW, np.flatnonzero(offset >= WINDOW - 1))
    full = np.flatnonzero(length == WINDOW)

    # The order of places in the corpus, by suffix; ends of segments come last.
    place = np.lexsort((start[segment] + offset, doc_id[segment]))
    rank = np.empty(len(words), np.int64)
    rank[place] = np.arange(len(words))
    by_text = np.full(len(index.order) + 1, len(words))
    by_text[index.places] = rank
    by_suffix = np.append(by_text[index.order], len(words))

    # Ranges of matches of the same length are equal or apart.
    ranges, which = np.unique(low[full], return_inverse=True)
    ends = np.zeros(len(ranges), np.int64)
    ends[which] = high[full]
    if not len(ranges):
        return np.zeros((0, 3), np.int64)
    earliest = np.minimum.reduceat(by_suffix, np.stack([ranges, ends], 1).ravel())[::2]
    first_word = full - WINDOW + 1
    later = first_word[rank[first_word] > earliest[which]]
    if not len(later):
        return np.zeros((0, 3), np.int64)
    cut = np.flatnonzero(np.r_[True, np.diff(later) > 1])
    begin, end = later[cut], later[np.r_[cut[1:] - 1, len(later) - 1]] + WINDOW
    return np.stack([segment[begin], offset[begin], offset[begin] + end - begin], 1)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor to the repeated ranges (doc_id, begin, end), one index per shard."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        doc_id, start = (rows.column(c).to_numpy() for c in ("doc_id", "start"))
        words = [np.frombuffer(w, np.uint64) for w in rows.column("words").to_pylist()]
        found = repeated_words(doc_id, start, np.concatenate(words), np.array([len(w) for w in words]))
        place = start[found[:, 0]]
        columns = [doc_id[found[:, 0]], place + found[:, 1], place + found[:, 2]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "begin", "end"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(3).nbytes // 8
        if size >= SHARD_WORDS:
            rows = pa.Table.from_batches(held)
            anchors = rows.column("anchor").to_numpy()
            whole = int(np.argmax(anchors == anchors[-1]))
            if whole:
                yield settle(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
                size = sum(b.column(3).nbytes // 8 for b in held)
    if sum(b.num_rows for b in held):
        yield settle(pa.Table.from_batches(held))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, begin, end) of the repeated words of each document, counted from 0; ranges may overlap."""
    counts = saved(
        docs.select("text").mapInArrow(_anchors, "anchor bigint").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"),
        "anchors",
    )
    found = docs.mapInArrow(_segments(frequent_anchors(counts)), SEGMENTS)
    again = found.where("not hot").join(counts.select("anchor"), "anchor", "left_semi")
    merged = saved(again.union(found.where("hot")), "segments")
    # Written, so that the join below is a plain one, whose frequent keys Spark can split.
    contents = saved(
        merged.groupBy("anchor", "content").agg(
            F.min(F.struct("doc_id", "start")).alias("first"),
            F.max("loops").alias("loops"),
            F.max("windows").alias("windows"),
        ),
        "contents",
    )
    later = (
        merged.join(contents.select("anchor", "content", "first"), ["anchor", "content"])
        .where(F.struct("doc_id", "start") > F.col("first"))
        .select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))
    )

    variants = contents.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("any"))
    open_ = contents.join(variants.where("n > 1 or any").select("anchor"), "anchor", "left_semi")
    by_doc = open_.groupBy(F.col("first.doc_id").alias("at")).agg(
        F.collect_list(F.struct("anchor", F.col("first.start").alias("start"), "windows")).alias("list")
    )
    searched = (
        _with_lists(docs, by_doc)
        .mapInArrow(_segment_words, "anchor bigint, doc_id bigint, start bigint, words binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_search, "doc_id bigint, begin bigint, end bigint")
    )
    return later.union(searched)


def _with_lists(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """Documents with what belongs to them as last column. `lists` (at, list) is much smaller than the texts."""
    joined = docs.join(lists.hint("shuffle_hash"), docs["doc_id"] == lists["at"], "left")
    return joined.select(*[docs[c] for c in docs.columns], lists["list"].alias("list_of_doc"))


def _gone(n_words: int, ranges: list[dict]) -> np.ndarray:
    """Which of a document's words are inside a range."""
    depth = np.zeros(n_words + 1, np.int64)
    np.add.at(depth, [min(r["begin"], n_words) for r in ranges], 1)
    np.add.at(depth, [min(r["end"], n_words) for r in ranges], -1)
    return depth.cumsum()[:-1] > 0


def _kept_words(text: str | None, ranges: list[dict] | None) -> tuple[int, int, bytes]:
    """(words, removed words, the others joined by one blank)."""
    words = (text or "").encode().split()
    if not ranges:
        return len(words), 0, b" ".join(words)
    gone = _gone(len(words), ranges)
    return len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])


def _word_counts(digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
            rows = [_kept_words(text, ranges) for text, ranges in pairs]
            last = [hashlib.sha256(r[2]).hexdigest() if digest else r[2].decode() for r in rows]
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(last, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"]
            )

    return run


def ranges_by_document(docs: DataFrame) -> DataFrame:
    ranges = repeated_ranges(docs.select("doc_id", "text"))
    return ranges.groupBy(F.col("doc_id").alias("at")).agg(F.collect_list(F.struct("begin", "end")).alias("list"))


def remove_repeats(docs: DataFrame, digest: bool = False) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept (the words left, or their SHA-256 digest)."""
    own = docs.select("doc_id", "text")
    return _with_lists(own, ranges_by_document(own)).mapInArrow(
        _word_counts(digest), "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )


def _cut(text: str, ranges: list[dict]) -> str:
    """The text without the words in the ranges and the white space behind them."""
    data = text.encode()
    words = Words(pa.array([data]))
    gone = _gone(len(words.starts), ranges)
    change = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    bounds = np.r_[words.starts, len(data)][change].tolist()
    kept = zip([0, *bounds[1::2]], [*bounds[::2], len(data)], strict=True)
    return b"".join([data[a:b] for a, b in kept]).decode()


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, without their repeated passages; those with no word left go.

    Texts without a repeated passage stay as they are to the byte. A column n_chars follows the new text.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, names.index("text")):
            texts, ranges = batch.column(names.index("text")).to_pylist(), batch.column(len(names)).to_pylist()
            new = [_cut(t, r) if r else t for t, r in zip(texts, ranges, strict=True)]
            columns = {c: batch.column(k) for k, c in enumerate(names)}
            columns["text"] = pa.array(new, columns["text"].type)
            if "n_chars" in columns:
                sizes = [len(t) if t is not None else None for t in new]
                columns["n_chars"] = pa.array(sizes, pa.int64()).cast(columns["n_chars"].type)
            left = pa.array([not r or bool(t.strip()) for t, r in zip(new, ranges, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names).filter(left)

    return _with_lists(docs, ranges_by_document(docs)).mapInArrow(run, docs.schema)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeats(table(spark, data_dir, "documents"), digest=True).withColumnRenamed("kept", "kept_sha256")
