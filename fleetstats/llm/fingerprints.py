"""Document fingerprints: a quartile digest of hashed byte triplets.

Every triplet of neighbouring bytes falls into one of `BUCKETS` buckets. The digest
keeps, for each bucket, only the quartile its count falls into (two bits), and the text
length on a logarithmic scale. Small edits move few buckets across a quartile, so the
summed differences of two digests say how much two texts have in common.

Null texts count as empty. Equal texts have equal fingerprints, at any length. Rows without
a doc_id have no successor and are left out; rows with the same doc_id follow one another.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import advisory_bytes, table

BUCKETS = 256
#: Odd factors that spread the three bytes of a triplet over 32 bits.
FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
LENGTH_STEP = 1.25

#: Difference of two quartile codes 0 to 3; opposite ends weigh double.
CODE_DISTANCE = np.array([[0, 1, 2, 6], [1, 0, 1, 2], [2, 1, 0, 1], [6, 2, 1, 0]])
#: The score at which two texts have nothing in common; larger ones are cut to it.
MAX_DIFFERENCE = 1.5 * BUCKETS
#: Most tasks of the neighbour comparison; its bands are as large as the session's advisory partition size or more.
MAX_BANDS = 100_000
#: Ids looked at for each cut between bands, which bounds what is collected to choose the cuts.
IDS_PER_CUT = 20

RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprint(text: bytes) -> str:
    """Hex digest: one byte of length, then two bits for every bucket."""
    b = np.frombuffer(b"\0\0" + text, np.uint8).astype(np.uint32)
    mixed = b[2:] * np.uint32(FACTORS[0]) + b[1:-1] * np.uint32(FACTORS[1]) + b[:-2] * np.uint32(FACTORS[2])
    counts = np.bincount((mixed ^ (mixed >> np.uint32(15))) % BUCKETS, minlength=BUCKETS)
    ordered = np.sort(counts)
    quartiles = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = min(255, round(math.log1p(len(text)) / math.log(LENGTH_STEP)))
    return f"{length:02x}{packed.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints down to 0: the bounded difference score as a share."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f), np.uint8) for f in (a, b))
    length = abs(int(x[0]) - int(y[0]))
    codes = sum(int(CODE_DISTANCE[(x[1:] >> s) & 3, (y[1:] >> s) & 3].sum()) for s in (6, 4, 2, 0))
    return 1.0 - min(codes + length, MAX_DIFFERENCE) / MAX_DIFFERENCE


def edited_text(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of the following one."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by band and place; each row is compared with the one after it in its band."""
    names = [f.split()[0] for f in RESULT.split(", ")]
    last = None
    for batch in batches:
        rows = []
        for band, guest, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            own = (band, doc_id, text or "", fingerprint((text or "").encode()))
            if last and last[0] == band:
                _, last_id, before, print_ = last
                edited = edited_text(before, own[2]).encode()
                new = fingerprint(edited)
                rows.append((last_id, len(before), hashlib.sha256(edited).hexdigest(), print_, new,
                             likeness(print_, new), likeness(print_, own[3])))
            last = None if guest else own
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], _schema())


def _schema() -> pa.Schema:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
    return pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in RESULT.split(", ")])


def _places(cuts: np.ndarray):
    """A function of doc_id: the bands it visits, as (band, guest)."""

    @F.pandas_udf("array<struct<band:int,guest:boolean>>")
    def visits(ids: pd.Series) -> pd.Series:
        band = np.searchsorted(cuts, ids.to_numpy(), side="right") - 1
        opens = cuts[band] == ids.to_numpy()
        return pd.Series(
            [[(b, False), ((b - 1) % len(cuts), True)] if o else [(b, False)] for b, o in zip(band.tolist(), opens, strict=True)]
        )

    return visits


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, its edited text and its successor by doc_id (the first follows the last).

    The ids are cut into bands at every `IDS_PER_CUT`th of a few ids chosen by their hash. The
    first document of each band also visits the band before as its last row, so one shuffle of
    the texts brings all neighbours together and no task sees more than a band. Where the cuts
    lie changes the size of the tasks only.
    """
    own = docs.select("doc_id", "text").where("doc_id is not null")
    size = own.agg(F.sum(F.octet_length("text")).alias("bytes"), F.min("doc_id").alias("first"), F.count("*").alias("docs")).first()
    if size["first"] is None:
        return docs.sparkSession.createDataFrame([], RESULT)
    n = min(MAX_BANDS, 1 + (size["bytes"] or 0) // advisory_bytes(docs.sparkSession))
    cuts = {size["first"]}
    if n > 1:
        every = -(-size["docs"] // (n * IDS_PER_CUT))
        seen = own.select("doc_id").where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).distinct().toPandas()
        cuts |= {*np.sort(seen["doc_id"].to_numpy())[IDS_PER_CUT::IDS_PER_CUT].tolist()}
    placed = own.select(F.explode(_places(np.array(sorted(cuts)))("doc_id")).alias("v"), "doc_id", "text")
    return (
        placed.select("v.band", "v.guest", "doc_id", "text")
        .repartitionByRange(len(cuts), "band")
        .sortWithinPartitions("band", "guest", "doc_id")
        .mapInArrow(_compare, RESULT)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_with_next(table(spark, data_dir, "documents"))
