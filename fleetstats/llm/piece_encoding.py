"""Encode and decode texts with a merge-type SentencePiece vocabulary.

Encoding starts from single characters. An agenda holds every adjacent pair of symbols
that the vocabulary can join, best score first, then leftmost; the best pair is joined
until no pair is left. Characters without a piece become byte pieces.

No piece continues after a blank, so a text can be cut before each run of blanks, and
the pieces of a chunk are looked up if it was seen before. New chunks of each Arrow batch
are checked against the sentencepiece library; where the two differ, the library's ids
count.

Null and empty texts encode to the begin and end ids alone and decode to the empty text.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from fleetstats.llm.common import table

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "\N{LOWER ONE EIGHTH BLOCK}"

#: Chunks kept per worker before the memory of chunks starts anew.
MAX_CHUNKS = 400_000
#: Characters of a chunk that is too long to be worth remembering.
LONG_CHUNK = 64


class PieceCodec(dict):
    """Maps a chunk of text to its ids as little-endian 32-bit integers; computed on first use."""

    def __init__(self, model: str | bytes):
        super().__init__()
        self.library = SentencePieceProcessor(**{"model_proto" if isinstance(model, bytes) else "model_file": model})
        p = self.library
        ids = range(p.get_piece_size())
        special = [i for i in ids if p.is_control(i) or p.is_unknown(i) or p.is_unused(i)]
        self.byte_ids = {int(p.id_to_piece(i)[3:-1], 16): i for i in ids if p.is_byte(i)}
        hidden = {*special, *self.byte_ids.values()}
        self.pieces = {p.id_to_piece(i): (i, -p.get_score(i)) for i in ids if i not in hidden}
        self.surface = [p.id_to_piece(i).replace(BLANK, " ").encode() for i in ids]
        for i in special:
            self.surface[i] = b""
        for value, i in self.byte_ids.items():
            self.surface[i] = bytes([value])
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (p.bos_id(), p.eos_id()))
        newline_joins = any("\n" in piece and len(piece) > 1 for piece in self.pieces)
        self.chunks = re.compile(" *[^ ]+| +" if newline_joins else " *[^ \n]+|\n| +").findall
        self.fresh: list[str] = []

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.merge(chunk.replace(" ", BLANK)), "<u4").tobytes()
        if len(chunk) <= LONG_CHUNK:
            self[chunk] = ids
            self.fresh.append(chunk)
        return ids

    def merge(self, text: str) -> list[int]:
        """Ids of a text whose blanks are already marked."""
        pieces = self.pieces
        symbols = list(text)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []

        def offer(left: int, right: int) -> None:
            joined = symbols[left] + symbols[right]
            if found := pieces.get(joined):
                heapq.heappush(agenda, (found[1], left, right, joined))

        for k in range(n - 1):
            offer(k, k + 1)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != joined:
                continue  # one of the two has been joined with another since
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[right] < n:
                before[after[right]] = left
                offer(left, after[right])
            if before[left] >= 0:
                offer(before[left], left)
        out: list[int] = []
        for symbol in filter(None, symbols):
            if found := pieces.get(symbol):
                out.append(found[0])
            else:
                out += [self.byte_ids[b] for b in symbol.encode()]
        return out

    def encode(self, text: str) -> bytes:
        """Ids of the text between the begin and end ids."""
        if not text:
            return self.begin + self.end
        chunks = self.chunks(" " + text.replace(BLANK, " "))
        return b"".join([self.begin, *map(self.__getitem__, chunks), self.end])

    def decode(self, ids: bytes) -> str:
        surface = self.surface
        text = b"".join([surface[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return text.removeprefix(b" ").decode("utf-8", "replace")

    def check(self) -> set[str]:
        """Compare the chunks new since the last call with the library; correct and return those that differ."""
        fresh = [c for c in self.fresh if c[:1] == " " and c[1:2] not in ("", " ")]
        self.fresh = []
        wrong = set()
        for chunk, ids in zip(fresh, self.library.encode([c[1:] for c in fresh], num_threads=1), strict=True):
            if (right := np.array(ids, "<u4").tobytes()) != self[chunk]:
                self[chunk] = right
                wrong.add(chunk)
        return wrong

    def encode_checked(self, texts: list[str | None]) -> list[bytes]:
        """Ids of several texts, with every new chunk checked against the library."""
        if len(self) > MAX_CHUNKS:
            self.clear()
        found = [self.encode(t or "") for t in texts]
        if self.check():
            found = [self.encode(t or "") for t in texts]
        return found


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per worker process, so that chunks stay known from task to task."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids (array), decoded text.

    The model file is read here and travels with the tasks; executors needn't see it.
    """
    return _encode(docs, model_file, "ids array<int>, decoded string", lambda ids, text: (_ints(ids), text))


def encode_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """As `encode_documents`, with SHA-256 digests in place of ids and text."""
    sha = lambda data: hashlib.sha256(data).hexdigest()
    return _encode(
        docs, model_file, "ids_sha256 string, decoded_sha256 string", lambda ids, text: (sha(ids), sha(text.encode()))
    )


def _ints(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u4").astype("int32")


def _encode(docs: DataFrame, model_file: str, columns: str, finish) -> DataFrame:
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [c.split()[0] for c in columns.split(", ")]
    kinds = [pa.list_(pa.int32()) if "array" in c else pa.string() for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                ids = pieces.encode_checked(batch.column(1).to_pylist())
                ends = [finish(x, pieces.decode(x)) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64())]
                    + [pa.array([e[k] for e in ends], kind) for k, kind in enumerate(kinds)],
                    names=["doc_id", "n_tokens", *names],
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, n_tokens bigint, {columns}")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the vocabulary in the folder $TOKENIZER_DIR."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_digests(table(spark, data_dir, "documents"), model_file)
