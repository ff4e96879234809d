"""Language identification: a linear-chain conditional random field over words.

Texts may switch language half-way, so every word gets a label of its own. A word's
affixes, letter n-grams and the word itself vote for each language; learned transitions
say how likely the language stays the same from one word to the next. Forward-backward
turns both into a probability per word and language, line by line. A document's language
is the one with the highest mean probability, and that mean is its score.

Null texts and texts without a letter are `und` with score 0, as is everything if there
is nothing to learn from.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import let, table, words

UNKNOWN = "und"
#: Letters of a word; a longer run, as in scripts without blanks, is read as several words.
LONGEST = 24
WORDS = re.compile(rf"[^\W\d_]{{1,{LONGEST}}}").findall

FEATURES = 1 << 17
#: The word, two beginnings, two endings, its letter triplets and the bias.
PER_WORD = 5 + LONGEST + 1

#: Labelled documents that the model learns from, a pseudo-random choice by hash of the id ...
TRAIN_DOCS = 3000
#: ... and the pieces taken from each, spread evenly over the whole text.
TRAIN_PIECES = 10
#: Words of a piece; training sequences mix pieces of different documents.
PIECE = 20

#: Words whose marginals one step of forward-backward holds in memory at most (a longer line counts alone).
BATCH_WORDS = 200_000
MAX_KNOWN_WORDS = 400_000


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word, padded with 0 (the bias) to PER_WORD."""
    marked = f"<{word}>"
    found = [f"={marked}", f"p{marked[:3]}", f"p{marked[:4]}", f"s{marked[-3:]}", f"s{marked[-4:]}"]
    found += [marked[k : k + 3] for k in range(len(word))]
    ids = [1 + zlib.crc32(f.encode()) % (FEATURES - 1) for f in found]
    return ids + [0] * (PER_WORD - len(ids))


def marginals(emit: np.ndarray, move: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for chains of equal or falling length.

    emit: (steps, chains, labels) potentials; move: (labels, labels) potentials; lengths of
    the chains, longest first. Returns word marginals like `emit` (0 beyond a chain's end)
    and the summed expectation of label pairs.
    """
    steps, chains, n = emit.shape
    alive = np.searchsorted(-lengths, -np.arange(steps), side="left")  # chains with more than t words
    forward, backward = np.zeros_like(emit), np.zeros_like(emit)
    pairs = np.zeros((n, n))
    for t in range(steps):
        k = alive[t]
        a = emit[t, :k] if t == 0 else emit[t, :k] * (forward[t - 1, :k] @ move)
        forward[t, :k] = a / a.sum(1, keepdims=True)
    for t in range(steps - 1, -1, -1):
        k, later = alive[t], alive[t + 1] if t + 1 < steps else 0
        backward[t, :k] = 1 / n
        if later:
            ahead = emit[t + 1, :later] * backward[t + 1, :later]
            b = ahead @ move.T
            backward[t, :later] = b / b.sum(1, keepdims=True)
            joint = np.einsum("ci,cj->cij", forward[t, :later], ahead) * move
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
    both = forward * backward
    return both / np.maximum(both.sum(2, keepdims=True), 1e-30), pairs


@dataclass
class LanguageModel:
    """Labels, their feature weights (FEATURES, labels) and log transitions."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights[features].sum(-2)
        return np.exp(scores - scores.max(-1, keepdims=True))


def train(texts: list[tuple[str, str]], rounds: int = 6, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Learn from (text, language) pairs by stochastic gradients of the sequence likelihood.

    Each training sequence strings together short pieces of documents, mostly of one
    language, so the model sees what a switch looks like. Texts shorter than a piece, and the ends
    of others, make up pieces with those of the same language.
    """
    labels = sorted({lang for _, lang in texts})
    pieces: list[tuple[int, np.ndarray]] = []
    rest: dict[str, list] = {lang: [] for lang in labels}
    for text, lang in texts:
        found = [word_features(w) for w in WORDS(text.lower())]
        whole = len(found) // PIECE * PIECE
        pieces += [(labels.index(lang), np.array(found[k : k + PIECE])) for k in range(0, whole, PIECE)]
        rest[lang] += found[whole:]
    for lang, found in rest.items():
        filled = np.resize(np.array(found, int), (-(-len(found) // PIECE), PIECE, PER_WORD))  # the last piece starts over
        pieces += [(labels.index(lang), piece) for piece in filled]
    weights, moves = np.zeros((FEATURES, len(labels))), np.zeros((len(labels), len(labels)))
    if len(labels) > 1 and pieces:
        draw = np.random.default_rng(seed)
        y, x = np.array([p[0] for p in pieces]), np.stack([p[1] for p in pieces])
        seen_w, seen_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
        for _ in range(rounds):
            order = draw.permutation(len(pieces))
            order = np.resize(order, (-(-len(order) // 4), 4))
            same = y[order[:, 0]]
            for k in range(0, len(order), 64):
                some = order[k : k + 64]
                # half of the sequences stay in one language throughout
                stay = draw.random(len(some)) < 0.5
                for row in np.flatnonzero(stay):
                    some[row] = draw.choice(np.flatnonzero(y == same[k + row]), 4)
                f = x[some].reshape(len(some), -1, PER_WORD).transpose(1, 0, 2)
                gold = np.repeat(y[some], PIECE, axis=1).T
                model = LanguageModel(labels, weights, moves)
                lengths = np.full(len(some), len(f))
                expected, pairs = marginals(model.potentials(f), np.exp(moves), lengths)
                error = np.eye(len(labels))[gold] - expected
                rows, where = np.unique(f, return_inverse=True)
                flat = np.repeat(error.reshape(-1, len(labels)), PER_WORD, axis=0)
                g = np.stack([np.bincount(where.ravel(), flat[:, j], len(rows)) for j in range(len(labels))], 1)
                g = g / len(some) - 1e-5 * weights[rows]
                seen_w[rows] += g * g
                weights[rows] += rate * g / np.sqrt(seen_w[rows])
                got = np.zeros_like(moves)
                np.add.at(got, (gold[:-1].ravel(), gold[1:].ravel()), 1)
                m = (got - pairs) / len(some)
                seen_m += m * m
                moves += rate * m / np.sqrt(seen_m)
    return LanguageModel(labels, weights.astype(np.float32), moves.astype(np.float32))


class Labeller:
    """Applies a model to texts, remembering the potentials of words it has met."""

    def __init__(self, model: LanguageModel):
        self.model, self.move = model, np.exp(model.transitions)
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(model.labels)), np.float32)

    def _rows(self, words: list[str]) -> np.ndarray:
        known = self.known
        fresh = [w for w in dict.fromkeys(words) if w not in known]
        if fresh:
            if len(known) > MAX_KNOWN_WORDS:
                known.clear()
                self.table = self.table[:0]
                fresh = list(dict.fromkeys(words))
            known.update(zip(fresh, range(len(self.table), len(self.table) + len(fresh)), strict=True))
            new = [
                self.model.potentials(np.array([word_features(w) for w in fresh[k : k + 20_000]]))
                for k in range(0, len(fresh), 20_000)
            ]
            self.table = np.concatenate([self.table, *new])
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def word_probabilities(self, lines: list[list[str]]) -> np.ndarray:
        """Summed marginals per line (lines, labels); lines are lists of lower-case words, none empty."""
        lengths = np.array([len(x) for x in lines])
        order = np.argsort(-lengths, kind="stable")
        starts = np.cumsum(lengths) - lengths
        rows = self._rows([w for x in lines for w in x])
        out = np.zeros((len(lines), len(self.model.labels)))
        k = 0
        while k < len(order):
            longest = lengths[order[k]]
            some = order[k : k + max(1, BATCH_WORDS // longest)]
            some = some[lengths[some] * 2 >= longest]  # little padding
            at = np.minimum(starts[some] + np.arange(longest)[:, None], len(rows) - 1)
            found, _ = marginals(self.table[rows[at]], self.move, lengths[some])
            out[some] = found.sum(0)
            k += len(some)
        return out

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) of each text."""
        lines, owner = [], []
        for k, text in enumerate(texts):
            for line in (text or "").lower().split("\n"):
                if found := WORDS(line):
                    lines.append(found)
                    owner.append(k)
        if not lines or not self.model.labels:
            return [(UNKNOWN, 0.0)] * len(texts)
        total = np.zeros((len(texts), len(self.model.labels)))
        np.add.at(total, owner, self.word_probabilities(lines))
        count = total.sum(1)
        best = total.argmax(1)
        return [
            (self.model.labels[b], min(1.0, float(total[k, b] / count[k]))) if count[k] else (UNKNOWN, 0.0)
            for k, b in enumerate(best)
        ]


def fit(docs: DataFrame, max_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Train on at most `max_docs` documents (text, lang) with a language, chosen by hash of the text's id."""
    own = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    chosen = own.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs).select(F.col("doc_id").alias("id"))
    step = lambda w: F.greatest(F.lit(0), F.size(w) - PIECE) / (TRAIN_PIECES - 1)
    places = F.sequence(F.lit(0), F.lit(TRAIN_PIECES - 1))
    piece = lambda w: F.transform(places, lambda k: F.slice(w, F.floor(k * step(w)).cast("int") + 1, PIECE))
    spread = let(words(F.col("text")), lambda w: F.array_join(F.flatten(F.array_distinct(piece(w))), " "))
    rows = own.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("doc_id", spread.alias("text"), "lang")
    return train([(r["text"], r["lang"]) for r in sorted(rows.collect())])


def label_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                found = labeller.label(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([x[0] for x in found]), pa.array([x[1] for x in found])],
                    names=["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def held_out_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from two thirds of the documents, label all, and mark the held-out third."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(docs.where(~held_out))
    return label_documents(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
