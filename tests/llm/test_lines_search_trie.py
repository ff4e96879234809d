"""Repeated lines, lexical search and the prefix trie against brute force, on small invented texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from fleetstats.llm import lexical_search, line_runs, prefix_trie, repeated_lines

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string, last int, batch string"


def _folded(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _documents() -> list[tuple]:
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcdeéß0", k=draw.randint(1, 6))) for _ in range(120)]
    line = lambda n: " ".join(draw.choices(vocabulary, k=n))
    common = [line(8) for _ in range(12)]
    texts = ["\n".join(draw.choice([line(7), draw.choice(common), f"\t{draw.choice(common).upper()} "]) for _ in range(9)) for _ in range(60)]
    texts += [None, "", "\n\n", "É" * 19, "É" * 20, "É" * 20, "é" * 20, f" {'É' * 20}\r", "short\n" * 40, line(30_000), "- . -", *texts[:4]]
    return [(2 * k + 1, text, None, 1, "b") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, documents):
    return spark.createDataFrame(documents, SCHEMA).repartition(5)


@pytest.mark.parametrize(("batches", "fanout"), [(1, 2), (5, 2), (7, 3)])
def test_lines_that_many_documents_share(docs, documents, monkeypatch, batches, fanout):
    monkeypatch.setattr(line_runs, "FANOUT", fanout)
    key = lambda line: _folded(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc_id, text, *_ in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    owner = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    expected = {}
    for doc_id, text, *_ in documents:
        lines = (text or "").split("\n")
        left = [line for line in lines if owner.get(key(line), doc_id) == doc_id]
        expected[doc_id] = (len(lines), len(lines) - len(left), "\n".join(left).encode())
    assert any(e[1] for e in expected.values())
    found = repeated_lines.drop_repeated_lines(docs, batches).collect()
    assert {r[0]: (r[1], r[2], bytes(r[3])) for r in found} == expected


def test_runs_tell_new_keys_from_known_ones(spark, monkeypatch):
    monkeypatch.setattr(line_runs, "FANOUT", 2)
    runs = line_runs.LineRuns(spark)
    batches = [{"a": 9, "b": 8}, {"b": 7, "c": 7}, {"a": 5}, {"a": 4, "c": 3, "d": 4}, {"d": 1}]
    for batch in batches:
        rows = [(k.encode(), last, 1) for k, last in batch.items()]
        runs.add(spark.createDataFrame(rows, "key binary, last long, docs long"))
    assert [held for _, held in runs.levels] == [1, 0, 1]
    assert {(bytes(r[0]), r[1], r[2]) for r in runs.totals().collect()} == {(b"a", 9, 3), (b"b", 8, 2), (b"c", 7, 2), (b"d", 4, 2)}
    runs.forget()


def test_documents_without_id_or_with_the_same_id(spark):
    line = "a line that is long enough"
    rows = [(None, line), (None, line), (3, line), (3, line), (5, f"{line}\nend")]
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r[0] or 0, r[2]) for r in found) == [(0, 1), (0, 1), (3, 1), (3, 1), (5, 0)]


def _ranking(queries, documents, best):
    counts = {doc_id: Counter(TERM.findall(_folded(text or ""))) for doc_id, text, *_ in documents}
    docs, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    expected = set()
    for item, text in queries:
        scores = []
        for doc_id, found in counts.items():
            m = 25 + 75 * found.total() * docs // total
            score = sum(
                n * math.floor(1000 * math.log((2 * docs + 2) / (2 * holding[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * m))
                for t, n in Counter(TERM.findall(_folded(text or ""))).items()
            )
            scores += [(-score, doc_id)] if score else []
        expected |= {(item, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:best], 1)}
    return expected


@pytest.mark.parametrize("tile", [3, 512])
def test_search_equals_scoring_every_document(spark, docs, documents, monkeypatch, tile):
    for name in ("TILE_DOCS", "TILE_QUERIES", "TILE_TERMS"):
        monkeypatch.setattr(lexical_search, name, tile)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2000 * tile)
    queries = [(k, documents[k][1]) for k in (0, 5, 60, 61, 64, 69)] + [(100, "unknown words"), (101, "- !"), (None, documents[7][1])]
    items = spark.createDataFrame(queries, "item_id int, text string")
    found = lexical_search.search(items.union(items), docs, 7)
    assert found.count() == len(_ranking(queries, documents, 7))
    assert set(map(tuple, found.collect())) == _ranking(queries, documents, 7)


def test_scores_beyond_the_exact_range_of_one_product():
    weight = {b"a": 20_000, b"b": 7, b"c": 1}
    queries = [Counter([b"b"]), Counter({b"a": 3_000_001, b"b": 5, b"c": 1})]
    tile = lexical_search.QueryTile(queries, weight)
    assert len(tile.parts) > 1
    docs = [{b"a": 999_999, b"b": 999_983}, {b"c": 3}, {}]
    exact = [[sum(q[t] * weight[t] * n for t, n in doc.items()) for q in queries] for doc in docs]
    assert tile.scores(docs).tolist() == exact


def _trie(sequences: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id in sorted(sequences):
        for depth in range(len(sequences[conv_id]) + 1):
            members[sequences[conv_id][:depth]].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        own = (len(ids) - 1) * len(WORD.findall(path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += own
    digest = lambda path, ids: hashlib.sha256(",".join(str(c) for c in ids if len(sequences[c]) == len(path)).encode()).hexdigest()
    return {
        (ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path], leaves[path], saved[path], digest(path, ids))
        for path, ids in members.items()
    }


@pytest.mark.parametrize("band", [2, 8])
def test_trie_of_conversations(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "ID_BITS", 3)
    draw = random.Random(2)  # the turns below are made up for the test
    turns = [("user", "hello there"), ("assistant", "hello"), (None, "one two three"), ("user", None), ("", "")]
    sequences = {k - 9: [turns[min(draw.randrange(9), 4)] for _ in range(draw.randint(1, 9))] for k in range(40)}
    sequences[99] = sequences[3] + [draw.choice(turns) for _ in range(70)]
    sequences[100] = sequences[99][:50] + turns
    sequences[101] = list(sequences[99])
    rows = [(c, k or None, *turn, "x") for c, path in sequences.items() for k, turn in enumerate(path)]
    rows.append((None, 1, "user", "nobody's", "x"))
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(7000,), (99,)], "conv_id long")
    found = prefix_trie.prefix_trie(table, ids).collect()
    plain = {c: tuple((role or "", text or "") for role, text in path) for c, path in sequences.items()} | {7000: ()}
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _trie(plain)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert lexical_search.search(items, none).count() == lexical_search.search(items.limit(0), docs).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
