"""Corpus jobs against brute force, exact round trips and held-out accuracy, on small invented texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetstats.llm import (
    fingerprints,
    html_text,
    language_id,
    license_scan,
    mixing,
    piece_encoding,
    quality_rules,
    repeated_passages,
    shingle_join,
    url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, band int, size string, id string, n string"


def _texts() -> list[str | None]:
    """Invented texts: random words, copies, near copies, shared passages, loops, odd characters."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghiéß", k=draw.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage = prose(60)
    base = [prose(draw.randint(30, 200)) for _ in range(25)]
    near = [re.sub(r" \S+ ", " changed ", t, count=1) for t in base[:8]]
    shared = [f"{prose(15)}\n{passage}\t{prose(20)}" for _ in range(6)]
    odd = [None, "", " \n ", "one", "one two", "Two WORDS", "two words", "x " * 400, "a b c " * 50, "\0 \N{GRINNING FACE}  ▁ z"]
    return base + base[:5] + near + shared + odd + [prose(9), prose(10), prose(60_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (3 * k + 1, t, ("en", None, "de")[k % 3], (None, "a", "b", "a")[k % 4], None, 1, "s", "i", None)
        for k, t in enumerate(_texts())
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def _labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))


def test_statistics_and_base_checks(docs, texts):
    found = {r["doc_id"]: r for r in quality_rules.judge(docs, []).collect()}
    assert set(found) == set(texts)
    for key, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeats = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 5000 else None
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[key]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        if repeats is not None:
            covered = {k + i for k, w in enumerate(windows) if w in repeats for i in range(3)}
            assert row["n_repeat_words"] == len(covered)
            assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_rules_separate_held_out_rows(spark):
    draw = random.Random(1)
    rows = []
    for k in range(3000):
        a, b = draw.random(), draw.random()
        rows.append((a, b, a > 0.7 and b > 0.4, k % 3 == 0))
    labelled = spark.createDataFrame(rows, "a double, b double, bad boolean, holdout boolean")
    rules = quality_rules.learn_rules(labelled, ["a", "b"])
    verdict = quality_rules.rejected_by(rules, {"a": F.col("a"), "b": F.col("b")}) > 0
    right = labelled.where("holdout").where(verdict == F.col("bad")).count()
    assert right > 0.93 * 1000


def test_no_labels_means_no_rules(docs):
    assert quality_rules.fit(docs, _labels(docs).limit(0)) == []


def test_repeated_passages_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for key in sorted(texts):
        words = WORD.findall(texts[key] or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    assert {r[0]: tuple(r)[1:] for r in repeated_passages.remove_repeats(docs).collect()} == expected
    cut = {r["doc_id"]: r["text"] for r in repeated_passages.cut_repeats(docs).collect()}
    for key, (_, removed, kept) in expected.items():
        assert WORD.findall(cut.get(key) or "") == kept.split()
        assert removed or cut[key] == texts[key]


@pytest.mark.parametrize("bits", [1 << 15, 1 << 20])
def test_frequent_anchors_give_the_same_result(docs, monkeypatch, bits):
    before = sorted(map(tuple, repeated_passages.remove_repeats(docs, digest=True).collect()))
    monkeypatch.setattr(repeated_passages, "HOT_ANCHOR", 2)
    monkeypatch.setattr(repeated_passages, "HOT_BITS", bits)
    assert sorted(map(tuple, repeated_passages.remove_repeats(docs, digest=True).collect())) == before


@pytest.mark.parametrize(("size", "percent", "tile"), [(3, 90, 1000), (5, 80, 1000), (1, 70, 4)])
def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch, size, percent, tile):
    monkeypatch.setattr(shingle_join, "TILE", tile)
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = {r[0]: (r[1], r[2]) for r in shingle_join.near_duplicates(docs, size, percent).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}


def test_comparisons_grow_with_the_number_of_near_copies(spark, monkeypatch):
    """Rows compared stay in proportion to a group's size, and the few that are apart still meet all others."""
    monkeypatch.setattr(shingle_join, "TILE", 100)
    for size in (1000, 10_000):
        members = spark.range(size).select(F.lit(7).alias("key"), "id", F.lit(size).cast("long").alias("members"))
        assert shingle_join.slices_with_pivots(members).count() < 1.2 * size
        one_part = members.select("id", F.lit(0).cast("long").alias("component"))
        assert shingle_join.open_tiles(members, one_part).isEmpty()
        apart = shingle_join.open_tiles(members, one_part.where("id > 2"))
        assert apart.count() < 1.2 * size
        met = apart.where("id = 1").select("low", "high").join(apart, ["low", "high"]).select("id").distinct()
        assert met.count() == size


def test_part_of_a_member_is_looked_up_once_for_all_its_lists(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE", 10)
    members = spark.range(600).selectExpr("id % 20 as key", "id div 20 as id", "30L as members")
    parts = spark.range(29).selectExpr("id", "0L as component")
    tiles = shingle_join.open_tiles(members, parts)
    assert {(r["key"], r["id"]) for r in tiles.collect()} == {(k, i) for k in range(20) for i in range(30)}
    looked_up = tiles._jdf.queryExecution().optimizedPlan().toString().split("LeftOuter")[1].split("\n")[1:3]
    assert "Aggregate [id" in "".join(looked_up)


def test_many_near_copies_are_one_component(spark, monkeypatch):
    """Copies with one or two words changed, two versions too far from each other, and a bridge between them."""
    monkeypatch.setattr(shingle_join, "TILE", 20)
    monkeypatch.setattr(shingle_join, "PIVOTS", 2)
    base = [f"w{k}" for k in range(400)]
    other = base[:370] + [f"v{k}" for k in range(30)]
    far = base[:340] + [f"u{k}" for k in range(60)]
    texts = [[*base[:k], f"x{k}", *base[k + 1 :]] for k in range(150)]
    texts += [other, far, other[:340] + [f"u{k}" for k in range(10)] + other[350:]]
    sets = [{tuple(t[k : k + 3]) for k in range(len(t) - 2)} for t in texts]
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group))


def test_url_rules_and_terms(spark):
    urls = {
        "http://a.example.com/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "HTTP://WWW.Example.COM/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://casino.example.org": ("casino.example.org", "", None, "block"),
        "https://casinos2.example.org": ("casinos2.example.org", "", None, "allow"),
        "https://cheap.example.org/cheap": ("cheap.example.org", "/cheap", None, "allow"),
        "https://cheap-pills.example.org/": ("cheap-pills.example.org", "/", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, 1.0) for k, u in enumerate(urls)], "page_id long, url string, host double")
    found = sorted(map(tuple, url_filter.filter_urls(pages).collect()))
    assert [r[1:5] for r in found] == list(urls.values())


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix(mixing.document_sizes(docs)).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    total = sum(r["size"] for r in rows)
    by_source = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in by_source.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for t, s in by_source.values())
    assert all(r["taken"] == r["copies"] * r["size"] <= 3 * r["size"] for r in rows)


def test_rates_solve_the_balance_and_words_come_near_the_targets(spark):
    """Rates are compared with a direct search for each source's multiplier."""
    draw = random.Random(6)
    parts = {"a": (900, 400), "b": (300, 60), "c": (700, 3000), None: (500, 9), "d": (2, 1)}
    rows = [(s, draw.randint(0, most)) for s, (n, most) in parts.items() for _ in range(n)]
    sizes = spark.createDataFrame([(k, s, n) for k, (s, n) in enumerate(rows)], "doc_id long, source string, size long")
    for found in mixing.multipliers(sizes, mixing.source_targets(sizes)).collect():
        own = np.array([n for s, n in rows if s == found["source"]])
        if not own.sum():
            continue
        scale = (own**2).sum() / own.sum()
        rate = lambda m: 3 / (1 + 2 * np.exp(np.clip(-m * own / scale, -700, 700)))
        low, high = -1e4, 1e4
        for _ in range(200):
            m = (low + high) / 2
            low, high = (m, high) if (own * rate(m)).sum() < found["target"] else (low, m)
        if found["target"] < 2.999 * own.sum():  # beyond that, all rates are close to 3
            assert np.allclose(rate(found["multiplier"]), rate(m), atol=1e-5)
        assert (own * rate(found["multiplier"])).sum() == pytest.approx(found["target"], rel=1e-6)
    taken, target = Counter(), {}
    for row in mixing.mix(sizes).collect():
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
    assert all(abs(taken[s] - t) <= max(5, 0.002 * t) for s, t in target.items())


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 500), (3, None, 490)], "doc_id long, source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": pytest.approx(970 * 2 / 3), None: pytest.approx(970 / 3)}


def test_table_of_frequent_anchors_knows_them_all(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_BITS", 1 << 17)
    anchors = [0, 1, 9, (1 << 15) - 1, 1 << 15, (1 << 17) - 1, -1 << 62, 12345678901234567, -12345678901234567]
    rows = [(a, repeated_passages.HOT_ANCHOR + 1) for a in anchors] + [(77, repeated_passages.HOT_ANCHOR)]
    hot = repeated_passages.frequent_anchors(spark.createDataFrame(rows, "anchor bigint, n bigint"))
    known = repeated_passages._is_hot(np.array([*anchors, 77, 2], np.int64).view(np.uint64), hot)
    assert known.tolist() == [True] * len(anchors) + [False] * 2


@pytest.mark.parametrize("per_cut", [1, 20])
def test_fingerprints(spark, docs, texts, monkeypatch, per_cut):
    monkeypatch.setattr(fingerprints, "IDS_PER_CUT", per_cut)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    found = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    keys = sorted(texts)
    assert sorted(found) == keys
    for key, after in zip(keys, keys[1:] + keys[:1], strict=True):
        own, following = texts[key] or "", texts[after] or ""
        edited = own[: len(own) - len(own) // 4] + following[: len(own) // 4]
        assert found[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[key]["fingerprint"] == fingerprints.fingerprint(own.encode())
        assert found[key]["near_next"] == fingerprints.likeness(found[key]["fingerprint"], found[after]["fingerprint"])


def test_pieces_equal_the_library(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    own = piece_encoding.PieceCodec(model)
    for row in piece_encoding.encode_documents(docs, model).collect():
        ids = [1, *own.library.encode(texts[row["doc_id"]] or ""), 2]
        assert (row["n_tokens"], row["ids"], row["decoded"]) == (len(ids), ids, own.library.decode(ids))


def test_main_text(spark):
    furniture = "<nav><ul><li><a href='/'>Home and a long menu of many words to read</a></ul></nav>"
    page = lambda body: f"<!doctype html><head><title>T</title></head><body>{furniture}{body}<footer>&copy; x</footer></body>"
    article = "<div class='post p{0}'><h1>Head {0}</h1><p>Some <b>bold</b>\n text &amp; more<p>Next &lt;one&gt;<div class=ad>Buy</div></div>"
    comments = "<div class='comments'><p>First! A reader wrote very much here, more than the article has.</p></div>"
    rows = [(k, "http://h.example/x", page(article.format(k) + comments), "p") for k in range(3)]
    rows += [(3, None, None, None), (4, "http://h.example/y", "", None), (5, "u", "<script>var a = '<p>'", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found == {k: f"Head {k} Some bold text & more Next <one>" for k in range(3)} | {3: "", 4: "", 5: ""}


@pytest.mark.parametrize(
    "page",
    [
        "<html class='no-widget'><body class='single no-sidebar menu'>{}</body></html>",
        "<body><main id='comments-open' class='widget'><article class='post share'>{}</article></main></body>",
        "<body><div class='content has-sidebar'><div class='layout--sidebar'>{}</div></div></body>",
    ],
)
def test_layout_classes_do_not_hide_the_text(page):
    furniture = "".join(f"<div {a}>Buy this now</div>" for a in ("id=comment-12", "class='ad-300x250'", "class='x site-footer'"))
    html = page.format(f"<p>The text of the page.</p>{furniture}")
    assert html_text.main_text(html, html_text.best_path(html)) == "The text of the page."


@pytest.mark.parametrize(
    "page",
    [
        "<article><h1>Head</h1><p>Intro</p><div class='body'><p>{}</p></div><p>End</p></article>",
        "<article><h2><a href='/1'>Head</a></h2><div class='body'>Intro<p>{}</p>End</div></article>",
        "<article><header><h1>Head</h1></header><section class='a'>Intro</section><section class='b'>{}</section>End</article>",
        "<main><h1>Head</h1><article><p>Intro</p><h2>{}</h2></article><article>End</article></main><div>Imprint</div>",
        "<div class='post'><h1>Head</h1><div>Intro</div><div class='body'>{}</div>End</div><div>Imprint</div>",
        "<h1>Head</h1><div>Intro</div><div class='body'>{}</div>End",
    ],
)
def test_all_parts_of_an_article(page):
    long = "The longest part of the article. " * 9 + "Its last words."
    html = f"<body><nav>Menu</nav>{page.format(long)}<footer>Address</footer></body>"
    for whole in (html, page.format(long)):
        assert html_text.main_text(whole, html_text.best_path(whole)) == f"Head Intro {long} End"


def test_pages_of_a_host_keep_all_parts_of_their_articles(spark):
    """One host, made up for the test: most pages have one section with the heading in it, others more around it."""
    long = "The longest part of the article. " * 9 + "Its last words."
    usual = f"<article><section class='a'><h1>Head</h1><p>{long}</p></section></article>"
    others = {
        f"<article><section class='a'><h1>Head</h1><p>{long}</p></section><section class='b'><p>More of it.</p></section></article>": f"Head {long} More of it.",
        f"<article><section class='a'><h1>Head</h1><p>{long}</p></section><section class='a'><p>More of it.</p></section></article>": f"Head {long} More of it.",
        f"<article><h1>Head</h1><section class='a'><p>{long}</p></section></article>": f"Head {long}",
        f"<article><section class='a'><h1>Head</h1><p>Short.</p></section></article><div><p>{long}</p></div>": "Head Short.",
    }
    pages = [(usual, f"Head {long}")] * 6 + list(others.items())
    rows = [(k, "http://h.example/x", f"<body><nav>Menu</nav>{html}<footer>Address</footer></body>") for k, (html, _) in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {k: text for k, (_, text) in enumerate(pages)}


def test_deeply_nested_page():
    started = time.process_time()
    html = "".join(f"<div>word{k} " for k in range(8000))
    assert html_text.main_text(html, html_text.best_path(html)).split() == [f"word{k}" for k in range(8000)]
    assert time.process_time() - started < 10


def test_an_article_that_is_one_link():
    html = "<body><article><p><a href='/1'>Read it there</a></p></article></body>"
    assert html_text.main_text(html, html_text.best_path(html)) == "Read it there"


def test_languages_of_held_out_and_mixed_texts():
    # Invented words with typical endings stand for two languages.
    draw = random.Random(3)
    word = lambda ends: "".join(draw.choices("abdegilmnoprstu", k=3)) + draw.choice(ends)
    prose = lambda ends, n: " ".join(word(ends) for _ in range(n))
    ends = {"xx": ("ing", "tion", "the"), "yy": ("keit", "ung", "sch")}
    model = language_id.train([(prose(e, 60), lang) for lang, e in ends.items() for _ in range(80)])
    labeller = language_id.Labeller(model)
    tests = [(prose(e, 12), lang) for lang, e in ends.items() for _ in range(50)]
    found = labeller.label([t for t, _ in tests])
    assert sum(f[0] == lang for f, (_, lang) in zip(found, tests, strict=True)) >= 97
    assert labeller.label([None, "", "12 %"]) == [("und", 0.0)] * 3
    mixed = labeller.word_probabilities([(prose(ends["xx"], 30) + " " + prose(ends["yy"], 10)).split()])
    assert 27 < mixed[0][0] < 33


def test_words_differ_by_all_their_letters():
    same = "abcdefghijklmnopqrstuvwx"  # 24 letters
    features = lambda text: [language_id.word_features(w) for w in language_id.WORDS(text)]
    assert features(same + "yz") != features(same + "zy")
    assert features("abcdefghijkLmnop") != features("abcdefghijkXmnop")
    assert {len(f) for text in ("a", same, same * 3) for f in features(text)} == {language_id.PER_WORD}


def test_short_texts_teach_two_languages():
    draw = random.Random(8)  # invented words with typical endings
    prose = lambda end, n: " ".join("".join(draw.choices("abdeglmor", k=3)) + end for _ in range(n))
    labeller = language_id.Labeller(language_id.train([(prose(e, 7), e) for e in ("ing", "ung") for _ in range(40)]))
    assert [labeller.label([prose(e, 5)])[0][0] for e in ("ing", "ung")] == ["ing", "ung"]
    few = language_id.Labeller(language_id.train([("hello there", "x"), ("guten morgen", "y")]))
    assert [few.label([t])[0][0] for t in ("hello", "morgen")] == ["x", "y"]


def test_forward_backward_equals_trying_every_label_sequence():
    draw = np.random.default_rng(5)
    lengths, n = np.array([5, 3, 1]), 3
    emit, move = draw.random((5, 3, n)), draw.random((n, n))
    words, pairs = np.zeros_like(emit), np.zeros((n, n))
    for chain, length in enumerate(lengths):
        weights = {}
        for labels in itertools.product(range(n), repeat=int(length)):
            steps = [move[a, b] for a, b in itertools.pairwise(labels)]
            weights[labels] = np.prod([emit[t, chain, y] for t, y in enumerate(labels)]) * np.prod(steps)
        for labels, weight in weights.items():
            for t, y in enumerate(labels):
                words[t, chain, y] += weight / sum(weights.values())
            for a, b in itertools.pairwise(labels):
                pairs[a, b] += weight / sum(weights.values())
    found = language_id.marginals(emit, move, lengths)
    assert np.allclose(found[0], words) and np.allclose(found[1], pairs)


def test_licence_copies_and_notices(spark):
    mit = next(t for t in _license_files() if t.startswith("MIT"))
    changed = mit.upper().replace("COPYRIGHT (C) <YEAR>", "Copyright 2020,").replace("SUBLICENSE", "SUB-LICENSE")
    rows = [(1, changed), (2, f"Some text\nReleased under the MIT License.\n{'x ' * 99}"), (3, mit + " more"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = license_scan.scan_licenses(docs, license_scan.known_licenses(spark), license_scan.known_notices(spark)).collect()
    assert {r["doc_id"]: (r["license"], r["notices"]) for r in found} == {
        1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, []),
    }


def test_full_copies_of_the_licences_named_in_notices(spark):
    folder = os.path.join(os.path.dirname(license_scan.__file__), "licenses")
    rows = []
    for name in sorted(set(license_scan.NOTICE_NAMES) - {"CC-BY-NC-4.0"}):
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as f:
            text = f.read()
        rows += [(name, text), (name, " ".join(text.split("\n\n")[0].split()) + "\n" + text.partition("\n\n")[2].upper())]
        rows.append((name, text.replace("51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330").replace("02110-1301", "02111-1307")))
        rows.append((name, re.sub(r"(?m)^[123]\. ", "* ", f"Copyright (c) 2020, A. Name\nAll rights reserved.\n{text}")))
        rows.append((name, f"(C) 2020 A. Name\n{text}"))
        rows.append((name, text.partition("END OF TERMS AND CONDITIONS")[0]))
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = license_scan.scan_licenses(docs, license_scan.known_licenses(spark), license_scan.known_notices(spark))
    assert {r["doc_id"]: r["license"] for r in found.collect()} == {k: name for k, (name, _) in enumerate(rows)}


def _license_files() -> list[str]:
    folder = os.path.join(os.path.dirname(license_scan.__file__), "licenses")
    return [open(os.path.join(folder, name), encoding="utf-8").read() for name in sorted(os.listdir(folder))]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    assert quality_rules.keep_good(none, quality_rules.fit(none, _labels(docs))).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert mixing.mix(mixing.document_sizes(none)).count() == 0
    assert fingerprints.compare_with_next(none).count() == 0
    assert piece_encoding.encode_documents(none, model).count() == 0
    assert shingle_join.near_duplicates(none).count() == 0
    assert language_id.label_documents(docs, language_id.fit(none)).where("lang_pred <> 'und'").count() == 0
    licenses = license_scan.known_licenses(spark)
    assert license_scan.scan_licenses(none, licenses, licenses).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_text(pages).count() == url_filter.filter_urls(pages).count() == 0


def test_rows_without_id_or_with_the_same_id(docs):
    odd = docs.limit(5).withColumn("doc_id", F.lit(None).cast("long")).union(docs).union(docs.limit(3))
    odd = odd.union(docs.limit(2).withColumn("text", F.lit("short")))
    n = odd.count()
    assert repeated_passages.remove_repeats(odd).count() == n
    assert shingle_join.near_duplicates(odd).count() == n
    assert mixing.mix(mixing.document_sizes(odd)).count() == n
    assert fingerprints.compare_with_next(odd).count() == n - 5


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    _labels(docs).write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert 0 < result.count()
