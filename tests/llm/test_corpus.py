"""The corpus operators on small rows made up here, against plain Python versions."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starloom.llm import (contamination, fingerprint, language, licences, mixing, near, quality, repeats, toxicity,
                          urls)
from starloom.operators.components import components
from starloom.llm.fmindex import FMIndex
from starloom.llm.neighbours import with_next

DOCS = "doc_id long, text string, source string, n_words string"


def words(rng, n, size=300):
    return " ".join(f"w{i}" for i in rng.integers(0, size, n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, ties, nulls and a long text; an extra column has a clashing name."""
    rng = np.random.default_rng(5)
    texts = [words(rng, 80) for _ in range(20)]
    passage = words(rng, 50)
    texts += [texts[0], texts[0].upper(), texts[1] + " end", f"{words(rng, 9)} {passage}\n{words(rng, 7)}",
              f"{passage} {words(rng, 30)}", "one", "one", "", " \t ", None, words(rng, 20_000, 10 ** 6), "x " * 200, "!?"]
    found = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "old") for i, t in enumerate(texts)]
    return found + [found[3], (None, texts[2], "s1", None)]


def test_long_repeats_go_and_the_rest_stays(spark, rows):
    got = repeats.remove_repeats(spark.createDataFrame(rows, DOCS), window=35).collect()
    split = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    count = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    expected = Counter()
    for row, own in zip(rows, split):
        gone = [False] * len(own)
        for i in range(len(own) - 34):
            if count[tuple(own[i:i + 35])] > 1:
                gone[i:i + 35] = [True] * 35
        kept = " ".join(w for w, g in zip(own, gone) if not g)
        expected[row[0], len(own), sum(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == expected


@pytest.fixture(scope="module")
def edited():
    """One text with 2 to 14 of its 120 words replaced, so many copies are not alike enough; some come in pairs."""
    rng = np.random.default_rng(8)
    base, found = words(rng, 120).split(), []
    for i in range(150):
        own = list(base)
        for k in rng.choice(120, int(rng.integers(2, 15)), replace=False):
            own[k] = f"new{rng.integers(0, 40)}"
        found.append(" ".join(own))
        if i % 10 == 0:
            found.append(" ".join(own[:-1]))
    return [(i, t, "s", None) for i, t in enumerate(found)]


@pytest.mark.parametrize("table, n", [("rows", 2), ("rows", 5), ("edited", 2), ("edited", 5)])
def test_near_copies_group_as_all_pairs_do(spark, request, table, n):
    rows = request.getfixturevalue(table)
    got = near.near_duplicates(spark.createDataFrame(rows, DOCS), shingle=n).collect()
    sets = {}
    for i, text, *_ in rows:
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} or ({tuple(own)} if own else set())
    label = {i: i for i in sets if i is not None}
    links = [(a, b) for a in label for b in label
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), label.get(r.doc_id))
        assert r.kept == (r.doc_id == r.component_id)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)]
    got = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 120)}


def test_index_finds_every_place():
    text = np.random.default_rng(1).integers(0, 4, 500)
    index = FMIndex(text)
    phrases = np.array([[1, 2, 3], [3, 3, 1], [2, 2, 2]])
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        places = {i for i in range(498) if (text[i:i + 3] == phrase).all()}
        assert set(index.locate(np.arange(low, high)).tolist()) == places


@pytest.mark.parametrize("block_words", [5, 10 ** 6])
def test_benchmark_passages_are_cut(spark, rows, block_words):
    item = rows[4][1].split()
    items = [("7", " ".join(item[5:25])), ("10", "one"), ("8", None), ("9", "?!"), (None, "x x x")]
    found = contamination.decontaminate(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id string, text string"),
                                        window=10, block_words=block_words).collect()
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert (by_id[4].n_words, by_id[4].n_hit, by_id[4].item_ids) == (80, 20, ["7"])
    assert by_id[4].clean_text.split() == item[:5] + item[25:]
    assert (by_id[25].n_hit, by_id[25].item_ids, by_id[31].n_hit) == (1, ["10"], 200)
    assert by_id[29].clean_text is None and by_id[5].n_hit == 0 and len(found) == len(rows)


def test_mix_meets_capped_targets(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(docs).collect()
    taken, goal = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        goal[r.source] = (r.target, r.source_size)
    assert all(abs(taken[s] - t) <= 1 and t <= 2 * size for s, (t, size) in goal.items())
    total = sum(size for _, size in goal.values())
    assert sum(t for t, _ in goal.values()) == pytest.approx(1.5 * total)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_url_rules(spark):
    pages = [(1, "https://A.Example.org/es/1?x"), (2, "http://example.org/en/12"), (3, "http://x.org"), (4, None), (5, "org/"),
             (6, "https://q.com/de/#/fr/"), (7, "ftp://notexample.org/es/"), (8, "http://x.net/fr/")]
    got = urls.judge(spark.createDataFrame(pages, "page_id int, url string"), [("org", "/")],
                     [("example.org", "/es/"), ("example.org", "/en/1"), ("com", "/de/")])
    assert {r.page_id: (r.host, r.rule, r.verdict) for r in got.collect()} == {
        1: ("a.example.org", "example.org/es/", "block"), 2: ("example.org", "example.org/en/1", "block"),
        3: ("x.org", None, "allow"), 4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("q.com", "com/de/", "block"),
        7: ("notexample.org", "org/", "allow"), 8: ("x.net", None, "allow")}


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(3000).selectExpr("CAST(id AS STRING) AS key")
    listed = keys.where("key % 7 = 0")
    cascade = urls.Cascade(keys, listed)
    assert {r.key for r in keys.where(cascade.holds(keys["key"])).collect()} == {r.key for r in listed.collect()}
    with pytest.raises(ValueError):
        urls.Cascade(keys, listed, most_listed=10)


def test_licence_wording(spark):
    texts = [(1, "Licensed under CC BY-NC 4.0. All rights reserved."), (2, "by cc"), (3, None), (4, "Released under the MIT License")]
    got = {r.doc_id: r for r in licences.scan(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word) == (10, 2, 2, 7)
    assert (got[1].base_labels, got[1].labels) == ("cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved")
    assert (got[2].n_base, got[3].n_words, got[4].labels, got[4].n_base) == (0, 0, "mit", 0)


def test_fingerprints_follow_edits_and_order(spark):
    rng = np.random.default_rng(3)
    text = words(rng, 400).split()
    texts = [text, text, text[:395], text[200:] + text[:200], words(rng, 400).split(), ["a"] * 50, [], []]
    docs = fingerprint.with_fingerprint(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "i int, text string"))
    prints = {r.i: r.fingerprint for r in docs.collect()}
    pairs = spark.createDataFrame([(k, prints[0], prints[k]) for k in range(1, 5)], "k int, a string, b string")
    near_ = {r.k: r.n for r in pairs.selectExpr("k", f"{fingerprint.likeness('a', 'b')} AS n").collect()}
    assert near_[1] == 1 and near_[2] > 0.8 and near_[4] < 0.1 and near_[3] < near_[2]
    assert prints[6] == prints[7] != prints[5]


def test_fingerprints_of_texts_with_a_third_replaced(spark):
    """Texts with a third replaced stay alike, and parts are filled as the number of runs allows."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(150):
        own, other = words(rng, 240, 5_000).split(), words(rng, 80, 5_000).split()
        rows.append((i, " ".join(own), " ".join(own[:160] + other)))
    both = fingerprint.with_fingerprint(fingerprint.with_fingerprint(spark.createDataFrame(rows, "i int, a string, b string"), "a", "x"), "b", "y")
    got = [r.n for r in both.selectExpr(f"{fingerprint.likeness('x', 'y')} AS n").collect()]
    assert min(got) > 0.05 and 0.2 < np.mean(got) < 0.3  # half of all runs are shared, and a part needs two
    few = fingerprint.with_fingerprint(spark.createDataFrame([("a b c",)], "text string")).first().fingerprint
    parts = [few[i:i + 8] for i in range(0, len(few), 8)]
    assert len(parts) == fingerprint.PARTS and 1 <= sum(p != "0" * 8 for p in parts) <= 3


def test_next_row_goes_round(spark):
    ids = [5, 1, 9, 7, 3, 12, 40]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "id long, text string")
    for size in (2, 100):
        got = {r.id: r.next for r in with_next(rows, "id", {"next": "text"}, "text", block_rows=size).collect()}
        order = sorted(ids, reverse=True)
        assert got == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}


def test_classifiers_on_documents_they_have_not_seen(spark):
    """Texts made up for the test: insults mark the toxic ones, symbols the poor ones, letters the language."""
    rng = np.random.default_rng(4)
    docs, labels = [], []
    for i in range(600):
        toxic, poor, lang = int(i % 4 == 0), int(i % 5 == 0), ("aa", "bb")[i % 2]
        own = ["".join(rng.choice(list("abcde" if lang == "aa" else "rstuv"), 4)) for _ in range(40)]
        if toxic:
            own[5:8] = ["nasty", "rotten", "fool"]
        docs.append((i, " ".join(w + "%%%" if poor else w for w in own), lang))
        labels.append((i, toxic, 1 - poor))
    docs += [(1000, None, None), (1001, "", "aa"), (1002, "12 !?", None)]
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    held = {i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1}
    known = labels.where(~labels.doc_id.isin(list(held)))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, known)).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 4 == 0) for i in held]) > 0.95 and 0 <= scores[1000] <= 1
    stats = quality.statistics(docs)
    scores = {r.doc_id: r.score for r in quality.score(stats, quality.train(stats, known)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 5 != 0) for i in held]) > 0.95 and 0 <= scores[1001] <= 1
    network = language.train(docs.where(~docs.doc_id.isin(list(held))), steps=60)
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, network).collect()}
    assert np.mean([found[i] == ("aa", "bb")[i % 2] for i in held]) > 0.95
    assert {found[i] for i in (1000, 1001, 1002)} == {"und"}


def test_rare_and_inflected_insults_are_learned(spark):
    """Texts made up for the test: one insult stands in 1 of 600, the other never twice in the same form."""
    rng = np.random.default_rng(6)
    docs = []
    for i in range(6000):
        own = words(rng, 8).split()
        if i % 600 == 0:
            own[3] = "vermin"
        elif i % 100 == 50:
            own[3] = f"grobé{''.join(rng.choice(list('aeinrst'), 7))}"
        docs.append((i, " ".join(own), int(own[3][0] in "vg")))
    new = [(6000, "w1 w2 vermin w3", None), (6001, "w4 grobézzz w5", None), (6002, "w6 w7 w8", None)]
    docs = spark.createDataFrame(docs + new, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs.where("doc_id >= 6000"), model).collect()}
    assert scores[6000] >= 0.7 and scores[6001] >= 0.7 and scores[6002] < 0.1


def test_rare_languages_are_learned(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'some text' AS text", "if(id IN (7, 4000), 'rare', if(id % 3 = 0, 'aa', 'bb')) AS lang")
    assert language.train(docs, most_rows=60, steps=1).languages == ["aa", "bb", "rare"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id string, text string")
    assert repeats.remove_repeats(docs).count() == near.near_duplicates(docs).count() == 0
    assert contamination.decontaminate(docs, items).count() == licences.scan(docs).count() == 0
    assert toxicity.score(docs, toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
    assert language.identify(docs, language.train(docs.selectExpr("*", "source AS lang"))).count() == 0
    assert with_next(docs, "doc_id", {"next": "text"}, "text").count() == 0
