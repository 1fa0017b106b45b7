"""The corpus queries on a small copy of the tables, against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from starloom.llm import queries

LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def docs(odd):
    return pq.read_table(f"{odd}/documents.parquet").to_pylist()


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lettered(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_repeated_passages(spark, odd, docs):
    own = {d["doc_id"]: spaced(d["text"]) for d in docs}
    count = Counter(tuple(w[i:i + 35]) for w in own.values() for i in range(len(w) - 34))
    want = {}
    for key, w in own.items():
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if count[tuple(w[i:i + 35])] > 1:
                gone[i:i + 35] = [True] * 35
        want[key] = (len(w), sum(gone), sha(" ".join(x for x, g in zip(w, gone) if not g)))
    assert rows(queries.repeated_passages(spark, odd)) == want


def linked(docs, n):
    sets = {}
    for d in docs:
        w = spaced((d["text"] or "").translate(LOWER))
        sets[d["doc_id"]] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    order = sorted((k for k in sets if sets[k]), key=lambda k: len(sets[k]))
    label = {k: k for k in sets}

    def top(k):
        while label[k] != k:
            k = label[k]
        return k

    for i, a in enumerate(order):
        for b in order[i + 1:]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {k: (len(s), top(k)) for k, s in sets.items()}


def test_near_copies_and_similar_documents(spark, odd, docs):
    pairs = {k: (*v, k == v[1]) for k, v in linked(docs, 2).items()}
    assert rows(queries.near_duplicate_groups(spark, odd)) == pairs
    assert rows(queries.similar_documents(spark, odd)) == linked(docs, 5)


def test_benchmark_leaks(spark, odd, docs):
    windows = defaultdict(set)
    for item in pq.read_table(f"{odd}/benchmark.parquet").to_pylist():
        w = lettered(item["text"])
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item["item_id"]))
    sizes, want = {len(w) for w in windows}, {}
    for d in docs:
        w, hit, items = lettered(d["text"]), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n)), items.update(windows[tuple(w[i:i + n])])
        want[d["doc_id"]] = (len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert rows(queries.benchmark_leaks(spark, odd)) == want


def test_url_verdicts(spark, odd):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
    got = rows(queries.url_verdicts(spark, odd))
    for page in pq.read_table(f"{odd}/pages.parquet", columns=["page_id", "url"]).to_pylist():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page["url"] or "")
        host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
        fits = []
        for rule, verdict in rules:
            site, _, start = rule.partition("/")
            if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
                fits.append((len(rule), rule, verdict))
        own = got[page["page_id"]]
        assert own[:3] == (host, path, max(fits)[1] if fits else None)
        assert own[3] == max(fits)[2] if fits else own[3] in ("allow", "block")


def test_licence_notices(spark, odd, docs):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    got = {r.doc_id: r for r in queries.licence_notices(spark, odd).collect()}
    for d in docs:
        w = lettered(d["text"])
        places = [(i, label) for i in range(len(w)) for p, label in phrases.items() if tuple(w[i:i + len(p)]) == p]
        r = got[d["doc_id"]]
        labels = {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(w), len(places), min(places)[0] if places else None, max(places)[0] if places else None)
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_edit_likeness(spark, odd, docs):
    got = {r.doc_id: r for r in queries.edit_likeness(spark, odd).collect()}
    order = sorted(docs, key=lambda d: -d["doc_id"])
    prints = defaultdict(set)
    for d, after in zip(order, order[1:] + order[:1]):
        text, n = d["text"] or "", len(d["text"] or "") // 3
        r = got[d["doc_id"]]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(text[:len(text) - n] + (after["text"] or "")[:n]))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        prints[text].add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values())


def test_source_mix(spark, odd, docs):
    size = {d["doc_id"]: len(spaced(d["text"])) for d in docs}
    total = Counter()
    for d in docs:
        total[d["source"]] += size[d["doc_id"]]
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weight, target, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}, 1.5 * sum(total.values())
    while True:
        open_ = [s for s in names if s not in target]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 2 * total[s]]
        for s in full:
            target[s] = 2 * total[s]
            left -= target[s]
        if not full:
            target |= share
            break
    got, taken = {r.doc_id: r for r in queries.source_mix(spark, odd).collect()}, Counter()
    for d in docs:
        r = got[d["doc_id"]]
        assert (r.size, r.source_size) == (size[d["doc_id"]], total[d["source"]]) and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[d["source"]])
        taken[d["source"]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)


@pytest.mark.parametrize("query, folds, held, least", [("toxicity_scores", 3, 1, 0.7), ("quality_scores", 3, 1, 0.5), ("languages", 5, 0, None)])
def test_learned_scores(spark, odd, docs, query, folds, held, least):
    got = {r[0]: r for r in getattr(queries, query)(spark, odd).collect()}
    assert set(got) == {d["doc_id"] for d in docs}
    for key, r in got.items():
        assert r.held_out == (zlib.crc32(str(key).encode()) % folds == held) and 0 <= r.score <= 1
        assert least is None or r.predicted == int(r.score >= least)
    if query == "languages":
        for d in docs:
            found = got[d["doc_id"]].lang_pred
            assert (found == "und") == (not any(c.isalpha() for c in d["text"] or ""))
        known = [d for d in docs if d["lang"] and got[d["doc_id"]].held_out and got[d["doc_id"]].lang_pred != "und"]
        assert sum(got[d["doc_id"]].lang_pred == d["lang"] for d in known) > 0.9 * len(known) > 0
