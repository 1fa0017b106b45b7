"""Phrases of texts made up here, against plain counting."""

import re
from collections import Counter

import numpy as np
import pytest

from starloom.llm import phrases


def plainly_found(docs, least, top):
    total, f = Counter(), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            f.update((lang or "und", *own[i:i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1))
    common = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    covered = {p for q, b in common.items() if len(q) == 4 for p in (q[:3], (q[0], *q[2:])) if 100 * b >= 50 * common[p]}
    found = []
    for (lang, *words), a in common.items():
        if (lang, *words) in covered:
            continue
        cuts = [(1_000_000 * a * a // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), f[lang, *words[:k]], f[lang, *words[k:]]))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return rows


@pytest.mark.parametrize("ranked, tile", [(1 << 16, 1 << 10), (64, 8), (64, 64)])
def test_pairs_are_counted_in_full_and_empty_tiles(spark, monkeypatch, ranked, tile):
    monkeypatch.setattr(phrases, "RANKED", ranked)
    monkeypatch.setattr(phrases, "TILE", tile)
    rng = np.random.default_rng(1)
    keys = rng.integers(1, 1 << 62, 100)
    table = phrases.Ranked(spark.createDataFrame([(int(k), 200 - i) for i, k in enumerate(keys)], "key long, n long"))
    assert table.frequent(keys.astype(np.uint64)).all() and len(table.keys) == min(ranked, 100)
    left, right = (keys[np.minimum(rng.geometric(0.05, 5000), 100) - 1].astype(np.uint64) for _ in range(2))
    got = Counter()
    for batch in phrases._tally([(left[:3000], right[:3000]), (left[3000:], right[3000:])], table, table):
        got.update({(r["left"], r["right"]): r["n"] for r in batch.to_pylist()})
    assert got == Counter(zip(left.tolist(), right.tolist()))


def test_phrases_equal_plain_counts(spark):
    rng = np.random.default_rng(3)
    names = [f"w{i}" for i in range(60)] + ["Über", "é", "CUT", "x.", "end!", "a\n", "b,", "the", "\x00"]
    weights = 1 / np.arange(1, len(names) + 1)
    docs = []
    for i in range(300):
        own = rng.choice(names, int(rng.integers(0, 60)), p=weights / weights.sum()).tolist()
        for _ in range(int(rng.integers(0, 4))):
            at = int(rng.integers(0, len(own) + 1))
            own[at:at] = ["New", "York"] + ["city"] * int(rng.integers(0, 3))
        docs.append((" ".join(own), ("en", "fr", None)[i % 3]))
    docs += [(None, "en"), ("", None), ("na " * 50_000, "long"), ("so so", "few")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, n int, word string")
    for top in (2000, 7):
        got = sorted(tuple(r) for r in phrases.collocations(table, least=3, top=top).collect())
        assert got == sorted(plainly_found(docs, 3, top))


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
