"""The licence index against a plain search for every template at every word."""

from __future__ import annotations

import re

import numpy as np
import pytest

from starloom.llm import licences


def plain(text, phrases, notices, least=0.6):
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    base = [(i, label) for i in range(len(words)) for p, label in phrases.items() if words[i:i + len(p.split())] == p.split()]
    longest = {}
    for t, (label, key, notice) in enumerate(notices):
        key, notice = key.split(), notice.split()
        before = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
        for i in range(len(words)):
            if words[i:i + len(key)] == key:
                there = sum(0 <= i - before + j < len(words) and words[i - before + j] == w for j, w in enumerate(notice))
                if there / len(notice) >= least:
                    longest[i] = min(longest.get(i, (0,)), (-len(key), t, label, there / len(notice)))
    places, own = [i for i, _ in base], {label for _, label in base}
    score = 1.0 if base else max((m[3] for m in longest.values()), default=0.0)
    return (len(words), len(base), min(places, default=None), max(places, default=None), ",".join(sorted(own)),
            ",".join(sorted(own | {m[2] for m in longest.values()})), score)


@pytest.mark.parametrize("named", ["usual", "none", "own"])
def test_every_notice_is_found(spark, named):
    """Texts made up for the test: notices cut, joined, repeated and changed at random."""
    rng = np.random.default_rng(8)
    usual = licences.usual_notices()
    notices = {"usual": usual, "none": [], "own": [("x", "a b", "a b a b"), ("y", "b", "b"), ("z", "a b a", "c a b a")]}[named]
    pieces = [notice for _, _, notice in usual] + [*licences.PHRASES] + ["a b a b", "c a b a", "b", "under the", "4 0", "ça İ K"]
    texts = [None, "", " -", "-CC by", "cc by.", "cc BY-NC-SA 4.0", "by", "all rights reserved " * 3_000, "cc bу", "MIT K LICENSE"]
    for _ in range(300):
        own = " ".join(pieces[i] for i in rng.integers(0, len(pieces), 4)).split()
        texts.append("".join(w.upper() * (c > 1) + w * (c <= 1) + " -\n/"[c] for w, c in zip(own, rng.integers(0, 4, len(own)).tolist())
                             if rng.random() > 0.05))
    rows = [(i, t, "old") for i, t in enumerate([*texts, texts[5]])]
    found = licences.scan(spark.createDataFrame(rows, "i int, text string, labels string"), notices=notices)
    assert found.columns == ["i", "text", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    got = {r.i: tuple(r)[2:] for r in found.collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert got[i] == pytest.approx(plain(text, licences.PHRASES, notices)), text


def test_templates_are_many_and_well_formed():
    notices = licences.usual_notices()
    assert len({key for _, key, _ in notices}) > 300 and all(f" {key} " in f" {notice} " for _, key, notice in notices)
