"""Licence notices in documents, found through a positional index of their rarest words.

Every template is a notice with a key phrase that must be there whole.  Document frequencies
over the corpus tell the two rarest words of each key phrase; the index maps those words to
their templates and their positions in the key phrase.  The licence words of a text are looked
up in it, each gives the places where a key phrase would begin, and places that both words
name are kept.  There the whole key phrase is compared, then the notice around it.

The index and the templates are constants of the plan, so their number adds no expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Wording that marks a licence by itself: phrase, label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licences with versions: label, name, versions.
VERSIONED = [
    ("afl", "academic free license", "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", "gnu affero general public license", "3.0"),
    ("apache", "apache license", "1.0 1.1 2.0"),
    ("artistic", "artistic license", "1.0 2.0"),
    ("bsl", "boost software license", "1.0"),
    ("cddl", "common development and distribution license", "1.0 1.1"),
    ("ecl", "educational community license", "1.0 2.0"),
    ("epl", "eclipse public license", "1.0 2.0"),
    ("eupl", "european union public licence", "1.0 1.1 1.2"),
    ("gfdl", "gnu free documentation license", "1.1 1.2 1.3"),
    ("gpl", "gnu general public license", "1.0 2.0 3.0"),
    ("lgpl", "gnu lesser general public license", "2.1 3.0"),
    ("mpl", "mozilla public license", "1.0 1.1 2.0"),
    ("odbl", "open database license", "1.0"),
    ("ofl", "sil open font license", "1.0 1.1"),
    ("osl", "open software license", "1.0 1.1 2.0 2.1 3.0"),
]
# Conditions of Creative Commons licences: short form, name.
CONDITIONS = {"by": "attribution", "by nc": "attribution noncommercial", "by nd": "attribution noderivatives",
              "by sa": "attribution sharealike", "by nc nd": "attribution noncommercial noderivatives",
              "by nc sa": "attribution noncommercial sharealike"}
CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# Licences known by a sentence of their text: label, key phrase, and the notice around it.
SENTENCES = [
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc0", "waived all copyright and related", "has waived all copyright and related or neighboring rights"),
    ("isc", "use copy modify and or distribute this software for any purpose",
     "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("mit", "mit license", "under the mit license"),
    ("mit", "hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("unlicense", "released into the public domain", "free and unencumbered software released into the public domain"),
    ("zlib", "provided as is without any express or implied warranty",
     "this software is provided as is without any express or implied warranty"),
]


def usual_notices() -> list[tuple[str, str, str]]:
    """Templates of common notices: label, key phrase, notice.

    Each licence with versions gives one by its name alone and, for each version, by name and
    by short form: "Apache License, Version 2.0", "MPL 2.0", "CC BY-SA 4.0", "GPLv3".
    """
    licences = [(label, label, name, versions) for label, name, versions in VERSIONED]
    licences += [(f"cc-{short.replace(' ', '-')}", f"cc {short}", f"creative commons {name}", CC_VERSIONS)
                 for short, name in CONDITIONS.items()]
    found = list(SENTENCES)
    for label, short, name, versions in licences:
        found.append((label, name, f"under the {name}"))
        if short.startswith("cc "):
            found.append((label, short, f"under {short}"))
        for version in versions.split():
            numbers = [version.replace(".", " "), *([version[:-2]] if version.endswith(".0") else [])]
            forms = [f"{name} version", name, f"{name} v", short, f"{short} v"]
            for form, number in product(forms, numbers):
                key = form + number if form.endswith(" v") else f"{form} {number}"
                found.append((f"{label}-{version}", key, key))
            if " " not in short:
                found += [(f"{label}-{version}", f"{short}v{number}", f"{short}v{number}") for number in numbers]
    return found


_SEPARATORS = r"[\\x00-/:-@\\[-`{-\\x7F]+"
_SPAN = 1 << 10  # more than the words of any key phrase
_PLACES = 1 << 32  # more than the words of any text


def scan(docs: DataFrame, phrases: dict[str, str] | None = None, notices: list[tuple[str, str, str]] | None = None,
         text_col: str = "text", least_share: float = 0.6) -> DataFrame:
    """Add what licence wording each text has, replacing columns of the same names.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number and first and last start of
    all places with one of ``phrases``; ``base_labels``; ``labels``, with those of notices whose
    key phrase is there with at least ``least_share`` of the notice's words in place, the longest
    key phrase where several begin at one word; ``score``: the largest such share, or 1 for a
    phrase.  Words are runs of digits, letters and non-ASCII characters, compared without case.
    A null or empty text has no words, no labels and score 0; repeated rows give repeated results.
    """
    phrases, notices = PHRASES if phrases is None else phrases, usual_notices() if notices is None else notices
    templates = [(label, _words(key), _words(key), 0) for key, label in phrases.items()]
    for label, key, notice in notices:
        key, notice = _words(key), _words(notice)
        before = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
        templates.append((label, key, notice, before))
    docs = docs.drop("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    # lower() turns two non-ASCII letters into ASCII ones; they are replaced by others first
    lowered = f"lower(replace(replace(coalesce(`{text_col}`, ''), 'K', 'ĸ'), 'İ', 'ı'))"
    split = f"split({lowered}, '{_SEPARATORS}')"
    first, second = _index([key for _, key, _, _ in templates], docs, split)

    n = len(phrases)
    keys, around = (_array([_array(map(repr, t[i]), "string") for t in templates], "array<string>") for i in (1, 2))
    before = _array([str(t[3]) for t in templates], "int")
    labels = _array([repr(t[0]) for t in templates], "string")
    in_place = f"transform(get({around}, m.t), (x, j) -> x <=> get(_words, m.place - get({before}, m.t) + j))"
    share = f"size(filter({in_place}, same -> same)) / size(get({around}, m.t))"
    return (docs.withColumn("_words", F.expr(split))
            .withColumn("_first", F.expr(_starts(first)))
            .withColumn("_both", F.expr(f"if(size(_first) = 0, _first, array_intersect(_first, {_starts(second)}))"))
            .withColumn("_found", F.expr(f"""filter(
                transform(_both, p -> struct(CAST(p % {_PLACES} AS INT) AS place, CAST(p DIV {_PLACES} AS INT) AS t)),
                m -> slice(_words, m.place + 1, size(get({keys}, m.t))) = get({keys}, m.t))"""))
            .withColumn("_base", F.expr(f"filter(_found, m -> m.t < {n})"))
            .withColumn("_notices", F.expr(f"""array_sort(filter(transform(filter(_found, m -> m.t >= {n}),
                m -> struct(m.place AS place, -size(get({keys}, m.t)) AS length, m.t AS t, {share} AS share)),
                m -> m.share >= {least_share}D))"""))
            .withColumn("_notices", F.expr("filter(_notices, (m, i) -> i = 0 OR get(_notices, i - 1).place <> m.place)"))
            .withColumn("_lead", F.expr("if(_words[0] = '', 1, 0)"))
            .withColumn("base_labels", F.expr(f"array_sort(array_distinct(transform(_base, m -> get({labels}, m.t))))"))
            .withColumns({
                "n_words": F.expr("CAST(size(_words) - _lead - if(size(_words) > 1 AND element_at(_words, -1) = '', 1, 0) AS BIGINT)"),
                "n_base": F.expr("CAST(size(_base) AS BIGINT)"),
                "first_word": F.expr("CAST(array_min(_base.place) - _lead AS BIGINT)"),
                "last_word": F.expr("CAST(array_max(_base.place) - _lead AS BIGINT)"),
                "labels": F.expr(f"array_join(array_sort(array_union(base_labels, transform(_notices, m -> get({labels}, m.t)))), ',')"),
                "score": F.expr("if(size(_base) > 0, 1D, coalesce(array_max(_notices.share), 0D))"),
                "base_labels": F.expr("array_join(base_labels, ',')"),
            })
            .select(*docs.columns, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))


def _words(phrase: str) -> list[str]:
    return re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", phrase.lower())


def _index(keys: list[list[str]], docs: DataFrame, split: str) -> tuple[dict, dict]:
    """Two indexes, by the rarest and by the second rarest word of each key phrase.

    A word maps to numbers that hold a template and the word's position in its key phrase.
    """
    vocabulary = _array(map(repr, sorted({w for key in keys for w in key})), "string")
    frequency = dict(docs.select(F.explode(F.expr(f"array_intersect({split}, {vocabulary})")).alias("word"))
                     .groupBy("word").count().collect())
    first, second = {}, {}
    for t, key in enumerate(keys):
        ranked = sorted(range(len(key)), key=lambda i: (frequency.get(key[i], 0), i))
        for index, i in ((first, ranked[0]), (second, ranked[min(1, len(key) - 1)])):
            index.setdefault(key[i], []).append(t * _SPAN + i)
    return first, second


def _starts(index: dict[str, list[int]]) -> str:
    """SQL: where key phrases would begin by the indexed words of ``_words``; template and place in one number."""
    if not index:
        return "CAST(array() AS ARRAY<BIGINT>)"
    listed = ", ".join(f"'{w}'" for w in index)
    postings = "map(" + ", ".join(f"'{w}', array({', '.join(f'{c}L' for c in codes)})" for w, codes in index.items()) + ")"
    marks = f"array_compact(transform(_words, (x, i) -> if(x IN ({listed}), i, NULL)))"
    return (f"flatten(transform({marks}, i -> transform(filter({postings}[get(_words, i)], c -> c % {_SPAN} <= i), "
            f"c -> (c DIV {_SPAN}) * {_PLACES} + i - c % {_SPAN})))")


def _array(values: Iterable[str], of: str) -> str:
    return f"CAST(array({', '.join(values)}) AS ARRAY<{of}>)"
