"""Document fingerprints that follow edit distance: order MinHash.

A text is a sequence of runs of ``K`` words, each numbered by its occurrence, so a run that
comes twice counts as two.  The numbered runs with the smallest hashes are chosen, dealt
into ``PARTS`` parts by hash, and the ``LENGTH`` smallest of each part are put back in the
order of the text and hashed together.  A part agrees between two texts only if they share
those runs in that order, so moved passages count as changes, as they do for edit distance.

Everything is a column expression: sorted arrays of numbers that hold a hash above a
position make both the occurrence numbers and the choice, without a join or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

K = 2
LENGTH = 2
PART_BITS = 6
PARTS = 1 << PART_BITS
PLACE_BITS = 24
_PLACE = (1 << PLACE_BITS) - 1


def let(name: str, value: str, body: str) -> str:
    """SQL: ``body`` with ``name`` standing for a value that is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def signature(text: str) -> str:
    """SQL: ``PARTS`` numbers for a text expression; 0 where a part got no run."""
    words = f"split(coalesce({text}, ''), '[ \\\\t-\\\\r]+')"
    runs = (f"transform(w, (x, i) -> (xxhash64(x, coalesce(get(w, i + 1), '')) & {~_PLACE}L) | least(i, {_PLACE}))")
    # in sorted order equal runs are neighbours: the number of equal ones before is found by halving steps
    steps = ", ".join(str(1 << b) for b in range(PLACE_BITS - 1, -1, -1))
    before = (f"if(i = 0 OR (s[greatest(i - 1, 0)] & {~_PLACE}L) <> (x & {~_PLACE}L), 0, "
              f"aggregate(array({steps}), 0, (n, d) -> if(i - n - d >= 0 AND "
              f"(s[greatest(i - n - d, 0)] & {~_PLACE}L) = (x & {~_PLACE}L), n + d, n)))")
    numbered = f"transform(s, (x, i) -> (xxhash64(x & {~_PLACE}L, {before}) & {~_PLACE}L) | (x & {_PLACE}L))"
    # a part is the runs whose hashes begin alike: neighbours in sorted order, the smallest first
    part = f"shiftrightunsigned({{}}, {64 - PART_BITS})"
    smallest = (f"filter(m, (x, i) -> i < {LENGTH} OR {part.format('x')} <> {part.format(f'm[greatest(i - {LENGTH}, 0)]')})")
    begins = f"filter(sequence(0, size(c) - 1), i -> i = 0 OR {part.format('c[i]')} <> {part.format('c[greatest(i - 1, 0)]')})"
    own = f"filter(slice(c, i + 1, {LENGTH}), x -> {part.format('x')} = {part.format('c[i]')})"
    in_order = f"array_sort(transform({own}, x -> struct(x & {_PLACE}L AS place, x & {~_PLACE}L AS hash)))"
    hashed = f"transform({begins}, i -> struct({part.format('c[i]')} AS part, xxhash64({in_order}.hash) AS hash))"
    tuples = (f"transform(sequence(0, {PARTS - 1}), p -> "
              f"coalesce(get(if(size(t) = {PARTS}, slice(t, pmod(p + {PARTS // 2}, {PARTS}) + 1, 1), filter(t, x -> x.part = p)), 0).hash, 0L))")
    chosen = let("c", smallest, let("t", hashed, tuples))
    return let("w", words, let("s", f"sort_array({runs})", let("m", f"sort_array({numbered})", chosen)))


def as_text(signature_: str) -> str:
    """SQL: a signature as text, 8 hexadecimal digits a part."""
    return f"array_join(transform({signature_}, x -> lpad(hex(x & 4294967295L), 8, '0')), '')"


def likeness(a: str, b: str) -> str:
    """SQL: the share of equal parts, of those that either fingerprint text uses; 1 for two empty texts."""
    parts = f"transform(sequence(0, {PARTS - 1}), i -> struct(substr({a}, 8 * i + 1, 8) AS x, substr({b}, 8 * i + 1, 8) AS y))"
    used = f"filter({parts}, p -> p.x <> '00000000' OR p.y <> '00000000')"
    return let("u", used, "if(size(u) = 0, 1D, size(filter(u, p -> p.x = p.y)) / size(u))")


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column; a null text counts as empty."""
    return docs.selectExpr("*", f"{as_text(signature(f'`{text_col}`'))} AS `{name}`")
