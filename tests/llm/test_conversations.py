"""Conversation repair on turns made up here, against a search that keeps every cheapest edit string."""

import hashlib
import re

import numpy as np
import pytest

from starloom.llm import conversations


def plainly_repaired(rows):
    """Faults, cheapest and then ASCII-least edits, and the repaired lines of one conversation."""
    faults, seen = [], set()
    for _, role, text in rows:
        end = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", ())}

    def inserted(best):
        for _ in range(3):
            for state, (cost, audit, lines) in list(best.items()):
                to = follows[state]
                role = {"u": "user", "a": "assistant"}[to]
                best[to] = min(best.get(to, (99 ** 9,)), (cost + 2, audit + "I", (*lines, f"{role}:")))
        return best

    # every way over each turn, kept apart by state, so prefixes never have to be compared
    for (_, role, text), fault in zip(rows, faults):
        new = {}
        for state, (cost, audit, lines) in inserted(dict(best)).items():
            ways = [(state, cost + 3, "D", ())]
            if fault in ("", "truncated"):
                extra, to = int(fault == "truncated"), follows[state]
                ways.append((to, cost + 2 + extra, "R", ({"u": "user", "a": "assistant"}[to] + ":" + text,)))
                if role[:1] == to or (role[:1] == "s" and state == ""):
                    ways.append((role[0], cost + extra, "K", (f"{role}:{text}",)))
            for to, c, letter, line in ways:
                new[to] = min(new.get(to, (99 ** 9,)), (c, audit + letter, lines + line))
        best = new
    cost, audit, lines = min(v for k, v in inserted(dict(best)).items() if k in ("", "a"))
    return faults, cost, audit, lines


def made_up(rng, n):
    """Turns with every kind of fault; some repeat, some have no number."""
    texts = ["Hi.", "So what?", "cut off", " ", "", "x!\n", "é.", "end. \t"] + [f"line {i}." for i in range(12)]
    roles = ["user", "assistant", "user", "assistant", "system", "unknown", "tool", ""]
    turns = sorted(int(t) for t in rng.integers(0, 3 * n + 1, n))
    return [(None if i < n // 9 else t, str(rng.choice(roles)), str(rng.choice(texts))) for i, t in enumerate(turns)]


@pytest.mark.parametrize("batch", [10_000, 3])
def test_repairs_are_cheapest_and_least(spark, batch):
    """With small batches, conversations are cut into many pieces."""
    rng = np.random.default_rng(2)
    talks = {i: made_up(rng, int(n)) for i, n in enumerate(rng.integers(1, 12, 60))}
    talks[60] = made_up(rng, 400)
    rows = [(i, t, r, x, "other") for i, own in talks.items() for t, r, x in own]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        repaired = conversations.repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, piece string"))
        got = {r.conv_id: r for r in conversations.summarise(repaired).collect()}
        ties = {(r.role, r.text): r.h for r in spark.createDataFrame([r[2:4] for r in rows], "role string, text string")
                .selectExpr("role", "text", "xxhash64(role, text) AS h").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(talks)
    for i, own in talks.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, ties[r[1:]]))
        faults, cost, audit, lines = plainly_repaired(own)
        numbers = {t for t, *_ in own if t is not None}
        r = got[i]
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_null_turns_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (7, None, None, "long " * 200_000)]
    got = {r.conv_id: r for r in conversations.summarise(conversations.repair(spark.createDataFrame(rows, schema))).collect()}
    assert (got[None].audit, got[None].blank, got[7].audit, got[7].truncated) == ("DKI", 1, "D", 1)
    assert conversations.summarise(conversations.repair(spark.createDataFrame([], schema))).count() == 0
