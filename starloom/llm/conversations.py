"""Repair of conversations whose turns are missing, repeated, cut off or wrongly attributed.

A sound conversation starts with a system turn or none, then alternates between user and
assistant, and ends with the assistant.  Every turn can be kept, given to the other role
or deleted, and empty turns can be inserted; the cheapest edits are wanted.

Method: divide and conquer in linear space.  How far a conversation has come is one of four
states (nothing yet, after the system, a user or an assistant turn).  Costs of reaching each
state run forward from the start, costs of finishing from each state run backward from the
end, and both meet in the middle; the best state there splits the task into two halves of the
same kind.  Of equally cheap states the one with the ASCII-least edits so far wins: the edits
that lead to different states always differ before one of them ends, so a rank for each state
is all that has to be carried along.

A long conversation is cut into pieces in the order of its turns.  The costs from each state
to each state sum up a piece, so the same search first finds the states between pieces, and
all pieces are then repaired at once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.session import new_run_folder
from starloom.sources.staging import stage

START, SYSTEM, USER, ASSISTANT = range(4)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; keeping a turn costs nothing
_NEXT = (USER, USER, ASSISTANT, USER)  # the state after a turn made to fit
_FINISH = (0, 2 * INSERT, INSERT, 0)  # the cost of ending in each state
_NEVER = 1 << 50
_BLANKS = " \t\n\v\f\r"


class Step:
    """Costs from each state to each state over some turns, and the order of the edits that lead there."""

    def __init__(self, costs: list, ranks: list, edits: list | None = None):
        self.costs, self.ranks, self.edits = costs, ranks, edits


def _turn(initial: str, truncated: bool, gone: bool) -> Step:
    """The edits that take in one turn, with inserted turns before it."""
    costs, ranks, edits = [], [], []
    for start in range(4):
        best = [(_NEVER, "")] * 4
        state = start
        for inserted in range(3):
            found = [(state, DELETE, "D")]
            if not gone:
                found.append((_NEXT[state], REROLE + truncated * TRUNCATED, "R"))
                if initial == "s" and state == START:
                    found.append((SYSTEM, truncated * TRUNCATED, "K"))
                elif initial == ("a" if state == USER else "u"):
                    found.append((_NEXT[state], truncated * TRUNCATED, "K"))
            for to, cost, letter in found:
                best[to] = min(best[to], (cost + inserted * INSERT, "I" * inserted + letter))
            state = _NEXT[state]
        order = sorted(letters for _, letters in best)
        costs.append([cost for cost, _ in best])
        ranks.append([order.index(letters) for _, letters in best])
        edits.append([letters for _, letters in best])
    return Step(costs, ranks, edits)


_TURNS = {(initial, truncated, gone): _turn(initial, truncated, gone)
          for initial in "sua " for truncated in (False, True) for gone in (False, True)}


@lru_cache(1 << 14)
def _forward(reached: tuple, step: Step) -> tuple[tuple, int]:
    """Cost and rank of each state after a step, costs from the cheapest on; and that one's cost."""
    best = [min((cost + step.costs[state][to], rank, step.ranks[state][to])
                for state, (cost, rank) in enumerate(reached)) for to in range(4)]
    order = sorted(b[1:] for b in best)
    least = min(best)[0]
    return tuple((min(cost - least, _NEVER), order.index((a, b))) for cost, a, b in best), least


@lru_cache(1 << 14)
def _backward(left: tuple, step: Step) -> tuple:
    """What finishing costs from each state before a step, from the cheapest on."""
    best = [min(map(sum, zip(costs, left))) for costs in step.costs]
    return tuple(min(cost - min(best), _NEVER) for cost in best)


def _only(state: int) -> tuple:
    return tuple(0 if s == state else _NEVER for s in range(4))


def _reach(steps: list[Step], start: int, low: int, high: int) -> tuple[tuple, int]:
    reached, total = tuple((cost, 0) for cost in _only(start)), 0
    for i in range(low, high):
        reached, least = _forward(reached, steps[i])
        total += least
    return reached, total


def crossings(steps: list[Step], start: int = START, finish: tuple = _FINISH) -> list[int]:
    """The state after each step of the cheapest edits, of the ASCII-least ones among equals."""
    states = []
    todo = [(0, len(steps), finish)] if steps else []
    while todo:  # halves from left to right; the start of one is the end of the one before
        low, high, finish = todo.pop()
        middle = (low + high + 1) // 2
        left = finish
        for i in range(high - 1, middle - 1, -1):
            left = _backward(left, steps[i])
        reached, _ = _reach(steps, states[-1] if states else start, low, middle)
        state = min(range(4), key=lambda s: (reached[s][0] + left[s], reached[s][1]))
        if high > middle:
            todo.append((middle, high, finish))
        if middle > low + 1:
            todo.append((low, middle, _only(state)))
        else:
            states.append(state)
    return states


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """Repair every conversation; returns it in one or more rows, ``piece`` giving their order.

    Turns follow each other by number, those without one first, turns of one number in the order
    of a hash of role and text.  A turn is blank (no text), a duplicate (its role and text came
    before) or truncated (its last character does not end a sentence); blank turns and duplicates
    are deleted.  A role counts by its first letter: s, u or a.  A null role or text counts as empty.

    Columns: the conversation's id, ``piece``, ``audit`` (K kept, R other role, D deleted, I inserted,
    in order), ``cost``, ``roles`` and ``texts`` of the repaired turns, and what was found before
    the repair: ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours in an impossible
    order), ``initials`` (of the first and last role), ``first_turn``, ``last_turn``, ``n_turns``
    (distinct numbers).  An empty table gives none; other columns are left out.
    """
    spark = turns.sparkSession
    folder = new_run_folder(spark, "conversations")
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = ["conv", "turn", "tie"]
    rows = rows.withColumn("tie", F.xxhash64("role", "text")).repartitionByRange(*order).sortWithinPartitions(*order)
    conv = f"conv {rows.schema['conv'].dataType.simpleString()}"
    pieces = stage(spark, rows.mapInArrow(_pack, f"{conv}, piece long, turns array<long>, ties array<long>, "
                                                 "roles array<string>, texts array<string>"), os.path.join(folder, "pieces"))

    # conversations in several pieces: what stood in earlier ones, and the states in between
    count = F.count(F.lit(1)).over(Window.partitionBy("conv"))
    cut = stage(spark, pieces.select("conv", "piece").withColumn("n", count).where("n > 1").select("piece"),
                os.path.join(folder, "cut"))
    several = pieces.join(cut, "piece")
    first = F.min("piece").over(Window.partitionBy("conv", "tie"))
    known = (several.select("conv", "piece", F.explode(F.array_distinct("ties")).alias("tie"))
             .withColumn("first", first).where("piece > first").groupBy("piece").agg(F.collect_list("tie").alias("known")))
    known = stage(spark, known, os.path.join(folder, "known"))
    sums = several.join(known, "piece", "left").select("conv", "piece", "ties", "roles", "texts", "known")
    sums = sums.mapInArrow(_sum_up, f"{conv}, piece long, costs array<long>, ranks array<long>")
    states = stage(spark, sums.groupBy("conv").applyInArrow(_between, "piece long, start int, finish int"),
                   os.path.join(folder, "states"))

    whole = pieces.join(known, "piece", "left").join(states, "piece", "left")
    schema = spark.createDataFrame([], f"{conv}, {_REPAIRED}").schema
    return (whole.select("conv", "piece", "turns", "ties", "roles", "texts", "known", "start", "finish")
            .mapInArrow(_apply(to_arrow_schema(schema)), schema).withColumnRenamed("conv", conv_col))


_REPAIRED = ("piece long, audit string, cost long, roles array<string>, texts array<string>, blank long, duplicate long, "
             "truncated long, illegal long, initials string, first_turn long, last_turn long, n_turns long")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the turns that a batch has of a conversation."""
    piece = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not len(batch):
            continue
        ids = pc.dictionary_encode(batch.column("conv"), null_encoding="encode").indices.to_numpy()
        cuts = np.flatnonzero(np.diff(ids, prepend=-1))
        bounds = pa.array(np.append(cuts, len(ids)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, batch.column(c)) for c in ("turn", "tie", "role", "text")]
        yield pa.RecordBatch.from_arrays([batch.column("conv").take(pa.array(cuts)), pa.array(piece + np.arange(len(cuts))), *lists],
                                         names=["conv", "piece", "turns", "ties", "roles", "texts"])
        piece += len(cuts)


def _steps(row: dict) -> tuple[list[Step], list[tuple]]:
    """One step for each turn, and the turns as initial, truncated, blank, duplicate."""
    seen, found = set(row["known"] or ()), []
    for tie, role, text in zip(row["ties"], row["roles"], row["texts"]):
        end = text.rstrip(_BLANKS)[-1:]
        found.append((role[:1], bool(end) and tie not in seen and end not in ".!?", not end, bool(end) and tie in seen))
        seen.add(tie)
    return [_TURNS[i if i in ("s", "u", "a") else " ", t, b or d] for i, t, b, d in found], found


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs and ranks from each state to each state over a piece."""
    for batch in batches:
        costs, ranks = [], []
        for row in _rows(batch):
            steps, _ = _steps(row)
            ways = [_reach(steps, start, 0, len(steps)) for start in range(4)]
            costs.append([min(total + cost, _NEVER) for way, total in ways for cost, _ in way])
            ranks.append([rank for way, _ in ways for _, rank in way])
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (costs, ranks)]
        yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("piece"), *lists], names=["conv", "piece", "costs", "ranks"])


def _between(table: pa.Table) -> pa.Table:
    """The state before and after each piece of a conversation; none after the last."""
    rows = sorted(table.select(["piece", "costs", "ranks"]).to_pylist(), key=lambda r: r["piece"])
    steps = [Step(*([r[c][i:i + 4] for i in range(0, 16, 4)] for c in ("costs", "ranks"))) for r in rows]
    states = crossings(steps)
    return pa.table({"piece": pa.array([r["piece"] for r in rows], pa.int64()), "start": pa.array([START, *states[:-1]], pa.int32()),
                     "finish": pa.array([*states[:-1], None], pa.int32())})


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(0, len(batch), 16):  # few at a time, since a row can hold thousands of texts
        yield from batch.slice(i, 16).to_pylist()


def _apply(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, size = [], 0
            for row in _rows(batch):
                done.append({"conv": row["conv"], "piece": row["piece"], **_repaired(row)})
                size += len(row["texts"])
                if size >= 1000:
                    yield pa.RecordBatch.from_pylist(done, schema=schema)
                    done, size = [], 0
            yield pa.RecordBatch.from_pylist(done, schema=schema)
    return run


def _repaired(row: dict) -> dict:
    steps, found = _steps(row)
    last = row["finish"] is None
    state = row["start"] or START
    states = crossings(steps, state, _FINISH if last else _only(row["finish"]))
    audit, roles, texts, cost = [], [], [], 0

    def add(text, role=None):
        nonlocal state
        state = SYSTEM if role and role[0] == "s" else _NEXT[state]
        roles.append(role or ("assistant" if state == ASSISTANT else "user")), texts.append(text)

    for step, after, role, text in zip(steps, states, row["roles"], row["texts"]):
        edits = step.edits[state][after]
        cost += step.costs[state][after]
        audit.append(edits)
        for _ in edits[:-1]:
            add("")
        if edits[-1] != "D":
            add(text, role if edits[-1] == "K" else None)
    if last:
        cost += _FINISH[state]
        audit.append("I" * (_FINISH[state] // INSERT))
        for _ in audit[-1]:
            add("")
    initials = [f[0] for f in found]
    turns = {t for t in row["turns"] if t is not None}
    return {"audit": "".join(audit), "cost": cost, "roles": roles, "texts": texts, "blank": sum(f[2] for f in found),
            "duplicate": sum(f[3] for f in found), "truncated": sum(f[1] for f in found),
            "illegal": sum(map(_clash, initials, initials[1:])), "initials": (initials[0] or " ") + (initials[-1] or " "),
            "first_turn": min(turns, default=None), "last_turn": max(turns, default=None), "n_turns": len(turns)}


def _clash(a: str, b: str) -> bool:
    return a + b not in ("su", "ua", "au")


def summarise(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row for each repaired conversation: faults found, cost, audit and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last.  The digest is the
    SHA-256 of ``role:text`` lines; texts pass by one after the other and are not kept.
    """
    conv = repaired.schema[conv_col].dataType.simpleString()
    rows = repaired.withColumnRenamed(conv_col, "conv").repartition("conv").sortWithinPartitions("conv", "piece")
    schema = repaired.sparkSession.createDataFrame(
        [], f"conv {conv}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired_sha256 string").schema
    return rows.mapInArrow(_digest(to_arrow_schema(schema)), schema).withColumnRenamed("conv", conv_col)


def _digest(schema: pa.Schema):
    counted = ("blank", "duplicate", "truncated", "illegal", "cost")

    def closed(own: dict) -> dict:
        span = 0 if own["first"] is None else own["last"] - own["first"] + 1 - own["n"]
        return {"conv": own["conv"], "gaps": span, **{c: own[c] for c in counted}, "audit": "".join(own["audit"]),
                "repaired_sha256": own["sha"].hexdigest()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            done = []
            for row in _rows(batch):
                if own is None or own["conv"] != row["conv"]:
                    if own:
                        done.append(closed(own))
                    own = {"conv": row["conv"], "first": None, "last": None, "n": 0, "audit": [], "sha": hashlib.sha256(),
                           "lines": "", "end": "", **dict.fromkeys(counted, 0)}
                elif _clash(own["end"], row["initials"][0]):
                    own["illegal"] += 1
                for c in counted:
                    own[c] += row[c]
                own["end"] = row["initials"][1]
                if row["n_turns"]:
                    own["n"] += row["n_turns"] - (own["last"] == row["first_turn"])
                    own["first"] = row["first_turn"] if own["first"] is None else own["first"]
                    own["last"] = row["last_turn"]
                own["audit"].append(row["audit"])
                for role, text in zip(row["roles"], row["texts"]):
                    own["sha"].update(f"{own['lines']}{role}:{text}".encode())
                    own["lines"] = "\n"
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if own:
            yield pa.RecordBatch.from_pylist([closed(own)], schema=schema)
    return run
