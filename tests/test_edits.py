"""Change-set replay against a request-by-request Python replay."""

from __future__ import annotations

import re

import pytest
from starloom.plans import catalogue

import brute

FIELDS = ["Name", "ProductNumber", "MakeFlag", "FinishedGoodsFlag", "Color", "SafetyStockLevel",
          "ReorderPoint", "StandardCost", "ListPrice", "Weight", "DaysToManufacture", "SellEndDate"]
ALWAYS = {"Name", "ProductNumber", "StandardCost", "ListPrice", "SafetyStockLevel", "ReorderPoint"}


def _bad(name, v):
    if name in ("Name", "ProductNumber"):
        return v == ""
    if name in ("MakeFlag", "FinishedGoodsFlag"):
        return v not in ("0", "1")
    if name in ("SafetyStockLevel", "ReorderPoint"):
        return not (re.fullmatch(r"[0-9]+", v) and int(v) > 0)
    if name in ("StandardCost", "ListPrice"):
        return not (brute.NUMBER.fullmatch(v) and float(v) >= 0)
    if name == "Weight":
        return v != "" and not (brute.NUMBER.fullmatch(v) and float(v) >= 0)
    if name == "DaysToManufacture":
        return v != "" and not (re.fullmatch(r"[+-]?[0-9]+", v) and int(v) >= 0)
    return False


def field_errors(e, action):
    out = []
    for f in FIELDS:
        v = e[f]
        if v is None and not (action == "INSERT" and f in ALWAYS):
            continue
        if _bad(f, (v or "").strip()):
            out.append(f)
    return out


def replay(products, requests, referenced, only=None):
    cat = {r["ProductID"]: {"Name": r["Name"], "Color": r["Color"], "ListPrice": r["ListPrice"],
                            "StandardCost": r["StandardCost"]}
           for r in brute.keep_first(products, ["ProductID"])}
    out = {}
    for e in sorted(requests, key=lambda r: r["change_id"]):
        action = (e["action"] or "").strip().upper()
        if only and action != only:
            continue
        pid = e["ProductID"]
        errs = field_errors(e, action)
        reasons = []
        if action == "INSERT":
            if pid is None:
                reasons.append("ProductID is required")
            elif pid <= 0:
                reasons.append("ProductID must be positive")
            if pid is not None and pid in cat:
                reasons.append("ProductID already exists")
            if errs:
                reasons.append("invalid: " + ", ".join(errs))
            if not reasons:
                cat[pid] = {f: (e[f].strip() or None) if e[f] is not None else None
                            for f in ("Name", "Color", "ListPrice", "StandardCost")}
        elif action == "UPDATE":
            if pid is None or pid not in cat:
                reasons.append("ProductID not found")
            elif errs:
                reasons.append("invalid: " + ", ".join(errs))
            else:
                for f in ("Name", "Color", "ListPrice", "StandardCost"):
                    if e[f] is not None:
                        cat[pid][f] = e[f].strip() or None
        elif action == "DELETE":
            if pid is None or pid not in cat:
                reasons.append("ProductID not found")
            elif pid in referenced:
                reasons.append("ProductID is referenced by order lines")
            else:
                del cat[pid]
        state = dict(cat[pid]) if pid in cat else None
        out[e["change_id"]] = (not reasons, "; ".join(reasons) or None, state)
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def edit_folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_updates_match_sequential_replay(spark, edit_folder):
    want = replay(brute.load(edit_folder, "product"), brute.load(edit_folder, "product_edit"), set(),
                  only="UPDATE")
    got = {r["change_id"]: r for r in catalogue.apply_updates(spark, edit_folder).collect()}
    assert set(got) == set(want)
    for cid, (ok, reason, state) in want.items():
        g = got[cid]
        assert (g["accepted"], g["reason"]) == (ok, reason), cid
        if state is not None:
            for f in ("Name", "Color", "ListPrice", "StandardCost"):
                assert g[f] == state[f], (cid, f)


def test_inserts_and_deletes_match_sequential_replay(spark, edit_folder):
    refs = {r["ProductID"] for r in brute.load(edit_folder, "order_line")}
    for only, query in (("INSERT", catalogue.apply_inserts), ("DELETE", catalogue.apply_deletes)):
        want = replay(brute.load(edit_folder, "product"), brute.load(edit_folder, "product_edit"),
                      refs, only=only)
        got = {r["change_id"]: (r["accepted"], r["reason"]) for r in query(spark, edit_folder).collect()}
        assert got == {k: v[:2] for k, v in want.items()}


def test_whole_change_set_in_order(spark, edit_folder):
    refs = {r["ProductID"] for r in brute.load(edit_folder, "order_line")}
    want = replay(brute.load(edit_folder, "product"), brute.load(edit_folder, "product_edit"), refs)
    got = {r["change_id"]: r for r in catalogue.audit_trail(spark, edit_folder).collect()}
    assert set(got) == set(want)
    for cid, (ok, _, state) in want.items():
        assert got[cid]["status"] == ("SUCCESS" if ok else "REJECTED")
        if ok and state is not None:
            new = got[cid]["new_value"]
            assert (new["Name"] or None) == state["Name"]
