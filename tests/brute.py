"""Plain-Python versions of the warehouse rules, written independently of the
Spark code, used to check the Spark results row by row on small tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
STAMP = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?")

KEYS = {"product": ["ProductID"], "customer_account": ["CustomerID"],
        "order_header": ["SalesOrderID"], "order_line": ["SalesOrderID", "SalesOrderDetailID"]}
OUTLIER_COLS = {"product": ["StandardCost", "ListPrice", "Weight"],
                "order_line": ["UnitPrice", "LineTotal"]}


def load(folder: str, name: str) -> list[dict]:
    """Rows of a stored table in storage order."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def strip(v):
    return v.strip() if isinstance(v, str) else v


def number(v, places: int | None = 4, max_digits: int = 18):
    if v is None:
        return None
    s = str(v).strip()
    if not NUMBER.fullmatch(s):
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    if places is None:
        return float(d)
    q = d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    if len(q.as_tuple().digits) > max_digits and abs(q) >= Decimal(10) ** (max_digits - places):
        return None
    return q


def stamp(v):
    if v is None:
        return None
    m = STAMP.fullmatch(str(v).strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        micro = int((frac[1:] + "000000")[:6]) if frac else 0
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
    except ValueError:
        return None


def color(v):
    c = strip(v)
    c = c.title() if c is not None else None
    return "N/A" if c in (None, "", "Na") else c


def keep_first(rows: list[dict], keys: list[str]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in keys)
        if any(x is None for x in k) or k in seen:
            continue
        seen.add(k)
        out.append(r)
    return out


def clean_product(rows):
    out = []
    for r in keep_first(rows, ["ProductID"]):
        c = {k: strip(v) for k, v in r.items()}
        c["Color"] = color(r["Color"])
        c["StandardCost"] = number(r["StandardCost"])
        c["ListPrice"] = number(r["ListPrice"])
        c["Weight"] = number(r["Weight"], 2, 10)
        for k in ("SellStartDate", "SellEndDate", "DiscontinuedDate", "ModifiedDate"):
            c[k] = stamp(r[k])
        c["invalid_price"] = (c["ListPrice"] or 0) < 0 or (c["StandardCost"] or 0) < 0
        out.append(c)
    return out


def clean_customer(rows):
    out = []
    for r in keep_first(rows, ["CustomerID"]):
        out.append({"CustomerID": r["CustomerID"],
                    "PersonID": -1 if r["PersonID"] is None else r["PersonID"],
                    "StoreID": -1 if r["StoreID"] is None else r["StoreID"],
                    "TerritoryID": r["TerritoryID"],
                    "AccountNumber": strip(r["AccountNumber"]).upper() if r["AccountNumber"] is not None else None,
                    "ModifiedDate": stamp(r["ModifiedDate"])})
    return out


def sales_lines(headers, lines):
    h = {r["SalesOrderID"]: r for r in keep_first(headers, ["SalesOrderID"])}
    out = []
    for r in keep_first(lines, ["SalesOrderID", "SalesOrderDetailID"]):
        hd = h.get(r["SalesOrderID"])
        if hd is None or r["ProductID"] is None or hd["CustomerID"] is None:
            continue
        out.append({"SalesOrderID": r["SalesOrderID"], "SalesOrderDetailID": r["SalesOrderDetailID"],
                    "ProductID": r["ProductID"], "OrderQty": r["OrderQty"],
                    "UnitPrice": number(r["UnitPrice"]), "LineTotal": number(r["LineTotal"], 6, 24),
                    "CustomerID": hd["CustomerID"], "OrderDate": stamp(hd["OrderDate"]),
                    "TotalDue": number(hd["TotalDue"])})
    return out


def quantile(sorted_vals, p):
    n = len(sorted_vals)
    pos = (n - 1) * p
    k = math.floor(pos)
    a, b = sorted_vals[k], sorted_vals[min(k + 1, n - 1)]
    t = pos - k
    return b - (b - a) * (1 - t) if t >= 0.5 else a + (b - a) * t


def fences(kept, table):
    out = {}
    for c in OUTLIER_COLS[table]:
        vals = sorted(v for v in (number(r[c], None) for r in kept) if v is not None)
        if not vals:
            continue
        q1, q3 = quantile(vals, 0.25), quantile(vals, 0.75)
        iqr = q3 - q1
        out[c] = (q1, q3, iqr, q1 - 1.5 * iqr, q3 + 1.5 * iqr)
    return out


def is_outlier(row, bounds):
    for c, (_, _, _, lo, hi) in bounds.items():
        v = number(row[c], None)
        if v is not None and (v < lo or v > hi):
            return True
    return False


def validate_all(folder):
    out = {}
    for table, keys in KEYS.items():
        rows = load(folder, table)
        invalid = sum(1 for r in rows if any(r[k] is None for k in keys))
        kept = keep_first(rows, keys)
        dups = len(rows) - invalid - len(kept)
        outliers = 0
        if table in OUTLIER_COLS:
            b = fences(kept, table)
            outliers = sum(1 for r in kept if is_outlier(r, b))
        out[table] = {"raw_rows": len(rows), "invalid": invalid, "duplicates": dups,
                      "valid": len(kept), "outliers": outliers}
    return out
