"""A plain-Python model of the CSV folder rules, used as the tests' oracle.

It reads the line table into memory, which is fine for test-sized data.
"""

from __future__ import annotations

import csv
import re

import pyarrow.parquet as pq

INT32, INT64 = 2147483647, 9223372036854775807


def files(folder: str) -> dict[str, list[tuple[int, str]]]:
    t = pq.read_table(f"{folder}/csv_lines.parquet").to_pylist()
    out: dict[str, list[tuple[int, str]]] = {}
    for r in t:
        if r["file_name"].endswith(".csv") and "/" not in r["file_name"]:
            out.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return {k: sorted(v) for k, v in out.items()}


def parse(line: str) -> list[str]:
    return next(csv.reader([line]))


def strip(s: str) -> str:
    return s.strip()


def cell_type(v: str | None):
    if v is None or v.strip() == "":
        return None
    v = v.strip()
    if re.fullmatch(r"-?[0-9]+", v):
        m = abs(int(v))
        if m > INT64:
            return "TEXT"
        return "BIGINT" if m > INT32 else "INTEGER"
    if re.fullmatch(r"-?[0-9]+\.[0-9]+", v):
        return "NUMERIC"
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(\s[0-9]{2}:[0-9]{2}:[0-9]{2})?", v):
        return "TIMESTAMP"
    return "TEXT"


def merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if "TEXT" in (a, b) or "TIMESTAMP" in (a, b):
        return "TEXT"
    order = ["INTEGER", "BIGINT", "NUMERIC"]
    return a if order.index(a) > order.index(b) else b


def file_table(name: str) -> str:
    return name[: -len(".csv")].lower()


def header_and_rows(lines):
    header = [strip(c) for c in parse(lines[0][1])]
    rows = [(no, parse(text)) for no, text in lines[1:]]
    return header, rows


def column_types(lines):
    header, rows = header_and_rows(lines)
    types = {h: None for h in header}
    ints = {h: 0 for h in header}
    fracs = {h: 0 for h in header}
    for _, cells in rows:
        for h, c in zip(header, cells):
            t = cell_type(c)
            types[h] = merge(types[h], t)
            s = c.strip()
            m = re.fullmatch(r"-?([0-9]+)(?:\.([0-9]+))?", s)
            if m:
                ints[h] = max(ints[h], max(len(m.group(1).lstrip("0")), 1))
                if m.group(2):
                    fracs[h] = max(fracs[h], len(m.group(2)))
    out = {}
    for h in header:
        t = types[h] or "TEXT"
        if t == "NUMERIC":
            p = max(18, ints[h] + fracs[h])
            st = f"decimal({p},{fracs[h]})" if p <= 38 else "string"
        else:
            st = {"INTEGER": "int", "BIGINT": "bigint", "TIMESTAMP": "timestamp_ntz", "TEXT": "string"}[t]
        out[h] = (t, st)
    return header, out
