"""Comparison helpers: multisets of rows with float tolerance."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    return v


def as_multiset(rows, cols, digits=4):
    out = []
    for r in rows:
        if isinstance(r, dict):
            out.append(tuple(_norm(r[c], digits) for c in cols))
        else:
            out.append(tuple(_norm(x, digits) for x in r))
    return sorted(out, key=repr)


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return [dict(zip(cols, [r[c] for c in cols])) for r in (x.asDict(recursive=True) for x in df.select(*cols).collect())]


def assert_same_rows(actual, expected, cols, digits=4):
    a = as_multiset(actual, cols, digits)
    e = as_multiset(expected, cols, digits)
    if a != e:
        extra = [x for x in a if x not in e][:5]
        missing = [x for x in e if x not in a][:5]
        raise AssertionError(f"rows differ: {len(a)} vs {len(e)}; unexpected {extra}; missing {missing}")
