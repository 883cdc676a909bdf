"""Comparison helpers: Spark results against DuckDB reference statements."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

TABLES = ["subscribers", "member_transactions", "listening_logs", "churn_labels",
          "reader_groups", "profile_changes"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _close(x, y, rel):
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, int):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=rel)
    return x == y


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 3)) for v in row)


def assert_same_bag(actual, expected, digits=9):
    """Equal as multisets; floats compare with a relative tolerance of 10**-digits."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in actual)
    e = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    missing = e - a
    extra = a - e
    if not missing and not extra:
        return
    # float sums depend on the order of addition: pair the leftovers up with a tolerance
    left = sorted(missing.elements(), key=_sort_key)
    right = sorted(extra.elements(), key=_sort_key)
    ok = len(left) == len(right) and all(
        len(x) == len(y) and all(_close(u, v, 10.0 ** -(digits - 3)) for u, v in zip(x, y))
        for x, y in zip(left, right))
    assert ok, (f"{len(actual)} vs {len(expected)} rows; missing {left[:5]}; extra {right[:5]}")


def compare_with_sql(df, tables_dir, sql, digits=9):
    con = duck(tables_dir)
    expected = duck_rows(con, sql)
    names = [d[0] for d in con.execute(sql).description]
    assert [c.lower() for c in names] == [c.lower() for c in df.columns], (names, df.columns)
    assert_same_bag(rows_of(df), expected, digits)
    return len(expected)
