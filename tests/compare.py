"""Compare a Spark result with rows computed another way, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("listings", "property_sales", "weather_sheet")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, f"{v:.6e}") if isinstance(v, float) else (2, str(v)) for v in row)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, rel=1e-9, ordered=False):
    """``actual`` and ``expected`` are (columns, rows); rows compared as multisets
    (or in order), floats within ``rel`` relative error."""
    acols, arows = actual
    ecols, erows = expected
    assert [c.lower() for c in acols] == [c.lower() for c in ecols], (acols, ecols)
    a = [tuple(_norm(v) for v in r) for r in arows]
    e = [tuple(_norm(v) for v in r) for r in erows]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(acols, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (c, ra, re_)
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), (c, va, ve, ra, re_)
            else:
                assert va == ve, (c, va, ve, ra, re_)
