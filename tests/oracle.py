"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb

from quarterbook.plans.reference_sql import reference_sql


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(decimal.Decimal("0.01"))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, int) and not isinstance(value, bool):
        return decimal.Decimal(value).normalize()
    if isinstance(value, decimal.Decimal):
        return value
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalised(rows) -> list[tuple]:
    out = []
    for r in rows:
        vals = []
        for v in r:
            n = _norm(v)
            if isinstance(n, decimal.Decimal):
                n = n.normalize()
            vals.append(n)
        out.append(tuple(vals))
    return sorted(out, key=_key)


def assert_matches_sql(df, folder: str, name: str, sql: str | None = None) -> int:
    """Asserts ``df`` holds the same multiset of rows as the reference SQL."""
    con = duck(folder)
    rel = con.sql(sql or reference_sql(name))
    assert list(df.columns) == [c for c in rel.columns], (df.columns, rel.columns)
    got = normalised(df.collect())
    want = normalised(rel.fetchall())
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{name}: first difference\n got  {g}\n want {w}"
    return len(got)
