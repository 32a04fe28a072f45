"""Comparing a DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb

SOURCE_TABLES = ("flights", "airlines", "airports", "flight_files")


def normalize(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def _order(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(normalize(x) for x in r) for r in rows), key=_order)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same(df, root: str, sql: str) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols
    got = canonical(tuple(r) for r in df.collect())
    want = canonical(expected)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:5]
        only_want = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in query {only_got}; "
                             f"only in the statement {only_want}")
