"""Helpers comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os

import json
from decimal import Decimal

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _canon(v, digits):
    if isinstance(v, Decimal):
        if digits:
            return format(float(v), f".{digits}g")
        n = v.normalize()
        return format(n, "f") if n == n.to_integral_value() else str(n)
    if isinstance(v, dict):
        return {k: _canon(x, digits) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x, digits) for x in v]
    return v


def canonical_json(text, digits=15):
    """JSON text with sorted keys and normalised numbers.

    With ``digits`` numbers are rounded to that many significant digits (the
    DuckDB JSON reader keeps doubles); with ``digits=0`` they stay exact.
    """
    if text is None:
        return None
    parsed = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    return json.dumps(_canon(parsed, digits), sort_keys=True, ensure_ascii=False)


def _row(values, json_idx):
    return tuple(canonical_json(x) if i in json_idx else _norm(x) for i, x in enumerate(values))


def rows_of(df, json_cols=()) -> list[tuple]:
    idx = {df.columns.index(c) for c in json_cols}
    return sorted((_row(r, idx) for r in df.collect()), key=_key)


def sql_rows(tables_dir: str, sql: str, json_cols=()) -> list[tuple]:
    con = duck(tables_dir)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        idx = {names.index(c) for c in json_cols}
        return sorted((_row(r, idx) for r in cur.fetchall()), key=_key)
    finally:
        con.close()


def assert_same(df, tables_dir: str, sql: str, json_cols=()):
    got = rows_of(df, json_cols)
    want = sql_rows(tables_dir, sql, json_cols)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}"
        )


def crash_before_save(job, batch=0):
    """Make ``job`` fail once its batch number ``batch`` has written data but saved no positions."""
    save, saved = job.consumer.store.save, []

    def fail(saves):
        if len(saved) == batch:
            raise RuntimeError("simulated failure before the positions are saved")
        saved.append(save(saves))

    job.consumer.store.save = fail
    return job
