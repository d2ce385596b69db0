"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("order_lines", "order_headers", "shoppers", "upload_lines", "model_reports")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, sql: str, folder: str, digits: int = 6, rel: float = 1e-9) -> None:
    """Row sets are equal after rounding floats; columns must match in order and name."""
    con = duck(folder)
    got = rows_of_spark(df, digits)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(v, digits) for v in r) for r in cur.fetchall()), key=repr)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    bad = []
    for a, b in zip(got, want):
        if a != b and not _close(a, b, rel):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def _close(a, b, rel: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-5):
                return False
        elif x != y:
            return False
    return True
