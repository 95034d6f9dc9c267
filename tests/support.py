"""Helpers shared by the tests: the session, the data folders and a
result comparison against DuckDB."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

from pubshare import schemas

FEED_TABLES = list(schemas.TABLES)


def data_dir(scale: str) -> str:
    """Folder of one scale of the sample tables, from ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEED_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (_dt.datetime, _dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


_DUCK_TYPES = {
    "BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double",
    "FLOAT": "float", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz",
}


def duck_type(t: str) -> str:
    t = str(t)
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return _DUCK_TYPES.get(t, t.lower())


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df: DataFrame, sql: str, tables_dir: str, ordered: bool = False,
                rel_tol: float = 1e-12) -> None:
    """Spark result equals DuckDB's: column names, types and rows."""
    con = duck(tables_dir)
    rel = con.sql(sql)
    want_cols = [(c, duck_type(t)) for c, t in zip(rel.columns, rel.types)]
    got_cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got_cols == want_cols, f"schema {got_cols} != {want_cols}"
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    got = rows_of(df)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)}"
    if not ordered:
        want, got = sorted(want, key=_key), sorted(got, key=_key)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)
