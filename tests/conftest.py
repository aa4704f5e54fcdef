"""Shared fixtures: a local Spark session, the test tables and a DuckDB twin over them."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import duckdb
import pytest

from docweave.schemas import TABLES
from docweave.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8)
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getConf().get("spark.checkpoint.dir")):
        folder = tempfile.mkdtemp(prefix="docweave-test-")
        s.conf.set("spark.checkpoint.dir", folder)
    yield s


@pytest.fixture
def workspace():
    return tempfile.mkdtemp(prefix="docweave-ws-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        v = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: repr(t))


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    assert list(names) == list(columns), f"sql columns {names} != {columns}"
    recs = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(recs, columns)


def assert_same(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"
