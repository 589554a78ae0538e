"""Shared fixtures: one local Spark session, data folders, and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from voltcast.session import build_session

TABLES = ["readings", "meters", "sites", "holidays", "model_templates", "forecast_requests"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="voltcast-test-")
    session = build_session("local[4]", "voltcast-tests", 4, checkpoint_dir=os.path.join(scratch, "ckpt"),
                            extra_conf={"spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    return v


def _same(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_same(x, y, tol) for x, y in zip(a, b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def assert_matches(spark_df, sql: str, data_dir: str, key: list[str], tol: float = 1e-6) -> int:
    """Assert the Spark result equals the DuckDB result row by row (matched on ``key``)."""
    got = spark_df.toPandas()
    want = duck_frame(sql, data_dir)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(got, cols)}
    w = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(want, cols)}
    assert len(g) == len(got), "duplicate keys in Spark result"
    assert len(w) == len(want), "duplicate keys in DuckDB result"
    missing = set(w) - set(g)
    extra = set(g) - set(w)
    assert not missing and not extra, (f"missing {len(missing)} e.g. {sorted(missing)[:3]}; "
                                       f"extra {len(extra)} e.g. {sorted(extra)[:3]}")
    bad = [(k, g[k], w[k]) for k in w if not all(_same(x, y, tol) for x, y in zip(g[k], w[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"
    return len(g)


@pytest.fixture(scope="session")
def data_root_dir() -> str:
    return data_root()
