"""Shared fixtures: one local Spark session and DuckDB views of the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from ratecraft.config import local_session

TABLES = [
    "train_ratings",
    "val_ratings",
    "predictions",
    "user_profiles",
    "business_profiles",
    "checkins",
    "tips",
    "reviews",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=scratch, driver_memory="8g")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def scratch_dir(spark):
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(scale: str = "sf0.01"):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir(scale)}/{t}.parquet')"
        )
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalized_rows(con.execute(sql).fetchall())


def assert_same_rows(a: list[tuple], b: list[tuple], tol: float = 1e-6):
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol * max(1.0, abs(u)), (x, y)
            else:
                assert u == v, (x, y)
