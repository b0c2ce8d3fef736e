"""Shared fixtures: one local Spark session, and DuckDB views over the tables.

The folder holding the table sets (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from devpulse.schemas import TABLES
from devpulse.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="devpulse-tests-")
    session = build_session(
        "local[4]",
        app_name="devpulse-tests",
        **{"spark__sql__shuffle__partitions": "8", "spark__checkpoint__dir": f"{scratch}/checkpoints"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    """Rows as sorted tuples, maps as sorted items, timestamps as naive UTC."""
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=_sort_key)
