"""Shared fixtures: one local Spark session, the test-table folders, and a
DuckDB connection with the same tables registered as views."""

from __future__ import annotations

import os
import sys
import tempfile
from decimal import Decimal

import duckdb
import pytest

from quire.session import local_session

TABLES = ["books_raw", "quotes_raw", "ecommerce_raw", "geocoding_raw", "librairies_raw", "crawl_pages",
          "geocoder_replies", "partner_workbooks", "purchase_lines"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=4, shuffle_partitions=4, scratch=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    """(folder, duckdb connection) for each test-table folder."""
    path = folder(request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


def _norm_value(v):
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def norm(rows) -> list[tuple]:
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=repr)


def assert_same_rows(got, expected):
    g, e = norm(got), norm(expected)
    missing = [r for r in e if r not in g][:5]
    extra = [r for r in g if r not in e][:5]
    assert g == e, f"{len(g)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}"
