"""Shared fixtures: one Spark session, the supplied tables, DuckDB views over them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from trialhouse.session import build_session

TABLES = (
    "watermark_config", "clinical_studies", "study_arms", "research_sites", "investigators",
    "patients", "enrollments", "clinical_visits", "lab_results", "adverse_events",
    "patient_batches", "enrollment_batches", "visit_batches", "lab_batches", "adverse_event_batches",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("trialhouse-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is not None, str(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    """The Spark result and the SQL result hold the same rows (as a multiset)."""
    got = normalized_rows(spark_df.collect())
    want = normalized_rows(con.execute(sql).fetchall())
    assert len(spark_df.columns) == len(con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description)
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
