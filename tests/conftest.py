"""Shared fixtures: a local Spark session, the test data folders and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerwerk.session import build_session

BANK_TABLES = ["ft_posting_f", "md_account_d", "ft_balance_f", "md_exchange_rate_d", "md_currency_d",
               "md_ledger_account_s", "etl_logs", "landing_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerwerk-test-")
    session = build_session("local[4]", 4, {
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


def duck(folder: str, tables=None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    names = tables or [f[:-8] for f in os.listdir(folder) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.timedelta):
        return value.total_seconds()
    return value


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(folder: str, sql: str):
    con = duck(folder)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, folder: str, sql: str):
    got = Counter(rows_of_spark(df))
    want = Counter(rows_of_sql(folder, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
