"""Shared fixtures: one local Spark session, test-data folders and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


# One run instant for every job the tests start, so results repeat exactly.
RUN_AT = "2025-06-01T12:00:00+00:00"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="curata-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("curata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("curata.run.at", RUN_AT)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="curata-case-")


def normalized(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _order(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(normalized(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_order)


def duckdb_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    got = [tuple(normalized(r[names.index(c)]) for c in columns) for r in rel.fetchall()]
    return sorted(got, key=_order)


def assert_same_as_sql(df, folder: str, sql: str):
    """The frame's rows equal, as a multiset, the rows DuckDB gives for ``sql``."""
    mine = rows_of(df)
    theirs = duckdb_rows(folder, sql, df.columns)
    assert len(mine) == len(theirs)
    assert mine == theirs
