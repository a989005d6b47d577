"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lexitally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def _plain(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    return v


def rows_of_arrow(table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_plain(c[i]) for c in cols) for i in range(table.num_rows)]


def spark_rows(df: DataFrame) -> list[tuple]:
    return rows_of_arrow(df.toArrow())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.execute(sql).to_arrow_table()
    return table.column_names, rows_of_arrow(table)


def assert_same_multiset(got: list[tuple], expected: list[tuple]) -> None:
    from collections import Counter

    a, b = Counter(got), Counter(expected)
    only_got = list((a - b).items())[:5]
    only_expected = list((b - a).items())[:5]
    assert a == b, f"only in result: {only_got}; only expected: {only_expected}"


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert df.columns == names
    assert_same_multiset(spark_rows(df), expected)
