"""Helpers shared by the tests: test-data folders and row comparison with DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB over the folder's tables, registered as views by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in sorted(os.listdir(folder)):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            path = os.path.join(folder, entry)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, expected_rows, limit: int = 10) -> None:
    """The DataFrame holds exactly the expected rows, as a multiset."""
    got = normalized(spark_df.collect())
    want = normalized(expected_rows)
    if got != want:
        extra = list((got - want).elements())[:limit]
        missing = list((want - got).elements())[:limit]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got, {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
