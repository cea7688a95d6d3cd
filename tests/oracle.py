"""Run expected-result SQL in DuckDB over a table folder and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("order_lines_raw", "landed_files", "upload_requests", "job_run_states", "run_inputs")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, folder: str, sql: str) -> int:
    """Spark and DuckDB agree on column names and on rows as a multiset."""
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(folder, sql)
    assert s_names == d_names, (s_names, d_names)
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(f"rows differ: spark-only {only_s} duckdb-only {only_d} "
                             f"({sum(s.values())} vs {sum(d.values())} rows)")
    return sum(s.values())
