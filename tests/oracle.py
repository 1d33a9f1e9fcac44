"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(value):
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df: DataFrame) -> Counter:
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.TimestampType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return Counter(tuple(_norm(v) for v in row) for row in df.select(*cols).collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE VIEW reference_result AS {sql}")
    described = con.execute("DESCRIBE reference_result").fetchall()
    names = [d[0] for d in described]
    exprs = [
        f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"'
        for n, t, *_ in described
    ]
    cur = con.execute(f"SELECT {', '.join(exprs)} FROM reference_result")
    rows = Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())
    con.close()
    return names, rows


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    names, expected = duckdb_rows(sql, folder)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]}, extra {list(extra)[:3]}"
    )
