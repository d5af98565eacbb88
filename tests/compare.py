"""Multiset comparison of Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

from migralake.sources.schemas import SOURCE_SCHEMAS


def normalise(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, (int, decimal.Decimal)):
        f = float(value)
        return int(f) if f.is_integer() else round(f, 4)
    if isinstance(value, (datetime.date, str)):
        return value
    return str(value)


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in records)


def duckdb_rows(source_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    result = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    con.close()
    return rows_of(result)


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def differences(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {sum((expected - actual).values())} e.g. {missing}; extra {sum((actual - expected).values())} e.g. {extra}"
