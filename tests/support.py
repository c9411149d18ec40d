"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "airports", "flights", "flights_raw", "car_models", "car_colors", "cars", "car_readings", "trip_messages",
    "apps_raw", "reviews_raw", "novel_lines", "stop_words", "customer", "orders",
]


def normalise(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def rows_of(rows) -> list[tuple]:
    return sorted(
        (tuple(normalise(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r)
    )


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return rows_of(con.execute(sql).fetchall())


def assert_matches_sql(df, sql: str, folder: str) -> list[tuple]:
    got = rows_of(df.collect())
    expected = duckdb_rows(sql, folder)
    assert got == expected
    return got
