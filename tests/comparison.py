"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("view_log", "user_series", "profile_state", "wikis")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``tables_dir`` registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return (2, round(value.timestamp(), 6))
    if isinstance(value, dt.date):
        return (3, value.toordinal())
    if isinstance(value, float):
        if math.isnan(value):
            return (4, "nan")
        return (4, float(f"{value:.9g}"))
    if isinstance(value, int):
        return (4, float(value))
    if isinstance(value, (list, tuple)):
        return (5, tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return (6, tuple(sorted((k, _norm(v)) for k, v in value.items())))
    return (7, str(value))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    """None when both row multisets agree, else a short description of the difference."""
    a, b = normalized(spark_result), normalized(duck_result)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
