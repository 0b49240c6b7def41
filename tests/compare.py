"""Compare a Spark result with the same query answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tillstar.sources.schemas import RAW_TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every raw table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*RAW_TABLES, "receipts", "receipt_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() or abs(v) > 2**53 else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark frame and the DuckDB answer; empty when equal."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    problems = []
    if list(scols) != list(dcols):
        problems.append(f"columns differ: spark={scols} duck={dcols}")
        return problems
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark={len(srows)} duck={len(drows)}")
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    bad = 0
    for a, b in zip(srows, drows):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad += 1
            if bad <= limit:
                problems.append(f"row differs:\n  spark={a}\n  duck ={b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
