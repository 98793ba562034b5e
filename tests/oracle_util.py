"""Run a DuckDB statement over the raw tables and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW = ["order_lines", "shoppers", "products", "stores", "exchange_rates", "data_dict"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def compare(spark_rows: list[tuple], duck: list[tuple], rel: float = 1e-9) -> list[str]:
    """Order-insensitive comparison; returns a list of differences (empty when equal)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: [str(x) for x in r])
    b = sorted((tuple(_norm(v) for v in r) for r in duck), key=lambda r: [str(x) for x in r])
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    problems.append(f"{ra} != {rb}")
                    break
            elif x != y:
                problems.append(f"{ra} != {rb}")
                break
        if len(problems) > 10:
            break
    return problems
