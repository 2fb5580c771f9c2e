"""Helpers to compare a Spark result with a DuckDB query stating the expected result."""

from __future__ import annotations

import datetime
import decimal
import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table (a Parquet file or a folder of them) under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(root).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return [_norm(x) for x in seq]
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records, columns):
    out = []
    for r in records:
        out.append(json.dumps([_norm(r[c]) for c in columns], sort_keys=True, default=str))
    return sorted(out)


def spark_rows(df: DataFrame) -> tuple[list[str], list[str]]:
    """Column names and normalised, sorted rows of a Spark result."""
    cols = df.columns
    return cols, _rows([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[str]:
    """Normalised, sorted rows of a DuckDB query, in the given column order."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return _rows(recs, columns)


def diff(a: list[str], b: list[str], limit: int = 5) -> str:
    """Rows found on only one side, for an assertion message."""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {sum((ca - cb).values())}: {only_a}\nsql-only {sum((cb - ca).values())}: {only_b}"
