"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duck_views(tables_dir: str, names: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), digits)
    except ImportError:
        pass
    return v


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in row) for row in df.collect()]


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x, digits) for x in row) for row in rel.fetchall()]


def diff(spark_df, con, sql: str, digits: int = 6) -> str | None:
    """None when equal as multisets (same columns in the same order); else a short description."""
    s_cols = spark_df.columns
    d_cols, d = duck_rows(con, sql, digits)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark={s_cols} duck={d_cols}"
    s = spark_rows(spark_df, digits)
    cs, cd = Counter(s), Counter(d)
    if cs == cd:
        return None
    only_s = list((cs - cd).elements())[:3]
    only_d = list((cd - cs).elements())[:3]
    return f"rows differ: spark={len(s)} duck={len(d)} only_spark={only_s} only_duck={only_d}"
