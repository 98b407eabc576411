"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), normalise(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), normalise([tuple(r) for r in df.collect()])


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (columns by position), else a short report."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} sql={d_cols}"
    if s_rows == d_rows:
        return None
    from collections import Counter

    sc, dc = Counter(s_rows), Counter(d_rows)
    only_s = list((sc - dc).elements())[:limit]
    only_d = list((dc - sc).elements())[:limit]
    return f"rows differ: spark={len(s_rows)} sql={len(d_rows)}\n only spark: {only_s}\n only sql: {only_d}"
