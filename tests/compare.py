"""Row-by-row comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["layoffs_raw", "layoff_uploads", "upload_manifest"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (as multisets) and the same column names."""
    rel = con.sql(sql)
    duck_cols = [c.lower() for c in rel.columns]
    duck_rows = rel.fetchall()
    spark_cols = [c.lower() for c in spark_df.columns]
    if duck_cols != spark_cols:
        return False, f"columns differ: spark={spark_cols} duckdb={duck_cols}"
    spark_rows = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return True, f"{len(a)} rows"
    only_s = [r for r in a if r not in b][:3]
    only_d = [r for r in b if r not in a][:3]
    return False, f"spark={len(a)} duckdb={len(b)} only_spark={only_s} only_duckdb={only_d}"
