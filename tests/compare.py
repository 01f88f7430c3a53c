"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "retail_order_items", "retail_products", "retail_customers", "retail_brands", "retail_categories", "retail_calendar",
    "region_map", "policy_changes", "claim_changes", "policyholder_changes", "telematics_records", "gazetteer",
    "documents", "embeddings", "platform_audit_log", "accident_images", "movies",
]


def duckdb_rows(sql: str, source_dir: str):
    from terrace.plans.reference_sql import tables_used

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables_used(sql, TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, source_dir: str, digits: int = 6):
    """Return a description of differences, or None when the multisets match."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, source_dir)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; spark-only {only_s}; duckdb-only {only_d}"
