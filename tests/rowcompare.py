"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["course_config", "course_catalog", "group_config", "group_listing",
          "download_listing", "progress", "rosters", "attendance", "survey_answers",
          "credential_status", "messages", "published_reports", "export_files"]


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    cols, ref = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    if list(cols) != list(spark_df.columns):
        return False, f"columns differ: spark={spark_df.columns} sql={cols}"
    a = Counter(normalize(tuple(r)) for r in got)
    b = Counter(normalize(tuple(r)) for r in ref)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (f"spark={len(got)} sql={len(ref)}; only spark: {only_spark}; "
                   f"only sql: {only_sql}")
