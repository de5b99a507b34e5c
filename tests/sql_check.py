"""Runs a query's DuckDB SQL over the same Parquet tables and compares it with Spark's rows."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

RAW_TABLES = (
    "gads_campaigns", "meta_campaigns", "meta_actions", "meta_action_values", "sklik_campaigns",
    "glami_categories", "ga_sources", "ga_events", "ga_items", "fx_rates", "suffix_rules",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, Decimal):
        return (1, format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, int) and not isinstance(v, bool):
        return (1, format(Decimal(v), "f"))
    return (1, str(v))


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, root: str, sql: str) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalised(tuple(r) for r in spark_df.collect())
    exp = normalised(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
