"""Builds small raw tables for tests, with every column of the declared schema."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from adlens.sources.schemas import RAW_SCHEMAS

TABLES = tuple(RAW_SCHEMAS)


def raw_frame(spark, table: str, rows: list[dict]):
    schema = RAW_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def write_root(spark, tables: dict[str, list[dict]]) -> str:
    """Writes every raw table (empty when not given) under a new folder; returns it."""
    root = tempfile.mkdtemp(prefix="adlens-raw-")
    for t in TABLES:
        raw_frame(spark, t, tables.get(t, [])).coalesce(1).write.parquet(os.path.join(root, f"{t}.parquet"))
    return root


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)
