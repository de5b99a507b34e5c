"""Load-aware views of the raw feeds.

The loader stamps each row with ``_dlt_load_id`` (epoch seconds as text) and may deliver a
traffic report row again in a later load with revised figures. These operators find such
restatements and keep only the latest delivery of each report row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.raw import load_value

# The columns that identify one traffic report row across deliveries.
REPORT_KEY = (
    "date",
    "property_id",
    "session_campaign_id",
    "config_group",
    "session_source",
    "session_medium",
    "session_source_medium",
    "currency_code",
)


def restated_report_rows(ga_sources: DataFrame, key=REPORT_KEY) -> DataFrame:
    """Report keys delivered by two or more loads, with their load count, row count and the
    first and last load id (by numeric value)."""
    per_load = ga_sources.groupBy(*key, "_dlt_load_id").agg(F.count(F.lit(1)).alias("rows"))
    per_load = per_load.withColumn("__load", load_value())
    return (
        per_load.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.sum("rows").alias("rows"),
            F.min_by("_dlt_load_id", "__load").alias("first_load_id"),
            F.max_by("_dlt_load_id", "__load").alias("last_load_id"),
        )
        .where(F.col("loads") >= 2)
    )


def latest_load(ga_sources: DataFrame, key=REPORT_KEY) -> DataFrame:
    """Rows whose load is the latest (by numeric value) among rows sharing their report key.

    Several rows of the key in that same load are all kept. The latest load per key is a hash
    aggregate (partial aggregation collapses a hot key, such as many repeated copies of one
    row, before the shuffle) joined back on the key, NULL equal to NULL. A hot key on the fact
    side of that join is split across tasks by adaptive skew-join handling.
    """
    renamed = {c: f"__k{i}" for i, c in enumerate(key)}
    latest = ga_sources.groupBy(*[F.col(c).alias(a) for c, a in renamed.items()]).agg(
        F.max(load_value()).alias("__latest"))
    cond = [ga_sources[c].eqNullSafe(latest[a]) for c, a in renamed.items()]
    cond.append(load_value(ga_sources["_dlt_load_id"]) == latest["__latest"])
    return ga_sources.join(latest, cond, "left_semi")
