"""Data-quality checks over the marts and the raw feeds.

Mart checks are the not-NULL and unique-key assertions of each mart. Every required column of
a mart is also part of its unique key, so one grouped pass per mart answers all of its checks:
group by the key (map-side partial counts), then count NULL keys and repeated keys over the
groups. Raw-feed validation tags each row with the rules it breaks in one projection per
table and counts them; failing rows can be written to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.numbers import is_plain_number
from adlens.sources.schemas import FACT_TABLES

# Required (not NULL) columns and unique keys of the four marts.
MART_CHECKS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "campaigns": (("date_day", "key_name"), ("date_day", "key_name", "campaign_id")),
    "sources": (("date_day", "key_name", "source_medium"), ("date_day", "key_name", "source_medium")),
    "events": (
        ("date_day", "key_name", "source_medium", "event_name"),
        ("date_day", "key_name", "source_medium", "event_name"),
    ),
    "items": (("date_day", "key_name", "item_id"), ("date_day", "key_name", "item_id")),
}


class DataQualityError(RuntimeError):
    """Raised when a check that must pass finds failures."""


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key combinations that occur in more than one row (NULL equal to NULL), with ``rows``."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def _mart_check_rows(name: str, mart: DataFrame, not_null: Sequence[str], key: Sequence[str]) -> DataFrame:
    """All checks of one mart from a single grouped pass over its key."""
    if not set(not_null) <= set(key):
        raise ValueError("required columns of a mart must be part of its unique key")
    groups = mart.groupBy(*key).agg(F.count(F.lit(1)).alias("__rows"))
    agg = groups.agg(
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("__rows"))), F.lit(0)).cast("bigint").alias(f"null__{c}")
          for c in not_null],
        F.count_if(F.col("__rows") > 1).cast("bigint").alias("dup"),
    )
    rows = [
        F.struct(F.lit(name).alias("mart"), F.lit("not_null").alias("check"), F.lit(c).alias("columns"),
                 F.col(f"null__{c}").alias("failures"))
        for c in not_null
    ]
    rows.append(
        F.struct(F.lit(name).alias("mart"), F.lit("unique_combination").alias("check"),
                 F.lit(",".join(key)).alias("columns"), F.col("dup").alias("failures"))
    )
    return agg.select(F.inline(F.array(*rows)))


def check_marts(marts: Mapping[str, DataFrame], checks=MART_CHECKS) -> DataFrame:
    """One row per check: ``mart, check, columns, failures``; a check passes at 0."""
    out = None
    for name, (not_null, key) in checks.items():
        if name not in marts:
            continue
        part = _mart_check_rows(name, marts[name], not_null, key)
        out = part if out is None else out.unionByName(part)
    return out


def null_violations(marts: Mapping[str, DataFrame], checks=MART_CHECKS) -> DataFrame:
    """NULL counts of each required mart column: ``mart, column_name, null_rows``."""
    out = None
    for name, (not_null, _) in checks.items():
        if name not in marts:
            continue
        agg = marts[name].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in not_null])
        part = agg.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("mart"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
            for c in not_null
        ])))
        out = part if out is None else out.unionByName(part)
    return out


def failed_checks(results: DataFrame) -> list:
    """The failing rows of a ``check_marts`` result (a handful of rows, at most one per check)."""
    return results.where(F.col("failures") > 0).collect()


def enforce(results: DataFrame) -> None:
    """Raises ``DataQualityError`` when any check has failures."""
    failed = failed_checks(results)
    if failed:
        detail = "; ".join(f"{r.mart}.{r.check}({r.columns})={r.failures}" for r in failed)
        raise DataQualityError(f"mart checks failed: {detail}")


# -- raw feeds -----------------------------------------------------------------------------
SUPPORTED_CURRENCIES = ("CZK", "EUR", "HUF", "USD")


# Numeric measure columns of each fact table (identifiers such as campaign ids are not measures).
MEASURES = {
    "gads_campaigns": ("impressions", "clicks", "conversions", "conversions_value", "cost_micros"),
    "meta_campaigns": ("impressions", "inline_link_clicks", "spend"),
    "sklik_campaigns": ("impressions", "clicks", "conversions", "conversion_value", "total_money"),
    "glami_categories": ("exit_clicks", "orders", "gmv", "costs"),
    "ga_sources": ("sessions", "engaged_sessions", "total_users", "new_users", "ecommerce_purchases",
                   "purchase_revenue"),
    "ga_events": ("event_count", "event_value"),
    "ga_items": ("items_viewed", "items_viewed_in_list", "items_added_to_cart", "items_checked_out",
                 "items_purchased", "item_revenue"),
}


def validation_flags(table: str, raw: DataFrame) -> DataFrame:
    """Raw rows of one fact table with ``rules``: the names of the rules each row breaks."""
    date_col, currency_col = FACT_TABLES[table]
    negative = F.lit(False)
    for m in MEASURES[table]:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    rules = F.array(
        F.when(F.col(date_col).isNull(), F.lit("missing_date")),
        F.when(F.coalesce(F.col("config_group").rlike(r"^\s*$"), F.lit(True)), F.lit("missing_market")),
        F.when(~F.coalesce(F.upper(F.col(currency_col)).isin(list(SUPPORTED_CURRENCIES)), F.lit(False)),
               F.lit("unsupported_currency")),
        F.when(negative, F.lit("negative_measure")),
    )
    return raw.select("*", F.array_compact(rules).alias("rules"))


def quarantine_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every failing raw row once per broken rule: ``table_name, rule, row`` (row as JSON)."""
    out = None
    for table, raw in feeds.items():
        flagged = validation_flags(table, raw).where(F.size("rules") > 0)
        part = flagged.select(
            F.lit(table).alias("table_name"),
            F.explode("rules").alias("rule"),
            F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def raw_feed_validation(quarantined: DataFrame) -> DataFrame:
    """Failing row counts per table and rule, from the rows that ``quarantine_rows`` gives."""
    return quarantined.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("failing_rows"))


def quarantine_meta_values(actions: DataFrame, values: DataFrame) -> DataFrame:
    """Social-ads action rows whose value text is not a plain decimal number."""
    def bad(df, name):
        return df.where(~is_plain_number("value")).select(
            F.lit(name).alias("table_name"),
            F.col("_dlt_parent_id").alias("parent_row_id"),
            "action_type",
            "value",
        )
    return bad(actions, "actions").unionByName(bad(values, "action_values"))
