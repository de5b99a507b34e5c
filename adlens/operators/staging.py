"""Staging: rename, clean and normalise each raw feed.

The four ad platforms become one common ad schema (``COMMON_AD_SCHEMA``); web-analytics
traffic, events and items get their session fields renamed and measures zero-filled or kept
NULL as each report needs. Every function is one projection (plus a filter for the social
actions), so Spark fuses it into the scan and pushes filters and column pruning down to
Parquet. Amounts are rounded per raw row, before any sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import FUNNEL_ACTIONS
from adlens.functions.numbers import (
    fraction,
    money,
    parse_number_2dp,
    scaled_money,
    zero_if_null,
)
from adlens.sources.schemas import AD_COLUMNS, FRACTION


def _common(
    date: str,
    campaign_id: Column,
    currency: str,
    name: Column,
    status: Column,
    impressions: Column,
    clicks: Column,
    conversions: Column,
    conversion_value: Column,
    cost: Column,
) -> list[Column]:
    return [
        F.col(date).alias("date_day"),
        F.col("account_id").alias("account_id"),
        campaign_id.alias("campaign_id"),
        F.col(currency).alias("system_currency"),
        F.upper("config_group").alias("key_name"),
        F.upper("system_name").alias("system_name"),
        F.lower("source_medium").alias("source_medium"),
        name.alias("campaign_name"),
        status.alias("campaign_status"),
        impressions.cast("bigint").alias("impressions"),
        clicks.cast("bigint").alias("clicks"),
        conversions.alias("conversions"),
        conversion_value.alias("conversion_value"),
        cost.alias("cost"),
    ]


def stage_google_ads(raw: DataFrame) -> DataFrame:
    """Search-ads campaign report in the common ad schema; cost arrives in millionths."""
    return raw.select(
        *_common(
            "date",
            F.col("id").cast("string"),
            "currency_code",
            F.col("name"),
            F.upper("status"),
            zero_if_null("impressions"),
            zero_if_null("clicks"),
            fraction(zero_if_null("conversions")),
            fraction(zero_if_null("conversions_value")),
            scaled_money(zero_if_null("cost_micros"), 1_000_000),
        )
    )


def stage_meta_ads(raw: DataFrame) -> DataFrame:
    """Social-ads campaign report in the common ad schema plus the loader's ``row_id``.

    Link clicks stand for clicks; the platform reports no conversions, so they are 0, and no
    status, so it is ``'UNKNOWN'``.
    """
    zero = F.lit(0).cast(FRACTION)
    return raw.select(
        *_common(
            "date_start",
            F.col("campaign_id"),
            "account_currency",
            F.col("campaign_name"),
            F.lit("UNKNOWN"),
            zero_if_null("impressions"),
            zero_if_null("inline_link_clicks"),
            zero,
            zero,
            money(F.coalesce(F.col("spend"), F.lit(0.0))),
        ),
        F.col("_dlt_id").alias("row_id"),
    )


def stage_sklik(raw: DataFrame) -> DataFrame:
    """Second search platform in the common ad schema; cost arrives in hundredths."""
    return raw.select(
        *_common(
            "date",
            F.col("id").cast("string"),
            "currency_code",
            F.col("name"),
            F.upper("status"),
            zero_if_null("impressions"),
            zero_if_null("clicks"),
            fraction(zero_if_null("conversions")),
            fraction(zero_if_null("conversion_value")),
            scaled_money(zero_if_null("total_money"), 100),
        )
    )


# Shopping-feed campaign ids, one per home currency (exact, case-sensitive match).
GLAMI_CAMPAIGNS = {"CZK": "glami.cz_cpc", "EUR": "glami.sk_cpc", "HUF": "glami.hu_cpc"}
GLAMI_UNKNOWN_CAMPAIGN = "glami.unknown_cpc"


def stage_glami(raw: DataFrame) -> DataFrame:
    """Shopping-feed category rows as common-schema ad rows.

    The feed has no campaigns, so the campaign id is made from the account currency; category
    rows of one day collapse later in ``ads_daily``.
    """
    campaign = F.lit(GLAMI_UNKNOWN_CAMPAIGN)
    for currency, campaign_id in reversed(list(GLAMI_CAMPAIGNS.items())):
        campaign = F.when(F.col("currency_code") == currency, campaign_id).otherwise(campaign)
    return raw.select(
        *_common(
            "date",
            campaign,
            "currency_code",
            F.lit("glami"),
            F.lit("unknown"),
            F.lit(0),
            zero_if_null("exit_clicks"),
            fraction(zero_if_null("orders")),
            fraction(F.coalesce(F.col("gmv"), F.lit(0.0))),
            money(F.coalesce(F.col("costs"), F.lit(0.0))),
        )
    )


def _actions(raw: DataFrame, actions, measure: str) -> DataFrame:
    return raw.where(F.col("action_type").isin(list(actions))).select(
        F.col("_dlt_parent_id").alias("parent_row_id"),
        F.col("action_type").alias("event_name"),
        parse_number_2dp("value").alias(measure),
    )


def stage_meta_actions(raw: DataFrame, actions=FUNNEL_ACTIONS) -> DataFrame:
    """Funnel action counts of social-ads rows; unparseable counts become NULL."""
    return _actions(raw, actions, "event_count")


def stage_meta_action_values(raw: DataFrame, actions=FUNNEL_ACTIONS) -> DataFrame:
    """Funnel action money values of social-ads rows, in the ad account's currency."""
    return _actions(raw, actions, "event_value")


def meta_events(counts: DataFrame, values: DataFrame) -> DataFrame:
    """Attaches action values to action counts by parent row and action.

    A count without a value keeps a NULL value; a value without a count is dropped; repeated
    rows on either side multiply, as a plain left join does.
    """
    v = values.select("parent_row_id", "event_name", "event_value")
    return counts.join(v, ["parent_row_id", "event_name"], "left").select(
        "parent_row_id", "event_name", "event_count", "event_value"
    )


def rename_traffic(raw: DataFrame) -> DataFrame:
    """Traffic report with session fields renamed, measures zero-filled, revenue rounded."""
    return raw.select(
        F.col("date").alias("date_day"),
        F.col("_dlt_id").alias("row_id"),
        F.col("property_id"),
        F.col("session_campaign_id").alias("campaign_id"),
        F.upper("config_group").alias("key_name"),
        F.col("session_source").alias("source"),
        F.col("session_medium").alias("medium"),
        F.col("session_source_medium").alias("source_medium"),
        F.col("currency_code").alias("analytics_currency"),
        zero_if_null("sessions").cast("bigint").alias("sessions"),
        zero_if_null("engaged_sessions").cast("bigint").alias("engaged_sessions"),
        zero_if_null("total_users").cast("bigint").alias("total_users"),
        zero_if_null("new_users").cast("bigint").alias("new_users"),
        zero_if_null("ecommerce_purchases").cast("bigint").alias("purchases"),
        money(F.coalesce(F.col("purchase_revenue"), F.lit(0.0))).alias("revenue"),
    )


def rename_events(raw: DataFrame) -> DataFrame:
    """Event report with session fields renamed; measures keep their NULLs."""
    return raw.select(
        F.col("date").alias("date_day"),
        F.col("property_id"),
        F.col("session_campaign_id").alias("campaign_id"),
        F.upper("config_group").alias("key_name"),
        F.col("session_source").alias("source"),
        F.col("session_medium").alias("medium"),
        F.col("session_source_medium").alias("source_medium"),
        F.col("event_name"),
        F.col("currency_code").alias("analytics_currency"),
        F.col("event_count"),
        money("event_value").alias("event_value"),
    )


ITEM_COUNTS = (
    "items_viewed",
    "items_viewed_in_list",
    "items_added_to_cart",
    "items_checked_out",
    "items_purchased",
)


def stage_items(raw: DataFrame) -> DataFrame:
    """Item funnel report: counts zero-filled, revenue rounded, item ids kept exactly."""
    return raw.select(
        F.col("date").alias("date_day"),
        F.col("property_id"),
        F.col("item_id"),
        F.upper("config_group").alias("key_name"),
        F.col("currency_code").alias("analytics_currency"),
        *[zero_if_null(c).cast("bigint").alias(c) for c in ITEM_COUNTS],
        money(F.coalesce(F.col("item_revenue"), F.lit(0.0))).alias("item_revenue"),
    )


def union_platforms(spark, staged: list[DataFrame]) -> DataFrame:
    """Stacks the enabled platforms' staged rows, matching columns by name.

    Duplicates stay. ``row_id`` exists only for the social platform and is NULL elsewhere.
    With no platform enabled the result is an empty table of the common schema.
    """
    from adlens.sources.schemas import COMMON_AD_SCHEMA

    if not staged:
        empty = spark.createDataFrame([], COMMON_AD_SCHEMA)
        return empty.withColumn("row_id", F.lit(None).cast("string"))
    out = staged[0]
    for df in staged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    if "row_id" not in out.columns:
        out = out.withColumn("row_id", F.lit(None).cast("string"))
    return out.select(*AD_COLUMNS, "row_id")
