"""The four reporting marts and the aggregates they are joined from.

Each aggregate runs as a hash aggregate with map-side partial aggregation, so hot channels
(``google / cpc``, a brand campaign) collapse before any shuffle. Joins happen only between
already-aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.ads import ADS_DAILY_COLUMNS
from adlens.operators.currency import convert
from adlens.operators.staging import ITEM_COUNTS
from adlens.sources.schemas import CONVERTED

TRAFFIC_MEASURES = ["sessions", "engaged_sessions", "total_users", "new_users", "purchases"]
TRAFFIC_COLUMNS = TRAFFIC_MEASURES + ["revenue_final"]


def _sums(cols, decimals=()):
    out = []
    for c in cols:
        s = F.sum(c)
        out.append((s.cast(CONVERTED) if c in decimals else s).alias(c))
    return out


def convert_traffic(traffic: DataFrame, rates, to, convert_from) -> DataFrame:
    """Staged traffic plus ``revenue_final`` and ``currency_code_final``, row by row."""
    return convert(traffic, rates, {"revenue": ("revenue_final", CONVERTED)},
                   "analytics_currency", to, convert_from)


def convert_events(events: DataFrame, rates, to, convert_from) -> DataFrame:
    return convert(events, rates, {"event_value": ("event_value_final", CONVERTED)},
                   "analytics_currency", to, convert_from)


def convert_items(items: DataFrame, rates, to, convert_from) -> DataFrame:
    return convert(items, rates, {"item_revenue": ("item_revenue_final", CONVERTED)},
                   "analytics_currency", to, convert_from)


def traffic_by_campaign(converted: DataFrame) -> DataFrame:
    """Traffic sums per campaign, day, market, cleaned channel and currency."""
    return converted.groupBy(
        "campaign_id",
        "date_day",
        "key_name",
        F.col("source_clean").alias("source"),
        "medium",
        F.col("source_medium_clean").alias("source_medium"),
        "currency_code_final",
    ).agg(*_sums(TRAFFIC_COLUMNS, {"revenue_final"}))


def traffic_by_channel(by_campaign: DataFrame) -> DataFrame:
    """Traffic sums per day, market, cleaned channel and currency.

    A roll-up of ``traffic_by_campaign`` (sums of sums are the same sums, and a group of only
    NULLs stays NULL), so raw traffic is scanned and converted once for both marts.
    """
    return by_campaign.groupBy(
        "date_day",
        "key_name",
        "source",
        "medium",
        "source_medium",
        F.col("currency_code_final").alias("currency_code"),
    ).agg(*_sums(TRAFFIC_COLUMNS, {"revenue_final"}))


def spend_by_channel(ads: DataFrame, by_currency: bool = False) -> DataFrame:
    """Converted spend per day, market and ad source/medium (and currency when unconverted)."""
    keys = ["date_day", "key_name", "source_medium"] + (["currency_code_final"] if by_currency else [])
    return ads.groupBy(*keys).agg(F.sum("cost_final").cast(CONVERTED).alias("ads_cost_final"))


def campaign_mart(ads: DataFrame, by_campaign: DataFrame, match_currency: bool = False) -> DataFrame:
    """Every ad row with the traffic of its campaign, channel, market and day.

    Unmatched ad rows get zero traffic; traffic without an ad row is dropped. The ad channel
    key is lower case while the traffic key keeps medium case, so they meet only when equal.
    With ``match_currency`` (conversion off) the currencies must match too.
    """
    keys = ["campaign_id", "source_medium", "key_name", "date_day"]
    if match_currency:
        keys.append("currency_code_final")
    right = by_campaign.select(*keys, *TRAFFIC_COLUMNS)
    joined = ads.join(right, keys, "left")
    return joined.select(
        *ADS_DAILY_COLUMNS,
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in TRAFFIC_MEASURES],
        F.coalesce(F.col("revenue_final"), F.lit(0).cast(CONVERTED)).alias("revenue_final"),
    )


SOURCE_MART_COLUMNS = [
    "date_day", "key_name", "source", "medium", "source_medium", "currency_code",
    *TRAFFIC_COLUMNS, "ads_cost_final",
]


def source_mart(by_channel: DataFrame, spend: DataFrame, match_currency: bool = False) -> DataFrame:
    """Every traffic channel-day with the ad spend on that channel; NULL spend when none."""
    keys = ["date_day", "key_name", "source_medium"]
    right = spend
    if match_currency:
        right = spend.withColumnRenamed("currency_code_final", "currency_code")
        keys.append("currency_code")
    return by_channel.join(right.select(*keys, "ads_cost_final"), keys, "left").select(
        *SOURCE_MART_COLUMNS
    )


def event_mart(converted: DataFrame) -> DataFrame:
    """Event counts and values per day, market, cleaned channel, event name and currency."""
    return converted.groupBy(
        "date_day",
        "key_name",
        F.col("source_clean").alias("source"),
        "medium",
        F.col("source_medium_clean").alias("source_medium"),
        "event_name",
        "currency_code_final",
    ).agg(
        F.sum("event_count").alias("event_count"),
        F.sum("event_value_final").cast(CONVERTED).alias("event_value_final"),
    )


def item_mart(converted: DataFrame) -> DataFrame:
    """Item funnel sums per day, market, item and currency; properties of a market merge."""
    return converted.groupBy("date_day", "key_name", "item_id", "currency_code_final").agg(
        *[F.sum(c).alias(c) for c in ITEM_COUNTS],
        F.sum("item_revenue_final").cast(CONVERTED).alias("item_revenue_final"),
    )
