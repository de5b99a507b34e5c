"""Ad spend per campaign and day, converted to the reporting currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.currency import convert
from adlens.sources.schemas import (
    AD_COLUMNS,
    CONVERTED,
    CONVERTED_FRACTION,
    FRACTION,
    MONEY,
)

AD_KEYS = [
    "date_day",
    "account_id",
    "campaign_id",
    "system_currency",
    "key_name",
    "system_name",
    "source_medium",
    "campaign_status",
]
AD_MEASURES = {
    "impressions": "bigint",
    "clicks": "bigint",
    "conversions": FRACTION,
    "conversion_value": FRACTION,
    "cost": MONEY,
}
ADS_DAILY_COLUMNS = AD_COLUMNS + ["cost_final", "conversion_value_final", "currency_code_final"]


def aggregate_ads(unioned: DataFrame) -> DataFrame:
    """Sums ad rows per campaign, day, account, currency, market, platform, channel and status.

    ``campaign_name`` is the group's greatest name (code point order). Sums stay at the staged
    types. The sums run as a hash aggregate that also groups by name, with map-side partial
    aggregation; only the already-collapsed rows then meet the string ``max``, so no sort over
    raw rows is needed however many there are.
    """
    by_name = unioned.groupBy(*AD_KEYS, "campaign_name").agg(
        *[F.sum(c).alias(c) for c in AD_MEASURES]
    )
    return by_name.groupBy(*AD_KEYS).agg(
        F.max("campaign_name").alias("campaign_name"),
        *[F.sum(c).cast(t).alias(c) for c, t in AD_MEASURES.items()],
    ).select(*AD_COLUMNS)


def ads_daily(unioned: DataFrame, rates: DataFrame | None, to: str | None,
              convert_from) -> DataFrame:
    """``aggregate_ads`` then conversion of cost and conversion value by account currency."""
    agg = aggregate_ads(unioned)
    out = convert(
        agg,
        rates,
        {"cost": ("cost_final", CONVERTED), "conversion_value": ("conversion_value_final", CONVERTED_FRACTION)},
        "system_currency",
        to,
        convert_from,
    )
    return out.select(*ADS_DAILY_COLUMNS)
