"""Metric layer: sums and ratios of sums over a mart, at any grouping.

A ratio is always the quotient of two group totals, never an average of row ratios, so the
same definitions hold at a day, a month or the grand total. ``summarize`` is one grouped
aggregate (map-side partial aggregation) followed by a projection of the ratios.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.numbers import ratio


class Sum:
    """``sum(column)``, kept at ``DECIMAL(38, scale)`` for decimal columns."""

    def __init__(self, column: str, label: str, description: str, scale: int | None = None):
        self.column, self.label, self.description, self.scale = column, label, description, scale

    def expr(self) -> Column:
        s = F.sum(self.column)
        return s.cast(T.DecimalType(38, self.scale)) if self.scale is not None else s

    def display(self, value: Column) -> Column:
        """The value for readers: counts whole, amounts with two places."""
        return grouped(value, 0 if self.scale is None else 2)


class Ratio:
    """``numerator / denominator`` over two summed metrics, times ``scale``, as a double."""

    def __init__(self, numerator: str, denominator: str, label: str, description: str, scale: float = 1.0, percent: bool = False):
        self.numerator, self.denominator, self.scale = numerator, denominator, scale
        self.label, self.description, self.percent = label, description, percent

    def expr(self) -> Column:
        return ratio(self.numerator, self.denominator, self.scale)

    def display(self, value: Column) -> Column:
        """The value for readers: shares in percent, all others with two places."""
        exact = value.cast("decimal(38,15)")
        return F.concat(grouped(exact * 100, 2), F.lit("%")) if self.percent else grouped(exact, 2)


def grouped(value: Column, places: int) -> Column:
    """A number as text with thousands separators, rounded half away from zero."""
    return F.format_number(F.round(value, places), places)


# The metrics of each mart with the labels and descriptions that reports show.
CAMPAIGN_SUMS = {
    "total_impressions": Sum("impressions", "Impressions", "Total impressions"),
    "total_clicks": Sum("clicks", "Clicks", "Total clicks"),
    "total_conversions": Sum("conversions", "Conversions", "Total conversions", 6),
    "total_cost_final": Sum("cost_final", "Ad Spend", "Total cost in reporting currency", 7),
    "total_conversion_value_final": Sum("conversion_value_final", "Conversion Value", "Total conversion value in reporting currency", 11),
    "total_sessions": Sum("sessions", "Sessions", "Total sessions"),
    "total_engaged_sessions": Sum("engaged_sessions", "Engaged Sessions", "Total engaged sessions"),
    "total_users": Sum("total_users", "Total Users", "Total users"),
    "total_new_users": Sum("new_users", "New Users", "Total new users"),
    "total_purchases": Sum("purchases", "Purchases", "Total purchases"),
    "total_revenue_final": Sum("revenue_final", "Revenue", "Total revenue in reporting currency", 7),
}
CAMPAIGN_RATIOS = {
    "cpm": Ratio("total_cost_final", "total_impressions", "CPM", "Cost per mille (cost per 1,000 impressions)", 1000.0),
    "cpc": Ratio("total_cost_final", "total_clicks", "CPC", "Cost per click"),
    "ctr": Ratio("total_clicks", "total_impressions", "CTR", "Click-through rate", percent=True),
    "pno": Ratio("total_cost_final", "total_revenue_final", "PNO", "Share of advertising costs on revenue", percent=True),
    "roas": Ratio("total_revenue_final", "total_cost_final", "ROAS", "Return on ad spend"),
    "cpa": Ratio("total_cost_final", "total_purchases", "CPA", "Cost per acquisition (purchase)"),
    "cpa_conversions": Ratio("total_cost_final", "total_conversions", "CPA (Conversions)", "Cost per conversion (ad platform)"),
    "pno_conversion_value": Ratio("total_cost_final", "total_conversion_value_final", "PNO (Conversion Value)", "Share of advertising costs on conversion value (ad platform)", percent=True),
    "roas_conversion_value": Ratio("total_conversion_value_final", "total_cost_final", "ROAS (Conversion Value)", "Return on ad spend based on conversion value (ad platform)"),
    "conversion_rate": Ratio("total_conversions", "total_clicks", "Conversion Rate", "Ad platform conversion rate (conversions / clicks)", percent=True),
    "engagement_rate": Ratio("total_engaged_sessions", "total_sessions", "Engagement Rate", "Engaged sessions / sessions", percent=True),
    "cps": Ratio("total_cost_final", "total_sessions", "CPS", "Cost per session"),
    "cpse": Ratio("total_cost_final", "total_engaged_sessions", "CPSe", "Cost per engaged session"),
}

SOURCE_SUMS = {
    "total_sessions": Sum("sessions", "Sessions", "Total sessions"),
    "total_engaged_sessions": Sum("engaged_sessions", "Engaged Sessions", "Total engaged sessions"),
    "total_users": Sum("total_users", "Total Users", "Total users"),
    "total_new_users": Sum("new_users", "New Users", "Total new users"),
    "total_purchases": Sum("purchases", "Purchases", "Total purchases"),
    "total_revenue_final": Sum("revenue_final", "Revenue", "Total revenue in reporting currency", 7),
    "total_ads_cost_final": Sum("ads_cost_final", "Ad Spend", "Total ad spend in reporting currency", 7),
}
SOURCE_RATIOS = {
    "pno": Ratio("total_ads_cost_final", "total_revenue_final", "PNO", "Share of advertising costs on revenue", percent=True),
    "roas": Ratio("total_revenue_final", "total_ads_cost_final", "ROAS", "Return on ad spend"),
    "cpa": Ratio("total_ads_cost_final", "total_purchases", "CPA", "Cost per acquisition (purchase)"),
    "cps": Ratio("total_ads_cost_final", "total_sessions", "CPS", "Cost per session"),
    "cpse": Ratio("total_ads_cost_final", "total_engaged_sessions", "CPSe", "Cost per engaged session"),
    "engagement_rate": Ratio("total_engaged_sessions", "total_sessions", "Engagement Rate", "Engaged sessions / sessions", percent=True),
    "purchase_rate": Ratio("total_purchases", "total_sessions", "Purchase Rate", "Session-to-purchase conversion rate (purchases / sessions)", percent=True),
}

EVENT_SUMS = {
    "total_event_count": Sum("event_count", "Event Count", "Total event count"),
    "total_event_value_final": Sum("event_value_final", "Event Value", "Total event value in reporting currency", 7),
}
EVENT_RATIOS = {"avg_event_value": Ratio("total_event_value_final", "total_event_count", "Avg Event Value", "Average value per event")}

ITEM_SUMS = {
    "total_items_viewed": Sum("items_viewed", "Items Viewed", "Total item detail views"),
    "total_items_viewed_in_list": Sum("items_viewed_in_list", "Items Viewed in List", "Total item list views"),
    "total_items_added_to_cart": Sum("items_added_to_cart", "Items Added to Cart", "Total items added to cart"),
    "total_items_checked_out": Sum("items_checked_out", "Items Checked Out", "Total items checked out"),
    "total_items_purchased": Sum("items_purchased", "Items Purchased", "Total items purchased"),
    "total_item_revenue_final": Sum("item_revenue_final", "Item Revenue", "Total item revenue in reporting currency", 7),
}
ITEM_RATIOS = {
    "cart_rate": Ratio("total_items_added_to_cart", "total_items_viewed", "Cart Rate", "Add-to-cart rate (items added to cart / items viewed)", percent=True),
    "purchase_rate": Ratio("total_items_purchased", "total_items_added_to_cart", "Purchase Rate", "Purchase rate (items purchased / items added to cart)", percent=True),
}

CATALOG = {
    "campaigns": (CAMPAIGN_SUMS, CAMPAIGN_RATIOS),
    "sources": (SOURCE_SUMS, SOURCE_RATIOS),
    "events": (EVENT_SUMS, EVENT_RATIOS),
    "items": (ITEM_SUMS, ITEM_RATIOS),
}


def summarize(
    mart: DataFrame,
    sums: Mapping[str, Sum],
    ratios: Mapping[str, Ratio] | None = None,
    by: Sequence[str | Column] = (),
    where: Column | None = None,
    select: Sequence[str] | None = None,
) -> DataFrame:
    """Sums and ratios of sums of ``mart`` per ``by`` (the grand total when empty).

    ``select`` picks and orders the metric columns; ratios may only refer to sums that are
    computed, which are then dropped from the output when not selected.
    """
    ratios = dict(ratios or {})
    wanted = list(select) if select is not None else list(sums) + list(ratios)
    needed_sums = [s for s in sums if s in wanted or any(
        s in (r.numerator, r.denominator) for n, r in ratios.items() if n in wanted)]
    df = mart if where is None else mart.where(where)
    grouped = df.groupBy(*by).agg(*[sums[s].expr().alias(s) for s in needed_sums])
    key_cols = [c for c in grouped.columns if c not in needed_sums]
    out = grouped.select(
        *key_cols,
        *[F.col(m) if m in sums else ratios[m].expr().alias(m) for m in wanted],
    )
    return out


def mart_metrics(mart: DataFrame, kind: str, by: Sequence[str | Column] = (),
                 where: Column | None = None, select: Sequence[str] | None = None) -> DataFrame:
    """``summarize`` with the catalogue of one mart (campaigns, sources, events, items)."""
    sums, ratios = CATALOG[kind]
    return summarize(mart, sums, ratios, by=by, where=where, select=select)


def scorecard(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Every metric over whole marts: ``mart, metric, label, description, value, display``.

    ``display`` is the value as readers see it; both are NULL where the metric is undefined.
    """
    parts = []
    for kind, mart in marts.items():
        sums, ratios = CATALOG[kind]
        rows = [
            F.struct(
                F.lit(name).alias("metric"), F.lit(m.label).alias("label"), F.lit(m.description).alias("description"),
                F.col(name).cast("double").alias("value"), m.display(F.col(name)).alias("display"))
            for name, m in {**sums, **ratios}.items()
        ]
        parts.append(mart_metrics(mart, kind).select(F.lit(kind).alias("mart"), F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)
