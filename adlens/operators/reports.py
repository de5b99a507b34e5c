"""Analytical reports over the marts and intermediates.

Rankings, running and trailing sums and period-over-period comparisons run as window
functions over *aggregated* rows (a campaign's weeks, a market's days), never over raw facts,
so no window partition grows with the raw data. Top-k filters use ``row_number`` so Spark can
apply the limit per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.dates import GRAINS, grain, month_start, week_start
from adlens.functions.numbers import change, decimal_sum, ratio
from adlens.operators.metrics import CAMPAIGN_SUMS, mart_metrics
from adlens.session import checkpointed
from adlens.sources.schemas import CONVERTED


def top_campaigns_by_spend(ads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the highest converted spend per month and market."""
    totals = (
        ads.groupBy(month_start("date_day").alias("month"), "key_name", "campaign_id")
        .agg(decimal_sum("cost_final", 7).alias("total_cost_final"))
        .where(F.col("total_cost_final").isNotNull())
    )
    w = Window.partitionBy("month", "key_name").orderBy(
        F.col("total_cost_final").desc(), F.col("campaign_id").asc())
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month", "key_name", "rank", "campaign_id", "total_cost_final")


def top_items_by_revenue(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the highest converted revenue per month and market."""
    totals = (
        items.where(F.col("item_id").isNotNull())
        .groupBy(month_start("date_day").alias("month"), "key_name", "item_id")
        .agg(
            decimal_sum("item_revenue_final", 7).alias("total_item_revenue_final"),
            F.sum("items_purchased").alias("total_items_purchased"),
        )
        .where(F.col("total_item_revenue_final").isNotNull())
    )
    w = Window.partitionBy("month", "key_name").orderBy(
        F.col("total_item_revenue_final").desc(), F.col("item_id").asc())
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month", "key_name", "rank", "item_id", "total_item_revenue_final", "total_items_purchased")


def campaign_spend_week_over_week(ads: DataFrame) -> DataFrame:
    """Weekly spend per campaign and market with the previous calendar week's spend."""
    weekly = ads.groupBy("campaign_id", "key_name", week_start("date_day").alias("week")).agg(
        decimal_sum("cost_final", 7).alias("cost_final_week"))
    w = Window.partitionBy("campaign_id", "key_name").orderBy("week")
    prev_week = F.lag("week").over(w)
    prev_cost = F.lag("cost_final_week").over(w)
    out = weekly.select(
        "*",
        F.when(prev_week == F.date_sub(F.col("week"), 7), prev_cost).alias("previous_week_cost"),
    )
    return out.select(
        "campaign_id", "key_name", "week", "cost_final_week", "previous_week_cost",
        change("cost_final_week", "previous_week_cost").alias("change"),
    )


def month_to_date_spend(ads: DataFrame) -> DataFrame:
    """Daily spend per campaign and market with the running month-to-date total."""
    daily = ads.groupBy("campaign_id", "key_name", "date_day").agg(
        decimal_sum("cost_final", 7).alias("day_cost"))
    w = (Window.partitionBy("campaign_id", "key_name", month_start("date_day"))
         .orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "campaign_id", "key_name", "date_day", "day_cost",
        F.sum("day_cost").over(w).cast(CONVERTED).alias("month_to_date_cost"),
    )


def rolling_7day_roas(mart: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day spend, revenue and ROAS per market and mart day."""
    daily = mart.groupBy("key_name", "date_day").agg(
        decimal_sum("cost_final", 7).alias("cost"),
        decimal_sum("revenue_final", 7).alias("revenue"),
    )
    day_no = F.unix_date(F.col("date_day"))
    w = Window.partitionBy("key_name").orderBy(day_no).rangeBetween(-6, 0)
    out = daily.select(
        "key_name", "date_day",
        F.sum("cost").over(w).cast(CONVERTED).alias("cost_7d"),
        F.sum("revenue").over(w).cast(CONVERTED).alias("revenue_7d"),
    )
    return out.withColumn("roas_7d", ratio("revenue_7d", "cost_7d"))


def platform_spend_share_by_month(ads: DataFrame) -> DataFrame:
    """Each platform's converted spend per month and its share of the month's spend."""
    totals = ads.groupBy(month_start("date_day").alias("month"), "system_name").agg(
        decimal_sum("cost_final", 7).alias("total_cost_final"))
    month_total = F.sum("total_cost_final").over(Window.partitionBy("month"))
    return totals.withColumn("share", ratio("total_cost_final", month_total))


def currency_exposure_by_month(ads: DataFrame) -> DataFrame:
    """Spend per month and account currency, original and converted, and unconverted rows."""
    return ads.groupBy(month_start("date_day").alias("month"),
                       F.upper("system_currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("rows"),
        decimal_sum("cost", 2).alias("cost"),
        decimal_sum("cost_final", 7).alias("cost_final"),
        F.count_if(F.col("cost_final").isNull()).cast("bigint").alias("unconverted_rows"),
    )


def mart_spend_reconciliation(ads: DataFrame, campaigns: DataFrame, sources: DataFrame) -> DataFrame:
    """Spend and revenue per day and market across ads, the campaign mart and the source mart.

    The three inputs are stacked and grouped once, so keys missing from any of them (and NULL
    keys) need no outer join.
    """
    null = F.lit(None).cast(CONVERTED)
    stacked = (
        ads.select("date_day", "key_name", F.col("cost_final").alias("ads_cost"),
                   null.alias("campaign_cost"), null.alias("source_cost"),
                   null.alias("campaign_revenue"), null.alias("source_revenue"))
        .unionByName(campaigns.select(
            "date_day", "key_name", null.alias("ads_cost"), F.col("cost_final").alias("campaign_cost"),
            null.alias("source_cost"), F.col("revenue_final").alias("campaign_revenue"),
            null.alias("source_revenue")))
        .unionByName(sources.select(
            "date_day", "key_name", null.alias("ads_cost"), null.alias("campaign_cost"),
            F.col("ads_cost_final").alias("source_cost"), null.alias("campaign_revenue"),
            F.col("revenue_final").alias("source_revenue")))
    )
    cols = ["ads_cost", "campaign_cost", "source_cost", "campaign_revenue", "source_revenue"]
    return stacked.groupBy("date_day", "key_name").agg(*[decimal_sum(c, 7).alias(c) for c in cols])


def unattributed_spend(spend: DataFrame, by_channel: DataFrame) -> DataFrame:
    """Spend rows that no traffic row matches on day, market and channel."""
    keys = ["date_day", "key_name", "source_medium"]
    return spend.join(by_channel.select(*keys), keys, "left_anti").select(*keys, "ads_cost_final")


def unattributed_traffic(by_campaign: DataFrame, ads: DataFrame, paid_media=("cpc", "cpm")) -> DataFrame:
    """Paid traffic rows that match no ad row on campaign, channel, market and day."""
    keys = ["campaign_id", "source_medium", "key_name", "date_day"]
    paid = by_campaign.where(F.lower("medium").isin(list(paid_media)))
    return paid.join(ads.select(*keys), keys, "left_anti").select(
        "campaign_id", "date_day", "key_name", "source", "medium", "source_medium",
        "sessions", "purchases", "revenue_final")


def year_over_year_revenue(sources: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly web revenue per market in ``year`` against the year before."""
    prev = year - 1
    y = F.year("date_day")
    cur_col, prev_col = f"revenue_{year}", f"revenue_{prev}"
    in_years = F.col("date_day").between(F.make_date(F.lit(prev), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    return (
        sources.where(in_years)
        .groupBy("key_name", F.month("date_day").alias("month_num"))
        .agg(
            decimal_sum(F.when(y == prev, F.col("revenue_final")), 7).alias(prev_col),
            decimal_sum(F.when(y == year, F.col("revenue_final")), 7).alias(cur_col),
        )
        .withColumn("growth", change(cur_col, prev_col))
    )


def campaign_name_conflicts(unioned: DataFrame) -> DataFrame:
    """Campaign-days whose ad rows carry more than one distinct name."""
    keys = ["date_day", "key_name", "campaign_id"]
    names = unioned.where(F.col("campaign_name").isNotNull()).select(*keys, "campaign_name").distinct()
    return (
        names.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("distinct_names"),
            F.max("campaign_name").alias("greatest_name"),
            F.min("campaign_name").alias("least_name"),
        )
        .where(F.col("distinct_names") >= 2)
    )


def meta_action_funnel(events: DataFrame, staged_ads: DataFrame, actions) -> DataFrame:
    """Social-ads funnel counts and purchase value per campaign and day, unconverted."""
    ads = staged_ads.select(F.col("row_id").alias("parent_row_id"), "date_day", "key_name",
                            "campaign_id", "system_currency")
    joined = events.join(ads, "parent_row_id", "inner")
    aggs = [F.sum(F.when(F.col("event_name") == a, F.col("event_count"))).alias(a) for a in actions]
    aggs.append(F.sum(F.when(F.col("event_name") == "purchase", F.col("event_value"))).alias("purchase_value"))
    return joined.groupBy("date_day", "key_name", "campaign_id", "system_currency").agg(*aggs)


def rate_day_duplicates(fx_rates: DataFrame) -> DataFrame:
    """Days with two or more rate rows."""
    return (fx_rates.groupBy(F.col("date").alias("date_day"))
            .agg(F.count(F.lit(1)).alias("rate_rows")).where(F.col("rate_rows") >= 2))


def rate_coverage_gaps(facts: dict, fx_rates: DataFrame, foreign=("EUR", "HUF", "USD")) -> DataFrame:
    """Fact days with no rate row, with their fact rows and foreign-currency rows.

    Each fact table is first reduced to per-day counts (map-side partial aggregation), so the
    anti-join with the rate days moves one row per table and day.
    """
    from adlens.sources.schemas import FACT_TABLES

    per_day = None
    for table, df in facts.items():
        date_col, cur_col = FACT_TABLES[table]
        part = df.where(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("date_day")).agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(F.upper(F.col(cur_col)).isin(list(foreign))).alias("foreign_rows"),
        )
        per_day = part if per_day is None else per_day.unionByName(part)
    rate_days = fx_rates.select(F.col("date").alias("date_day")).distinct()
    missing = per_day.join(rate_days, "date_day", "left_anti")
    return missing.groupBy("date_day").agg(
        F.sum("fact_rows").cast("bigint").alias("fact_rows"),
        F.sum("foreign_rows").cast("bigint").alias("foreign_rows"),
    )


def unconverted_amounts(parts: dict, supported=("EUR", "HUF", "USD")) -> DataFrame:
    """Rows with an amount but no converted amount, per feed, currency and reason.

    ``parts`` maps a feed name to ``(df, amount, converted, currency)``.
    """
    out = None
    for feed, (df, amount, conv, cur) in parts.items():
        part = df.where(F.col(amount).isNotNull() & F.col(conv).isNull()).select(
            F.lit(feed).alias("feed"), F.upper(F.col(cur)).alias("currency"), F.col(amount).alias("amount"))
        out = part if out is None else out.unionByName(part)
    reason = F.when(F.col("currency").isin(list(supported)), "no_rate").otherwise("unsupported_currency")
    return out.groupBy("feed", "currency", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), decimal_sum("amount", 2).alias("amount"))


def unusable_rate_quotes(fx_rates: DataFrame, currencies=("eur", "usd", "huf", "gbp", "pln")) -> DataFrame:
    """Rate rows whose quote for a currency is NULL or zero: ``date_day, currency, quote``.

    Every pair rate that divides by such a quote is NULL, so facts of that day in that currency
    cannot convert. One projection and an explode per row; no shuffle.
    """
    entries = F.array(*[
        F.struct(F.lit(c.upper()).alias("currency"), F.col(f"rates__{c}").alias("quote"))
        for c in currencies
    ])
    return (
        fx_rates.select(F.col("date").alias("date_day"), F.inline(entries))
        .where(F.col("quote").isNull() | (F.col("quote") == 0))
    )


def metrics_by_grain(campaigns: DataFrame, grains: Sequence[str] = GRAINS, monday_weeks: bool = False) -> DataFrame:
    """Campaign sums and ratios per calendar bucket of each grain: ``grain, bucket`` and metrics.

    The mart is summed per day first, so only one row per day is repeated for every grain.
    """
    columns = list(dict.fromkeys(s.column for s in CAMPAIGN_SUMS.values()))
    daily = campaigns.groupBy("date_day").agg(*[F.sum(c).alias(c) for c in columns])
    buckets = [F.struct(F.lit(g.upper()).alias("grain"), grain(g, monday_weeks=monday_weeks).cast("string").alias("bucket"))
               for g in grains]
    rows = daily.select("*", F.inline(F.array(*buckets)))
    return mart_metrics(rows, "campaigns", by=["grain", "bucket"])


def campaign_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Campaign-days whose spend, sessions or revenue differ between two states of the mart.

    Days after the last one in ``before`` were not reported yet and are left out; a NULL day counts.
    """
    keys, measures = ["date_day", "key_name", "campaign_id"], {"cost": "cost_final", "sessions": "sessions", "revenue": "revenue_final"}

    def sums(mart: DataFrame, state: str) -> DataFrame:
        return mart.groupBy(*keys).agg(*[F.sum(c).alias(f"{m}_{state}") for m, c in measures.items()]).withColumn(state, F.lit(True))

    old = checkpointed(sums(before, "before"), "campaign-days")
    newest = old.agg(F.max("date_day").alias("day")).first().day
    both = old.unionByName(sums(after, "after").where(F.col("date_day").isNull() | (F.col("date_day") <= F.lit(newest))), allowMissingColumns=True)
    values = [f"{m}_{state}" for m in measures for state in ("before", "after")]
    rows = both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in [*values, "before"]])
    differs = reduce(Column.__or__, (~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after")) for m in measures))
    change = F.when(F.col("before").isNull(), "added").when(differs, "changed")
    types = {m: "bigint" if m == "sessions" else "decimal(38,7)" for m in measures}
    return rows.select(*keys, change.alias("change"), *[F.col(v).cast(types[v.split("_")[0]]).alias(v) for v in values]).where("change IS NOT NULL")


def delivery_gaps(feeds: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Runs of days that an account or property is missing from a feed.

    ``feeds`` gives each feed's rows with its owner and day columns. An owner is expected from its
    own first day to the feed's last day. Only distinct owner-days are compared.
    """
    parts = [df.select(F.lit(name).alias("feed"), F.col(owner).alias("owner_id"), F.col(day).alias("day")) for name, (df, owner, day) in feeds.items()]
    days = checkpointed(reduce(DataFrame.unionByName, parts).where("day IS NOT NULL").distinct(), "owner-days")
    newest = days.groupBy("feed").agg(F.max("day").alias("newest"))
    following = F.lead("day").over(Window.partitionBy("feed", "owner_id").orderBy("day"))
    rows = days.withColumn("next", following).join(F.broadcast(newest), "feed")
    end = F.coalesce(F.date_sub("next", 1), F.col("newest"))
    return rows.where(end > F.col("day")).select(
        "feed", "owner_id", F.date_add("day", 1).alias("gap_start"), end.alias("gap_end"),
        F.datediff(end, "day").alias("days"), F.col("next").isNull().alias("stopped"))


FUNNEL_EVENTS = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def channel_funnel(sources: DataFrame, events: DataFrame) -> DataFrame:
    """Spend, sessions, funnel events and revenue per month, market and channel.

    Both marts are summed apart and stacked, so every row of either counts exactly once.
    """
    keys = [F.trunc("date_day", "month").alias("month"), "key_name", "source_medium"]
    spent = sources.groupBy(*keys).agg(
        F.sum("ads_cost_final").alias("ads_cost"), F.sum("sessions").alias("sessions"), F.sum("revenue_final").alias("revenue"))
    acted = events.groupBy(*keys).agg(*[F.sum(F.when(F.col("event_name") == e, F.col("event_count"))).alias(e) for e in FUNNEL_EVENTS])
    both = spent.unionByName(acted, allowMissingColumns=True).groupBy("month", "key_name", "source_medium")
    return both.agg(
        decimal_sum("ads_cost", 7).alias("ads_cost"), F.sum("sessions").alias("sessions"),
        *[F.sum(e).alias(e) for e in FUNNEL_EVENTS], decimal_sum("revenue", 7).alias("revenue"),
    ).withColumns({"cart_rate": ratio("add_to_cart", "view_item"), "purchase_rate": ratio("purchase", "add_to_cart")})
