"""Reports on campaigns as a whole: their names over time, and why their spend found no traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.schemas import CONVERTED

CAMPAIGN = ["system_name", "account_id", "campaign_id"]
MATCHED_ON = ["date_day", "key_name", "campaign_id", "source_medium"]


def name_history(ads: DataFrame) -> DataFrame:
    """One row per campaign and period in which it kept its name: ``valid_from`` to ``valid_to``.

    ``ads`` are the stacked ad feeds. A period starts with its day's greatest name and lasts while
    every reported day still has that name; the last one is open. Days without a name are passed
    over, and NULL account or campaign ids count as equal.

    Rows collapse to distinct names per day first. Each day then only needs its greatest name and
    the last day up to which that name goes on, so a campaign's history is as long as its days.
    """
    names = ads.where("campaign_name IS NOT NULL AND date_day IS NOT NULL").select(*CAMPAIGN, "date_day", "campaign_name").distinct()
    names = names.withColumn("day", F.dense_rank().over(Window.partitionBy(*CAMPAIGN).orderBy("date_day")))
    in_turn = F.row_number().over(Window.partitionBy(*CAMPAIGN, "campaign_name").orderBy("date_day"))
    names = names.withColumn("run", F.col("day") - in_turn)
    names = names.withColumn("last", F.max("day").over(Window.partitionBy(*CAMPAIGN, "campaign_name", "run")))
    days = names.groupBy(*CAMPAIGN, "day", "date_day").agg(F.max(F.struct("campaign_name", "last")).alias("top"))
    day = F.struct("day", "date_day", "top.campaign_name", "top.last")
    campaigns = days.groupBy(*CAMPAIGN).agg(F.sort_array(F.collect_list(day)).alias("days"))

    def add(periods, day):
        goes_on = day.day <= F.coalesce(F.get(periods, F.size(periods) - 1).last, F.lit(0))
        return F.when(goes_on, periods).otherwise(F.concat(periods, F.array(day)))

    periods = F.aggregate("days", F.slice("days", 1, 0), add)
    campaigns = campaigns.select(*CAMPAIGN, periods.alias("periods"))
    return campaigns.select(*CAMPAIGN, F.posexplode("periods").alias("at", "period"), "periods").select(
        *CAMPAIGN,
        "period.campaign_name",
        F.col("period.date_day").alias("valid_from"),
        F.date_sub(F.get("periods", F.col("at") + 1).date_day, 1).alias("valid_to"),
    )


def match_failures(ads: DataFrame, by_campaign: DataFrame) -> DataFrame:
    """Ad spend that met no traffic in the campaign mart, with the first key that explains it.

    ``reason`` tells how near the traffic comes that no ad row claims: ``letter_case`` when only
    the case of the channel differs, then ``channel``, ``market`` and ``day``, else ``never_seen``.
    ``sessions`` and ``revenue_final`` are what the first three lose. One unclaimed channel may
    explain several rows, so these sums don't add up over rows.

    Unclaimed traffic is summed per key of each reason before it is joined, so every join finds
    one row at most.
    """
    spend = ads.groupBy(*MATCHED_ON).agg(F.sum("cost_final").cast(CONVERTED).alias("cost_final"))
    sums = [F.sum("sessions").alias("sessions"), F.sum("revenue_final").cast(CONVERTED).alias("revenue_final")]
    traffic = by_campaign.groupBy(*MATCHED_ON).agg(*sums)
    free = traffic.join(spend.select(*MATCHED_ON), MATCHED_ON, "left_anti").withColumn("channel", F.lower("source_medium"))
    found = spend.join(traffic.select(*MATCHED_ON), MATCHED_ON, "left_anti").withColumn("channel", F.lower("source_medium"))
    reasons = {
        "letter_case": ["date_day", "campaign_id", "key_name", "channel"],
        "channel": ["date_day", "campaign_id", "key_name"],
        "market": ["date_day", "campaign_id"],
    }
    for reason, keys in reasons.items():
        lost = free.groupBy(*keys).agg(*sums).select(*keys, F.struct(F.lit(reason).alias("reason"), "sessions", "revenue_final").alias(f"by_{reason}"))
        found = found.join(lost, keys, "left")
    seen = traffic.select("campaign_id").distinct().withColumn("seen", F.lit("day"))
    found = found.join(seen, "campaign_id", "left")
    lost = F.coalesce(*(F.col(f"by_{reason}") for reason in reasons))
    return found.select(
        *MATCHED_ON,
        "cost_final",
        F.coalesce(lost.reason, "seen", F.lit("never_seen")).alias("reason"),
        lost.sessions.alias("sessions"),
        lost.revenue_final.alias("revenue_final"),
    )
