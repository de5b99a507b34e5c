"""Properties that hold on any input: conservation, row counts, platform isolation."""

from decimal import Decimal

from pyspark.sql import functions as F

from adlens.config import Config
from adlens.functions.numbers import parse_number_2dp
from adlens.plans import jobs
from adlens.plans.pipeline import pipeline


def test_ads_daily_conserves_cost_per_currency(spark, sf001):
    p = pipeline(spark, sf001)
    dup_days = [r.date_day for r in jobs.rate_day_duplicates(spark, sf001).collect()]

    def per_currency(df):
        kept = df.where(~F.col("date_day").isin(dup_days))
        return {r[0]: r[1] for r in kept.groupBy("system_currency").agg(F.sum("cost")).collect()}

    assert per_currency(p.union_platforms) == per_currency(p.ads_daily)


def test_rate_join_keeps_rows_without_duplicate_days(spark, sf001):
    p = pipeline(spark, sf001)
    dup_days = [r.date_day for r in jobs.rate_day_duplicates(spark, sf001).collect()]
    staged = p.stage_items.where(~F.col("date_day").isin(dup_days)).count()
    converted = p.convert_items.where(~F.col("date_day").isin(dup_days)).count()
    assert staged == converted


def test_disabling_a_platform_removes_only_its_rows(spark, sf001):
    full = jobs.campaign_mart(spark, sf001)
    search = jobs.campaign_mart_search_only(spark, sf001)
    kept = full.where(F.col("system_name").isin("GOOGLE_ADS", "SKLIK"))
    assert search.exceptAll(kept).count() == 0 and kept.exceptAll(search).count() == 0


def test_repartitioning_input_changes_nothing(spark, sf001):
    base = pipeline(spark, sf001)
    shuffled = pipeline(spark, sf001, ga_sources=base.feeds["ga_sources"].repartition(13),
                        gads_campaigns=base.feeds["gads_campaigns"].repartition(7))
    a, b = base.campaign_mart, shuffled.campaign_mart
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_spend_in_source_mart_equals_matched_ad_spend(spark, sf001):
    p = pipeline(spark, sf001)
    matched = p.spend_by_channel.join(
        p.traffic_by_channel.select("date_day", "key_name", "source_medium").distinct(),
        ["date_day", "key_name", "source_medium"], "left_semi").agg(F.sum("ads_cost_final")).first()[0]
    per_channel = p.source_mart.select("date_day", "key_name", "source_medium", "ads_cost_final").distinct()
    assert per_channel.agg(F.sum("ads_cost_final")).first()[0] == matched


def test_number_parsing(spark):
    df = spark.createDataFrame([(v,) for v in ("1.005", "-1.005", "2.675", "10", "0.0049999", "1e5", "")], "v string")
    got = [r[0] for r in df.select(parse_number_2dp("v")).collect()]
    assert got == [1.01, -1.01, 2.68, 10.0, 0.0, None, None]


def test_eur_target_keeps_eur_amounts(spark, sf001):
    p = pipeline(spark, sf001, Config(reporting_currency="eur"))
    eur = p.ads_daily.where(F.upper("system_currency") == "EUR").where(F.col("cost_final") != F.col("cost"))
    assert eur.count() == 0
    assert p.ads_daily.select("currency_code_final").distinct().collect()[0][0] == "EUR"
    assert isinstance(p.ads_daily.first().cost, Decimal)
