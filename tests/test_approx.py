"""Approximate aggregates stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from adlens.plans import jobs
from adlens.plans.pipeline import pipeline


def test_distinct_channels_within_five_percent(spark, sf001):
    exact = {
        (r.date_day, r.key_name): r.n
        for r in pipeline(spark, sf001).stage_traffic.groupBy("date_day", "key_name")
        .agg(F.countDistinct("source_medium_clean").alias("n")).collect()
    }
    approx = {(r.date_day, r.key_name): r.approx_channels
              for r in jobs.approx_distinct_channels_by_day(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_cpc_quantiles_within_five_percent(spark, sf001):
    ads = pipeline(spark, sf001).ads_daily
    pop = ads.where((F.col("clicks") > 0) & F.col("cost_final").isNotNull()).select(
        "system_name", (F.col("cost_final").cast("double") / F.col("clicks")).alias("cpc"))
    groups = {}
    for r in pop.collect():
        groups.setdefault(r.system_name, []).append(r.cpc)
    got = {r.system_name: r for r in jobs.approx_cpc_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        values.sort()
        assert got[name].rows == len(values)
        for q, est in ((0.5, got[name].p50), (0.9, got[name].p90), (0.99, got[name].p99)):
            exact = next(v for i, v in enumerate(values, 1) if i >= q * len(values))
            assert abs(est - exact) <= 0.05 * abs(exact), (name, q, est, exact)


def test_top_channels_cover_every_heavy_hitter(spark, sf001):
    traffic = pipeline(spark, sf001).stage_traffic
    total = traffic.agg(F.sum("sessions")).first()[0]
    exact = {r.source_medium_clean: r.s for r in traffic.groupBy("source_medium_clean")
             .agg(F.sum("sessions").alias("s")).collect()}
    got = {r.source_medium: r for r in jobs.approx_top_channels(spark, sf001).collect()}
    for channel, s in exact.items():
        if s >= 0.01 * total:
            assert channel in got
        if s < 0.009 * total:
            assert channel not in got
    for channel, r in got.items():
        assert abs(r.approx_sessions - exact[channel]) <= 0.001 * total
        assert abs(r.share - exact[channel] / total) <= 0.001


def test_published_views_are_queryable(spark, sf0001):
    counts = {r.view_name: r.rows for r in jobs.publish_staged_views(spark, sf0001).collect()}
    assert len(counts) == 10
    assert counts["default_client_ads_sources__stage_google_ads"] == spark.read.parquet(
        f"{sf0001}/gads_campaigns.parquet").count()
    assert spark.sql("SELECT count(*) FROM default_client_ads_sources__meta_events").first()[0] >= 0
