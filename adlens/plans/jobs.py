"""Named jobs over a folder of raw feeds.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet dataset per raw table,
and returns a DataFrame. These are the entry points a scheduler or notebook calls; each composes
the operators through a ``Pipeline`` so Catalyst sees the whole chain at once. Queries are lazy;
jobs that maintain a stored table (the marts, the build, incremental and streaming maintenance,
quarantine) write it under the shared folder first and return what was stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import Config
from adlens.functions.dates import GRAINS, grain, month_start, week_start
from adlens.operators import approx as A
from adlens.operators import campaigns as C
from adlens.operators import loads as L
from adlens.operators import metrics as MET
from adlens.operators import quality as Q
from adlens.operators import reports as R
from adlens.operators.currency import cross_rates as cross_rates_op
from adlens.operators.domains import channel_map as channel_map_op
from adlens.operators.domains import registered_domains as registered_domains_op
from adlens.operators.staging import rename_events, rename_traffic
from adlens.plans.pipeline import Pipeline, pipeline
from adlens.session import checkpointed, scratch_path
from adlens.sources.schemas import FACT_TABLES

EUR = Config(reporting_currency="eur")
UNCONVERTED = Config(reporting_currency=None)
SEARCH_ONLY = Config().with_platforms(meta_ads=False, glami=False)


def _p(spark, root, config=None, **overrides) -> Pipeline:
    return pipeline(spark, root, config, **overrides)


def _publish(spark: SparkSession, root: str, mart: str, df: DataFrame) -> DataFrame:
    """Stores the mart under the shared folder, checks it and returns it.

    Its table belongs to the scratch database, so an ad-hoc run leaves every tenant's marts alone.
    """
    from adlens.plans.build import origin_of, publish_mart
    from adlens.sources.sinks import SCRATCH_DATABASE

    return publish_mart(spark, mart, df, scratch_path(spark, "marts"), SCRATCH_DATABASE, origin=origin_of(root, Config()))


def _staged(p: Pipeline, name: str) -> DataFrame:
    """A staged table, also published as a session view for SQL users."""
    from adlens.sources.sinks import publish_views

    df = getattr(p, name)
    publish_views({name: df}, f"{p.config.tenant}_ads_sources")
    return df


# -- staging -------------------------------------------------------------------------------
def stage_google_ads(spark: SparkSession, root: str) -> DataFrame:
    """Search-ads campaign report in the common ad schema (cost from millionths)."""
    return _staged(_p(spark, root), "stage_google_ads")


def stage_meta_ads(spark: SparkSession, root: str) -> DataFrame:
    """Social-ads campaign report in the common ad schema, with the loader row id."""
    return _staged(_p(spark, root), "stage_meta_ads")


def stage_sklik(spark: SparkSession, root: str) -> DataFrame:
    """Second search platform in the common ad schema (cost from hundredths)."""
    return _staged(_p(spark, root), "stage_sklik")


def stage_glami(spark: SparkSession, root: str) -> DataFrame:
    """Shopping-feed category rows as common-schema ad rows."""
    return _staged(_p(spark, root), "stage_glami")


def stage_meta_actions(spark: SparkSession, root: str) -> DataFrame:
    """Funnel action counts of social-ads rows."""
    return _staged(_p(spark, root), "stage_meta_actions")


def stage_meta_action_values(spark: SparkSession, root: str) -> DataFrame:
    """Funnel action money values of social-ads rows."""
    return _staged(_p(spark, root), "stage_meta_action_values")


def meta_events(spark: SparkSession, root: str) -> DataFrame:
    """Action values attached to action counts per parent row and action."""
    return _staged(_p(spark, root), "meta_events")


def stage_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Web traffic renamed, zero-filled, rounded, with cleaned channel keys."""
    return _staged(_p(spark, root), "stage_traffic")


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Web-analytics events renamed, rounded, with cleaned channel keys; NULLs kept."""
    return _staged(_p(spark, root), "stage_events")


def stage_items(spark: SparkSession, root: str) -> DataFrame:
    """Item funnel renamed, zero-filled and rounded."""
    return _staged(_p(spark, root), "stage_items")


def cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Twenty directed currency pair rates per rate row."""
    return cross_rates_op(_p(spark, root).feeds["fx_rates"])


def registered_domains(spark: SparkSession, root: str) -> DataFrame:
    """Registrable domain of every distinct traffic and event source."""
    p = _p(spark, root)
    sources = p.feeds["ga_sources"].select(F.col("session_source").alias("source")).unionByName(
        p.feeds["ga_events"].select(F.col("session_source").alias("source")))
    return registered_domains_op(sources, p.suffix_rules, p.config.broadcast_row_limit)


def channel_map(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned source and source/medium key for every distinct channel of traffic and events."""
    p = _p(spark, root)
    frames = [rename_traffic(p.feeds["ga_sources"]), rename_events(p.feeds["ga_events"])]
    return channel_map_op(frames, p.suffix_rules, p.config.paid_media, p.config.broadcast_row_limit)


def union_platforms(spark: SparkSession, root: str) -> DataFrame:
    """The four normalised ad feeds stacked into one table."""
    return _p(spark, root).union_platforms


def ads_daily(spark: SparkSession, root: str) -> DataFrame:
    """Ad rows per campaign, day and status, with cost and conversion value in CZK."""
    return _p(spark, root).ads_daily


def convert_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Staged traffic revenue converted to CZK at the same day's rate."""
    return _p(spark, root).convert_traffic.select(
        "date_day", "row_id", "key_name", "campaign_id", "source_medium_clean",
        "analytics_currency", "revenue", "revenue_final", "currency_code_final")


def convert_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged event values converted to CZK at the same day's rate."""
    return _p(spark, root).convert_events.select(
        "date_day", "key_name", "event_name", "source_medium_clean", "analytics_currency",
        "event_count", "event_value", "event_value_final", "currency_code_final")


def convert_items(spark: SparkSession, root: str) -> DataFrame:
    """Staged item revenue converted to CZK at the same day's rate."""
    return _p(spark, root).convert_items.select(
        "date_day", "key_name", "item_id", "analytics_currency", "item_revenue",
        "item_revenue_final", "currency_code_final")


def traffic_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Converted traffic per campaign, day, market and cleaned channel."""
    return _p(spark, root).traffic_by_campaign


def traffic_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Converted traffic per day, market and cleaned channel."""
    return _p(spark, root).traffic_by_channel


def spend_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Converted ad spend per day, market and ad source/medium."""
    return _p(spark, root).spend_by_channel


# -- marts ---------------------------------------------------------------------------------
def campaign_mart(spark: SparkSession, root: str) -> DataFrame:
    """Campaign performance per day: converted cost with the traffic and revenue it brought."""
    return _publish(spark, root, "campaigns", _p(spark, root).campaign_mart)


def source_mart(spark: SparkSession, root: str) -> DataFrame:
    """Traffic and revenue per day, market and channel, with the ad spend on that channel."""
    return _publish(spark, root, "sources", _p(spark, root).source_mart)


def event_mart(spark: SparkSession, root: str) -> DataFrame:
    """Event counts and converted values per day, market, channel and event name."""
    return _publish(spark, root, "events", _p(spark, root).event_mart)


def item_mart(spark: SparkSession, root: str) -> DataFrame:
    """Item funnel and converted revenue per day, market and item."""
    return _publish(spark, root, "items", _p(spark, root).item_mart)


def campaign_mart_eur(spark: SparkSession, root: str) -> DataFrame:
    """Campaign mart with EUR as the reporting currency."""
    return _p(spark, root, EUR).campaign_mart


def campaign_mart_unconverted(spark: SparkSession, root: str) -> DataFrame:
    """Campaign mart with conversion off: money stays in each row's own currency."""
    return _p(spark, root, UNCONVERTED).campaign_mart


def source_mart_unconverted(spark: SparkSession, root: str) -> DataFrame:
    """Source mart with conversion off: spend matches traffic of the same currency."""
    return _p(spark, root, UNCONVERTED).source_mart


def campaign_mart_search_only(spark: SparkSession, root: str) -> DataFrame:
    """Campaign mart with only the two search-ads platforms enabled."""
    return _p(spark, root, SEARCH_ONLY).campaign_mart


# -- metrics -------------------------------------------------------------------------------
def date_grains(spark: SparkSession, root: str) -> DataFrame:
    """Calendar buckets of every campaign-mart day."""
    days = _p(spark, root).campaign_mart.select("date_day").where(F.col("date_day").isNotNull()).distinct()
    return days.select("date_day", *[grain(g) for g in GRAINS])


def campaign_metrics_total(spark: SparkSession, root: str) -> DataFrame:
    """All campaign sums and ratios over the whole campaign mart, in one row."""
    return MET.mart_metrics(_p(spark, root).campaign_mart, "campaigns")


def campaign_roas_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's monthly spend, revenue and ROAS."""
    return MET.mart_metrics(
        _p(spark, root).campaign_mart, "campaigns",
        by=[month_start("date_day").alias("month"), "key_name", "campaign_id"],
        select=["total_cost_final", "total_revenue_final", "roas"])


def campaign_metrics_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly campaign metrics per market, weeks starting on Sunday."""
    return MET.mart_metrics(
        _p(spark, root).campaign_mart, "campaigns",
        by=[week_start("date_day").alias("week"), "key_name"],
        select=["total_impressions", "total_clicks", "total_cost_final", "total_sessions",
                "total_engaged_sessions", "total_revenue_final", "cpm", "cpc", "ctr", "roas",
                "pno", "engagement_rate"])


def source_metrics_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly channel metrics from the source mart."""
    return MET.mart_metrics(
        _p(spark, root).source_mart, "sources",
        by=[month_start("date_day").alias("month"), "key_name", "source_medium"])


def event_metrics_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly event counts, values and average value per event name and market."""
    return MET.mart_metrics(
        _p(spark, root).event_mart, "events",
        by=[month_start("date_day").alias("month"), "key_name", "event_name"])


def item_metrics_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly item funnel totals with cart and purchase rates per item and market."""
    return MET.mart_metrics(
        _p(spark, root).item_mart, "items",
        by=[month_start("date_day").alias("month"), "key_name", "item_id"])


def platform_metrics_by_day_of_week(spark: SparkSession, root: str) -> DataFrame:
    """Spend, clicks, CPC and CTR per ad platform and weekday."""
    return MET.mart_metrics(
        _p(spark, root).campaign_mart, "campaigns",
        by=["system_name", grain("day_of_week_index"), grain("day_of_week_name")],
        select=["total_cost_final", "total_clicks", "total_impressions", "cpc", "ctr"])


def channel_metrics_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly ROAS and cost share of revenue per cleaned channel across markets."""
    return MET.mart_metrics(
        _p(spark, root).source_mart, "sources",
        by=[grain("year_num"), grain("quarter_name"), "source_medium"],
        select=["total_sessions", "total_purchases", "total_revenue_final",
                "total_ads_cost_final", "roas", "pno", "purchase_rate"])


def metric_summary_filtered(spark: SparkSession, root: str, key_name: str = "CZ",
                            system_name: str = "GOOGLE_ADS") -> DataFrame:
    """Campaign sums and ratios per month for one market and one platform."""
    return MET.mart_metrics(
        _p(spark, root).campaign_mart, "campaigns",
        by=[month_start("date_day").alias("month")],
        where=(F.col("key_name") == key_name) & (F.col("system_name") == system_name),
        select=["total_cost_final", "total_clicks", "total_conversions",
                "total_conversion_value_final", "total_revenue_final", "cpc", "roas",
                "roas_conversion_value", "conversion_rate"])


# -- analytics reports ---------------------------------------------------------------------
def top_campaigns_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The ten campaigns with the highest converted spend per month and market."""
    return R.top_campaigns_by_spend(_p(spark, root).ads_daily, 10)


def top_items_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The twenty items with the highest converted revenue per month and market."""
    return R.top_items_by_revenue(_p(spark, root).item_mart, 20)


def campaign_spend_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly spend per campaign with the previous week's spend and the change."""
    return R.campaign_spend_week_over_week(_p(spark, root).ads_daily)


def month_to_date_spend(spark: SparkSession, root: str) -> DataFrame:
    """Running month-to-date converted spend per campaign and day."""
    return R.month_to_date_spend(_p(spark, root).ads_daily)


def rolling_7day_roas(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day spend, revenue and ROAS per market."""
    return R.rolling_7day_roas(_p(spark, root).campaign_mart)


def platform_spend_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each platform's converted spend per month and its share of the month."""
    return R.platform_spend_share_by_month(_p(spark, root).ads_daily)


def currency_exposure_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Spend per month and account currency, original and converted."""
    return R.currency_exposure_by_month(_p(spark, root).ads_daily)


def mart_spend_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Spend and revenue per day and market across ads and both marts."""
    p = _p(spark, root)
    return R.mart_spend_reconciliation(p.ads_daily, p.campaign_mart, p.source_mart)


def unattributed_spend(spark: SparkSession, root: str) -> DataFrame:
    """Ad spend that no web traffic matches, which the source mart drops."""
    p = _p(spark, root)
    return R.unattributed_spend(p.spend_by_channel, p.traffic_by_channel)


def unattributed_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Paid traffic that matches no ad row, which the campaign mart drops."""
    p = _p(spark, root)
    return R.unattributed_traffic(p.traffic_by_campaign, p.ads_daily, p.config.paid_media)


def year_over_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly converted web revenue per market, 2024 against 2023."""
    return R.year_over_year_revenue(_p(spark, root).source_mart, 2024)


def campaign_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Campaign-days whose ad rows carry more than one name."""
    return R.campaign_name_conflicts(_p(spark, root).union_platforms)


def meta_action_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Social-ads funnel counts and purchase value per campaign and day."""
    p = _p(spark, root)
    return R.meta_action_funnel(p.meta_events, p.stage_meta_ads, p.config.funnel_actions)


def rate_day_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Days with more than one exchange-rate row."""
    return R.rate_day_duplicates(_p(spark, root).feeds["fx_rates"])


def rate_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Fact days without an exchange-rate row."""
    p = _p(spark, root)
    return R.rate_coverage_gaps({t: p.feeds[t] for t in FACT_TABLES}, p.feeds["fx_rates"])


def unconverted_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose amount could not be converted, per feed, currency and reason."""
    p = _p(spark, root)
    return R.unconverted_amounts({
        "ads": (p.ads_daily, "cost", "cost_final", "system_currency"),
        "traffic": (p.convert_traffic, "revenue", "revenue_final", "analytics_currency"),
        "events": (p.convert_events, "event_value", "event_value_final", "analytics_currency"),
        "items": (p.convert_items, "item_revenue", "item_revenue_final", "analytics_currency"),
    })


# -- quality -------------------------------------------------------------------------------
def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of each required column of the four marts (always 12 rows)."""
    return Q.null_violations(_p(spark, root).marts())


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Campaign-mart key combinations that occur more than once."""
    return Q.duplicate_keys(_p(spark, root).campaign_mart, ["date_day", "key_name", "campaign_id"])


def raw_feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Failing raw rows per fact table and rule."""
    p = _p(spark, root)
    return Q.raw_feed_validation(checkpointed(Q.quarantine_rows({t: p.feeds[t] for t in FACT_TABLES}), "quarantine"))


def quarantine_meta_values(spark: SparkSession, root: str) -> DataFrame:
    """Social-ads action rows whose value text is not a number."""
    p = _p(spark, root)
    bad = Q.quarantine_meta_values(p.feeds["meta_actions"], p.feeds["meta_action_values"])
    return checkpointed(bad, "quarantine")


# -- loads ---------------------------------------------------------------------------------
def restated_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Traffic report rows delivered by more than one load."""
    return L.restated_report_rows(_p(spark, root).feeds["ga_sources"])


def traffic_latest_load(spark: SparkSession, root: str) -> DataFrame:
    """Traffic report rows as of their latest delivery."""
    return L.latest_load(_p(spark, root).feeds["ga_sources"])


def traffic_latest_load_incremental(spark: SparkSession, root: str, first_load: str | None = None) -> DataFrame:
    """The same rows from a stored table that is merged load by load: first up to ``first_load`` (by
    default the fixed as-of cut-off), then every other load."""
    from adlens.plans.incremental import latest_traffic

    table = latest_traffic(spark, root, scratch_path(spark, "latest-traffic"))
    table.advance(first_load or AS_OF_LOAD)
    table.advance()
    return table.read()


def source_mart_latest_load(spark: SparkSession, root: str) -> DataFrame:
    """Source mart built from the latest delivery of each traffic report row."""
    feeds = _p(spark, root).feeds
    return Pipeline(feeds.replace(ga_sources=L.latest_load(feeds["ga_sources"]))).source_mart


# A fixed cut-off load (2024-07-01 00:00 UTC) for the as-of-load report.
AS_OF_LOAD = "1719792000.000000"


def campaign_mart_as_of_load(spark: SparkSession, root: str, load_id: str = AS_OF_LOAD) -> DataFrame:
    """The campaign mart as it stood after the given load."""
    return Pipeline(_p(spark, root).feeds.as_of_load(load_id)).campaign_mart


# -- approximate ---------------------------------------------------------------------------
def approx_distinct_channels_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cleaned channels per day and market."""
    return A.approx_distinct_channels_by_day(_p(spark, root).stage_traffic)


def approx_cpc_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated CPC quantiles per ad platform."""
    return A.approx_cpc_quantiles(_p(spark, root).ads_daily)


def approx_top_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels with at least one percent of all sessions."""
    return A.approx_top_channels(_p(spark, root).stage_traffic)


# -- build and publish ---------------------------------------------------------------------
def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Builds and replaces the four marts in a fresh folder under the shared folder; returns
    each mart's row count as stored."""
    from adlens.plans.build import build_marts as build
    from adlens.sources.sinks import SCRATCH_DATABASE

    return build(spark, root, scratch_path(spark, "marts"), database=SCRATCH_DATABASE)


def check_marts(spark: SparkSession, root: str, fail_on_failures: bool = False) -> DataFrame:
    """The sixteen not-NULL and unique-key checks, evaluated against the stored marts.

    Marts that ``build_marts`` or an earlier check stored from ``root`` are not built again. The 16
    rows are stored as ``mart_checks``; with ``fail_on_failures`` the run fails after that if a
    check has failures.
    """
    from adlens.plans.build import stored_marts
    from adlens.sources.sinks import SCRATCH_DATABASE, replace_table_at

    folder = scratch_path(spark, "marts")
    checks = Q.check_marts(stored_marts(spark, root, folder, Config(), SCRATCH_DATABASE))
    stored = spark.read.parquet(replace_table_at(checks, folder, SCRATCH_DATABASE, "mart_checks")[1])
    if fail_on_failures:
        Q.enforce(stored)
    return stored


def publish_staged_views(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the ten staged tables as SQL views and returns each view's row count, counted
    through SQL over the views."""
    from adlens.sources.sinks import publish_views

    p = _p(spark, root)
    views = publish_views(p.staged_views(), f"{p.config.tenant}_ads_sources")
    sql = " UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS rows FROM {v}" for v in views)
    return spark.sql(sql)


# -- streaming -----------------------------------------------------------------------------
def _stream(spark: SparkSession, root: str, mart: str, columns) -> DataFrame:
    from adlens.streaming.marts import run_until_caught_up

    state = scratch_path(spark, f"stream-{mart}")
    return run_until_caught_up(spark, mart, root, root, state, columns)


def streaming_ads_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per-campaign daily converted spend maintained from append streams of the ad feeds."""
    from adlens.operators.ads import ADS_DAILY_COLUMNS

    return _stream(spark, root, "ads_daily", ADS_DAILY_COLUMNS)


def streaming_campaign_mart(spark: SparkSession, root: str) -> DataFrame:
    """The campaign mart maintained from append streams of the ad feeds and web traffic."""
    from adlens.operators.ads import ADS_DAILY_COLUMNS
    from adlens.operators.marts import TRAFFIC_COLUMNS

    return _stream(spark, root, "campaigns", ADS_DAILY_COLUMNS + TRAFFIC_COLUMNS)


def streaming_source_mart(spark: SparkSession, root: str) -> DataFrame:
    """The source mart maintained from append streams of web traffic and the ad feeds."""
    from adlens.operators.marts import SOURCE_MART_COLUMNS

    return _stream(spark, root, "sources", SOURCE_MART_COLUMNS)


def streaming_event_mart(spark: SparkSession, root: str) -> DataFrame:
    """The event mart maintained from an append stream of web-analytics events."""
    return _stream(spark, root, "events", [
        "date_day", "key_name", "source", "medium", "source_medium", "event_name",
        "currency_code_final", "event_count", "event_value_final"])


def streaming_item_mart(spark: SparkSession, root: str) -> DataFrame:
    """The item mart maintained from an append stream of item funnel rows."""
    from adlens.operators.staging import ITEM_COUNTS

    return _stream(spark, root, "items", [
        "date_day", "key_name", "item_id", "currency_code_final", *ITEM_COUNTS,
        "item_revenue_final"])


def campaign_mart_incremental(spark: SparkSession, root: str, first_load: str = AS_OF_LOAD) -> DataFrame:
    """The stored campaign mart built up to ``first_load``, then advanced by merging every
    later load; equals the full campaign mart."""
    from adlens.plans.incremental import incremental_mart

    store = incremental_mart(spark, root, scratch_path(spark, "incremental-campaigns"))
    store.advance(first_load)
    store.advance()
    return store.read()


def refresh_marts(spark: SparkSession, root: str, first_load: str = AS_OF_LOAD) -> DataFrame:
    """Brings the four marts, stored as of ``first_load``, up to date by recomputing only the days
    whose feeds, rates or domains changed; returns their rows and how many days changed."""
    from adlens.plans.build import MARTS
    from adlens.plans.incremental import changed_days, incremental_mart

    counts, shared = [], {}
    for mart in MARTS:
        table = incremental_mart(spark, root, scratch_path(spark, f"refreshed-{mart}"), mart)
        table.advance(first_load, shared)
        before, touched = table.days.read(), table.advance(shared=shared)
        rows = table.read().agg(F.lit(mart).alias("mart"), F.count("*").alias("rows"))
        changed = changed_days(before, table.read(), "date_day", touched).count() if touched else 0
        counts.append(rows.withColumn("changed_days", F.lit(changed).cast("bigint")))
    return reduce(DataFrame.unionByName, counts)


# -- added reports -------------------------------------------------------------------------
def source_metrics_total(spark: SparkSession, root: str) -> DataFrame:
    """All source-mart sums and ratios over the whole mart, in one row."""
    return MET.mart_metrics(_p(spark, root).source_mart, "sources")


def event_metrics_total(spark: SparkSession, root: str) -> DataFrame:
    """Event-mart sums and average event value over the whole mart, in one row."""
    return MET.mart_metrics(_p(spark, root).event_mart, "events")


def item_metrics_total(spark: SparkSession, root: str) -> DataFrame:
    """Item-mart funnel sums and cart and purchase rates over the whole mart, in one row."""
    return MET.mart_metrics(_p(spark, root).item_mart, "items")


def metric_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Every metric of the four marts over the whole data, with its label, description and display."""
    return MET.scorecard(_p(spark, root).share_domain_map().marts())


def unusable_rate_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Rate rows with a NULL or zero quote, per currency."""
    return R.unusable_rate_quotes(_p(spark, root).feeds["fx_rates"])


def campaign_metrics_by_grain(spark: SparkSession, root: str, grains=GRAINS, monday_weeks: bool = False) -> DataFrame:
    """Campaign metrics per bucket of every calendar grain, with Sunday or Monday (ISO) weeks."""
    return R.metrics_by_grain(_p(spark, root).campaign_mart, grains, monday_weeks)


def source_mart_as_of_load(spark: SparkSession, root: str, load_id: str = AS_OF_LOAD) -> DataFrame:
    """The source mart as it stood after the given load."""
    return Pipeline(_p(spark, root).feeds.as_of_load(load_id)).source_mart


def campaign_mart_changes(spark: SparkSession, root: str, since: str = AS_OF_LOAD, until: str | None = None) -> DataFrame:
    """Campaign-days whose reported figures moved through loads after ``since``, up to ``until``."""
    feeds = _p(spark, root).feeds
    after = Pipeline(feeds.as_of_load(until) if until else feeds).campaign_mart
    return R.campaign_changes(Pipeline(feeds.as_of_load(since)).campaign_mart, after)


def feed_delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an account or property is missing from its feed."""
    feeds = _p(spark, root).feeds
    return R.delivery_gaps({
        t: (feeds[t], "property_id" if t.startswith("ga_") else "account_id", FACT_TABLES[t][0]) for t in FACT_TABLES})


def channel_funnel_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's way from spend and sessions to purchases and revenue, per month."""
    p = _p(spark, root).share_domain_map()
    return R.channel_funnel(p.source_mart, p.event_mart)


def rebuild_selected_marts(spark: SparkSession, root: str, select=("campaigns",), platforms=("google_ads", "meta_ads")) -> DataFrame:
    """Rebuilds only the selected marts from the chosen ad platforms; returns each stored mart's
    row count afterwards.

    Marts that are not stored yet are built first, from all platforms. The rebuild itself reads no
    raw table that the selection does not need.
    """
    from adlens.plans.build import MARTS, PLATFORMS, store_marts, stored_marts
    from adlens.sources.sinks import SCRATCH_DATABASE

    chosen = Config().with_platforms(**{name: name in platforms for name in PLATFORMS})
    folder = scratch_path(spark, "marts")
    stored = stored_marts(spark, root, folder, Config(), SCRATCH_DATABASE)
    stored |= store_marts(spark, root, folder, chosen, SCRATCH_DATABASE, tuple(select))
    counts = [stored[m].agg(F.lit(m).alias("mart"), F.lit(m in select).alias("rebuilt"), F.count("*").alias("rows")) for m in MARTS]
    return reduce(DataFrame.unionByName, counts)


def publish_staged_tables(spark: SparkSession, root: str, tenant: str = "default-client") -> DataFrame:
    """Stores the ten staged tables in the tenant's own database for staged tables, where other
    sessions can query them, and returns their row counts."""
    from adlens.sources.sinks import replace_table_at, tenant_database

    database = f"{tenant_database(tenant)}_sources"
    staged, folder = _p(spark, root).share_domain_map().staged_views(), scratch_path(spark, "staged")
    paths = {name: replace_table_at(df, folder, database, name)[1] for name, df in staged.items()}
    counts = [spark.read.parquet(path).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name, path in paths.items()]
    return reduce(DataFrame.unionByName, counts)


def campaign_name_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each campaign kept its name."""
    return C.name_history(_p(spark, root).union_platforms)


def campaign_match_failures(spark: SparkSession, root: str) -> DataFrame:
    """Ad spend without traffic in the campaign mart, and which key of the join differs."""
    p = _p(spark, root)
    return C.match_failures(p.ads_daily, p.traffic_by_campaign)
