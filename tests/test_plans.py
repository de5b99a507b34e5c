"""Physical plans: lookups are broadcast, filters reach the scan, no Python or cartesian steps."""

from adlens.plans import jobs
from adlens.plans.pipeline import pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rates_and_domains_are_broadcast(spark, sf001):
    plan = _plan(pipeline(spark, sf001).campaign_mart)
    assert plan.count("BroadcastExchange") >= 2
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(pipeline(spark, sf001).spend_by_channel)
    assert "ReadSchema" in plan
    assert "category_name" not in plan and "_dlt_load_id" not in plan


def test_traffic_scan_reads_only_used_columns(spark, sf001):
    plan = _plan(pipeline(spark, sf001).traffic_by_channel)
    assert "_dlt_id" not in plan and "property_id" not in plan


def test_funnel_filter_reaches_parquet(spark, sf001):
    plan = _plan(jobs.stage_meta_actions(spark, sf001))
    assert "PushedFilters: [In(action_type" in plan


def test_no_python_in_any_mart(spark, sf001):
    p = pipeline(spark, sf001)
    for df in (p.source_mart, p.event_mart, p.item_mart, jobs.rolling_7day_roas(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_disabled_platforms_are_never_scanned(spark, sf001):
    from adlens.config import Config

    plan = _plan(pipeline(spark, sf001, Config().with_platforms(meta_ads=False, glami=False)).ads_daily)
    assert "gads_campaigns" in plan and "sklik_campaigns" in plan
    assert "meta_campaigns" not in plan and "glami_categories" not in plan


def test_domains_parse_each_distinct_source_once(spark, sf001):
    plan = _plan(jobs.registered_domains(spark, sf001))
    assert plan.count("FileScan parquet") == 3  # ga_sources, ga_events, suffix_rules
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "session_source" in line]
    assert scans and all("regexp_replace" not in line for line in scans)
