"""Stored tables: tenants, changed columns, partial builds, and streams over folders and old files."""

import os
import tempfile
import time

import pytest

from adlens.config import Config
from adlens.operators.currency import cross_rates
from adlens.operators.domains import host_of
from adlens.functions.numbers import is_plain_number, parse_number_2dp
from adlens.plans import jobs
from adlens.operators.quality import DataQualityError
from adlens.plans.build import MARTS, build_marts, needs
from adlens.plans.pipeline import pipeline
from adlens.sources.sinks import replace_table, tenant_database


def test_tenants_never_share_a_database():
    assert tenant_database("my-client") == "my_client_ads"
    for name in ("my_client", "My-client", "a--b", "", "a b"):
        with pytest.raises(ValueError):
            tenant_database(name)


def test_a_replaced_table_gets_new_columns(spark):
    root = tempfile.mkdtemp(prefix="adlens-replace-")
    name = replace_table(spark.sql("SELECT 1 AS a"), root, "replaced", "t")
    replace_table(spark.sql("SELECT 2 AS a, 'x' AS b"), root, "replaced", "t")
    assert [tuple(r) for r in spark.table(name).collect()] == [(2, "x")]


def test_a_partial_build_reads_only_its_feeds(spark, sf0001):
    raw = tempfile.mkdtemp(prefix="adlens-items-")
    for table in ("ga_items", "fx_rates"):
        os.symlink(os.path.join(sf0001, f"{table}.parquet"), os.path.join(raw, f"{table}.parquet"))
    counts = build_marts(spark, raw, tempfile.mkdtemp(), Config(tenant="items-only"), ("items",)).collect()
    assert [r.mart for r in counts] == ["items"] and counts[0].rows > 0


def linked(source, tables):
    """A raw folder that holds only some of the tables."""
    raw = tempfile.mkdtemp(prefix="adlens-some-")
    for table in tables:
        os.symlink(os.path.join(source, f"{table}.parquet"), os.path.join(raw, f"{table}.parquet"))
    return raw


def test_disabled_platforms_need_no_tables(spark, sf0001):
    raw = linked(sf0001, ("gads_campaigns", "ga_sources", "ga_events", "ga_items", "fx_rates", "suffix_rules"))
    config = Config(tenant="one-platform").with_platforms(meta_ads=False, sklik=False, glami=False)
    counts = {r.mart: r.rows for r in build_marts(spark, raw, tempfile.mkdtemp(), config).collect()}
    assert counts["campaigns"] == pipeline(spark, sf0001, config).campaign_mart.count() > 0
    none = config.with_platforms(google_ads=False)
    raw = linked(sf0001, ("ga_sources", "ga_events", "ga_items", "fx_rates", "suffix_rules"))
    later = {r.mart: r.rows for r in build_marts(spark, raw, tempfile.mkdtemp(), none).collect()}
    assert later == counts | {"campaigns": 0}


def test_needs_of_a_selection():
    both = Config().with_platforms(sklik=False, glami=False)
    assert needs(both, ("items",)) == (["ga_items", "fx_rates"], ["stage_items"])
    assert "sklik_campaigns" not in needs(both)[0] and "meta_actions" in needs(both)[0]
    assert "fx_rates" not in needs(Config(reporting_currency=None))[0]


def test_a_stopped_replacement_leaves_the_old_rows(spark):
    root = tempfile.mkdtemp(prefix="adlens-replace-")
    name = replace_table(spark.sql("SELECT 1 AS a"), root, "replaced", "kept")
    with pytest.raises(Exception):
        replace_table(spark.sql("SELECT raise_error('stopped') AS b"), root, "replaced", "kept")
    assert [r.asDict() for r in spark.table(name).collect()] == [{"a": 1}]
    reader = spark.table(name)
    replace_table(spark.sql("SELECT 2 AS b"), root, "replaced", "kept")
    assert reader.first().a == 1 and spark.table(name).columns == ["b"]


def test_checks_use_the_stored_marts(spark, sf0001):
    jobs.build_marts(spark, sf0001)
    folders = lambda: {m: spark.table(f"scratch_marts.{m}").inputFiles() for m in MARTS}
    before = folders()
    assert jobs.check_marts(spark, sf0001).count() == 16
    assert folders() == before
    with pytest.raises(DataQualityError):
        jobs.check_marts(spark, sf0001, fail_on_failures=True)
    assert spark.table("scratch_marts.mart_checks").count() == 16


def test_odd_values(spark):
    text = spark.createDataFrame([("5\n",), ("9" * 40,), ("1.005",)], "v string")
    got = text.select(is_plain_number("v").alias("plain"), parse_number_2dp("v").alias("n")).collect()
    assert [tuple(r) for r in got] == [(False, None), (True, 1e40), (True, 1.01)]
    assert spark.createDataFrame([("a.com/x\ny",)], "s string").select(host_of("s").alias("h")).first().h == "a.com"
    quotes = "date date, rates__eur double, rates__usd double, rates__huf double, rates__gbp double, rates__pln double"
    assert cross_rates(spark.createDataFrame([(None, 2e9, 1.0, 1.0, 1.0, 1.0)], quotes)).first().eur_to_usd is None


def test_only_selected_marts_are_rebuilt(spark, sf0001):
    before = {r.mart: r.rows for r in jobs.build_marts(spark, sf0001).collect()}
    rows = {r.mart: (r.rebuilt, r.rows) for r in jobs.rebuild_selected_marts(spark, sf0001).collect()}
    assert rows["campaigns"][0] and 0 < rows["campaigns"][1] < before["campaigns"]
    assert {m: rows[m] for m in ("sources", "events", "items")} == {m: (False, before[m]) for m in ("sources", "events", "items")}


def test_staged_tables_serve_other_sessions(spark, sf0001):
    rows = {r.table_name: r.rows for r in jobs.publish_staged_tables(spark, sf0001, "some-tests").collect()}
    assert len(rows) == 10
    other = spark.newSession()
    assert other.table("some_tests_ads_sources.stage_items").count() == rows["stage_items"] == jobs.stage_items(spark, sf0001).count()
