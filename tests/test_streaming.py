"""Continuously maintained marts end equal to the batch marts, and replays do not double count."""

import os
import shutil
import tempfile

import pytest

from adlens.plans import jobs
from adlens.plans.incremental import IncrementalTable, incremental_mart, latest_traffic
from adlens.plans.pipeline import pipeline
from tests.rows import day, raw_frame, write_root


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streaming_campaign_mart_equals_batch(spark, sf0001):
    _same(jobs.streaming_campaign_mart(spark, sf0001), jobs.campaign_mart(spark, sf0001))


def test_streaming_event_mart_equals_batch(spark, sf0001):
    _same(jobs.streaming_event_mart(spark, sf0001), jobs.event_mart(spark, sf0001))


def test_incremental_campaign_mart_equals_full_build(spark, sf0001):
    store = incremental_mart(spark, sf0001, tempfile.mkdtemp(prefix="adlens-inc-"))
    store.advance(jobs.AS_OF_LOAD)
    _same(store.read(), jobs.campaign_mart_as_of_load(spark, sf0001))
    assert store.advance() is not None
    assert store.advance() is None
    _same(store.read(), jobs.campaign_mart(spark, sf0001))


class _Stops(IncrementalTable):
    """Raises where a run would record its version, as if the job were killed there."""

    stops = False

    def _record(self, version, days, target):
        if self.stops:
            raise RuntimeError("stopped")
        super()._record(version, days, target)


def test_latest_traffic_resumes_after_a_stop(spark, sf0001):
    table = latest_traffic(spark, sf0001, tempfile.mkdtemp(prefix="adlens-latest-"), _Stops)
    table.advance(jobs.AS_OF_LOAD)
    table.stops = True
    with pytest.raises(RuntimeError):
        table.advance()
    table.stops = False
    table.advance()
    _same(table.read(), jobs.traffic_latest_load(spark, sf0001))


def item(n, load, market="CZ", viewed=1):
    return {"date": day(n), "property_id": "p", "item_id": "i", "config_group": market, "currency_code": "EUR",
            "items_viewed": viewed, "item_revenue": 10.0, "_dlt_load_id": load}


def test_changed_domain_rules_touch_their_days(spark):
    visit = lambda n, source: {"_dlt_id": f"{n}{source}", "date": day(n), "property_id": "p", "session_source": source, "session_medium": "referral",
                               "session_source_medium": f"{source} / referral", "event_name": "view", "event_count": 1, "_dlt_load_id": "1.5"}
    events = [{k: v for k, v in visit(n, s).items() if k != "_dlt_id"} for n, s in ((1, "a.com"), (2, "b.shop.co.uk"))]
    root = write_root(spark, {"ga_events": events, "suffix_rules": [{"rule": "com"}, {"rule": "uk"}]})
    table = incremental_mart(spark, root, tempfile.mkdtemp(prefix="adlens-rules-"), "events")
    table.advance()
    raw_frame(spark, "suffix_rules", [{"rule": "co.uk"}]).write.mode("append").parquet(f"{root}/suffix_rules.parquet")
    assert [r.day for r in table.advance().collect()] == [day(2)]
    _same(table.read(), pipeline(spark, root).event_mart)


def test_refreshed_marts_count_their_changed_days(spark):
    root = write_root(spark, {"ga_items": [item(1, "1.5"), item(1, "9.5"), item(2, "1.5"), item(4, "9.5")], "fx_rates": [{"date": day(1), "rates__eur": 0.04}]})
    rows = {r.mart: (r.rows, r.changed_days) for r in jobs.refresh_marts(spark, root, "5").collect()}
    assert rows == {"campaigns": (0, 0), "sources": (0, 0), "events": (0, 0), "items": (3, 2)}


def test_refreshed_marts_find_domains_once_per_state(spark, monkeypatch):
    import adlens.plans.pipeline as plans

    visit = lambda n, load: {"_dlt_id": f"{n}", "date": day(n), "property_id": "p", "session_source": "a.com", "session_medium": "referral",
                             "session_source_medium": "a.com / referral", "_dlt_load_id": load}
    root = write_root(spark, {"ga_sources": [visit(1, "1.5"), visit(2, "9.5")], "suffix_rules": [{"rule": "com"}],
                              "fx_rates": [{"date": day(1), "rates__eur": 0.04}]})
    built, domain_map = [], plans.domain_map
    monkeypatch.setattr(plans, "domain_map", lambda *a, **k: built.append(1) or domain_map(*a, **k))
    rows = {r.mart: (r.rows, r.changed_days) for r in jobs.refresh_marts(spark, root, "5").collect()}
    assert rows == {"campaigns": (0, 0), "sources": (2, 1), "events": (0, 0), "items": (0, 0)}
    assert len(built) == 4  # traffic and events, before and after the later load
