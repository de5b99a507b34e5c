"""Each query with expected-result SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from adlens.plans import jobs
from adlens.plans.expected_sql import EXPECTED_SQL
from tests.sql_check import assert_same_rows

# Jobs that write and maintain stored tables; compared on the smallest tables.
MAINTENANCE = {
    "build_marts", "check_marts", "campaign_mart_incremental", "streaming_ads_daily",
    "streaming_campaign_mart", "streaming_source_mart", "streaming_event_mart", "streaming_item_mart",
}


@pytest.mark.parametrize("name", sorted(set(EXPECTED_SQL) - MAINTENANCE))
def test_matches_expected_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, EXPECTED_SQL[name])


@pytest.mark.parametrize("name", sorted(MAINTENANCE))
def test_maintained_tables_match_expected_sql(spark, sf0001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf0001), sf0001, EXPECTED_SQL[name])


@pytest.mark.parametrize("name", ["stage_traffic", "registered_domains", "ads_daily", "campaign_mart",
                                  "source_mart", "event_mart", "item_mart", "meta_events",
                                  "raw_feed_validation", "restated_report_rows", "traffic_latest_load",
                                  "campaign_mart_unconverted", "mart_spend_reconciliation"])
def test_matches_expected_sql_on_odd_rows(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table set")
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, EXPECTED_SQL[name])
