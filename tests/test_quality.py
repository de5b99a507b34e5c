"""Mart checks count planted faults and pass on clean rows; raw validation tags each rule."""

import datetime as dt

from adlens.operators.quality import check_marts, null_violations, quarantine_meta_values, quarantine_rows, raw_feed_validation
from tests.rows import raw_frame

D = dt.date(2024, 1, 8)


def test_check_marts_counts_planted_faults(spark):
    campaigns = spark.createDataFrame(
        [(D, "CZ", "1"), (D, "CZ", "1"), (D, None, "2"), (None, "CZ", "3"), (None, None, "4"), (None, None, "4")],
        "date_day date, key_name string, campaign_id string")
    items = spark.createDataFrame([(D, "CZ", "a"), (D, "CZ", "b")], "date_day date, key_name string, item_id string")
    res = {(r.mart, r.check, r.columns): r.failures for r in check_marts({"campaigns": campaigns, "items": items}).collect()}
    assert res[("campaigns", "not_null", "date_day")] == 3
    assert res[("campaigns", "not_null", "key_name")] == 3
    assert res[("campaigns", "unique_combination", "date_day,key_name,campaign_id")] == 2
    assert res[("items", "unique_combination", "date_day,key_name,item_id")] == 0
    assert res[("items", "not_null", "item_id")] == 0


def test_null_violations_lists_every_column(spark):
    items = spark.createDataFrame([(D, None, None)], "date_day date, key_name string, item_id string")
    rows = {(r.mart, r.column_name): r.null_rows for r in null_violations({"items": items}).collect()}
    assert rows == {("items", "date_day"): 0, ("items", "key_name"): 1, ("items", "item_id"): 1}


def test_raw_feed_validation_rules(spark):
    rows = [
        {"date": D, "config_group": "cz", "currency_code": "CZK", "items_viewed": 1, "_dlt_load_id": "1"},
        {"date": None, "config_group": "  ", "currency_code": "jpy", "items_viewed": -1, "_dlt_load_id": "1"},
        {"date": D, "config_group": None, "currency_code": None, "item_revenue": -2.5, "_dlt_load_id": "1"},
    ]
    got = {(r.table_name, r.rule): r.failing_rows
           for r in raw_feed_validation(quarantine_rows({"ga_items": raw_frame(spark, "ga_items", rows)})).collect()}
    assert got == {("ga_items", "missing_date"): 1, ("ga_items", "missing_market"): 2,
                   ("ga_items", "unsupported_currency"): 2, ("ga_items", "negative_measure"): 2}


def test_quarantine_meta_values(spark):
    # Made-up action rows with deliberately malformed value text.
    actions = raw_frame(spark, "meta_actions", [
        {"_dlt_parent_id": "a", "action_type": "purchase", "value": v} for v in ("5", "5.0", "", "NaN", "n/a", None, "-1.25")
    ])
    values = raw_frame(spark, "meta_action_values", [
        {"_dlt_parent_id": "a", "action_type": "purchase", "value": v} for v in ("1,234.50", "12.3456789012", " 7")
    ])
    def key(row):
        return (row[0], row[1] is None, row[1] or "")

    got = sorted(((r.table_name, r.value) for r in quarantine_meta_values(actions, values).collect()), key=key)
    assert got == sorted([("actions", ""), ("actions", "NaN"), ("actions", "n/a"), ("actions", None),
                          ("action_values", "1,234.50"), ("action_values", " 7")], key=key)


def test_identifiers_are_not_measures(spark):
    rows = [{"date": D, "account_id": "a", "id": -5, "config_group": "cz", "currency_code": "CZK",
             "impressions": 1, "_dlt_load_id": "1"}]
    got = raw_feed_validation(quarantine_rows({"gads_campaigns": raw_frame(spark, "gads_campaigns", rows)})).collect()
    assert got == []
