"""A hand-worked example with literal expected marts, in CZK, for January 2024."""

from decimal import Decimal as D

import pytest

from adlens.plans import jobs
from tests.rows import day, write_root

RULES = [{"rule": r} for r in ("com", "cz", "uk", "co.uk")]
LOAD = "1704700000.000001"


def _gads(n, name, sm, impr, clicks, micros):
    return {"date": day(n), "account_id": "g-1", "id": 101, "currency_code": "CZK", "config_group": "cz",
            "system_name": "google_ads", "source_medium": sm, "name": name, "status": "ENABLED",
            "impressions": impr, "clicks": clicks, "cost_micros": micros, "_dlt_load_id": LOAD}


def _meta(row_id, n, impr, clicks, spend):
    return {"_dlt_id": row_id, "date_start": day(n), "account_id": "m-1", "campaign_id": "201",
            "account_currency": "EUR", "config_group": "sk", "system_name": "meta_ads",
            "source_medium": "facebook / cpc", "campaign_name": "Social", "impressions": impr,
            "inline_link_clicks": clicks, "spend": spend, "_dlt_load_id": LOAD}


def _traffic(row_id, n, group, campaign, source, medium, currency, sessions, revenue):
    return {"_dlt_id": row_id, "date": day(n), "property_id": "p-" + group, "session_campaign_id": campaign,
            "config_group": group, "session_source": source, "session_medium": medium,
            "session_source_medium": f"{source} / {medium}", "currency_code": currency,
            "sessions": sessions, "purchase_revenue": revenue, "_dlt_load_id": LOAD}


@pytest.fixture(scope="module")
def root(spark):
    return write_root(spark, {
        "fx_rates": [{"date": day(8), "base": "CZK", "rates__eur": 0.04, "rates__usd": 0.045,
                      "rates__huf": 15.5, "rates__gbp": 0.035, "rates__pln": 0.175}],
        "suffix_rules": RULES,
        "gads_campaigns": [
            _gads(8, "Brand", "Google / CPC", 1000, 50, 100005000),
            _gads(8, "Brand v2", "google / cpc", 500, None, 50005000),
        ],
        "meta_campaigns": [_meta("m1", 8, 2000, 40, 10.00), _meta("m2", 9, 100, 4, 2.00)],
        "sklik_campaigns": [{"date": day(8), "account_id": "s-1", "id": 301, "currency_code": "CZK",
                             "config_group": "cz", "system_name": "sklik", "source_medium": "seznam / cpc",
                             "name": "Search", "status": "active", "impressions": 300, "clicks": 10,
                             "total_money": 12345, "_dlt_load_id": LOAD}],
        "glami_categories": [
            {"date": day(8), "account_id": "gl-1", "currency_code": "HUF", "config_group": "hu",
             "system_name": "glami", "source_medium": "glami / cpc", "category_name": c,
             "exit_clicks": clicks, "costs": cost, "_dlt_load_id": LOAD}
            for c, clicks, cost in (("Shoes", 5, 400.0), ("Coats", 7, 600.0))
        ],
        "ga_sources": [
            _traffic("t1", 8, "cz", "101", "google", "cpc", "CZK", 40, 1200.0),
            _traffic("t2", 8, "sk", "201", "l.facebook.com", "cpc", "EUR", 20, 30.0),
            _traffic("t3", 8, "sk", "201", "m.facebook.com", "cpc", "EUR", 10, None),
            _traffic("t4", 9, "sk", "201", "facebook.com", "cpc", "EUR", 3, 20.0),
            _traffic("t5", 8, "cz", "301", "search.seznam.cz", "CPC", "CZK", 8, 500.0),
            _traffic("t6", 8, "cz", "(not set)", "blog.example.co.uk", "referral", "CZK", 5, 0.0),
        ],
    })


def test_pair_rates(spark, root):
    r = jobs.cross_rates(spark, root).first().asDict()
    assert r["eur_to_czk"] == D("25.00000")
    assert r["usd_to_czk"] == D("22.22222")
    assert r["huf_to_czk"] == D("0.06452")
    assert r["usd_to_huf"] == D("344.44444")
    assert r["huf_to_eur"] == D("0.00258")
    assert r["gbp_to_eur"] == D("1.14286")


def test_campaign_mart(spark, root):
    rows = {
        (r.date_day.day, r.key_name, r.campaign_id): r
        for r in jobs.campaign_mart(spark, root).collect()
    }
    assert set(rows) == {(8, "CZ", "101"), (8, "SK", "201"), (9, "SK", "201"), (8, "CZ", "301"),
                         (8, "HU", "glami.hu_cpc")}
    brand = rows[(8, "CZ", "101")]
    assert (brand.campaign_name, brand.impressions, brand.clicks) == ("Brand v2", 1500, 50)
    assert brand.cost == D("150.02") and brand.cost_final == D("150.02")
    assert (brand.sessions, brand.revenue_final) == (40, D("1200"))
    social = rows[(8, "SK", "201")]
    assert social.cost_final == D("250.00") and social.sessions == 30 and social.revenue_final == D("750")
    late = rows[(9, "SK", "201")]
    assert late.cost_final is None and late.sessions == 3 and late.revenue_final == 0
    search = rows[(8, "CZ", "301")]
    assert search.cost == D("123.45") and search.sessions == 0
    glami = rows[(8, "HU", "glami.hu_cpc")]
    assert (glami.campaign_name, glami.campaign_status, glami.clicks) == ("glami", "unknown", 12)
    assert glami.cost == D("1000.00") and glami.cost_final == D("64.52")


def test_source_mart(spark, root):
    rows = {(r.date_day.day, r.key_name, r.source_medium): r for r in jobs.source_mart(spark, root).collect()}
    assert set(rows) == {(8, "CZ", "google / cpc"), (8, "SK", "facebook / cpc"), (9, "SK", "facebook / cpc"),
                         (8, "CZ", "seznam / CPC"), (8, "CZ", "example.co.uk / referral")}
    assert rows[(8, "CZ", "google / cpc")].ads_cost_final == D("150.02")
    assert rows[(8, "SK", "facebook / cpc")].revenue_final == D("750")
    assert rows[(9, "SK", "facebook / cpc")].revenue_final is None
    assert rows[(9, "SK", "facebook / cpc")].ads_cost_final is None
    assert rows[(8, "CZ", "seznam / CPC")].ads_cost_final is None
    assert rows[(8, "CZ", "example.co.uk / referral")].sessions == 5


def test_totals_differ_by_design(spark, root):
    total = jobs.campaign_metrics_total(spark, root).first()
    assert total.total_cost_final == D("587.99")
    assert total.total_revenue_final == D("1950")
    assert total.roas == pytest.approx(1950 / 587.99)
    src = jobs.source_mart(spark, root).groupBy().sum("ads_cost_final", "revenue_final").first()
    assert src[0] == D("400.02") and src[1] == D("2450")


def test_search_only_keeps_search_rows(spark, root):
    rows = jobs.campaign_mart_search_only(spark, root).collect()
    assert sorted(r.campaign_id for r in rows) == ["101", "301"]


def test_unconverted_keeps_own_currency(spark, root):
    rows = {(r.date_day.day, r.campaign_id): r for r in jobs.campaign_mart_unconverted(spark, root).collect()}
    social = rows[(8, "201")]
    assert social.cost_final == D("10.00") and social.currency_code_final == "EUR"
    assert social.revenue_final == D("30")


def test_week_numbers(spark):
    from adlens.functions.dates import grain

    df = spark.createDataFrame([(day(6),), (day(7),)], "date_day date")
    got = df.select(grain("week_num"), grain("week"), grain("day_of_week_name")).collect()
    import datetime as dt

    assert [tuple(r) for r in got] == [(0, dt.date(2023, 12, 31), "Saturday"), (1, day(7), "Sunday")]
