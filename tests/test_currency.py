"""Currency edge cases: case, unsupported currencies, missing and repeated rate days, bad quotes."""

import datetime as dt
from decimal import Decimal as D

from adlens.config import Config
from adlens.operators.currency import convert, cross_rates, rates_for
from adlens.plans import jobs
from adlens.sources.schemas import CONVERTED
from tests.rows import raw_frame, write_root

DAY = dt.date(2024, 1, 8)
NO_RATE_DAY = dt.date(2024, 1, 9)
TWO_RATES_DAY = dt.date(2024, 1, 10)


def _rates(spark):
    quote = {"base": "CZK", "rates__eur": 0.04, "rates__usd": 0.045, "rates__huf": 15.5,
             "rates__gbp": 0.035, "rates__pln": 0.175}
    return raw_frame(spark, "fx_rates", [
        {"date": DAY, **quote},
        {"date": TWO_RATES_DAY, **quote},
        {"date": TWO_RATES_DAY, **quote, "rates__eur": 0.05},
        {"date": dt.date(2024, 1, 11), **quote, "rates__usd": 0.0, "rates__huf": None},
    ])


def test_conversion_rules(spark):
    facts = spark.createDataFrame([
        (DAY, "eur", D("10.00")), (DAY, "JPY", D("10.00")), (DAY, None, D("10.00")),
        (NO_RATE_DAY, "CZK", D("7.00")), (NO_RATE_DAY, "EUR", D("7.00")), (DAY, "HUF", D("1000.00")),
    ], "date_day date, currency string, amount decimal(18,2)")
    rates = rates_for(_rates(spark), "czk", Config().convert_from)
    out = convert(facts, rates, {"amount": ("amount_final", CONVERTED)}, "currency", "czk",
                  Config().convert_from)
    got = {(r.date_day.day, r.currency): r.amount_final for r in out.collect()}
    assert got[(8, "eur")] == D("250.0000000")
    assert got[(8, "JPY")] is None and got[(8, None)] is None
    assert got[(9, "CZK")] == D("7.0000000")
    assert got[(9, "EUR")] is None
    assert got[(8, "HUF")] == D("64.5200000")
    assert {r.currency_code_final for r in out.collect()} == {"CZK"}


def test_a_day_with_two_rate_rows_doubles_its_facts(spark):
    facts = spark.createDataFrame([(TWO_RATES_DAY, "EUR", D("1.00"))], "date_day date, currency string, amount decimal(18,2)")
    rates = rates_for(_rates(spark), "czk", Config().convert_from)
    out = convert(facts, rates, {"amount": ("amount_final", CONVERTED)}, "currency", "czk", Config().convert_from)
    assert sorted(r.amount_final for r in out.collect()) == [D("20.0000000"), D("25.0000000")]


def test_zero_and_null_quotes_give_null_pairs(spark):
    rows = {r.date_day.day: r for r in cross_rates(_rates(spark)).collect()}
    bad = rows[11]
    assert bad.usd_to_czk is None and bad.huf_to_czk is None and bad.usd_to_eur is None
    assert bad.czk_to_usd == D("0.00000") and bad.eur_to_czk == D("25.00000")


def test_all_platforms_off(spark, sf0001):
    tables = {t: [r.asDict() for r in spark.read.parquet(f"{sf0001}/{t}.parquet").collect()]
              for t in ("ga_sources", "fx_rates", "suffix_rules")}
    root = write_root(spark, tables)
    from adlens.plans.pipeline import pipeline

    off = Config().with_platforms(google_ads=False, meta_ads=False, sklik=False, glami=False)
    p = pipeline(spark, root, off)
    assert p.campaign_mart.count() == 0
    assert p.campaign_mart.columns == jobs.campaign_mart(spark, sf0001).columns
    source = p.source_mart
    assert source.count() > 0 and source.where("ads_cost_final IS NOT NULL").count() == 0
