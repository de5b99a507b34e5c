"""Registrable domains and cleaned channel keys on hand-picked hosts."""

import pytest
from pyspark.sql import functions as F

from adlens.operators.domains import clean_channel_columns, registered_domains

RULES = ["com", "cz", "uk", "co.uk", "ck", "*.ck", "!www.ck", "jp", "*.kawasaki.jp",
         "!city.kawasaki.jp", "příklad.cz", "android"]

CASES = {
    "l.facebook.com": "facebook.com",
    "WWW.Seznam.CZ": "Seznam.CZ",
    "blog.example.co.uk": "example.co.uk",
    "co.uk": None,
    "google": None,
    "(direct)": None,
    "10.0.0.1": None,
    "host.notatld": None,
    "a.b.ck": "a.b.ck",
    "b.ck": None,
    "www.ck": "www.ck",
    "x.y.kawasaki.jp": "x.y.kawasaki.jp",
    "city.kawasaki.jp": "city.kawasaki.jp",
    "obchod.příklad.cz": "obchod.příklad.cz",
    "cz.mailer.android": "mailer.android",
    "": None,
    "   padded.com  ": "padded.com",
    "https://user:pw@www.shop.cz:8080/path?q=1#f": "shop.cz",
    "trailing.host.cz.": "host.cz",
    "double..dot.cz": None,
    "shop.cz..": None,
}


@pytest.fixture(scope="module")
def domains(spark):
    sources = spark.createDataFrame([(s,) for s in CASES] + [(None,), ("l.facebook.com",)], "source string")
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    return {r.source: r.registered_domain for r in registered_domains(sources, rules).collect()}


@pytest.mark.parametrize("host,expected", list(CASES.items()))
def test_registered_domain(domains, host, expected):
    assert domains[host] == expected


def test_one_row_per_distinct_source(domains):
    assert None not in domains and len(domains) == len(CASES)


def test_clean_channels(spark):
    rows = [
        ("l.facebook.com", "facebook.com", "cpc", "l.facebook.com / cpc"),
        ("l.facebook.com", "facebook.com", "referral", "l.facebook.com / referral"),
        ("search.seznam.cz", "seznam.cz", "CPC", "x"),
        ("google", None, "cpc", "google / cpc"),
        ("l.facebook.com", "facebook.com", None, "raw"),
        (None, None, "cpc", None),
    ]
    df = spark.createDataFrame(rows, "source string, registered_domain string, medium string, source_medium string")
    cols = clean_channel_columns(F.col("registered_domain"))
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in cols.items()]).collect()]
    assert got == [
        ("facebook", "facebook / cpc"),
        ("facebook.com", "facebook.com / referral"),
        ("seznam", "seznam / CPC"),
        ("google", "google / cpc"),
        ("facebook.com", "raw"),
        (None, None),
    ]


def test_with_registered_domain_keeps_every_row(spark):
    from adlens.operators.domains import with_registered_domain

    df = spark.createDataFrame([("l.facebook.com", 1), ("l.facebook.com", 2), (None, 3), ("co.uk", 4)],
                               "referrer string, n int")
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    got = sorted((tuple(r) for r in with_registered_domain(df, "referrer", rules).collect()), key=lambda r: r[1])
    assert got == [("l.facebook.com", 1, "facebook.com"), ("l.facebook.com", 2, "facebook.com"),
                   (None, 3, None), ("co.uk", 4, None)]


def test_hot_sources_past_the_broadcast_limit(spark):
    from adlens.session import join_lookup

    # Made-up traffic: one source and NULL hold a third of the rows each.
    rows = spark.range(9000).selectExpr("id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('s', id) END AS source")
    lookup = spark.range(9000).selectExpr("concat('s', id) AS source", "id AS n").union(spark.createDataFrame([("hot", -1)], "source string, n long"))
    joined = join_lookup(rows, lookup, "source", limit=10)
    expected = {i: -1 if i % 3 == 0 else i if i % 3 == 1 else None for i in range(9000)}
    assert {r.id: r.n for r in joined.collect()} == expected
    tasks = joined.where("source = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert tasks == rows.where("source = 'hot'").select(F.spark_partition_id()).distinct().count() > 1
    assert join_lookup(rows.limit(0), lookup, "source", limit=10).count() == 0


def test_cleaned_channels_do_not_depend_on_the_broadcast_limit(spark, sf0001):
    from adlens.config import Config
    from adlens.plans.pipeline import pipeline

    wide, narrow = (pipeline(spark, sf0001, Config(broadcast_row_limit=n)).stage_traffic for n in (1_000_000, 3))
    assert wide.exceptAll(narrow).isEmpty() and narrow.exceptAll(wide).isEmpty()
