"""Reports against rows worked out by hand."""

from datetime import date, timedelta
from decimal import Decimal

from adlens.operators import reports as R
from adlens.plans import jobs

D = date(2024, 1, 1)


def test_delivery_gaps(spark):
    # Owner a misses days 1-2 and, with day 5 the feed's last one, days 4-5; b begins on day 5.
    rows = [("a", D), ("a", D), ("a", D + timedelta(3)), ("b", D + timedelta(5)), (None, None)]
    feed = spark.createDataFrame(rows, "owner string, date date")
    got = {tuple(r) for r in R.delivery_gaps({"f": (feed, "owner", "date")}).collect()}
    assert got == {("f", "a", D + timedelta(1), D + timedelta(2), 2, False), ("f", "a", D + timedelta(4), D + timedelta(5), 2, True)}


def test_campaign_changes(spark):
    schema = "date_day date, key_name string, campaign_id string, cost_final decimal(38,7), sessions bigint, revenue_final decimal(38,7)"
    same, later = (D, None, "same", Decimal(1), None, None), (D + timedelta(1), "CZ", "later", Decimal(1), 1, None)
    undated = (None, "CZ", "undated", Decimal(1), 1, None)
    before = spark.createDataFrame([same, undated, (D, "CZ", "moved", Decimal(2), 5, None)], schema)
    after = spark.createDataFrame([same, undated, later, (D, "CZ", "moved", Decimal(2), 6, Decimal(3)), (D, "CZ", "new", None, 1, None)], schema)
    got = {(r.campaign_id, r.change, r.sessions_before, r.sessions_after, r.revenue_after) for r in R.campaign_changes(before, after).collect()}
    assert got == {("moved", "changed", 5, 6, Decimal(3)), ("new", "added", None, 1, None)}
    assert R.campaign_changes(after, after).count() == 0


def test_channel_funnel(spark):
    sources = spark.createDataFrame(
        [(D, "CZ", "x / cpc", Decimal(2), 3, Decimal(4)), (D, None, None, None, 1, None)],
        "date_day date, key_name string, source_medium string, ads_cost_final decimal(38,7), sessions bigint, revenue_final decimal(38,7)")
    events = spark.createDataFrame(
        [(D, "CZ", "x / cpc", "view_item", 8), (D, "CZ", "x / cpc", "add_to_cart", 2), (D, "CZ", "x / cpc", "Purchase", 1), (D, "SK", "y", "purchase", 1)],
        "date_day date, key_name string, source_medium string, event_name string, event_count bigint")
    got = {(r.key_name, r.ads_cost, r.sessions, r.view_item, r.purchase, r.cart_rate, r.purchase_rate) for r in R.channel_funnel(sources, events).collect()}
    assert got == {("CZ", Decimal(2), 3, 8, None, 0.25, None), (None, None, 1, None, None, None, None), ("SK", None, None, None, 1, None, None)}


def test_metrics_by_grain_add_up(spark, sf0001):
    mart = jobs.campaign_mart(spark, sf0001)
    rows = R.metrics_by_grain(mart, monday_weeks=True).collect()
    total = jobs.campaign_metrics_total(spark, sf0001).first()
    by_grain = {}
    for r in rows:
        by_grain.setdefault(r.grain, []).append(r)
    assert len(by_grain) == 15
    for buckets in by_grain.values():
        assert sum(r.total_clicks for r in buckets) == total.total_clicks
        assert sum(r.total_cost_final or 0 for r in buckets) == total.total_cost_final
    assert all(date.fromisoformat(r.bucket).weekday() == 0 for r in by_grain["WEEK"])
    assert {int(r.bucket) for r in by_grain["WEEK_NUM"]} <= set(range(1, 54))


def test_scorecard_values_as_shown(spark):
    from adlens.operators.metrics import scorecard

    # Made-up events; 12345.675 and 1.005 lie just between two cents.
    events = spark.createDataFrame([(12000, Decimal("12345.675")), (345, None)], "event_count bigint, event_value_final decimal(38,7)")
    got = {r.metric: (r.mart, r.label, r.value, r.display) for r in scorecard({"events": events}).collect()}
    assert got == {
        "total_event_count": ("events", "Event Count", 12345.0, "12,345"),
        "total_event_value_final": ("events", "Event Value", 12345.675, "12,345.68"),
        "avg_event_value": ("events", "Avg Event Value", 12345.675 / 12345, "1.00"),
    }
    items = "items_viewed bigint, items_viewed_in_list bigint, items_added_to_cart bigint, items_checked_out bigint, items_purchased bigint, item_revenue_final decimal(38,7)"
    items = spark.createDataFrame([(80000, 0, 100, 0, None, Decimal("-1.005"))], items)
    got = {r.metric: r.display for r in scorecard({"items": items}).collect()}
    assert (got["cart_rate"], got["purchase_rate"], got["total_item_revenue_final"]) == ("0.13%", None, "-1.01")


def test_scorecard_holds_every_metric(spark, sf0001):
    rows = jobs.metric_scorecard(spark, sf0001).collect()
    assert len({(r.mart, r.metric) for r in rows}) == len(rows) == 49
    total = jobs.campaign_metrics_total(spark, sf0001).first().asDict()
    assert {r.metric: r.value for r in rows if r.mart == "campaigns"} == {k: None if v is None else float(v) for k, v in total.items()}
