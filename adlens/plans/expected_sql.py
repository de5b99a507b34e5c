"""Independent DuckDB SQL for the queries whose result can be stated exactly.

Each constant computes one named query over the raw tables registered as views under their
own names. The SQL is written from the query definitions, not from the Spark code: registrable
domains, for example, match each host against each rule by suffix instead of exploding label
runs, and pair rates use integer arithmetic. Tests run both and compare. DuckDB specifics:
``||`` (not ``concat``) keeps NULL, decimals are widened before multiplying, and doubles are
cast through their shortest text before rounding.
"""

from __future__ import annotations


def _money(x: str, scale: int = 2, p: int = 18) -> str:
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL({p},{scale}))"


_STAGING = {
    "stage_google_ads": f"""
  SELECT "date" AS date_day, account_id, CAST(id AS VARCHAR) AS campaign_id,
    currency_code AS system_currency, upper(config_group) AS key_name,
    upper(system_name) AS system_name, lower(source_medium) AS source_medium,
    name AS campaign_name, upper(status) AS campaign_status,
    CAST(coalesce(impressions, 0) AS BIGINT) AS impressions,
    CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
    {_money('coalesce(conversions, 0.0)', 6, 22)} AS conversions,
    {_money('coalesce(conversions_value, 0.0)', 6, 22)} AS conversion_value,
    CAST(round(CAST(coalesce(cost_micros, 0) AS DECIMAL(24,0)) * CAST(0.000001 AS DECIMAL(7,6)), 2) AS DECIMAL(18,2)) AS cost
  FROM gads_campaigns""",
    "stage_meta_ads": f"""
  SELECT date_start AS date_day, account_id, campaign_id, account_currency AS system_currency,
    upper(config_group) AS key_name, upper(system_name) AS system_name,
    lower(source_medium) AS source_medium, campaign_name, 'UNKNOWN' AS campaign_status,
    CAST(coalesce(impressions, 0) AS BIGINT) AS impressions,
    CAST(coalesce(inline_link_clicks, 0) AS BIGINT) AS clicks,
    CAST(0 AS DECIMAL(22,6)) AS conversions, CAST(0 AS DECIMAL(22,6)) AS conversion_value,
    {_money('coalesce(spend, 0.0)')} AS cost, _dlt_id AS row_id
  FROM meta_campaigns""",
    "stage_sklik": f"""
  SELECT "date" AS date_day, account_id, CAST(id AS VARCHAR) AS campaign_id,
    currency_code AS system_currency, upper(config_group) AS key_name,
    upper(system_name) AS system_name, lower(source_medium) AS source_medium,
    name AS campaign_name, upper(status) AS campaign_status,
    CAST(coalesce(impressions, 0) AS BIGINT) AS impressions,
    CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
    {_money('coalesce(conversions, 0.0)', 6, 22)} AS conversions,
    {_money('coalesce(conversion_value, 0.0)', 6, 22)} AS conversion_value,
    CAST(CAST(coalesce(total_money, 0) AS DECIMAL(24,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS cost
  FROM sklik_campaigns""",
    "stage_glami": f"""
  SELECT "date" AS date_day, account_id,
    CASE WHEN currency_code = 'CZK' THEN 'glami.cz_cpc' WHEN currency_code = 'EUR' THEN 'glami.sk_cpc'
         WHEN currency_code = 'HUF' THEN 'glami.hu_cpc' ELSE 'glami.unknown_cpc' END AS campaign_id,
    currency_code AS system_currency, upper(config_group) AS key_name,
    upper(system_name) AS system_name, lower(source_medium) AS source_medium,
    'glami' AS campaign_name, 'unknown' AS campaign_status, CAST(0 AS BIGINT) AS impressions,
    CAST(coalesce(exit_clicks, 0) AS BIGINT) AS clicks,
    CAST(coalesce(orders, 0) AS DECIMAL(22,6)) AS conversions,
    {_money('coalesce(gmv, 0.0)', 6, 22)} AS conversion_value,
    {_money('coalesce(costs, 0.0)')} AS cost
  FROM glami_categories""",
    "stage_meta_actions": """
  SELECT _dlt_parent_id AS parent_row_id, action_type AS event_name,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+([.][0-9]+)?')
         THEN CAST(round(CAST(value AS DECIMAL(38,12)), 2) AS DOUBLE) END AS event_count
  FROM meta_actions
  WHERE action_type IN ('view_content', 'add_to_cart', 'initiate_checkout', 'purchase')""",
    "stage_meta_action_values": """
  SELECT _dlt_parent_id AS parent_row_id, action_type AS event_name,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+([.][0-9]+)?')
         THEN CAST(round(CAST(value AS DECIMAL(38,12)), 2) AS DOUBLE) END AS event_value
  FROM meta_action_values
  WHERE action_type IN ('view_content', 'add_to_cart', 'initiate_checkout', 'purchase')""",
    "meta_events": """
  SELECT c.parent_row_id, c.event_name, c.event_count, v.event_value
  FROM stage_meta_actions c LEFT JOIN stage_meta_action_values v
    ON c.parent_row_id = v.parent_row_id AND c.event_name = v.event_name""",
}

_DOMAINS = r"""
  domain_sources AS (
    SELECT DISTINCT session_source AS source FROM ga_sources WHERE session_source IS NOT NULL
    UNION SELECT DISTINCT session_source FROM ga_events WHERE session_source IS NOT NULL),
  domain_hosts AS (
    SELECT source, host, lower(host) AS lh, len(string_split(host, '.')) AS n,
      host = '' OR list_contains(string_split(host, '.'), '') AS bad
    FROM (SELECT source,
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        source, '^\s+|\s+$', '', 'g'), '^[A-Za-z][A-Za-z0-9+.\-]*://', ''), '^[^/?#@]*@', ''),
        '[/?#:].*$', ''), '[.]$', '') AS host
      FROM domain_sources)),
  domain_rules AS (
    SELECT starts_with(r, '!') AS exc, CASE WHEN starts_with(r, '!') THEN substr(r, 2) ELSE r END AS pat
    FROM (SELECT lower(trim(rule)) AS r FROM suffix_rules WHERE rule IS NOT NULL)),
  domain_matches AS (
    SELECT h.source, r.exc, len(string_split(r.pat, '.')) AS nl
    FROM domain_hosts h JOIN domain_rules r ON NOT h.bad AND (
      (starts_with(r.pat, '*.') AND ends_with(h.lh, substr(r.pat, 2)))
      OR (NOT starts_with(r.pat, '*.') AND (h.lh = r.pat OR ends_with(h.lh, '.' || r.pat))))),
  domain_len AS (
    SELECT source, coalesce(max(CASE WHEN exc THEN nl - 1 END), max(CASE WHEN NOT exc THEN nl END)) AS s
    FROM domain_matches GROUP BY source),
  registered_domains AS (
    SELECT h.source,
      CASE WHEN NOT h.bad AND l.s < h.n
           THEN array_to_string(list_slice(string_split(h.host, '.'), h.n - l.s, h.n), '.') END
        AS registered_domain
    FROM domain_hosts h LEFT JOIN domain_len l ON h.source = l.source)"""


def _clean(alias: str) -> str:
    x = (f"CASE WHEN lower({alias}.medium) IN ('cpc', 'cpm') THEN split_part(d.registered_domain, '.', 1) "
         f"ELSE d.registered_domain END")
    return (f"coalesce({x}, {alias}.source) AS source_clean, "
            f"coalesce({x} || ' / ' || {alias}.medium, {alias}.source_medium) AS source_medium_clean")


_ANALYTICS = {
    "traffic_renamed": f"""
  SELECT "date" AS date_day, _dlt_id AS row_id, property_id, session_campaign_id AS campaign_id,
    upper(config_group) AS key_name, session_source AS source, session_medium AS medium,
    session_source_medium AS source_medium, currency_code AS analytics_currency,
    CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
    CAST(coalesce(engaged_sessions, 0) AS BIGINT) AS engaged_sessions,
    CAST(coalesce(total_users, 0) AS BIGINT) AS total_users,
    CAST(coalesce(new_users, 0) AS BIGINT) AS new_users,
    CAST(coalesce(ecommerce_purchases, 0) AS BIGINT) AS purchases,
    {_money('coalesce(purchase_revenue, 0.0)')} AS revenue
  FROM ga_sources""",
    "stage_traffic": f"""
  SELECT t.*, {_clean('t')} FROM traffic_renamed t
  LEFT JOIN registered_domains d ON t.source = d.source""",
    "events_renamed": f"""
  SELECT "date" AS date_day, property_id, session_campaign_id AS campaign_id,
    upper(config_group) AS key_name, session_source AS source, session_medium AS medium,
    session_source_medium AS source_medium, event_name, currency_code AS analytics_currency,
    event_count, {_money('event_value')} AS event_value
  FROM ga_events""",
    "stage_events": f"""
  SELECT e.*, {_clean('e')} FROM events_renamed e
  LEFT JOIN registered_domains d ON e.source = d.source""",
    "stage_items": f"""
  SELECT "date" AS date_day, property_id, item_id, upper(config_group) AS key_name,
    currency_code AS analytics_currency,
    CAST(coalesce(items_viewed, 0) AS BIGINT) AS items_viewed,
    CAST(coalesce(items_viewed_in_list, 0) AS BIGINT) AS items_viewed_in_list,
    CAST(coalesce(items_added_to_cart, 0) AS BIGINT) AS items_added_to_cart,
    CAST(coalesce(items_checked_out, 0) AS BIGINT) AS items_checked_out,
    CAST(coalesce(items_purchased, 0) AS BIGINT) AS items_purchased,
    {_money('coalesce(item_revenue, 0.0)')} AS item_revenue
  FROM ga_items""",
}

_PAIRS = [
    ("czk", "usd"), ("czk", "eur"), ("czk", "huf"), ("czk", "pln"), ("czk", "gbp"),
    ("usd", "czk"), ("eur", "czk"), ("huf", "czk"), ("pln", "czk"), ("gbp", "czk"),
    ("usd", "eur"), ("eur", "usd"), ("usd", "huf"), ("huf", "usd"), ("eur", "huf"),
    ("huf", "eur"), ("pln", "eur"), ("eur", "pln"), ("gbp", "eur"), ("eur", "gbp"),
]


def _quote_units(c: str) -> str:
    """A quote in units of 1e-9 as an exact integer."""
    if c == "czk":
        return "CAST(1000000000 AS HUGEINT)"
    return f"CAST(CAST(CAST(CAST(rates__{c} AS VARCHAR) AS DECIMAL(18,9)) AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)"


def _pair(a: str, b: str) -> str:
    qa, qb = _quote_units(a), _quote_units(b)
    return (f"CASE WHEN {qa} > 0 AND {qb} IS NOT NULL THEN CAST(CAST((2 * {qb} * 100000 + {qa}) // (2 * {qa}) "
            f"AS DECIMAL(38,0)) * CAST(0.00001 AS DECIMAL(6,5)) AS DECIMAL(14,5)) END AS {a}_to_{b}")


_CROSS_RATES = 'SELECT "date" AS date_day, ' + ", ".join(_pair(a, b) for a, b in _PAIRS) + " FROM fx_rates"


def _convert(amount: str, currency: str, out_scale: int = 7, to: str = "czk",
             sources=("czk", "eur", "huf", "usd")) -> str:
    parts = [f"WHEN upper({currency}) = '{to.upper()}' THEN CAST({amount} AS DECIMAL(38,{out_scale}))"]
    for c in sources:
        if c != to:
            parts.append(f"WHEN upper({currency}) = '{c.upper()}' THEN "
                         f"CAST(CAST({amount} AS DECIMAL(38,6)) * r.{c}_to_{to} AS DECIMAL(38,{out_scale}))")
    return "CASE " + " ".join(parts) + " END"


_UNION_PARTS = {
    "google_ads": "SELECT *, NULL::VARCHAR AS row_id FROM stage_google_ads",
    "meta_ads": "SELECT * FROM stage_meta_ads",
    "sklik": "SELECT *, NULL::VARCHAR AS row_id FROM stage_sklik",
    "glami": "SELECT *, NULL::VARCHAR AS row_id FROM stage_glami",
}
ALL_PLATFORMS = tuple(_UNION_PARTS)


def _union(platforms=ALL_PLATFORMS) -> str:
    return "\n  " + "\n  UNION ALL ".join(_UNION_PARTS[p] for p in platforms)

_AD_KEYS = "date_day, account_id, campaign_id, system_currency, key_name, system_name, source_medium, campaign_status"

_ADS_AGG = f"""
  SELECT {_AD_KEYS}, max(campaign_name) AS campaign_name,
    CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(conversions) AS DECIMAL(22,6)) AS conversions,
    CAST(sum(conversion_value) AS DECIMAL(22,6)) AS conversion_value,
    CAST(sum(cost) AS DECIMAL(18,2)) AS cost
  FROM union_platforms GROUP BY ALL"""


def _ads_daily(to="czk"):
    if to is None:
        return """
  SELECT a.date_day, a.account_id, a.campaign_id, a.system_currency, a.key_name, a.system_name,
    a.source_medium, a.campaign_name, a.campaign_status, a.impressions, a.clicks, a.conversions,
    a.conversion_value, a.cost, CAST(a.cost AS DECIMAL(38,7)) AS cost_final,
    CAST(a.conversion_value AS DECIMAL(38,11)) AS conversion_value_final,
    a.system_currency AS currency_code_final
  FROM ads_aggregated a"""
    return f"""
  SELECT a.date_day, a.account_id, a.campaign_id, a.system_currency, a.key_name, a.system_name,
    a.source_medium, a.campaign_name, a.campaign_status, a.impressions, a.clicks, a.conversions,
    a.conversion_value, a.cost,
    {_convert('a.cost', 'a.system_currency', 7, to)} AS cost_final,
    {_convert('a.conversion_value', 'a.system_currency', 11, to)} AS conversion_value_final,
    '{to.upper()}' AS currency_code_final
  FROM ads_aggregated a LEFT JOIN cross_rates r ON a.date_day = r.date_day"""


def _convert_rows(src: str, amount: str, out: str, to="czk") -> str:
    if to is None:
        return f"""
  SELECT s.*, CAST(s.{amount} AS DECIMAL(38,7)) AS {out}, s.analytics_currency AS currency_code_final
  FROM {src} s"""
    return f"""
  SELECT s.*, {_convert('s.' + amount, 's.analytics_currency', 7, to)} AS {out},
    '{to.upper()}' AS currency_code_final
  FROM {src} s LEFT JOIN cross_rates r ON s.date_day = r.date_day"""


_TRAFFIC_SUMS = """CAST(sum(sessions) AS BIGINT) AS sessions,
    CAST(sum(engaged_sessions) AS BIGINT) AS engaged_sessions,
    CAST(sum(total_users) AS BIGINT) AS total_users, CAST(sum(new_users) AS BIGINT) AS new_users,
    CAST(sum(purchases) AS BIGINT) AS purchases,
    CAST(sum(revenue_final) AS DECIMAL(38,7)) AS revenue_final"""


def _ctes(to="czk", platforms=ALL_PLATFORMS) -> dict[str, str]:
    ctes = dict(_STAGING)
    ctes["union_platforms"] = _union(platforms)
    ctes["ads_aggregated"] = _ADS_AGG
    ctes["cross_rates"] = _CROSS_RATES
    ctes["ads_daily"] = _ads_daily(to)
    ctes.update(_ANALYTICS)
    ctes["convert_traffic"] = _convert_rows("stage_traffic", "revenue", "revenue_final", to)
    ctes["convert_events"] = _convert_rows("stage_events", "event_value", "event_value_final", to)
    ctes["convert_items"] = _convert_rows("stage_items", "item_revenue", "item_revenue_final", to)
    ctes["traffic_by_campaign"] = f"""
  SELECT campaign_id, date_day, key_name, source_clean AS source, medium,
    source_medium_clean AS source_medium, currency_code_final, {_TRAFFIC_SUMS}
  FROM convert_traffic GROUP BY ALL"""
    ctes["traffic_by_channel"] = f"""
  SELECT date_day, key_name, source_clean AS source, medium, source_medium_clean AS source_medium,
    currency_code_final AS currency_code, {_TRAFFIC_SUMS}
  FROM convert_traffic GROUP BY ALL"""
    ccy = ", currency_code_final" if to is None else ""
    ctes["spend_by_channel"] = f"""
  SELECT date_day, key_name, source_medium{ccy}, CAST(sum(cost_final) AS DECIMAL(38,7)) AS ads_cost_final
  FROM ads_daily GROUP BY ALL"""
    ctes["campaign_mart"] = """
  SELECT a.*, coalesce(t.sessions, 0) AS sessions, coalesce(t.engaged_sessions, 0) AS engaged_sessions,
    coalesce(t.total_users, 0) AS total_users, coalesce(t.new_users, 0) AS new_users,
    coalesce(t.purchases, 0) AS purchases,
    coalesce(t.revenue_final, CAST(0 AS DECIMAL(38,7))) AS revenue_final
  FROM ads_daily a LEFT JOIN traffic_by_campaign t
    ON a.campaign_id = t.campaign_id AND a.source_medium = t.source_medium
   AND a.key_name = t.key_name AND a.date_day = t.date_day""" + (
        " AND a.currency_code_final = t.currency_code_final" if to is None else "")
    ctes["source_mart"] = """
  SELECT t.*, s.ads_cost_final FROM traffic_by_channel t LEFT JOIN spend_by_channel s
    ON t.date_day = s.date_day AND t.key_name = s.key_name AND t.source_medium = s.source_medium""" + (
        " AND t.currency_code = s.currency_code_final" if to is None else "")
    ctes["event_mart"] = """
  SELECT date_day, key_name, source_clean AS source, medium, source_medium_clean AS source_medium,
    event_name, currency_code_final, CAST(sum(event_count) AS BIGINT) AS event_count,
    CAST(sum(event_value_final) AS DECIMAL(38,7)) AS event_value_final
  FROM convert_events GROUP BY ALL"""
    ctes["item_mart"] = """
  SELECT date_day, key_name, item_id, currency_code_final,
    CAST(sum(items_viewed) AS BIGINT) AS items_viewed,
    CAST(sum(items_viewed_in_list) AS BIGINT) AS items_viewed_in_list,
    CAST(sum(items_added_to_cart) AS BIGINT) AS items_added_to_cart,
    CAST(sum(items_checked_out) AS BIGINT) AS items_checked_out,
    CAST(sum(items_purchased) AS BIGINT) AS items_purchased,
    CAST(sum(item_revenue_final) AS DECIMAL(38,7)) AS item_revenue_final
  FROM convert_items GROUP BY ALL"""
    return ctes


def _with(final: str, to="czk", domains=True, platforms=ALL_PLATFORMS, shadows=None) -> str:
    """All model CTEs then ``final``. ``shadows`` replaces raw tables by CTEs of the same name
    (reading the real table as ``main.<table>``)."""
    ctes = dict(shadows or {})
    ctes.update(_ctes(to, platforms))
    body = ",\n".join(f"  {name} AS ({sql}\n  )" for name, sql in ctes.items())
    domain_sql = _DOMAINS.strip() + ",\n" if domains else ""
    if shadows:
        head = "WITH " + ",\n".join(f"  {n} AS ({q})" for n, q in shadows.items()) + ",\n" + domain_sql
        body = ",\n".join(f"  {name} AS ({sql}\n  )" for name, sql in _ctes(to, platforms).items())
        return head + body + "\n" + final
    return "WITH " + domain_sql + body + "\n" + final


def _ratio(num: str, den: str, scale: str = "") -> str:
    return f"CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN {scale}CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


_MONTH = "CAST(date_trunc('month', date_day) AS DATE)"
_WEEK = "CAST(date_day - CAST(dayofweek(date_day) AS INTEGER) AS DATE)"

EXPECTED_SQL: dict[str, str] = {
    "stage_google_ads": _with("SELECT * FROM stage_google_ads", domains=False),
    "stage_meta_ads": _with("SELECT * FROM stage_meta_ads", domains=False),
    "stage_sklik": _with("SELECT * FROM stage_sklik", domains=False),
    "stage_glami": _with("SELECT * FROM stage_glami", domains=False),
    "stage_meta_actions": _with("SELECT * FROM stage_meta_actions", domains=False),
    "stage_meta_action_values": _with("SELECT * FROM stage_meta_action_values", domains=False),
    "meta_events": _with("SELECT * FROM meta_events", domains=False),
    "stage_traffic": _with("SELECT * FROM stage_traffic"),
    "stage_events": _with("SELECT * FROM stage_events"),
    "stage_items": _with("SELECT * FROM stage_items"),
    "cross_rates": _CROSS_RATES,
    "registered_domains": "WITH " + _DOMAINS.strip() + "\nSELECT * FROM registered_domains",
    "channel_map": "WITH " + _DOMAINS.strip() + """,
  keys AS (
    SELECT DISTINCT session_source AS source, session_medium AS medium,
      session_source_medium AS source_medium FROM ga_sources
    UNION SELECT DISTINCT session_source, session_medium, session_source_medium FROM ga_events)
SELECT k.source, k.medium, k.source_medium, """ + _clean("k") + """
FROM keys k LEFT JOIN registered_domains d ON k.source = d.source""",
    "union_platforms": _with("SELECT * FROM union_platforms", domains=False),
    "ads_daily": _with("SELECT * FROM ads_daily"),
    "convert_traffic": _with("""SELECT date_day, row_id, key_name, campaign_id, source_medium_clean,
  analytics_currency, revenue, revenue_final, currency_code_final FROM convert_traffic"""),
    "convert_events": _with("""SELECT date_day, key_name, event_name, source_medium_clean,
  analytics_currency, event_count, event_value, event_value_final, currency_code_final FROM convert_events"""),
    "convert_items": _with("""SELECT date_day, key_name, item_id, analytics_currency, item_revenue,
  item_revenue_final, currency_code_final FROM convert_items"""),
    "traffic_by_campaign": _with("SELECT * FROM traffic_by_campaign"),
    "traffic_by_channel": _with("SELECT * FROM traffic_by_channel"),
    "spend_by_channel": _with("SELECT * FROM spend_by_channel"),
    "campaign_mart": _with("SELECT * FROM campaign_mart"),
    "source_mart": _with("SELECT * FROM source_mart"),
    "event_mart": _with("SELECT * FROM event_mart"),
    "item_mart": _with("SELECT * FROM item_mart"),
    "campaign_mart_eur": _with("SELECT * FROM campaign_mart", to="eur"),
    "campaign_roas_by_month": _with(f"""
SELECT {_MONTH} AS month, key_name, campaign_id,
  CAST(sum(cost_final) AS DECIMAL(38,7)) AS total_cost_final,
  CAST(sum(revenue_final) AS DECIMAL(38,7)) AS total_revenue_final,
  {_ratio('sum(revenue_final)', 'sum(cost_final)')} AS roas
FROM campaign_mart GROUP BY ALL"""),
    "rate_day_duplicates": """
SELECT "date" AS date_day, count(*) AS rate_rows FROM fx_rates GROUP BY 1 HAVING count(*) >= 2""",
    "duplicate_keys": _with("""
SELECT date_day, key_name, campaign_id, count(*) AS rows FROM campaign_mart
GROUP BY ALL HAVING count(*) > 1"""),
    "campaign_spend_week_over_week": _with(f"""
, weekly AS (SELECT campaign_id, key_name, {_WEEK} AS week,
    CAST(sum(cost_final) AS DECIMAL(38,7)) AS cost_final_week FROM ads_daily GROUP BY ALL)
SELECT w.campaign_id, w.key_name, w.week, w.cost_final_week, p.cost_final_week AS previous_week_cost,
  {_ratio('w.cost_final_week', 'p.cost_final_week')} - 1 AS change
FROM weekly w LEFT JOIN weekly p ON w.campaign_id = p.campaign_id
  AND w.key_name IS NOT DISTINCT FROM p.key_name AND p.week = w.week - 7""").replace(
        "\n, weekly", ",\n  weekly", 1),
}


def _sum(col: str, scale: int | None = None) -> str:
    return f"CAST(sum({col}) AS DECIMAL(38,{scale}))" if scale is not None else f"CAST(sum({col}) AS BIGINT)"


_CAMPAIGN_SUMS = {
    "total_impressions": _sum("impressions"), "total_clicks": _sum("clicks"),
    "total_conversions": _sum("conversions", 6), "total_cost_final": _sum("cost_final", 7),
    "total_conversion_value_final": _sum("conversion_value_final", 11),
    "total_sessions": _sum("sessions"), "total_engaged_sessions": _sum("engaged_sessions"),
    "total_users": _sum("total_users"), "total_new_users": _sum("new_users"),
    "total_purchases": _sum("purchases"), "total_revenue_final": _sum("revenue_final", 7),
}
_CAMPAIGN_RATIOS = {
    "cpm": ("total_cost_final", "total_impressions", "1000.0 * "),
    "cpc": ("total_cost_final", "total_clicks", ""), "ctr": ("total_clicks", "total_impressions", ""),
    "pno": ("total_cost_final", "total_revenue_final", ""), "roas": ("total_revenue_final", "total_cost_final", ""),
    "cpa": ("total_cost_final", "total_purchases", ""),
    "cpa_conversions": ("total_cost_final", "total_conversions", ""),
    "pno_conversion_value": ("total_cost_final", "total_conversion_value_final", ""),
    "roas_conversion_value": ("total_conversion_value_final", "total_cost_final", ""),
    "conversion_rate": ("total_conversions", "total_clicks", ""),
    "engagement_rate": ("total_engaged_sessions", "total_sessions", ""),
    "cps": ("total_cost_final", "total_sessions", ""), "cpse": ("total_cost_final", "total_engaged_sessions", ""),
}
_SOURCE_SUMS = {
    "total_sessions": _sum("sessions"), "total_engaged_sessions": _sum("engaged_sessions"),
    "total_users": _sum("total_users"), "total_new_users": _sum("new_users"),
    "total_purchases": _sum("purchases"), "total_revenue_final": _sum("revenue_final", 7),
    "total_ads_cost_final": _sum("ads_cost_final", 7),
}
_SOURCE_RATIOS = {
    "pno": ("total_ads_cost_final", "total_revenue_final", ""),
    "roas": ("total_revenue_final", "total_ads_cost_final", ""),
    "cpa": ("total_ads_cost_final", "total_purchases", ""), "cps": ("total_ads_cost_final", "total_sessions", ""),
    "cpse": ("total_ads_cost_final", "total_engaged_sessions", ""),
    "engagement_rate": ("total_engaged_sessions", "total_sessions", ""),
    "purchase_rate": ("total_purchases", "total_sessions", ""),
}
_EVENT_SUMS = {"total_event_count": _sum("event_count"), "total_event_value_final": _sum("event_value_final", 7)}
_EVENT_RATIOS = {"avg_event_value": ("total_event_value_final", "total_event_count", "")}
_ITEM_SUMS = {
    "total_items_viewed": _sum("items_viewed"), "total_items_viewed_in_list": _sum("items_viewed_in_list"),
    "total_items_added_to_cart": _sum("items_added_to_cart"),
    "total_items_checked_out": _sum("items_checked_out"), "total_items_purchased": _sum("items_purchased"),
    "total_item_revenue_final": _sum("item_revenue_final", 7),
}
_ITEM_RATIOS = {
    "cart_rate": ("total_items_added_to_cart", "total_items_viewed", ""),
    "purchase_rate": ("total_items_purchased", "total_items_added_to_cart", ""),
}


def _metrics(mart: str, keys: list[tuple[str, str]], sums: dict, ratios: dict, select=None,
             where: str = "", to="czk") -> str:
    """Sums per key in a CTE, then ratios of those sums over it."""
    wanted = list(select) if select else list(sums) + list(ratios)
    key_sql = ", ".join(f"{expr} AS {name}" for name, expr in keys)
    sum_sql = ", ".join(f"{expr} AS {name}" for name, expr in sums.items())
    group = " GROUP BY ALL" if keys else ""
    inner = f"SELECT {key_sql + ', ' if keys else ''}{sum_sql} FROM {mart} {where}{group}"
    outs = [name for name, _ in keys]
    for m in wanted:
        if m in sums:
            outs.append(m)
        else:
            num, den, scale = ratios[m]
            outs.append(f"{_ratio(num, den, scale)} AS {m}")
    return _with(f",\n  metric_sums AS ({inner})\nSELECT {', '.join(outs)} FROM metric_sums".replace(
        "\n,\n  metric_sums", ",\n  metric_sums", 1), to=to)


def _fix(sql: str) -> str:
    """Joins a trailing ``, name AS (...)`` CTE onto the WITH list built by ``_with``."""
    return sql.replace("\n,\n  ", ",\n  ")


_LOAD = "CAST(trim(_dlt_load_id) AS DECIMAL(24,9))"
_REPORT_KEY = ("\"date\", property_id, session_campaign_id, config_group, session_source, "
               "session_medium, session_source_medium, currency_code")
_AS_OF = "1719792000.000000"
_LATEST = f"""SELECT * FROM (SELECT *, max({_LOAD}) OVER (PARTITION BY {_REPORT_KEY}) AS __latest
    FROM main.ga_sources) WHERE {_LOAD} = __latest"""


def _as_of_shadows(load: str = _AS_OF) -> dict[str, str]:
    tables = ("gads_campaigns", "meta_campaigns", "sklik_campaigns", "glami_categories", "ga_sources")
    return {t: f"SELECT * FROM main.{t} WHERE {_LOAD} <= CAST('{load}' AS DECIMAL(24,9))" for t in tables}


_FACTS = {
    "gads_campaigns": ('"date"', "currency_code"), "meta_campaigns": ("date_start", "account_currency"),
    "sklik_campaigns": ('"date"', "currency_code"), "glami_categories": ('"date"', "currency_code"),
    "ga_sources": ('"date"', "currency_code"), "ga_events": ('"date"', "currency_code"),
    "ga_items": ('"date"', "currency_code"),
}
_MEASURES = {
    "gads_campaigns": ("impressions", "clicks", "conversions", "conversions_value", "cost_micros"),
    "meta_campaigns": ("impressions", "inline_link_clicks", "spend"),
    "sklik_campaigns": ("impressions", "clicks", "conversions", "conversion_value", "total_money"),
    "glami_categories": ("exit_clicks", "orders", "gmv", "costs"),
    "ga_sources": ("sessions", "engaged_sessions", "total_users", "new_users", "ecommerce_purchases",
                   "purchase_revenue"),
    "ga_events": ("event_count", "event_value"),
    "ga_items": ("items_viewed", "items_viewed_in_list", "items_added_to_cart", "items_checked_out",
                 "items_purchased", "item_revenue"),
}


def _validation() -> str:
    parts = []
    for t, (d, c) in _FACTS.items():
        neg = " OR ".join(f"coalesce({m} < 0, false)" for m in _MEASURES[t])
        rules = {
            "missing_date": f"{d} IS NULL",
            "missing_market": "config_group IS NULL OR regexp_full_match(config_group, '\\s*')",
            "unsupported_currency": f"upper({c}) IS NULL OR upper({c}) NOT IN ('CZK', 'EUR', 'HUF', 'USD')",
            "negative_measure": neg,
        }
        for rule, cond in rules.items():
            parts.append(f"SELECT '{t}' AS table_name, '{rule}' AS rule, count(*) AS failing_rows "
                         f"FROM {t} WHERE {cond} HAVING count(*) > 0")
    return "\nUNION ALL ".join(parts)


_MART_CHECKS = {
    "campaigns": ("campaign_mart", ("date_day", "key_name"), ("date_day", "key_name", "campaign_id")),
    "sources": ("source_mart", ("date_day", "key_name", "source_medium"), ("date_day", "key_name", "source_medium")),
    "events": ("event_mart", ("date_day", "key_name", "source_medium", "event_name"),
               ("date_day", "key_name", "source_medium", "event_name")),
    "items": ("item_mart", ("date_day", "key_name", "item_id"), ("date_day", "key_name", "item_id")),
}


def _checks(unique=True) -> str:
    parts = []
    for mart, (cte, not_null, key) in _MART_CHECKS.items():
        for c in not_null:
            if unique:
                parts.append(f"SELECT '{mart}' AS mart, 'not_null' AS \"check\", '{c}' AS columns, "
                             f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {cte}")
            else:
                parts.append(f"SELECT '{mart}' AS mart, '{c}' AS column_name, "
                             f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {cte}")
        if unique:
            parts.append(f"SELECT '{mart}', 'unique_combination', '{','.join(key)}', count(*) FROM "
                         f"(SELECT {', '.join(key)} FROM {cte} GROUP BY ALL HAVING count(*) > 1)")
    return "\nUNION ALL ".join(parts)


_CAMPAIGN_MART_SQL = _with("SELECT * FROM campaign_mart")
_SOURCE_MART_SQL = _with("SELECT * FROM source_mart")
_EVENT_MART_SQL = _with("SELECT * FROM event_mart")
_ITEM_MART_SQL = _with("SELECT * FROM item_mart")

EXPECTED_SQL.update({
    "campaign_mart_unconverted": _with("SELECT * FROM campaign_mart", to=None),
    "source_mart_unconverted": _with("SELECT * FROM source_mart", to=None),
    "campaign_mart_search_only": _with("SELECT * FROM campaign_mart", platforms=("google_ads", "sklik")),
    "campaign_mart_as_of_load": _with("SELECT * FROM campaign_mart", shadows=_as_of_shadows()),
    "campaign_mart_incremental": _CAMPAIGN_MART_SQL,
    "traffic_latest_load": _LATEST.replace("SELECT * FROM (SELECT *,", "SELECT * EXCLUDE (__latest) FROM (SELECT *,", 1),
    "source_mart_latest_load": _with("SELECT * FROM source_mart", shadows={"ga_sources": _LATEST.replace(
        "SELECT * FROM (", "SELECT * EXCLUDE (__latest) FROM (", 1)}),
    "streaming_ads_daily": _with("SELECT * FROM ads_daily"),
    "streaming_campaign_mart": _CAMPAIGN_MART_SQL,
    "streaming_source_mart": _SOURCE_MART_SQL,
    "streaming_event_mart": _EVENT_MART_SQL,
    "streaming_item_mart": _ITEM_MART_SQL,
    "campaign_metrics_total": _metrics("campaign_mart", [], _CAMPAIGN_SUMS, _CAMPAIGN_RATIOS),
    "source_metrics_total": _metrics("source_mart", [], _SOURCE_SUMS, _SOURCE_RATIOS),
    "event_metrics_total": _metrics("event_mart", [], _EVENT_SUMS, _EVENT_RATIOS),
    "item_metrics_total": _metrics("item_mart", [], _ITEM_SUMS, _ITEM_RATIOS),
    "campaign_metrics_by_week": _metrics(
        "campaign_mart", [("week", _WEEK), ("key_name", "key_name")], _CAMPAIGN_SUMS, _CAMPAIGN_RATIOS,
        ["total_impressions", "total_clicks", "total_cost_final", "total_sessions", "total_engaged_sessions",
         "total_revenue_final", "cpm", "cpc", "ctr", "roas", "pno", "engagement_rate"]),
    "source_metrics_by_month": _metrics(
        "source_mart", [("month", _MONTH), ("key_name", "key_name"), ("source_medium", "source_medium")],
        _SOURCE_SUMS, _SOURCE_RATIOS),
    "event_metrics_by_month": _metrics(
        "event_mart", [("month", _MONTH), ("key_name", "key_name"), ("event_name", "event_name")],
        _EVENT_SUMS, _EVENT_RATIOS),
    "item_metrics_by_month": _metrics(
        "item_mart", [("month", _MONTH), ("key_name", "key_name"), ("item_id", "item_id")],
        _ITEM_SUMS, _ITEM_RATIOS),
    "platform_metrics_by_day_of_week": _metrics(
        "campaign_mart", [("system_name", "system_name"), ("day_of_week_index", "dayofweek(date_day) + 1"),
                          ("day_of_week_name", "dayname(date_day)")],
        _CAMPAIGN_SUMS, _CAMPAIGN_RATIOS, ["total_cost_final", "total_clicks", "total_impressions", "cpc", "ctr"]),
    "channel_metrics_by_quarter": _metrics(
        "source_mart", [("year_num", "year(date_day)"), ("quarter_name", "'Q' || quarter(date_day)"),
                        ("source_medium", "source_medium")],
        _SOURCE_SUMS, _SOURCE_RATIOS,
        ["total_sessions", "total_purchases", "total_revenue_final", "total_ads_cost_final", "roas", "pno",
         "purchase_rate"]),
    "metric_summary_filtered": _metrics(
        "campaign_mart", [("month", _MONTH)], _CAMPAIGN_SUMS, _CAMPAIGN_RATIOS,
        ["total_cost_final", "total_clicks", "total_conversions", "total_conversion_value_final",
         "total_revenue_final", "cpc", "roas", "roas_conversion_value", "conversion_rate"],
        where="WHERE key_name = 'CZ' AND system_name = 'GOOGLE_ADS'"),
    "date_grains": _with(f"""
SELECT date_day, date_day AS day, {_WEEK} AS week, {_MONTH} AS month,
  CAST(date_trunc('quarter', date_day) AS DATE) AS quarter, CAST(date_trunc('year', date_day) AS DATE) AS year,
  dayofweek(date_day) + 1 AS day_of_week_index, dayname(date_day) AS day_of_week_name,
  day(date_day) AS day_of_month_num, dayofyear(date_day) AS day_of_year_num,
  CAST(strftime(date_day, '%U') AS INTEGER) AS week_num, month(date_day) AS month_num,
  monthname(date_day) AS month_name, quarter(date_day) AS quarter_num, 'Q' || quarter(date_day) AS quarter_name,
  year(date_day) AS year_num
FROM (SELECT DISTINCT date_day FROM campaign_mart WHERE date_day IS NOT NULL)"""),
    "top_campaigns_by_spend": _fix(_with(f"""
, totals AS (SELECT {_MONTH} AS month, key_name, campaign_id, {_sum('cost_final', 7)} AS total_cost_final
    FROM ads_daily GROUP BY ALL HAVING sum(cost_final) IS NOT NULL)
SELECT month, key_name, rank, campaign_id, total_cost_final FROM (
  SELECT *, row_number() OVER (PARTITION BY month, key_name ORDER BY total_cost_final DESC, campaign_id) AS rank
  FROM totals) WHERE rank <= 10""")),
    "top_items_by_revenue": _fix(_with(f"""
, totals AS (SELECT {_MONTH} AS month, key_name, item_id,
      {_sum('item_revenue_final', 7)} AS total_item_revenue_final, {_sum('items_purchased')} AS total_items_purchased
    FROM item_mart WHERE item_id IS NOT NULL GROUP BY ALL HAVING sum(item_revenue_final) IS NOT NULL)
SELECT month, key_name, rank, item_id, total_item_revenue_final, total_items_purchased FROM (
  SELECT *, row_number() OVER (PARTITION BY month, key_name ORDER BY total_item_revenue_final DESC, item_id) AS rank
  FROM totals) WHERE rank <= 20""")),
    "month_to_date_spend": _fix(_with(f"""
, daily AS (SELECT campaign_id, key_name, date_day, {_sum('cost_final', 7)} AS day_cost FROM ads_daily GROUP BY ALL)
SELECT d.campaign_id, d.key_name, d.date_day, d.day_cost,
  (SELECT CAST(sum(e.day_cost) AS DECIMAL(38,7)) FROM daily e WHERE e.campaign_id = d.campaign_id
     AND e.key_name IS NOT DISTINCT FROM d.key_name AND e.date_day <= d.date_day
     AND e.date_day >= CAST(date_trunc('month', d.date_day) AS DATE)) AS month_to_date_cost
FROM daily d""")),
    "rolling_7day_roas": _fix(_with(f"""
, daily AS (SELECT key_name, date_day, sum(cost_final) AS cost, sum(revenue_final) AS revenue
    FROM campaign_mart GROUP BY ALL),
  rolled AS (SELECT d.key_name, d.date_day, CAST(sum(e.cost) AS DECIMAL(38,7)) AS cost_7d,
      CAST(sum(e.revenue) AS DECIMAL(38,7)) AS revenue_7d
    FROM daily d JOIN daily e ON e.key_name IS NOT DISTINCT FROM d.key_name
      AND e.date_day BETWEEN d.date_day - 6 AND d.date_day GROUP BY ALL)
SELECT key_name, date_day, cost_7d, revenue_7d, {_ratio('revenue_7d', 'cost_7d')} AS roas_7d FROM rolled""")),
    "platform_spend_share_by_month": _fix(_with(f"""
, totals AS (SELECT {_MONTH} AS month, system_name, {_sum('cost_final', 7)} AS total_cost_final
    FROM ads_daily GROUP BY ALL),
  months AS (SELECT month, sum(total_cost_final) AS month_total FROM totals GROUP BY ALL)
SELECT t.month, t.system_name, t.total_cost_final, {_ratio('t.total_cost_final', 'm.month_total')} AS share
FROM totals t JOIN months m ON t.month = m.month""")),
    "currency_exposure_by_month": _with(f"""
SELECT {_MONTH} AS month, upper(system_currency) AS currency, count(*) AS rows, {_sum('cost', 2)} AS cost,
  {_sum('cost_final', 7)} AS cost_final, count(*) FILTER (WHERE cost_final IS NULL) AS unconverted_rows
FROM ads_daily GROUP BY ALL"""),
    "mart_spend_reconciliation": _fix(_with(f"""
, k AS (SELECT date_day, key_name FROM ads_daily UNION SELECT date_day, key_name FROM campaign_mart
        UNION SELECT date_day, key_name FROM source_mart),
  a AS (SELECT date_day, key_name, sum(cost_final) AS v FROM ads_daily GROUP BY ALL),
  c AS (SELECT date_day, key_name, sum(cost_final) AS v, sum(revenue_final) AS r FROM campaign_mart GROUP BY ALL),
  s AS (SELECT date_day, key_name, sum(ads_cost_final) AS v, sum(revenue_final) AS r FROM source_mart GROUP BY ALL)
SELECT k.date_day, k.key_name, CAST(a.v AS DECIMAL(38,7)) AS ads_cost, CAST(c.v AS DECIMAL(38,7)) AS campaign_cost,
  CAST(s.v AS DECIMAL(38,7)) AS source_cost, CAST(c.r AS DECIMAL(38,7)) AS campaign_revenue,
  CAST(s.r AS DECIMAL(38,7)) AS source_revenue
FROM k
LEFT JOIN a ON a.date_day IS NOT DISTINCT FROM k.date_day AND a.key_name IS NOT DISTINCT FROM k.key_name
LEFT JOIN c ON c.date_day IS NOT DISTINCT FROM k.date_day AND c.key_name IS NOT DISTINCT FROM k.key_name
LEFT JOIN s ON s.date_day IS NOT DISTINCT FROM k.date_day AND s.key_name IS NOT DISTINCT FROM k.key_name""")),
    "unattributed_spend": _with("""
SELECT * FROM spend_by_channel s WHERE NOT EXISTS (SELECT 1 FROM traffic_by_channel t
  WHERE t.date_day = s.date_day AND t.key_name = s.key_name AND t.source_medium = s.source_medium)"""),
    "unattributed_traffic": _with("""
SELECT campaign_id, date_day, key_name, source, medium, source_medium, sessions, purchases, revenue_final
FROM traffic_by_campaign t WHERE lower(medium) IN ('cpc', 'cpm') AND NOT EXISTS (SELECT 1 FROM ads_daily a
  WHERE a.campaign_id = t.campaign_id AND a.source_medium = t.source_medium AND a.key_name = t.key_name
    AND a.date_day = t.date_day)"""),
    "year_over_year_revenue": _with(f"""
SELECT key_name, month(date_day) AS month_num,
  CAST(sum(revenue_final) FILTER (WHERE year(date_day) = 2023) AS DECIMAL(38,7)) AS revenue_2023,
  CAST(sum(revenue_final) FILTER (WHERE year(date_day) = 2024) AS DECIMAL(38,7)) AS revenue_2024,
  {_ratio('sum(revenue_final) FILTER (WHERE year(date_day) = 2024)', 'sum(revenue_final) FILTER (WHERE year(date_day) = 2023)')} - 1 AS growth
FROM source_mart WHERE year(date_day) IN (2023, 2024) GROUP BY ALL"""),
    "campaign_name_conflicts": _with("""
SELECT date_day, key_name, campaign_id, count(DISTINCT campaign_name) AS distinct_names,
  max(campaign_name) AS greatest_name, min(campaign_name) AS least_name
FROM union_platforms GROUP BY ALL HAVING count(DISTINCT campaign_name) >= 2""", domains=False),
    "meta_action_funnel": _with("""
SELECT a.date_day, a.key_name, a.campaign_id, a.system_currency,
  sum(e.event_count) FILTER (WHERE e.event_name = 'view_content') AS view_content,
  sum(e.event_count) FILTER (WHERE e.event_name = 'add_to_cart') AS add_to_cart,
  sum(e.event_count) FILTER (WHERE e.event_name = 'initiate_checkout') AS initiate_checkout,
  sum(e.event_count) FILTER (WHERE e.event_name = 'purchase') AS purchase,
  sum(e.event_value) FILTER (WHERE e.event_name = 'purchase') AS purchase_value
FROM meta_events e JOIN stage_meta_ads a ON e.parent_row_id = a.row_id GROUP BY ALL""", domains=False),
    "rate_coverage_gaps": "WITH facts AS (" + "\nUNION ALL ".join(
        f"SELECT {d} AS date_day, upper({c}) AS currency FROM {t}" for t, (d, c) in _FACTS.items()) + """)
SELECT date_day, count(*) AS fact_rows, count(*) FILTER (WHERE currency IN ('EUR', 'HUF', 'USD')) AS foreign_rows
FROM facts WHERE date_day IS NOT NULL AND date_day NOT IN (SELECT "date" FROM fx_rates WHERE "date" IS NOT NULL)
GROUP BY ALL""",
    "unconverted_amounts": _fix(_with("""
, u AS (
    SELECT 'ads' AS feed, upper(system_currency) AS currency, cost AS amount FROM ads_daily
      WHERE cost IS NOT NULL AND cost_final IS NULL
    UNION ALL SELECT 'traffic', upper(analytics_currency), revenue FROM convert_traffic
      WHERE revenue IS NOT NULL AND revenue_final IS NULL
    UNION ALL SELECT 'events', upper(analytics_currency), event_value FROM convert_events
      WHERE event_value IS NOT NULL AND event_value_final IS NULL
    UNION ALL SELECT 'items', upper(analytics_currency), item_revenue FROM convert_items
      WHERE item_revenue IS NOT NULL AND item_revenue_final IS NULL)
SELECT feed, currency, CASE WHEN currency IN ('EUR', 'HUF', 'USD') THEN 'no_rate' ELSE 'unsupported_currency' END
  AS reason, count(*) AS rows, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM u GROUP BY ALL""")),
    "null_violations": _with(_checks(unique=False)),
    "check_marts": _with(_checks(unique=True)),
    "build_marts": _with("""
SELECT 'campaigns' AS mart, count(*) AS rows FROM campaign_mart
UNION ALL SELECT 'sources', count(*) FROM source_mart
UNION ALL SELECT 'events', count(*) FROM event_mart
UNION ALL SELECT 'items', count(*) FROM item_mart"""),
    "raw_feed_validation": _validation(),
    "quarantine_meta_values": """
SELECT 'actions' AS table_name, _dlt_parent_id AS parent_row_id, action_type, value FROM meta_actions
WHERE value IS NULL OR NOT regexp_full_match(value, '[+-]?[0-9]+([.][0-9]+)?')
UNION ALL
SELECT 'action_values', _dlt_parent_id, action_type, value FROM meta_action_values
WHERE value IS NULL OR NOT regexp_full_match(value, '[+-]?[0-9]+([.][0-9]+)?')""",
    "restated_report_rows": f"""
SELECT {_REPORT_KEY}, count(DISTINCT _dlt_load_id) AS loads, count(*) AS rows,
  arg_min(_dlt_load_id, {_LOAD}) AS first_load_id, arg_max(_dlt_load_id, {_LOAD}) AS last_load_id
FROM ga_sources GROUP BY ALL HAVING count(DISTINCT _dlt_load_id) >= 2""",
    "unusable_rate_quotes": "\nUNION ALL ".join(
        f"SELECT \"date\" AS date_day, '{c.upper()}' AS currency, rates__{c} AS quote FROM fx_rates "
        f"WHERE rates__{c} IS NULL OR rates__{c} = 0" for c in ("eur", "usd", "huf", "gbp", "pln")),
})
