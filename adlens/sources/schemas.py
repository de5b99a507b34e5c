"""Declared schemas of the raw feeds as a loader lands them, and of the common ad table."""

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _TYPES[dtype], True))
    return T.StructType(fields)


_TYPES = {
    "DATE": T.DateType(),
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
}

RAW_SCHEMAS: dict[str, T.StructType] = {
    "gads_campaigns": _schema(
        "date DATE, account_id STRING, id BIGINT, currency_code STRING, config_group STRING, "
        "system_name STRING, source_medium STRING, name STRING, status STRING, impressions BIGINT, "
        "clicks BIGINT, conversions DOUBLE, conversions_value DOUBLE, cost_micros BIGINT, "
        "_dlt_load_id STRING"
    ),
    "meta_campaigns": _schema(
        "_dlt_id STRING, date_start DATE, account_id STRING, campaign_id STRING, "
        "account_currency STRING, config_group STRING, system_name STRING, source_medium STRING, "
        "campaign_name STRING, impressions BIGINT, inline_link_clicks BIGINT, spend DOUBLE, "
        "_dlt_load_id STRING"
    ),
    "meta_actions": _schema("_dlt_parent_id STRING, action_type STRING, value STRING"),
    "meta_action_values": _schema("_dlt_parent_id STRING, action_type STRING, value STRING"),
    "sklik_campaigns": _schema(
        "date DATE, account_id STRING, id BIGINT, currency_code STRING, config_group STRING, "
        "system_name STRING, source_medium STRING, name STRING, status STRING, impressions BIGINT, "
        "clicks BIGINT, conversions DOUBLE, conversion_value DOUBLE, total_money BIGINT, "
        "_dlt_load_id STRING"
    ),
    "glami_categories": _schema(
        "date DATE, account_id STRING, currency_code STRING, config_group STRING, "
        "system_name STRING, source_medium STRING, category_name STRING, exit_clicks BIGINT, "
        "orders BIGINT, gmv DOUBLE, costs DOUBLE, _dlt_load_id STRING"
    ),
    "ga_sources": _schema(
        "_dlt_id STRING, date DATE, property_id STRING, session_campaign_id STRING, "
        "config_group STRING, session_source STRING, session_medium STRING, "
        "session_source_medium STRING, currency_code STRING, sessions BIGINT, "
        "engaged_sessions BIGINT, total_users BIGINT, new_users BIGINT, "
        "ecommerce_purchases BIGINT, purchase_revenue DOUBLE, _dlt_load_id STRING"
    ),
    "ga_events": _schema(
        "date DATE, property_id STRING, session_campaign_id STRING, config_group STRING, "
        "session_source STRING, session_medium STRING, session_source_medium STRING, "
        "event_name STRING, currency_code STRING, event_count BIGINT, event_value DOUBLE, "
        "_dlt_load_id STRING"
    ),
    "ga_items": _schema(
        "date DATE, property_id STRING, item_id STRING, config_group STRING, currency_code STRING, "
        "items_viewed BIGINT, items_viewed_in_list BIGINT, items_added_to_cart BIGINT, "
        "items_checked_out BIGINT, items_purchased BIGINT, item_revenue DOUBLE, "
        "_dlt_load_id STRING"
    ),
    "fx_rates": _schema(
        "date DATE, base STRING, rates__eur DOUBLE, rates__usd DOUBLE, rates__huf DOUBLE, "
        "rates__gbp DOUBLE, rates__pln DOUBLE"
    ),
    "suffix_rules": _schema("rule STRING"),
}

# The ad tables each platform delivers, in the order they are stacked.
AD_FEEDS = ("gads_campaigns", "meta_campaigns", "sklik_campaigns", "glami_categories")

# Fact tables with their date and currency columns, used by validation and rate coverage.
FACT_TABLES = {
    "gads_campaigns": ("date", "currency_code"),
    "meta_campaigns": ("date_start", "account_currency"),
    "sklik_campaigns": ("date", "currency_code"),
    "glami_categories": ("date", "currency_code"),
    "ga_sources": ("date", "currency_code"),
    "ga_events": ("date", "currency_code"),
    "ga_items": ("date", "currency_code"),
}

MONEY = T.DecimalType(18, 2)
FRACTION = T.DecimalType(22, 6)
RATE = T.DecimalType(14, 5)
QUOTE = T.DecimalType(18, 9)
CONVERTED = T.DecimalType(38, 7)
CONVERTED_FRACTION = T.DecimalType(38, 11)

# The schema every ad platform is normalised to, in output order; the social platform adds
# its loader row id as ``row_id``.
COMMON_AD_SCHEMA = T.StructType(
    [
        T.StructField("date_day", T.DateType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("system_currency", T.StringType()),
        T.StructField("key_name", T.StringType()),
        T.StructField("system_name", T.StringType()),
        T.StructField("source_medium", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("campaign_status", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", FRACTION),
        T.StructField("conversion_value", FRACTION),
        T.StructField("cost", MONEY),
    ]
)
AD_COLUMNS = [f.name for f in COMMON_AD_SCHEMA.fields]
