"""End-to-end build: raw feeds of one tenant to the four stored marts.

``build_marts`` first works out which raw tables the selected marts and the enabled ad platforms
need, and reads no others. It stages these feeds, publishes their staged views,
materialises the two shared aggregates (ads per campaign-day and traffic per campaign-channel-day)
once in the shared checkpoint folder, writes each mart as a new version and switches its table,
then checks what was stored.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import Config
from adlens.operators.quality import MART_CHECKS, check_marts, duplicate_keys, enforce
from adlens.plans.pipeline import MART_BUILDERS, Pipeline
from adlens.sources.raw import Feeds
from adlens.sources.sinks import new_version, publish_views, replace_table_at, stored_from, tenant_database

MARTS = ("campaigns", "sources", "events", "items")

# What each ad platform brings: its raw tables and its staged views.
PLATFORMS = {
    "google_ads": (("gads_campaigns",), ("stage_google_ads",)),
    "meta_ads": (("meta_campaigns", "meta_actions", "meta_action_values"),
                 ("stage_meta_ads", "stage_meta_actions", "stage_meta_action_values", "meta_events")),
    "sklik": (("sklik_campaigns",), ("stage_sklik",)),
    "glami": (("glami_categories",), ("stage_glami",)),
}
# The same for web analytics, by mart; the first two marts also need the ad platforms.
ANALYTICS = {
    "campaigns": (("ga_sources", "suffix_rules"), ("stage_traffic",)),
    "sources": (("ga_sources", "suffix_rules"), ("stage_traffic",)),
    "events": (("ga_events", "suffix_rules"), ("stage_events",)),
    "items": (("ga_items",), ("stage_items",)),
}
AD_MARTS = {"campaigns", "sources"}


def needs(config: Config, select: Collection[str] = MARTS) -> tuple[list[str], list[str]]:
    """The raw tables and the staged views that the selected marts need under ``config``."""
    parts = [ANALYTICS[mart] for mart in MARTS if mart in select]
    if AD_MARTS & set(select):
        parts += [PLATFORMS[name] for name in PLATFORMS if getattr(config, f"{name}_enabled")]
    tables = dict.fromkeys(t for part in parts for t in part[0])
    if config.target is not None:
        tables["fx_rates"] = None
    return list(tables), list(dict.fromkeys(v for part in parts for v in part[1]))


def origin_of(raw_root: str, config: Config) -> str:
    """What a stored mart was built from: the folder of its raw tables and the settings."""
    return f"{config.raw_root(raw_root)} {config}"


def publish_mart(spark: SparkSession, name: str, df: DataFrame, output_root: str, database: str,
                 version: str | None = None, fail_on_check_failures: bool = False, origin: str = "") -> DataFrame:
    """Replaces the stored mart ``name`` with ``df``, built from ``origin``, and checks what was stored.

    The mart's not-NULL and unique-key checks run against the stored version and are written
    beside it as ``<name>_checks``; the repeated key combinations themselves go to
    ``<name>_duplicates``. Returns the stored version, read by its own (immutable) folder.
    """
    version = version or new_version()

    def store(table: str, rows: DataFrame) -> DataFrame:
        return spark.read.parquet(replace_table_at(rows, output_root, database, table, version, origin)[1])

    stored = store(name, df)
    checks = store(f"{name}_checks", check_marts({name: stored}))
    store(f"{name}_duplicates", duplicate_keys(stored, MART_CHECKS[name][1]))
    if fail_on_check_failures:
        enforce(checks)
    return stored


def store_marts(
    spark: SparkSession,
    raw_root: str,
    output_root: str,
    config: Config,
    database: str,
    select: tuple[str, ...] = MARTS,
) -> dict[str, DataFrame]:
    """Builds the selected marts and replaces their tables in ``database``.

    Returns the stored versions by name, with the results of their checks as ``mart_checks``.
    Marts that are not selected keep their tables, and feeds that only they need are not read.
    """
    tables, views = needs(config, select)
    p = Pipeline(Feeds(spark, config.raw_root(raw_root), only=tables), config)
    ads = bool(AD_MARTS & set(select))
    if ads and "events" in select:
        p.share_domain_map()
    publish_views({view: getattr(p, view) for view in views}, f"{config.tenant}_ads_sources")
    if ads:
        p.materialize("ads_daily", "traffic_by_campaign")
    version, origin = new_version(), origin_of(raw_root, config)

    def store(table: str, rows: DataFrame) -> DataFrame:
        return spark.read.parquet(replace_table_at(rows, output_root, database, table, version, origin)[1])

    stored = {name: store(name, getattr(p, MART_BUILDERS[name])) for name in MARTS if name in select}
    for name, mart in dict(stored).items():
        store(f"{name}_duplicates", duplicate_keys(mart, MART_CHECKS[name][1]))
    if "meta_events" in views:
        store("meta_events", p.meta_events)
    others = {m: spark.table(f"{database}.{m}") for m in MARTS if m not in stored and spark.catalog.tableExists(f"{database}.{m}")}
    checks = store("mart_checks", check_marts({m: (stored | others)[m] for m in MARTS if m in stored or m in others}))
    return stored | {"mart_checks": checks}


def stored_marts(spark: SparkSession, raw_root: str, output_root: str, config: Config, database: str) -> dict[str, DataFrame]:
    """The four marts of ``database`` as they are stored; only those that were never built from
    ``raw_root`` under ``config`` are built first."""
    origin = origin_of(raw_root, config)
    found = {m: stored_from(spark, database, m, origin) for m in MARTS}
    missing = tuple(m for m in MARTS if found[m] is None)
    if missing:
        found |= store_marts(spark, raw_root, output_root, config, database, missing)
    return {m: found[m] for m in MARTS}


def build_marts(
    spark: SparkSession,
    raw_root: str,
    output_root: str,
    config: Config | None = None,
    select: tuple[str, ...] = MARTS,
    fail_on_check_failures: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Builds and replaces the selected marts; returns ``mart, rows`` as stored.

    Tables go to the tenant's database unless another ``database`` is named. Check results go to
    the ``mart_checks`` table beside the marts. With ``fail_on_check_failures`` a failing check
    raises after the marts are written.
    """
    config = config or Config()
    stored = store_marts(spark, raw_root, output_root, config, database or tenant_database(config.tenant), select)
    checks = stored.pop("mart_checks")
    if fail_on_check_failures:
        enforce(checks)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows") for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def check_stored_marts(spark: SparkSession, config: Config | None = None) -> DataFrame:
    """The sixteen checks evaluated against the tenant's stored marts; nothing is rebuilt."""
    database = tenant_database((config or Config()).tenant)
    return check_marts({n: spark.table(f"{database}.{n}") for n in MARTS})
