"""Scans of the raw feeds.

Each raw table is one Parquet dataset under a root folder (``<root>/<table>.parquet``), read
with its declared schema so a drifting file fails loudly instead of changing types downstream.
``Feeds`` bundles the tables of one tenant, lazily, so a job only scans what it uses and a
disabled platform is never read.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.schemas import RAW_SCHEMAS

# Tables that carry the loader's ``_dlt_load_id`` and can be cut at a load.
LOADED_TABLES = (
    "gads_campaigns",
    "meta_campaigns",
    "sklik_campaigns",
    "glami_categories",
    "ga_sources",
    "ga_events",
    "ga_items",
)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Full scan of one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(root, table))


def load_value(col: str | Column = "_dlt_load_id") -> Column:
    """Numeric value of a load id (epoch seconds with a fraction, stored as text)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast("decimal(24,9)")


class Feeds:
    """The raw tables of one tenant, read on first use.

    ``overrides`` replaces a table with a DataFrame derived from it (for example the latest
    delivery of each traffic report row); ``max_load`` keeps only rows delivered up to and
    including a load id, comparing ids by numeric value. ``only`` names the tables that may be
    read, so that a job which needs few of them never depends on the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        overrides: Mapping[str, DataFrame] | None = None,
        max_load: str | None = None,
        only: Collection[str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})
        self._max_load = max_load
        self._only = only
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            if table in self._overrides:
                df = self._overrides[table]
            elif self.root is None or (self._only is not None and table not in self._only):
                raise KeyError(f"no source for raw table {table!r}")
            else:
                df = read_raw(self.spark, self.root, table)
            if self._max_load is not None and table in LOADED_TABLES:
                cut = F.lit(self._max_load).try_cast("decimal(24,9)")
                df = df.where(load_value() <= cut)
            self._cache[table] = df
        return self._cache[table]

    def replace(self, **tables: DataFrame) -> Feeds:
        merged = {**self._overrides, **tables}
        return Feeds(self.spark, self.root, merged, self._max_load, self._only)

    def as_of_load(self, max_load: str) -> Feeds:
        return Feeds(self.spark, self.root, self._overrides, max_load, self._only)
