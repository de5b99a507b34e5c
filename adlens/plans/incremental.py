"""Keeping stored tables current by merging what changed instead of rebuilding.

A table is stored by day, and a day's rows depend only on raw rows of that day, its exchange rates
and the domains of its traffic sources. Each run notes these inputs as one mark per feed, load and
day. The next run compares the marks with those it finds now and recomputes exactly the days that
differ: for new loads, for a lower load that lands after a higher one, for a load that was still
growing, for revised rates and for changed domain rules. Marks are stored with the version they
belong to and count only once that is recorded, so a run that stopped anywhere is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import Config
from adlens.operators.loads import latest_load
from adlens.plans.pipeline import MART_BUILDERS, MART_INPUTS, Pipeline
from adlens.session import checkpointed, join_lookup
from adlens.sources.daystore import DayStore, on_days
from adlens.sources.raw import Feeds, load_value
from adlens.sources.schemas import FACT_TABLES


def load_number(load_id: str | None) -> Column:
    return F.lit(load_id).try_cast("decimal(24,9)")


def summed(*values: str | Column) -> Column:
    """A sum of row hashes, which tells groups of rows apart in any order."""
    return F.sum(F.xxhash64(*values).cast("decimal(38,0)"))


class IncrementalTable:
    """A table stored by day at ``store`` and advanced from the raw tables under ``raw_root``.

    ``inputs`` are the loaded feeds it is built from by ``build``, which takes a ``Pipeline`` over
    the raw rows of some days. ``rates`` and ``domains`` say whether it also depends on the exchange
    rates and on the domains of traffic sources.
    """

    def __init__(self, spark: SparkSession, raw_root: str, store: str, day: str, inputs: tuple[str, ...],
                 build: Callable[[Pipeline], DataFrame], config: Config | None = None, rates: bool = False, domains: bool = False):
        self.spark, self.config, self.inputs, self.build = spark, config or Config(), inputs, build
        self.feeds = Feeds(spark, raw_root)
        self.rates, self.domains = rates and self.config.target is not None, domains
        self.days = DayStore(spark, store, day)

    def marks(self, p: Pipeline) -> DataFrame:
        """What each day's rows depend on: ``feed``, ``load`` (its number), ``day`` and ``mark``.

        Rows are counted per load, day and source first; loads are parsed, domains looked up and hashes
        summed only once for each of these.
        """
        feeds, parts = p.feeds, []
        for feed in self.inputs:
            traced = self.domains and feed in ("ga_sources", "ga_events")
            rows = feeds[feed].groupBy("_dlt_load_id", F.col(FACT_TABLES[feed][0]).alias("day"), *["session_source"] * traced).count()
            if traced:
                known = p.traffic_domains if feed == "ga_sources" else p.event_domains
                known = known.select(F.col("source").alias("session_source"), F.col("registered_domain").alias("domain"))
                rows = join_lookup(rows, known, "session_source", self.config.broadcast_row_limit)
            else:
                rows = rows.withColumn("domain", F.lit(None).cast("string"))
            mark = F.sum((F.xxhash64("domain").cast("decimal(20,0)") * F.col("count")).cast("decimal(38,0)"))
            rows = rows.groupBy(load_value().alias("load"), "day").agg(mark.alias("mark"))
            parts.append(rows.select(F.lit(feed).alias("feed"), "load", "day", "mark"))
        if self.rates:
            quotes = feeds["fx_rates"]
            quotes = quotes.groupBy(F.col("date").alias("day")).agg(summed(*quotes.columns).alias("mark"))
            parts.append(quotes.select(F.lit("fx_rates").alias("feed"), F.lit(None).cast("decimal(24,9)").alias("load"), "day", "mark"))
        return reduce(DataFrame.unionByName, parts)

    def merged_marks(self) -> DataFrame | None:
        """The marks of the last recorded run."""
        found = self.days.log().where("target IS NOT NULL").agg(F.max(F.struct("run", "version"))).first()[0]
        return found and self.spark.read.parquet(f"{self.days.root}/marks/version={found.version}")

    def last_load(self) -> str | None:
        """The highest load that any recorded run went up to."""
        return self.days.log().agg(F.max_by("target", load_value("target"))).first()[0]

    def latest_available_load(self) -> str | None:
        loads = reduce(DataFrame.unionByName, [self.feeds[t].select("_dlt_load_id") for t in self.inputs])
        return loads.agg(F.max_by("_dlt_load_id", load_value())).first()[0]

    def state(self, target: str, shared: dict) -> tuple[Pipeline, DataFrame]:
        """The feeds up to load ``target`` and their stored marks, found once for all tables with the same inputs."""
        key = (self.feeds.root, self.inputs, self.rates, self.domains, str(self.config), target)
        if key not in shared:
            p = Pipeline(self.feeds.as_of_load(target), self.config)
            shared[key] = p, checkpointed(self.marks(p), "marks")
        return shared[key]

    def advance(self, up_to_load: str | None = None, shared: dict | None = None) -> DataFrame | None:
        """Merges everything that changed among loads up to ``up_to_load`` (default: the latest
        available) or up to the highest earlier target, if that is higher.

        Tables that are advanced together may pass the same ``shared``, empty at first: those with the
        same inputs then find what changed, and the domains of traffic sources, only once.
        Returns the days that were recomputed (column ``day``), or None if nothing had changed.
        """
        wanted, last = up_to_load or self.latest_available_load(), self.last_load()
        if wanted is None and last is None:
            return None
        goes_back = self.spark.range(1).select(load_number(wanted) < load_number(last)).first()[0]
        target = last if goes_back else wanted
        p, now = self.state(target, {} if shared is None else shared)
        before = self.merged_marks()
        changed = now if before is None else now.exceptAll(before).unionByName(before.exceptAll(now))
        touched = checkpointed(changed.select("day").distinct(), "touched-days")
        if touched.isEmpty():
            return None
        if before is not None:
            p = p.over(**{t: on_days(p.feeds[t], FACT_TABLES[t][0], touched) for t in self.inputs})
        version = self.days.write(self.build(p))
        self.days.write(now.coalesce(1), "marks", version)
        self._record(version, touched, target)
        return touched

    def _record(self, version: str, days: DataFrame, target: str) -> None:
        self.days.record(version, days, target)

    def read(self) -> DataFrame:
        """The table as the last recorded run left it."""
        return self.days.read()


def incremental_mart(spark: SparkSession, raw_root: str, store: str, mart: str = "campaigns", config: Config | None = None,
                     kind: type[IncrementalTable] = IncrementalTable) -> IncrementalTable:
    """One of the four marts, stored at ``store`` and kept current from ``raw_root``."""
    return kind(spark, raw_root, store, "date_day", MART_INPUTS[mart], lambda p: getattr(p, MART_BUILDERS[mart]), config,
                rates=True, domains=mart != "items")


def latest_traffic(spark: SparkSession, raw_root: str, store: str, kind: type[IncrementalTable] = IncrementalTable) -> IncrementalTable:
    """Web-traffic report rows as of their latest delivery, stored at ``store`` and kept current.

    The report date is part of the report key, so the latest delivery is found within a day.
    """
    return kind(spark, raw_root, store, "date", ("ga_sources",), lambda p: latest_load(p.feeds["ga_sources"]))


def changed_days(before: DataFrame | None, after: DataFrame | None, day: str, among: DataFrame) -> DataFrame:
    """Those of the days ``among`` whose rows, repeated ones included, differ between two states."""
    parts = [
        on_days(rows, day, among).groupBy(F.col(day).alias("day")).agg(summed(*sorted(rows.columns)).alias("content"))
        for rows in (before, after) if rows is not None
    ]
    states = reduce(DataFrame.unionByName, parts).groupBy("day").agg(F.count("*").alias("states"), F.countDistinct("content").alias("contents"))
    return states.where((F.col("states") < 2) | (F.col("contents") > 1)).select("day")
