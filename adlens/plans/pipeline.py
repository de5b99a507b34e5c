"""The model graph as lazy DataFrames.

``Pipeline`` builds every staged table, intermediate and mart of one tenant from its
``Feeds`` and ``Config``. Nothing runs until an action; each property is built once per
pipeline, so a job that asks for two marts shares their common subplans. Only two small
lookups run eagerly: the size checks behind the rate and domain-map broadcasts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from adlens.config import Config
from adlens.operators import marts as M
from adlens.operators import staging as S
from adlens.operators.ads import ads_daily
from adlens.operators.currency import rates_for
from adlens.operators.domains import clean_channels, domain_map
from adlens.session import checkpointed
from adlens.sources.raw import Feeds
from adlens.sources.schemas import AD_FEEDS

# The loaded feeds that each stored mart depends on, and the ``Pipeline`` property that builds it.
MART_INPUTS: dict[str, tuple[str, ...]] = {
    "ads_daily": AD_FEEDS,
    "campaigns": AD_FEEDS + ("ga_sources",),
    "sources": AD_FEEDS + ("ga_sources",),
    "events": ("ga_events",),
    "items": ("ga_items",),
}
MART_BUILDERS = {
    "ads_daily": "ads_daily",
    "campaigns": "campaign_mart",
    "sources": "source_mart",
    "events": "event_mart",
    "items": "item_mart",
}


class Pipeline:
    def __init__(self, feeds: Feeds, config: Config | None = None):
        self.feeds = feeds
        self.config = config or Config()
        self.spark = feeds.spark

    def over(self, **tables: DataFrame) -> Pipeline:
        """The same models over some rows of the given raw tables; domain maps already built serve them too."""
        part = Pipeline(self.feeds.replace(**tables), self.config)
        part.__dict__.update({k: self.__dict__[k] for k in ("traffic_domains", "event_domains") if k in self.__dict__})
        return part

    # -- staging -------------------------------------------------------------------------
    @cached_property
    def stage_google_ads(self) -> DataFrame:
        return S.stage_google_ads(self.feeds["gads_campaigns"])

    @cached_property
    def stage_meta_ads(self) -> DataFrame:
        return S.stage_meta_ads(self.feeds["meta_campaigns"])

    @cached_property
    def stage_sklik(self) -> DataFrame:
        return S.stage_sklik(self.feeds["sklik_campaigns"])

    @cached_property
    def stage_glami(self) -> DataFrame:
        return S.stage_glami(self.feeds["glami_categories"])

    @cached_property
    def stage_meta_actions(self) -> DataFrame:
        return S.stage_meta_actions(self.feeds["meta_actions"], self.config.funnel_actions)

    @cached_property
    def stage_meta_action_values(self) -> DataFrame:
        return S.stage_meta_action_values(self.feeds["meta_action_values"], self.config.funnel_actions)

    @cached_property
    def meta_events(self) -> DataFrame:
        return S.meta_events(self.stage_meta_actions, self.stage_meta_action_values)

    @cached_property
    def suffix_rules(self) -> DataFrame:
        return self.feeds["suffix_rules"]

    @cached_property
    def renamed_traffic(self) -> DataFrame:
        return S.rename_traffic(self.feeds["ga_sources"])

    @cached_property
    def renamed_events(self) -> DataFrame:
        return S.rename_events(self.feeds["ga_events"])

    @cached_property
    def traffic_domains(self) -> DataFrame:
        return domain_map(self.renamed_traffic, self.suffix_rules, broadcast_limit=self.config.broadcast_row_limit)

    @cached_property
    def event_domains(self) -> DataFrame:
        return domain_map(self.renamed_events, self.suffix_rules, broadcast_limit=self.config.broadcast_row_limit)

    def share_domain_map(self) -> Pipeline:
        """Builds one source -> domain map over traffic and events together (one distinct, one
        stored table) for jobs that stage both."""
        shared = domain_map([self.renamed_traffic, self.renamed_events], self.suffix_rules,
                            broadcast_limit=self.config.broadcast_row_limit)
        self.__dict__["traffic_domains"] = shared
        self.__dict__["event_domains"] = shared
        return self

    @cached_property
    def stage_traffic(self) -> DataFrame:
        return clean_channels(self.renamed_traffic, paid_media=self.config.paid_media,
                              mapping=self.traffic_domains, broadcast_limit=self.config.broadcast_row_limit)

    @cached_property
    def stage_events(self) -> DataFrame:
        return clean_channels(self.renamed_events, paid_media=self.config.paid_media,
                              mapping=self.event_domains, broadcast_limit=self.config.broadcast_row_limit)

    @cached_property
    def stage_items(self) -> DataFrame:
        return S.stage_items(self.feeds["ga_items"])

    # -- ads -----------------------------------------------------------------------------
    def enabled_ads(self) -> list[DataFrame]:
        c = self.config
        staged = []
        if c.google_ads_enabled:
            staged.append(self.stage_google_ads)
        if c.meta_ads_enabled:
            staged.append(self.stage_meta_ads)
        if c.sklik_enabled:
            staged.append(self.stage_sklik)
        if c.glami_enabled:
            staged.append(self.stage_glami)
        return staged

    @cached_property
    def union_platforms(self) -> DataFrame:
        return S.union_platforms(self.spark, self.enabled_ads())

    @cached_property
    def rates(self) -> DataFrame | None:
        if self.config.target is None:
            return None
        return rates_for(self.feeds["fx_rates"], self.config.target, self.config.convert_from,
                         self.config.broadcast_row_limit)

    @cached_property
    def ads_daily(self) -> DataFrame:
        return ads_daily(self.union_platforms, self.rates, self.config.target, self.config.convert_from)

    # -- analytics -----------------------------------------------------------------------
    def _convert(self, fn, df):
        return fn(df, self.rates, self.config.target, self.config.convert_from)

    @cached_property
    def convert_traffic(self) -> DataFrame:
        return self._convert(M.convert_traffic, self.stage_traffic)

    @cached_property
    def convert_events(self) -> DataFrame:
        return self._convert(M.convert_events, self.stage_events)

    @cached_property
    def convert_items(self) -> DataFrame:
        return self._convert(M.convert_items, self.stage_items)

    @cached_property
    def traffic_by_campaign(self) -> DataFrame:
        return M.traffic_by_campaign(self.convert_traffic)

    @cached_property
    def traffic_by_channel(self) -> DataFrame:
        return M.traffic_by_channel(self.traffic_by_campaign)

    @cached_property
    def spend_by_channel(self) -> DataFrame:
        return M.spend_by_channel(self.ads_daily, by_currency=self.config.target is None)

    # -- marts ---------------------------------------------------------------------------
    @cached_property
    def campaign_mart(self) -> DataFrame:
        return M.campaign_mart(self.ads_daily, self.traffic_by_campaign,
                               match_currency=self.config.target is None)

    @cached_property
    def source_mart(self) -> DataFrame:
        return M.source_mart(self.traffic_by_channel, self.spend_by_channel,
                             match_currency=self.config.target is None)

    @cached_property
    def event_mart(self) -> DataFrame:
        return M.event_mart(self.convert_events)

    @cached_property
    def item_mart(self) -> DataFrame:
        return M.item_mart(self.convert_items)

    def materialize(self, *names: str) -> Pipeline:
        """Checkpoints the named intermediates (for example ``ads_daily``) in the shared folder
        so the jobs that reuse them read the stored rows instead of recomputing them."""
        for name in names:
            self.__dict__[name] = checkpointed(getattr(self, name), name.replace("_", "-"))
        return self

    def marts(self) -> dict[str, DataFrame]:
        return {
            "campaigns": self.campaign_mart,
            "sources": self.source_mart,
            "events": self.event_mart,
            "items": self.item_mart,
        }

    def staged_views(self) -> dict[str, DataFrame]:
        """The ten staged tables other than rates that SQL users may query."""
        return {
            "stage_google_ads": self.stage_google_ads,
            "stage_meta_ads": self.stage_meta_ads,
            "stage_sklik": self.stage_sklik,
            "stage_glami": self.stage_glami,
            "stage_meta_actions": self.stage_meta_actions,
            "stage_meta_action_values": self.stage_meta_action_values,
            "meta_events": self.meta_events,
            "stage_traffic": self.stage_traffic,
            "stage_events": self.stage_events,
            "stage_items": self.stage_items,
        }


def pipeline(spark, root: str, config: Config | None = None, **overrides) -> Pipeline:
    return Pipeline(Feeds(spark, root, overrides), config)
