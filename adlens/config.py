"""Run configuration: tenant, reporting currency and which ad platforms take part."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Currencies whose amounts are converted; any other currency converts to NULL.
CONVERTIBLE_CURRENCIES = ("czk", "eur", "huf", "usd")

# Web-analytics mediums that count as paid media when cleaning channel names.
PAID_MEDIA = ("cpc", "cpm")

# Social-ads actions that form the purchase funnel.
FUNNEL_ACTIONS = ("view_content", "add_to_cart", "initiate_checkout", "purchase")


@dataclass(frozen=True)
class Config:
    """Everything that varies between runs of the same pipeline.

    ``reporting_currency=None`` switches conversion off: every ``*_final`` amount stays in its
    row's own currency and the spend joins also match on currency.
    """

    tenant: str = "default-client"
    reporting_currency: str | None = "czk"
    google_ads_enabled: bool = True
    meta_ads_enabled: bool = True
    sklik_enabled: bool = True
    glami_enabled: bool = True
    convert_from: tuple[str, ...] = CONVERTIBLE_CURRENCIES
    paid_media: tuple[str, ...] = PAID_MEDIA
    funnel_actions: tuple[str, ...] = FUNNEL_ACTIONS
    # Largest number of rows a lookup table (rates, suffix rules, domain map) may have to be
    # broadcast; above it the join falls back to a shuffle join.
    broadcast_row_limit: int = 1_000_000
    # When set, each tenant's raw tables live in ``<raw_root>/<tenant>/``; marts always go to
    # the tenant's own ``<tenant>_ads`` database.
    tenant_raw_folders: bool = False

    @property
    def target(self) -> str | None:
        return self.reporting_currency.lower() if self.reporting_currency else None

    def raw_root(self, root: str) -> str:
        """The folder holding this tenant's raw tables under ``root``."""
        return f"{root.rstrip('/')}/{self.tenant}" if self.tenant_raw_folders else root

    def with_platforms(self, *, google_ads=None, meta_ads=None, sklik=None, glami=None) -> Config:
        return replace(
            self,
            google_ads_enabled=self.google_ads_enabled if google_ads is None else google_ads,
            meta_ads_enabled=self.meta_ads_enabled if meta_ads is None else meta_ads,
            sklik_enabled=self.sklik_enabled if sklik is None else sklik,
            glami_enabled=self.glami_enabled if glami is None else glami,
        )
