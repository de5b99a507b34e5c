"""The end-to-end build: stored marts, checks beside them, tenants kept apart, reruns stable."""

import os
import shutil
import tempfile

from adlens.config import Config
from adlens.plans import jobs
from adlens.plans.build import build_marts, check_stored_marts
from adlens.sources.raw import read_raw


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_tenants_build_separately_and_reruns_are_stable(spark, data_dir):
    raw = tempfile.mkdtemp(prefix="adlens-tenants-")
    sources = {"alpha": os.path.join(data_dir, "sf0.001"), "beta": os.path.join(data_dir, "odd")}
    for tenant, folder in sources.items():
        shutil.copytree(folder, os.path.join(raw, tenant))
    out = tempfile.mkdtemp(prefix="adlens-marts-")
    for tenant, folder in sources.items():
        config = Config(tenant=tenant, tenant_raw_folders=True)
        counts = {r.mart: r.rows for r in build_marts(spark, raw, out, config).collect()}
        assert set(counts) == {"campaigns", "sources", "events", "items"}
        stored = spark.table(f"{tenant}_ads.campaigns")
        assert counts["campaigns"] == stored.count()
        _same(stored, jobs.campaign_mart(spark, folder))
        first = spark.table(f"{tenant}_ads.sources").collect()
        build_marts(spark, raw, out, config).collect()
        assert sorted(map(tuple, spark.table(f"{tenant}_ads.sources").collect()), key=str) == sorted(
            map(tuple, first), key=str)
        checks = check_stored_marts(spark, config).collect()
        assert len(checks) == 16
        assert spark.table(f"{tenant}_ads.meta_events").count() >= 0
    alpha = spark.table("alpha_ads.items").count()
    beta = spark.table("beta_ads.items").count()
    assert alpha == jobs.item_mart(spark, sources["alpha"]).count()
    assert beta == jobs.item_mart(spark, sources["beta"]).count()
    assert read_raw(spark, os.path.join(raw, "alpha"), "fx_rates").count() > 0
