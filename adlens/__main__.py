"""Command line: build the marts of a tenant, or run one named job.

    python -m adlens build RAW_ROOT OUTPUT_ROOT [--tenant NAME] [--currency czk|eur|...|none]
                           [--marts campaigns,items] [--platforms google_ads,meta_ads]
    python -m adlens check [--tenant NAME] [--fail]
    python -m adlens run JOB RAW_ROOT [--show N] [--write PATH]
    python -m adlens list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from adlens.config import Config
from adlens.operators.quality import enforce
from adlens.plans import jobs
from adlens.plans.build import MARTS, PLATFORMS, build_marts, check_stored_marts
from adlens.session import checkpointed


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="adlens", description="Marketing analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build and replace the four marts of one tenant")
    build.add_argument("raw_root")
    build.add_argument("output_root")
    build.add_argument("--tenant", default="default-client")
    build.add_argument("--currency", default="czk", help="reporting currency, or 'none'")
    build.add_argument("--tenant-folders", action="store_true", help="raw tables under RAW_ROOT/TENANT")
    build.add_argument("--fail-on-checks", action="store_true", help="fail when a mart check fails")
    build.add_argument("--marts", default=",".join(MARTS), help="marts to rebuild, joined by commas")
    build.add_argument("--platforms", default=",".join(PLATFORMS), help="ad platforms that take part")
    check = sub.add_parser("check", help="check the stored marts of one tenant without rebuilding them")
    check.add_argument("--tenant", default="default-client")
    check.add_argument("--fail", action="store_true", help="fail after printing the checks when one has failures")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("job", choices=job_names())
    run.add_argument("raw_root")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--write", help="write the result as Parquet to this folder instead")
    sub.add_parser("list", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            print(name)
        return
    spark = SparkSession.builder.appName(f"adlens-{args.command}").getOrCreate()
    if args.command == "build":
        currency = None if args.currency.lower() == "none" else args.currency
        config = Config(tenant=args.tenant, reporting_currency=currency,
                        tenant_raw_folders=args.tenant_folders)
        chosen = args.platforms.split(",")
        if unknown := set(chosen) - set(PLATFORMS) | set(args.marts.split(",")) - set(MARTS):
            parser.error(f"unknown names: {', '.join(sorted(unknown))}")
        config = config.with_platforms(**{name: name in chosen for name in PLATFORMS})
        build_marts(spark, args.raw_root, args.output_root, config, tuple(args.marts.split(",")),
                    fail_on_check_failures=args.fail_on_checks).show()
    elif args.command == "check":
        checks = checkpointed(check_stored_marts(spark, Config(tenant=args.tenant)), "mart-checks")
        checks.show(truncate=False)
        if args.fail:
            enforce(checks)
    else:
        df = getattr(jobs, args.job)(spark, args.raw_root)
        if args.write:
            df.write.mode("errorifexists").parquet(args.write)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
