"""Run one job from the command line (locally or through spark-submit).

    python -m tally top_products_by_region /data/landing --show 20
    python -m tally monthly_sales /data/landing --out s3a://bucket/monthly --format parquet

Under spark-submit, submit a script that calls ``main()`` with the same arguments.

The job name is the name of a ``<name>_job`` function in ``tally.plans`` or
``tally.streaming.jobs``; extra ``--param key=value`` pairs are passed to it
(values are read as JSON when they parse, else as text).
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys

MODULES = [
    "tally.plans.retail",
    "tally.plans.star",
    "tally.plans.orders",
    "tally.plans.replication",
    "tally.plans.crm",
    "tally.plans.quality",
    "tally.plans.users",
    "tally.plans.ingest",
    "tally.plans.messages",
    "tally.plans.publishing",
    "tally.streaming.jobs",
]


def find_job(name: str):
    """The ``<name>_job`` function of the first module that has one."""
    for module in MODULES:
        fn = getattr(importlib.import_module(module), f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no job named {name!r}")


def list_jobs() -> list[str]:
    names = []
    for module in MODULES:
        names += [n[: -len("_job")] for n in vars(importlib.import_module(module)) if n.endswith("_job")]
    return sorted(set(names))


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tally", description="Run a tally job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name; omit with --list")
    parser.add_argument("folder", nargs="?", help="data folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(list_jobs()))
        return 0
    if not args.job or not args.folder:
        parser.error("a job name and a data folder are needed")

    from pyspark.sql import SparkSession

    from tally.session import use_utc

    builder = SparkSession.builder.appName(f"tally-{args.job}").config("spark.ui.enabled", str(args.ui).lower())
    spark = use_utc(builder.getOrCreate())
    params = dict(p.split("=", 1) for p in args.param)
    result = find_job(args.job)(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
