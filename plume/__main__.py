"""Command line: list the jobs, or run one over a data folder and write its result.

    python -m plume list
    python -m plume run sentiment_by_hour /data/posts /out/sentiment_by_hour [--format parquet|csv|json]

Run it with ``spark-submit`` (or plain ``python`` for a local session); the
session comes from the submit configuration, including the shared
``spark.checkpoint.dir`` the jobs write their intermediates under.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from plume.plans import ingest, model, posts, sentiment, streams, text, topics

MODULES = [text, sentiment, model, ingest, topics, posts, streams]


def jobs() -> dict[str, Callable]:
    """Every public ``(spark, data_dir)`` job of the plans modules (other arguments defaulted), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            named = [p.name for p in params[:2]] == ["spark", "data_dir"]
            if named and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plume")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m plume list'")
    spark = SparkSession.builder.appName(f"plume {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
