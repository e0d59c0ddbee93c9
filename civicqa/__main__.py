"""Command line: run the gated build or any job over a data folder.

    python -m civicqa build DATA_DIR     # check, publish allowed marts; exit 1 if an error check failed
    python -m civicqa run JOB DATA_DIR   # run one job from civicqa.plans.jobs and show its rows
    python -m civicqa publish DATA_DIR   # set rows that break checks aside, publish the marts from the rest
    python -m civicqa report             # show the published quality summary without rebuilding it
    python -m civicqa list               # list the jobs

Use it through ``spark-submit`` on a cluster so the session carries the
cluster's settings (warehouse folder, checkpoint folder, resources).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from civicqa.plans import jobs
from civicqa.plans.build import gated_build, stored_summary


def job_names() -> list[str]:
    skip = {"raw_requests", "api_records", "layers", "check_list", "request_versions"}
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                  and n not in skip)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicqa")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build")
    build.add_argument("data_dir")
    sub.add_parser("publish").add_argument("data_dir")
    sub.add_parser("report")
    run = sub.add_parser("run")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir")
    run.add_argument("--rows", type=int, default=20)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName("civicqa").getOrCreate()
    if args.command == "report":
        stored_summary(spark, jobs.session.lake_root(spark)).show(truncate=False)
        return 0
    if args.command == "publish":
        outcomes = jobs.quarantine_and_publish(spark, args.data_dir, as_of=None)
        outcomes.groupBy("outcome", "broken_checks").count().orderBy("outcome", "broken_checks").show(100, truncate=False)
        return 0
    if args.command == "build":
        result = gated_build(spark, jobs.layers(spark, args.data_dir), jobs.check_list(spark, args.data_dir),
                             dt.datetime.now(dt.timezone.utc), jobs.session.lake_root(spark))
        result.marts.show(truncate=False)
        result.report.show(100, truncate=False)
        return 1 if result.failed else 0
    getattr(jobs, args.job)(spark, args.data_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
