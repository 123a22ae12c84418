"""Command line: refresh a module (or all reports) for a tenant and window.

    python -m cohortlens refresh --tables s3://bucket/logs --store s3://bucket/reports \\
        --tenant 117 --module UA --start 2026-04-01 --end 2026-04-30

(or ``spark-submit cohortlens/__main__.py refresh ...`` with the package on the
Python path).

Dates are validated before any table is read; ``--end`` defaults to today.
Without ``--force`` a report whose stored window is unchanged is reused.
Prints the rows written per report.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cohortlens.plans.params import ReportParams
from cohortlens.plans.refresh import refresh_module
from cohortlens.plans.registry import MODULES, REPORTS
from cohortlens.sources.datasets import DatasetStore
from cohortlens.sources.tables import TableSet


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cohortlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="recompute reports and store them as typed datasets")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--store", required=True, help="folder of the stored report datasets")
    run.add_argument("--tenant", type=int, required=True, help="advertiser id")
    which = run.add_mutually_exclusive_group(required=True)
    which.add_argument("--module", choices=sorted(MODULES), help="a named group of reports")
    which.add_argument("--report", action="append", choices=sorted(REPORTS), help="a report (repeatable)")
    which.add_argument("--all", action="store_true", help="every report")
    run.add_argument("--start", required=True, help="first day, YYYY-MM-DD")
    run.add_argument("--end", help="last day, YYYY-MM-DD (default: today)")
    run.add_argument("--force", action="store_true", help="recompute even when the stored window is unchanged")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    params = ReportParams.of(args.tenant, args.start, args.end)
    reports = MODULES[args.module] if args.module else list(REPORTS) if args.all else args.report
    spark = spark or SparkSession.builder.appName("cohortlens-refresh").getOrCreate()
    result = refresh_module(DatasetStore(spark, args.store), TableSet(spark, args.tables), reports, params, args.force)
    failed = 0
    for row in result.collect():
        print(f"{row['report']}\t{row['rows_written']}")
        failed += row["rows_written"] is None
    return 1 if failed else 0
