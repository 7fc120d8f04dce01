"""Command line for the scheduled fee control runs (``spark-submit feewatch/cli.py ...``).

    report --source csv --input DIR --output DIR [--top-n 100] [--lenient]
    report --source mart --output DIR [--table mart.expected_actual_operation_level]
    mart --data DIR | --tables NAMESPACE [--namespace mart]
    load --input DIR [--namespace raw] [--strict] [--buckets N]

With ``--lenient`` dates and numbers that do not parse become nulls instead of stopping the run.

The session comes from ``spark-submit`` (master, memory, ``spark.checkpoint.dir``); the library's
adaptive-execution settings are applied on top.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from feewatch.plans.guarded import run_lenient_control
from feewatch.plans.raw_load import load_raw_tables
from feewatch.plans.reports import (OPERATION_LEVEL, build_mart, report_from_mart, run_control_report,
                                    write_reports)
from feewatch.session import build_session
from feewatch.sources.catalog import check_identifier
from feewatch.sources.tables import control_inputs


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="feewatch")
    sub = p.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="write the six control reports as CSV")
    report.add_argument("--source", choices=["csv", "mart"], default="csv")
    report.add_argument("--input", help="folder with the three input CSV files")
    report.add_argument("--output", required=True)
    report.add_argument("--table", default=f"mart.{OPERATION_LEVEL}")
    report.add_argument("--top-n", type=int, default=100)
    report.add_argument("--lenient", action="store_true", help="go on where values do not parse")
    mart = sub.add_parser("mart", help="rebuild the six mart tables from Parquet tables")
    source = mart.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of Parquet tables")
    source.add_argument("--tables", help="namespace of loaded raw tables")
    mart.add_argument("--namespace", default="mart")
    load = sub.add_parser("load", help="replace the raw tables from headed CSV files")
    load.add_argument("--input", required=True)
    load.add_argument("--namespace", default="raw")
    load.add_argument("--strict", action="store_true")
    load.add_argument("--buckets", type=int, default=0, help="buckets of operations and charges")
    return p


def _inputs(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    """Operations, rules and charges from a folder or from loaded tables."""
    if args.data:
        return list(control_inputs(spark, args.data))
    return [spark.table(f"{check_identifier(args.tables)}.{name}")
            for name in ("operations", "tariff_rules", "actual_charges")]


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session("feewatch-" + args.command)
    if args.command == "report":
        if args.source == "csv":
            if not args.input:
                raise SystemExit("--input is required with --source csv")
            result = (write_reports(spark, run_lenient_control(spark, args.input), args.output, args.top_n)
                      if args.lenient else run_control_report(spark, args.input, args.output, args.top_n))
        else:
            result = report_from_mart(spark, args.output, args.table, args.top_n)
    elif args.command == "mart":
        result = build_mart(spark, *_inputs(spark, args), namespace=args.namespace)
    else:
        result = load_raw_tables(spark, args.input, args.namespace, strict=args.strict, buckets=args.buckets)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
