"""Command-line entry point for the batch jobs.

    python -m linetally <job> <paths...>
    spark-submit --py-files linetally.zip linetally/__main__.py <job> <paths...>

Jobs:
  word-count       INPUT OUTPUT
  ip-count         INPUT OUTPUT
  ip-count-desc    INPUT OUTPUT [--quarantine PATH]
  ip-count-ranked  INPUT INTERMEDIATE OUTPUT
  sales-distinct   CUSTOMERS PURCHASES OUTPUT [--quarantine PATH]
  sales-sorted     CUSTOMERS PURCHASES OUTPUT [--quarantine PATH]
  sales-lookup     PURCHASES OUTPUT --customers PATH [--quarantine PATH]

A failing stage raises, so the process exits with a non-zero status and no
later stage runs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linetally.plans import jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linetally", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    for name in ("word-count", "ip-count"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("ip-count-desc")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--quarantine")
    p = sub.add_parser("ip-count-ranked")
    p.add_argument("input")
    p.add_argument("intermediate")
    p.add_argument("output")
    for name in ("sales-distinct", "sales-sorted"):
        p = sub.add_parser(name)
        p.add_argument("customers")
        p.add_argument("purchases")
        p.add_argument("output")
        p.add_argument("--quarantine")
    p = sub.add_parser("sales-lookup")
    p.add_argument("purchases")
    p.add_argument("output")
    p.add_argument("--customers", required=True)
    p.add_argument("--quarantine")
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    if args.job == "word-count":
        jobs.word_count_job(spark, args.input, args.output)
    elif args.job == "ip-count":
        jobs.ip_count_job(spark, args.input, args.output)
    elif args.job == "ip-count-desc":
        jobs.ip_count_desc_job(spark, args.input, args.output, args.quarantine)
    elif args.job == "ip-count-ranked":
        jobs.ip_count_ranked_job(spark, args.input, args.intermediate, args.output)
    elif args.job == "sales-distinct":
        jobs.sales_distinct_join_job(
            spark, args.customers, args.purchases, args.output, args.quarantine
        )
    elif args.job == "sales-sorted":
        jobs.sales_sorted_join_job(
            spark, args.customers, args.purchases, args.output, args.quarantine
        )
    elif args.job == "sales-lookup":
        jobs.sales_lookup_join_job(
            spark, args.purchases, args.customers, args.output, args.quarantine
        )


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"linetally-{args.job}").getOrCreate()
    run(args, spark)


if __name__ == "__main__":
    main()
