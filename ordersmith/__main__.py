"""Command line: run the clean-up job or one report.

    python -m ordersmith job --landing DIR --output DIR [--report DIR] [--exact] [--validate-headers]
    python -m ordersmith report NAME --tables DIR [--output DIR]
    python -m ordersmith list

``job`` reads every CSV upload in the landing folder, writes the processed CSV
to ``--output`` and prints the row funnel and the quality report.  ``report``
runs one ready-made report over a folder of tables and prints it, or writes
it as Parquet to ``--output``.  Under ``spark-submit`` the session comes from
the submit options; otherwise a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _reports() -> dict:
    from ordersmith.plans import queries

    return {
        name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordersmith", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="clean, clip, enrich and write the uploads in a landing folder")
    job.add_argument("--landing", required=True)
    job.add_argument("--output", required=True)
    job.add_argument("--report", help="keep everything the run reports there, as Parquet")
    job.add_argument("--exact", action="store_true", help="exact quartiles instead of the sketch")
    job.add_argument("--encoding", default="ISO-8859-1")
    job.add_argument("--validate-headers", action="store_true",
                     help="keep uploads with missing or colliding header names out of the load")
    rep = sub.add_parser("report", help="run one report over a folder of tables")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--output")
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_reports())))
        return 0

    spark = SparkSession.builder.appName("ordersmith").getOrCreate()
    if args.command == "job":
        from ordersmith.plans.etl_job import run_on_records
        from ordersmith.sources.landed import read_records

        result = run_on_records(read_records(spark, args.landing, encoding=args.encoding), args.output, exact=args.exact,
                                validate_headers=args.validate_headers, report_path=args.report)
        result.funnel.orderBy("step").show(truncate=False)
        result.report.show(200, truncate=False)
        return 0

    reports = _reports()
    if args.name not in reports:
        parser.error(f"unknown report {args.name!r}; see 'list'")
    df = reports[args.name](spark, args.tables)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
