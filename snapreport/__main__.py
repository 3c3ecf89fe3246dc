"""Command line for the weekly jobs, for use with spark-submit.

    python -m snapreport export --tables DIR --out DIR --upload-url URL [--run-ts ...]
    python -m snapreport export --database URL --out DIR --upload-url URL [--upload-header NAME=VALUE]
    python -m snapreport report --tables DIR --out DIR
    python -m snapreport backfill --tables DIR --out DIR
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from snapreport.jobs import exports, reports
from snapreport.schema import DEFAULT_STATEMENT_TIMEOUT_S
from snapreport.session import build_session
from snapreport.sinks.delivery import HttpTransport


def _pairs(options: list[str]) -> dict[str, str]:
    return dict(option.split("=", 1) for option in options)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snapreport", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    exp = sub.add_parser("export", help="build, write and upload the weekly export file")
    source = exp.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with the detail and master tables")
    source.add_argument("--database", help="JDBC address of the database that holds the two tables")
    exp.add_argument("--driver", help="class of the JDBC driver")
    exp.add_argument("--database-option", action="append", default=[], metavar="NAME=VALUE",
                     help="connection property such as user or password (repeatable)")
    exp.add_argument("--statement-timeout", type=int, default=DEFAULT_STATEMENT_TIMEOUT_S, help="seconds; 0 means no limit")
    exp.add_argument("--out", required=True, help="output folder of the export file")
    exp.add_argument("--upload-url", required=True, help="receiver of the multipart upload")
    exp.add_argument("--upload-header", action="append", default=[], metavar="NAME=VALUE",
                     help="header of the upload, such as its credentials (repeatable)")
    exp.add_argument("--upload-timeout", type=float, default=300.0, help="seconds")
    exp.add_argument("--run-ts", help="run time as YYYY-MM-DDTHH:MM:SS (default: now)")
    exp.add_argument("--order", choices=["text", "numeric"], default="text")
    exp.add_argument("--strict-nulls", action="store_true", help="fail on any NULL in the report")
    rep = sub.add_parser("report", help="write the newest week's report as Parquet (to a new folder)")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    back = sub.add_parser("backfill", help="write the export file of every stored week")
    back.add_argument("--tables", required=True)
    back.add_argument("--out", required=True)
    for p in (exp, rep, back):
        p.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "export":
        run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else dt.datetime.now()
        shared = {
            "upload_url": args.upload_url, "folder": args.out, "run_ts": run_ts, "order": args.order,
            "on_null": "error" if args.strict_nulls else "empty",
            "transport": HttpTransport(args.upload_timeout, _pairs(args.upload_header)),
        }
        if args.database:
            lines = exports.export_from_database(
                spark, args.database, timeout_s=args.statement_timeout, driver=args.driver,
                properties=_pairs(args.database_option), **shared,
            )
        else:
            lines = exports.export_live_connections(spark, args.tables, **shared)
        print(f"exported {lines.count()} report rows")
    elif args.command == "report":
        reports.report_live_connections(spark, args.tables).write.parquet(args.out)
    else:
        exports.backfill_weekly_exports(spark, args.tables, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
