"""Command line for the stock jobs.

    python -m stockflow upload --source DIR/stock_entries.parquet --lake LAKE \
        --start 2024-04-30 --end 2024-05-06 --warehouse WH-00-002 --warehouse WH-00-003
    python -m stockflow upload-requests --source ... --requests ... --lake LAKE
    python -m stockflow aggregate --lake LAKE --central CENTRAL --rejects REJECTS [--mode skip-existing|upsert]
    python -m stockflow audit --central CENTRAL
    python -m stockflow compact --lake LAKE
    python -m stockflow report NAME --tables DIR [--out PATH]

Paths may be any file system URL Spark can read. The master and other
settings come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import sys

from stockflow.session import build_session, fresh_path


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockflow", description="Warehouse stock consolidation jobs")
    sub = parser.add_subparsers(dest="command", required=True)

    up = sub.add_parser("upload", help="copy date-range slices of warehouses into the lake")
    up.add_argument("--source", required=True, help="source stock table (Parquet)")
    up.add_argument("--lake", required=True)
    up.add_argument("--start", required=True)
    up.add_argument("--end", required=True)
    up.add_argument("--warehouse", action="append", required=True, help="repeat for several warehouses")
    up.add_argument("--whole-days", action="store_true", help="take the last day whole")
    up.add_argument("--replace", action="store_true", help="replace the touched partitions (implies whole days)")

    reqs = sub.add_parser("upload-requests", help="run every request of a request table")
    reqs.add_argument("--source", required=True)
    reqs.add_argument("--requests", required=True)
    reqs.add_argument("--lake", required=True)

    agg = sub.add_parser("aggregate", help="summarise the lake and publish to the central table")
    agg.add_argument("--lake", required=True)
    agg.add_argument("--central", required=True)
    agg.add_argument("--rejects", required=True)
    agg.add_argument("--mode", choices=["append", "skip-existing", "upsert"], default="append")
    agg.add_argument("--strict", action="store_true", help="fail if any row breaks the central rules")

    audit = sub.add_parser("audit", help="central rows per day")
    audit.add_argument("--central", required=True)

    compact = sub.add_parser("compact", help="rewrite partitions holding many small files")
    compact.add_argument("--lake", required=True)

    report = sub.add_parser("report", help="run a report over a folder of tables")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", help="write the report to this new folder as Parquet instead of printing it")
    return parser


def _print_rows(frame) -> None:
    """Print a whole report, tab-separated, without holding it in memory."""
    print("\t".join(frame.columns))
    for row in frame.toLocalIterator():
        print("\t".join("" if value is None else str(value) for value in row))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("stockflow-" + args.command)
    from stockflow import schemas
    from stockflow.plans import aggregate, reports, upload
    from stockflow.sources.lake import compact_lake

    if args.command == "upload":
        source = spark.read.schema(schemas.SOURCE_SCHEMA).parquet(args.source)
        mode = "replace" if args.replace else "append"
        result = upload.upload_stock(source, args.start, args.end, args.warehouse, args.lake,
                                     mode=mode, whole_days=args.whole_days or args.replace)
        _print_rows(result.slice_counts)
        print(f"rows written: {result.rows_written}")
    elif args.command == "upload-requests":
        source = spark.read.schema(schemas.SOURCE_SCHEMA).parquet(args.source)
        requests = spark.read.schema(schemas.UPLOAD_REQUEST_SCHEMA).parquet(args.requests)
        _print_rows(upload.upload_requests(source, requests, args.lake).orderBy("req_id"))
    elif args.command == "aggregate":
        run = {"append": aggregate.aggregate_stock, "skip-existing": aggregate.aggregate_new_keys,
               "upsert": aggregate.upsert_summary}[args.mode]
        kwargs = {"strict": args.strict} if args.mode == "append" else {}
        result = run(spark, args.lake, args.central, args.rejects, **kwargs)
        print(f"lake rows: {result.lake_rows}")
        print(f"summary rows: {result.summary.count()}, published to {args.central}, refused ones to {args.rejects}")
    elif args.command == "audit":
        _print_rows(aggregate.audit_records_per_date(spark, args.central).orderBy("stock_date"))
    elif args.command == "compact":
        print(f"rows rewritten: {compact_lake(spark, args.lake, fresh_path(spark, 'compact-staging'))}")
    elif args.command == "report":
        frame = getattr(reports, args.name)(spark, args.tables)
        if args.out:
            frame.write.parquet(args.out)
        else:
            _print_rows(frame)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
