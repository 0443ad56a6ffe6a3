"""Command line: refresh a warehouse from landed feeds, or run one report or audit.

    python -m demostar refresh --landing DIR --warehouse DIR [--stream] [--run-id ID]
    python -m demostar refresh --csv DIR --areas PATH --warehouse DIR [--first-year Y] [--last-year Y] [--run-id ID]
    python -m demostar report NAME --source DIR [--show N] [--out PATH]

``--landing`` holds the landed feeds (``feed_*.parquet``) and the area list
(``lista_municipios.parquet``); ``--warehouse`` is the warehouse root.
``--csv`` holds downloaded CSV files, one file or folder per feed, named
after its table (``feed_poboacion`` and so on), and ``--areas`` is the area
list. Every refresh prints its run id first; starting it again with that id
resumes it.
Report and audit names are the functions of ``demostar.plans.reports`` and
``demostar.plans.audits``; ``--source`` holds the feeds and stored tables.
"""

from __future__ import annotations

import argparse
import sys

from demostar.session import build_session
from demostar.specs import CALENDAR_FIRST_YEAR, CALENDAR_LAST_YEAR


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="demostar")
    sub = ap.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("refresh", help="set up the warehouse and load the five feeds")
    source = r.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing")
    source.add_argument("--csv", help="folder with downloaded CSV files")
    r.add_argument("--areas", help="area list as Parquet; default is lista_municipios.parquet beside the feeds")
    r.add_argument("--first-year", type=int, default=CALENDAR_FIRST_YEAR)
    r.add_argument("--last-year", type=int, default=CALENDAR_LAST_YEAR)
    r.add_argument("--run-id", help="id of a stopped run to resume")
    r.add_argument("--warehouse", required=True)
    r.add_argument("--stream", action="store_true", help="load extract by extract with Structured Streaming")
    r.add_argument("--master")
    r.add_argument("--cluster", action="store_true", help="use the large-cluster session settings")
    q = sub.add_parser("report", help="run one report or audit")
    q.add_argument("name")
    q.add_argument("--source", required=True)
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out", help="write the result as Parquet here instead of showing it")
    q.add_argument("--master")
    q.add_argument("--cluster", action="store_true", help="use the large-cluster session settings")
    args = ap.parse_args(argv)
    spark = build_session(args.master, cluster=args.cluster)

    if args.cmd == "refresh":
        from demostar.plans import warehouse as W
        from demostar.sources.tables import Warehouse, new_run_id
        wh = Warehouse(spark, args.warehouse)
        folder = (args.csv or args.landing).rstrip("/")
        areas = spark.read.parquet(args.areas or f"{folder}/lista_municipios.parquet")
        run_id = args.run_id or new_run_id()
        years = {"first_year": args.first_year, "last_year": args.last_year}
        print(f"run {run_id}", flush=True)
        if args.csv:
            from demostar.plans.downloads import refresh_from_csv
            refresh_from_csv(spark, wh, folder, areas, run_id=run_id, **years)
        elif args.stream:
            from demostar.streaming.extracts import stream_refresh
            stream_refresh(spark, wh, folder, areas, run_id=run_id, **years)
        else:
            W.refresh_warehouse(spark, wh, folder, areas, run_id=run_id, **years)
        W.rows_added_report(spark, wh, run_id).show(truncate=False)
        return 0

    from demostar.plans import audits, consistency, reports
    job = next((found for m in (reports, audits, consistency) if (found := getattr(m, args.name, None))), None)
    if job is None:
        print(f"unknown report {args.name}", file=sys.stderr)
        return 2
    df = job(spark, args.source)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
