"""Command line for scheduling the job.

    python -m staywatch nightly  --input FOLDER --output ROOT [--as-of 'YYYY-MM-DD HH:MM:SS']
    python -m staywatch nights   --input FOLDER --output ROOT --first YYYY-MM-DD --last YYYY-MM-DD
    python -m staywatch backfill --input FOLDER --output ROOT --first YYYY-MM-DD --last YYYY-MM-DD
    python -m staywatch catch-up --input FOLDER --output ROOT --history-out FOLDER [--as-of ...]

``FOLDER`` holds the tables as ``<name>.parquet``; ``ROOT`` is the run store.
``nights`` runs each night on the changes of ``encounter_changes`` received by then.
Without ``--as-of`` the nightly run reads the clock once.  The checkpoint
folder comes from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from staywatch.functions import parse_instant, run_instant
from staywatch.model import Policy
from staywatch.plans import job
from staywatch.plans.nights import run_nights
from staywatch.plans.store import TagStore
from staywatch.session import recommended_conf
from staywatch.sources import tables


def _policy(args) -> Policy:
    return Policy(
        risk_days=args.risk_days,
        long_days=args.long_days,
        gated=not args.ungated,
        escalate_open_only=args.escalate_open_only,
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staywatch", description="Duration-based status tagging of hospital stays.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("nightly", "nights", "backfill", "catch-up"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
        p.add_argument("--output", required=True, help="run store root")
        p.add_argument("--risk-days", type=int, default=15)
        p.add_argument("--long-days", type=int, default=30)
        p.add_argument("--ungated", action="store_true", help="run every phase regardless of the census")
        p.add_argument("--escalate-open-only", action="store_true", help="remove risk tags only for open long stays")
        p.add_argument("--audit-start", type=int, default=0, help="audit key high-water mark for a new store")
        if name in ("nightly", "catch-up"):
            p.add_argument("--as-of", default=None, help="run instant; default: the clock")
        if name == "nightly":
            p.add_argument("--fresh-tags", action="store_true", help="start from the input's tags, not from those the last run left")
        if name in ("nights", "backfill"):
            p.add_argument("--first", required=True, type=dt.date.fromisoformat)
            p.add_argument("--last", required=True, type=dt.date.fromisoformat)
        if name == "catch-up":
            p.add_argument("--history-out", required=True, help="folder the attempts are appended to")
    args = parser.parse_args(argv)

    spark = recommended_conf(SparkSession.builder.appName(f"staywatch-{args.command}")).getOrCreate()
    policy = _policy(args)
    store = TagStore(spark, args.output)
    encounters = tables.read_encounters(spark, args.input)
    tags = tables.read_tags(spark, args.input)
    if args.command == "nightly":
        if not args.fresh_tags:
            day = (run_instant(spark) if args.as_of is None else parse_instant(args.as_of)).date()
            carried = store.tags_before(day)
            tags = tags if carried is None else carried
        result = job.run_and_write(encounters, tags, args.as_of, store, policy, args.audit_start)
        result.report.show()
    elif args.command == "nights":
        changes = tables.read_encounter_changes(spark, args.input)
        run_nights(encounters, changes, tags, args.first, args.last, store, policy, audit_high_water=args.audit_start)
        store.read_reports().orderBy("run_date").show(200)
    elif args.command == "backfill":
        job.backfill(encounters, tags, args.first, args.last, store, policy, audit_high_water=args.audit_start)
        store.read_reports().orderBy("run_date").show(200)
    else:
        from staywatch.plans.resume import run_pending_days

        as_of = run_instant(spark) if args.as_of is None else parse_instant(args.as_of)
        outcomes = run_pending_days(
            encounters, tags, tables.read_run_history(spark, args.input), as_of, store, args.history_out, policy,
            args.audit_start,
        )
        for day, status in outcomes:
            print(day.isoformat(), status)
        if any(status != "ok" for _, status in outcomes):
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
