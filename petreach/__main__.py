"""Command line: run the daily jobs with ``spark-submit`` or ``python -m petreach``.

    python -m petreach export   --tables DIR --out PATH [--as-of 2025-06-30] [--event-type sent]
                                [--days 7] [--purchase-days 365] [--target 400] [--template NAME ...]
    python -m petreach preview  --tables DIR [request options]
    python -m petreach funnel   --tables DIR [request options]
    python -m petreach failed-templates --tables DIR [--as-of DATE] [--days 7]

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever spark-submit or the cluster
defaults set.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import json
import sys

from pyspark.sql import SparkSession

from petreach.config import AudienceRequest
from petreach.operators.activity import failed_templates
from petreach.plans.audience import AudiencePlan
from petreach.plans.reports import audience_funnel, preview_json
from petreach.schemas import AUDIENCE_COLUMNS
from petreach.sources.sinks import export_csv
from petreach.sources.tables import SourceTables


def _request(args) -> AudienceRequest:
    return AudienceRequest(
        as_of=_dt.date.fromisoformat(args.as_of),
        event_type=args.event_type,
        days=args.days,
        purchase_days=args.purchase_days,
        daily_target=args.target,
        selected_templates=tuple(args.template or ()),
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="petreach", description="Daily messaging audience jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("export", "preview", "funnel", "failed-templates"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder with <table>.parquet for each source")
        p.add_argument("--as-of", default=_dt.date.today().isoformat())
        p.add_argument("--days", type=int, default=7)
        if name != "failed-templates":
            p.add_argument("--event-type", default="sent", choices=("sent", "delivered", "failed"))
            p.add_argument("--purchase-days", type=int, default=365)
            p.add_argument("--target", type=int, default=400)
            p.add_argument("--template", action="append", help="selected template for the failed mode")
        if name == "export":
            p.add_argument("--out", required=True, help="folder to write the CSV into (must not exist)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"petreach-{args.command}").getOrCreate()
    tables = SourceTables(spark, args.tables)
    if args.command == "failed-templates":
        for row in failed_templates(tables.message_log, _dt.date.fromisoformat(args.as_of), args.days).collect():
            print(row.template_name)
        return 0
    plan = AudiencePlan(tables, _request(args))
    if args.command == "export":
        n = export_csv(plan.audience, args.out, order=["priority_rank", "email"], columns=list(AUDIENCE_COLUMNS))
        print(json.dumps({"rows": n, "path": args.out}))
    elif args.command == "preview":
        rows = preview_json(plan.preview()).orderBy("position").collect()
        total = rows[0].total_rows if rows else 0
        print(json.dumps({"total": total, "rows": [json.loads(r.record) for r in rows]}, ensure_ascii=False))
    elif args.command == "funnel":
        for row in audience_funnel(plan).collect():
            print(f"{row.stage}\t{row.rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
