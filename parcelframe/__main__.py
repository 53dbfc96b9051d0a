"""Command line: run the jobs with ``spark-submit`` or ``python -m parcelframe``.

    python -m parcelframe refresh  --base /data/listings --house /serving/house --analysis /serving/house_analysis [--force]
    python -m parcelframe ingest   --base /data/listings --pages /landing/ad_pages --raw /data/listings/raw_ads.parquet
    python -m parcelframe bootstrap --base /data/listings --raw /data/listings/raw_ads.parquet --house /serving/house --analysis /serving/house_analysis
    python -m parcelframe nightly  --base /data/listings --raw /data/listings/raw_ads.parquet --house /serving/house --analysis /serving/house_analysis --log /data/listings/summary_log.parquet
    python -m parcelframe late-ads --base /data/listings --raw /data/listings/raw_ads.parquet
    python -m parcelframe share    --base /data/listings --out /exports/shared_ads --secret-file /secrets/token_key
    python -m parcelframe export   --base /data/listings --out /exports/raw_ads
    python -m parcelframe crawl    --base /data/listings --pages /landing/ad_pages --raw /data/listings/raw_ads.parquet --quarantine /landing/quarantine --crawl-id 7 --url https://...
    python -m parcelframe merge | keep-history   --base /data/listings --out /serving/house
    python -m parcelframe summary-export | backfill   --base /data/listings --out /serving/summary
    python -m parcelframe report   --base /data/listings --name district_daily_summary --out /reports/district_daily

``--base`` is the folder holding the stored tables as ``{name}.parquet``.
"""

from __future__ import annotations

import argparse
import json
import sys
from pathlib import Path

from parcelframe.plans import (
    archive, bootstrap, crawl, drift, history, ingest, landing, market, models, nightly, places, price_index, quality, refresh,
    sharing, sketches,
)
from parcelframe.session import build_session
from parcelframe.sources.tables import ListingTables
from parcelframe.streaming.common import exists

REPORT_MODULES = (refresh, ingest, landing, market, quality, sketches, models, crawl, price_index, archive, drift, history, places)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and list(fn.__code__.co_varnames[:2]) == ["spark", "base"]:
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parcelframe")
    sub = parser.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("refresh", help="rebuild house and house_analysis when raw has newer days")
    r.add_argument("--base", required=True)
    r.add_argument("--house", required=True)
    r.add_argument("--analysis", required=True)
    r.add_argument("--force", action="store_true")
    i = sub.add_parser("ingest", help="append typed ads of landed pages to the raw table")
    i.add_argument("--base", required=True)
    i.add_argument("--pages", required=True)
    i.add_argument("--raw", required=True)
    i.add_argument("--quarantine")
    i.add_argument("--inclusive", action="store_true")
    c = sub.add_parser("crawl", help="crawl all districts once and append their new ads to the raw table")
    for option in ("--base", "--pages", "--raw", "--quarantine", "--url"):
        c.add_argument(option, required=True)
    c.add_argument("--crawl-id", type=int, required=True)
    for name, what in (("merge", "upsert cleaned raw ads into the house table"),
                       ("keep-history", "refresh the house table from the serving mark on"),
                       ("summary-export", "append the daily summary since the mark"),
                       ("backfill", "rebuild the daily summary of every day")):
        j = sub.add_parser(name, help=what)
        j.add_argument("--base", required=True)
        j.add_argument("--out", required=True)
    b = sub.add_parser("bootstrap", help="first run: build raw, house and house_analysis from the landed pages")
    for option in ("--base", "--raw", "--house", "--analysis"):
        b.add_argument(option, required=True)
    n = sub.add_parser("nightly", help="ingest the landed pages, then refresh the serving tables and the summary log")
    for option in ("--base", "--raw", "--house", "--analysis", "--log"):
        n.add_argument(option, required=True)
    a = sub.add_parser("late-ads", help="append landed ads that the ingest's date test shut out")
    a.add_argument("--base", required=True)
    a.add_argument("--raw", required=True)
    s = sub.add_parser("share", help="write the ads without phone numbers and with accounts as tokens")
    for option in ("--base", "--out", "--secret-file"):
        s.add_argument(option, required=True)
    e = sub.add_parser("export", help="copy the raw table to a day-partitioned folder, checked by count")
    e.add_argument("--base", required=True)
    e.add_argument("--out", required=True)
    p = sub.add_parser("report", help="run a report and write it as parquet")
    p.add_argument("--base", required=True)
    p.add_argument("--name", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"parcelframe-{args.cmd}")
    tables = ListingTables(spark, args.base)
    if args.cmd == "refresh":
        res = refresh.run_refresh(spark, tables, args.house, args.analysis, force=args.force)
        print(json.dumps({"source_mark": str(res.source_mark), "target_mark": str(res.target_mark),
                          "ran": res.ran, "seconds": round(res.seconds, 3)}))
    elif args.cmd == "ingest":
        pages = spark.read.parquet(args.pages)
        mark, n = ingest.run_ingest(spark, pages, tables.crawl_runs(), tables.districts(), args.raw,
                                    raw=spark.read.parquet(args.raw) if exists(spark, args.raw) else None, inclusive=args.inclusive,
                                    quarantine_path=args.quarantine)
        print(json.dumps({"mark": str(mark), "appended": n}))
    elif args.cmd == "crawl":
        n = crawl.run_crawl_and_ingest(spark, tables, args.pages, args.raw, args.quarantine, args.crawl_id,
                                       options={"base_url": args.url})
        print(json.dumps({"appended": n}))
    elif args.cmd == "merge":
        refresh.run_house_merge(spark, args.out, tables.raw_ads())
    elif args.cmd == "keep-history":
        refresh.run_keep_history(spark, tables, args.out)
    elif args.cmd == "summary-export":
        refresh.run_summary_export(spark, tables, args.out)
    elif args.cmd == "backfill":
        refresh.run_full_history(spark, tables, args.out)
    elif args.cmd == "bootstrap":
        n = bootstrap.run_bootstrap(spark, tables.ad_pages(), tables.crawl_runs(), tables.districts(), args.raw, args.house,
                                    args.analysis)
        print(json.dumps({"appended": n}))
    elif args.cmd == "nightly":
        res = nightly.run_nightly(spark, tables.ad_pages(), tables.crawl_runs(), tables.districts(), tables.ward_info(),
                                  nightly.Store(args.raw, args.house, args.analysis, args.log))
        print(json.dumps({"appended": res.appended, "refreshed": res.refreshed}))
    elif args.cmd == "late-ads":
        print(json.dumps({"appended": ingest.run_late_backfill(spark, tables.ad_pages(), tables.districts(), args.raw)}))
    elif args.cmd == "share":
        sharing.run_sharing(tables.raw_ads(), args.out, Path(args.secret_file).read_bytes())
    elif args.cmd == "export":
        n = quality.export_raw(tables.raw_ads(declared=True), args.out).count()
        print(json.dumps({"exported": n}))
    else:
        _report(args.name)(spark, args.base).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
