"""Command line: run the pipeline or one job.

    spark-submit --py-files subledger.zip -m subledger run --tables DIR --root PATH [--mode append]
    python -m subledger run --payloads A_DIR --records B_DIR --rates R_DIR --root PATH
    python -m subledger job monthly_report --tables DIR [--show 20] [--out PATH]

``--tables`` names a folder holding feed_a_payloads, feed_b_records and
fx_rate_rows as Parquet; ``--payloads``/``--records``/``--rates`` name folders
of delivered files (JSON envelopes, CSV, CSV). ``--root`` is where the
landing, raw, bronze and gold tables live.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from subledger.plans import jobs
from subledger.plans.lakehouse import Lakehouse
from subledger.plans.report import published_order
from subledger.sources import files


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="subledger")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="land, load raw, rebuild bronze, publish and audit")
    run.add_argument("--root", required=True)
    run.add_argument("--mode", choices=("refresh", "append"), default="refresh")
    run.add_argument("--set-aside", action="store_true", help="put broken records into the quarantine instead of failing")
    run.add_argument("--tables")
    run.add_argument("--payloads")
    run.add_argument("--records")
    run.add_argument("--rates")
    run.add_argument("--preview", type=int, default=5)
    job = sub.add_parser("job", help="run one job over a folder of delivered tables")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--show", type=int, default=20)
    job.add_argument("--out", help="write the result as Parquet here instead of showing it")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("subledger").getOrCreate()
    if args.command == "run":
        if args.tables:
            sources = (jobs.read_table(spark, args.tables, jobs.PAYLOADS),
                       jobs.read_table(spark, args.tables, jobs.RECORDS),
                       jobs.read_table(spark, args.tables, jobs.RATE_ROWS))
        elif args.payloads and args.records and args.rates:
            sources = (files.read_envelope_files(spark, args.payloads),
                       files.read_feed_b_files(spark, args.records), files.read_rate_files(spark, args.rates))
        else:
            print("give --tables, or --payloads, --records and --rates", file=sys.stderr)
            return 2
        report = Lakehouse(spark, args.root).run(*sources, mode=args.mode, preview_rows=args.preview, set_aside=args.set_aside)
        report.orderBy(*published_order(report)).show(args.preview, truncate=False)
        return 0
    fn = getattr(jobs, args.name, None)
    if fn is None or args.name.startswith("_") or not callable(fn):
        print(f"unknown job {args.name!r}", file=sys.stderr)
        return 2
    result = fn(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
