"""Command line: run the reporting pipeline or one job over a tables folder.

    python -m tillroll run TABLES_DIR OUT_DIR
    python -m tillroll run --csv CSV_DIR OUT_DIR
    python -m tillroll job NAME TABLES_DIR [--out PATH] [--show N]
    python -m tillroll list

``--master`` picks the Spark master when no session is configured
elsewhere; ``--shared-dir`` sets ``spark.checkpoint.dir`` when the session
has none (jobs that write intermediate tables or checkpoints need it).
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from tillroll import jobs
from tillroll.plans import pipeline
from tillroll.session import build_session, materialize
from tillroll.sources import tables
from tillroll.sources.raw_csv import read_raw_csv


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shared-dir", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="validate, clean, report and write a whole run")
    run.add_argument("tables_dir")
    run.add_argument("--csv", action="store_true", help="the folder holds raw transactions as CSV files")
    run.add_argument("out_dir")
    one = sub.add_parser("job", help="run one job and show or write its result")
    one.add_argument("name", choices=job_names())
    one.add_argument("tables_dir")
    one.add_argument("--out", default=None, help="write the result as Parquet to this new folder")
    one.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(args.master)
    if args.shared_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.shared_dir)
    if args.command == "run":
        raw = (materialize(read_raw_csv(spark, args.tables_dir)) if args.csv
               else tables.pos_transactions(spark, args.tables_dir))
        summary = pipeline.sales_report_run(spark, raw, args.out_dir).first()
        print(json.dumps(summary.asDict(), default=str, indent=2))
        return 0
    result = getattr(jobs, args.name)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
