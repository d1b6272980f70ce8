"""Command line: run one job over a dataset root.

    python -m revlens QUERY ROOT [--out PATH] [--show N] [--master URL]
        [--fmt json] [--column OURS=THEIRS ...] [--landed] [--words RAW_ROOT] [--to FOLDER]

QUERY is the name of a batch job (revlens.plans.reports) or a streaming job
(revlens.streaming.jobs); ROOT holds the raw tables as <name>.parquet, or as
<name>.json with --fmt json. --column names a column that the files call
differently. With --landed, ROOT holds tables landed by ingest_raw_tables, and
--words the folder of the word lists. These four options are for batch jobs. --to is
the folder that ingest_raw_tables lands the tables in. With
--out the result is written as Parquet, otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from revlens.plans import reports
from revlens.plans.tables import LandedTables, Tables
from revlens.session import build_session
from revlens.streaming import jobs


def available() -> dict:
    found = {}
    for module in (reports, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", help="job name, or 'list' to print the names")
    parser.add_argument("root", nargs="?", help="dataset root holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--fmt", choices=("parquet", "json"), default="parquet", help="file format of the raw tables")
    parser.add_argument("--column", action="append", default=[], metavar="OURS=THEIRS", help="name of a column in the files")
    parser.add_argument("--landed", action="store_true", help="ROOT holds landed tables")
    parser.add_argument("--words", help="dataset root of the word lists, with --landed")
    parser.add_argument("--to", help="folder to land tables in (ingest_raw_tables only)")
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit)")
    args = parser.parse_args(argv)
    found = available()
    if args.query == "list":
        for name in sorted(found):
            summary = " ".join((found[name].__doc__ or "").strip().split("\n\n")[0].split())
            print(f"{name:40s} {summary}")
        return
    if args.query not in found or not args.root:
        parser.error(f"unknown job or missing root; choose from: {', '.join(sorted(found))}")
    if any("=" not in pair for pair in args.column):
        parser.error("--column takes OURS=THEIRS")
    special = args.landed or args.fmt != "parquet" or args.column
    if special and found[args.query].__module__ == jobs.__name__:
        parser.error("streaming jobs read raw Parquet tables")
    if args.to and args.query != "ingest_raw_tables":
        parser.error("--to is for ingest_raw_tables")
    spark = build_session(args.master)
    root = args.root
    if args.landed:
        root = LandedTables(spark, root, args.words)
    elif special:
        root = Tables(spark, root, args.fmt, dict(pair.split("=", 1) for pair in args.column))
    result = found[args.query](spark, root, **({"target_root": args.to} if args.to else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
