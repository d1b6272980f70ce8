"""Command line: run a streaming job continuously over a folder of arriving files.

    python -m revlens.streaming JOB SOURCE_FOLDER WORK_FOLDER [--every "1 minute"]
        [--glob "*.parquet"] [--fmt parquet] [--tables RAW_ROOT] [--once] [--max-files 1000]
    python -m revlens.streaming compact JOB WORK_FOLDER

JOB is one of the names printed by `list`. The job keeps its checkpoint and
output under WORK_FOLDER; stopping and starting it again resumes without
losing or double-counting rows. Jobs that join fixed tables (business
activity, review quarantine) read them from --tables. With --once the job
processes what has arrived and stops. A backlog is taken in micro-batches of at
most --max-files files. `compact` snapshots the running counts
of a job (it may keep running) so that reading them skips old micro-batches.
"""

from __future__ import annotations

import argparse

from revlens import schemas
from revlens.plans.tables import Tables
from revlens.session import build_session
from revlens.streaming import jobs

# Job name -> (raw table arriving, whether fixed tables are needed)
JOBS = {
    "review_ingest": ("review", False),
    "reviews_per_year": ("review", False),
    "business_daily_reviews": ("review", False),
    "checkins_per_hour": ("checkin", False),
    "business_activity": ("checkin", True),
    "word_counts": ("review", False),
    "tip_counts": ("tip", False),
    "review_bursts": ("review", False),
    "review_quarantine": ("review", True),
}


def start(name: str, spark, source: jobs.FileStream, paths: jobs.StreamPaths, tables: Tables | None, **trigger):
    fn = getattr(jobs, f"start_{name}")
    if name == "business_activity":
        return fn(spark, source, tables.business(), paths, **trigger)
    if name == "review_quarantine":
        return fn(spark, source, tables.business(), tables.users(), paths, **trigger)
    return fn(spark, source, paths, **trigger)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="revlens.streaming", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source", nargs="?", help="folder the raw files arrive in")
    parser.add_argument("work", nargs="?", help="folder for the checkpoint and output")
    parser.add_argument("--every", default="1 minute", help="micro-batch interval")
    parser.add_argument("--glob", default=None, help="only files whose names match")
    parser.add_argument("--fmt", default="parquet", help="file format of the arriving files")
    parser.add_argument("--tables", default=None, help="dataset root of the fixed tables")
    parser.add_argument("--max-files", type=int, default=1000, help="most files in one micro-batch")
    parser.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    parser.add_argument("--master", help="Spark master URL")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return
    if args.job == "compact":
        name, work = args.source, args.work
        if name not in jobs.CHANGELOGS or not work:
            parser.error(f"compact takes a job with running counts: {', '.join(sorted(jobs.CHANGELOGS))}")
        spark = build_session(args.master)
        print(jobs.compact(spark, name, jobs.StreamPaths.under(work)))
        return
    if args.job not in JOBS or not args.source or not args.work:
        parser.error(f"choose a job from: {', '.join(sorted(JOBS))}, and give SOURCE and WORK folders")
    table, needs_tables = JOBS[args.job]
    if needs_tables and not args.tables:
        parser.error(f"{args.job} joins fixed tables; pass --tables")
    spark = build_session(args.master)
    source = jobs.FileStream(args.source, schemas.RAW_SCHEMAS[table], args.glob, args.fmt, args.max_files)
    tables = Tables(spark, args.tables) if args.tables else None
    trigger = {"available_now": True} if args.once else {"processing_time": args.every}
    query = start(args.job, spark, source, jobs.StreamPaths.under(args.work), tables, **trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
