"""Streaming jobs: rows arrive as several files over two runs with a restart in
between; the final result must equal the batch report over the whole table."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import quality as Q
from revlens.plans.tables import Tables
from revlens.sources.loaders import normalise_reviews
from revlens.streaming import jobs
from revlens.streaming.bursts import REVIEW_BURSTS_SQL, find_bursts
from revlens.streaming.sinks import EpochSink, read_epochs
from tests.compare import assert_same, duck


def _arrive(src: str, folder: str, table: str, parts: int, which: range):
    """Write slices `which` of the table, split into `parts` files, into folder."""
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    for i in which:
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"{table}-{i:03d}.parquet"))


def _two_runs(spark, roots, scratch, table, start, read, parts=4, **kw):
    src = os.path.join(roots["odd"], f"{table}.parquet")
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    paths = jobs.StreamPaths.under(os.path.join(scratch, "job"))
    source = jobs.FileStream(folder, schemas.RAW_SCHEMAS[table], glob="*.parquet", max_files_per_trigger=1)
    _arrive(src, folder, table, parts, range(0, parts // 2))
    start(spark, source, paths=paths, available_now=True, **kw).awaitTermination()
    # Restart from the checkpoint after more files arrived.
    _arrive(src, folder, table, parts, range(parts // 2, parts))
    start(spark, source, paths=paths, available_now=True, **kw).awaitTermination()
    return read(spark, paths)


@pytest.fixture()
def odd(spark, roots):
    return Tables(spark, roots["odd"])


def test_stream_tip_counts(spark, roots, scratch, odd):
    got = _two_runs(spark, roots, scratch, "tip", jobs.start_tip_counts, jobs.read_tip_counts)
    want = odd.tips().groupBy("business_id").count()
    assert_same(got.collect(), want.collect(), False)


def test_stream_business_daily_reviews(spark, roots, scratch, odd):
    got = _two_runs(
        spark, roots, scratch, "review", jobs.start_business_daily_reviews, jobs.read_business_daily_reviews
    )
    once = odd.reviews().where(F.col("date").isNotNull()).dropDuplicates(["review_id"])
    want = once.groupBy("business_id", F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    assert_same(got.collect(), want.collect(), False)


def test_stream_review_ingest_drops_redeliveries(spark, roots, scratch, odd):
    got = _two_runs(spark, roots, scratch, "review", jobs.start_review_ingest, jobs.read_review_ingest)
    assert got.count() == odd.reviews().select("review_id").distinct().count()
    assert got.select("review_id").distinct().count() == got.count()


def test_stream_review_quarantine(spark, roots, scratch, odd):
    got = _two_runs(
        spark, roots, scratch, "review",
        lambda s, src, **kw: jobs.start_review_quarantine(s, src, odd.business(), odd.users(), **kw),
        jobs.read_review_quarantine,
    )
    want = Q.review_quarantine(odd.reviews(), odd.business(), odd.users())
    assert_same(got.collect(), want.collect(), False)


def test_stream_review_bursts_late_rows_and_quiet_businesses(spark, roots, scratch):
    want = duck(roots["odd"]).sql(REVIEW_BURSTS_SQL).fetchall()
    start = lambda *args, **kw: jobs.start_review_bursts(*args, quiet_ms=1, **kw)
    got = _two_runs(spark, roots, scratch, "review", start, jobs.read_review_bursts)
    assert_same(got.drop("closed").collect(), want, False)
    # Reviews that come once more count for nothing, so every business has been quiet since.
    folder = os.path.join(scratch, "in")
    _arrive(os.path.join(roots["odd"], "review.parquet"), folder, "again", 4, range(0, 1))
    paths = jobs.StreamPaths.under(os.path.join(scratch, "job"))
    source = jobs.FileStream(folder, schemas.RAW_REVIEW, glob="*.parquet", max_files_per_trigger=1)
    start(spark, source, paths=paths, available_now=True).awaitTermination()
    closed = jobs.read_review_bursts(spark, paths)
    assert_same(closed.drop("closed").collect(), want, False)
    assert {row.closed for row in closed.collect()} == {True}


def test_bursts_equal_checking_every_day():
    pick = random.Random(5)
    for _ in range(200):
        daily = {day: pick.choice([1, 1, 2, 5]) for day in pick.sample(range(-60, 90), pick.randint(1, 30))}
        week = lambda last, size: sum(daily.get(day, 0) for day in range(last - size + 1, last + 1))
        want, open_since = [], None
        for day in range(-70, 140):
            busy = week(day, 7) >= 3 and week(day, 7) > week(day - 7, 28)
            if busy and open_since is None:
                open_since = day
            elif not busy and open_since is not None:
                want.append((open_since, day - 1, max(week(d, 7) for d in range(open_since, day))))
                open_since = None
        days = np.array(sorted(daily), np.int64)
        assert find_bursts(days, np.array([daily[day] for day in days.tolist()], np.int64), 3) == want


def test_epoch_sink_replay_is_counted_once(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    sink = EpochSink(scratch, {"out": lambda b: b})
    sink(rows, 0)
    sink(rows, 0)  # the same epoch run again after a failure
    sink(rows.where("k = 'a'"), 1)
    got = read_epochs(spark, os.path.join(scratch, "out"), "k string, v bigint")
    assert sorted((r.k, r.v, r._epoch) for r in got.collect()) == [("a", 1, 0), ("a", 1, 1), ("b", 2, 0)]


def test_registered_stream_jobs_equal_batch_reports(spark, roots):
    from revlens.plans import reports

    root = roots["odd"]
    assert_same(jobs.stream_reviews_per_year(spark, root).collect(),
                reports.reviews_per_year(spark, root).collect(), True)
    assert_same(jobs.stream_checkins_per_hour(spark, root).collect(),
                reports.checkins_per_hour(spark, root).collect(), True)
    assert_same(jobs.stream_top_words(spark, root).collect(), reports.top_words(spark, root).collect(), True)
    assert_same(jobs.stream_review_quarantine(spark, root).collect(),
                reports.review_quarantine(spark, root).collect(), False)
    active = reports.business_activity(spark, root).where(F.col("checkin_count") > 0)
    assert_same(jobs.stream_business_activity(spark, root).collect(),
                active.select("business_id", "name", "city", "checkin_count").collect(), False)
    tips = Tables(spark, root).tips().groupBy("business_id").count()
    assert_same(jobs.stream_tip_counts(spark, root).collect(), tips.collect(), False)
    landed = jobs.stream_review_ingest(spark, root)
    assert landed.count() == reports.review_upsert(spark, root).count()


def test_streaming_command_line_runs_a_job_once(spark, roots, scratch):
    from revlens.plans import reports
    from revlens.streaming.__main__ import main

    work = os.path.join(scratch, "work")
    main(["checkins_per_hour", roots["odd"], work, "--glob", "checkin.parquet", "--once"])
    got = jobs.read_checkins_per_hour(spark, jobs.StreamPaths.under(work))
    assert_same(got.collect(), reports.checkins_per_hour(spark, roots["odd"]).collect(), True)


def test_compaction_keeps_results(spark, roots, scratch, odd):
    src = os.path.join(roots["odd"], "tip.parquet")
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    paths = jobs.StreamPaths.under(os.path.join(scratch, "job"))
    source = jobs.FileStream(folder, schemas.RAW_TIP, glob="*.parquet", max_files_per_trigger=1)
    for arriving in (range(0, 2), range(2, 4)):
        _arrive(src, folder, "tip", 6, arriving)
        jobs.start_tip_counts(spark, source, paths, available_now=True).awaitTermination()
        first = jobs.compact(spark, "tip_counts", paths)
        assert jobs.compact(spark, "tip_counts", paths) == first  # compacting again changes nothing
    # More micro-batches after the last snapshot: read = snapshot + newer epochs.
    _arrive(src, folder, "tip", 6, range(4, 6))
    jobs.start_tip_counts(spark, source, paths, available_now=True).awaitTermination()
    want = odd.tips().groupBy("business_id").count()
    assert_same(jobs.read_tip_counts(spark, paths).collect(), want.collect(), False)


def test_streaming_command_line_compacts(spark, roots, scratch):
    from revlens.streaming.__main__ import main

    work = os.path.join(scratch, "work")
    main(["tip_counts", roots["odd"], work, "--glob", "tip.parquet", "--once"])
    main(["compact", "tip_counts", work])
    assert jobs.read_tip_counts(spark, jobs.StreamPaths.under(work)).count() > 0
