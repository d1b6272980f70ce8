"""Streaming reports: the batch reports kept up to date as rows arrive.

Every job reads a folder of raw files as a stream with a declared schema and
keeps its progress and state in a checkpoint folder, so a stopped job resumes
where it left off without losing or double-counting rows. Running counts are
emitted in update mode to a replay-safe changelog (see sinks.EpochSink) whose
newest row per key is the current result.

Each job has three parts: start_* starts the query (any trigger), read_*
reads its current result, and the (spark, root) function runs it over a
dataset root to the end of the available data and returns the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens import schemas
from revlens.functions.text import plain_words
from revlens.operators import quality
from revlens.operators.ranking import asc, desc
from revlens.plans.tables import Tables
from revlens.session import fresh_work_path
from revlens.sources import loaders
from revlens.streaming.bursts import BURSTS, QUIET_MS, watch_bursts
from revlens.streaming.sinks import (
    EpochSink,
    RunningTopK,
    compact_changelog,
    newest_committed_before,
    read_changelog,
    read_epochs,
)


@dataclass(frozen=True)
class FileStream:
    """A folder that raw files of one table arrive in (optionally only names matching glob)."""

    folder: str
    schema: object
    glob: str | None = None
    fmt: str = "parquet"
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema).format(self.fmt)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.load(self.folder)


def table_stream(root: str, table: str, fmt: str = "parquet") -> FileStream:
    """The raw table <root>/<table>.<fmt> read as a stream."""
    return FileStream(root, schemas.RAW_SCHEMAS[table], glob=f"{table}.{fmt}", fmt=fmt)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and writes its output."""

    checkpoint: str
    output: str

    @staticmethod
    def under(folder: str) -> "StreamPaths":
        folder = folder.rstrip("/")
        return StreamPaths(f"{folder}/checkpoint", f"{folder}/output")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def _start_changelog(
    updates: DataFrame,
    paths: StreamPaths,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    sink = EpochSink(paths.output, {"changes": lambda b: b})
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(sink)
    )
    return _trigger(writer, available_now, processing_time).start()


# Running-count jobs: their changelog row schema and key columns.
CHANGELOGS = {
    "reviews_per_year": ("year int, review_count bigint", ["year"]),
    "business_daily_reviews": ("business_id string, day date, review_count bigint", ["business_id", "day"]),
    "checkins_per_hour": ("hour int, checkin_count bigint", ["hour"]),
    "business_activity": (
        "business_id string, name string, city string, checkin_count bigint", ["business_id"]
    ),
    "word_counts": ("word string, word_count bigint", ["word"]),
    "tip_counts": ("business_id string, tip_count bigint", ["business_id"]),
    "review_bursts": (BURSTS, ["business_id"]),
}


def _changes(spark: SparkSession, paths: StreamPaths, job: str) -> DataFrame:
    schema, keys = CHANGELOGS[job]
    return read_changelog(spark, f"{paths.output}/changes", schema, keys)


def compact(spark: SparkSession, job: str, paths: StreamPaths) -> int | None:
    """Snapshot the running counts of a job so later reads skip its old micro-batches."""
    schema, keys = CHANGELOGS[job]
    return compact_changelog(spark, f"{paths.output}/changes", schema, keys)


def _run(spark: SparkSession, name: str, start, read, **kwargs) -> DataFrame:
    """Run a job to the end of the available data in a fresh folder and read its result.

    A stream fixes its number of state partitions when it first starts, from
    spark.sql.shuffle.partitions; a one-shot run uses one per core. The query
    keeps its own copy of the session settings, so the session's value is put
    back as soon as the query has started.
    """
    paths = StreamPaths.under(fresh_work_path(spark, name))
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        query = start(spark, paths, **kwargs, available_now=True)
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    return read(spark, paths)


# ---- reviews landed once per review id -------------------------------------------


def start_review_ingest(
    spark: SparkSession, source: FileStream, paths: StreamPaths,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Append each new review_id, typed, to a Parquet table; re-deliveries are dropped.

    The set of seen ids is streaming state in the checkpoint, so a review
    delivered again after a restart is still dropped. The file sink's commit
    log makes the landed table exactly-once.
    """
    typed = loaders.normalise_reviews(source.read(spark)).dropDuplicates(["review_id"])
    writer = (
        typed.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", paths.checkpoint).option("path", paths.output)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_review_ingest(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(schemas.REVIEW).parquet(paths.output)


def stream_review_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land every review of root once, typed, through the streaming ingest; returns the landed table."""
    return _run(spark, "stream_review_ingest",
                lambda s, p, **kw: start_review_ingest(s, table_stream(root, "review"), p, **kw),
                read_review_ingest)


# ---- running counts ------------------------------------------------------------------


def start_reviews_per_year(
    spark: SparkSession, source: FileStream, paths: StreamPaths,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Running review rows per calendar year (late rows count in their own year)."""
    typed = loaders.normalise_reviews(source.read(spark))
    counts = typed.groupBy(F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("review_count"))
    return _start_changelog(counts, paths, available_now, processing_time)


def read_reviews_per_year(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _changes(spark, paths, "reviews_per_year").orderBy(
        F.col("year").asc_nulls_first()
    )


def stream_reviews_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Running review rows per calendar year over root's review table read as a stream."""
    return _run(spark, "stream_reviews_per_year",
                lambda s, p, **kw: start_reviews_per_year(s, table_stream(root, "review"), p, **kw),
                read_reviews_per_year)


def start_business_daily_reviews(
    spark: SparkSession, source: FileStream, paths: StreamPaths,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Distinct reviews per business and one-day window of review time.

    Windows are never closed (no watermark), so a review arriving however late
    revises its own day; re-delivered review ids are dropped by id state.
    """
    typed = loaders.normalise_reviews(source.read(spark)).where(F.col("date").isNotNull())
    once = typed.select("review_id", "business_id", "date").dropDuplicates(["review_id"])
    counts = once.groupBy("business_id", F.window("date", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("review_count")
    ).select("business_id", F.to_date(F.col("w.start")).alias("day"), "review_count")
    return _start_changelog(counts, paths, available_now, processing_time)


def read_business_daily_reviews(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _changes(spark, paths, "business_daily_reviews")


def stream_business_daily_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviews per business and day over root's review table read as a stream."""
    return _run(spark, "stream_business_daily_reviews",
                lambda s, p, **kw: start_business_daily_reviews(s, table_stream(root, "review"), p, **kw),
                read_business_daily_reviews)


def start_checkins_per_hour(
    spark: SparkSession, source: FileStream, paths: StreamPaths,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Running visits per hour of day (packed rows unfold into one row per visit)."""
    visits = loaders.normalise_checkins(source.read(spark))
    counts = visits.groupBy(F.hour("date").alias("hour")).agg(F.count(F.lit(1)).alias("checkin_count"))
    return _start_changelog(counts, paths, available_now, processing_time)


def read_checkins_per_hour(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _changes(spark, paths, "checkins_per_hour").orderBy(
        F.col("hour").asc_nulls_first()
    )


def stream_checkins_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Running visits per hour of day over root's check-in table read as a stream."""
    return _run(spark, "stream_checkins_per_hour",
                lambda s, p, **kw: start_checkins_per_hour(s, table_stream(root, "checkin"), p, **kw),
                read_checkins_per_hour)


def start_business_activity(
    spark: SparkSession, source: FileStream, business: DataFrame, paths: StreamPaths,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Running visits of known businesses.

    Visits are counted per business first, map side to begin with, so the join
    with the fixed business table meets one row per updated business however
    many visits the busiest one gets.
    """
    visits = loaders.normalise_checkins(source.read(spark))
    visited = visits.groupBy("business_id").agg(F.count(F.lit(1)).alias("checkin_count"))
    counts = visited.join(business.select("business_id", "name", "city"), "business_id").select(
        "business_id", "name", "city", "checkin_count"
    )
    return _start_changelog(counts, paths, available_now, processing_time)


def read_business_activity(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _changes(spark, paths, "business_activity")


def stream_business_activity(spark: SparkSession, root: str) -> DataFrame:
    """Running visits of known businesses over root's check-in table read as a stream."""
    business = Tables(spark, root).business()
    return _run(spark, "stream_business_activity",
                lambda s, p, **kw: start_business_activity(s, table_stream(root, "checkin"), business, p, **kw),
                read_business_activity)


def start_word_counts(
    spark: SparkSession, source: FileStream, paths: StreamPaths, k: int = 20,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Running counts of every plain word (the full counts are the streaming state),
    emitting the current top k after every micro-batch."""
    words = loaders.normalise_reviews(source.read(spark)).select(F.explode(plain_words("text")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(RunningTopK(paths.output, "word", "word_count", k))
    )
    return _trigger(writer, available_now, processing_time).start()


def read_top_words(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The top k words as of the newest committed micro-batch, most frequent first."""
    newest = newest_committed_before(spark, f"{paths.output}/top")
    if newest is None:
        return spark.createDataFrame([], "word string, word_count bigint")
    top = spark.read.parquet(newest).select("word", "word_count")
    return top.orderBy(desc("word_count"), asc("word"))


def read_word_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every word's current count, from the changelog."""
    return _changes(spark, paths, "word_counts")


def stream_top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Running top k plain words over root's review table read as a stream."""
    return _run(spark, "stream_top_words",
                lambda s, p, **kw: start_word_counts(s, table_stream(root, "review"), p, k=k, **kw),
                read_top_words)


def start_tip_counts(
    spark: SparkSession, source: FileStream, paths: StreamPaths,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Running tip rows per business id (known or not)."""
    tips = loaders.normalise_tips(source.read(spark))
    counts = tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("tip_count"))
    return _start_changelog(counts, paths, available_now, processing_time)


def read_tip_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _changes(spark, paths, "tip_counts")


def stream_tip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running tip rows per business over root's tip table read as a stream."""
    return _run(spark, "stream_tip_counts",
                lambda s, p, **kw: start_tip_counts(s, table_stream(root, "tip"), p, **kw),
                read_tip_counts)


# ---- bursts ----------------------------------------------------------------------------


def start_review_bursts(
    spark: SparkSession, source: FileStream, paths: StreamPaths, min_reviews: int = 3, quiet_ms: int = QUIET_MS,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Businesses whose review rate suddenly jumps (see revlens.streaming.bursts).

    Every micro-batch reports the bursts of the businesses that it has reviews of.
    Redelivered reviews count once, and late ones on their own day.
    """
    typed = loaders.normalise_reviews(source.read(spark)).where(F.col("date").isNotNull())
    once = typed.select("review_id", "business_id", "date").dropDuplicates(["review_id"])
    # Quiet businesses are closed in micro-batches without new rows. A run that ends with
    # the available rows would go on making those for ever, so it leaves them out.
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(not available_now).lower())
    try:
        return _start_changelog(watch_bursts(once, min_reviews, quiet_ms), paths, available_now, processing_time)
    finally:
        spark.conf.set(key, previous)


def read_review_bursts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per burst, and whether its business has been quiet since."""
    return _changes(spark, paths, "review_bursts").select("business_id", F.inline("bursts"), "closed")


def stream_review_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of reviews per business over root's review table read as a stream."""
    return _run(spark, "stream_review_bursts",
                lambda s, p, **kw: start_review_bursts(s, table_stream(root, "review"), p, **kw),
                read_review_bursts).drop("closed")


# ---- validation ------------------------------------------------------------------------

_REVIEW_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.REVIEW.fields)


def start_review_quarantine(
    spark: SparkSession, source: FileStream, business: DataFrame, users: DataFrame, paths: StreamPaths,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Validate arriving reviews against the fixed business and user tables.

    Each micro-batch writes its failing rows (review_id, reason) to the
    quarantine output and its passing rows to the clean output.
    """
    typed = loaders.normalise_reviews(source.read(spark))
    checked = quality.with_review_problems(typed, business, users)
    sink = EpochSink(paths.output, {"quarantine": quality.quarantine_rows, "clean": quality.clean_rows})
    writer = (
        checked.writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint).foreachBatch(sink)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_review_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_epochs(spark, f"{paths.output}/quarantine", "review_id string, reason string").drop("_epoch")


def read_clean_reviews(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_epochs(spark, f"{paths.output}/clean", _REVIEW_DDL).drop("_epoch")


def stream_review_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Failing reviews with reasons over root's review table read as a stream."""
    t = Tables(spark, root)
    return _run(spark, "stream_review_quarantine",
                lambda s, p, **kw: start_review_quarantine(
                    s, table_stream(root, "review"), t.business(), t.users(), p, **kw),
                read_review_quarantine)
