"""Replay-safe micro-batch sinks for Structured Streaming.

A micro-batch that fails after writing is run again with the same epoch id and
the same input (file-source offsets are logged before the batch runs, and
state is reloaded from the previous version), so it produces the same rows.
EpochSink writes each attempt of an epoch to its own folder and readers take
exactly one committed attempt per epoch: a replay never doubles rows and
nothing has to be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources import files

EPOCH_COL = "_epoch"


class EpochSink:
    """foreachBatch target: writes named outputs of each micro-batch under <root>/<output>/epoch=N/."""

    def __init__(self, root: str, outputs: dict[str, Callable[[DataFrame], DataFrame]]):
        self.root = root.rstrip("/")
        self.outputs = outputs

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        attempt = uuid.uuid4().hex
        if len(self.outputs) > 1:
            batch = batch.persist()
        try:
            for name, make in self.outputs.items():
                rows = make(batch).withColumn(EPOCH_COL, F.lit(int(epoch_id)).cast("bigint"))
                rows.write.mode("errorifexists").parquet(f"{self.root}/{name}/epoch={int(epoch_id):012d}/{attempt}")
        finally:
            if len(self.outputs) > 1:
                batch.unpersist()


def read_epochs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of one output of an EpochSink, one committed attempt per epoch.

    schema is the output's DDL without the epoch column; the result carries
    the epoch as `_epoch`.
    """
    chosen = []
    for epoch in files.subfolders(spark, folder):
        attempts = files.complete_subfolders(spark, epoch)
        if attempts:
            chosen.append(attempts[0])
    full = f"{schema}, {EPOCH_COL} bigint"
    if not chosen:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*chosen)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """From a changelog of updated aggregate rows, the newest row of every key."""
    values = [c for c in changes.columns if c not in keys and c != EPOCH_COL]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH_COL)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _epoch_number(folder: str) -> int:
    return int(folder.rstrip("/").rsplit("epoch=", 1)[1])


def newest_committed_before(spark: SparkSession, folder: str, epoch_id: int | None = None) -> str | None:
    """The committed attempt of the newest epoch below epoch_id (any epoch if None)."""
    for epoch in reversed(files.subfolders(spark, folder)):
        if epoch_id is not None and _epoch_number(epoch) >= epoch_id:
            continue
        attempts = files.complete_subfolders(spark, epoch)
        if attempts:
            return attempts[0]
    return None


class RunningTopK:
    """foreachBatch target keeping the current top k of a running count.

    Counts only grow, so the top k after a micro-batch lies within the top k
    before it plus the keys this micro-batch updated: each epoch merges at most
    k + (updated keys) rows, never the full table of counts. Updated counts are
    also kept as a changelog (`changes`), and each epoch's top k under `top`.
    """

    def __init__(self, root: str, key: str, count: str, k: int):
        self.root = root.rstrip("/")
        self.key, self.count, self.k = key, count, k

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        from revlens.operators.ranking import asc, desc, top_k

        spark = batch.sparkSession
        attempt = uuid.uuid4().hex
        epoch = F.lit(int(epoch_id)).cast("bigint")
        batch = batch.select(self.key, self.count).persist()
        try:
            batch.withColumn(EPOCH_COL, epoch).write.mode("errorifexists").parquet(
                f"{self.root}/changes/epoch={int(epoch_id):012d}/{attempt}"
            )
            fresh = batch.withColumn("_new", F.lit(1))
            previous = newest_committed_before(spark, f"{self.root}/top", int(epoch_id))
            if previous:
                old = spark.read.parquet(previous).select(self.key, self.count).withColumn("_new", F.lit(0))
                # A key updated in this batch carries its new count; drop its old top-k row.
                old = old.join(batch.select(self.key), self.key, "left_anti")
                fresh = fresh.unionByName(old)
            top = top_k(fresh.drop("_new"), self.k, [desc(self.count), asc(self.key)])
            top.withColumn(EPOCH_COL, epoch).write.mode("errorifexists").parquet(
                f"{self.root}/top/epoch={int(epoch_id):012d}/{attempt}"
            )
        finally:
            batch.unpersist()


def _snapshots(folder: str) -> str:
    return f"{folder.rstrip('/')}_snapshots"


def _current_changes(spark: SparkSession, folder: str, schema: str) -> tuple[DataFrame, int | None]:
    """Rows of the newest committed snapshot plus every committed epoch after it."""
    snapshot = newest_committed_before(spark, _snapshots(folder))
    start = _epoch_number(snapshot.rsplit("/", 1)[0]) if snapshot else -1
    chosen = [snapshot] if snapshot else []
    newest = start if snapshot else None
    for epoch in files.subfolders(spark, folder):
        number = _epoch_number(epoch)
        if number <= start:
            continue
        attempts = files.complete_subfolders(spark, epoch)
        if attempts:
            chosen.append(attempts[0])
            newest = number
    full = f"{schema}, {EPOCH_COL} bigint"
    if not chosen:
        return spark.createDataFrame([], full), None
    return spark.read.schema(full).parquet(*chosen), newest


def read_changelog(spark: SparkSession, folder: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest row per key of a changelog written by EpochSink or RunningTopK."""
    changes, _ = _current_changes(spark, folder, schema)
    return latest_per_key(changes, keys)


def compact_changelog(spark: SparkSession, folder: str, schema: str, keys: list[str]) -> int | None:
    """Fold the committed epochs of a changelog into a snapshot; returns its epoch.

    The snapshot holds the newest row per key as of the newest committed
    epoch N. Readers then combine it with epochs after N only, so reading
    stays proportional to the keys plus recent changes however long the
    stream has run. Safe while the stream runs: epochs committed later are
    newer than N. Old epoch folders are left in place.
    """
    changes, newest = _current_changes(spark, folder, schema)
    if newest is None:
        return None
    latest = latest_per_key(changes, keys).withColumn(EPOCH_COL, F.lit(newest).cast("bigint"))
    latest.write.mode("errorifexists").parquet(f"{_snapshots(folder)}/epoch={newest:012d}/{uuid.uuid4().hex}")
    return newest
