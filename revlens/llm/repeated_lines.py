r"""Removal of lines that many documents share, with two Bloom filters.

Most lines of a corpus occur once, and those need not move. A first pass keeps two
filters over the lines' hashes: one has every hash seen, the other those that were
seen again. Each task fills its own pair; merging pairs also marks what two tasks
have both seen. A second pass over the documents asks the second filter. Only lines
that it suspects are sent on, as digests, and counted exactly: a false suspicion
costs a few bytes and never a line.

The filters grow with the number of documents up to `MAX_BITS`, so what is
broadcast is bounded. Beyond that more lines are suspected and counted, with the same result.

Lines are compared by their key: white space is stripped at both ends and A-Z are
lower-cased.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import checkpoint, fresh_work_path

MIN_BITS, MAX_BITS, BITS_PER_DOCUMENT = 1 << 20, 1 << 30, 256
PLACES = 3
SEGMENT = 1 << 14  # bytes of a filter that travel as one row


def _places(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The bits of a filter that stand for each hash."""
    step = hashes >> np.uint64(32) | np.uint64(1)
    last = np.uint64(8 * len(held) - 1)
    return np.stack([(hashes + np.uint64(i) * step) & last for i in range(PLACES)]).astype(np.int64)


def _all_set(held: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (held[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=0)


def may_hold(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in a Bloom filter; never False for one that is."""
    return _all_set(held, _places(held, hashes))


class SeenTwice:
    """Two Bloom filters over 64-bit hashes: `once` has all that were added, `twice` those added again."""

    def __init__(self, bits: int):
        self.once, self.twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        found, times = np.unique(hashes, return_counts=True)
        places = _places(self.once, found)
        again = places[:, (times > 1) | _all_set(self.once, places)]
        for held, which in ((self.twice, again), (self.once, places)):
            np.bitwise_or.at(held, which >> 3, np.left_shift(1, which & 7).astype(np.uint8))


def merge_pairs(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The (once, twice) filters of everything that went into either pair."""
    return one[0] | two[0], one[1] | two[1] | (one[0] & two[0])


def line_keys(text: str | None) -> list[bytes]:
    """The keys of a text's lines; a null or empty text has one empty line."""
    return [line.strip().lower() for line in (text or "").encode().split(b"\n")]


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars)


def seen_twice(texts: DataFrame, bits: int, min_chars: int = 1) -> np.ndarray:
    """The second filter over the lines of all texts (one column, `text`); a key counts once a text."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = SeenTwice(bits)
        for batch in batches:
            keys = [key for text in batch["text"] for key in set(line_keys(text)) if _long_enough(key, min_chars)]
            seen.add(_hashes(keys))
        for number, start in enumerate(range(0, bits // 8, SEGMENT)):
            pair = [held[start : start + SEGMENT] for held in (seen.once, seen.twice)]
            if pair[0].any():
                yield pd.DataFrame([(number, *(zlib.compress(part, 1) for part in pair))], columns=["segment", "once", "twice"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, merged = None, None
        for segment, *packed in (row for batch in batches for row in batch.itertuples(index=False)):
            pair = tuple(np.frombuffer(zlib.decompress(part), np.uint8) for part in packed)
            if segment == current:
                merged = merge_pairs(merged, pair)
                continue
            if merged is not None:
                yield pd.DataFrame({"segment": [current], "twice": [merged[1].tobytes()]})
            current, merged = segment, pair
        if merged is not None:
            yield pd.DataFrame({"segment": [current], "twice": [merged[1].tobytes()]})

    pairs = texts.mapInPandas(fill, "segment int, once binary, twice binary")
    whole = np.zeros(bits // 8, np.uint8)
    by_segment = pairs.repartition("segment").sortWithinPartitions("segment")
    for row in by_segment.mapInPandas(merge, "segment int, twice binary").collect():
        start = row["segment"] * SEGMENT
        whole[start : start + SEGMENT] = np.frombuffer(row["twice"], np.uint8)
    return whole


def _without_lines(lines: Column, dropped: Column) -> Column:
    """The array of lines without those at the given sorted places: the runs between them, joined."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda place: place + 1))
    ends = F.concat(dropped, F.array(F.size(lines)))
    runs = F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("start"), (end - start).alias("size")))
    return F.flatten(F.transform(runs, lambda run: F.slice(lines, run["start"] + 1, run["size"])))


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    filter_bits: int | None = None,
) -> DataFrame:
    """Per document: its id, n_lines, n_dropped and its text without the lines that min_documents or more share.

    With keep_first the first occurrence stays: the first such line of the document
    with the smallest id (rows without an id come last). Keys shorter than min_chars
    code points always stay. A null text counts as one empty line and stays null. Rows
    with equal id and text each count as a document, and each keeps what the first
    may keep. Other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    if filter_bits is None:
        filter_bits = min(MAX_BITS, max(MIN_BITS, 1 << (docs.count() * BITS_PER_DOCUMENT).bit_length()))
    text = F.col(text_col)
    twice = spark.sparkContext.broadcast(seen_twice(docs.select(text.alias("text")), filter_bits, min_chars))

    def suspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, doc, content in zip(batch["row_key"], batch["id"], batch["text"]):
                keys, places = line_keys(content), {}
                for place in np.flatnonzero(may_hold(twice.value, _hashes(keys))).tolist():
                    if _long_enough(keys[place], min_chars):
                        places.setdefault(keys[place], []).append(place)
                found += [(key, doc, hashlib.md5(line).digest(), where) for line, where in places.items()]
            yield pd.DataFrame(found, columns=["row_key", "id", "line", "places"])

    doc_id = F.col(id_col).cast("string")
    row_key = F.unhex(F.md5(F.concat_ws("\n", F.coalesce(doc_id, F.lit("")), text)))
    suspects = docs.select(row_key.alias("row_key"), doc_id.alias("id"), text.alias("text")).mapInPandas(
        suspect, "row_key binary, id string, line binary, places array<int>"
    )
    # Equal rows become one here, before anything is gathered by document.
    suspects = checkpoint(suspects.groupBy("row_key", "id", "line", "places").agg(F.count(F.lit(1)).alias("documents")))
    # The first document: the smallest id, in the order of its own type.
    place = F.struct(F.col("id").isNull(), F.col("id").cast(docs.schema[id_col].dataType), "row_key")
    repeated = (
        suspects.groupBy("line")
        .agg(F.sum("documents").alias("documents"), F.min(place)["row_key"].alias("first"))
        .where(F.col("documents") >= min_documents)
    )
    drops = suspects.join(repeated.select("line", "first"), "line")
    if keep_first:
        later = F.expr("slice(places, 2, size(places))")
        drops = drops.withColumn("places", F.when(F.col("row_key") == F.col("first"), later).otherwise(F.col("places")))
    # Written, so that Spark knows its size: the texts only move where it is too large to be broadcast.
    path = fresh_work_path(spark, "repeated-lines")
    drops.groupBy("row_key").agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("dropped")).where(
        F.size("dropped") > 0
    ).write.parquet(path)
    # Lines are split below the join, once per document.
    lines = docs.select(
        F.col(id_col), row_key.alias("_row_key"), text.isNull().alias("_no_text"),
        F.split(F.coalesce(text, F.lit("")), "\n").alias("_lines"),
    )
    dropped = spark.read.parquet(path).withColumnRenamed("row_key", "_row_key")
    kept = F.when(F.col("dropped").isNull(), F.col("_lines")).otherwise(_without_lines(F.col("_lines"), F.col("dropped")))
    return lines.join(dropped, "_row_key", "left").select(
        F.col(id_col), F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(~F.col("_no_text"), F.array_join(kept, "\n")).alias(text_col),
    )
