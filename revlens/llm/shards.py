"""Even shards by best-fit-decreasing bin packing.

Documents with equal texts form a group that stays together. Groups, from the
largest to the smallest, go into the fullest shard that still has room, found in
a balanced tree of the shards' remaining room. The capacity is the smallest for
which the wanted number of shards suffices, so that all shards end up almost
equally large.

Only the packing of sizes is sequential, and it never sees the groups: they are
counted by size class (sizes rounded up to 11 significant bits, about 50,000
classes for any input), and equal sizes are packed in runs. Each group then
finds its shard from its rank within its class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.running_totals import with_running_total
from revlens.session import checkpoint

PRECISION = 11
PIECES_PER_SHARD = 16


class RoomTree:
    """A treap of (room, shard), to find the least room that is large enough.

    Priorities are a hash of the shard number, so the shape is reproducible.
    """

    def __init__(self):
        self.root = None

    def _merge(self, a, b):
        if not a or not b:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b

    def _split(self, node, key):
        """The nodes below key, and the others."""
        if not node:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        node = [(room, shard), (shard * 2654435761 + 97) % 2**32, None, None]
        self.root = self._merge(self._merge(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room of at least size."""
        low, high = self._split(self.root, (size, -1))
        if not high:
            self.root = low
            return None
        node = high
        while node[2]:
            node = node[2]
        _, high = self._split(high, (node[0][0], node[0][1] + 1))
        self.root = self._merge(low, high)
        return node[0]


def pack_classes(classes: Sequence[tuple[int, int]], capacity: int) -> tuple[int, list[tuple[int, int, int, int]]]:
    """Best-fit-decreasing packing of (size, count) classes into shards of fixed capacity.

    Returns the number of shards and runs (size, first, end, shard): the class's
    items first to end - 1 lie in that shard. The tightest shard stays the
    tightest while it fills, so a run is placed at once.
    """
    tree, shards, runs = RoomTree(), 0, []
    for size, count in sorted(classes, reverse=True):
        done = 0
        while done < count:
            found = tree.take_tightest(size)
            if found is None:
                found = (max(capacity, size), shards)
                shards += 1
            room, shard = found
            fit = min(count - done, room // size)
            runs.append((size, done, done + fit, shard))
            tree.add(room - fit * size, shard)
            done += fit
    return shards, runs


def pack_evenly(classes: Sequence[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """The runs of a packing into at most `shards` shards of the smallest capacity that bisection finds."""
    total = sum(size * count for size, count in classes)
    if not total:
        return []
    low, high = max(-(-total // shards), max(classes)[0]), total
    best = pack_classes(classes, high)[1]
    step = max(1, total // shards // 2048)
    reach = step
    while low < high:  # widening steps first: the answer is close above the mean
        middle = min(low + reach, high) if reach else (low + high) // 2
        used, runs = pack_classes(classes, middle)
        if used <= shards:
            best, high, reach = runs, middle, 0
        else:
            low, reach = middle + 1, reach * 4
        if not reach and high - low < step:
            break
    return best


def _class_size(weight):
    """weight rounded up to PRECISION significant bits."""
    unit = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(weight)) + 1 - PRECISION, F.lit(0)))
    return (F.ceil(weight / unit) * unit).cast("long")


def shard_documents(
    docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16
) -> DataFrame:
    """Per document: id, size (UTF-8 bytes plus overhead), text_crc32, shard and slot.

    Documents with equal texts share a shard. Only a group larger than a whole
    shard is dealt out, by a hash of the ids, in pieces of about a sixteenth of
    a shard. Slots number a shard's documents from 0 without gaps, in a random
    order that reruns repeat. A null text counts as empty; rows with null or
    repeated ids are documents of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpoint(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ))
    totals = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size")).first()
    n_rows, fair = totals["rows"], math.ceil((totals["size"] or 0) / shards)
    same_text = ["size", "text_crc32", "text_hash"]
    groups = checkpoint(rows.groupBy(same_text).agg(F.count(F.lit(1)).alias("copies")))
    # Fewer than `shards` groups can be larger than a fair shard, so this table is tiny.
    weight = F.col("copies") * F.col("size")
    large = groups.where(weight > fair).select(
        *same_text, F.ceil(weight * PIECES_PER_SHARD / F.lit(max(fair, 1))).alias("pieces")
    )
    spread = F.pmod(F.xxhash64("id", F.lit("piece")), F.coalesce("pieces", F.lit(1)))
    rows = rows.join(F.broadcast(large), same_text, "left").withColumn("piece", spread).drop("pieces")
    unit = [*same_text, "piece"]
    units = checkpoint(
        rows.groupBy(unit).agg(F.sum("size").alias("weight"))
        .withColumns({"class": _class_size(F.col("weight")), "key": F.xxhash64(*unit)})
    )
    classes = units.groupBy("class").agg(F.count(F.lit(1)).alias("n")).toPandas()
    runs = pack_evenly([(int(s), int(n)) for s, n in zip(classes["class"], classes["n"])], shards)
    plan = docs.sparkSession.createDataFrame(
        pd.DataFrame(runs, columns=["class", "first", "end", "shard"]).astype("int64"),
        "class long, first long, end long, shard long",
    )
    ranked = with_running_total(units, "class", "key", F.lit(1), "rank", *unit, n_rows=n_rows)
    placed = ranked.join(F.broadcast(plan), "class").where(
        (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    )
    sharded = checkpoint(
        rows.join(placed.select(*unit, F.col("shard").cast("int").alias("shard")), unit)
        .select("id", "size", "text_crc32", "shard", F.xxhash64("id", "text_hash", F.lit("slot")).alias("key"))
    )
    slotted = with_running_total(sharded, "shard", "key", F.lit(1), "slot", "id", "text_crc32", n_rows=n_rows)
    return slotted.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
