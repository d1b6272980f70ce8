"""SimHash near-duplicate detection with BK-trees.

A text's fingerprint is the bitwise majority of the hashes of its word
shingles; near copies get fingerprints that differ in few bits. Fingerprints
are linked when they differ in at most `radius` bits, and every document gets
the smallest document id it is linked to, directly or through others.

Finding the links does not compare all fingerprints. The free bits are cut into
radius + 1 runs; two linked fingerprints agree on at least one run, so both
lie in the shard named by that run's value. Two such cuts give shards of about
1/2^28 of all fingerprints. Each shard has a BK-tree, built and searched by the
task that owns the shard: a node's children are keyed by their Hamming distance
to it, so a search follows only the edges whose distance is within the radius
of its own. A crowded shard is cut again, which keeps every link, so no tree
exceeds `tree_size` fingerprints whatever the data.

Exact copies share a fingerprint and are grouped before any of this, so a text
repeated in a third of all documents is one tree node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.graph import connected_components
from revlens.session import checkpoint

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text.

    A-Z are lower-cased, words are runs without ASCII white space, shingles are
    consecutive words joined by one space (a shorter text is one shingle) and
    count as often as they occur. A text without words, or null, gives 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    digest = partial(xxhash.xxh64_digest, seed=SEED)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.frombuffer(b"".join(map(digest, shingles)), np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprint_column(text, shingle_words: int):
    @F.pandas_udf(T.LongType())
    def signed(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return signed(text)


class BKTree:
    """Fingerprints in a tree whose edges are labelled with Hamming distances."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while distance := (value ^ node[0]).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Every stored fingerprint at most radius bits away."""
        pending = [self.root]
        while pending:
            other, children = pending.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                yield other
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    pending.append(children[edge])


def shard_links(members: list[tuple[int, int]], radius: int) -> list[tuple[int, int]]:
    """Links (id, id) that connect all of a shard's fingerprints within the radius.

    members are (fingerprint, id) with distinct fingerprints. A link between two
    fingerprints that are already connected inside the shard is left out.
    """
    ids = {value & (2**BITS - 1): key for value, key in members}
    parent = {value: value for value in ids}

    def top(value: int) -> int:
        while parent[value] != value:
            parent[value] = value = parent[parent[value]]
        return value

    links, tree = [], None
    for value in ids:
        if tree is None:
            tree = BKTree(value)
            continue
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                links.append((ids[value], ids[other]))
        tree.add(value)
    return links


def _finer(mask: int, runs: int) -> list[int]:
    """The masks that add one of `runs` equal runs of the bits still free in mask."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    cuts = [len(free) * i // runs for i in range(runs + 1)]
    return [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >> (BITS - 1) else mask


def _sharded(prints: DataFrame, masks: list[int]) -> DataFrame:
    """One row per fingerprint and mask: the shard is the fingerprint's value under the mask."""
    every = F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks])).alias("mask")
    return prints.select("fingerprint", "first_id", every).withColumn(
        "shard", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def fingerprint_links(prints: DataFrame, radius: int = 3, tree_size: int = 4096) -> DataFrame:
    """Links (a, b) between ids of distinct fingerprints (fingerprint, first_id) within radius bits.

    The links connect exactly the fingerprints that are connected by all pairs
    within the radius; redundant ones may be missing.
    """
    runs = radius + 1

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["mask"], b["shard"], b["fingerprint"], b["first_id"]))
        for _, shard in groupby(rows, key=lambda row: row[:2]):
            if links := shard_links([row[2:] for row in shard], radius):
                yield pd.DataFrame(links, columns=["a", "b"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for mask, part in batch.groupby("mask"):
                for fine in map(_signed, _finer(int(mask) % 2**BITS, runs)):
                    prints = part["fingerprint"]
                    yield part[["fingerprint", "first_id"]].assign(mask=fine, shard=prints & fine)

    masks = [fine for coarse in _finer(0, runs) for fine in _finer(coarse, runs)]
    rows, found = _sharded(prints, masks), None
    while True:
        shared = rows.withColumn("members", F.expr("count(*) OVER (PARTITION BY mask, shard)"))
        shared = checkpoint(shared.where(F.col("members") > 1))
        links = (
            shared.where(F.col("members") <= tree_size)
            .repartition("mask", "shard")
            .sortWithinPartitions("mask", "shard")
            .mapInPandas(search, "a long, b long")
        )
        found = links if found is None else found.union(links)
        crowded = shared.where(F.col("members") > tree_size)
        if crowded.isEmpty():
            return found
        # Different cuts can lead to the same shard; its members count once.
        rows = crowded.mapInPandas(cut, "fingerprint long, first_id long, mask long, shard long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Per document: id, fingerprint (16 hex digits) and component_id, the smallest id of its group.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Rows are linked by their fingerprints alone: rows that share an id may
    lie in different groups, and rows without an id link others but never name a
    group; a group of such rows only has a null component_id. Other columns are ignored, and an
    empty table gives an empty result.
    """
    prints = checkpoint(
        docs.select(F.col(id_col).alias("id"), _fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"))
    )
    distinct = checkpoint(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    links = fingerprint_links(distinct.select("fingerprint", F.col("fingerprint").alias("first_id")), radius)
    linked = connected_components(links, src="a", dst="b", vertex="fingerprint")
    labelled = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Groups are made of fingerprints alone, so different texts that share an id
    all stay. A row without an id comes before all others of its group.
    """
    named = F.coalesce(F.concat(F.lit("id "), F.col(id_col).cast("string")), F.lit("none"))
    row_key = F.sha2(F.concat(named, F.lit("\n"), F.coalesce(F.col(text_col), F.lit(""))), 256)
    prints = docs.select(
        F.col(id_col).alias("id"), row_key.alias("row_key"),
        _fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"),
    )
    firsts = checkpoint(prints.groupBy("fingerprint").agg(F.min(F.struct("id", "row_key")).alias("first")))
    links = fingerprint_links(firsts.select("fingerprint", F.col("fingerprint").alias("first_id")), radius)
    linked = connected_components(links, src="a", dst="b", vertex="fingerprint")
    stay = (
        firsts.join(linked, "fingerprint", "left")
        .groupBy(F.coalesce("component", "fingerprint").alias("component"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.row_key").alias("_row_key"))
    )
    whole = docs.select(row_key.alias("_row_key"), F.struct("*").alias("document"))
    return whole.join(stay, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select("document.*")
