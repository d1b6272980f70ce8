"""Hard-negative mining by a vertical scan of the vectors' dimensions.

An anchor's positives are its best matches with the same label. Its hard
negatives are the best matches with another label whose score lies in a window
below a positive's score: close enough to be hard, far enough not to be a
mislabelled positive.

Candidates are kept by dimension. For each anchor the dimensions are read in
descending magnitude of the anchor's components, so that the largest
contributions come first. What the unread dimensions can still add lies between
sums of each dimension's smallest and largest component; a candidate whose
possible scores miss every window, or can't reach the best ones, is dropped
before the other dimensions are read. Whoever is left at the end has an exact
score.

Anchors and candidates are dealt into groups and blocks of bounded size. Each
pair of a group and a block is one task's work, and its few best are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.vectors import matrix, whole_vectors
from revlens.session import checkpoint

BLOCK_ROWS = 4096
FIRST_DIMENSIONS = 8
ANY_SCORE = (-(2**63), 2**63 - 1)
POSITIVE = "struct<rank: int, id: long, score: long>"


class VerticalBlock:
    """Candidates by dimension, with the smallest and largest component of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T)
        self.ends = np.stack((self.columns.min(axis=1, initial=0), self.columns.max(axis=1, initial=0)), axis=1)
        self.components_read = 0

    def best(self, anchor: np.ndarray, own: int, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window (lowest, highest score) its k best (id, score), ties to the smaller id, without the id `own`."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        unread = np.sort(weights[:, None] * self.ends[order], axis=1)
        least, most = np.vstack((unread[::-1].cumsum(axis=0)[::-1], [[0, 0]])).T
        rows = np.flatnonzero(self.ids != own)
        scores, start, end = np.zeros(len(rows), np.int64), 0, FIRST_DIMENSIONS
        while start < len(order) and len(rows):
            read = order[start:end]
            part = self.columns[read] if len(rows) == len(self.ids) else self.columns[np.ix_(read, rows)]
            self.components_read += part.size
            scores = scores + weights[start:end] @ part
            start, end = start + len(read), 2 * end
            low, high = scores + least[start], scores + most[start]
            alive = np.zeros(len(rows), bool)
            for lowest, highest in windows:
                possible = (high >= lowest) & (low <= highest)
                certain = low[(low >= lowest) & (high <= highest)]
                if len(certain) >= k:
                    possible &= high >= np.partition(certain, -k)[-k]
                alive |= possible
            rows, scores = rows[alive], scores[alive]
        found = []
        for lowest, highest in windows:
            inside = np.flatnonzero((scores >= lowest) & (scores <= highest))
            ids = self.ids[rows[inside]]
            first = np.lexsort((ids, -scores[inside]))[:k]
            found.append(list(zip(ids[first].tolist(), scores[inside][first].tolist())))
        return found


def _search(anchors: DataFrame, candidates: DataFrame, k: int, percents: tuple[int, int] | None = None) -> DataFrame:
    """Each block's k best per anchor and positive: anchor_id, anchor_row, positive, id and score.

    With percents, rows of other labels whose score lies between these shares of
    the positive's; without, rows of the anchor's label, for a single null positive.
    """
    schema = f"anchor_id long, anchor_row long, positive {POSITIVE}, id long, score long"

    def window(positive: dict | None) -> tuple[int, int]:
        if percents is None:
            return ANY_SCORE
        lowest, highest = (int(positive["score"]) * percent for percent in percents)
        return -(-lowest // 100), highest // 100

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            width = max(asked["vector"].str.len().max(), rows["vector"].str.len().max()) // 8
            vectors, anchors = matrix(rows["vector"], width), matrix(asked["vector"], width)
            longest = [np.linalg.norm(side.astype(np.float64), axis=1).max() for side in (vectors, anchors)]
            if longest[0] * longest[1] >= 2.0**62:
                raise ValueError("a score might exceed 64 bits; choose a smaller scale")
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            for label, places in asked.groupby("label").indices.items():
                chosen = (labels == label) == (percents is None)
                block = VerticalBlock(ids[chosen], vectors[chosen])
                for i in places:
                    own, row, positives = asked["id"].iat[i], asked["row"].iat[i], asked["positives"].iat[i]
                    for positive, best in zip(positives, block.best(anchors[i], own, list(map(window, positives)), k)):
                        found += [(own, row, positive, *match) for match in best]
        return pd.DataFrame(found, columns=["anchor_id", "anchor_row", "positive", "id", "score"])

    keys = ["anchor_group", "block"]
    # Both sides may come from one table: renamed columns keep Spark from taking one side's for the other's.
    anchors = anchors.select(*[F.col(name).alias(name) for name in anchors.columns])
    return anchors.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInPandas(search, schema)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest_percent: int = 50,
    highest_percent: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: float = 256,
) -> DataFrame:
    """For each row where is_anchor holds and each of its positives, the hardest negatives.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Scores are inner products of the vectors scaled by `scale` and
    rounded down. A negative's score lies between lowest_percent and
    highest_percent of the positive's. Higher scores come first, ties go to the
    smaller id, and where fewer rows qualify there are fewer results.

    Rows without an id, label or vector, and vectors that hold nulls or numbers that
    aren't finite, take no part. Components that a shorter vector lacks count as
    zero. A repeated row is a candidate each time, but asked as an anchor once;
    anchors that share an id are answered one by one, and no row is matched with
    its own id. Other columns are ignored, and an empty table gives an empty
    result. Vectors so long that a score might exceed 64 bits are an error.
    """
    named = embeddings.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    blocks = max(1, math.ceil(embeddings.count() / BLOCK_ROWS))
    # Dealt in turn, so that repeated rows don't crowd one block; the checkpoint fixes who is where.
    rows = checkpoint(
        whole_vectors(
            named, vector_col, scale, id=F.col(id_col).cast("long"), label=F.col(label_col).cast("string"),
            anchor=F.coalesce(is_anchor, F.lit(False)),
        ).withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int"))
    )
    asked = checkpoint(
        rows.where("anchor").select("id", "label", "vector", F.xxhash64("id", "label", "vector").alias("row")).distinct()
    )
    groups = max(1, math.ceil(asked.count() / BLOCK_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.drop("anchor").withColumn("anchor_group", every(groups))
    asked = asked.withColumn("anchor_group", F.pmod("row", F.lit(groups)).cast("int"))

    def first(found: DataFrame, k: int, *keys: str) -> DataFrame:
        order = Window.partitionBy("anchor_id", "anchor_row", *keys).orderBy(F.col("score").desc(), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    no_positive = F.array(F.lit(None).cast(POSITIVE))
    every_anchor = asked.withColumns({"positives": no_positive, "block": every(blocks)})
    best = first(_search(every_anchor, candidates, positives), positives)
    known = checkpoint(
        best.groupBy(F.col("anchor_id").alias("id"), F.col("anchor_row").alias("row")).agg(
            F.collect_list(F.struct("rank", "id", "score").cast(POSITIVE)).alias("positives")
        )
    )
    with_positives = asked.join(known, ["id", "row"]).withColumn("block", every(blocks))
    hard = first(_search(with_positives, candidates, negatives, (lowest_percent, highest_percent)), negatives, "positive")
    return hard.select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
