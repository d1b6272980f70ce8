"""Exact top-k inner-product search with a vector-approximation file.

Vectors are scaled to whole numbers, and the approximation file holds a cell of one
byte for each component. The search has two phases:

1. The cells of all candidates are scanned. They bound every score from both sides.
   The k-th highest lower bound of a query is certain to be reached, so every
   candidate whose upper bound lies below it is out.
2. Exact vectors are read for the few candidates left, and decide.

Queries and candidates are dealt into blocks, and each pair of blocks is one task's
work. Only queries and cells are copied for it, never the exact vectors. Block sizes are
even whatever the vectors are, also when many are equal.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.vectors import matrix, whole_vectors
from revlens.session import checkpoint

CELLS = 127
QUERY_BLOCK = 4096
SCORES_AT_ONCE = 1 << 22


def cells_of(vectors: pd.Series) -> pd.DataFrame:
    """Per packed vector its cells, one byte a component, and their width: component // width."""
    rows = []
    for packed in vectors:
        numbers = np.frombuffer(packed, np.int64)
        width = int(np.abs(numbers).max(initial=0)) // CELLS + 1
        rows.append(((numbers // width).astype(np.int8).tobytes(), width))
    return pd.DataFrame(rows, columns=["cells", "width"])


def possible_in_block(query: np.ndarray, centres: np.ndarray, slack: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(place, lowest, highest possible score) of the candidates that may be among the k best of a block.

    Each candidate's score is at most its slack away from that of its cells' centre.
    """
    approximate = query @ centres
    low, high = approximate - slack, approximate + slack
    places = np.arange(len(low))
    if len(low) > k:
        places = np.flatnonzero(high >= np.partition(low, -k)[-k])
    return places, low[places], high[places]


def candidates_left(index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query, row) pairs that the cells of the index can't rule out.

    index has row, id, cells and width, asked has query, id and vector.
    """
    blocks = max(1, math.isqrt(index.count()) // 4)
    query_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = index.select("row", "id", "cells", "width").withColumns({
        "block": (F.col("row") % blocks).cast("int"), "query_block": every(query_blocks)
    })
    queries = asked.select(*[F.col(name).alias(name) for name in ("query", "id", "vector")]).withColumns({
        "query_block": F.pmod("query", F.lit(query_blocks)).cast("int"), "block": every(blocks)
    })

    def scan(query_rows: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(query_rows) and len(rows):
            size = max(query_rows["vector"].str.len().max() // 8, rows["cells"].str.len().max())
            ids, numbers, width = rows["id"].to_numpy(), rows["row"].to_numpy(), rows["width"].to_numpy()
            centres = np.zeros((len(rows), size))
            for place, packed in enumerate(rows["cells"]):
                centres[place, : len(packed)] = np.frombuffer(packed, np.int8) * float(width[place]) + (width[place] - 1) / 2
            # Half a cell for each unit of the query, and what sums of large floating-point numbers may be off.
            off = (width - 1) / 2 + (np.abs(centres).max(axis=1, initial=0) + width) * size * 2.0**-50
            for query, own, vector in zip(query_rows["query"], query_rows["id"], matrix(query_rows["vector"], size).astype(np.float64)):
                others = np.flatnonzero(ids != own)
                slack = np.abs(vector).sum() * off[others]
                places, low, high = possible_in_block(vector, centres[others].T, slack, k)
                found.append(pd.DataFrame({"query": query, "row": numbers[others[places]], "low": low, "high": high}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query", "row", "low", "high"])

    keys = ["query_block", "block"]
    possible = checkpoint(
        queries.groupBy(keys).cogroup(cells.groupBy(keys)).applyInPandas(scan, "query long, row long, low double, high double")
    )
    surest = F.row_number().over(Window.partitionBy("query").orderBy(F.col("low").desc()))
    reached = possible.withColumn("place", surest).where(F.col("place") <= k).groupBy("query").agg(
        F.when(F.count(F.lit(1)) == k, F.min("low")).alias("reached")
    )
    return possible.join(reached, "query").where(F.col("reached").isNull() | (F.col("high") >= F.col("reached"))).select("query", "row")


def inner_product(one: pd.Series, other: pd.Series) -> pd.Series:
    """Exact scores of packed vectors with each other, row by row."""
    size = max(one.str.len().max(), other.str.len().max()) // 8 if len(one) else 0
    sides = matrix(one, size), matrix(other, size)
    longest = np.prod([np.linalg.norm(side.astype(np.float64), axis=1) for side in sides], axis=0)
    if (longest >= 2.0**62).any():
        raise ValueError("a score might exceed 64 bits; choose a smaller scale")
    return pd.Series((sides[0] * sides[1]).sum(axis=1))


def nearest(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 256,
) -> DataFrame:
    """For each row where is_query holds: its k best others as (query_id, rank, vec_id, score).

    The score is the inner product of the vectors scaled by `scale` and rounded
    down; ranks count from 1, ties go to the smaller id, and a table with fewer
    others gives fewer rows. Rows without an id, and vectors that are null or
    hold nulls or non-finite numbers, take no part. Components that a shorter
    vector lacks count as zero. Vectors so long that a score might exceed 64 bits
    are an error.
    A repeated id is never its own neighbour; its copies are candidates for
    others, each with a rank of its own. A repeated query is answered once, and
    queries that share an id but not a vector one by one. Other columns are ignored.
    """
    rows = whole_vectors(
        embeddings.where(F.col(id_col).isNotNull()), vector_col, scale,
        id=F.col(id_col).cast("long"), asked=F.coalesce(is_query, F.lit(False)),
    )
    pack = F.pandas_udf(cells_of, "cells binary, width long")
    index = checkpoint(
        rows.withColumns({"packed": pack("vector"), "row": F.monotonically_increasing_id()}).select(
            "row", "id", "asked", "vector", "packed.cells", "packed.width"
        )
    )
    asked = checkpoint(index.where("asked").select("id", "vector", F.xxhash64("id", "vector").alias("query")).distinct())
    left = candidates_left(index, asked, k)
    exact = left.join(index.select("row", F.col("id").alias("vec_id"), "vector"), "row").join(
        asked.select("query", F.col("id").alias("query_id"), F.col("vector").alias("query_vector")), "query"
    )
    score = F.pandas_udf(inner_product, "long")
    scored = exact.select("query", "query_id", "vec_id", score("vector", "query_vector").alias("score"))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
