"""Top-k helpers.

Global top k is `orderBy(...).limit(k)`, which Spark plans as
TakeOrderedAndProject: every partition keeps its own k best rows and only those
reach the final merge, so no full sort or shuffle of the input happens.

Per-group top k filters `row_number()` against a literal, which lets Spark add a
WindowGroupLimit on both sides of the shuffle: a key holding a third of all rows
still sends at most k rows per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows of df in the given order (all rows if fewer)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group of keys, gap-free, ties broken by order."""
    if k < 0:
        raise ValueError("k must be non-negative")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(int(k)))
