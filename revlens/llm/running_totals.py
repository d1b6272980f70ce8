"""Running totals inside large groups, without one task per group.

Rows are ordered by a 64-bit hash, so equal ranges of the hash hold nearly equal
numbers of rows. A running total is the total of all earlier ranges of the
group, from a small table of sums, plus a window inside the row's own range.
With about sqrt(rows) ranges both the table and the windows stay small, also
for a group that holds most rows. The result depends on the rows alone, so a
lost task that runs again gives the same totals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    rows: DataFrame, group: str, key: str, value: Column, name: str, *ties: str, n_rows: int
) -> DataFrame:
    """rows with `name`: the sum of value over the group's rows before this one.

    key is a column of hashes (long) that orders the rows, then the columns in
    ties; group must not be null. n_rows, the table's row count, only sets the
    number of ranges. The table is read twice: pass a checkpointed one if it is
    costly to compute.
    """
    ranges = max(1, math.isqrt(n_rows))
    valued = rows.withColumns({
        "_range": F.floor((F.col(key) / 2.0**64 + 0.5) * ranges).cast("int"),
        "_value": value.cast("long"),
    })
    before = (
        valued.groupBy(group, "_range")
        .agg(F.sum("_value").alias("_sum"))
        .withColumn("_end", F.sum("_sum").over(Window.partitionBy(group).orderBy("_range")))
        .select(group, "_range", (F.col("_end") - F.col("_sum")).alias("_before"))
    )
    inside = Window.partitionBy(group, "_range").orderBy(key, *ties)
    upto = F.sum("_value").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (
        valued.withColumn("_upto", upto)
        .join(before, [group, "_range"])
        .withColumn(name, F.col("_before") + F.col("_upto") - F.col("_value"))
        .drop("_range", "_value", "_upto", "_before")
    )
