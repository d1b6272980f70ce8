"""Registering the loaded tables under SQL names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SQL names of the five tables, in registration order.
TABLE_NAMES = ("business", "review", "user", "checkin", "tip")


def register_tables(tables: dict[str, DataFrame], prefix: str = "") -> DataFrame:
    """Register each table as a session temp view named prefix + name.

    Registering again replaces a name, never appends. Returns one row per name
    with the row count a COUNT(*) by that name returns (evaluated lazily).
    """
    missing = [n for n in TABLE_NAMES if n not in tables]
    if missing:
        raise ValueError(f"missing tables: {missing}")
    counts = None
    for name in TABLE_NAMES:
        view = f"{prefix}{name}"
        df = tables[name]
        df.createOrReplaceTempView(view)
        one = df.sparkSession.table(f"`{view}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(view).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
