"""Small building blocks shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import checkpoint


# What a table's review_id column can say about copies of a review: that there are
# none, or that they lie in one bucket.
COPIES, NONE, TOGETHER = "copies", "none", "together"

# Most repeated review ids that are sent to every executor.
MAX_BROADCAST_IDS = 2_000_000


def with_copies(reviews: DataFrame, where: str) -> DataFrame:
    """The same rows, telling distinct_reviews where copies are: NONE or TOGETHER."""
    marked = F.col("review_id").alias("review_id", metadata={COPIES: where})
    return reviews.select(*[marked if name == "review_id" else name for name in reviews.columns])


def distinct_reviews(reviews: DataFrame, *cols: str) -> DataFrame:
    """One row per review_id with the given columns.

    Rows that share a review_id are copies of one delivery, so dropping
    duplicate rows of (review_id, cols) keeps exactly one row per review. As
    a plain distinct this runs as a hash aggregation that removes copies map
    side before the shuffle, keyed by the row, which is spread evenly whatever the
    skew of businesses or users. It needs no shuffle on reviews landed by review_id
    (revlens.sources.landing.land_reviews_by_id), and a table known to have no
    copies is returned as it is.

    Texts are too large to be shuffled for a few copies. If they are asked for, the
    repeated ids are found first, from the ids alone, and only reviews that have
    copies are moved. The plain distinct does the work where more than
    MAX_BROADCAST_IDS ids are repeated, and where the table is read in fewer parts
    than there are cores, as its shuffle then spreads the texts over all of them.
    """
    wanted = ["review_id", *[c for c in cols if c != "review_id"]]
    rows = reviews.select(*wanted)
    copies = reviews.schema["review_id"].metadata.get(COPIES)
    if copies == NONE:
        return rows
    if copies == TOGETHER or "text" not in wanted:
        return rows.distinct()
    if rows.rdd.getNumPartitions() < reviews.sparkSession.sparkContext.defaultParallelism:
        return rows.distinct()
    ids = reviews.groupBy("review_id").agg(count_rows("copies")).where(F.col("copies") > 1)
    repeated = checkpoint(ids.select(F.col("review_id").alias("repeated_id")))
    if repeated.count() > MAX_BROADCAST_IDS:
        return rows.distinct()
    has_copies = F.col("review_id") == F.col("repeated_id")
    copied = rows.join(F.broadcast(repeated), has_copies, "left_semi")
    return rows.join(F.broadcast(repeated), has_copies, "left_anti").union(copied.distinct())


def business_categories(business: DataFrame, *cols: str) -> DataFrame:
    """One row per (business, distinct category) with the requested business columns."""
    return business.select(
        "business_id", *cols, F.explode(F.array_distinct("categories")).alias("category")
    )


def count_rows(name: str = "count"):
    return F.count(F.lit(1)).alias(name)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """rows with a column `name`: 0, 1, ... without gaps, in no particular order.

    The rows are checkpointed, so that every use sees the same numbers. Only one
    count per partition is sorted in a single task.
    """
    placed = checkpoint(rows.withColumn("_at", F.monotonically_increasing_id()))
    part, inside = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("_part")).agg(count_rows("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return placed.withColumn("_part", part).join(F.broadcast(before), "_part").select(
        *rows.columns, (F.col("_before") + inside).alias(name)
    )
