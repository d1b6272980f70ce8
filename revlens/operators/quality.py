"""Review validation: set aside failing review rows with their reasons.

Used by the batch landing job and by the streaming quarantine, so both apply
the same checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.sqltext import REVIEWS as _REV
from revlens.session import checkpoint

# Reasons a review row is set aside, in the order they are checked.
REASONS = ("bad_date", "bad_stars", "unknown_business", "unknown_user", "negative_votes")

VALID_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


def _known(ids: DataFrame, key: str, flag: str) -> DataFrame:
    # Checkpointed, so that the join's sides are plain shuffles: only those can be split at a busy id.
    return checkpoint(ids.select(key).where(F.col(key).isNotNull()).distinct()).withColumn(flag, F.lit(True))


def with_review_problems(reviews: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Typed reviews plus `problems`, the array of failed checks (empty when clean).

    Id lookups are left joins against the distinct ids of business and users.
    Spark broadcasts an id table when its bytes allow it and otherwise splits
    the partition of a busy business or user. reviews may be a stream; the id
    tables are then fixed tables met by every micro-batch.
    """
    known_b = _known(business, "business_id", "_known_business")
    known_u = _known(users, "user_id", "_known_user")
    joined = reviews.join(known_b, "business_id", "left").join(known_u, "user_id", "left")
    checks = F.array(
        F.when(F.col("date").isNull(), F.lit("bad_date")),
        F.when(F.col("stars").isNull() | ~F.col("stars").isin(*VALID_STARS), F.lit("bad_stars")),
        F.when(F.col("_known_business").isNull(), F.lit("unknown_business")),
        F.when(F.col("_known_user").isNull(), F.lit("unknown_user")),
        F.when(
            (F.col("useful") < 0) | (F.col("funny") < 0) | (F.col("cool") < 0), F.lit("negative_votes")
        ),
    )
    problems = F.filter(checks, lambda x: x.isNotNull())
    return joined.select(*reviews.columns, problems.alias("problems"))


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """One row per failing review row and failed check: review_id, reason."""
    return checked.select("review_id", F.explode("problems").alias("reason"))


def clean_rows(checked: DataFrame) -> DataFrame:
    """Review rows that failed no check, without the problems column."""
    return checked.where(F.size("problems") == 0).drop("problems")


def review_quarantine(reviews: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """The quarantine of a review table: review_id and reason per failed check."""
    return quarantine_rows(with_review_problems(reviews, business, users))


# ---- oracle SQL (DuckDB over the raw tables), used by the tests ----------------

REVIEW_QUARANTINE_SQL = f"""
WITH {_REV},
c AS (
  SELECT review_id, [
    CASE WHEN date IS NULL THEN 'bad_date' END,
    CASE WHEN stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5) THEN 'bad_stars' END,
    CASE WHEN business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
         THEN 'unknown_business' END,
    CASE WHEN user_id NOT IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL) THEN 'unknown_user' END,
    CASE WHEN useful < 0 OR funny < 0 OR cool < 0 THEN 'negative_votes' END] AS checks
  FROM reviews),
r AS (SELECT review_id, unnest(checks) AS reason FROM c)
SELECT review_id, reason FROM r WHERE reason IS NOT NULL"""
