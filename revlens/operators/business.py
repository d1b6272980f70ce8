"""Business reports: rankings by stored figures, city, state, chain and category views.

All take the typed business table (see revlens.sources.load_business); stored
figures (stars, review_count) are used as delivered, never recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.sqltext import BUSINESS as _BIZ
from revlens.functions.sqltext import DISTINCT_REVIEWS as _DREV
from revlens.functions.sqltext import VISITS as _VISITS
from revlens.operators.common import business_categories, count_rows, distinct_reviews
from revlens.operators.ranking import asc, desc, top_k


def top_rated_businesses(business: DataFrame, k: int = 10, columns=None) -> DataFrame:
    """The k businesses with the highest stored rating, ties by id.

    Returns business_id, name and stars, or the given columns ("*" for all).
    """
    cols = ["business_id", "name", "stars"] if columns is None else list(columns)
    return top_k(business, k, [desc("stars"), asc("business_id")]).select(*cols)


def most_reviewed_businesses(business: DataFrame, k: int = 10) -> DataFrame:
    """The k businesses with the highest stored review count, ties by id."""
    return top_k(
        business.select("business_id", "name", "review_count"), k, [desc("review_count"), asc("business_id")]
    )


def _top_groups(business: DataFrame, key: str, k: int) -> DataFrame:
    counts = business.groupBy(key).agg(count_rows("merchant_count"))
    return top_k(counts, k, [desc("merchant_count"), asc(key)])


def top_cities_by_businesses(business: DataFrame, k: int = 10) -> DataFrame:
    """The k exact city names with the most businesses (namesakes in other states merge)."""
    return _top_groups(business, "city", k)


def top_states_by_businesses(business: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the most businesses."""
    return _top_groups(business, "state", k)


def top_cities_by_rating(business: DataFrame, k: int = 10) -> DataFrame:
    """The k city names with the highest unweighted mean stored rating."""
    means = business.groupBy("city").agg(F.avg("stars").alias("avg_stars"))
    return top_k(means, k, [desc("avg_stars"), asc("city")])


def top_chains(business: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent exact names; a null name counts 0 locations."""
    chains = business.groupBy("name").agg(
        F.count("name").alias("merchant_count"), F.avg("stars").alias("avg_rating")
    )
    return top_k(chains, k, [desc("merchant_count"), asc("name")])


def top_five_star_names(business: DataFrame, k: int = 20, reviews: DataFrame | None = None) -> DataFrame:
    """The k names with the most locations whose stored rating is exactly 5.0.

    Given reviews, counts five-star reviews per name instead
    (see top_five_star_review_names).
    """
    if reviews is not None:
        return top_five_star_review_names(business, reviews, k)
    five = business.where(F.col("stars") == 5.0).groupBy("name").agg(count_rows("five_star_count"))
    return top_k(five, k, [desc("five_star_count"), asc("name")])


def top_five_star_review_names(business: DataFrame, reviews: DataFrame, k: int = 20) -> DataFrame:
    """The k business names whose locations received the most five-star reviews.

    Every review row counts. Reviews are counted per business before the join,
    so the join sees one row per business however skewed the reviews are.
    """
    per_business = (
        reviews.where(F.col("stars") == 5.0).groupBy("business_id").agg(count_rows("n"))
    )
    joined = per_business.join(business.select("business_id", "name"), "business_id")
    names = joined.groupBy("name").agg(F.sum("n").alias("five_star_count"))
    return top_k(names, k, [desc("five_star_count"), asc("name")])


def open_share_by_state(business: DataFrame) -> DataFrame:
    """Per exact state (null a group): businesses, open businesses and the open share."""
    return (
        business.groupBy("state")
        .agg(count_rows("businesses"), F.count_if(F.col("is_open") == 1).alias("open_businesses"))
        .select(
            "state", "businesses", "open_businesses",
            (F.col("open_businesses").cast("double") / F.col("businesses")).alias("open_share"),
        )
        .orderBy(F.col("state").asc_nulls_first())
    )


def top_categories(business: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent category entries (a category listed twice counts twice)."""
    entries = business.select(F.explode("categories").alias("category"))
    counts = entries.groupBy("category").agg(count_rows("business_count"))
    return top_k(counts, k, [desc("business_count"), asc("category")])


def category_ratings(business: DataFrame) -> DataFrame:
    """Unweighted mean stored rating of every category entry, best first."""
    entries = business.select(F.explode("categories").alias("category"), "stars")
    means = entries.groupBy("category").agg(F.avg("stars").alias("avg_stars"))
    return means.orderBy(desc("avg_stars"), asc("category"))


def category_city_counts(business: DataFrame) -> DataFrame:
    """Number of distinct businesses per (exact city, category).

    business_id is unique in the business table and each business's
    categories are made distinct before unfolding, so counting rows counts
    distinct businesses in one shuffle.
    """
    pairs = business_categories(business, "city")
    return pairs.groupBy("city", "category").agg(count_rows("business_count"))


def category_reviews_per_year(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Distinct reviews per (category of the reviewed business, calendar year of the review).

    Reviews are reduced to counts per (business, year) before meeting the
    categories, so the join sees at most one row per business and year.
    """
    per_business_year = (
        distinct_reviews(reviews, "business_id", "date")
        .groupBy("business_id", F.year("date").alias("year"))
        .agg(count_rows("n"))
    )
    cats = business_categories(business)
    joined = per_business_year.join(cats, "business_id")
    return joined.groupBy("category", "year").agg(F.sum("n").alias("review_count"))


def business_scorecard(
    business: DataFrame, reviews: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Stored business figures beside activity recomputed from reviews, tips and check-ins.

    Each activity table is aggregated to one row per business first; the three
    aggregates and the business table then meet on business_id. tips are the tip
    rows as delivered, so that only exact repeats count once: parsed dates would
    merge tips whose date texts differ.
    """
    review_stats = (
        distinct_reviews(reviews, "business_id", "stars")
        .groupBy("business_id")
        .agg(count_rows("reviews"), F.avg("stars").alias("review_stars"))
    )
    tip_stats = tips.distinct().groupBy("business_id").agg(count_rows("tips"))
    visit_stats = checkins.groupBy("business_id").agg(count_rows("checkins"))
    out = (
        business.select("business_id", "name", "city", "state", "stars", "review_count")
        .join(review_stats, "business_id", "left")
        .join(tip_stats, "business_id", "left")
        .join(visit_stats, "business_id", "left")
    )
    return out.select(
        "business_id", "name", "city", "state", "stars", "review_count",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        "review_stars",
        F.coalesce("tips", F.lit(0)).alias("tips"),
        F.coalesce("checkins", F.lit(0)).alias("checkins"),
    )


def business_star_drift(business: DataFrame, reviews: DataFrame, limit: float = 0.25) -> DataFrame:
    """Per business: its stored stars, the mean stars of its distinct reviews, and how far they drifted apart.

    stale tells whether the drift exceeds limit in either direction; it is null, as the
    drift is, without stored stars or without rated reviews.
    """
    rated = distinct_reviews(reviews, "business_id", "stars").where(F.col("stars").isNotNull())
    means = rated.groupBy("business_id").agg(count_rows("reviews"), F.avg("stars").alias("review_stars"))
    drift = F.col("review_stars") - F.col("stars")
    return business.select("business_id", "name", "stars").join(means, "business_id", "left").select(
        "business_id", "name", "stars", F.coalesce("reviews", F.lit(0)).alias("reviews"), "review_stars",
        drift.alias("drift"), (F.abs(drift) > limit).alias("stale"),
    )


def approx_rating_quantiles_by_city(business: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of stored ratings per exact city.

    The sketch keeps the rank error near n / accuracy (0.001 n by default), a
    tenth of the 0.01 n these reports allow, in memory bounded per city.
    """
    q = F.percentile_approx("stars", [0.25, 0.5, 0.75], accuracy)
    return business.groupBy("city").agg(q.alias("q")).select(
        "city",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


# ---- oracle SQL (DuckDB over the raw tables), used by the tests ----------------


TOP_RATED_BUSINESSES_SQL = """
SELECT business_id, name, stars FROM business
ORDER BY stars DESC NULLS LAST, business_id ASC NULLS LAST LIMIT 10"""

MOST_REVIEWED_BUSINESSES_SQL = """
SELECT business_id, name, review_count FROM business
ORDER BY review_count DESC NULLS LAST, business_id ASC NULLS LAST LIMIT 10"""

TOP_CITIES_BY_BUSINESSES_SQL = """
SELECT city, count(*) AS merchant_count FROM business GROUP BY city
ORDER BY merchant_count DESC NULLS LAST, city ASC NULLS LAST LIMIT 10"""

TOP_STATES_BY_BUSINESSES_SQL = """
SELECT state, count(*) AS merchant_count FROM business GROUP BY state
ORDER BY merchant_count DESC NULLS LAST, state ASC NULLS LAST LIMIT 5"""

TOP_CITIES_BY_RATING_SQL = """
SELECT city, avg(stars) AS avg_stars FROM business GROUP BY city
ORDER BY avg_stars DESC NULLS LAST, city ASC NULLS LAST LIMIT 10"""

TOP_CHAINS_SQL = """
SELECT name, count(name) AS merchant_count, avg(stars) AS avg_rating FROM business GROUP BY name
ORDER BY merchant_count DESC NULLS LAST, name ASC NULLS LAST LIMIT 20"""

TOP_FIVE_STAR_NAMES_SQL = """
SELECT name, count(*) AS five_star_count FROM business WHERE stars = 5.0 GROUP BY name
ORDER BY five_star_count DESC NULLS LAST, name ASC NULLS LAST LIMIT 20"""

TOP_FIVE_STAR_REVIEW_NAMES_SQL = """
SELECT b.name, count(*) AS five_star_count
FROM review r JOIN business b ON r.business_id = b.business_id
WHERE r.stars = 5.0 GROUP BY b.name
ORDER BY five_star_count DESC NULLS LAST, b.name ASC NULLS LAST LIMIT 20"""

OPEN_SHARE_BY_STATE_SQL = """
SELECT state, count(*) AS businesses, count(*) FILTER (WHERE is_open = 1) AS open_businesses,
       CAST(count(*) FILTER (WHERE is_open = 1) AS DOUBLE) / count(*) AS open_share
FROM business GROUP BY state ORDER BY state ASC NULLS FIRST"""

TOP_CATEGORIES_SQL = f"""
WITH {_BIZ}, e AS (SELECT unnest(categories) AS category FROM biz)
SELECT category, count(*) AS business_count FROM e GROUP BY category
ORDER BY business_count DESC NULLS LAST, category ASC NULLS LAST LIMIT 10"""

CATEGORY_RATINGS_SQL = f"""
WITH {_BIZ}, e AS (SELECT unnest(categories) AS category, stars FROM biz)
SELECT category, avg(stars) AS avg_stars FROM e GROUP BY category
ORDER BY avg_stars DESC NULLS LAST, category ASC"""

CATEGORY_CITY_COUNTS_SQL = f"""
WITH {_BIZ}, e AS (SELECT city, business_id, unnest(categories) AS category FROM biz)
SELECT city, category, count(DISTINCT business_id) AS business_count FROM e GROUP BY city, category"""

CATEGORY_REVIEWS_PER_YEAR_SQL = f"""
WITH {_DREV}, {_BIZ},
e AS (SELECT business_id, unnest(categories) AS category FROM biz),
cats AS (SELECT DISTINCT business_id, category FROM e)
SELECT c.category, CAST(year(r.date) AS INT) AS year, count(*) AS review_count
FROM dreviews r JOIN cats c ON r.business_id = c.business_id
GROUP BY 1, 2"""

BUSINESS_SCORECARD_SQL = f"""
WITH {_DREV}, {_VISITS},
rs AS (SELECT business_id, count(*) AS reviews, avg(stars) AS review_stars FROM dreviews GROUP BY business_id),
ts AS (SELECT business_id, count(*) AS tips FROM (SELECT DISTINCT * FROM tip) GROUP BY business_id),
vs AS (SELECT business_id, count(*) AS checkins FROM visits GROUP BY business_id)
SELECT b.business_id, b.name, b.city, b.state, b.stars, b.review_count,
       coalesce(rs.reviews, 0) AS reviews, rs.review_stars,
       coalesce(ts.tips, 0) AS tips, coalesce(vs.checkins, 0) AS checkins
FROM business b
LEFT JOIN rs ON b.business_id = rs.business_id
LEFT JOIN ts ON b.business_id = ts.business_id
LEFT JOIN vs ON b.business_id = vs.business_id"""


BUSINESS_STAR_DRIFT_SQL = f"""
WITH {_DREV},
m AS (SELECT business_id, count(*) AS reviews, avg(stars) AS review_stars FROM dreviews WHERE stars IS NOT NULL GROUP BY 1)
SELECT business_id, name, stars, coalesce(reviews, 0) AS reviews, review_stars, review_stars - stars AS drift,
       abs(review_stars - stars) > 0.25 AS stale
FROM business LEFT JOIN m USING (business_id)"""
