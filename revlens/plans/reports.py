"""Batch report jobs over a dataset root.

Each function takes (spark, root, ...) and returns a lazy DataFrame; nothing
is collected. root is a folder of raw Parquet tables, or a Tables object for
JSON Lines, landed or catalog tables. Jobs that must write (landing, merging, quarantine, iterative
graph algorithms) write under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import activity as A
from revlens.operators import business as B
from revlens.operators import graph as G
from revlens.operators import learning as L
from revlens.operators import lockstep as K
from revlens.operators import places as P
from revlens.operators import quality as Q
from revlens.operators import recommend as N
from revlens.operators import reviews as R
from revlens.operators import search as S
from revlens.operators import text as X
from revlens.operators import users as U
from revlens.plans import suite
from revlens.plans.tables import Tables, open_tables
from revlens.session import fresh_work_path
from revlens.sources import catalog, landing

Root = str | Tables

# ---- sources -----------------------------------------------------------------


def load_business(spark: SparkSession, root: Root) -> DataFrame:
    """Typed business rows: categories as a list, other columns as delivered."""
    return open_tables(spark, root).business()


def load_reviews(spark: SparkSession, root: Root) -> DataFrame:
    """Typed review rows with the date parsed as a wall-clock timestamp."""
    return open_tables(spark, root).reviews()


def load_reviewers(spark: SparkSession, root: Root) -> DataFrame:
    """Typed users: sign-up time parsed, friends and elite years as lists."""
    return open_tables(spark, root).users()


def load_checkins(spark: SparkSession, root: Root) -> DataFrame:
    """One row per check-in visit with its parsed time."""
    return open_tables(spark, root).checkins()


def load_tips(spark: SparkSession, root: Root) -> DataFrame:
    """Typed tip rows with the date parsed."""
    return open_tables(spark, root).tips()


def register_tables(spark: SparkSession, root: Root, prefix: str = "") -> DataFrame:
    """Register the five typed tables as SQL views; row count per name."""
    return catalog.register_tables(open_tables(spark, root).typed(), prefix)


def ingest_raw_tables(spark: SparkSession, root: Root, target_root: Root | None = None) -> DataFrame:
    """Land the five datasets of root under target_root (a fresh work folder if not given)."""
    target_root = target_root or fresh_work_path(spark, "landed")
    return landing.ingest_raw_tables(spark, open_tables(spark, root).to_land(), target_root)


def land_json_lines(
    spark: SparkSession, root: str, target_root: str | None = None, renames: dict[str, str] | None = None
) -> DataFrame:
    """Land the JSON Lines files of root as typed tables, broken lines set aside; counts per dataset."""
    return landing.land_json_lines(spark, root, target_root or fresh_work_path(spark, "landed-json"), renames)


def review_upsert(spark: SparkSession, root: Root, landed: str | None = None) -> DataFrame:
    """Merge every review delivery of root into a landed table and return its content."""
    landed = landed or fresh_work_path(spark, "reviews")
    return landing.merge_reviews(spark, open_tables(spark, root).reviews(), landed)


def review_quarantine(spark: SparkSession, root: Root, target_root: Root | None = None) -> DataFrame:
    """Validate reviews, land clean rows and the quarantine, return the quarantine."""
    t = open_tables(spark, root)
    target_root = target_root or fresh_work_path(spark, "review-checks")
    checked = Q.with_review_problems(t.reviews(), t.business(), t.users())
    _, quarantine = landing.land_checked_reviews(
        checked, f"{target_root}/clean", f"{target_root}/quarantine"
    )
    return quarantine


# ---- business ----------------------------------------------------------------


def top_rated_businesses(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """The k businesses with the highest stored rating, ties by id."""
    return B.top_rated_businesses(open_tables(spark, root).business(), k)


def most_reviewed_businesses(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """The k businesses with the highest stored review count, ties by id."""
    return B.most_reviewed_businesses(open_tables(spark, root).business(), k)


def top_cities_by_businesses(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """The k exact city names with the most businesses (namesakes in other states merge)."""
    return B.top_cities_by_businesses(open_tables(spark, root).business(), k)


def top_states_by_businesses(spark: SparkSession, root: Root, k: int = 5) -> DataFrame:
    """The k states with the most businesses."""
    return B.top_states_by_businesses(open_tables(spark, root).business(), k)


def top_cities_by_rating(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """The k city names with the highest unweighted mean stored rating."""
    return B.top_cities_by_rating(open_tables(spark, root).business(), k)


def top_chains(spark: SparkSession, root: Root, k: int = 20) -> DataFrame:
    """The k most frequent exact names; a null name counts 0 locations."""
    return B.top_chains(open_tables(spark, root).business(), k)


def top_five_star_names(spark: SparkSession, root: Root, k: int = 20) -> DataFrame:
    """The k names with the most locations whose stored rating is exactly 5.0."""
    return B.top_five_star_names(open_tables(spark, root).business(), k)


def top_five_star_review_names(spark: SparkSession, root: Root, k: int = 20) -> DataFrame:
    """The k business names whose locations received the most five-star reviews."""
    t = open_tables(spark, root)
    return B.top_five_star_review_names(t.business(), t.reviews(), k)


def open_share_by_state(spark: SparkSession, root: Root) -> DataFrame:
    """Per exact state (null a group): businesses, open businesses and the open share."""
    return B.open_share_by_state(open_tables(spark, root).business())


def top_categories(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """The k most frequent category entries (a category listed twice counts twice)."""
    return B.top_categories(open_tables(spark, root).business(), k)


def category_ratings(spark: SparkSession, root: Root) -> DataFrame:
    """Unweighted mean stored rating of every category entry, best first."""
    return B.category_ratings(open_tables(spark, root).business())


def category_city_counts(spark: SparkSession, root: Root) -> DataFrame:
    """Number of distinct businesses per (exact city, category)."""
    return B.category_city_counts(open_tables(spark, root).business())


def category_reviews_per_year(spark: SparkSession, root: Root) -> DataFrame:
    """Distinct reviews per (category of the reviewed business, calendar year of the review)."""
    t = open_tables(spark, root)
    return B.category_reviews_per_year(t.reviews(), t.business())


def business_scorecard(spark: SparkSession, root: Root) -> DataFrame:
    """Stored business figures beside activity recomputed from reviews, tips and check-ins."""
    t = open_tables(spark, root)
    return B.business_scorecard(t.business(), t.reviews(), t.tip_rows(), t.checkins())


def business_star_drift(spark: SparkSession, root: Root, limit: float = 0.25) -> DataFrame:
    """Stored stars of every business against the mean stars of its distinct reviews."""
    t = open_tables(spark, root)
    return B.business_star_drift(t.business(), t.reviews(), limit)


def local_competition(spark: SparkSession, root: Root, km: float = 5) -> DataFrame:
    """Per open business: how many open businesses of its kind lie within km, and how they are rated."""
    return P.local_competition(open_tables(spark, root).business(), km)


def open_late_by_city(spark: SparkSession, root: Root, hour: int = 22) -> DataFrame:
    """Per exact city: businesses, and those that close later than the hour on some day."""
    return P.open_late_by_city(open_tables(spark, root).business(), hour)


def attribute_ratings(spark: SparkSession, root: Root) -> DataFrame:
    """Per business attribute and value: how many businesses have it and how they are rated."""
    return P.attribute_ratings(open_tables(spark, root).business())


def approx_rating_quantiles_by_city(spark: SparkSession, root: Root) -> DataFrame:
    """Approximate quartiles of stored ratings per exact city."""
    return B.approx_rating_quantiles_by_city(open_tables(spark, root).business())


# ---- reviews -----------------------------------------------------------------


def reviews_per_year(spark: SparkSession, root: Root) -> DataFrame:
    """Review rows per calendar year, ascending with the null year first."""
    return R.reviews_per_year(open_tables(spark, root).reviews())


def reviews_per_hour(spark: SparkSession, root: Root) -> DataFrame:
    """Review rows per hour of day (0-23), ascending with the null hour first."""
    return R.reviews_per_hour(open_tables(spark, root).reviews())


def review_vote_counts(spark: SparkSession, root: Root) -> DataFrame:
    """One row: how many reviews carry a useful, funny and cool value."""
    return R.review_vote_counts(open_tables(spark, root).reviews())


def review_positive_vote_counts(spark: SparkSession, root: Root) -> DataFrame:
    """One row: how many reviews received at least one useful, funny and cool vote."""
    return R.review_positive_vote_counts(open_tables(spark, root).reviews())


def user_reviews_per_year(spark: SparkSession, root: Root) -> DataFrame:
    """Review rows per (year, user), busiest users first within each year."""
    return R.user_reviews_per_year(open_tables(spark, root).reviews())


def business_review_trend(spark: SparkSession, root: Root) -> DataFrame:
    """Distinct reviews and their mean rating per (business, calendar year) of dated reviews."""
    return R.business_review_trend(open_tables(spark, root).reviews())


def yearly_top_reviewers(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """Per calendar year, the k users with the most distinct dated reviews, ranked 1..k."""
    return R.yearly_top_reviewers(open_tables(spark, root).reviews(), k)


def approx_distinct_reviewers_per_business(spark: SparkSession, root: Root) -> DataFrame:
    """Estimated number of distinct users per business id."""
    return R.approx_distinct_reviewers_per_business(open_tables(spark, root).reviews())


def approx_review_length_quantiles(spark: SparkSession, root: Root) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length in words, per stars value."""
    return R.approx_review_length_quantiles(open_tables(spark, root).reviews())


# ---- users -------------------------------------------------------------------


def users_per_year(spark: SparkSession, root: Root) -> DataFrame:
    """Sign-ups per calendar year, ascending with the null year first."""
    return U.users_per_year(open_tables(spark, root).users())


def top_reviewers(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """The k users with the highest stored review count."""
    return U.top_reviewers(open_tables(spark, root).users(), k)


def top_users_by_fans(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """The k users with the most fans."""
    return U.top_users_by_fans(open_tables(spark, root).users(), k)


def top_users_by_friends(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """The k users with the longest friend lists (repeats and unknown ids count)."""
    return U.top_users_by_friends(open_tables(spark, root).users(), k)


def top_users_by_useful(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """The k users with the most useful votes received."""
    return U.top_users_by_useful(open_tables(spark, root).users(), k)


def elite_ratio_by_year(spark: SparkSession, root: Root) -> DataFrame:
    """Per cohort: users, users ever elite, and their share of the cohort."""
    return U.elite_ratio_by_year(open_tables(spark, root).users())


def silent_ratio_by_year(spark: SparkSession, root: Root) -> DataFrame:
    """Per cohort: users, users with a stored review count of 0, and their share."""
    return U.silent_ratio_by_year(open_tables(spark, root).users())


def user_cohort_summary(spark: SparkSession, root: Root) -> DataFrame:
    """Per cohort: users, elite users, silent users and both shares, oldest first."""
    return U.user_cohort_summary(open_tables(spark, root).users())


def elite_members_per_year(spark: SparkSession, root: Root) -> DataFrame:
    """Distinct users holding elite status per elite year (items of exactly four digits)."""
    return U.elite_members_per_year(open_tables(spark, root).users())


def friend_edges(spark: SparkSession, root: Root) -> DataFrame:
    """Undirected friendship pairs (src < dst) and whether each lists the other."""
    return G.friend_edges(open_tables(spark, root).users())


def friend_graph_components(spark: SparkSession, root: Root) -> DataFrame:
    """Per user id (registered or listed): the smallest id of its friendship community."""
    return G.friend_graph_components(open_tables(spark, root).users())


def friend_suggestions(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """Per user the k people who share the most friends with them and aren't friends yet."""
    return G.friend_suggestions(open_tables(spark, root).users(), k)


def lockstep_reviewers(spark: SparkSession, root: Root, min_businesses: int = 2, days: int = 7) -> DataFrame:
    """Pairs of users who keep reviewing the same businesses at about the same time."""
    return K.lockstep_reviewers(open_tables(spark, root).reviews(), min_businesses, days)


def user_retention(spark: SparkSession, root: Root) -> DataFrame:
    """Per sign-up year, how many users still write reviews in each later year."""
    t = open_tables(spark, root)
    return U.user_retention(t.users(), t.reviews())


# ---- check-ins, tips, activity ------------------------------------------------


def checkins_per_year(spark: SparkSession, root: Root) -> DataFrame:
    """Visits per calendar year, ascending with the null year first."""
    return A.checkins_per_year(open_tables(spark, root).checkins())


def checkins_per_hour(spark: SparkSession, root: Root) -> DataFrame:
    """Visits per hour of day, ascending with the null hour first."""
    return A.checkins_per_hour(open_tables(spark, root).checkins())


def checkins_by_weekday_hour(spark: SparkSession, root: Root) -> DataFrame:
    """Timed visits per (weekday 1=Sunday..7=Saturday, hour of day)."""
    return A.checkins_by_weekday_hour(open_tables(spark, root).checkins())


def top_businesses_by_tips(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """The k business ids with the most tip rows (ids unknown to business kept)."""
    return A.top_businesses_by_tips(open_tables(spark, root).tips(), k)


def top_users_by_tips(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """The k user ids with the most tip rows (ids unknown to reviewer kept)."""
    return A.top_users_by_tips(open_tables(spark, root).tips(), k)


def tips_per_year(spark: SparkSession, root: Root) -> DataFrame:
    """Tip rows per calendar year of the tip date, ascending with the null year first."""
    return A.tips_per_year(open_tables(spark, root).tips())


def tips_after_visit(spark: SparkSession, root: Root) -> DataFrame:
    """Per tip: the latest visit to its business before it was written, and how long ago that was."""
    t = open_tables(spark, root)
    return A.tips_after_visit(t.tips(), t.checkins())


def business_activity(spark: SparkSession, root: Root) -> DataFrame:
    """Every business with its stored figures and its number of visits (0 when none)."""
    t = open_tables(spark, root)
    return A.business_activity(t.business(), t.checkins())


def city_leaders_by_reviews(spark: SparkSession, root: Root, k: int = 5) -> DataFrame:
    """Top k businesses of each exact city name by stored review count."""
    return A.city_leaders_by_reviews(business_activity(spark, root), k)


def city_leaders_by_rating(spark: SparkSession, root: Root, k: int = 5) -> DataFrame:
    """Top k businesses of each exact city name by stored rating."""
    return A.city_leaders_by_rating(business_activity(spark, root), k)


def city_leaders_by_checkins(spark: SparkSession, root: Root, k: int = 5) -> DataFrame:
    """Top k businesses of each exact city name by number of visits."""
    return A.city_leaders_by_checkins(business_activity(spark, root), k)


def city_leaderboards(spark: SparkSession, root: Root, k: int = 5) -> DataFrame:
    """All three per-city rankings in one table, computed in one pass."""
    return A.city_leaderboards(business_activity(spark, root), k)


# ---- text --------------------------------------------------------------------


def top_words(spark: SparkSession, root: Root, k: int = 20) -> DataFrame:
    """The k most frequent plain lower-case words (split on ' ', a-z only) over all rows."""
    return X.top_words(open_tables(spark, root).reviews(), k)


def approx_top_words(spark: SparkSession, root: Root, k: int = 20) -> DataFrame:
    """Approximate top k plain words from mergeable frequent-items sketches."""
    return X.approx_top_words(open_tables(spark, root).reviews(), k)


def clean_tokens(spark: SparkSession, root: Root) -> DataFrame:
    """Per review row: lower-cased letter-only words split on white space, stop words removed."""
    t = open_tables(spark, root)
    return X.clean_tokens(t.reviews(), t.stopwords())


def token_table(spark: SparkSession, root: Root) -> DataFrame:
    """Every distinct review as ordered word and punctuation tokens: review_id, pos, token."""
    return X.token_table(open_tables(spark, root).reviews())


def content_words(spark: SparkSession, root: Root) -> DataFrame:
    """Tokens tagged exactly as plain noun, base verb or plain adjective."""
    t = open_tables(spark, root)
    return X.content_words(t.reviews(), t.lexicon())


def term_weights(spark: SparkSession, root: Root, k: int = 200) -> DataFrame:
    """Word-cloud data: the k most frequent lower-cased content words that are not stop words, weighted by
    count relative to the most frequent of them.
    """
    t = open_tables(spark, root)
    return X.term_weights(t.reviews(), t.lexicon(), t.stopwords(), k)


def word_graph(spark: SparkSession, root: Root) -> DataFrame:
    """Undirected weighted edges between adjacent letter-only tokens within each review."""
    return X.word_graph(open_tables(spark, root).reviews())


def word_graph_degrees(spark: SparkSession, root: Root) -> DataFrame:
    """Per word: distinct neighbours (self-loops excluded) and total incident weight."""
    return X.word_graph_degrees(word_graph(spark, root))


def word_graph_components(spark: SparkSession, root: Root) -> DataFrame:
    """Per word of the word graph: the smallest word of its connected component."""
    return G.word_graph_components(word_graph(spark, root))


def word_graph_pagerank(spark: SparkSession, root: Root) -> DataFrame:
    """PageRank of every word of the weighted word graph."""
    return G.word_graph_pagerank(word_graph(spark, root))


def top_words_by_category(spark: SparkSession, root: Root, k: int = 10) -> DataFrame:
    """Per business category, the k most frequent non-stop words of its distinct reviews."""
    t = open_tables(spark, root)
    return X.top_words_by_category(t.reviews(), t.business(), t.stopwords(), k)


def rating_words(spark: SparkSession, root: Root, k: int = 20) -> DataFrame:
    """The words that most clearly mark positive and negative reviews."""
    t = open_tables(spark, root)
    return S.rating_words(t.reviews(), t.stopwords(), k)


def review_search(
    spark: SparkSession,
    root: Root,
    searches: tuple[str, ...] = ("friendly staff", "cold food refund", "Café", "the best place"),
    k: int = 10,
    index_path: str | None = None,
) -> DataFrame:
    """The k most relevant reviews per search, from a word index that is written first unless index_path holds one."""
    index = S.WordIndex(spark, index_path or fresh_work_path(spark, "word-index"))
    if not index.is_complete():
        index.write(open_tables(spark, root).reviews())
    return index.search(searches, k)


# ---- learned models ------------------------------------------------------------


def review_sentiment_classifier(spark: SparkSession, root: Root) -> DataFrame:
    """Train on reviews outside the held-out set, score the held-out set."""
    return L.review_sentiment_classifier(open_tables(spark, root).reviews())


def business_recommender(spark: SparkSession, root: Root, k: int = 10, out: str | None = None) -> DataFrame:
    """Held-out reviews with the stars that were expected; each user's k recommendations are written to out.

    Without out they go to a fresh folder `recommendations` of the work folder.
    """
    scored, recommended = N.business_recommender(open_tables(spark, root).reviews(), k)
    recommended.write.parquet(out or fresh_work_path(spark, "recommendations"))
    return scored


def review_topic_clusters(spark: SparkSession, root: Root) -> DataFrame:
    """LDA topics of distinct reviews, each described by its top words."""
    t = open_tables(spark, root)
    return L.review_topic_clusters(t.reviews(), t.stopwords())


# ---- whole batch -------------------------------------------------------------------


def report_suite(spark: SparkSession, root: Root) -> DataFrame:
    """Every batch report of root in one job, as (report, record) rows."""
    return suite.report_suite(spark, root)
