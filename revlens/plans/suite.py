"""The whole batch of reports as one job.

The raw tables are read and parsed once, into typed Parquet in the work folder.
Repeated reviews are removed once, into a table beside it that also holds the
tokens of each text, and results that several reports start from (visits per
business, friendships, content words, the word graph) are computed once and
checkpointed. Reports then scan only the typed columns that they need.

Graph rounds and model fits are many short Spark jobs that leave most cores idle.
Those that don't need each other run at the same time.

Every report is rendered as (report, record) rows, record being the report
row as JSON, and the reports are unioned into one DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import review_tokens
from revlens.operators import activity as A
from revlens.operators import business as B
from revlens.operators import graph as G
from revlens.operators import learning as L
from revlens.operators import lockstep as K
from revlens.operators import places as P
from revlens.operators import reviews as R
from revlens.operators import search as S
from revlens.operators import text as X
from revlens.operators import users as U
from revlens.operators.common import NONE, distinct_reviews, with_copies
from revlens.plans.tables import LandedTables, Tables, open_tables
from revlens.session import checkpoint, fresh_work_path
from revlens.sources import landing

# Parts of the suite that run at the same time, besides the one that starts them.
AT_ONCE = 8


def parsed_once(spark: SparkSession, t: Tables) -> Tables:
    """The tables landed in a fresh work folder; tables that are landed already, as they are."""
    if isinstance(t, LandedTables):
        return t
    path = fresh_work_path(spark, "suite")
    landing.ingest_raw_tables(spark, t.to_land(), path)
    return LandedTables(spark, path)


def once_each(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """Every review once and with its tokens, written to the work folder."""
    path = fresh_work_path(spark, "suite-reviews")
    unique = distinct_reviews(reviews, *reviews.columns).withColumn("tokens", review_tokens("text"))
    unique.write.parquet(path)
    return with_copies(spark.read.schema(unique.schema).parquet(path), NONE)


def suite_reports(spark: SparkSession, source: Tables) -> dict[str, DataFrame]:
    """Every batch report by name, with its default parameters.

    Shared results, graph rounds and model fits run when this is called; the
    other reports are lazy.
    """
    t = parsed_once(spark, source)
    business, reviews, users, checkins, tips = t.business(), t.reviews(), t.users(), t.checkins(), t.tips()
    lexicon, stopwords = source.lexicon(), source.stopwords()
    with ThreadPoolExecutor(max_workers=AT_ONCE) as pool:

        def start(job: Callable[..., DataFrame], *args) -> Future[DataFrame]:
            return pool.submit(inheritable_thread_target(spark)(job), *args)

        # Each is started once what it reads is there, the longest first.
        friends_found = start(lambda: checkpoint(G.friend_edges(users)))
        activity_found = start(lambda: checkpoint(A.business_activity(business, checkins)))
        suggestions = start(G.friend_suggestions, users)
        unique = once_each(spark, reviews)
        topics = start(L.review_topic_clusters, unique, stopwords)
        sentiment = start(L.review_sentiment_classifier, unique)
        word_graph = checkpoint(X.word_graph(unique))
        word_ranks = start(G.word_graph_pagerank, word_graph)
        word_groups = start(G.word_graph_components, word_graph)
        friends = friends_found.result()
        friend_groups = start(G.friend_graph_components, users, friends)
        content = checkpoint(X.content_words(unique, lexicon))
        activity = activity_found.result()
    return {
        "top_rated_businesses": B.top_rated_businesses(business),
        "most_reviewed_businesses": B.most_reviewed_businesses(business),
        "top_cities_by_businesses": B.top_cities_by_businesses(business),
        "top_states_by_businesses": B.top_states_by_businesses(business),
        "top_cities_by_rating": B.top_cities_by_rating(business),
        "top_chains": B.top_chains(business),
        "top_five_star_names": B.top_five_star_names(business),
        "top_categories": B.top_categories(business),
        "category_ratings": B.category_ratings(business),
        "reviews_per_year": R.reviews_per_year(reviews),
        "reviews_per_hour": R.reviews_per_hour(reviews),
        "review_vote_counts": R.review_vote_counts(reviews),
        "user_reviews_per_year": R.user_reviews_per_year(reviews),
        "users_per_year": U.users_per_year(users),
        "top_reviewers": U.top_reviewers(users),
        "top_users_by_fans": U.top_users_by_fans(users),
        "top_users_by_friends": U.top_users_by_friends(users),
        "top_users_by_useful": U.top_users_by_useful(users),
        "elite_ratio_by_year": U.elite_ratio_by_year(users),
        "silent_ratio_by_year": U.silent_ratio_by_year(users),
        "checkins_per_year": A.checkins_per_year(checkins),
        "checkins_per_hour": A.checkins_per_hour(checkins),
        "top_businesses_by_tips": A.top_businesses_by_tips(tips),
        "top_users_by_tips": A.top_users_by_tips(tips),
        "business_activity": activity,
        "city_leaders_by_reviews": A.city_leaders_by_reviews(activity),
        "city_leaders_by_rating": A.city_leaders_by_rating(activity),
        "city_leaders_by_checkins": A.city_leaders_by_checkins(activity),
        "top_words": X.top_words(reviews),
        "approx_top_words": X.approx_top_words(reviews),
        "clean_tokens": X.clean_tokens(reviews, stopwords),
        "token_table": X.token_table(unique),
        "content_words": content,
        "term_weights": X.weigh_terms(content, stopwords),
        "word_graph": word_graph,
        "word_graph_degrees": X.word_graph_degrees(word_graph),
        "word_graph_components": word_groups.result(),
        "word_graph_pagerank": word_ranks.result(),
        "top_words_by_category": X.top_words_by_category(unique, business, stopwords),
        "review_sentiment_classifier": sentiment.result(),
        "review_topic_clusters": topics.result(),
        "top_five_star_review_names": B.top_five_star_review_names(business, reviews),
        "open_share_by_state": B.open_share_by_state(business),
        "category_city_counts": B.category_city_counts(business),
        "category_reviews_per_year": B.category_reviews_per_year(unique, business),
        "business_scorecard": B.business_scorecard(business, unique, source.tip_rows(), checkins),
        "business_star_drift": B.business_star_drift(business, unique),
        "local_competition": P.local_competition(business),
        "open_late_by_city": P.open_late_by_city(business),
        "attribute_ratings": P.attribute_ratings(business),
        "rating_words": S.rating_words(unique, stopwords),
        "user_retention": U.user_retention(users, reviews),
        "friend_suggestions": suggestions.result(),
        "lockstep_reviewers": K.lockstep_reviewers(reviews),
        "tips_after_visit": A.tips_after_visit(tips, checkins),
        "approx_rating_quantiles_by_city": B.approx_rating_quantiles_by_city(business),
        "review_positive_vote_counts": R.review_positive_vote_counts(reviews),
        "business_review_trend": R.business_review_trend(unique),
        "yearly_top_reviewers": R.yearly_top_reviewers(unique),
        "approx_distinct_reviewers_per_business": R.approx_distinct_reviewers_per_business(reviews),
        "approx_review_length_quantiles": R.approx_review_length_quantiles(reviews),
        "user_cohort_summary": U.user_cohort_summary(users),
        "elite_members_per_year": U.elite_members_per_year(users),
        "friend_edges": friends,
        "friend_graph_components": friend_groups.result(),
        "checkins_by_weekday_hour": A.checkins_by_weekday_hour(checkins),
        "tips_per_year": A.tips_per_year(tips),
        "city_leaderboards": A.city_leaderboards(activity),
    }


def report_suite(spark: SparkSession, root: str | Tables, out: str | None = None) -> DataFrame:
    """All reports of root as (report, record) rows; also written to out, one folder per report, if given."""
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))
        for name, df in suite_reports(spark, open_tables(spark, root)).items()
    ]
    suite = reduce(DataFrame.unionByName, parts)
    if out:
        suite.write.mode("errorifexists").partitionBy("report").parquet(out)
        return spark.read.parquet(out)
    return suite
