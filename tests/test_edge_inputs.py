"""Empty tables, malformed JSON lines and repartitioned inputs."""

import os

import pytest
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import business as B
from revlens.plans import reports
from revlens.sources import loaders


def test_truncated_json_line_is_a_null_row_or_an_error(spark, scratch):
    # Made-up JSON Lines input whose second line is cut off.
    path = os.path.join(scratch, "business.json")
    with open(path, "w") as f:
        f.write('{"business_id": "b1", "name": "A", "stars": 4.0, "is_open": 1}\n{"business_id": "b2", "na')
    rows = loaders.load_business(spark, path).collect()
    assert len(rows) == 2 and rows[0].business_id == "b1" and rows[1].business_id is None
    with pytest.raises(Exception):
        loaders.load_business(spark, path, mode="FAILFAST").collect()


def test_word_graph_endpoints_ordered(spark, roots):
    edges = reports.word_graph(spark, roots["odd"])
    assert edges.where(F.col("src") > F.col("dst")).count() == 0


@pytest.mark.parametrize("name", [
    "reviews_per_year", "reviews_per_hour", "user_cohort_summary", "top_users_by_friends", "checkins_per_hour",
    "category_ratings", "business_scorecard", "elite_members_per_year", "review_quarantine", "word_graph",
])
def test_same_results_with_ansi_off(spark, roots, name):
    from tests.compare import assert_same

    job = getattr(reports, name)
    on = job(spark, roots["odd"]).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = job(spark, roots["odd"]).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same(off, on, False, name)


@pytest.mark.parametrize("parts", [1, 50])
def test_text_dedup_moves_only_repeated_reviews_of_inputs_with_many_parts(spark, roots, parts):
    from revlens.operators.common import distinct_reviews

    reviews = loaders.load_reviews(spark, f"{roots['odd']}/review.parquet").repartition(parts)
    texts = distinct_reviews(reviews, "business_id", "text")
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") == 2
    if parts == 1:
        assert plan.count("Scan parquet") == 1 and "Join" not in plan
    else:
        # The only shuffle by key lies above the join that picks reviews with copies.
        assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
        assert plan.index("LeftAnti") < plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert texts.count() == reviews.select("review_id").distinct().count()


def test_tips_that_only_parse_alike_count_apart(spark):
    # Made-up tips: two dates that mean the same moment, two that mean nothing, one exact repeat.
    dates = ["2019-01-01", "2019-01-01 00:00:00", "N/A", None, None]
    tips = spark.createDataFrame([("u", "b", "good", d, 0) for d in dates], schemas.RAW_TIP)
    business = loaders.normalise_business(
        spark.createDataFrame([("b",)], "business_id string").select(
            *[F.col(f.name) if f.name == "business_id" else F.lit(None).cast(f.dataType).alias(f.name)
              for f in schemas.RAW_BUSINESS.fields]
        )
    )
    reviews = loaders.normalise_reviews(spark.createDataFrame([], schemas.RAW_REVIEW))
    checkins = loaders.normalise_checkins(spark.createDataFrame([], schemas.RAW_CHECKIN))
    assert B.business_scorecard(business, reviews, tips, checkins).first().tips == 4
