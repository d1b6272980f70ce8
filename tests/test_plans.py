"""Physical-plan checks: top k without a full sort, per-group limits before the
shuffle, pruned and filtered scans, and no Python in the plans of built-in reports."""

import contextlib
import io

import pytest

from revlens.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", [
    "top_rated_businesses", "most_reviewed_businesses", "top_cities_by_businesses", "top_chains",
    "top_categories", "top_reviewers", "top_users_by_friends", "top_businesses_by_tips", "top_words",
])
def test_global_top_k_is_take_ordered(spark, roots, name):
    text = plan(getattr(reports, name)(spark, roots["sf0.001"]))
    assert "TakeOrderedAndProject" in text
    assert "Sort [" not in text


@pytest.mark.parametrize("name", [
    "city_leaders_by_reviews", "city_leaders_by_rating", "city_leaders_by_checkins", "city_leaderboards",
    "yearly_top_reviewers", "top_words_by_category",
])
def test_per_group_top_k_limits_groups(spark, roots, name):
    assert "WindowGroupLimit" in plan(getattr(reports, name)(spark, roots["sf0.001"]))


def test_scans_are_pruned_and_filtered(spark, roots):
    text = plan(reports.top_five_star_review_names(spark, roots["sf0.001"]))
    assert "PushedFilters: [IsNotNull(stars), EqualTo(stars,5.0)" in text
    assert "ReadSchema: struct<business_id:string,stars:double>" in text
    text = plan(reports.reviews_per_year(spark, roots["sf0.001"]))
    assert "ReadSchema: struct<date:string>" in text


def test_visits_are_counted_before_the_join(spark, roots):
    text = plan(reports.business_activity(spark, roots["sf0.001"]))
    join = text.index("Join")
    assert "partial_count" in text[join:]


@pytest.mark.parametrize("name", [
    "top_words", "clean_tokens", "token_table", "content_words", "term_weights", "word_graph",
    "top_words_by_category", "business_scorecard", "review_quarantine", "category_reviews_per_year",
])
def test_no_python_in_plan(spark, roots, name):
    text = plan(getattr(reports, name)(spark, roots["sf0.001"]))
    assert not any(node in text for node in PYTHON_NODES)


def test_review_dedup_does_not_sort_texts(spark, roots):
    text = plan(reports.token_table(spark, roots["sf0.001"]))
    assert "SortAggregate" not in text
