"""Recommendations, friend suggestions, places, attributes, search and landing on small made-up rows."""

import ast
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from revlens.operators import graph
from revlens.operators.business import business_scorecard
from revlens.operators.common import NONE, distinct_reviews, numbered, with_copies
from revlens.operators.graph import friend_suggestions
from revlens.operators.recommend import RatingModel, business_recommender
from revlens.plans import reports
from revlens.plans.tables import LandedTables, Tables


def test_someone_with_many_friends_is_dealt_over_parts(spark):
    pick = random.Random(2)
    names = [f"u{i:03d}" for i in range(120)]
    friends = {u: set(pick.sample(names, 3)) for u in names} | {"u000": set(names), "stranger's friend": {"nobody"}, "z": {"nobody"}}
    table = spark.createDataFrame([(u, sorted(f)) for u, f in friends.items()], "user_id string, friends array<string>")
    linked = defaultdict(set)
    for u, listed in friends.items():
        for f in listed - {u}:
            linked[u].add(f)
            linked[f].add(u)
    want = {
        (a, b, len(linked[a] & linked[b]))
        for a in friends for b in friends if a != b and b not in linked[a] and linked[a] & linked[b]
    }
    for part in (7, 1000):
        found = friend_suggestions(table, k=10**6, part=part).collect()
        assert {(r.user_id, r.suggested_id, r.common_friends) for r in found} == want and len(found) == len(want)


def test_suggestions_are_the_same_in_many_blocks(spark, monkeypatch):
    # Made-up people: all know the same one, so everybody shares a friend with everybody.
    people = [(f"p{i:02d}", ["popular"] + [f"p{(i * i) % 60:02d}"] * (i % 3 == 0)) for i in range(60)]
    table = spark.createDataFrame(people, "user_id string, friends array<string>")
    whole = sorted(tuple(row) for row in friend_suggestions(table, k=4).collect())
    monkeypatch.setattr("revlens.operators.graph.FRIEND_BLOCK", 7)
    assert sorted(tuple(row) for row in friend_suggestions(table, k=4).collect()) == whole and len(whole) == 240


def test_shared_friends_are_found_without_counting_the_longest_list(monkeypatch):
    pick, counted, unique = random.Random(4), [], np.unique
    monkeypatch.setattr(graph.np, "unique", lambda numbers, **options: counted.append(len(numbers)) or unique(numbers, **options))
    for k in (1, 3, 10, 500):
        for sizes in ([1], [40], [30, 30], [3, 90, 0], [90, 20, 20, 5]):
            lists = [np.array(sorted(pick.sample(range(100), size)), "int64") for size in sizes]
            known = np.array(pick.sample(range(100), 12))
            times = Counter(i for one in lists for i in one.tolist() if i not in known)
            numbers, shared = graph.most_shared(lists, known, k, 100)
            assert list(zip(numbers, shared)) == sorted(times.items(), key=lambda of: (-of[1], of[0]))[:k]
            assert counted.pop() == sum(sizes) - max(sizes)


def test_recommender_beats_the_mean_and_recommends_unseen_businesses(spark, roots):
    reviews = Tables(spark, roots["sf0.01"]).reviews()
    scored, recommended = business_recommender(reviews, k=4)
    rows = scored.collect()
    examples = distinct_reviews(reviews, "user_id", "business_id", "stars").where("stars in (1, 2, 3, 4, 5)")
    train = examples.where(~F.col("review_id").rlike(r"[A-M]\z"))
    mean = train.agg(F.avg("stars")).first()[0]
    assert len(rows) == examples.count() - train.count() > 500
    assert all(1 <= r.predicted <= 5 for r in rows)
    assert sum((r.stars - r.predicted) ** 2 for r in rows) < 0.95**2 * sum((r.stars - mean) ** 2 for r in rows)
    best = recommended.collect()
    seen = {(r.user_id, r.business_id) for r in reviews.select("user_id", "business_id").distinct().collect()}
    offered = {r.business_id for r in train.select("business_id").distinct().collect()}
    assert {r.user_id for r in best} == {r.user_id for r in train.select("user_id").distinct().collect()}
    assert not {(r.user_id, r.business_id) for r in best} & seen and {r.business_id for r in best} <= offered
    assert set(Counter(r.user_id for r in best).values()) == {4}
    by_rank = {(r.user_id, r["rank"]): r.predicted for r in best}
    assert all(by_rank[user, rank] >= by_rank[user, rank + 1] for user, rank in by_rank if rank < 4)


def test_recommendations_equal_scoring_every_business(spark, monkeypatch):
    pick = random.Random(5)
    rows = [(f"u{pick.randrange(30)}", f"b{pick.randrange(90)}", float(pick.randrange(1, 6))) for _ in range(600)]
    train = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    model = RatingModel(train, damping=1.0, rank=4, regularisation=0.02, rounds=5, seed=1)
    seen = {row[:2] for row in rows}
    businesses = model.businesses.collect()
    want = {
        u.user_id: sorted((
            min(5, max(1, model.mean + u.user_id_leaning + b.business_id_leaning + np.dot(u.user_factors, b.business_factors)))
            for b in businesses if (u.user_id, b.business_id) not in seen
        ), reverse=True)[:3]
        for u in model.users.collect()
    }
    for users_together, businesses_together in ((1 << 14, 1 << 17), (11, 40)):
        monkeypatch.setattr("revlens.operators.recommend.USER_BLOCK", users_together)
        monkeypatch.setattr("revlens.operators.recommend.BUSINESS_BLOCK", businesses_together)
        found = defaultdict(list)
        for row in model.best_unseen(train.select("user_id", "business_id"), 3).orderBy("user_id", "rank").collect():
            assert (row.user_id, row.business_id) not in seen
            found[row.user_id].append(row.predicted)
        assert set(found) == set(want) and all(found[user] == pytest.approx(want[user], abs=1e-5) for user in want)


def test_recommender_without_training_examples(spark):
    rows = [("rA", "u", "b", 4.0), ("rb", "u", "b", None)]
    scored, recommended = business_recommender(spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double"))
    assert [r.predicted for r in scored.collect()] == [3.0] and recommended.count() == 0


def test_broken_json_lines_are_set_aside_and_reports_run_on_the_rest(spark, scratch):
    lines = {
        "business": ['{"business_id":"b1","name":"A","is_open":1,"stars":4.5,"attributes":{"WiFi":"u\'free\'"},"hours":{"Monday":"9:0 - 23:30"}}', "", '{"business_id":"b2"', "[1]", "null"],
        "review": ['{"review_id":"r1","user_id":"u1","business_id":"b1","stars":5,"text":"good\\nfood","date":"2020-01-02"}', '{"review_id":"r2","stars":"many"}'],
        "reviewer": ['{"user_id":"u1","joined":"2019-05-06 07:08:09","friends":"u2, u3"}', '{"user_id":"u2","joined":"never"}'],
        "checkin": ['{"business_id":"b1","date":"2020-01-01 10:00:00, N/A"}'],
        "tip": ['{"user_id":"u1","business_id":"b1","text":"x","date":"soon","compliment_count":0}', '{"user_id":"u1","business_id":"b1","text":"x","date":"later","compliment_count":0}', "oops"],
    }
    for name, content in lines.items():
        with open(f"{scratch}/{name}.json", "w") as file:
            file.write("\n".join(content) + "\n")
    land = lambda: [tuple(r) for r in reports.land_json_lines(spark, scratch, f"{scratch}/landed", {"joined": "member_since"}).collect()]
    assert land() == [("business", 4, 3, 1, 0), ("review", 2, 1, 1, 1), ("user", 2, 0, 2, 1), ("checkin", 1, 0, 2, 1), ("tip", 3, 1, 2, 0)]
    assert land() == land()
    t = LandedTables(spark, f"{scratch}/landed")
    assert t.reviews().first().text == "good\nfood" and t.users().where("user_id = 'u1'").first().friends == ["u2", "u3"]
    # Both tips have a date that can't be read, and differ in it.
    (card,) = reports.business_scorecard(spark, t).collect()
    assert (card.reviews, card.tips, card.checkins) == (1, 2, 2)
    assert reports.attribute_ratings(spark, t).first().value == "free" and reports.open_late_by_city(spark, t).first().open_late == 1
    rejected = spark.read.parquet(f"{scratch}/landed/rejected/*")
    assert {r.line for r in rejected.where("dataset = 'business'").collect()} == {'{"business_id":"b2"', "[1]", "null"}


def test_landed_tips_count_like_delivered_ones(spark, scratch):
    tips = [("u", "b", "x", date, 0) for date in ("junk", "other junk", "junk", None)]
    raw = spark.createDataFrame(tips, "user_id string, business_id string, text string, date string, compliment_count long")
    business = spark.createDataFrame([("b", "n", "c", "s", 1.0, 1)], "business_id string, name string, city string, state string, stars double, review_count int")
    reviews = spark.createDataFrame([], "review_id string, business_id string, stars double")
    from revlens.sources import normalise_tips

    landed = normalise_tips(raw, date_text=True)
    cards = [business_scorecard(business, reviews, t, reviews.select("business_id")).first().tips for t in (raw, landed)]
    assert cards == [3, 3]


def test_only_reviews_with_copies_are_shuffled(spark, roots):
    reviews = Tables(spark, roots["odd"]).reviews().repartition(spark.sparkContext.defaultParallelism)
    one_each = distinct_reviews(reviews, "text")
    assert one_each.count() == reviews.select("review_id").distinct().count() < reviews.count()
    assert distinct_reviews(with_copies(reviews, NONE), "text").count() == reviews.count()
    plan = one_each._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "LeftAnti" in plan and plan.count("Aggregate") == 1


def test_numbers_have_no_gaps(spark):
    rows = numbered(spark.range(1000).repartition(7).where("id % 3 = 0"), "number")
    assert sorted(r.number for r in rows.collect()) == list(range(334))
