"""Reports without an exact SQL statement: approximations, iterative graph jobs
and learned models, each checked against a brute-force answer or held-out accuracy."""

import math

import duckdb
import pytest

from revlens.operators import graph as G
from revlens.plans import reports
from tests.compare import duck


def _exact_position_value(values, q):
    values = sorted(values)
    n = len(values)
    return values[max(math.ceil(q * n), 1) - 1]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_distinct_reviewers_within_five_percent(spark, roots, dataset):
    root = roots[dataset]
    got = {r.business_id: r.users for r in reports.approx_distinct_reviewers_per_business(spark, root).collect()}
    exact = dict(duck(root).sql("SELECT business_id, count(DISTINCT user_id) FROM review GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= round(0.05 * n), (b, got[b], n)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_rating_quantiles_within_rank_error(spark, roots, dataset):
    root = roots[dataset]
    got = {r.city: (r.p25, r.p50, r.p75) for r in reports.approx_rating_quantiles_by_city(spark, root).collect()}
    groups = {}
    for city, stars in duck(root).sql("SELECT city, stars FROM business").fetchall():
        groups.setdefault(city, [])
        if stars is not None:
            groups[city].append(stars)
    assert set(got) == set(groups)
    for city, values in groups.items():
        if not values:
            assert got[city] == (None, None, None)
            continue
        s = sorted(values)
        n = len(s)
        for q, est in zip((0.25, 0.5, 0.75), got[city]):
            exact_pos = max(math.ceil(q * n), 1)
            positions = [i + 1 for i, v in enumerate(s) if v == est]
            assert positions and min(abs(p - exact_pos) for p in positions) <= max(0.01 * n, 0) + 1e-9 or \
                est == _exact_position_value(values, q)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_review_length_quantiles(spark, roots, dataset):
    root = roots[dataset]
    got = {r.stars: (r.p50, r.p90, r.p99) for r in reports.approx_review_length_quantiles(spark, root).collect()}
    rows = duck(root).sql(
        "SELECT stars, text FROM review QUALIFY row_number() OVER (PARTITION BY review_id) = 1"
    ).fetchall()
    groups = {}
    for stars, text in rows:
        groups.setdefault(stars, []).append(len(text.split()) if text else 0)
    assert set(got) == set(groups)
    for stars, lengths in groups.items():
        s = sorted(lengths)
        n = len(s)
        for q, est in zip((0.5, 0.9, 0.99), got[stars]):
            exact_pos = max(math.ceil(q * n), 1)
            positions = [i + 1 for i, v in enumerate(s) if v == est]
            assert positions and min(abs(p - exact_pos) for p in positions) <= 0.01 * n, (stars, q, est)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_top_words_error_bounds(spark, roots, dataset):
    root = roots[dataset]
    got = reports.approx_top_words(spark, root).collect()
    con = duck(root)
    exact = dict(con.sql(
        "WITH w AS (SELECT unnest(string_split(lower(text), ' ')) AS word FROM review) "
        "SELECT word, count(*) FROM w WHERE regexp_full_match(word, '[a-z]+') GROUP BY 1"
    ).fetchall())
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c_k = ranked[19] if len(ranked) >= 20 else 0
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r.word_count - exact[r.word]) <= 0.001 * total
    returned = {r.word for r in got}
    for w, c in exact.items():
        if c > c_k + 0.002 * total:
            assert w in returned


def _brute_components(edges, vertices=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vertices:
        find(v)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_connected_components_against_union_find(spark):
    # Made-up graph: a long path, a star, a cycle, a self-loop and isolated vertices.
    edges = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]
    edges += [("hub", f"s{i}") for i in range(30)] + [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("z", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    verts = spark.createDataFrame([("lonely",), ("p030",)], "vertex string")
    got = {r.vertex: r.component for r in G.connected_components(df, verts).collect()}
    want = _brute_components([e for e in edges if e[0] != e[1]], ["lonely", "p030", "z"])
    assert got == want


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_word_graph_components_against_union_find(spark, roots, dataset):
    root = roots[dataset]
    edges = [(r.src, r.dst) for r in reports.word_graph(spark, root).collect()]
    got = {r.word: r.component for r in reports.word_graph_components(spark, root).collect()}
    want = _brute_components([e for e in edges if e[0] != e[1]], [v for e in edges for v in e])
    assert got == want


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_friend_graph_components_against_union_find(spark, roots, dataset):
    root = roots[dataset]
    edges = [(r.src, r.dst) for r in reports.friend_edges(spark, root).collect()]
    users = [r[0] for r in duckdb.sql(f"SELECT user_id FROM read_parquet('{root}/reviewer.parquet')").fetchall()]
    got = {r.user_id: r.component for r in reports.friend_graph_components(spark, root).collect()}
    assert got == _brute_components(edges, users)


def _power_iteration(edges, d=0.85, iters=1000):
    links = {}
    for a, b, w in edges:
        links.setdefault(a, []).append((b, w))
        if a != b:
            links.setdefault(b, []).append((a, w))
    verts = sorted(links)
    n = len(verts)
    total = {u: sum(w for _, w in links[u]) for u in verts}
    rank = {v: 1.0 / n for v in verts}
    for _ in range(iters):
        new = {v: (1 - d) / n for v in verts}
        for u in verts:
            share = d * rank[u] / total[u]
            for v, w in links[u]:
                new[v] += share * w
        diff = max(abs(new[v] - rank[v]) / new[v] for v in verts)
        rank = new
        if diff < 1e-13:
            break
    return rank


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_pagerank_against_power_iteration(spark, roots, dataset):
    root = roots[dataset]
    edges = [(r.src, r.dst, r.weight) for r in reports.word_graph(spark, root).collect()]
    got = {r.word: r.rank for r in reports.word_graph_pagerank(spark, root).collect()}
    want = _power_iteration(edges)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for v, r in want.items():
        assert got[v] == pytest.approx(r, rel=1e-4)


def test_sentiment_classifier_held_out_accuracy(spark, roots):
    scored = reports.review_sentiment_classifier(spark, roots["sf0.01"])
    rows = scored.collect()
    assert rows and all(0.0 <= r.score <= 1.0 and r.prediction == (r.score >= 0.5) for r in rows)
    assert all(r.review_id[-1] in "ABCDEFGHIJKLM" for r in rows)
    accuracy = sum((r.prediction and r.label == 1) or (not r.prediction and r.label == 0) for r in rows) / len(rows)
    assert accuracy >= 0.80


def test_topic_clusters_describe_every_topic(spark, roots):
    topics = reports.review_topic_clusters(spark, roots["sf0.001"]).collect()
    assert {r.topic for r in topics} == set(range(8))
    assert all(r.word and 0 < r.weight <= 1 for r in topics)
    for t in range(8):
        assert [r.rank for r in topics if r.topic == t] == list(range(1, 11))


def test_pagerank_shuffle_path_matches_broadcast_path(spark, roots):
    edges = reports.word_graph(spark, roots["odd"])
    for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        spark.conf.set(name, "-1")
    try:
        a = {r.vertex: r.rank for r in G.pagerank(edges).collect()}
    finally:
        for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(name)
    b = {r.vertex: r.rank for r in G.pagerank(edges).collect()}
    assert set(a) == set(b)
    exact = _power_iteration([(r.src, r.dst, r.weight) for r in edges.collect()])
    for v, r in exact.items():
        assert a[v] == pytest.approx(r, rel=1e-4)
    # Both paths stop once no rank moves by more than 1e-6 relative; they may stop
    # after different iteration counts.
    for v in b:
        assert a[v] == pytest.approx(b[v], rel=1e-5)


def test_connected_components_with_salted_rounds(spark):
    # Made-up graph: a hub joined to many leaves plus a long path.
    edges = [("hub", f"s{i:02d}") for i in range(40)] + [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(30)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in G.connected_components(df).collect()}
    assert got == _brute_components(edges)


def test_pagerank_fails_when_it_has_not_converged(spark):
    # Made-up graph: a path, whose ranks need more than a few iterations.
    edges = spark.createDataFrame([(f"p{i}", f"p{i + 1}", 1) for i in range(9)], "src string, dst string, weight int")
    with pytest.raises(RuntimeError):
        G.pagerank(edges, max_iter=1)
