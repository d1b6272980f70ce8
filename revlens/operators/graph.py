"""Graph jobs: friendship edges, connected components and PageRank on DataFrames.

Both iterative algorithms run as a short driver loop over rounds, never over
data: each round is a few joins and aggregations, and the round's result is
checkpointed to the shared work folder so lineage stays short and a lost
executor only costs the current round.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.sqltext import USERS as _USERS
from revlens.operators.common import numbered
from revlens.session import checkpoint

# People whose suggestions are counted together by one task.
FRIEND_BLOCK = 4096


def friend_edges(users: DataFrame) -> DataFrame:
    """Undirected friendship pairs (src < dst) and whether each lists the other."""
    listed = users.select(F.col("user_id").alias("a"), F.explode("friends").alias("b")).where(
        F.col("a") != F.col("b")
    )
    pairs = listed.select(
        F.least("a", "b").alias("src"),
        F.greatest("a", "b").alias("dst"),
        (F.col("a") < F.col("b")).alias("forward"),
    )
    return pairs.groupBy("src", "dst").agg(
        (F.max(F.col("forward").cast("int")) + F.max((~F.col("forward")).cast("int")) == 2).alias("mutual")
    )


def _is_in(numbers: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which numbers are in an ordered array; unlike np.isin, this doesn't sort the array again."""
    return np.searchsorted(ordered, numbers, "right") > np.searchsorted(ordered, numbers, "left")


def most_shared(lists: list[np.ndarray], known: np.ndarray, k: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The k numbers below n that are in most of the ordered lists but not in known, and in how many; ties by number.

    The longest list isn't counted through: whatever is in no other one is there once,
    and the first few of these are enough.
    """
    *others, longest = sorted(lists, key=len)
    numbers, times = np.unique(np.concatenate([longest[:0], *others]), return_counts=True)
    times += _is_in(numbers, longest)
    known = np.sort(known)
    first = longest[:k + len(numbers) + len(known)]
    first = first[~_is_in(first, numbers)]
    numbers, times = np.append(numbers, first), np.append(times, np.ones_like(first))
    new = ~_is_in(numbers, known)
    numbers, times = numbers[new], times[new]
    if len(numbers) > k:
        # More lists first, then the smaller number: one whole number orders both.
        top = np.argpartition(numbers - times * n, k)[:k]
        numbers, times = numbers[top], times[top]
    order = np.lexsort((numbers, -times))
    return numbers[order], times[order]


def friend_suggestions(users: DataFrame, k: int = 10, part: int = 1 << 20) -> DataFrame:
    """Per user the k registered people who share the most friends with them and aren't friends yet.

    Returns user_id, rank, suggested_id and common_friends, ties by suggested_id.
    The shared friend may be unknown to users.

    Pairs of people with a common friend are far too many to be moved or stored:
    their number grows with the square of a popular person's friends. So people are
    numbered in the order of their ids and dealt into blocks. Each block gets the friend
    lists of its members' friends, once each, as numbers; its task counts there who
    appears how often and returns only the k best per member. Lists are cut by ranges of
    `part` numbers.
    """
    edges = checkpoint(friend_edges(users).select("src", "dst"))
    registered = users.select("user_id", F.lit(True).alias("registered"))
    strangers = edges.select(F.explode(F.array("src", "dst")).alias("user_id"), F.lit(False).alias("registered"))
    ids = registered.union(strangers).groupBy("user_id").agg(F.max("registered").alias("registered"))
    people = checkpoint(numbered(ids.orderBy("user_id"), "person"))
    n = people.count()
    blocks = max(1, math.ceil(n / FRIEND_BLOCK))
    for end in ("src", "dst"):
        other = people.select(F.col("user_id").alias(end), F.struct("person", "registered").alias(f"{end}_person"))
        edges = edges.join(other, end).drop(end)
    way = lambda of, friend: F.struct(F.col(of).alias("of"), F.col(friend).alias("friend"))
    both = F.array(way("src_person", "dst_person"), way("dst_person", "src_person"))
    links = checkpoint(edges.select(F.inline(both)).select(
        F.col("of.person").alias("of"), F.col("of.registered").alias("registered"), F.col("friend.person").alias("friend"),
        F.col("friend.registered").alias("friend_registered"),
    ))
    block = F.pmod(F.xxhash64("of"), F.lit(blocks)).cast("int").alias("block")
    members = links.where("registered").select(block, "of", "friend")
    lists = checkpoint(
        links.where("friend_registered").groupBy(F.col("of").alias("middle"), F.floor(F.col("friend") / part))
        .agg(F.sort_array(F.collect_list("friend")).alias("friends")).select("middle", "friends")
    )
    wanted = members.select(F.col("block").alias("to"), F.col("friend").alias("middle")).distinct().join(lists, "middle")

    def best(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        listed, found = defaultdict(list), []
        for middle, friends in zip(known["middle"], known["friends"]):
            listed[middle].append(friends)
        asked = asked.sort_values("of")
        people, starts = np.unique(asked["of"], return_index=True)
        for person, own in zip(people, np.split(asked["friend"].to_numpy(), starts[1:])):
            parts = [friends for middle in own for friends in listed.get(middle, ())]
            if parts:
                others, common = most_shared(parts, np.append(own, person), k, n)
                found.append((np.full(len(others), person), np.arange(1, len(others) + 1), others, common))
        columns = map(np.concatenate, zip(*found)) if found else [np.array([], "int64")] * 4
        return pd.DataFrame(dict(zip(["of", "rank", "suggested", "common_friends"], columns)))

    ranked = members.groupBy("block").cogroup(wanted.groupBy("to")).applyInPandas(
        best, "of long, rank int, suggested long, common_friends long"
    )
    name = lambda number, column: people.select(F.col("person").alias(number), F.col("user_id").alias(column))
    return ranked.join(name("of", "user_id"), "of").join(name("suggested", "suggested_id"), "suggested").select(
        "user_id", "rank", "suggested_id", "common_friends"
    )


def _undirected(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    src: str = "src",
    dst: str = "dst",
    vertex: str = "vertex",
    max_rounds: int = 200,
) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    Alternates the large-star and small-star edge rewrites of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which keep the
    components unchanged and end, in a logarithmic number of rounds, with a
    forest of stars whose centres are the component minima. Every step is a
    group-by (partial aggregation absorbs a vertex of very high degree) or a
    plain join with the per-vertex minima. The minima are checkpointed first,
    so that both sides of the join are plain shuffles: Spark then broadcasts
    them if their bytes allow it and splits the partition of a hub otherwise.

    vertices (one column named `vertex`) adds isolated vertices; endpoints of
    edges, self-loops included, are always vertices. Returns (vertex, component).
    """
    pairs = checkpoint(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
            F.col("a").isNotNull() & F.col("b").isNotNull()
        )
    )
    stars = checkpoint(_undirected(pairs))
    for _ in range(max_rounds):
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: link every larger neighbour of a to the smallest of a's closed neighbourhood.
        low = checkpoint(both.groupBy("a").agg(F.min("b").alias("low")))
        large = checkpoint(
            stars.join(low, "a").select(F.least("a", "low").alias("a"), "b").distinct()
        )
        # Small star: link b and its smaller neighbours to the smallest of them.
        low = checkpoint(large.groupBy("b").agg(F.min("a").alias("low")))
        small = (
            large.join(low, "b")
            .select(F.col("low").alias("a"), F.col("a").alias("b"))
            .union(low.select(F.col("low").alias("a"), F.col("b")))
            .where(F.col("a") != F.col("b"))
            .distinct()
        )
        stars = checkpoint(small)
        # Done when the edges form stars: no centre is also a leaf, no leaf has two centres.
        ends = stars.select(F.col("b").alias("v"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).union(
            stars.select("a").distinct().select("a", F.lit(0), F.lit(1))
        )
        loose = ends.groupBy("v").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
        if loose.where(F.col("leaf") + F.col("centre") > 1).isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    ends = pairs.select(F.col("a").alias(vertex)).union(pairs.select(F.col("b").alias(vertex)))
    if vertices is not None:
        ends = ends.union(vertices.select(F.col(vertex)))
    allv = ends.where(F.col(vertex).isNotNull()).distinct()
    labels = stars.select(F.col("b").alias(vertex), F.col("a").alias("component"))
    return allv.join(labels, vertex, "left").select(
        vertex, F.coalesce("component", F.col(vertex)).alias("component")
    )


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-6,
    check_every: int = 4,
    max_iter: int = 500,
) -> DataFrame:
    """Weighted PageRank of an undirected graph: returns (vertex, rank).

    An edge {u, v} of weight w links u to v and v to u with weight w; a
    self-loop links a vertex to itself once. Every vertex has a link, so rank
    mass is conserved and ranks sum to 1, and every vertex receives rank, so an
    iteration is one join of the link table with the ranks and one sum per
    target. Iteration starts from the strength-proportional vector (the
    stationary walk of an undirected graph, close to the answer) and runs until
    the largest relative change of a rank between two iterations is below tol.

    The join is a plain one: Spark broadcasts the ranks (one row per vertex)
    when their bytes allow it and otherwise splits the partition of a hub.
    Raises an error when max_iter iterations are not enough.
    """
    e = checkpoint(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"), F.col(weight).cast("double").alias("w"))
    )
    links = e.select(F.col("a").alias("s"), F.col("b").alias("t"), "w").union(
        e.where(F.col("a") != F.col("b")).select(F.col("b").alias("s"), F.col("a").alias("t"), "w")
    )
    out_weight = checkpoint(links.groupBy("s").agg(F.sum("w").alias("ws")))
    stats = out_weight.agg(F.count(F.lit(1)).alias("n"), F.sum("ws").alias("total")).first()
    n, total = stats["n"], stats["total"]
    if n == 0:
        return out_weight.select(F.col("s").alias("vertex"), F.lit(0.0).alias("rank"))
    norm = links.join(out_weight, "s").select("s", "t", (F.col("w") / F.col("ws")).alias("p"))
    norm = checkpoint(norm)
    base = (1.0 - damping) / n

    def step(ranks: DataFrame) -> DataFrame:
        flow = norm.join(ranks.select(F.col("v").alias("s"), "rank"), "s")
        return flow.groupBy(F.col("t").alias("v")).agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank")
        )

    ranks = out_weight.select(
        F.col("s").alias("v"), (F.lit(base) + F.lit(damping) * F.col("ws") / F.lit(total)).alias("rank")
    )
    done = 0
    while done < max_iter:
        for _ in range(check_every - 1):
            ranks = step(ranks)
        last = step(ranks).join(ranks.select("v", F.col("rank").alias("prev")), "v")
        done += check_every
        ranks = checkpoint(last)
        change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank"))).first()[0]
        ranks = ranks.select("v", "rank")
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
    return ranks.select(F.col("v").alias("vertex"), "rank")


def word_graph_components(edges: DataFrame) -> DataFrame:
    """Per word of the word graph: the smallest word of its connected component."""
    cc = connected_components(edges, vertex="word")
    return cc.select("word", "component")


def word_graph_pagerank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every word of the weighted word graph."""
    return pagerank(edges, damping=damping).select(F.col("vertex").alias("word"), "rank")


def friend_graph_components(users: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Per user id (registered or listed): the smallest id of its friendship community."""
    edges = friend_edges(users) if edges is None else edges
    cc = connected_components(edges, users.select(F.col("user_id").alias("user_id")), vertex="user_id")
    return cc.select("user_id", "component")


# ---- oracle SQL (DuckDB over the raw tables), used by the tests ----------------

FRIEND_EDGES_SQL = f"""
WITH {_USERS},
l AS (SELECT user_id AS a, unnest(friends) AS b FROM users),
p AS (SELECT least(a, b) AS src, greatest(a, b) AS dst, a < b AS fwd FROM l WHERE a <> b)
SELECT src, dst, bool_or(fwd) AND bool_or(NOT fwd) AS mutual FROM p GROUP BY 1, 2"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH {_USERS},
l AS (SELECT user_id AS a, unnest(friends) AS b FROM users),
f AS (SELECT a, b FROM l WHERE a <> b UNION SELECT b, a FROM l WHERE a <> b),
c AS (SELECT x.b AS a, y.b AS b, count(*) AS common_friends FROM f x JOIN f y ON x.a = y.a AND x.b <> y.b
      GROUP BY 1, 2),
new AS (SELECT c.* FROM c ANTI JOIN f ON c.a = f.a AND c.b = f.b
        WHERE a IN (SELECT user_id FROM users) AND b IN (SELECT user_id FROM users)),
r AS (SELECT a AS user_id, CAST(row_number() OVER (PARTITION BY a ORDER BY common_friends DESC, b) AS INT) AS rank,
             b AS suggested_id, common_friends FROM new)
SELECT user_id, rank, suggested_id, common_friends FROM r WHERE rank <= 10"""
