"""Which stars a user would give a business, learned from all reviews.

A rating is predicted as the overall mean, plus how generous the user and how good
the business is, plus the product of the user's and the business's factors, which
alternating least squares fits to what is left. An unknown user or business adds nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.common import distinct_reviews, numbered
from revlens.operators.ranking import top_k_per_group
from revlens.session import checkpoint

# Test reviews: those whose id ends in an upper-case letter A-M.
TEST_ID = r"[A-M]\z"
# Users and businesses that meet in one task.
USER_BLOCK, BUSINESS_BLOCK = 1 << 14, 1 << 17


def _leaning(rest: DataFrame, key: str, damping: float) -> DataFrame:
    """Per key its mean of `rest`, pulled towards zero where there are few ratings."""
    return rest.groupBy(key).agg((F.sum("rest") / (F.count("rest") + damping)).alias(f"{key}_leaning"))


def _clipped(stars: Column) -> Column:
    return F.least(F.greatest(stars, F.lit(1.0)), F.lit(5.0))


class RatingModel:
    """Leanings and factors of users and businesses, one row per id in `users` and `businesses`."""

    def __init__(self, train: DataFrame, damping: float, rank: int, regularisation: float, rounds: int, seed: int):
        self.mean = train.agg(F.avg("stars")).first()[0]
        self.rank = rank
        centred = train.withColumn("rest", F.col("stars") - F.lit(self.mean))
        businesses = checkpoint(_leaning(centred, "business_id", damping))
        known = centred.join(businesses, "business_id").withColumn("rest", F.col("rest") - F.col("business_id_leaning"))
        users = checkpoint(_leaning(known, "user_id", damping))
        # ALS wants whole numbers as ids; those of businesses also order equal predictions.
        businesses, users = numbered(businesses.orderBy("business_id"), "business"), numbered(users, "user")
        rest = checkpoint(
            known.select("user_id", "business_id", "rest")
            .join(users, "user_id").join(businesses.drop("business_id_leaning"), "business_id")
            .select(
                F.col("user").cast("int"), F.col("business").cast("int"),
                (F.col("rest") - F.col("user_id_leaning")).cast("float").alias("rest"),
            )
        )
        als = ALS(
            rank=rank, maxIter=rounds, regParam=regularisation, seed=seed,
            userCol="user", itemCol="business", ratingCol="rest", checkpointInterval=5,
        ).fit(rest)
        self.users = self._with_factors(users, als.userFactors, "user")
        self.businesses = self._with_factors(businesses, als.itemFactors, "business")

    def _with_factors(self, ids: DataFrame, factors: DataFrame, name: str) -> DataFrame:
        factors = factors.select(F.col("id").cast("long").alias(name), F.col("features").alias(f"{name}_factors"))
        return checkpoint(ids.join(factors, name, "left"))

    def predicted(self, pairs: DataFrame) -> DataFrame:
        """pairs of user_id and business_id with `predicted`, from 1 to 5 and never null."""
        rated = pairs.join(self.businesses, "business_id", "left").join(self.users, "user_id", "left")
        product = F.aggregate(
            F.zip_with("user_factors", "business_factors", lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda s, x: s + x
        )
        parts = ["user_id_leaning", "business_id_leaning", product]
        stars = F.lit(self.mean) + sum(F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit(0.0)) for p in parts)
        return rated.withColumn("predicted", _clipped(stars)).select(*pairs.columns, "predicted")

    def best_unseen(self, seen: DataFrame, k: int) -> DataFrame:
        """Per known user the k businesses with the highest prediction that aren't in seen (user_id, business_id).

        Users meet all businesses in large blocks, as numbers without ids, so that few copies of
        them move: each pair of blocks is one task's work, and its k best per user are merged.
        Names are looked up for these only.
        """
        rank = self.rank
        pairs = seen.join(self.businesses.select("business_id", "business"), "business_id").join(
            self.users.select("user_id", "user"), "user_id"
        )
        own = pairs.groupBy("user").agg(F.collect_set("business").alias("seen"))
        n_users, n_businesses = self.users.count(), self.businesses.count()
        user_blocks, business_blocks = math.ceil(n_users / USER_BLOCK), math.ceil(n_businesses / BUSINESS_BLOCK)
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        users = self.users.join(own, "user", "left").select(
            "user", "user_id_leaning", "user_factors", "seen",
            (F.col("user") % user_blocks).cast("int").alias("user_block"), every(business_blocks).alias("business_block"),
        )
        businesses = self.businesses.select(
            "business", "business_id_leaning", "business_factors",
            (F.col("business") % business_blocks).cast("int").alias("business_block"), every(user_blocks).alias("user_block"),
        )

        def factors(rows: pd.Series) -> np.ndarray:
            return np.array([np.zeros(rank) if one is None else one for one in rows], np.float64).reshape(-1, rank)

        def score(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(asked) and len(offered):
                wishes, vectors = factors(asked["user_factors"]), factors(offered["business_factors"])
                leaning, numbers = offered["business_id_leaning"].to_numpy(), offered["business"].to_numpy()
                # No user's score of a business exceeds its reach: those with the highest are scored first.
                reach = leaning + np.linalg.norm(vectors, axis=1) * np.linalg.norm(wishes, axis=1).max()
                first = np.argsort(-reach, kind="stable")
                reach, leaning, vectors, numbers = reach[first], leaning[first], vectors[first], numbers[first]
                place = {number: i for i, number in enumerate(numbers)}
                for user, generous, vector, known in zip(asked["user"], asked["user_id_leaning"], wishes, asked["seen"]):
                    known = np.array([place[number] for number in known if number in place] if known is not None else [], int)
                    some = len(known) + 16 * k
                    while True:
                        scores = leaning[:some] + vectors[:some] @ vector
                        scores[known[known < some]] = -np.inf
                        best = np.argpartition(-scores, min(k, len(scores)) - 1)[:k]
                        if some >= len(numbers) or scores[best].min() > reach[some]:
                            break
                        some *= 4
                    found += [(user, numbers[i], generous + scores[i]) for i in best if np.isfinite(scores[i])]
            return pd.DataFrame(found, columns=["user", "business", "score"])

        keys = ["user_block", "business_block"]
        best = users.groupBy(keys).cogroup(businesses.groupBy(keys)).applyInPandas(score, "user long, business long, score double")
        ranked = top_k_per_group(best, ["user"], [F.col("score").desc(), F.col("business")], k)
        named = ranked.join(self.users.select("user", "user_id"), "user").join(self.businesses.select("business", "business_id"), "business")
        return named.select("user_id", "rank", "business_id", _clipped(F.col("score") + F.lit(self.mean)).alias("predicted"))


def business_recommender(
    reviews: DataFrame,
    k: int = 10,
    damping: float = 5.0,
    rank: int = 8,
    regularisation: float = 0.5,
    rounds: int = 10,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """(held-out reviews with predicted stars, k recommendations per user).

    Distinct reviews with whole stars from 1 to 5 are examples; those whose id ends
    in A-M are held out and never learned from. The first table has review_id,
    user_id, business_id, stars and predicted; the second user_id, rank, business_id
    and predicted, for every user with a training example and the businesses that no
    review row shows the user to know. Without any training example, all predictions are 3.
    """
    examples = checkpoint(
        distinct_reviews(reviews, "user_id", "business_id", "stars")
        .where(F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0))
        .withColumn("held_out", F.col("review_id").rlike(TEST_ID))
    )
    train = examples.where(~F.col("held_out")).select("user_id", "business_id", "stars")
    test = examples.where("held_out").drop("held_out").select("review_id", "user_id", "business_id", "stars")
    if train.isEmpty():
        nothing = train.select("user_id", F.lit(1).alias("rank"), "business_id", F.lit(3.0).alias("predicted"))
        return test.withColumn("predicted", F.lit(3.0)), nothing
    model = RatingModel(train, damping, rank, regularisation, rounds, seed)
    return model.predicted(test), model.best_unseen(reviews.select("user_id", "business_id"), k)
