"""Centroid clustering that skips distances with Ptolemaic pivots.

Every round assigns each vector to its nearest centroid and moves the centroids
to the middle of their vectors. For four points of Euclidean space Ptolemy's
inequality holds: with two fixed pivots p and q, a vector v and a centroid c,

    d(v, c) * d(p, q) >= |d(v, p) * d(c, q) - d(v, q) * d(c, p)|

A vector's distances to the pivots are measured once and kept. In every round they
give a lower bound of its distance to each centroid, and only centroids whose
bound doesn't exceed the best distance so far are measured. Bounds are rounded
down by more than their arithmetic can be off, so the result is exact.

Vectors and centroids are whole numbers. Tasks send one sum per centroid and
component, so what moves in a round doesn't grow with the table.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.vectors import matrix, whole_vectors
from revlens.session import checkpoint

PIVOTS = 4
# Pivot distances are kept as 32-bit floats: each is off by at most 2^-24 of itself, a product by little more.
SLACK = 2.0**-22


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances to a point, exact."""
    return ((vectors - point) ** 2).sum(axis=1)


class Pivots:
    """Fixed points, far apart, and what they tell about distances between others."""

    def __init__(self, points: np.ndarray, count: int = PIVOTS):
        chosen = points[:1]
        while 0 < len(chosen) < count:
            nearest = np.min([distances(points, pivot) for pivot in chosen], axis=0)
            if not nearest.any():
                break
            chosen = np.vstack((chosen, points[nearest.argmax()]))
        self.points = chosen
        between = self.distances(chosen)
        self.pairs = [(p, q, between[p, q]) for p, q in combinations(range(len(chosen)), 2)]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.array([distances(vectors, pivot) for pivot in self.points], np.float64)).T

    def lower_bounds(self, kept: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """At most the squared distance of each vector, known by its pivot distances, to each centroid."""
        bounds, kept, other = np.zeros((len(kept), len(centroids))), kept.astype(np.float64), self.distances(centroids)
        for p, q, apart in self.pairs:
            one, two = np.outer(kept[:, p], other[:, q]), np.outer(kept[:, q], other[:, p])
            np.maximum(bounds, (np.abs(one - two) - SLACK * (one + two)) / apart, out=bounds)
        return bounds**2 * (1 - SLACK)


def nearest_centroids(
    vectors: np.ndarray, kept: np.ndarray, centroids: np.ndarray, pivots: Pivots
) -> tuple[np.ndarray, np.ndarray, int]:
    """(number of the nearest centroid, squared distance to it) per vector, ties to the smaller number; distances measured."""
    bounds = pivots.lower_bounds(kept, centroids)
    cluster = bounds.argmin(axis=1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    measured = len(vectors)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (cluster != number))
        exact = distances(vectors[rows], centroid)
        nearer = (exact < distance[rows]) | ((exact == distance[rows]) & (number < cluster[rows]))
        cluster[rows[nearer]], distance[rows[nearer]] = number, exact[nearer]
        measured += len(rows)
    return cluster, distance, measured


def cluster_vectors(
    embeddings: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    components: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 64,
    seed: int = 1,
) -> DataFrame:
    """Per vector: its id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Vectors are scaled by `scale` and rounded down. Centroids start as the vectors
    whose ids have the smallest SHA-256 of `seed:id`, numbered from 0 in that
    order; each round moves them to their vectors' mean, rounded down, and one
    without vectors stays. distance is the squared distance to the final centroid,
    the inertias are its sums over the cluster and over all vectors, and the digest
    is that of the centroid's components joined by commas.

    Only vectors of exactly `components` numbers, none null or not finite, take
    part. Repeated rows count each time, and equal vectors may start as several
    centroids, of which the first gets the vectors. Rows without an id are
    clustered, but start as centroids only where too few others exist. With
    fewer vectors than clusters each vector is a centroid. Other columns are
    ignored, and an empty table gives an empty result. Components so large that a
    distance might exceed 64 bits are an error.
    """
    spark = embeddings.sparkSession
    sized = embeddings.where(F.size(vector_col) == components)
    points = whole_vectors(sized, vector_col, scale, id=F.col(id_col).cast("string"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), "id"), 256)
    first = points.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").toPandas()
    centroids = matrix(first["vector"], components)
    pivots = Pivots(centroids)
    largest = math.isqrt(2**61 // max(1, components))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = matrix(batch["vector"], components)
            if (np.abs(vectors) > largest).any():
                raise ValueError("a distance might exceed 64 bits; choose a smaller scale")
            kept = pivots.distances(vectors).astype(np.float32)
            yield batch.assign(kept=[row.tobytes() for row in kept])

    points = checkpoint(points.mapInPandas(measure, "id string, vector binary, kept binary"))

    def assigned(batch: pd.DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = matrix(batch["vector"], components)
        kept = np.frombuffer(b"".join(batch["kept"]), np.float32).reshape(len(batch), -1)
        return vectors, *nearest_centroids(vectors, kept, centroids, pivots)[:2]

    def sums_with(centroids: np.ndarray):
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = np.zeros((len(centroids), components + 1), np.int64)
            for batch in batches:
                vectors, cluster, _ = assigned(batch, centroids)
                for number in np.unique(cluster):
                    members = vectors[cluster == number]
                    totals[number] += [*members.sum(axis=0), len(members)]
            filled = np.flatnonzero(totals[:, -1])
            if len(filled):
                yield pd.DataFrame({"cluster": filled, "total": totals[filled].tolist()})

        return add

    for _ in range(rounds if len(centroids) else 0):
        totals = points.mapInPandas(sums_with(centroids), "cluster int, total array<long>")
        summed = totals.select("cluster", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
        moved = np.zeros((len(centroids), components + 1), np.int64)
        for row in summed.collect():
            moved[row["cluster"], row["pos"]] = row["total"]
        filled = moved[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = moved[filled, :-1] // moved[filled, -1:]

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = assigned(batch, centroids)
                yield pd.DataFrame({"id": batch["id"], "cluster": cluster, "distance": distance})

    labelled = checkpoint(points.mapInPandas(label, "id string, cluster int, distance long"))
    inertia = {row["cluster"]: row["inertia"] for row in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    about = spark.createDataFrame(
        [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return labelled.join(F.broadcast(about), "cluster").select(
        F.col("id").cast(embeddings.schema[id_col].dataType).alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
