"""Cluster vectors around centroids, with Orchard's search for the nearest one.

Each centroid has a list of the others, nearest first. A vector starts at one centroid and walks along its list. When
it meets a closer centroid, it goes on with that one's list; centroids it has met before are passed over. By the
triangle inequality nothing closer follows once the list is beyond twice the vector's current distance.

All numbers are integers, so results don't depend on how the vectors are spread over tasks. Distances are exact
for components of up to 2^27 and a thousand of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpath.session import materialize


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; ties go to the smaller number."""
    k = len(centroids)
    gaps = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
    others = [[int(c) for c in np.argsort(gaps[own], kind="stable") if c != own] for own in range(k)]
    lists = np.array(others, np.int64).reshape(k, k - 1)
    near = np.zeros(len(points), np.int64)
    best = ((points - centroids[0]) ** 2).sum(1)
    met = np.zeros((len(points), k), bool)
    met[:, 0] = True
    place = np.zeros(len(points), np.int64)
    walking = np.arange(len(points) if k > 1 else 0)
    while len(walking):
        own = near[walking]
        other = lists[own, place[walking]]
        within = gaps[own, other] <= 4 * best[walking]  # squares: beyond twice the distance is beyond four times
        walking, other = walking[within], other[within]
        place[walking] += 1
        new = ~met[walking, other]
        rows, other = walking[new], other[new]
        met[rows, other] = True
        distance = ((points[rows] - centroids[other]) ** 2).sum(1)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (other < near[rows]))
        rows = rows[closer]
        near[rows], best[rows], place[rows] = other[closer], distance[closer], 0
        walking = walking[place[walking] < k - 1]
    return near, best


def _points(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, width)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """{cluster: (vectors, componentwise sums)}, summed in each task first."""
    k, width = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            points = _points(batch, width)
            near, _ = nearest_centroids(points, centroids)
            for c in np.unique(near):
                counts[c] += (near == c).sum()
                sums[c] += points[near == c].sum(0)
        yield pa.RecordBatch.from_pydict({"cluster": np.repeat(np.arange(k), width), "part": np.tile(np.arange(width), k),
                                          "n": np.repeat(counts, width), "total": sums.ravel()})

    parts = vectors.select("x").mapInArrow(summed, "cluster long, part long, n long, total long")
    found: dict[int, tuple[int, list[int]]] = {}
    for row in parts.groupBy("cluster", "part").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("cluster", "part").collect():
        found.setdefault(row["cluster"], (row["n"], []))[1].append(row["total"])
    return found


def cluster_vectors(vectors: DataFrame, seed_order: Column, k: int = 8, rounds: int = 10) -> tuple[DataFrame, DataFrame]:
    """Vectors with their cluster, (vec_id, cluster, distance), and the clusters, (cluster, centroid, size, inertia).

    ``vectors`` has (vec_id, x), x being integers and as many in each row. The first ``k`` rows by ``seed_order`` are the
    first centroids, numbered from 0. Each round puts every vector to its nearest centroid, then moves each centroid to the
    floor of its vectors' mean; one without vectors stays. Distances are squared, and inertia is their sum over a cluster.

    Repeated rows count each. Rows that tie by ``seed_order`` are taken by their components. With fewer than ``k`` vectors
    each is a centroid. A cluster may end without vectors and is then absent from the clusters; an empty table gives two empty ones.
    What the driver holds is limited by ``k`` and the vectors' length.
    """
    vectors = materialize(vectors.select("vec_id", "x"), "vectors")
    seeds = vectors.orderBy(seed_order, "x").limit(k).collect()
    centroids = np.array([row["x"] for row in seeds], np.int64).reshape(len(seeds), len(seeds[0]["x"]) if seeds else 0)
    for _ in range(rounds if seeds else 0):
        for cluster, (size, total) in _sums(vectors, centroids).items():
            if size:
                centroids[cluster] = [part // size for part in total]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near, distance = nearest_centroids(_points(batch, centroids.shape[1]), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(near.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    found = materialize(vectors.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clustered")
    places = vectors.sparkSession.createDataFrame([(c, row.tolist()) for c, row in enumerate(centroids)],
                                                  "cluster int, centroid array<long>")
    sizes = found.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("distance").alias("inertia"))
    return found, places.join(sizes, "cluster")
