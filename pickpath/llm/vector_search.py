"""Exact nearest vectors by inner product, as products of query and shard matrices.

Queries go out in blocks of limited size. Each task multiplies a block with
its share of the vectors tile by tile and keeps only each query's best. The
short lists of all tasks are then merged in steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickpath.session import fresh_dir, materialize

#: Numbers in a block of queries (32 MB), and vectors in a tile.
BLOCK_NUMBERS = 4 << 20
TILE = 4096


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, x): each component as floor(scale * component); vectors with null or non-finite parts go."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("long"))
    odd = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).where(~odd).select(
        F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row with their ids, ties to the smaller id; ids is one list or one a row."""
    ids = np.broadcast_to(ids, scores.shape)
    if scores.shape[1] > 4 * k:
        # Everything from the k-th highest score on stays, so ties are settled below among all that tie.
        cut = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
        width = int((scores >= cut).sum(1).max())
        if width < scores.shape[1]:
            near = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            scores, ids = np.take_along_axis(scores, near, 1), np.take_along_axis(ids, near, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


NONE = np.iinfo(np.int64).min + 1


def _scan(queries: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], k: int):
    """A task's work: its vectors against a block of queries, given as {length: (row numbers, ids, matrix)}."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {}
        for batch in batches:
            sizes = batch["x"].map(len).to_numpy()
            for size in set(sizes) & set(queries):
                own, _, left = queries[size]
                rows = batch[sizes == size]
                for at in range(0, len(rows), TILE):
                    ids, numbers = (rows[c].to_numpy()[at:at + TILE] for c in ("vec_id", "row"))
                    right = np.stack(rows["x"].to_numpy()[at:at + TILE]) if size else np.zeros((len(ids), 0), np.int64)
                    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * size
                    # Floating-point products are much faster and exact while every sum fits 53 bits.
                    kind = np.float64 if most < 2.0 ** 53 else np.int64
                    scores = (left.astype(kind) @ right.T.astype(kind)).astype(np.int64)
                    scores[own[:, None] == numbers[None, :]] = NONE
                    found = _best(scores, ids, k)
                    if size in best:
                        found = _best(*(np.concatenate(p, axis=1) for p in zip(best[size], found)), k)
                    best[size] = found
        for size, (scores, ids) in best.items():
            held = scores > NONE
            numbers, names = (np.repeat(q, held.sum(1)) for q in queries[size][:2])
            yield pd.DataFrame({"query_row": numbers, "query_id": names, "vec_id": ids[held], "score": scores[held]})
    return scan


def _keep_best(found: DataFrame, k: int, *by) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_row", *by).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of highest inner product for each query.

    ``vectors`` has (vec_id, x), x being integers; ``is_query`` picks the queries by vec_id. A query never finds
    its own row; ties go to the smaller vec_id; only vectors of the query's length are compared. Rows with
    a repeated id are separate candidates, and separate queries with a list each. A query without any candidate, an empty table or no query gives no rows.
    """
    vectors = materialize(vectors.withColumn("row", F.monotonically_increasing_id()), "vectors")
    queries = vectors.where(is_query)
    count, width = queries.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    blocks = -(-count * max(1, width or 1) // BLOCK_NUMBERS)
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "nearest")
    schema = "query_row long, query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).collect()
        sized = {n: [r for r in rows if len(r["x"]) == n] for n in {len(r["x"]) for r in rows}}
        held = {n: tuple(np.array([r[c] for r in own], np.int64) for c in ("row", "vec_id", "x"))
                for n, own in sized.items()}
        (vectors.mapInPandas(_scan(held, k), schema).write.mode("append").parquet(folder))
    found = spark.read.schema(schema).parquet(folder)
    merged = _keep_best(found, k, F.pmod(F.xxhash64("vec_id"), F.lit(16))).drop("rank")
    return _keep_best(merged, k).select("query_id", "rank", "vec_id", "score")
