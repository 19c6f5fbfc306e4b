"""Tell near copies of a text from different texts, by min-wise hashing.

Under a random order of all hashes, two texts have the same smallest shingle as often as their shares of
common shingles say. A sketch joins some such minima to one number, as often as there are minima left. With sixteen
minima to a number, texts that have nine tenths of their shingles in common almost surely agree in one number, and
texts that have half in common hardly ever do. With five, those with half in common mostly agree.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpath.llm.components import connected_components

SHINGLE = 3
MINIMA = 256
#: Multiplying hashes by an odd number puts them in another order.
ORDERS = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(MINIMA)], np.uint64)
#: Shingles put in order at a time, so that a very long text needs no more memory.
BLOCK = 512


def sketch(text: str, joined: int = 16) -> list[int]:
    """The numbers of which near copies share one or more, each of ``joined`` minima; none for a text without words."""
    words = text.split()
    if not words:
        return []
    shingles = {" ".join(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}
    hashes = np.array([xxhash.xxh64_intdigest(s) for s in shingles], np.uint64)
    least = np.min([(ORDERS[:, None] * hashes[k:k + BLOCK]).min(1) for k in range(0, len(hashes), BLOCK)], axis=0)
    return [xxhash.xxh64_intdigest(least[k:k + joined].tobytes()) - (1 << 63) for k in range(0, MINIMA - joined + 1, joined)]


def with_original(texts: DataFrame, key: str) -> DataFrame:
    """``texts`` (key, sketch, ...) with ``original``: one key for all near copies of a text, and links of such copies.

    ``key`` is a long that equal texts share. The column sketch goes.
    """
    numbers = texts.select(F.col(key).alias("a"), F.posexplode("sketch").alias("band", "number"))
    # Each copy is linked to the first one with its number, so a large group has no more links than copies.
    first = numbers.groupBy("band", "number").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b <> last")
    roots = connected_components(numbers.join(first, ["band", "number"]).select("a", "b"))
    return (texts.drop("sketch").join(roots, F.col(key) == F.col("node"), "left")
            .withColumn("original", F.coalesce("root", key)).drop("node", "root"))
