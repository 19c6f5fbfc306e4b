"""Near-duplicate documents by SimHash, with candidates pruned by the pigeonring principle.

A fingerprint's 64 bits form a ring of segments. Where two fingerprints
differ in at most d bits over m segments, some segment starts a chain in which the
first l segments together differ in at most l * d / m bits, for every l.
The first few of these budgets are below one bit: those segments must be
equal, which makes them the key of a join. The longer chains prune the pairs
that meet there, before all bits are compared.

Equal fingerprints are one node throughout, so exact copies never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpath.llm.components import connected_components
from pickpath.session import materialize

BITS = 64
HASH_SEED = 42
#: Shingles hashed at a time, so that a very long text needs no more memory.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[k:k + BLOCK], ends[k:k + BLOCK])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs`` (doc_id, text)."""
    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", hashed("text").alias("fingerprint"))


def _masks(segments: int) -> list[int]:
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _bits_of(value: Column, mask: int) -> Column:
    return value.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long"))


def near_pairs(prints: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in ``prints`` (fingerprint) at most max_distance bits apart."""
    masks = _masks(segments)
    equal = -(-segments // max_distance) - 1
    chains = [[masks[(i + k) % segments] for k in range(segments)] for i in range(segments)]
    keys = F.array(*[F.struct(F.lit(i).alias("chain"), _bits_of(F.col("fingerprint"), sum(c[:equal])).alias("key"))
                     for i, c in enumerate(chains)])
    keyed = prints.select("fingerprint", F.inline(keys))
    met = keyed.withColumnRenamed("fingerprint", "a").join(
        keyed.withColumnRenamed("fingerprint", "b"), ["chain", "key"]).where("a < b")
    differ = F.col("a").bitwiseXOR(F.col("b"))

    def within(chain):
        """Every longer chain keeps its budget; the longest is the whole fingerprint."""
        kept = F.lit(True)
        for n in range(equal + 1, segments + 1):
            kept = kept & (F.bit_count(_bits_of(differ, sum(chain[:n]))) <= n * max_distance // segments)
        return kept

    fits = F.lit(False)
    for i, chain in enumerate(chains):
        fits = F.when(F.col("chain") == i, within(chain)).otherwise(fits)
    return met.where(fits).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_distance: int = 2, segments: int = 5) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, ...).

    Documents whose fingerprints differ in at most ``max_distance`` bits (1 or more) are linked;
    component_id is the smallest doc_id reachable over links. Raise ``segments`` for larger corpora: the
    join key grows from 25 bits at 5 segments to 27 at 7 and 28 at 9.

    Null and empty texts have fingerprint 0 and link like any other. A null doc_id stays in the result but
    names no component. Equal rows are separate documents of one component. An empty table gives an
    empty result.
    """
    prints = materialize(with_fingerprints(docs, shingle), "fingerprints")
    first = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    roots = connected_components(near_pairs(first, max_distance, segments))
    rooted = (first.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
