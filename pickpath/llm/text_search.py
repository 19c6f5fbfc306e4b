"""Rank documents for texts by the terms they share, over an index in segments.

The index holds, for each segment of documents, every term's documents and how often each holds it. A segment is
searched in two steps. The short lists are summed into one list of accumulators, term by term. That list and the long ones
are then read together in the order of documents. Each has a bound, its highest score; documents that occur only in lists whose
bounds together can't reach the worst kept score are never looked at, and the other lists are entered only at the documents
still in question. Each segment gives its best documents, and the best of all segments remain.

A term's weight falls with the number of documents that hold it; how much a repeated term adds falls with each repeat
and with the document's length. All scores are integers, so they don't depend on the order of sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickpath.session import materialize

#: What a term consists of: ASCII letters and digits, and all bytes of characters beyond ASCII; capitals A-Z become small.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
#: Documents and terms of an index segment: a segment ends after this many pairs of a term and a document.
SEGMENT_PAIRS = 2 << 20
#: Terms of the searched texts that one task holds next to a segment.
BLOCK_TERMS = 1 << 20
#: Lists are short as long as all together have no more entries than this share of the segment's documents.
SHORT_SHARE = 0.25
#: Documents read at a time.
WINDOW = 4096
#: Terms of an index that are written at a time.
TERMS_AT_ONCE = 20_000

INDEX = "segment long, term binary, docs binary, counts binary, n_docs long, n_terms long"


def terms_of(text: bytes | None) -> list[bytes]:
    """A UTF-8 text's terms in order, repeats included; none for null."""
    return text.translate(TERM_BYTES).split() if text else []


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all terms of ``docs`` (doc_id, text): a row for each segment and term, written once.

    ``docs`` and ``counts`` are packed numbers: places of documents in their segment, and how often each holds the term.
    The row with an empty term has the segment's document ids and lengths instead.
    """
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, pairs = TaskContext.get().partitionId() << 32, 0
        ids, lengths, lists = [], [], {}

        def rows() -> Iterator[pa.RecordBatch]:
            held = np.array(lengths, np.int64)
            found = [(b"", np.array(ids, np.int64).tobytes(), held.tobytes(), int((held > 0).sum()), int(held.sum()))]
            found += [(term, np.array(places, np.int32).tobytes(), np.array(counts, np.int32).tobytes(), len(places), sum(counts))
                      for term, (places, counts) in lists.items()]
            for k in range(0, len(found), TERMS_AT_ONCE):
                term, places, counts, n_docs, n_terms = zip(*found[k:k + TERMS_AT_ONCE])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment] * len(term), pa.int64()), pa.array(term, pa.binary()), pa.array(places, pa.binary()),
                     pa.array(counts, pa.binary()), pa.array(n_docs, pa.int64()), pa.array(n_terms, pa.int64())],
                    ["segment", "term", "docs", "counts", "n_docs", "n_terms"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                terms = Counter(terms_of(text.as_py()))
                for term, count in terms.items():
                    places, counts = lists.setdefault(term, ([], []))
                    places.append(len(ids))
                    counts.append(count)
                ids.append(doc_id.as_py())
                lengths.append(terms.total())
                pairs += len(terms)
                if pairs >= SEGMENT_PAIRS:
                    yield from rows()
                    segment, pairs = segment + 1, 0
                    ids, lengths, lists = [], [], {}
        if ids:
            yield from rows()

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return materialize(known.mapInArrow(indexed, INDEX), "term-index")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best documents with a score above 0, best first, ties by id.

    ``lists`` has each term's (places in ``ids`` in ascending order, scores).
    """
    lists = sorted(lists, key=lambda one: len(one[0]))
    sums, entries = np.zeros(len(ids), np.int64), 0
    while lists and entries + len(lists[0][0]) <= SHORT_SHARE * len(ids):
        places, scores = lists.pop(0)
        sums[places] += scores
        entries += len(places)
    summed = np.flatnonzero(sums)
    lists = sorted([(int(s.max()), p, s) for p, s in [(summed, sums[summed]), *lists] if len(p)], key=lambda one: one[0])
    reach = np.cumsum([bound for bound, _, _ in lists])  # what a document can score in this list and those before it
    best, best_scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for start in range(0, len(ids), WINDOW):
        # Documents that occur only in the lists before this one can't be among the best.
        first = int(np.searchsorted(reach, least))
        if first == len(lists):
            break
        ends = [np.searchsorted(places, (start, start + WINDOW)) for _, places, _ in lists[first:]]
        found = np.unique(np.concatenate([places[a:b] for (_, places, _), (a, b) in zip(lists[first:], ends)]))
        scores = np.zeros(len(found), np.int64)
        for i in reversed(range(len(lists))):
            possible = scores + reach[i] >= least
            found, scores = found[possible], scores[possible]
            _, places, added = lists[i]
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            scores += np.where(places[at] == found, added[at], 0)
        best, best_scores = np.concatenate([best, ids[found]]), np.concatenate([best_scores, scores])
        order = np.lexsort((best, -best_scores))[:k]
        order = order[best_scores[order] > 0]
        best, best_scores = best[order], best_scores[order]
        if len(best) == k:
            least = int(best_scores[-1])
    return best, best_scores


def _search(n_docs: int, n_terms: int, k: int):
    """Search one segment for a block of texts."""
    def searched(lists: pa.Table, segment: pa.Table) -> pa.Table:
        found = {"item_id": [], "doc_id": [], "score": []}
        if lists.num_rows and segment.num_rows:
            ids = np.frombuffer(segment["ids"][0].as_py(), np.int64)
            length = 10 + 90 * np.frombuffer(segment["lengths"][0].as_py(), np.int64) * n_docs // n_terms
            scored = {}
            for term, docs, counts, weight in zip(*[lists[c].to_pylist() for c in ("term", "docs", "counts", "weight")]):
                places, counts = np.frombuffer(docs, np.int32), np.frombuffer(counts, np.int32).astype(np.int64)
                scored[term] = places, weight * (1_000_000_000 * counts // (1000 * counts + 8 * length[places]))
            for item in segment["items"][0].as_py():
                best, scores = best_documents([scored[t] for t in item["terms"] if t in scored], ids, k)
                found["item_id"] += [item["item_id"]] * len(best)
                found["doc_id"] += best.tolist()
                found["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})
    return searched


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Only documents that share a term of some weight with the item are ranked; ties go to the smaller doc_id. Null and empty texts have
    no terms. Items of one id, null included, count as one with the terms of all. Equal documents are ranked each; those without an
    id take no part. Empty tables, and texts without terms, give no rows.
    """
    index = build_index(docs)
    n_docs, n_terms = index.where(F.length("term") == 0).agg(F.sum("n_docs"), F.sum("n_terms")).first()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [terms_of(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(texts, pa.list_(pa.binary()))], ["item_id", "terms"])

    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        listed, "item_id long, terms array<binary>").select("item_id", F.explode("terms").alias("term")).distinct()
    asked = materialize(asked, "searched-terms")
    blocks = max(1, -(-asked.count() // BLOCK_TERMS))
    lists = index.join(asked.select("term").distinct(), "term")
    # Each term's weight, from the number of all documents that hold it.
    weights = lists.groupBy("term").agg(F.sum("n_docs").alias("held")).select(
        "term", F.floor(1000 * F.log(F.lit(2.0 * (n_docs or 0) + 2) / (2 * F.col("held") + 1))).cast("long").alias("weight"))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block")
    asked_blocks = asked.groupBy("item_id").agg(F.collect_list("term").alias("terms")).groupBy(block).agg(
        F.collect_list(F.struct("item_id", "terms")).alias("items"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    segments = index.where(F.length("term") == 0).select(
        F.col("segment").alias("own"), F.col("docs").alias("ids"), F.col("counts").alias("lengths"), every).join(asked_blocks, "block")
    weighed = lists.join(weights, "term").select("segment", every, "term", "docs", "counts", "weight")
    found = weighed.groupBy("segment", "block").cogroup(segments.groupBy("own", "block")).applyInArrow(
        _search(n_docs or 0, n_terms or 1, k), "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
