"""Remove long strings that occur more than once in a corpus, judged by sorted suffixes.

Sorting every suffix of a corpus would move hundreds of bytes for each byte of
text. A few suffixes are enough: of every ``length`` bytes in a row, the
half-length substring with the smallest hash is an anchor. Two equal
strings have their anchor in the same place, so they are found by comparing what
lies around equal anchors (a context: half a length before, a whole one after).

1. Anchors go out as hashes and are counted. One that occurs once can't lie in a repeated string. Contexts
   that are equal as a whole are repeated as a whole. Both need no text.
2. Where equal anchors have different contexts, blind tries order the suffixes from the anchors.
   Multikey quicksort runs first but leaves one group, as suffixes from equal anchors begin alike. The depths at which
   a trie branches are the only places where a repeated string can end; a trie of the reversed text
   before the anchor gives the places where it can start. Only strings at those places are compared.
3. Each context's outermost repeated bytes become spans of its documents.

An anchor with more than ``MAX_GROUP`` different contexts would be too much for one task. All strings around it
are counted by hash instead, spread over the cluster, with the same result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpath.session import materialize

MAX_GROUP = 2000
SHALLOW = 32
#: Bytes of a text hashed at a time.
BLOCK = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
PLACE = np.uint64((1 << 20) - 1)


def _powers(base: np.uint64) -> np.ndarray:
    factors = np.full(BLOCK + 4096, base)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


class RollingHash:
    """64-bit hashes of any substrings of a text of up to a block and its margins."""

    powers, inverses = _powers(BASE), _powers(INVERSE)

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * self.powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.inverses[start]
        found ^= found >> np.uint64(32)
        found *= BASE
        return found ^ (found >> np.uint64(29))


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The least key of every ``width`` in a row."""
    span, count = 1, len(keys) - width + 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:count], keys[width - span:][:count])


def anchors(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Places, anchor hashes, context hashes, and bytes of context before and after the place."""
    half = length // 2
    parts = []
    for at in range(0, len(data) - length + 1, BLOCK):
        low, until = max(0, at - half), min(len(data), at + BLOCK + length - 1)
        piece = RollingHash(data[low:until + length])
        starts = np.arange(at - low, until - low - half + 1)
        found = piece.of(starts, starts + half)
        keys = (found & ~PLACE) | np.arange(len(starts), dtype=np.uint64)
        chosen = np.unique(_window_minima(keys, length - half + 1) & PLACE).astype(np.int64)
        place = starts[chosen]
        before, after = np.minimum(place + low, half), np.minimum(len(data) - low - place, length)
        parts.append((place + low, found[chosen], piece.of(place - before, place + after), before, after))
    if not parts:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    place, first = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
    return place, *(np.concatenate([p[i] for p in parts])[first] for i in range(1, 5))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common start of two strings."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def multikey_groups(strings: list[bytes], depth: int) -> Iterator[list[int]]:
    """Indexes of strings that agree in their first ``depth`` bytes, group after group in sorted order."""
    waiting = [(list(range(len(strings))), 0)]
    while waiting:
        group, at = waiting.pop()
        if len(group) < 2 or at >= depth:
            if group:
                yield group
            continue
        pivot = strings[group[len(group) // 2]][at:at + 1]
        less, same, more = [], [], []
        for i in group:
            c = strings[i][at:at + 1]
            (same if c == pivot else less if c < pivot else more).append(i)
        waiting += [(more, at), (same, at + 1 if pivot else depth), (less, at)]


def branch_depths(strings: list[bytes]) -> list[set[int]]:
    """For each string, the depths at which others leave it, from a blind trie of all.

    A node is (depth, children by their byte at that depth, strings that end there, some string below).
    """
    if not strings:
        return []
    root = (len(strings[0]), {}, [0], 0)
    for i, s in enumerate(strings[1:], 1):
        # Only the bytes at forks are looked at on the way down; one comparison then shows where s belongs.
        node = root
        while node[0] < len(s) and (child := node[1].get(s[node[0]])):
            node = child
        common = _common(s, strings[node[3]])
        parent, node = None, root
        while node and node[0] < common:
            parent, node = node, node[1].get(s[node[0]])
        if node is None or node[0] > common:
            fork = (common, {strings[node[3]][common]: node}, [], node[3]) if node else parent
            if node and parent:
                parent[1][s[parent[0]]] = fork
            elif node:
                root = fork
            node = fork
        if len(s) == node[0]:
            node[2].append(i)
        else:
            node[1][s[node[0]]] = (len(s), {}, [i], i)
    depths = [set() for _ in strings]
    waiting = [(root, ())]
    while waiting:
        (depth, children, ended, _), above = waiting.pop()
        if len(children) + len(ended) > 1:
            above = (*above, depth)
        for i in ended:
            depths[i].update(above)
        waiting += [(child, above) for child in children.values()]
    return depths


def repeated_parts(contexts: list[tuple[bytes, int]], length: int) -> list[tuple[int, int] | None]:
    """For different contexts (text, bytes before the anchor): repeated bytes before and after the anchor, or None."""
    found: list[tuple[int, int] | None] = [None] * len(contexts)
    right = [text[before:] for text, before in contexts]
    for group in multikey_groups(right, min(SHALLOW, length // 2)):
        if len(group) < 2:
            continue
        ends = branch_depths([right[i] for i in group])
        starts = branch_depths([contexts[i][0][:contexts[i][1]][::-1] for i in group])
        strings = []
        for i, end, start in zip(group, ends, starts):
            text, before = contexts[i]
            places = {p for p in start | {length - e for e in end} if max(0, length - len(right[i])) <= p <= before}
            strings.append({p: (p, xxhash.xxh3_128_digest(text[before - p:before - p + length])) for p in places})
        times = Counter(s for own in strings for s in own.values())
        for i, own in zip(group, strings):
            if again := [p for p, s in own.items() if times[s] > 1]:
                found[i] = max(again), length - min(again)
    return found


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _text_key():
    """Two columns that stand for a whole text."""
    return F.xxhash64("data").alias("text_key"), F.length("data").alias("n_bytes")


CONTEXT = ["anchor", "context", "before", "after"]


def _find_anchors(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch[at:at + 1000]
                found = [anchors(d, length) for d in part["data"]]
                counts = [len(f[0]) for f in found]
                place, anchor, context, before, after = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"text_key": np.repeat(part["text_key"].to_numpy(), counts),
                                    "n_bytes": np.repeat(part["n_bytes"].to_numpy(), counts), "place": place,
                                    "anchor": _signed(anchor), "context": _signed(context), "before": before, "after": after})
    return find


def _cut_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text around the wanted anchors of each document."""
    for batch in batches:
        yield pd.DataFrame([(w["anchor"], w["context"], w["before"], w["after"],
                             data[w["place"] - w["before"]:w["place"] + w["after"]])
                            for data, wanted in zip(batch["data"], batch["wanted"]) for w in wanted],
                           columns=[*CONTEXT, "text"])


def _sort_groups(length: int):
    """Contexts arrive sorted by anchor; a group that a batch cuts waits for its rest."""
    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, group in rows.groupby("anchor", sort=False).indices.items():
            parts.append((group, repeated_parts([(rows["text"].iat[i], rows["before"].iat[i]) for i in group], length)))
        spans = {i: s for group, found in parts for i, s in zip(group, found) if s}
        kept = rows.iloc[list(spans)][CONTEXT]
        return kept.assign(cut_before=[s[0] for s in spans.values()], cut_after=[s[1] for s in spans.values()])

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            whole = rows["anchor"] != rows["anchor"].iloc[-1] if len(rows) else rows["anchor"] != 0
            rest = rows[~whole]
            if whole.any():
                yield judge(rows[whole].reset_index(drop=True))
        if rest is not None and len(rest):
            yield judge(rest.reset_index(drop=True))
    return sort


def _all_strings(length: int):
    """Every string around an anchor as a hash, for anchors with too many contexts to sort in one task."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch[at:at + 1000]
                counts = [len(t) - length + 1 for t in part["text"]]
                starts = [np.arange(n) for n in counts]
                strings = [RollingHash(t).of(s, s + length) for t, s in zip(part["text"], starts)]
                rows = part.loc[part.index.repeat(counts), CONTEXT].reset_index(drop=True)
                yield rows.assign(start=rows["before"] - np.concatenate(starts), string=_signed(np.concatenate(strings)))
    return hashed


def _repeated_contexts(places: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """(anchor, context, before, after, cut_before, cut_after): what is repeated around each context's anchor."""
    kinds = "anchor long, context long, before int, after int"
    contexts = places.groupBy(*CONTEXT).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "n_bytes", "place")).alias("seen"))
    contexts = materialize(contexts, "contexts")
    groups = materialize(contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "groups")
    copied = contexts.where("n > 1").select(*CONTEXT, F.col("before").alias("cut_before"), F.col("after").alias("cut_after"))
    wanted = (contexts.join(groups, "anchor")
              .groupBy("seen.text_key", "seen.n_bytes")
              .agg(F.collect_list(F.struct(*CONTEXT, F.col("seen.place").alias("place"))).alias("wanted")))
    cut = (texts.join(materialize(wanted, "wanted-contexts"), ["text_key", "n_bytes"]).select("data", "wanted")
           .mapInPandas(_cut_contexts, f"{kinds}, text binary").dropDuplicates(CONTEXT))
    cut = materialize(cut.join(groups, "anchor"), "context-texts")
    spans = f"{kinds}, cut_before int, cut_after int"
    sorted_out = (cut.where(F.col("kinds") <= MAX_GROUP).select(*CONTEXT, "text")
                  .repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_sort_groups(length), spans))
    strings = (cut.where(F.col("kinds") > MAX_GROUP).select(*CONTEXT, "text")
               .mapInPandas(_all_strings(length), f"{kinds}, start int, string long"))
    again = strings.groupBy("anchor", "start", "string").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    counted = (strings.join(again, ["anchor", "start", "string"]).groupBy(*CONTEXT)
               .agg(F.max("start").alias("cut_before"), (length - F.min("start")).cast("int").alias("cut_after")))
    return copied.unionByName(sorted_out).unionByName(counted).groupBy(*CONTEXT).agg(
        F.max("cut_before").alias("cut_before"), F.max("cut_after").alias("cut_after"))


def merge_spans(spans) -> list[tuple[int, int]]:
    """Overlapping or touching (start, end) as the fewest spans."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [tuple(s) for s in merged]


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [merge_spans((s["start"], s["end"]) for s in (own if own is not None else ())) for own in batch["found"]]
        kept = [b"".join(d[a:b] for a, b in zip([0, *(e for _, e in own)], [*(s for s, _ in own), len(d)]))
                for d, own in zip(batch["data"], spans)]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"].astype("int64"), "kept": kept,
                            "spans": [[{"start": a, "end": b} for a, b in own] for own in spans]})


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, kept, spans) for every row of ``docs`` (doc_id, text, ...).

    Texts count as UTF-8 bytes. Every byte that lies in a string of ``length`` bytes which also starts anywhere else in
    the corpus goes, at all its places. kept holds the remaining bytes; spans the removed (start, end).

    Null and empty texts, and those shorter than ``length``, lose nothing; null counts as empty. Equal rows are
    copies of each other. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data")).select("doc_id", "data", *_text_key())
    anchored = texts.where(F.col("n_bytes") >= length).select("data", "text_key", "n_bytes").mapInPandas(
        _find_anchors(length), "text_key long, n_bytes int, place int, anchor long, context long, before int, after int")
    # Anchors are found twice: most occur once, and writing those down would take more room than all the rest.
    shared = materialize(anchored.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor"), "shared-anchors")
    places = materialize(anchored.join(shared, "anchor", "left_semi"), "anchors")
    # Both sides of these joins are written tables, so that Spark can split what a much copied text brings together.
    around = materialize(_repeated_contexts(places, texts, length), "repeated-contexts")
    found = (places.join(around, CONTEXT)
             .groupBy("text_key", "n_bytes")
             .agg(F.collect_set(F.struct((F.col("place") - F.col("cut_before")).alias("start"),
                                         (F.col("place") + F.col("cut_after")).alias("end"))).alias("found")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = materialize(found, "repeated-spans")
    return texts.join(found, ["text_key", "n_bytes"], "left").select("doc_id", "data", "n_bytes", "found").mapInPandas(
        _remove, f"doc_id {kind}, n_bytes long, kept binary, spans array<struct<start: long, end: long>>")
