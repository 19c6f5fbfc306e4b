"""Clustering, line removal and ranked search against plain recomputation; all texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickpath.llm import repeated_lines, text_search
from pickpath.llm.centroids import cluster_vectors, nearest_centroids
from pickpath.llm.repeated_lines import LineRuns, drop_common_lines
from pickpath.llm.text_search import best_documents, rank_documents


def test_orchard_search_finds_the_nearest_centroid():
    draw = np.random.default_rng(1)
    for k in (1, 2, 3, 8, 30):
        for high in (2, 9, 1000):  # small numbers make ties
            points, centroids = draw.integers(-high, high, (500, 3)), draw.integers(-high, high, (k, 3))
            distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
            near, best = nearest_centroids(points, centroids)
            assert (near == distances.argmin(1)).all() and (best == distances.min(1)).all()


def plain_clusters(points, seeds, rounds):
    centroids = [list(s) for s in seeds]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        held = {}
        for point in points:
            held.setdefault(nearest(point)[1], []).append(point)
        for i, own in held.items():
            centroids[i] = [sum(part) // len(own) for part in zip(*own)]
    return [nearest(p) for p in points], centroids


def test_clusters_match_plain_recomputation(spark):
    draw = random.Random(2)
    points = [[draw.randint(-20, 20) for _ in range(4)] for _ in range(400)] + [[3, 3, 3, 3]] * 200
    table = spark.createDataFrame(list(enumerate(points)), "vec_id long, x array<long>").repartition(5)
    for k in (1, 5):
        found, clusters = cluster_vectors(table, F.col("vec_id"), k, rounds=4)
        expected, centroids = plain_clusters(points, points[:k], 4)
        got = {r["vec_id"]: (r["distance"], r["cluster"]) for r in found.collect()}
        assert [got[i] for i in range(len(points))] == expected
        for row in clusters.collect():
            own = [d for d, c in expected if c == row["cluster"]]
            assert (row["centroid"], row["size"], row["inertia"]) == (centroids[row["cluster"]], len(own), sum(own))


def test_clusters_of_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [2, 2]), (1, [2, 2]), (2, [5, 5])], "vec_id long, x array<long>")
    found, clusters = cluster_vectors(table, F.col("vec_id"))
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (1, 0, 0), (2, 2, 0)]
    assert sorted(r["cluster"] for r in clusters.collect()) == [0, 2]
    found, clusters = cluster_vectors(table.limit(0), F.col("vec_id"))
    assert found.count() == clusters.count() == 0


TEXTS = ["Menu\nown {}\n  MENU \n\nfooter", "\t menu\x0b\nown {} Ä", "own {}\nfooter\r\n", "", "ä\nother\n", "Ä\nother\n"]


def plain_lines(text, docs_with, common):
    lines = (text or "").split("\n")
    kept = [line for line in lines if not small(line) or docs_with[small(line)] < common]
    return len(lines), len(lines) - len(kept), "\n".join(kept)


def small(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line).strip(" \t\n\x0b\x0c\r")


@pytest.mark.parametrize("common", [2, 10, 1000])
def test_common_lines_go_from_every_document(spark, common):
    texts = [TEXTS[i % len(TEXTS)].format(i // 7) for i in range(300)] + [None, "x\n" * 4000 + "menu"] + ["same\nmenu"] * 30
    table = spark.createDataFrame([(i if i < 310 else 310, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_lines int")
    docs_with = Counter(key for t in texts for key in {small(line) for line in (t or "").split("\n")})
    got = drop_common_lines(table.repartition(4), common)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped", "kept"]
    found = Counter((r["text"], r["n_lines"], r["n_dropped"], r["kept"]) for r in got.collect())
    assert found == Counter((t, *plain_lines(t, docs_with, common)) for t in texts)
    assert drop_common_lines(table.limit(0), common).count() == 0


def test_runs_count_batches_in_levels(spark):
    runs, draw, total = LineRuns(spark, 6), random.Random(4), Counter()
    for _ in range(2 * repeated_lines.FANOUT + 1):
        batch = [int(draw.paretovariate(0.6)) for _ in range(60)]
        total.update(batch)
        runs.add(spark.createDataFrame([(line, -line, n) for line, n in Counter(batch).items()], "h1 long, h2 long, n long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert {tuple(r) for r in runs.common_lines().collect()} == {(n, -n) for n, count in total.items() if count >= 6}


def plain_ranking(docs, items, k=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    number = sum(1 for _, c in held if c)
    words = sum(c.total() for _, c in held)
    found = set()
    for item_id in {i for i, _ in items}:
        asked = {t for i, text in items if i == item_id for t in terms(text)}
        weights = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * sum(t in c for _, c in held) + 1))) for t in asked}
        scores = [(-sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * number // words)))
                        for t, w in weights.items() if t in c), doc_id) for doc_id, c in held]
        found |= {(item_id, n + 1, doc_id, -s) for n, (s, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])}
    return found


def test_ranking_matches_plain_recomputation(spark, monkeypatch):
    monkeypatch.setattr(text_search, "SEGMENT_PAIRS", 400)
    monkeypatch.setattr(text_search, "BLOCK_TERMS", 20)
    monkeypatch.setattr(text_search, "WINDOW", 16)
    draw = random.Random(6)
    vocabulary = ["the", "Of", "żółw", "x1", *("w%d" % i for i in range(80))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return "".join(w + draw.choice(" ,.\n-_") for w in draw.choices(vocabulary, weights, k=n))

    docs = [(i, text(draw.choice([1, 5, 40, 200]))) for i in range(400)]
    docs += [(i, "The w7 w7") for i in range(1000, 1030)] + [(2000, None), (2001, ""), (2002, " .,"), (None, "w7"), (2003, "w3 " * 50_000)]
    items = [(i, text(12)) for i in range(12)] + [(20, "W7!"), (20, "of w3"), (21, None), (22, "unknown"), (23, "the")]
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == plain_ranking(docs, items)
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    assert rank_documents(none, none).count() == 0


def test_segment_search_skips_nothing():
    draw = np.random.default_rng(3)
    for _ in range(200):
        ids = draw.permutation(300)
        lists = []
        for size in draw.choice([1, 5, 30, 200, 300], 6):
            lists.append((np.sort(draw.choice(300, size, replace=False)), draw.integers(0, 6, size)))
        total = np.zeros(300, np.int64)
        for places, scores in lists:
            total[places] += scores
        best, scores = best_documents(lists, ids, 7)
        expected = sorted((-int(s), int(i)) for s, i in zip(total, ids) if s > 0)[:7]
        assert list(zip((-scores).tolist(), best.tolist())) == expected
