"""Operators on documents against plain recomputation on small rows; all texts are made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from pickpath.llm.mixing import mix_sources, mixed_documents
from pickpath.llm.pieces import PieceCodec, encode_documents
from pickpath.llm.privacy import find_items, find_personal_data, without_personal_data
from pickpath.llm.quality_model import train_quality, with_quality
from pickpath.llm.quality_votes import judge_quality
from pickpath.llm.repeats import remove_repeats
from pickpath.llm.simhash import near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"
WORD = r"[^\x20\x09-\x0D]+"


def sentences(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["river", "stone", "of", "the", "light", "gate", "walks", "under", "green", "sky"])
                    + draw.choice(["", "", "", ",", "."]) for _ in range(words))


def rows():
    """Nulls, empty and blank texts, exact copies, a near copy, a long text, equal rows and clashing column names."""
    long = sentences(1, 3000)
    texts = [None, "", " \n\t ", "one", "two words", sentences(2, 60), sentences(2, 60), sentences(2, 59) + " end",
             long, long[:900] + " cut here " + long[900:2000], "x" * 900, "ab" * 600, "é" * 500, sentences(3, 200)]
    made = [(i, t, None, ["a", "b", None, "ä"][i % 4], None, "?", "?") for i, t in enumerate(texts)]
    return [*made, made[5], made[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def test_repeated_strings_go_everywhere(docs):
    length = 40
    data = [(r[1] or "").encode() for r in rows()]
    times = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    expected = []
    for row, d in zip(rows(), data):
        gone = set()
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        expected.append((row[0], bytes(c for i, c in enumerate(d) if i not in gone), len(gone)))
    got = [(r["doc_id"], bytes(r["kept"]), sum(s["end"] - s["start"] for s in r["spans"]))
           for r in remove_repeats(docs, length).collect()]
    assert sorted(got) == sorted(expected)


def test_anchor_with_many_contexts_gives_the_same(docs, monkeypatch):
    usual = sorted((r["doc_id"], bytes(r["kept"])) for r in remove_repeats(docs, 40).collect())
    monkeypatch.setattr("pickpath.llm.repeats.MAX_GROUP", 1)
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in remove_repeats(docs, 40).collect()) == usual


def test_near_duplicates_match_all_pairs(docs):
    prints = {}
    for row in rows():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[row[0]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows())
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == group


def test_pieces_equal_the_library(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), PieceCodec(path)
    draw = random.Random(4)
    letters = ["a", "t", "he", " ", "  ", "ing", "\n", "\t", "é", "你", "▁", "<s>", "0", "12", "😀", " ", "\x01", ".", "Th"]
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 40))) for _ in range(3000)] + [" " * n for n in range(70)]
    for text in texts:
        ids = library.encode(text)
        packed, decoded = codec.round_trip(text)
        assert [int.from_bytes(packed[i:i + 4], "little") for i in range(0, len(packed), 4)] == ids, text
        assert decoded == library.decode(ids), text
    table = spark.createDataFrame([(1, None), (2, ""), (3, " a")], "doc_id long, text string")
    assert {r["doc_id"]: (list(r["ids"]), r["decoded"]) for r in encode_documents(table, path).collect()} == {
        1: ([], ""), 2: ([], ""), 3: (library.encode(" a"), " a")}


def test_mix_reaches_targets(spark):
    made = [(i, sentences(i, 20 + i % 90), None, ["a", "a", "a", "b", None][i % 5], None, "?", "?") for i in range(600)]
    docs = spark.createDataFrame(made, SCHEMA)
    got = [r.asDict() for r in mix_sources(docs).collect()]
    assert len(got) == len(made) and all(r["taken"] <= 3 * r["size"] for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.01 * own[0]["target"]
    again = {r["doc_id"]: r["taken"] for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in got}
    words = collections.Counter()
    for r in mixed_documents(docs).collect():
        words[r["doc_id"]] += len(re.findall(WORD, r["text"]))
    assert words == {k: v for k, v in again.items() if v}


def test_personal_data_is_found_and_hidden(spark):
    text = "write a.b@c.de or c@d, call +1 (212) 555-0199, at 10.0.0.256 and 10.0.0.1, pay 4111 1111 1111 1111 x@y.z_w@q.r"
    assert [(k, text[s:e]) for k, s, e in find_items(text)] == [
        ("email", "a.b@c.de"), ("phone", "+1 (212) 555-0199"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("email", "x@y.z"), ("email", "_w@q.r")]
    # A name that stands next to one address in different places, and nowhere else, reveals it.
    made = [(i, f"{sentences(i, 30)} Ravenna a.b@c.de {sentences(99 + i, 9)}") for i in range(5)]
    made += [(9 + i, sentences(500 + i, 40)) for i in range(60)] + [(100, None), (101, ""), (102, "Ravenna alone")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in find_personal_data(docs).collect()}
    assert kinds[0] == ["term", "email"] and kinds[102] == ["term"] and kinds[9] == kinds[100] == kinds[101] == []
    clean = {r["doc_id"]: r["text"] for r in without_personal_data(docs).collect()}
    assert "[TERM] [EMAIL]" in clean[0] and clean[100] is None and clean[9] == made[5][1]


def test_name_far_from_its_address_is_found(spark):
    made = [(i, f"Dear Ravenna, {sentences(i, 120)} Regards a.b@c.de") for i in range(5)]
    made += [(9 + i, f"Dear all, {sentences(500 + i, 120)} Regards") for i in range(60)]
    # Near copies of one text don't make its rare words revealing.
    made += [(100 + i, f"Quartz {sentences(7, 200)} copy{'abcde'[i]} d.e@f.gh") for i in range(5)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    found = {r["doc_id"]: [r["text"][s["start"]:s["end"]] for s in r["spans"]] for r in find_personal_data(docs).collect()}
    assert found == {i: ["Ravenna", "a.b@c.de"] if i < 5 else ["d.e@f.gh"] if i >= 100 else [] for i, _ in made}


def test_address_parts_of_any_length():
    found = "0" * 9000 + "1.2.3.255"
    assert find_items(found) == [("ip", 0, len(found))]
    assert find_items("1.2.3.256 1.2.3." + "9" * 9000) == []


def test_quality_verdicts_match_plain_counts(docs):
    got = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    for row in rows():
        words = re.findall(WORD, row[1] or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = collections.Counter(windows)
        again = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
        r = got[row[0]]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_classifier_tells_junk_from_prose(spark):
    made = [(i, sentences(i, 50) if i % 4 else re.sub(" ", "### ", sentences(i, 50)), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame([*made, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = train_quality(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"))
    scores = {r["doc_id"]: r["score"] for r in with_quality(docs, model).collect()}
    right = [(scores[i] >= 0.7) == bool(good) for i, _, good in made if i >= 200]
    assert sum(right) >= 0.97 * len(right) and 0 <= scores[900] == scores[901] <= 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (remove_repeats(none), near_duplicates(none), mix_sources(none), find_personal_data(none),
                   judge_quality(none), with_quality(none, train_quality(none, labels))):
        assert result.count() == 0
    assert find_personal_data(none.withColumn("spans", F.lit(1))).columns.count("spans") == 1
