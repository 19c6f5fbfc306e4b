"""Operators on pages and vectors against plain recomputation; urls and pages are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from pickpath.llm import page_text
from pickpath.llm.page_text import common_runs, main_text, page_blocks, suffix_array
from pickpath.llm.url_rules import Cascade, judge_urls, rule_table
from pickpath.llm.vector_search import integer_vectors, nearest_vectors


def test_longest_url_rule_decides(spark):
    expected = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://x.example.com/de/a/b#c": ("x.example.com", "/de/a/b", "example.com/de/", "block"),
        "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"), "http://b.org/fr": ("b.org", "/fr", None, "allow"),
        "http://b.net": ("b.net", "", None, "allow"), "b.net/": ("", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "?") for u in expected], "url string, host string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rule_table(spark)).collect()}
    assert got == expected
    assert judge_urls(pages.limit(0), rule_table(spark)).count() == 0


def test_cascade_is_exact_when_filters_err(spark, monkeypatch):
    monkeypatch.setattr("pickpath.llm.url_rules.BITS_PER_KEY", 2)
    universe = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 7 = 0")
    cascade = Cascade(listed, universe)
    assert len(cascade.levels) > 2
    wrong = universe.where(cascade.lists(F.col("key")) != (F.col("key") % 7 == 0))
    assert wrong.count() == 0


def test_many_rules_judge_like_a_lookup(spark):
    draw = random.Random(9)
    ends, folders = ["a.org", "b.org", "x.a.org", "org", "c.net", "net"], ["", "en/", "de/", "en/old/"]
    verdicts = {f"{h}/{p}": draw.choice(("allow", "block")) for h in ends for p in folders if draw.random() < 0.5}
    padding = spark.range(200_000).select(F.concat(F.lit("site"), "id", F.lit(".com/")).alias("rule"), F.lit("block").alias("verdict"))
    rules = rule_table(spark, tuple(verdicts.items())).unionByName(padding)
    urls = {f"https://{draw.choice(('', 'www.', 'x.', 'not'))}{draw.choice(ends)}/{draw.choice(folders)}{n}" for n in range(500)}

    def expected(url):
        host, _, path = url.split("://")[1].partition("/")
        fits = [r for r in verdicts if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        return rule, verdicts.get(rule, "allow")

    pages = spark.createDataFrame([(u,) for u in [*urls, "http://site77.com/a"]], "url string")
    got = {r["url"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got == {u: expected(u) for u in urls} | {"http://site77.com/a": ("site77.com/", "block")}


def test_nearest_vectors_match_sorting(spark, monkeypatch):
    monkeypatch.setattr("pickpath.llm.vector_search.BLOCK_NUMBERS", 8)
    draw = random.Random(3)
    vectors = {i: [draw.randint(-2, 2) / 4 for _ in range(4)] for i in range(300)}
    odd = [(400, None), (500, [0.1, None, 0.1, 0.1]), (600, [float("nan")] * 4), (700, [0.5, 0.5])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").repartition(3)
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in (0, 100, 200):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])}
    found = nearest_vectors(integer_vectors(table), F.col("vec_id") % 100 == 0)
    assert {tuple(r) for r in found.collect()} == expected
    assert nearest_vectors(integer_vectors(table.limit(0)), F.col("vec_id") % 100 == 0).count() == 0


def test_repeated_ids_are_rows_of_their_own(spark):
    rows = [(100, [1.0, 0.0]), (100, [0.0, 1.0]), (7, [0.5, 0.25]), (7, [0.5, 0.25])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scale=4)
    found = nearest_vectors(vectors, F.col("vec_id") == 100, k=3)
    assert sorted(tuple(r) for r in found.collect()) == [
        (100, 1, 7, 4), (100, 1, 7, 8), (100, 2, 7, 4), (100, 2, 7, 8), (100, 3, 100, 0), (100, 3, 100, 0)]


def test_main_text(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><article>no";</script></head><body>
      <header>Site</header><nav><ul><li>Home</li></ul></nav><article class="post"><h1>Big &amp; small</h1>
      <p>First <b>bold</b>\n line<br>next<p>Second<aside>aside</aside><div class="ad box">buy</div><form>name<input></form>
      <!-- gone --><section id="comments"><p>I agree</p></section><p>Last&nbsp;one</p></article><footer>f</footer></body>"""
    plain = "<body><div>{}</div><p>Sign up for our free weekly letter now</p></body>"
    rows = [(1, "http://a.b/1", page), (2, "http://a.b/2", plain.format("Own text of two")),
            (3, "http://a.b/3", plain.format("Quite another thing")), (4, None, None), (5, "http://a.b/5", ""),
            (6, "http://c.d/1", plain.format("Alone on its host"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text(pages).collect()}
    assert got == {1: "Big & small\nFirst bold line next\nSecond\nLast one", 2: "Own text of two", 3: "Quite another thing",
                   4: "", 5: "", 6: "Alone on its host\nSign up for our free weekly letter now"}
    assert main_text(pages.limit(0)).count() == 0


def test_only_the_hidden_attribute_hides():
    shown = ['style="overflow:hidden"', 'aria-hidden="false"', 'data-id="ad"', "title='a hidden id=ad'", 'class=post id="hidden-valley"']
    for attributes in shown:
        assert page_blocks(f"<article {attributes}><p {attributes}>Text</p></article>")[0] == ["Text"], attributes
    assert page_blocks('<article><p>See <a href="/hidden-valley">the valley</a></p></article>')[0] == ["See the valley"]
    for attributes in ("hidden", 'HIDDEN=""', "class='x' hidden", 'id="ad"', "role = search"):
        assert page_blocks(f"<article><div {attributes}>Text</div></article>") == ([], [], [], ["Text"]), attributes


def test_headings_and_cells_keep_their_text():
    page = '<article><h2 id="search">On search</h2><p id="related-work">Body text</p><div id="related">More</div></article>'
    assert page_blocks(page) == (["On search", "Body text"], [], [], ["More"])
    table = "<article><table><tr><th>a</th><th>b</th></tr><tr><td>one</td><td>two <b>bold</b></td></tr></table></article>"
    assert page_blocks(table)[0] == ["a", "b", "one", "two bold"]


def test_large_host_without_markup(spark):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]

    def words(n):
        return " ".join(draw.choices(vocabulary, k=n))

    menu, footer, phrase, article = words(30), words(12), words(10), words(300).split()
    own = {i: f"{words(60)} {phrase} {words(60)}" if i % 20 == 0 else words(120) for i in range(400)}
    # Sixty near copies of an article on the large host and two on a small one; each has a few words of its own.
    for i in [*range(400, 460), 1000, 1001]:
        copy = list(article)
        for at in draw.sample(range(300), 3):
            copy[at] = f"own{i}"
        own[i] = " ".join(copy)
    rows = [(i, f"http://{'large' if i < 1000 else 'small'}.org/{i}",
             f"<body><div>{menu}</div><p>{text}</p><div>{footer}</div></body>" if i < 1000 else f"<p>{text}</p>")
            for i, text in own.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    assert {r["page_id"]: r["text"] for r in main_text(pages).collect()} == own


def test_suffixes_are_in_order():
    draw = random.Random(3)
    for words in ([], [4], [1] * 40, [1, 2] * 30, draw.choices(range(3), k=500), draw.choices(range(400), k=500)):
        assert suffix_array(np.array(words, np.int64)).tolist() == sorted(range(len(words)), key=lambda i: words[i:])


def test_common_runs_match_counting():
    draw = random.Random(4)
    pages = [draw.choices("ab", k=draw.randrange(60)) for _ in range(30)]
    found = [{" ".join(p[i:i + page_text.RUN]) for i in range(len(p) - page_text.RUN + 1)} for p in pages]
    for least in (0.5, 1, 5):
        got = common_runs(pages, least)
        assert sorted(got) == sorted(r for r in set().union(*found) if sum(r in f for f in found) > least), least


def test_notices_that_a_host_also_puts_inside_articles(spark, monkeypatch):
    notice, opening = "Sign up for our free letter and never miss a story", "All our articles open with this long and friendly line"
    headline = "A single story that every other page points to today"
    own = {i: " ".join(f"word{i}x{k}" for k in range(30)) for i in range(40)}
    quote = f"They wrote: {notice}. Nobody did."
    page = "<article><h1>{}</h1><p>{}</p>{}</article><aside>{}<p>{}</p></aside>"
    rows = [(i, f"http://a.org/{i}", page.format(
                headline if i == 30 else opening, text, f"<p>{notice}</p><p>{quote}</p>" if i < 8 else "", "" if i < 8 else notice, headline))
            for i, text in own.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for size in (page_text.PAGES, 6):
        monkeypatch.setattr(page_text, "PAGES", size)
        assert {r["page_id"]: r["text"] for r in main_text(pages).collect()} == {
            i: "\n".join([headline if i == 30 else opening, text, *([quote] if i < 8 else [])]) for i, text in own.items()}
