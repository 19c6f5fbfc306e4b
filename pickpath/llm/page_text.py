"""Extract the main text of web pages.

A site repeats its menus, notices and footers from page to page. So the words of a host's pages, without those in articles,
form one stream, whose suffixes are put in order: a suffix array. Where neighbours in that order begin with the same
``RUN`` words on a good share of the host's pages, these words are boilerplate. The larger the host, the more pages that
takes, so phrases that recur by chance or in quotes stay. Near copies of a page count as one page.

Markup tells what can be a page's text: what stands in an article (else in a main element), without the menus, forms,
adverts, notices and comments nested in it, or all of the page if it has neither. Of a page without such elements all
boilerplate goes. Where an author marked the text, only paragraphs go that are boilerplate from end to end and stand in
the marked text of as many pages too, such as notices. So no sentence gets a hole, and an article whose headline is on every
page keeps it. Articles alone make nothing boilerplate, as many may open or close alike.

A large host is cut into shards of ``PAGES`` pages, each with a suffix array of its own. What is on a share of all pages is
on as large a share of one shard's pages at least, so the shards together name every run that may be boilerplate, and
these few are then counted over the whole host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpath.llm.copies import sketch, with_original
from pickpath.llm.url_rules import host_of
from pickpath.session import fresh_dir, materialize

#: Words in a row that pages of a host must share for boilerplate.
RUN = 8
#: Share of a host's pages, besides the first one, that must have them.
SHARE = 0.1
#: Pages whose words share a suffix array.
PAGES = 2000
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?/][^>]*>""", re.DOTALL)
#: An attribute's name and its value, if it has one; a value is taken whole, so nothing in it passes for a name.
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Elements whose content is plain characters up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
#: Elements that never hold text of the page itself.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "template", "object",
         "audio", "video", "canvas", "head"}
#: Words in class, id or role that mark such elements.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "menu",
    "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table",
    "caption", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements whose id is a place to link to in the text, and says nothing about what they hold.
LINKED = {"a", "blockquote", "caption", "dd", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "pre",
          "span", "table", "td", "th", "tr"}


def _is_aside(tag: str, attributes: str, inside: bool) -> bool:
    if tag in ASIDE or tag == "header" and not inside:
        return True
    # Of attributes with the same name the first one holds.
    found = {k.lower(): v.strip("\"'").lower() for k, v in reversed(ATTRIBUTE.findall(attributes))} if attributes else {}
    names = re.split(r"[^a-z0-9]+", " ".join(
        found.get(k, "") for k in ("class", "role", *(() if tag in LINKED else ("id",)))))
    return "hidden" in found or tag not in ("html", "body", "article", "main") and not ASIDE_NAMES.isdisjoint(names) or (
        tag == "article" and not {"comment", "comments"}.isdisjoint(names))


def page_blocks(page: str) -> tuple[list[str], list[str], list[str], list[str]]:
    """A page's blocks of text: in articles, in the main element, elsewhere, and set aside by their markup."""
    places: tuple[list[str], ...] = ([], [], [], [])
    held: list[str] = []
    inside = {"article": 0, "main": 0}
    aside, depth = "", 0
    at = 0

    def close():
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            places[3 if aside else 0 if inside["article"] else 1 if inside["main"] else 2].append(text)

    while at < len(page):
        found = MARKUP.search(page, at)
        held.append(html.unescape(page[at:found.start() if found else len(page)]))
        if not found:
            break
        at = found.end()
        ends, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if tag in RAW and not ends:
            end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            held.append(" ")
        elif tag:
            if tag in BLOCKS or tag in ASIDE:
                close()
            if aside:
                # An unclosed paragraph or list item ends with the next block beside it.
                if aside == "p" and tag in BLOCKS:
                    aside = ""
                elif tag == aside:
                    depth += -1 if ends else 1
                    if not depth:
                        close()
                        aside = ""
                        continue
            if not aside and tag not in VOID:
                if not ends and _is_aside(tag, attributes, bool(inside["article"] or inside["main"])):
                    close()
                    aside, depth = tag, 1
                elif tag in inside:
                    inside[tag] = max(0, inside[tag] + (-1 if ends else 1))
    close()
    return places


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Where the suffixes of a stream of numbered words start, in order.

    Suffixes are sorted by their first word, then by twice as many words each time: the rank of what follows is known
    from the time before. Only those that are still equal are sorted again.
    """
    order, waiting = np.arange(len(words)), np.arange(len(words))
    rank, width = np.zeros(len(words), np.int64), 0
    while len(waiting):
        starts = order[waiting]
        after = words[starts] if not width else np.where(
            starts + width < len(words), rank[np.minimum(starts + width, len(words) - 1)], -1)
        equal = rank[starts]
        by = np.lexsort((after, equal))
        order[waiting], equal, after = starts[by], equal[by], after[by]
        new = np.ones(len(waiting) + 1, bool)
        new[1:-1] = (equal[1:] != equal[:-1]) | (after[1:] != after[:-1])
        # Equal suffixes have the place of the first of them as their rank.
        rank[order[waiting]] = np.maximum.accumulate(np.where(new[:-1], waiting, 0))
        waiting = waiting[~(new[:-1] & new[1:])]
        width = 2 * width or 1
    return order


def common_runs(pages: list[list[str]], least: float) -> list[str]:
    """The runs of RUN words, joined by spaces, that are on more than ``least`` of some pages, given as their words."""
    words = [w for page in pages for w in page]
    codes, known = pd.factorize(np.array(words, dtype=object))
    ends = np.cumsum([len(page) for page in pages])
    # Each page ends with a word of its own, so that no run goes on into the next page.
    stream = np.insert(codes.astype(np.int64), ends, len(known) + np.arange(len(pages)))
    owner = np.repeat(np.arange(len(pages)), [len(page) + 1 for page in pages])
    order = suffix_array(stream)
    same = np.ones(len(order) - 1, bool)
    for k in range(RUN):
        ahead = stream[np.minimum(order + k, len(stream) - 1)]
        same &= ahead[1:] == ahead[:-1]
    starts = np.flatnonzero(np.concatenate([[True], ~same]))
    sizes = np.diff(starts, append=len(order))
    # A run may be on one page several times.
    first = np.array([order[i] for i, n in zip(starts[sizes > least], sizes[sizes > least])
                      if n == 1 or len(np.unique(owner[order[i:i + n]])) > least], np.int64)
    # A place in the stream is behind one more word for each page before it.
    return [" ".join(words[i - k:i - k + RUN]) for i, k in zip(first, owner[first]) if i - k + RUN <= ends[k]]


def run_hashes(words: list[str]) -> list[int]:
    """The hash of the first RUN words of each suffix of a page's words; short streams have none."""
    return [_hash(" ".join(words[i:i + RUN])) for i in range(len(words) - RUN + 1)]


def _hash(run: str) -> int:
    return xxhash.xxh64_intdigest(run) - (1 << 63)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page in batch["html"]:
            article, main, rest, aside = page_blocks(page or "")
            text = article or main or rest
            rows.append(("\n".join(text), "\n".join(rest + aside), bool(article or main), sketch(" ".join(article + main + rest + aside))))
        parsed = pd.DataFrame(rows, columns=["text", "around", "marked", "sketch"])
        yield pd.concat([batch[["page_id", "url", "host", "page"]].reset_index(drop=True), parsed], axis=1)


def _shard_runs(pages: pd.DataFrame) -> pd.DataFrame:
    """Runs that may be boilerplate, from one shard of a host."""
    different = pages.drop_duplicates("page")
    runs = common_runs([text.split() for text in different["around"]], different["least"].iat[0])
    return pd.DataFrame({"host": different["host"].iat[0], "run": np.array([_hash(r) for r in runs], np.int64)})


def _runs_of_page(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """Those of a host's runs that a text has."""
    return pd.Series([list(set(run_hashes(text.split())).intersection(r)) for text, r in zip(texts, runs)], dtype=object)


def without_runs(text: str, runs: set[int], marked: bool) -> str:
    """Blocks without the words that the runs cover; of marked text only blocks that are covered whole go."""
    blocks = [b.split() for b in text.split("\n")]
    words = [w for b in blocks for w in b]
    covered = {k for i, h in enumerate(run_hashes(words)) if h in runs for k in range(i, i + RUN)}
    kept, at = [], 0
    for block in blocks:
        own = [w for k, w in enumerate(block, at) if k not in covered]
        kept.append(" ".join(block if marked and own else own))
        at += len(block)
    return "\n".join(b for b in kept if b)


def _own_text(text: pd.Series, runs: pd.Series, marked: pd.Series) -> pd.Series:
    return pd.Series([without_runs(t, set(r), m) for t, r, m in zip(text, runs, marked)], dtype=object)


def _boilerplate(parsed: DataFrame) -> DataFrame:
    """(host, runs, inside): the runs that a good share of a host's pages have, for hosts with any.

    ``inside`` has those that as many pages have in their marked text too. A headline that other pages show beside their
    text is only on its own page there.
    """
    different = parsed.where("size(sketch) > 0").select("host", "page", "sketch").dropDuplicates(["host", "page"])
    different = materialize(with_original(different, "page"), "different-pages")
    # What is on one page only is no boilerplate.
    hosts = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.count_distinct("original").alias("originals")).where("originals > 1")
    hosts = materialize(hosts.select("host", (1 + SHARE * F.col("originals")).alias("share"),
                                     F.ceil(F.col("pages") / PAGES).alias("shards")), "hosts")
    shards = parsed.where("size(sketch) > 0").join(hosts, "host").select(
        "host", "page", "around", F.pmod("page", "shards").alias("shard"), (F.col("share") / F.col("shards")).alias("least"))
    # The work lies in the sorting and not in the size of the data, so tasks must not be put together.
    tasks = int(parsed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = shards.repartition(tasks, "host", "shard").groupBy("host", "shard").applyInPandas(_shard_runs, "host string, run long")
    named = materialize(named.groupBy("host").agg(F.collect_set("run").alias("runs")), "named-runs")
    runs_of_page = F.pandas_udf(_runs_of_page, "array<long>")
    pages = parsed.join(named, "host")
    found = pages.select("host", "page", F.lit(False).alias("inside"), F.explode(runs_of_page("around", "runs")).alias("run")).unionByName(
        pages.where("marked").select("host", "page", F.lit(True).alias("inside"), F.explode(runs_of_page("text", "runs")).alias("run")))
    counts = found.join(different, ["host", "page"]).groupBy("host", "run").agg(
        F.count_distinct(F.when(~F.col("inside"), F.col("original"))).alias("n"),
        F.count_distinct(F.when(F.col("inside"), F.col("original"))).alias("n_inside"))
    return counts.join(hosts, "host").where("n > share").groupBy("host").agg(
        F.collect_set("run").alias("runs"), F.collect_set(F.when(F.col("n_inside") > F.col("share"), F.col("run"))).alias("inside"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html, ...).

    Blocks are in page order, one to a line, with single spaces inside. Null and empty pages have an empty text. A page
    without a host shares its boilerplate with others like it. Copies of a page count as one page, also when a few words
    differ, so they don't make its text boilerplate. An empty table gives an empty result.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("page"))
    parsed = rows.mapInPandas(_parse, f"page_id {kind}, url string, host string, page long, text string, around string, "
                                      "marked boolean, sketch array<long>")
    folder = fresh_dir(pages.sparkSession, "parsed-pages")
    parsed.write.option("compression", "zstd").parquet(folder)
    parsed = pages.sparkSession.read.schema(parsed.schema).parquet(folder)
    repeated = materialize(_boilerplate(parsed), "boilerplate")
    # Only pages of hosts with boilerplate are looked through again.
    return parsed.join(repeated, "host", "left_anti").select("page_id", "url", "text").unionByName(
        parsed.join(repeated, "host").select("page_id", "url", F.pandas_udf(_own_text, "string")("text", F.when(F.col("marked"), F.col("inside")).otherwise(F.col("runs")), "marked").alias("text")))
