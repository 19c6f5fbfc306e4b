"""Find personal data in texts, and the words that would give it away.

Email addresses, IP addresses, card and phone numbers are found by their form.
Taking them out is not enough where a word stands in the texts with one address
again and again and hardly anywhere else: it names the same person, be it in the greeting
and the address in the signature. How much a word
reveals is its mutual information with the item as a share of the item's own
information, estimated from all documents: 1 means whoever reads the word knows
the item. Words at or over a threshold are removed with the items they reveal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpath.llm.copies import sketch, with_original
from pickpath.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: What takes the place of a span in a cleaned text.
GENERAL = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{4,}")

#: Different texts that must hold both a word and the item it reveals; near copies of a text count once.
LEAST_TEXTS = 3
#: Minima joined in a sketch: texts with half of their shingles in common are copies here, as edited copies share rare words.
JOINED = 5
#: Share of an item's information that a word may give away.
THRESHOLD = 0.8

SPANS = "array<struct<kind: string, start: int, end: int>>"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit holds."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_address(item: str) -> bool:
    """Whether each part is at most 255, however many zeros lead it."""
    return all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in item.split(".")))


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Each @ with the local part before it and the domain after it; every character is looked at once."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def find_items(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all items of the four kinds, in characters, by start and then kind."""
    found = list(_emails(text))
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if is_address(m[0])]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _with_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(text_id, sketch, items, terms) for each text that has items: its different items, and the words outside them."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = find_items(text or "")
            if found:
                outside, at = [], 0
                for _, start, end in found:
                    outside.append(text[at:max(at, start)])
                    at = max(at, end)
                terms = {w.lower() for part in [*outside, text[at:]] for w in TERM.findall(part)}
                rows.append((xxhash.xxh64_intdigest(text) - (1 << 63), sketch(text, JOINED),
                             list({f"{k}:{text[s:e].lower()}" for k, s, e in found}), list(terms)))
        yield pd.DataFrame(rows, columns=["text_id", "sketch", "items", "terms"])


def _words(docs: DataFrame, *keys) -> DataFrame:
    """Each document's different words (term), once, beside ``keys``."""
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]{4,}"), F.lit(0))
    return docs.select(*keys, F.explode(F.array_distinct(found)).alias("term"))


def revealing_terms(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(term, item, disclosure) for words that give away an item, estimated over all of ``docs`` (text)."""
    held = materialize(docs.select("text").mapInPandas(
        _with_items, "text_id long, sketch array<long>, items array<string>, terms array<string>"), "texts-with-items")
    total = docs.count()
    # An item in too few different texts can't be revealed, so its texts need no comparison and its words no count.
    each = held.select("text_id", "sketch", F.explode("items").alias("item"))
    often = each.groupBy("item").agg(F.count_distinct("text_id").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    texts = materialize(each.join(often, "item").select("text_id", "sketch").dropDuplicates(["text_id"]), "texts-to-compare")
    texts = materialize(with_original(texts, "text_id"), "original-texts")
    items = (each.join(texts, "text_id").groupBy("item")
             .agg(F.count(F.lit(1)).alias("with_item"), F.count_distinct("original").alias("texts"))
             .where(F.col("texts") >= LEAST_TEXTS).select("item", "with_item"))
    both = (held.select("text_id", "terms", F.explode("items").alias("item")).join(items, "item").join(texts, "text_id")
            .select("item", "with_item", "original", F.explode("terms").alias("term")))
    counts = (both.groupBy("item", "with_item", "term")
              .agg(F.count(F.lit(1)).alias("both"), F.count_distinct("original").alias("texts"))
              .where(F.col("texts") >= LEAST_TEXTS))
    # Counted before the join: what is joined is one row a word, however many documents hold it.
    terms = _words(docs).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    shared = F.log2(F.col("both") * total / (F.greatest("with_term", "both") * F.col("with_item")))
    own = F.log2(F.lit(total) / F.col("with_item"))
    return (counts.join(terms, "term")
            .select("term", "item", F.when(own > 0, shared / own).otherwise(0.0).alias("disclosure"))
            .where(F.col("disclosure") >= threshold))


def _spans(texts: pd.Series, terms: pd.Series) -> pd.Series:
    def spans(text, own):
        found = find_items(text or "")
        if own is not None and len(own):
            own, taken = set(own), [(s, e) for _, s, e in found]
            found += [("term", *m.span()) for m in TERM.finditer(text) if m[0].lower() in own
                      and not any(s < m.end() and m.start() < e for s, e in taken)]
            found.sort(key=lambda s: (s[1], (*KINDS, "term").index(s[0])))
        return [{"kind": k, "start": s, "end": e} for k, s, e in found]

    return pd.Series([spans(t, w) for t, w in zip(texts, terms)], dtype=object)


def _generalised(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def clean(text, found):
        if text is None or not len(found):
            return text
        parts, at = [], 0
        for s in found:
            if s["start"] >= at:
                parts += [text[at:s["start"]], GENERAL[s["kind"]]]
            at = max(at, s["end"])
        return "".join([*parts, text[at:]])

    return pd.Series([clean(t, s) for t, s in zip(texts, spans)], dtype=object)


def _cleaned(texts: pd.Series, terms: pd.Series) -> pd.Series:
    return _generalised(texts, _spans(texts, terms))


def _with_terms(docs: DataFrame, threshold: float) -> DataFrame:
    """``docs`` (text, ...) with the revealing words that each text holds, as ``_terms``."""
    terms = materialize(revealing_terms(docs, threshold).select("term").distinct(), "revealing-terms")
    words = _words(docs, F.xxhash64("text").alias("_text"), F.length("text").alias("_length"))
    held = materialize(words.join(terms, "term").groupBy("_text", "_length").agg(F.collect_set("term").alias("_terms")), "held-terms")
    keyed = docs.withColumns({"_text": F.xxhash64("text"), "_length": F.length("text")})
    return keyed.join(held, ["_text", "_length"], "left").drop("_text", "_length")


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``docs`` (text, ...) with ``spans``: (kind, start, end) in characters, by start.

    kind is email, ip, card, phone, or term for a word that reveals an item somewhere in the corpus. A column of
    that name is replaced. Null and empty texts have no spans. Equal rows are searched each; copies of a text
    don't make its words revealing. An empty table gives an empty result.
    """
    return _with_terms(docs.drop("spans"), threshold).withColumn("spans", F.pandas_udf(_spans, SPANS)("text", "_terms")).drop("_terms")


def without_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with personal data and revealing words replaced by their kind; n_chars follows the text."""
    # One function for both steps: each further one would take a Python process of its own beside every task.
    clean = _with_terms(docs, threshold).withColumn("text", F.pandas_udf(_cleaned, "string")("text", "_terms"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)
