"""Judge urls by allow and block rules held in cascades of Bloom filters.

A rule is a host and a path, such as ``example.net/en/``. It fits its host
and all subdomains where the url's path starts with its own; the longest
fitting rule decides. A url can therefore only meet rules that equal one of
its keys: a suffix of its host followed by a prefix of its path.

A cascade answers exactly which keys are listed. Its first filter encodes
the listed keys. Every key of the corpus that passes it by mistake goes
into the second filter, every listed key that passes the second by mistake
into the third, and so on until no mistake is left. The corpus's keys are
all known, so the answer is exact for each, and judging a url needs no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpath.session import materialize

#: Rules with their verdicts; a rule's path ends with a slash.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
BITS_PER_KEY = 16
HASHES = 5
#: A filter travels with the query plan, so its size is limited: 64 MB hold 32 million rules.
MAX_FILTER_BYTES = 64 << 20


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """The rules as a table (rule, verdict)."""
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules])
    return spark.range(1).select(F.inline(rows))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def url_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with the path's first 1 to ``folders`` folders."""
    names, parts = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
                        lambda n: F.array_join(F.slice(names, -n, n), "."))
    starts = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts) - 1, F.lit(folders))),
        lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))
        ).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


class BloomFilter:
    """A set of strings as bits; ``has`` is true for each member and a few others.

    ``others`` says how many other strings will be asked for. About as many of them pass as there are members
    at most, so what a next filter must hold doesn't grow with them.
    """

    def __init__(self, keys: DataFrame, level: int, others: int = 0):
        self.level = level
        members = keys.count()
        passing = members / others if members < others else 1.0
        per_key = max(BITS_PER_KEY, -HASHES / math.log(1 - passing ** (1 / HASHES))) if 0 < passing < 1 else BITS_PER_KEY
        self.words = max(1, math.ceil(members * per_key / 64))
        if self.words * 8 > MAX_FILTER_BYTES:
            raise ValueError(f"{self.words * 8} bytes of filter exceed the limit of {MAX_FILTER_BYTES}")
        bits = keys.select(F.explode(self._bits(F.col("key"))).alias("bit")).groupBy(
            F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        held = {r["word"]: r["bits"] for r in bits.collect()}
        # One text for all words: Spark reads it once for each plan, where a literal for each word would take minutes.
        self.bits = F.split(F.lit(",".join(str(held.get(i, 0)) for i in range(self.words))), ",").cast("array<bigint>")

    def _bits(self, key: Column) -> Column:
        return F.array(*[F.pmod(F.xxhash64(key, F.lit(self.level * HASHES + i)), F.lit(self.words * 64)) for i in range(HASHES)])

    def has(self, key: Column) -> Column:
        return F.forall(self._bits(key), lambda bit: F.getbit(F.get(self.bits, F.shiftright(bit, 6).cast("int")),
                                                              (bit % 64).cast("int")) == 1)


class Cascade:
    """Exact membership of ``listed`` keys among all of ``universe``; both have a column key."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels = [BloomFilter(listed, 0, universe.count())]
        wrong = universe.where(self.levels[0].has(F.col("key"))).distinct().join(listed, "key", "left_anti")
        encoded, wrong = listed, materialize(wrong, "url-keys")
        while not wrong.isEmpty():
            self.levels.append(BloomFilter(wrong, len(self.levels)))
            encoded, wrong = wrong, materialize(encoded.where(self.levels[-1].has(F.col("key"))), "url-keys")

    def lists(self, key: Column) -> Column:
        """Whether the key is listed: it is when an odd number of filters in a row hold it."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for k in reversed(range(len(self.levels))):
            answer = F.when(self.levels[k].has(key), answer).otherwise(F.lit(k % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every row of ``pages`` (url, ...) with host, path, rule and verdict; columns of these names are replaced.

    ``rules`` has (rule, verdict). The rule is null where none fits, and the url is then allowed, as
    it isn't listed. A null url or one without ``://`` has an empty host and path and is allowed. Equal rows
    are judged each; an empty table gives an empty result, and so do empty rules null rules.
    """
    listed = rules.select(F.col("rule").alias("key"), "verdict").where("key is not null").distinct()
    parts = F.split("key", "/")
    deepest = listed.agg(F.max(F.size(F.split(parts[0], r"\."))).alias("labels"),
                         F.max(F.size(parts) - 1).alias("folders")).first()
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")),
                                                                        "path": path_of(F.col("url"))})
    if deepest["labels"] is None:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = url_keys(F.col("host"), F.col("path"), deepest["labels"], deepest["folders"])
    universe = judged.select(F.explode(keys).alias("key"))
    known = Cascade(listed.select("key").distinct(), universe)
    blocked = Cascade(listed.where("verdict = 'block'").select("key"), listed.select("key"))
    fitting = F.transform(F.filter(keys, known.lists), lambda k: F.struct(F.length(k).alias("n"), k.alias("rule")))
    judged = judged.withColumn("rule", F.array_max(fitting)["rule"])
    return judged.withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked.lists(F.col("rule")), "block")
                             .otherwise("allow"))
