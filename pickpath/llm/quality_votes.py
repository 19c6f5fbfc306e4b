"""Judge text quality by rules that vote, weighed by how right each rule tends to be.

Each rule votes good or bad or abstains. Nobody says which votes are right:
expectation-maximisation estimates, from how the rules agree over the whole
corpus, how often each rule votes good on good and on bad texts. A text is
kept when the probability that it is good, given its votes, is at least a half.

Documents with equal votes are counted together first, so the estimation
works on one row for each combination of votes, however large the corpus is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpath.llm.words import word_array
from pickpath.session import materialize

WINDOW = 8
ROUNDS = 12
#: Rule name, when it votes bad, when it votes good; it abstains otherwise. A fault is a reason to vote bad, but its
#: absence says little, so only what marks ordinary prose votes good.
RULES = (
    ("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    ("sentences", "n_stops < 0.02 * n_words or n_stops > 0.5 * n_words", "n_stops between 0.03 * n_words and 0.4 * n_words"),
    ("plain_words", "n_plain < 0.7 * n_words", "n_plain >= 0.85 * n_words"),
    ("capitals", "n_capitals > 0.4 * word_chars", "false"),
    ("dup_lines", "n_dup_lines > 0.3 * n_lines", "false"),
    ("repeats", "n_repeat_words > 0.2 * n_words", "false"),
    ("word_length", "word_chars > 12 * n_words or word_chars < 2 * n_words", "false"),
)


def let(value: Column, body) -> Column:
    """``body(value)``, with the value worked out once for each row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight found twice or more in the text, its first place included."""

    def count_covered(windows):
        def places(ordered):
            same = F.filter(ordered, lambda e, i: (F.get(ordered, i - 1)["h"] == e["h"]).eqNullSafe(True)
                            | (F.get(ordered, i + 1)["h"] == e["h"]).eqNullSafe(True))
            return F.array_sort(F.transform(same, lambda e: e["at"]))

        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        covered = F.aggregate(
            let(ordered, places), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, at: F.struct((at + WINDOW).alias("end"),
                                   (s["n"] + at + WINDOW - F.greatest(s["end"], at)).alias("n")))["n"]
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)

    def of_hashes(hashes):
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
                              lambda i: F.xxhash64(F.slice(hashes, i, F.lit(WINDOW))))
        return F.when(F.size(hashes) <= WINDOW, 0).otherwise(let(windows, count_covered))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes).cast("long")


def text_measures(text: Column) -> Column:
    """A struct of the counts that the rules look at, from one pass over the words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def count(pattern):
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    def measures(words):
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count(r"[#*$%&|<>]").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).cast("long").alias("all"),
                                          (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))
                ).alias("lines"),
            repeated_words(words).alias("n_repeat_words"),
            count(r"\p{Lu}").alias("n_capitals"),
            count(r"(?<![^\x20\x09-\x0D])[\p{L}'-]++[.,;:!?]?(?![^\x20\x09-\x0D])").alias("n_plain"),
            count(r"[.!?](?=[\x20\x09-\x0D]|\z)").alias("n_stops"))

    return let(word_array(text), measures)


def vote_columns() -> dict[str, Column]:
    """One vote for each rule: 1 good, 0 bad, null where it abstains."""
    return {f"vote_{name}": F.when(F.expr(bad), 0).when(F.expr(good), 1) for name, bad, good in RULES}


def posterior(prior: float, rates: dict[str, tuple[float, float]]) -> Column:
    """Probability that a text is good, given its votes.

    ``rates`` has for each vote column how often it says good on good texts and on bad ones.
    """
    def odds(column, on_good, on_bad):
        return (F.when(F.col(column) == 1, F.lit(on_good / on_bad))
                .when(F.col(column) == 0, F.lit((1 - on_good) / (1 - on_bad))).otherwise(1.0))

    ratio = reduce(lambda a, b: a * b, [odds(c, *r) for c, r in rates.items()], F.lit(prior / (1 - prior)))
    return ratio / (1 + ratio)


def estimate_rates(votes: list[dict], columns: list[str]) -> tuple[float, dict[str, tuple[float, float]]]:
    """Prior and rates of the rules from rows of votes with their number n, by expectation-maximisation."""
    prior, rates = 0.7, dict.fromkeys(columns, (0.8, 0.2))
    for _ in range(ROUNDS):
        good = []
        for row in votes:
            odds = prior / (1 - prior)
            for c, (on_good, on_bad) in rates.items():
                if row[c] is not None:
                    odds *= on_good / on_bad if row[c] else (1 - on_good) / (1 - on_bad)
            good.append(row["n"] * odds / (1 + odds))
        sides = good, [row["n"] - g for row, g in zip(votes, good)]
        prior = min(0.99, max(0.01, (sum(good) + 7) / (sum(r["n"] for r in votes) + 10)))

        def rate(column, side, yes, every):
            """How often a rule says good on one side; a few imagined votes keep it off 0 and 1."""
            cast = [(w, row[column]) for w, row in zip(side, votes) if row[column] is not None]
            return (sum(w for w, v in cast if v) + yes) / (sum(w for w, _ in cast) + every)

        # Each rule is right more often than not.
        rates = {c: (max(0.5, rate(c, sides[0], 8, 10)), min(0.5, rate(c, sides[1], 2, 10))) for c in columns}
    return prior, rates


def judge_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, measures, votes, base_failed, p_good, kept) for every row of ``docs`` (doc_id, text).

    base_failed: under 20 words, or over 30% of the words in repeated windows. Such a text is never kept, and
    the rules are weighed on the others alone.
    Null and empty texts have no words and fail. Equal rows are judged each; an empty table gives an
    empty result.
    """
    lines = F.col("m.lines")
    measured = (docs.select("doc_id", text_measures(F.col("text")).alias("m"))
                .select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", lines["again"].alias("n_dup_lines"),
                        "m.n_repeat_words", lines["all"].alias("n_lines"), "m.n_capitals", "m.n_plain", "m.n_stops")
                .withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
                .withColumns(vote_columns()))
    measured = materialize(measured, "quality-votes")
    columns = list(vote_columns())
    # Three choices for each rule: at most 3 ** len(RULES) rows, whatever the corpus.
    votes = measured.where("not base_failed").groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).orderBy(*columns)
    prior, rates = estimate_rates([r.asDict() for r in votes.collect()], columns)
    return (measured.withColumn("p_good", posterior(prior, rates))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))
