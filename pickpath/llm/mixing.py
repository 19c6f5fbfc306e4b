"""Mix sources to target weights by apportioning equal-token blocks.

Sources get blocks of ``block_words`` words by highest quotients
(Sainte-Lague: weight / 1, weight / 3, weight / 5, ...). Each source's
blocks go to its shards the same way, so every shard has an integer quota
before anything is selected. A shard lays its documents end to end in
seeded order as a ring, and takes its quota of consecutive blocks from a
seeded start. A quota above the ring's length goes round again, up to
``max_repeats`` times.

A source has about as many shards as a shard has words, so neither the
list of shards nor a single shard becomes too large for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickpath.llm.words import WORD, word_count


def apportion(parts: DataFrame, group: list[str], weight: str, seats: str, key: str, into: str) -> DataFrame:
    """Give each group's ``seats`` to its rows by highest quotients, as column ``into``.

    ``key`` tells a group's rows apart and settles ties, smallest first. Quotients that surely win
    are counted directly; only those near the cut are listed and ranked, about two for each row.
    """
    whole = Window.partitionBy(*group)
    half = F.count(F.lit(1)).over(whole) / 2
    total = F.sum(weight).over(whole)
    sure = F.when((F.col(seats) > half) & (total > 0),
                  F.floor((F.col(seats) - half) * F.col(weight) / total + 0.5)).otherwise(0)
    most = F.when(total > 0, F.floor((F.col(seats) + half) * F.col(weight) / total + 0.5)).otherwise(0)
    parts = parts.withColumns({"_sure": sure.cast("long"), "_most": most.cast("long")})
    parts = parts.withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    near = (parts.where("_most > _sure")
            .select(*group, key, weight, "_open", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))).alias("_k"))
            .withColumn("_rank", F.row_number().over(Window.partitionBy(*group).orderBy(
                (F.col(weight) / (2 * F.col("_k") - 1)).desc(), key, "_k")))
            .where("_rank <= _open")
            .groupBy(*group, key).agg(F.count(F.lit(1)).alias("_more")))
    return (parts.join(near, [*group, key], "left")
            .withColumn(into, F.col("_sure") + F.coalesce("_more", F.lit(0)))
            .drop("_sure", "_most", "_open", "_more"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Target words of each source from (source, source_size).

    Sources in code-point order, null last, get ``weights`` in turn and share the words of all.
    No target passes ``max_repeats`` times its source's size; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    limit = F.col("source_size") * max_repeats
    ranked = (sizes.withColumn("_no", F.row_number().over(order))
              .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  ((F.col("_no") - 1) % len(weights) + 1).cast("int"))))
    # The sources that reach their limit come first when ordered by limit per weight.
    before = Window.orderBy(limit / F.col("_weight"), "_no").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    ranked = ranked.withColumn("_full", limit / F.col("_weight") <= rest / open_weight)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(F.when(F.col("_full"), limit)).over(every), F.lit(0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(every)
    return ranked.select("source", "source_size", "_no", F.when(F.col("_full"), limit.cast("double"))
                         .otherwise(rest * F.col("_weight") / open_weight).alias("target"))


def mix_sources(docs: DataFrame, *, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                block_words: int = 16, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` (doc_id, source, text or size, ...) with what the mix takes of it.

    Adds size (words), source_size, target (words wanted of its source), taken (words taken, repeats
    counted) and ``laps``: an array of (skip, words), one entry for each time the mix passes the
    document, naming the run of words it takes. Columns of these names are replaced.

    Null and empty texts have size 0 and are never taken. A null source is a source of its own. Equal rows
    are separate documents. An empty table gives an empty result. The same rows give the same mix.
    """
    own = ["source_size", "target", "taken", "laps"]
    sized = docs.drop(*own)
    if "text" in docs.columns:
        sized = sized.withColumn("size", word_count(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (source_targets(sizes, weights, max_repeats)
               .withColumn("_all", F.lit(0))
               .withColumn("_blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")))
    sources = (apportion(targets, ["_all"], "target", "_blocks", "_no", "_quota")
               .select(F.col("source").alias("_source"), "_no", "source_size", "target", "_quota",
                       F.greatest(F.lit(1), F.ceil(F.sqrt("source_size") / 4)).alias("_shards")))
    placed = (sized.join(sources, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_hash", F.xxhash64(F.lit(seed), F.col("doc_id")))
              .withColumn("_shard", F.pmod(F.xxhash64(F.col("_hash"), F.lit(seed)), F.col("_shards"))))
    shards = (placed.groupBy("_no", "_shard")
              .agg(F.sum("size").alias("_words"), F.first("_quota").alias("_quota")))
    shards = (apportion(shards, ["_no"], "_words", "_quota", "_shard", "_blocks")
              .select("_no", "_shard", "_words",
                      F.least(F.col("_blocks") * block_words, F.col("_words") * max_repeats).alias("_take")))
    ring = Window.partitionBy("_no", "_shard").orderBy("_hash", "doc_id", "size")
    laid = (placed.drop("_source", "_quota", "_shards").join(shards, ["_no", "_shard"])
            .withColumn("_at", F.sum("size").over(ring.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .withColumn("_from", F.when(F.col("_words") > 0, F.floor(
                F.pmod(F.xxhash64(F.lit(seed), "_no", "_shard"), F.col("_words")) / block_words) * block_words)
                .otherwise(0)))

    def lap(k):
        start = F.greatest(F.col("_from"), k * F.col("_words") + F.col("_at"))
        end = F.least(F.col("_from") + F.col("_take"), k * F.col("_words") + F.col("_at") + F.col("size"))
        return F.struct((start - k * F.col("_words") - F.col("_at")).alias("skip"), (end - start).alias("words"))

    laps = F.filter(F.array(*[lap(F.lit(k)) for k in range(max_repeats + 1)]), lambda x: x["words"] > 0)
    return (laid.withColumn("laps", laps)
            .withColumn("taken", F.aggregate("laps", F.lit(0).cast("long"), lambda s, x: s + x["words"]))
            .drop("_no", "_shard", "_hash", "_words", "_take", "_at", "_from"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: one row for each pass over a document, with the words taken as its text.

    Has the columns of ``docs``. A document taken three times gives three rows; one that a quota cuts
    gives a row with the taken run of words, white space between them kept. n_chars follows the text.
    """
    taken = mix_sources(docs, **options).withColumn("_lap", F.explode("laps"))
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = (F.when(F.col("_lap.words") == F.col("size"), F.col("text"))
            .otherwise(F.array_join(F.slice(pieces, (F.col("_lap.skip") + 1).cast("int"),
                                            F.col("_lap.words").cast("int")), "")))
    mixed = taken.withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
