"""One function for each report on training data, taking a session and the folder of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickpath.llm.centroids import cluster_vectors
from pickpath.llm.mixing import mix_sources
from pickpath.llm.page_text import main_text
from pickpath.llm.pieces import encode_documents
from pickpath.llm.privacy import KINDS, find_personal_data
from pickpath.llm.quality_model import train_quality, with_quality
from pickpath.llm.quality_votes import judge_quality
from pickpath.llm.repeated_lines import drop_common_lines
from pickpath.llm.repeats import remove_repeats
from pickpath.llm.simhash import near_duplicates
from pickpath.llm.text_search import rank_documents
from pickpath.llm.url_rules import judge_urls, rule_table
from pickpath.llm.vector_search import integer_vectors, nearest_vectors

#: Documents are kept from this quality score on.
GOOD = 0.7
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def digest(data: Column) -> Column:
    return F.sha2(data.cast("binary"), 256)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, kept out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    docs = docs.withColumn("size", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).select(
        "doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur elsewhere."""
    cut = remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      digest(F.col("kept")).alias("kept_sha256"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of the text they decode to."""
    encoded = encode_documents(table(spark, folder, "documents"), piece_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                          digest(F.col("decoded")).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality by a classifier trained on three quarters of the labelled documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality(docs, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return with_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                            (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates it belongs to."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"), rule_table(spark))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector, over all vectors."""
    vectors = integer_vectors(table(spark, folder, "embeddings"))
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind):
        return lambda s: s["kind"] == F.lit(kind)

    counts = [F.size(F.filter("spans", of(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, digest(listed(F.filter("spans", lambda s: s["kind"] != F.lit("term")))).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether the rules' weighed votes keep it."""
    return judge_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all vectors with 64 components, after ten rounds."""
    vectors = integer_vectors(table(spark, folder, "embeddings")).where(F.size("x") == 64)
    found, clusters = cluster_vectors(vectors, F.sha2(F.concat(F.lit("3:"), "vec_id").cast("binary"), 256))
    shown = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        digest(F.array_join(F.col("centroid").cast("array<string>"), ",")).alias("centroid_sha256"))
    return found.join(shown, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without lines that ten or more documents hold."""
    cut = drop_common_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", digest(F.col("kept")).alias("kept_sha256"))
