"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder): all documents that the one before kept, and the folder of
the input tables. ``run`` writes each result as Parquet below the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpath.llm.mixing import mixed_documents
from pickpath.llm.pieces import encode_documents
from pickpath.llm.privacy import without_personal_data
from pickpath.llm.quality_model import train_quality, with_quality
from pickpath.llm.queries import GOOD, held_out, piece_model, table
from pickpath.llm.simhash import near_duplicates
from pickpath.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores as good."""
    model = train_quality(docs, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return with_quality(docs, model).where(F.col("score") >= GOOD).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; those without an id stay."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return without_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often, and as much of them, as their source's weight asks for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's SentencePiece ids and the text they decode to."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", hide_personal_data),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus of the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
