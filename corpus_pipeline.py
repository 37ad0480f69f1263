"""From raw documents to packed training sequences.

Each stage reads what the one before kept, as Parquet files in the shared folder.
Toxic documents go, one document of each group of near copies stays, secrets are
masked, and the rest is packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm import overlap_join, packing, secrets, toxicity
from ledgerlink.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents more likely clean than toxic.  Null and empty texts stay."""
    model = toxicity.corpus_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.add_scores(docs, model, score="toxicity_of_text")
    return scored.where(F.col("toxicity_of_text") < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies.  Documents without words stay."""
    links = overlap_join.link_documents(docs)
    copies = stage(links.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct(), name="copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and the length column brought up to date."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in the training sequences."""
    return packing.pack_texts(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name="corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
