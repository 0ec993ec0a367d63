"""From raw documents to packed training sequences, in four steps over whole tables.

Documents of poor quality go first, then repeated lines, then near-duplicates;
what is left is packed into sequences. Each step reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.llm import line_dedup, near_dedup, packing, quality
from mealframe.llm.queries import quality_model
from mealframe.sources.tables import cut_lineage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts, unchanged."""
    scored = quality.with_quality(docs, "text", quality_model(spark, sf_dir), "__quality")
    return scored.where(F.col("__quality") >= quality.THRESHOLD).drop("__quality")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that earlier lines equal or nearly equal; `n_chars` follows the text.

    A document whose lines all occur earlier stays with an empty text.
    """
    kept = line_dedup.without_repeated_lines(docs, dropped_col="__dropped")
    n_chars = F.when(F.col("__dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", n_chars).drop("__dropped")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and all that have none."""
    copies = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the `documents` table of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, step in STAGES:
        docs = cut_lineage(step(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
