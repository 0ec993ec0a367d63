"""Ready-made jobs over the corpus tables: each takes a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.llm import (
    collocations,
    exact_dedup,
    line_dedup,
    main_text,
    near_dedup,
    packing,
    passages,
    quality,
    sentence_pieces,
    sharding,
    top_k,
    warc,
)
from mealframe.sources.tables import job_dir, new_run_id

SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page with each large payload stored once, and list the records read back."""
    path = job_dir(spark, "web-archives", new_run_id())
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text packed into training sequences of 8 KB, sources and near-duplicates apart."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    # Texts without words are in no group; equal ones still conflict.
    groups = near_dedup.near_duplicates(docs).where("n_shingles > 0").select(
        "doc_id", F.col("component_id").alias("cluster"))
    return packing.pack_documents(docs, members=groups)


def _held_out(id_col: str):
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 0


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """The quality classifier, fitted without the fifth of the labelled documents that tests hold out."""
    labels = _table(spark, data_dir, "labels").where(~_held_out("doc_id")).select("doc_id", "quality")
    return quality.fit_quality(labels, _table(spark, data_dir, "documents"), "doc_id", "text", "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being of good quality, and the decision at the threshold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, "text", quality_model(spark, data_dir))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near-duplicates; the smallest id of each is kept."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one of its equals that stays, the largest id."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard of at most 64 MB of text."""
    docs = _table(spark, data_dir, "documents")
    return sharding.extendible_shards(docs, "doc_id", F.octet_length("text"), SHARD_BYTES, key=["doc_id", "text"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(_table(spark, data_dir, "pages"))


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as the ids of its pieces, by default with the 32k model in `TOKENIZER_DIR`."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode(_table(spark, data_dir, "documents"),
                                  sentence_pieces.read_pieces(spark, model_file))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector, among all vectors."""
    return top_k.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text cleared of lines that an earlier line repeats or nearly repeats."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs, dropped_col="n_dropped")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best-scoring phrases of two to four words for each language of the documents."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the hash of its text cleared of passages of 35 words that occur elsewhere."""
    clean = passages.without_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return clean.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
