"""Exact deduplication of whole texts through content-defined chunk recipes.

A text is cut where its content says so, after a line break or the end of a
sentence, so equal passages give equal chunks wherever they stand. Each distinct
chunk gets one identifier, and texts are compared by their ordered lists of
identifiers. After the one scan that cuts and digests the texts, only digests
and identifiers move between executors, however long the documents are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealframe.sources.tables import cut_lineage

MIN_CHUNK = 512
MAX_CHUNK = 4096


def chunk_pattern(min_chars: int = MIN_CHUNK, max_chars: int = MAX_CHUNK) -> str:
    """Regular expression whose successive matches cover a text without gaps."""
    return rf"(?s).{{{min_chars},{max_chars}}}?(?<=[\n.!?])|.{{1,{max_chars}}}"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_chars: int = MIN_CHUNK, max_chars: int = MAX_CHUNK) -> DataFrame:
    """One row per input row, saying which row of its group of equal texts stays.

    Columns: `<id_col>`, `keep_id` (the group's largest id), `group_size`,
    `kept` and `text_sha256`. A null text counts as empty, and all empty texts
    are one group. Rows that repeat an id are rows of their own: those with the
    kept id and text are all marked kept. A null id stays only where the whole
    group has none. Other columns are ignored. An empty table gives an empty table.

    Chunks count as the same only when SHA-256 agrees on them; the identifiers
    handed out after that are short numbers. A chunk or text that a third of all
    rows share is combined before each shuffle and met again in a join, whose
    large partitions adaptive execution splits.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    chunks = F.regexp_extract_all(text, F.lit(chunk_pattern(min_chars, max_chars)), F.lit(0))
    rows = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("text_digest"),
        F.transform(chunks, lambda c: F.unhex(F.sha2(c, 256))).alias("digests")), "chunk-digests")

    placed = rows.select("row", F.posexplode("digests").alias("place", "digest"))
    identifiers = cut_lineage(
        placed.select("digest").distinct().select("digest", F.monotonically_increasing_id().alias("chunk")),
        "chunk-identifiers")
    recipes = (placed.join(identifiers, "digest").groupBy("row")
               .agg(F.array_sort(F.collect_list(F.struct("place", "chunk")))["chunk"].alias("recipe")))
    listed = cut_lineage(
        rows.select("row", "id", "text_digest").join(recipes, "row", "left")
        .select("id", "text_digest", F.coalesce("recipe", F.array().cast("array<bigint>")).alias("recipe")),
        "chunk-recipes")
    groups = listed.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return listed.join(groups, "recipe").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_digest")).alias("text_sha256"))
