"""Byte-limited sharding by extendible hashing.

Rows hash to 64 bits. The directory starts with one bucket for everything; a
bucket over the byte limit, and only such a bucket, splits on the next bit of
the hash. Splitting is planned on sums per hash prefix, many bits a round, so the
rows themselves are not moved and a corpus of any size takes a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mealframe.sources.tables import cut_lineage

BITS_PER_ROUND = 12
USABLE_BITS = 60


def _prefix(bits: int):
    """The first `bits` bits of the hash as a non-negative number."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def _split(rows: DataFrame, start: int, limit: int) -> DataFrame:
    """For each prefix of the round's last depth, the shallowest depth whose bucket fits.

    A bucket fits when its bytes are within the limit or it holds a single row.
    """
    end = start + BITS_PER_ROUND
    fine = rows.groupBy(_prefix(end).alias("fine")).agg(
        F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
    levels = fine.select("fine", "bytes", "n", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(fine, {end} - depth)"))
    buckets = levels.groupBy("depth", "prefix").agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows")).where(
        (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1))
    return (levels.select("fine", "depth", "prefix").join(buckets, ["depth", "prefix"])
            .groupBy("fine").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("leaf"))
            .select("fine", "leaf.*"))


def extendible_shards(df: DataFrame, id_col: str, size, limit: int, key=None) -> DataFrame:
    """Assign every row of `df` to a shard of at most `limit` bytes.

    `size` is a column with a row's bytes; null counts as 0. `key` lists the
    columns that are hashed, by default all of them, so that rows sharing one
    id, source or text still spread. Returns `<id_col>`, `n_bytes`, `shard` (a
    number that is unique to the bucket: a 1 followed by its hash prefix),
    `depth`, `page` and `shard_bytes`. A row larger than the limit has a shard
    of its own. Rows equal in every hashed column cannot be told apart by any
    hash; where they alone exceed the limit they go to numbered pages of their
    bucket, each within the limit, and `page` is 0 everywhere else. An empty
    table gives an empty table.
    """
    rows = cut_lineage(df.select(
        F.col(id_col).alias("id"), F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(*(key or df.columns)).alias("hash")), "shard-sizes")
    done, start = [], 0
    while start < USABLE_BITS:
        end = start + BITS_PER_ROUND
        directory = cut_lineage(_split(rows, start, limit), "shard-directory")
        keyed = rows.withColumn("fine", _prefix(end))
        done.append(keyed.join(directory, "fine").select(
            "id", "n_bytes", (F.expr("shiftleft(1L, depth)") + F.col("prefix")).alias("shard"), "depth",
            F.lit(0).cast("long").alias("page"), "shard_bytes"))
        rest = keyed.join(directory, "fine", "left_anti").drop("fine")
        if rest.isEmpty():
            break
        rows, start = cut_lineage(rest, "shard-overflow"), end
    else:
        same = Window.partitionBy("hash")
        per_page = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.max("n_bytes").over(same)))
        paged = rows.select(
            "id", "n_bytes", (F.shiftleft(F.lit(1).cast("long"), USABLE_BITS) + _prefix(USABLE_BITS)).alias("shard"),
            F.lit(USABLE_BITS).alias("depth"), "hash",
            F.floor((F.row_number().over(same.orderBy("n_bytes")) - 1) / per_page).alias("page"))
        done.append(paged.select("id", "n_bytes", "shard", "depth", "page",
                                 F.sum("n_bytes").over(Window.partitionBy("hash", "page")).alias("shard_bytes")))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed("id", id_col)
