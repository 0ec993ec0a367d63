"""Incremental preference profiles over a shared folder.

A `ProfileStore` keeps, per merged batch:

* `events/batch_id=N`: the batch's events, one copy each, in buckets of users;
* `profiles/batch_id=N`: the recomputed profiles of the users the batch touched.

An event counts once, as its earliest-logged copy says, whichever batch brought
that copy; all copies of an event name the same user. A merge reads only the
buckets of the users it touches. Every write replaces its own batch folder, so
replaying a batch after a failure rewrites the same files instead of adding to
them. The same merge serves the batch job (a snapshot plus one new batch) and
the streaming job (one merge per micro-batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from mealframe.operators import feedback as fb
from mealframe.sources.tables import path_exists

BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int")


class ProfileStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _part(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self._part(name)}/batch_id={batch_id}")

    def merge(self, feedback_rows: DataFrame, batch_id: int) -> None:
        """Merge raw feedback rows (copies and redeliveries allowed) as batch `batch_id`."""
        path = f"{self._part('events')}/batch_id={batch_id}"
        # Rows of a bucket meet before they are written; adaptive execution splits large buckets.
        fb.distinct_events(feedback_rows).withColumn("bucket", _bucket()).hint("rebalance", "bucket").write \
            .mode("overwrite").partitionBy("bucket").parquet(path)
        schema = StructType([*feedback_rows.schema.fields, StructField("batch_id", IntegerType()),
                             StructField("bucket", IntegerType())])
        stored = self.spark.read.schema(schema).parquet(self._part("events"))
        batch = stored.where(F.col("batch_id") == batch_id)
        buckets = [r.bucket for r in batch.select("bucket").distinct().collect()]
        known = stored.where((F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets))
        mine = fb.events(known.join(batch.select("user_id").distinct(), "user_id", "left_semi")
                         .select(*feedback_rows.columns)).persist()
        try:
            self._write(fb.profiles(fb.category_partials(mine), fb.flag_partials(mine)), "profiles", batch_id)
        finally:
            mine.unpersist()

    def next_batch_id(self) -> int:
        batch_id = 0
        while path_exists(self.spark, f"{self._part('events')}/batch_id={batch_id}"):
            batch_id += 1
        return batch_id

    def profiles(self) -> DataFrame:
        """Current profile per user: the one written by the user's latest batch."""
        if not path_exists(self.spark, self._part("profiles")):
            empty = self.spark.createDataFrame(
                [], "user_id bigint, category_ratings map<int,struct<sum:double,count:bigint>>,"
                    " liked_fdc_ids array<bigint>, disliked_fdc_ids array<bigint>,"
                    " total_feedback bigint, avg_rating double")
            return empty
        prof = self.spark.read.parquet(self._part("profiles"))
        latest = F.max_by(F.struct(*fb.PROFILE_COLUMNS[1:]), F.col("batch_id")).alias("_p")
        return (prof.groupBy("user_id").agg(latest)
                .select("user_id", *[F.col("_p." + c).alias(c) for c in fb.PROFILE_COLUMNS[1:]]))
