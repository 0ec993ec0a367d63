"""Plan submissions turned into plan requests: one per client key, however often a client tries again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.functions.rules import DEFAULT_PLAN_DAYS
from mealframe.operators.targets import PROFILE_COLUMNS, with_profile_defaults
from mealframe.sources.schemas import PLAN_SUBMISSIONS
from mealframe.sources.tables import path_exists
from mealframe.streaming.files import file_stream, run_available, state_on_disk

NEEDED = ["user_id", "age", "weight_kg", "height_cm"]
FIELDS = PLAN_SUBMISSIONS.fieldNames()


def rejection() -> Column:
    """Why a submission can't be planned: a missing profile or field, or a start date that is no date; else null."""
    date = F.col("start_date")
    written = date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & date.try_cast("date").isNotNull()
    missing = [F.when(F.col(f"user.{c}").isNull(), F.lit(f"no {c}")) for c in NEEDED]
    return F.coalesce(F.when(F.col("user").isNull(), F.lit("no user")), *missing,
                      F.when((date != "") & ~written, F.lit("bad start_date")))


def take_in_submissions(spark: SparkSession, path: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process the submissions that have come to `path` since the last call.

    The state holds the lowest valid submission of each client key and never expires, so
    a retry after any delay changes nothing, and a lower one that arrives late takes its
    place. Submissions without a key stand for themselves. Both outputs replace their own
    folder when a batch is replayed.
    """
    def write_to(name: str):
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        return write_batch

    rows = file_stream(spark, path, PLAN_SUBMISSIONS, max_files_per_trigger).withColumn("reason", rejection())
    unkeyed = F.when(F.col("client_key").isNull(), F.col("submission_id")).alias("unkeyed")
    first = rows.where("reason is null").groupBy("client_key", unkeyed).agg(F.min(F.struct(*FIELDS)).alias("first"))
    with state_on_disk(spark):
        run_available(first.writeStream.outputMode("update").foreachBatch(write_to("accepted")),
                      f"{out_dir}/_checkpoint_accepted")
    run_available(rows.where("reason is not null").writeStream.foreachBatch(write_to("quarantine")),
                  f"{out_dir}/_checkpoint_quarantine")


def accepted_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """The requests to plan, complete with defaults."""
    schema = f"client_key bigint, unkeyed bigint, first {PLAN_SUBMISSIONS.simpleString()}"
    path = f"{out_dir}/accepted"
    changes = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    first = changes.groupBy("client_key", "unkeyed").agg(F.min("first").alias("first")).select("first.*")
    day = F.coalesce(F.nullif("start_date", F.lit("")).cast("date"), F.to_date("received_at"))
    return with_profile_defaults(first.select(
        "submission_id", "client_key", F.col("received_at").alias("requested_at"),
        *[F.col(f"user.{c}").alias(c) for c in PROFILE_COLUMNS],
        F.coalesce("days", F.lit(DEFAULT_PLAN_DAYS)).alias("days"), day.alias("start_date")))


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The submissions that can't be planned, each with its reason."""
    return spark.read.parquet(f"{out_dir}/quarantine").select(*FIELDS, "reason")
