"""Feedback jobs: log parsing and ingestion, event deduplication, preference
profiles in batch and streaming form, sampling and health counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.operators import feedback as fb
from mealframe.operators.targets import PROFILE_COLUMNS, current_users
from mealframe.plans.catalogue import catalogue
from mealframe.sources.tables import job_dir, new_run_id, read_table
from mealframe.streaming import feedback as streams
from mealframe.streaming.profiles import ProfileStore


def _feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feedback")


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feedback_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feedback row with missing optional fields defaulted."""
    return fb.with_feedback_defaults(_feedback(spark, data_dir)).select(*fb.EVENT_COLUMNS)


def feedback_since(spark: SparkSession, data_dir: str, since: str = "2025-07-01 00:00:00",
                   ) -> DataFrame:
    """Rows logged at or after `since`, as stored (a pushed-down scan filter)."""
    bound = F.lit(since).cast("timestamp_ntz")
    return _feedback(spark, data_dir).where(F.col("logged_at") >= bound)


def _partials(spark: SparkSession, data_dir: str):
    evts = fb.events(_feedback(spark, data_dir))
    return fb.category_partials(evts), fb.flag_partials(evts)


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.category_ratings(_partials(spark, data_dir)[0])


def liked_disliked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked and disliked foods per user with events, lists possibly empty."""
    cats, flags = _partials(spark, data_dir)
    users = cats.select("user_id").distinct()
    empty = F.array().cast("array<bigint>")
    return (users.join(fb.liked_disliked(flags), "user_id", "left")
            .select("user_id", F.coalesce("liked_fdc_ids", empty).alias("liked_fdc_ids"),
                    F.coalesce("disliked_fdc_ids", empty).alias("disliked_fdc_ids")))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fb.user_rating_stats(_partials(spark, data_dir)[0])


def preferred_categories(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    return fb.preferred_categories(_partials(spark, data_dir)[0], top_n)


def profile_merge(spark: SparkSession, data_dir: str, cut: str = "2025-01-01",
                  store_dir: str | None = None) -> DataFrame:
    """Snapshot the profiles of events logged before `cut`, then merge the rest.

    The new batch holds every row logged at or after the cut, redeliveries of
    older events included; each event still counts once.
    """
    store = ProfileStore(spark, store_dir or job_dir(spark, "profiles", new_run_id()))
    rows = _feedback(spark, data_dir)
    bound = F.lit(cut).cast("timestamp_ntz")
    store.merge(rows.where(F.col("logged_at") < bound), 0)
    store.merge(rows.where(F.col("logged_at") >= bound), 1)
    return store.profiles()


def profile_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                   ) -> DataFrame:
    """Profiles kept current by streaming the feedback table through the merge."""
    store_dir = store_dir or job_dir(spark, "profile_stream", new_run_id())
    store = streams.profile_stream(spark, _table_path(data_dir, "feedback"), store_dir)
    return store.profiles()


def feedback_event_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         ) -> DataFrame:
    """One row per feedback_id, the earliest-logged copy, kept by a stream."""
    out_dir = out_dir or job_dir(spark, "feedback_dedup", new_run_id())
    streams.dedup_feedback_stream(spark, _table_path(data_dir, "feedback"), out_dir)
    return streams.read_deduplicated(spark, out_dir)


def feedback_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed events of the valid log lines; rejected lines go to a quarantine."""
    out_dir = out_dir or job_dir(spark, "feedback_scan", new_run_id())
    parsed = fb.parse_log(read_table(spark, data_dir, "feedback_jsonl"))
    fb.rejected_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return fb.valid_events(parsed)


def feedback_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    ) -> DataFrame:
    """Stream the log into the event table with defaults and a quarantine."""
    out_dir = out_dir or job_dir(spark, "feedback_ingest", new_run_id())
    streams.ingest_feedback_log(spark, _table_path(data_dir, "feedback_jsonl"), out_dir)
    return streams.read_ingested(spark, out_dir)


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue foods and non-blank log lines, malformed ones included."""
    foods = catalogue(spark, data_dir).agg(F.count(F.lit(1)).alias("catalogue_foods"))
    lines = (read_table(spark, data_dir, "feedback_jsonl").where(F.col("line").rlike(r"\S"))
             .agg(F.count(F.lit(1)).alias("feedback_records")))
    return foods.crossJoin(lines)


def feedback_sample(spark: SparkSession, data_dir: str, seed: int = 7, n: int = 200,
                    ) -> DataFrame:
    """A seeded sample of n historical events to seed a new log."""
    return fb.sample_events(_feedback(spark, data_dir), n, seed)


def user_with_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered user's profile beside their preference profile."""
    users = current_users(read_table(spark, data_dir, "registrations"))
    prof = fb.profiles_from_feedback(_feedback(spark, data_dir))
    empty = F.array().cast("array<bigint>")
    return (users.join(prof, "user_id", "left")
            .select(*PROFILE_COLUMNS,
                    F.coalesce("total_feedback", F.lit(0)).cast("long").alias("total_feedback"),
                    F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
                    F.coalesce("liked_fdc_ids", empty).alias("liked_fdc_ids"),
                    F.coalesce("disliked_fdc_ids", empty).alias("disliked_fdc_ids"),
                    F.coalesce("category_ratings", F.create_map().cast(
                        "map<int,struct<sum:double,count:bigint>>")).alias("category_ratings")))


def plans_with_disliked_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each plan's foods its user liked or disliked."""
    from mealframe.plans.planner import PlanningRun
    run = PlanningRun.from_tables(spark, data_dir)
    has_events = _feedback(spark, data_dir).select("user_id").distinct()
    requests = run.requests.select("request_id", "user_id").join(has_events, "user_id",
                                                                  "left_semi")
    planned = run.daily_plan.select("request_id", "fdc_id").distinct()
    flags = fb.flag_partials(fb.events(_feedback(spark, data_dir)))
    marks = flags.groupBy("user_id", "fdc_id").agg(
        F.max((F.col("would_eat_again") == 1).cast("int")).alias("_liked"),
        F.max((F.col("would_eat_again") == 0).cast("int")).alias("_disliked"))
    joined = (requests.join(planned, "request_id", "left")
              .join(marks, ["user_id", "fdc_id"], "left"))
    return (joined.groupBy("request_id", "user_id")
            .agg(F.count("fdc_id").alias("planned_foods"),
                 F.coalesce(F.sum("_liked"), F.lit(0)).cast("long").alias("liked_planned"),
                 F.coalesce(F.sum("_disliked"), F.lit(0)).cast("long").alias("disliked_planned")))


# Check SQL for DuckDB for the feedback queries.
FEEDBACK_SINCE_SQL = (
    "SELECT * FROM feedback WHERE logged_at >= TIMESTAMP '2025-07-01 00:00:00'")
FEEDBACK_DEFAULTS_SQL = """
SELECT feedback_id, user_id, fdc_id, food_category_id, coalesce(meal_type, 'lunch') AS meal_type,
  coalesce(rating, 3.0) AS rating,
  coalesce(would_eat_again, CASE WHEN coalesce(rating, 3.0) >= 3.5 THEN 1 ELSE 0 END)
    AS would_eat_again,
  coalesce(portion_satisfied, 1) AS portion_satisfied, event_time, logged_at
FROM feedback
"""
_EVENTS_SQL = """
WITH events AS (
  SELECT feedback_id, e.user_id AS user_id, e.food_category_id AS food_category_id,
    coalesce(e.rating, 3.0) AS rating
  FROM (SELECT feedback_id, arg_min(struct_pack(user_id, food_category_id, rating), logged_at) AS e
        FROM feedback GROUP BY feedback_id))
"""
USER_RATING_STATS_SQL = _EVENTS_SQL + (
    "SELECT user_id, count(*) AS total_feedback, avg(rating) AS avg_rating "
    "FROM events GROUP BY user_id")
CATEGORY_RATINGS_SQL = _EVENTS_SQL + (
    "SELECT user_id, food_category_id, sum(rating) AS rating_sum, count(*) AS rating_count "
    "FROM events GROUP BY user_id, food_category_id")
_ORDERED_EVENTS_SQL = """
WITH ev AS (
  SELECT feedback_id, e.user_id AS user_id, e.fdc_id AS fdc_id,
    e.food_category_id AS food_category_id, coalesce(e.rating, 3.0) AS rating,
    coalesce(e.would_eat_again, CASE WHEN coalesce(e.rating, 3.0) >= 3.5 THEN 1 ELSE 0 END)
      AS wea,
    e.logged_at AS logged_at
  FROM (SELECT feedback_id,
          arg_min(struct_pack(user_id, fdc_id, food_category_id, rating, would_eat_again,
                              logged_at), logged_at) AS e
        FROM feedback GROUP BY feedback_id))
"""
LIKED_DISLIKED_SQL = _ORDERED_EVENTS_SQL + """,
firsts AS (
  SELECT user_id, fdc_id, wea, min(struct_pack(logged_at, feedback_id)) AS s
  FROM ev WHERE fdc_id IS NOT NULL AND fdc_id <> 0 GROUP BY user_id, fdc_id, wea),
lists AS (
  SELECT user_id,
    list(fdc_id ORDER BY s) FILTER (WHERE wea = 1) AS liked,
    list(fdc_id ORDER BY s) FILTER (WHERE wea = 0) AS disliked
  FROM firsts GROUP BY user_id)
SELECT u.user_id, coalesce(l.liked, []::BIGINT[]) AS liked_fdc_ids,
  coalesce(l.disliked, []::BIGINT[]) AS disliked_fdc_ids
FROM (SELECT DISTINCT user_id FROM ev) u LEFT JOIN lists l ON l.user_id = u.user_id
"""
PREFERRED_CATEGORIES_SQL = _ORDERED_EVENTS_SQL + """,
cats AS (
  SELECT user_id, food_category_id, sum(rating) / count(*) AS avg_rating,
    min(struct_pack(logged_at, feedback_id)) AS f
  FROM ev GROUP BY user_id, food_category_id),
ranked AS (
  SELECT user_id, food_category_id, avg_rating,
    row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, f) AS rank
  FROM cats)
SELECT user_id, CAST(rank AS INTEGER) AS rank, food_category_id, avg_rating
FROM ranked WHERE rank <= 5
"""
# The draw is the first 8 hex digits of md5('seed:feedback_id:sample'), as in the job.
FEEDBACK_SAMPLE_SQL = """
WITH ev AS (
  SELECT feedback_id, arg_min(struct_pack(user_id, fdc_id, food_category_id, meal_type, rating,
           would_eat_again, portion_satisfied, logged_at), logged_at) AS e
  FROM feedback GROUP BY feedback_id),
drawn AS (
  SELECT *, (CAST(('0x' || substr(md5('7:' || CAST(feedback_id AS VARCHAR) || ':sample'), 1, 8))
                  AS BIGINT) + 0.5) / 4294967296.0 AS u
  FROM ev)
SELECT feedback_id, e.user_id AS user_id, e.fdc_id AS fdc_id,
  e.food_category_id AS food_category_id, e.meal_type AS meal_type, e.rating AS rating,
  e.would_eat_again AS would_eat_again, e.portion_satisfied AS portion_satisfied,
  e.logged_at AS logged_at
FROM drawn ORDER BY u, feedback_id LIMIT 200
"""
