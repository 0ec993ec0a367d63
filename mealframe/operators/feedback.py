"""Feedback events and preference profiles.

Events are feedback rows deduplicated by feedback_id, keeping the earliest
logged copy; event order is (logged_at, feedback_id). A preference profile is
rebuilt from two tables of mergeable partials:

* per (user, category): rating sum, event count and the first event's order;
* per (user, food, would-eat-again flag): the first event's order.

Sums and counts add over new events only, and first-event orders take the
minimum over any copy, so partials from separate batches merge exactly and a
redelivered event never counts twice. All aggregations combine map-side, so a
hot shared account adds rows to few groups but no skew to any shuffle.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from mealframe.functions.columns import seeded_uniform
from mealframe.functions.rules import (
    DEFAULT_MEAL_TYPE, DEFAULT_PORTION_SATISFIED, DEFAULT_RATING, LIKE_THRESHOLD,
)

EVENT_COLUMNS = ["feedback_id", "user_id", "fdc_id", "food_category_id", "meal_type", "rating",
                 "would_eat_again", "portion_satisfied", "event_time", "logged_at"]
PROFILE_COLUMNS = ["user_id", "category_ratings", "liked_fdc_ids", "disliked_fdc_ids",
                   "total_feedback", "avg_rating"]


def with_feedback_defaults(df: DataFrame) -> DataFrame:
    """rating 3.0; would_eat_again from the defaulted rating; portion 1; meal 'lunch'."""
    rating = F.coalesce(F.col("rating"), F.lit(DEFAULT_RATING))
    return df.withColumns({
        "rating": rating,
        "would_eat_again": F.coalesce(
            F.col("would_eat_again"),
            F.when(rating >= F.lit(LIKE_THRESHOLD), F.lit(1)).otherwise(F.lit(0))).cast("int"),
        "portion_satisfied": F.coalesce(F.col("portion_satisfied"),
                                        F.lit(DEFAULT_PORTION_SATISFIED)).cast("int"),
        "meal_type": F.coalesce(F.col("meal_type"), F.lit(DEFAULT_MEAL_TYPE)),
    })


def distinct_events(feedback: DataFrame) -> DataFrame:
    """One row per feedback_id: its earliest-logged copy (equal times are copies)."""
    rest = [c for c in feedback.columns if c not in ("feedback_id", "logged_at")]
    first = F.min(F.struct("logged_at", *rest)).alias("_e")
    return (feedback.groupBy("feedback_id").agg(first)
            .select("feedback_id", *[F.col("_e." + c).alias(c) for c in rest],
                    F.col("_e.logged_at").alias("logged_at"))
            .select(*feedback.columns))


def events(feedback: DataFrame) -> DataFrame:
    """Distinct events with the feedback defaults applied."""
    return with_feedback_defaults(distinct_events(feedback))


def _seq() -> F.Column:
    return F.struct(F.col("logged_at").alias("logged_at"), F.col("feedback_id").alias("feedback_id"))


def category_partials(evts: DataFrame, counted: F.Column | None = None) -> DataFrame:
    """(user, category) rating sum and count of counted events, and first order."""
    counted = counted if counted is not None else F.lit(True)
    return (evts.groupBy("user_id", "food_category_id")
            .agg(F.sum(F.when(counted, F.col("rating"))).alias("rating_sum"),
                 F.count(F.when(counted, F.lit(1))).alias("rating_count"),
                 F.min(_seq()).alias("first_seq")))


def flag_partials(evts: DataFrame) -> DataFrame:
    """(user, food, flag) first order; null and 0 food ids are skipped."""
    return (evts.where(F.col("fdc_id").isNotNull() & (F.col("fdc_id") != 0)
                       & F.col("would_eat_again").isin(0, 1))
            .groupBy("user_id", "fdc_id", "would_eat_again")
            .agg(F.min(_seq()).alias("first_seq")))


def merge_category_partials(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("user_id", "food_category_id")
            .agg(F.sum("rating_sum").alias("rating_sum"),
                 F.sum("rating_count").cast("long").alias("rating_count"),
                 F.min("first_seq").alias("first_seq"))
            .where(F.col("rating_count") > 0))


def merge_flag_partials(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("user_id", "fdc_id", "would_eat_again")
            .agg(F.min("first_seq").alias("first_seq")))


def category_ratings(cat_parts: DataFrame) -> DataFrame:
    return cat_parts.select("user_id", "food_category_id", "rating_sum", "rating_count")


def liked_disliked(flag_parts: DataFrame) -> DataFrame:
    """Per user, liked and disliked food ids in first-seen order.

    A user's lists hold distinct foods, so their size is bounded by the
    catalogue, not by the user's event count.
    """
    item = F.struct("first_seq", "fdc_id")
    grouped = flag_parts.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("would_eat_again") == 1, item))).alias("_l"),
        F.sort_array(F.collect_list(F.when(F.col("would_eat_again") == 0, item))).alias("_d"))
    return grouped.select("user_id",
                          F.transform("_l", lambda x: x["fdc_id"]).alias("liked_fdc_ids"),
                          F.transform("_d", lambda x: x["fdc_id"]).alias("disliked_fdc_ids"))


def user_rating_stats(cat_parts: DataFrame) -> DataFrame:
    return (cat_parts.groupBy("user_id")
            .agg(F.sum("rating_count").cast("long").alias("total_feedback"),
                 (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating")))


def preferred_categories(cat_parts: DataFrame, top_n: int = 5) -> DataFrame:
    """Top categories per user by mean rating; ties go to the earlier first event."""
    from pyspark.sql import Window
    mean = F.col("rating_sum") / F.col("rating_count")
    w = Window.partitionBy("user_id").orderBy(mean.desc(), F.col("first_seq").asc())
    ranked = cat_parts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("user_id", F.col("rank").cast("int"), "food_category_id",
                         mean.alias("avg_rating"))


def profiles(cat_parts: DataFrame, flag_parts: DataFrame) -> DataFrame:
    """Preference profiles from merged partials, one row per user with events."""
    cats = cat_parts.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "food_category_id",
            F.struct(F.col("rating_sum").alias("sum"),
                     F.col("rating_count").cast("long").alias("count"))))).alias("category_ratings"),
        F.sum("rating_count").cast("long").alias("total_feedback"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"))
    lists = liked_disliked(flag_parts)
    empty = F.array().cast("array<bigint>")
    return (cats.join(lists, "user_id", "left")
            .select("user_id", "category_ratings",
                    F.coalesce("liked_fdc_ids", empty).alias("liked_fdc_ids"),
                    F.coalesce("disliked_fdc_ids", empty).alias("disliked_fdc_ids"),
                    "total_feedback", "avg_rating"))


def profiles_from_feedback(feedback: DataFrame) -> DataFrame:
    evts = events(feedback)
    return profiles(category_partials(evts), flag_partials(evts))


def sample_events(feedback: DataFrame, n: int = 200, seed: int = 0) -> DataFrame:
    """A seeded uniform sample of n distinct events (all when fewer).

    Each event gets a draw from its id and the seed; the n smallest draws win,
    ties by id. The choice depends on neither partitioning nor row order.
    """
    evts = distinct_events(feedback)
    draw = seeded_uniform(seed, F.col("feedback_id"), "sample")
    return (evts.withColumn("_u", draw).orderBy("_u", "feedback_id").limit(n)
            .select("feedback_id", "user_id", "fdc_id", "food_category_id", "meal_type", "rating",
                    "would_eat_again", "portion_satisfied", "logged_at"))


# --------------------------------------------------------------------------- JSON log lines

PARSED_TYPE = StructType([
    StructField("reason", StringType()), StructField("user_id", LongType()),
    StructField("fdc_id", LongType()), StructField("food_category_id", LongType()),
    StructField("meal_type", StringType()), StructField("rating", DoubleType()),
    StructField("would_eat_again", LongType()), StructField("portion_satisfied", LongType()),
    StructField("timestamp", StringType()),
])
_INT_FIELDS = ("user_id", "fdc_id", "food_category_id", "would_eat_again", "portion_satisfied")
_I64 = 2 ** 63


def _reject_constant(name):
    raise ValueError(name)


def _as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -_I64 <= v < _I64 else None
    if isinstance(v, float) and math.isfinite(v) and v.is_integer() and abs(v) < 2 ** 63:
        return int(v)
    return None


def _as_finite(v) -> float | None:
    """A JSON number as a finite double; None for other values and numbers beyond its range."""
    if not isinstance(v, (int, float)) or isinstance(v, bool):
        return None
    try:
        return float(v) if math.isfinite(v) else None
    except OverflowError:
        return None


def parse_log_line(line: str | None) -> dict | None:
    """Parse one trimmed log line into typed fields and a rejection reason.

    Returns None for blank lines. NaN, Infinity and single-quoted text are not
    JSON; a non-object is malformed; a line without user or category is invalid.
    """
    text = (line or "").strip()
    if not text:
        return None
    out = {"reason": None, **{k: None for k in _INT_FIELDS},
           "meal_type": None, "rating": None, "timestamp": None}
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        out["reason"] = "malformed"
        return out
    if not isinstance(obj, dict):
        out["reason"] = "malformed"
        return out
    for k in _INT_FIELDS:
        out[k] = _as_int(obj.get(k))
    out["rating"] = _as_finite(obj.get("rating"))
    m, ts = obj.get("meal_type"), obj.get("timestamp")
    out["meal_type"] = m if isinstance(m, str) else None
    out["timestamp"] = ts if isinstance(ts, str) else None
    if out["user_id"] is None or out["food_category_id"] is None:
        out["reason"] = "invalid: missing user_id or food_category_id"
    return out


@pandas_udf(PARSED_TYPE)
def _parse_lines(lines: pd.Series) -> pd.DataFrame:
    rows = [parse_log_line(x) for x in lines]
    blank = {"reason": "blank", **{k: None for k in _INT_FIELDS},
             "meal_type": None, "rating": None, "timestamp": None}
    frame = pd.DataFrame([r if r is not None else blank for r in rows])
    for k in _INT_FIELDS:
        frame[k] = frame[k].astype("Int64")
    return frame


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse (source_file, line_no, line) rows; blank lines are dropped.

    Returns every non-blank line with its typed fields and `reason`, which is
    null for valid events and says why a line was set aside otherwise.
    """
    parsed = (lines.where(F.col("line").rlike(r"\S"))
              .select("source_file", "line_no", _parse_lines(F.col("line")).alias("p")))
    int_range = F.col("p.food_category_id").between(-(2 ** 31), 2 ** 31 - 1)
    return parsed.select(
        "source_file", "line_no",
        F.col("p.user_id").alias("user_id"), F.col("p.fdc_id").alias("fdc_id"),
        F.when(int_range, F.col("p.food_category_id")).cast("int").alias("food_category_id"),
        F.col("p.meal_type").alias("meal_type"), F.col("p.rating").alias("rating"),
        *[F.when(F.col("p." + c).between(-(2 ** 31), 2 ** 31 - 1), F.col("p." + c))
          .cast("int").alias(c) for c in ("would_eat_again", "portion_satisfied")],
        F.col("p.timestamp").try_cast("timestamp_ntz").alias("timestamp"),
        F.when(F.col("p.reason").isNull() & ~int_range,
               F.lit("invalid: food_category_id out of range"))
        .otherwise(F.col("p.reason")).alias("reason"))


SCAN_COLUMNS = ["source_file", "line_no", "user_id", "fdc_id", "food_category_id", "meal_type",
                "rating", "would_eat_again", "portion_satisfied", "timestamp"]


def valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*SCAN_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
