"""Fixed schemas of the raw input tables. Readers select these columns by name,
so extra columns in the files are ignored and a missing column reads as null."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


FOOD = _schema(
    ("fdc_id", LongType()),
    ("data_type", StringType()),
    ("description", StringType()),
    ("food_category_id", IntegerType()),
    ("publication_date", DateType()),
)

FOOD_NUTRIENT = _schema(
    ("id", LongType()),
    ("fdc_id", LongType()),
    ("nutrient_id", IntegerType()),
    ("amount", DoubleType()),
    ("data_points", IntegerType()),
    ("derivation_id", IntegerType()),
    ("footnote", StringType()),
)

FOOD_PORTION = _schema(
    ("id", LongType()),
    ("fdc_id", LongType()),
    ("seq_num", IntegerType()),
    ("amount", DoubleType()),
    ("measure_unit_id", IntegerType()),
    ("portion_description", StringType()),
    ("modifier", StringType()),
    ("gram_weight", DoubleType()),
)

FOOD_CATEGORY = _schema(
    ("id", IntegerType()),
    ("code", StringType()),
    ("description", StringType()),
)

NUTRIENT = _schema(
    ("id", IntegerType()),
    ("name", StringType()),
    ("unit_name", StringType()),
    ("nutrient_nbr", StringType()),
    ("rank", DoubleType()),
)

PROFILE_FIELDS: list[tuple[str, object]] = [
    ("user_id", LongType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("weight_kg", DoubleType()),
    ("height_cm", DoubleType()),
    ("gender", StringType()),
    ("activity_level", StringType()),
    ("dietary_goal", StringType()),
    ("diet_type", StringType()),
    ("food_allergy", StringType()),
    ("meals_per_day", IntegerType()),
    ("snacks_per_day", IntegerType()),
]
PROFILE = _schema(*PROFILE_FIELDS)

REGISTRATIONS = _schema(
    ("registration_id", LongType()),
    ("user_id", LongType()),
    ("registered_at", TimestampNTZType()),
    *PROFILE_FIELDS[1:],
)

PLAN_REQUESTS = StructType([
    StructField("request_id", LongType(), True),
    StructField("requested_at", TimestampNTZType(), True),
    StructField("user", PROFILE, True),
    StructField("days", IntegerType(), True),
    StructField("start_date", DateType(), True),
])

PLAN_SUBMISSIONS = StructType([
    StructField("submission_id", LongType(), True),
    StructField("client_key", LongType(), True),
    StructField("received_at", TimestampNTZType(), True),
    StructField("user", PROFILE, True),
    StructField("days", IntegerType(), True),
    StructField("start_date", StringType(), True),
])

FEEDBACK = _schema(
    ("feedback_id", LongType()),
    ("user_id", LongType()),
    ("fdc_id", LongType()),
    ("food_category_id", IntegerType()),
    ("meal_type", StringType()),
    ("rating", DoubleType()),
    ("would_eat_again", IntegerType()),
    ("portion_satisfied", IntegerType()),
    ("event_time", TimestampNTZType()),
    ("logged_at", TimestampNTZType()),
)

FEEDBACK_LOG_LINES = _schema(
    ("source_file", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

TABLES: dict[str, StructType] = {
    "food": FOOD,
    "food_nutrient": FOOD_NUTRIENT,
    "food_portion": FOOD_PORTION,
    "food_category": FOOD_CATEGORY,
    "nutrient": NUTRIENT,
    "registrations": REGISTRATIONS,
    "plan_requests": PLAN_REQUESTS,
    "plan_submissions": PLAN_SUBMISSIONS,
    "feedback": FEEDBACK,
    "feedback_jsonl": FEEDBACK_LOG_LINES,
}
