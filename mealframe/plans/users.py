"""User jobs: current profiles, targets and seeded synthetic training data."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from mealframe.operators import synthetic as syn
from mealframe.operators.targets import (
    TARGET_COLUMNS, current_users, latest_registrations, upsert_users, with_formula_targets,
    with_goal_targets,
)
from mealframe.sources.tables import complete_versions, job_dir, read_table, write_version


def _registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations")


def user_upsert(spark: SparkSession, data_dir: str, users_dir: str | None = None) -> DataFrame:
    """Merge registrations into the stored users table; the newer registration wins.

    Every merge writes a complete new version beside the earlier ones, so a
    failure leaves the last version in force. By default each data folder has a
    users table of its own. Returns the users of these registrations.
    """
    own = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    users_dir = users_dir or job_dir(spark, "users", own)
    saved = complete_versions(spark, users_dir)
    existing = spark.read.parquet(saved[-1]) if saved else None
    registrations = _registrations(spark, data_dir)
    return write_version(upsert_users(existing, registrations), users_dir).drop("registration_id").join(
        registrations.select("user_id").distinct(), "user_id", "left_semi")


def formula_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-formula targets of each user's current profile."""
    users = with_formula_targets(latest_registrations(_registrations(spark, data_dir)))
    return users.select("user_id", *TARGET_COLUMNS)


def goal_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-label targets: rounded BMR and TDEE, goal protein rates."""
    users = with_goal_targets(latest_registrations(_registrations(spark, data_dir)))
    return users.select("user_id", "bmr", "tdee", *TARGET_COLUMNS)


def synthetic_users(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42,
                    ) -> DataFrame:
    """Seeded stand-in users with the registrations' profile columns and goal targets."""
    return syn.synthetic_users(spark, n, seed)


def synthetic_feedback(spark: SparkSession, data_dir: str, n: int = 20000, seed: int = 7,
                       ) -> DataFrame:
    """Seeded ratings for the registered users, with goal-dependent lifts."""
    users = current_users(_registrations(spark, data_dir)).select("user_id", "dietary_goal")
    return syn.synthetic_feedback(users, n, seed)



# Check SQL for DuckDB: serving-formula targets of each user's latest registration.
FORMULA_TARGETS_SQL = """
WITH latest AS (
  SELECT user_id, arg_max(struct_pack(age, weight_kg, height_cm,
           gender := coalesce(gender, 'male'),
           activity_level := coalesce(activity_level, 'moderate'),
           dietary_goal := coalesce(dietary_goal, 'maintenance')),
         struct_pack(registered_at, registration_id)) AS p
  FROM registrations GROUP BY user_id),
base AS (
  SELECT user_id, p.weight_kg AS w,
    (10.0 * p.weight_kg + 6.25 * p.height_cm - 5.0 * p.age
       + CASE WHEN p.gender = 'male' THEN 5.0 ELSE -161.0 END)
    * CASE p.activity_level WHEN 'sedentary' THEN 1.2 WHEN 'light' THEN 1.375
        WHEN 'moderate' THEN 1.55 WHEN 'active' THEN 1.725 WHEN 'very_active' THEN 1.9
        ELSE 1.55 END AS tdee,
    CASE p.dietary_goal WHEN 'weight_loss' THEN 0.80 WHEN 'muscle_gain' THEN 1.10
        WHEN 'heart_health' THEN 0.95 WHEN 'diabetic_control' THEN 0.90 ELSE 1.00 END::DOUBLE AS g
  FROM latest),
k AS (
  SELECT user_id, round_even(tdee * g, 0) AS target_kcal, round_even(1.6 * w, 0) AS target_protein_g
  FROM base),
f AS (
  SELECT *, round_even(target_kcal * 0.25 / 9.0 * 10, 0) / 10 AS target_fat_g FROM k)
SELECT user_id, target_kcal, target_protein_g, target_fat_g,
  greatest(round_even((target_kcal - 4.0 * target_protein_g - 9.0 * target_fat_g) / 4.0 * 10, 0) / 10,
           20.0) AS target_carbs_g
FROM f
"""


# Check SQL for DuckDB: goal-formula targets with rounded BMR and TDEE.
GOAL_TARGETS_SQL = """
WITH latest AS (
  SELECT user_id, arg_max(struct_pack(age, weight_kg, height_cm,
           gender := coalesce(gender, 'male'),
           activity_level := coalesce(activity_level, 'moderate'),
           dietary_goal := coalesce(dietary_goal, 'maintenance')),
         struct_pack(registered_at, registration_id)) AS p
  FROM registrations GROUP BY user_id),
b AS (
  SELECT user_id, p.weight_kg AS w, p.activity_level AS a, p.dietary_goal AS goal,
    round_even((10.0 * p.weight_kg + 6.25 * p.height_cm - 5.0 * p.age
       + CASE WHEN p.gender = 'male' THEN 5.0 ELSE -161.0 END) * 10, 0) / 10 AS bmr
  FROM latest),
t AS (
  SELECT *, round_even(bmr * CASE a WHEN 'sedentary' THEN 1.2 WHEN 'light' THEN 1.375
        WHEN 'moderate' THEN 1.55 WHEN 'active' THEN 1.725 WHEN 'very_active' THEN 1.9
        ELSE 1.55 END * 10, 0) / 10 AS tdee
  FROM b),
k AS (
  SELECT user_id, bmr, tdee,
    round_even(tdee * CASE goal WHEN 'weight_loss' THEN 0.80 WHEN 'muscle_gain' THEN 1.10
        WHEN 'heart_health' THEN 0.95 WHEN 'diabetic_control' THEN 0.90 ELSE 1.00 END::DOUBLE, 0)
      AS target_kcal,
    round_even(w * CASE goal WHEN 'weight_loss' THEN 1.6 WHEN 'muscle_gain' THEN 2.0
        WHEN 'heart_health' THEN 1.2 WHEN 'diabetic_control' THEN 1.4 ELSE 1.2 END::DOUBLE, 0)
      AS target_protein_g
  FROM t),
f AS (SELECT *, round_even(target_kcal * 0.25 / 9.0 * 10, 0) / 10 AS target_fat_g FROM k)
SELECT user_id, bmr, tdee, target_kcal, target_protein_g, target_fat_g,
  greatest(round_even((target_kcal - 4.0 * target_protein_g - 9.0 * target_fat_g) / 4.0 * 10, 0) / 10,
           20.0) AS target_carbs_g
FROM f
"""
