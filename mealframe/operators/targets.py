"""User profiles and daily calorie and macronutrient targets.

Registrations are an append-only log; the current profile of a user is their
latest row. Targets come from two closed-form formulas: the serving formula used
for planning and the goal formula used as training labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealframe.functions.columns import lookup, round_half_even
from mealframe.functions.rules import (
    ACTIVITY_FACTORS, DEFAULT_ACTIVITY_FACTOR, DEFAULT_GOAL_FACTOR, DEFAULT_PROTEIN_RATE,
    GOAL_FACTORS, GOAL_PROTEIN_RATES, PROFILE_DEFAULTS, SERVING_PROTEIN_RATE,
)

PROFILE_COLUMNS = [
    "user_id", "name", "age", "weight_kg", "height_cm", "gender", "activity_level",
    "dietary_goal", "diet_type", "food_allergy", "meals_per_day", "snacks_per_day",
]
TARGET_COLUMNS = ["target_kcal", "target_protein_g", "target_fat_g", "target_carbs_g"]


def with_profile_defaults(df: DataFrame) -> DataFrame:
    """Fill null optional profile fields with the planner's defaults.

    Non-null values are kept exactly as stored, including odd case, padding and
    unknown values, which later fall back to default factors and rules.
    """
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in PROFILE_DEFAULTS.items()})


def latest_registrations(registrations: DataFrame) -> DataFrame:
    """The latest registration per user (latest time, then highest id), defaulted.

    A single aggregation of `max(struct(registered_at, registration_id, ...))`
    per user: it combines map-side, so a user with very many registrations adds
    no skew, and no window has to buffer a user's rows.
    """
    fields = [c for c in PROFILE_COLUMNS if c != "user_id"]
    latest = F.max(F.struct("registered_at", "registration_id", *fields)).alias("r")
    picked = (registrations.groupBy("user_id").agg(latest)
              .select("user_id", *[F.col("r." + c).alias(c) for c in fields],
                      F.col("r.registered_at").alias("registered_at"),
                      F.col("r.registration_id").alias("registration_id")))
    return with_profile_defaults(picked)


def mifflin_bmr(df_weight: Column, height: Column, age: Column, gender: Column) -> Column:
    """Resting energy: 10 kg + 6.25 cm - 5 years + 5 (male) or - 161."""
    sex = F.when(gender == F.lit("male"), F.lit(5.0)).otherwise(F.lit(-161.0))
    return F.lit(10.0) * df_weight + F.lit(6.25) * height - F.lit(5.0) * age + sex


def _fat_and_carbs(kcal: Column, protein: Column) -> dict[str, Column]:
    fat = round_half_even(kcal * F.lit(0.25) / F.lit(9.0), 1)
    carbs = F.greatest(
        round_half_even((kcal - F.lit(4.0) * protein - F.lit(9.0) * fat) / F.lit(4.0), 1),
        F.lit(20.0))
    return {"target_fat_g": fat, "target_carbs_g": carbs}


def with_formula_targets(profiles: DataFrame) -> DataFrame:
    """Add the serving-formula targets (protein 1.6 g per kg)."""
    bmr = mifflin_bmr(F.col("weight_kg"), F.col("height_cm"), F.col("age"), F.col("gender"))
    tdee = bmr * lookup("activity_level", ACTIVITY_FACTORS, DEFAULT_ACTIVITY_FACTOR)
    kcal = round_half_even(tdee * lookup("dietary_goal", GOAL_FACTORS, DEFAULT_GOAL_FACTOR))
    protein = round_half_even(F.lit(SERVING_PROTEIN_RATE) * F.col("weight_kg"))
    out = profiles.withColumns({"target_kcal": kcal, "target_protein_g": protein})
    fc = _fat_and_carbs(F.col("target_kcal"), F.col("target_protein_g"))
    return out.withColumns(fc)


def with_goal_targets(profiles: DataFrame) -> DataFrame:
    """Add the training-label targets: rounded BMR and TDEE, goal protein rates."""
    bmr = round_half_even(
        mifflin_bmr(F.col("weight_kg"), F.col("height_cm"), F.col("age"), F.col("gender")), 1)
    out = profiles.withColumn("bmr", bmr)
    out = out.withColumn("tdee", round_half_even(
        F.col("bmr") * lookup("activity_level", ACTIVITY_FACTORS, DEFAULT_ACTIVITY_FACTOR), 1))
    kcal = round_half_even(F.col("tdee") * lookup("dietary_goal", GOAL_FACTORS, DEFAULT_GOAL_FACTOR))
    protein = round_half_even(
        F.col("weight_kg") * lookup("dietary_goal", GOAL_PROTEIN_RATES, DEFAULT_PROTEIN_RATE))
    out = out.withColumns({"target_kcal": kcal, "target_protein_g": protein})
    return out.withColumns(_fat_and_carbs(F.col("target_kcal"), F.col("target_protein_g")))


def current_users(registrations: DataFrame) -> DataFrame:
    """One current profile per user with serving-formula targets."""
    users = with_formula_targets(latest_registrations(registrations))
    return users.select(*PROFILE_COLUMNS, "registered_at", *TARGET_COLUMNS)


def upsert_users(existing: DataFrame | None, registrations: DataFrame) -> DataFrame:
    """Merge new registrations into a stored users table keyed by user_id.

    The stored table and the new rows are combined and the newest registration
    per user wins, so re-running with the same input gives the same table.
    """
    users = with_formula_targets(latest_registrations(registrations))
    fresh = users.select(*PROFILE_COLUMNS, "registered_at", *TARGET_COLUMNS, "registration_id")
    if existing is None:
        return fresh
    both = existing.select(*fresh.columns).unionByName(fresh)
    fields = [c for c in fresh.columns if c not in ("user_id", "registered_at", "registration_id")]
    pick = F.max(F.struct("registered_at", "registration_id", *fields)).alias("r")
    return both.groupBy("user_id").agg(pick).select("user_id", "r.*").select(*fresh.columns)
