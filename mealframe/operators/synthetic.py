"""Seeded synthetic users and ratings for model training.

Every draw is a pure function of (seed, row id, field), computed with built-in
hash and math expressions over `spark.range`, so any scale can be generated in
parallel and the rows do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.functions.columns import (
    round_half_even, seeded_choice, seeded_int, seeded_normal, seeded_uniform,
)
from mealframe.functions.rules import (
    ACTIVITY_LEVELS, DIETARY_GOALS, GENDERS, KNOWN_ALLERGIES, KNOWN_DIETS, MEAL_TYPES,
    N_CATEGORIES,
)
from mealframe.operators.targets import with_goal_targets

# Goal-dependent rating lifts: (goal, categories, lift).
RATING_LIFTS = [("muscle_gain", [5, 10, 13, 15], 0.5), ("weight_loss", [9, 11], 0.4)]


def synthetic_users(spark: SparkSession, n: int = 5000, seed: int = 42) -> DataFrame:
    ids = spark.range(1, n + 1).withColumnRenamed("id", "user_id")
    k = F.col("user_id")

    def uniform(field, lo, hi, digits):
        return round_half_even(F.lit(lo) + seeded_uniform(seed, k, field) * F.lit(hi - lo), digits)

    users = ids.select(
        "user_id",
        seeded_int(seed, k, "age", 18, 74).alias("age"),
        uniform("weight_kg", 50.0, 120.0, 1).alias("weight_kg"),
        uniform("height_cm", 155.0, 200.0, 1).alias("height_cm"),
        seeded_choice(seed, k, "gender", GENDERS).alias("gender"),
        seeded_choice(seed, k, "activity_level", ACTIVITY_LEVELS).alias("activity_level"),
        seeded_choice(seed, k, "dietary_goal", DIETARY_GOALS).alias("dietary_goal"),
        seeded_choice(seed, k, "diet_type", KNOWN_DIETS).alias("diet_type"),
        seeded_choice(seed, k, "food_allergy", KNOWN_ALLERGIES).alias("food_allergy"),
        seeded_int(seed, k, "meals_per_day", 2, 5).alias("meals_per_day"),
        seeded_int(seed, k, "snacks_per_day", 0, 2).alias("snacks_per_day"),
        uniform("meal_satisfaction_score", 2.5, 5.0, 2).alias("meal_satisfaction_score"),
        (seeded_uniform(seed, k, "quick") < 0.5).cast("int").alias("prefers_quick_meals"),
        (seeded_uniform(seed, k, "budget") < 0.6).cast("int").alias("prefers_budget_meals"),
    )
    out = with_goal_targets(users)
    return out.select("user_id", "age", "weight_kg", "height_cm", "gender", "activity_level",
                      "dietary_goal", "diet_type", "food_allergy", "meals_per_day",
                      "snacks_per_day", "bmr", "tdee", "target_kcal", "target_protein_g",
                      "target_fat_g", "target_carbs_g", "meal_satisfaction_score",
                      "prefers_quick_meals", "prefers_budget_meals")


def synthetic_feedback(profiles: DataFrame, n: int = 20000, seed: int = 7) -> DataFrame:
    """Ratings for users drawn uniformly from `profiles` (user_id, dietary_goal).

    Users are numbered by a distributed rank so a draw picks one by position
    with an equi-join rather than a collected list.
    """
    from mealframe.operators.models import distributed_rank
    spark = profiles.sparkSession
    numbered = distributed_rank(profiles.select("user_id", "dietary_goal"), ["user_id"])
    n_users = profiles.count()
    ids = spark.range(1, n + 1).withColumnRenamed("id", "feedback_id")
    k = F.col("feedback_id")
    draws = ids.select(
        "feedback_id",
        F.floor(seeded_uniform(seed, k, "user") * F.lit(n_users)).cast("long").alias("_rank"),
        seeded_int(seed, k, "category", 1, N_CATEGORIES).alias("food_category_id"),
        seeded_choice(seed, k, "meal_type", MEAL_TYPES).alias("meal_type"),
        (F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
         + F.make_dt_interval(seeded_int(seed, k, "day", 0, 729))).alias("timestamp"),
        (F.lit(3.5) + F.lit(0.8) * seeded_normal(seed, k, "rating")).alias("_base"),
        (seeded_uniform(seed, k, "portion") < 0.7).cast("int").alias("portion_satisfied"),
    )
    joined = draws.join(numbered, "_rank")
    lift = F.lit(0.0)
    for goal, cats, amount in RATING_LIFTS:
        lift = lift + F.when((F.col("dietary_goal") == goal)
                             & F.col("food_category_id").isin(cats), F.lit(amount)).otherwise(0.0)
    raw = F.least(F.greatest(F.col("_base") + lift, F.lit(1.0)), F.lit(5.0))
    return joined.select(
        "feedback_id", "user_id", "food_category_id", "meal_type",
        round_half_even(raw, 2).alias("rating"),
        (raw >= 3.5).cast("int").alias("would_eat_again"),
        "portion_satisfied", "timestamp")
