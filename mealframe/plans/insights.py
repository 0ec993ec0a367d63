"""Reports for those who run the service: what users like together, how ratings
move, what shops must stock, which plans to redo and whether raw data is sound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealframe.operators import catalogue as cat
from mealframe.operators import feedback as fb
from mealframe.operators import planner as pl
from mealframe.operators.liked_together import liked_together as similar_by_users
from mealframe.operators.swaps import food_swaps
from mealframe.operators.targets import current_users
from mealframe.plans.catalogue import catalogue
from mealframe.plans.feedback import feedback_event_dedup
from mealframe.plans.planner import _run, weekly_rows
from mealframe.sources.tables import job_dir, new_run_id, read_table


def liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each liked food, the ten foods most strongly liked by the same users."""
    flags = fb.flag_partials(fb.events(read_table(spark, data_dir, "feedback")))
    return similar_by_users(flags.where("would_eat_again = 1").select("user_id", "fdc_id"))


def food_recommendations(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """For each registered user, the foods new to them that people with the same taste like most.

    A food scores by its similarity to all foods that the user likes. Foods that the user
    has judged before, or that their diet or allergy excludes, leave before the ranking.
    """
    flags = fb.flag_partials(fb.events(read_table(spark, data_dir, "feedback")))
    similar = similar_by_users(flags.where("would_eat_again = 1").select("user_id", "fdc_id"))
    users = pl.with_plan_key(current_users(read_table(spark, data_dir, "registrations"))).select("user_id", *pl.RULE)
    foods = catalogue(spark, data_dir).select("fdc_id", "food_category_id")
    eligible = (pl.diet_allows(F.col("diet_rule"), F.col("food_category_id"))
                & pl.allergy_allows(F.col("allergy_rule"), F.col("food_category_id")))
    scores = (flags.where("would_eat_again = 1").join(users, "user_id", "left_semi").select("user_id", "fdc_id")
              .join(similar.select("fdc_id", "similar_fdc_id", "similarity"), "fdc_id")
              .groupBy("user_id", F.col("similar_fdc_id").alias("fdc_id")).agg(F.sum("similarity").alias("score")))
    allowed = (scores.join(flags.select("user_id", "fdc_id"), ["user_id", "fdc_id"], "left_anti")
               .join(users, "user_id").join(foods, "fdc_id").where(eligible))
    best = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), "fdc_id")
    return allowed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n).select(
        "user_id", "rank", "fdc_id", "score")


def disliked_food_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each planned food its user would not eat again, what keeps the meal closest to its targets."""
    run = _run(spark, data_dir)
    flags = fb.flag_partials(fb.events(read_table(spark, data_dir, "feedback")))
    disliked = fb.liked_disliked(flags.where("would_eat_again = 0"))
    return food_swaps(run.requests, run.day_choice, run.profile_slots, run.catalogue, disliked)


def _week(day: Column) -> Column:
    """The Monday on or before a day."""
    return F.date_trunc("week", day).cast("date")


def weekly_ratings(events: DataFrame) -> DataFrame:
    """Events, mean rating and share of would-eat-again answers per week and food category."""
    week = _week(F.coalesce("event_time", "logged_at")).alias("week_start")
    return events.groupBy(week, "food_category_id").agg(
        F.count("*").alias("events"), F.avg("rating").alias("avg_rating"),
        F.avg("would_eat_again").alias("eat_again_share"))


def category_rating_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly ratings per food category over streamed feedback.

    The stream keeps the earliest copy of each event in its state, so an earlier copy that
    arrives late moves its event to the right week, and redeliveries count once across restarts.
    """
    return weekly_ratings(feedback_event_dedup(spark, data_dir, out_dir))


def weekly_food_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grams of each food that all users' plans need per calendar week.

    Where plans of a user overlap, the newest one with food on a date counts for that date.
    """
    run = _run(spark, data_dir)
    rows = weekly_rows(run).select("request_id", "user_id", "date", "fdc_id", "serving_g").join(
        run.requests.select("request_id", "requested_at"), "request_id")
    newest = rows.groupBy("user_id", "date").agg(F.max(F.struct("requested_at", "request_id")).alias("last")).select(
        F.col("user_id").alias("of_user"), F.col("date").alias("on"), F.col("last.request_id").alias("newest"))
    counted = rows.join(newest, F.col("user_id").eqNullSafe(F.col("of_user")) & (F.col("date") == F.col("on"))
                        & (F.col("request_id") == F.col("newest")))
    return counted.groupBy(_week(F.col("date")).alias("week_start"), "fdc_id").agg(
        F.countDistinct("user_id").alias("users"), F.count("*").alias("servings"),
        F.sum("serving_g").alias("total_grams"))


def unsafe_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foods in users' latest plans that their registered diet or allergy excludes.

    The registered profile can differ from the one sent with the request. Case and
    surrounding white space are ignored here, so that ' Nut' still warns.
    """
    run = _run(spark, data_dir)
    plain = lambda name: F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
    users = current_users(read_table(spark, data_dir, "registrations")).select(
        "user_id", plain("diet_type").alias("diet"), plain("food_allergy").alias("allergy"))
    latest = run.requests.groupBy("user_id").agg(
        F.max(F.struct("requested_at", "request_id", "n_days")).alias("last")).where("last.n_days > 0").select(
        "user_id", F.col("last.request_id").alias("request_id"))
    foods = run.catalogue.select("fdc_id", "food_category_id", "category_name")
    planned = (run.daily_plan.select("request_id", "fdc_id").distinct().join(latest, "request_id")
               .join(users, "user_id").join(foods, "fdc_id"))

    def any_rule(column: str, rules: dict, breaks) -> Column:
        """Whether the rule named in `column` is listed and the food breaks it."""
        inside = lambda ids: F.coalesce(F.col("food_category_id").isin(*ids), F.lit(False))
        hits = [F.when(F.col(column) == name, breaks(inside(ids))) for name, ids in rules.items()]
        return F.coalesce(*hits, F.lit(False))

    flags = {
        "breaks_diet": any_rule("diet", pl.DIET_CATEGORIES, lambda inside: ~inside),
        "breaks_allergy": any_rule("allergy", pl.ALLERGEN_CATEGORIES, lambda inside: inside),
        "category_unknown": any_rule("allergy", pl.ALLERGEN_CATEGORIES, lambda _: F.col("category_name").isNull()),
    }
    return planned.select("user_id", "request_id", "fdc_id", *[c.alias(name) for name, c in flags.items()]).where(
        "breaks_diet or breaks_allergy or category_unknown")


def food_data_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many rows of a raw food release break each rule; the failing rows' ids are written to `out_dir`."""
    food, amounts, portions, categories, nutrients = (
        read_table(spark, data_dir, name)
        for name in ("food", "food_nutrient", "food_portion", "food_category", "nutrient"))

    def known(ids: DataFrame, column: str, name: str, flag: str) -> DataFrame:
        return ids.select(F.col(column).alias(name)).distinct().withColumn(flag, F.lit(True))

    matrix = cat.nutrient_matrix(amounts)
    measured = [c for c in matrix.columns if c != "fdc_id"]
    macros = sum((F.coalesce(c, F.lit(0.0)) for c in ("protein_g", "fat_g", "carbs_g")), F.lit(0.0))
    per_food = matrix.select("fdc_id", F.coalesce(*measured).isNotNull().alias("measured"), macros.alias("macros"))
    foods = known(food, "fdc_id", "fdc_id", "known_food")
    tables = {
        "food": (food.join(known(categories, "id", "food_category_id", "known_category"), "food_category_id", "left")
                 .join(per_food, "fdc_id", "left"), "fdc_id", {
            "no_description": F.col("description").isNull() | ~F.col("description").rlike(r"\S"),
            "unknown_category": F.col("known_category").isNull(),
            "unmeasured": ~F.coalesce("measured", F.lit(False)),
            "impossible_macros": F.col("macros") > 100.000001}),
        "food_nutrient": (amounts.join(foods, "fdc_id", "left")
                          .join(known(nutrients, "id", "nutrient_id", "known_nutrient"), "nutrient_id", "left"), "id", {
            "unknown_food": F.col("known_food").isNull(), "unknown_nutrient": F.col("known_nutrient").isNull(),
            "no_amount": F.col("amount").isNull(), "negative_amount": F.col("amount") < 0}),
        "food_portion": (portions.join(foods, "fdc_id", "left"), "id", {
            "unknown_food": F.col("known_food").isNull(),
            "no_weight": F.col("gram_weight").isNull() | (F.col("gram_weight") <= 0)}),
    }
    path = f"{out_dir or job_dir(spark, 'food_data_audit', new_run_id())}/failing"
    failing, checked = [], []
    for name, (rows, key, checks) in tables.items():
        broken = F.array_compact(F.array(*[F.when(fails, F.lit(check)) for check, fails in checks.items()]))
        failing.append(rows.select(F.lit(name).alias("table_name"), F.explode(broken).alias("check_name"),
                                   F.col(key).cast("long").alias("id")))
        total = {"food": food, "food_nutrient": amounts, "food_portion": portions}[name].agg(F.count("*").alias("checked"))
        checked.append(total.select(F.lit(name).alias("table_name"), F.explode(
            F.array(*map(F.lit, checks))).alias("check_name"), "checked"))
    reduce(DataFrame.union, failing).write.mode("overwrite").parquet(path)
    failed = spark.read.parquet(path).groupBy("table_name", "check_name").agg(F.count("*").alias("failed"))
    return reduce(DataFrame.union, checked).join(failed, ["table_name", "check_name"], "left").select(
        "table_name", "check_name", "checked", F.coalesce("failed", F.lit(0)).cast("long").alias("failed"))
