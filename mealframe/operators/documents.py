"""Plan documents and printable reports.

A plan document nests foods in meals in days, with totals and targets, one per
request. Every day of a request repeats the same meals, so meals are built once
per request and the day list is generated from the request's day count rather
than grouped from exploded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealframe.functions.columns import round_half_even
from mealframe.operators.planner import day_names
from mealframe.operators.targets import PROFILE_COLUMNS

MACRO_FIELDS = ["energy_kcal", "protein_g", "fat_g", "carbs_g"]
FOOD_FIELDS = ["fdc_id", "name", "category", "food_category_id", "serving_g", "energy_kcal",
               "protein_g", "fat_g", "carbs_g", "fiber_g"]
MACROS_TYPE = "struct<energy_kcal:double,protein_g:double,fat_g:double,carbs_g:double>"
FOOD_TYPE = ("struct<fdc_id:bigint,name:string,category:string,food_category_id:int,"
             "serving_g:double,"
             "energy_kcal:double,protein_g:double,fat_g:double,carbs_g:double,fiber_g:double>")
MEAL_TYPE = f"struct<slot:string,totals:{MACROS_TYPE},foods:array<{FOOD_TYPE}>>"
DAY_TYPE = (f"struct<day_index:int,day:string,date:date,totals:{MACROS_TYPE},"
            f"targets:{MACROS_TYPE},meals:array<{MEAL_TYPE}>>")
PROFILE_TYPE = ("struct<user_id:bigint,name:string,age:int,weight_kg:double,height_cm:double,"
                "gender:string,activity_level:string,dietary_goal:string,diet_type:string,"
                "food_allergy:string,meals_per_day:int,snacks_per_day:int>")
PLAN_DOCUMENT_SCHEMA = (
    f"request_id bigint, user_id bigint, requested_at timestamp_ntz, user {PROFILE_TYPE}, "
    f"targets {MACROS_TYPE}, plan array<{DAY_TYPE}>")


def _macros(prefix: str = "", digits: int | None = 1) -> Column:
    def val(m):
        c = F.col(prefix + m)
        return round_half_even(c, digits) if digits is not None else c
    return F.struct(*[val(m).alias(m) for m in MACRO_FIELDS])


def food_fields(picks: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join picks to the catalogue and format the food fields of a plan."""
    cat = catalogue.select(
        "fdc_id",
        F.substring(F.col("description"), 1, 60).alias("name"),
        F.coalesce(F.col("category_name"), F.lit("Unknown")).alias("category"),
        F.col("food_category_id"),
        F.col("serving_gram_weight").alias("_serving"),
        *[F.col(m).alias("_raw_" + m) for m in MACRO_FIELDS + ["fiber_g"]])
    out = picks.join(cat, "fdc_id")
    return out.withColumns({
        "serving_g": round_half_even(F.col("_serving"), 1),
        **{m: round_half_even(F.col("_raw_" + m), 1) for m in MACRO_FIELDS + ["fiber_g"]},
    })


def plan_documents(requests: DataFrame, foods: DataFrame) -> DataFrame:
    """One nested plan document per request.

    `requests` holds one row per request with profile, targets, n_days and
    plan_start; `foods` one row per (request, slot, item) with the formatted food
    fields and the raw `_raw_*` nutrients.
    """
    meals = (foods.groupBy("request_id", "slot_order", "slot")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "item_order", *[F.col(f) for f in FOOD_FIELDS]))).alias("_foods"),
                  *[F.sum("_raw_" + m).alias("_sum_" + m) for m in MACRO_FIELDS]))
    meals = meals.select(
        "request_id",
        F.struct("slot_order", "slot",
                 _macros("_sum_").alias("totals"),
                 F.transform("_foods", lambda x: x.dropFields("item_order")).alias("foods"),
                 *[F.col("_sum_" + m).alias("_sum_" + m) for m in MACRO_FIELDS]).alias("meal"))
    per_request = (meals.groupBy("request_id")
                   .agg(F.sort_array(F.collect_list("meal")).alias("_meals"),
                        *[F.sum("meal._sum_" + m).alias("_day_" + m) for m in MACRO_FIELDS]))
    per_request = per_request.select(
        "request_id",
        F.transform("_meals", lambda m: F.struct(m["slot"].alias("slot"),
                                                 m["totals"].alias("totals"),
                                                 m["foods"].alias("foods"))).alias("meals"),
        _macros("_day_").alias("day_totals"))

    docs = requests.join(per_request, "request_id", "left")
    zero = F.struct(*[F.lit(0.0).alias(m) for m in MACRO_FIELDS])
    targets = F.struct(*[F.col(t).alias(m) for t, m in zip(
        ["target_kcal", "target_protein_g", "target_fat_g", "target_carbs_g"], MACRO_FIELDS)])
    days = F.when(F.col("n_days") >= 1, F.sequence(F.lit(0), F.col("n_days") - 1)) \
        .otherwise(F.array().cast("array<int>"))

    def day(i):
        return F.struct(
            i.alias("day_index"), day_names(i).alias("day"),
            F.date_add(F.col("plan_start"), i).alias("date"),
            F.coalesce(F.col("day_totals"), zero).alias("totals"),
            targets.alias("targets"),
            F.coalesce(F.col("meals"), F.array().cast(f"array<{MEAL_TYPE}>")).alias("meals"))

    return docs.select(
        "request_id", "user_id", "requested_at",
        F.struct(*[F.col(c) for c in PROFILE_COLUMNS]).alias("user"),
        targets.alias("targets"),
        F.transform(days, day).alias("plan"),
    )


def _line(fmt: str, *cols: Column) -> Column:
    return F.format_string(fmt, *cols)


def plan_report(docs: DataFrame) -> DataFrame:
    """Fixed-width text report per plan document."""
    u, t = F.col("user"), F.col("targets")
    header = F.array(
        F.lit("=" * 72),
        _line("MEAL PLAN FOR %s", F.upper(u["name"])),
        _line("Goal: %s | Diet: %s | Allergy: %s",
              F.initcap(F.regexp_replace(u["dietary_goal"], "_", " ")),
              F.initcap(u["diet_type"]), u["food_allergy"]),
        _line("Daily targets: %.0f kcal | protein %.1f g | fat %.1f g | carbs %.1f g",
              t["energy_kcal"], t["protein_g"], t["fat_g"], t["carbs_g"]),
        F.lit("=" * 72),
    )

    def food_line(f):
        return _line("    - %-55s %7.1f g %8.1f kcal", F.substring(f["name"], 1, 55),
                     f["serving_g"], f["energy_kcal"])

    def meal_lines(m):
        head = _line("  %s (%.1f kcal, P %.1f g, F %.1f g, C %.1f g)",
                     F.upper(F.regexp_replace(m["slot"], "_", " ")),
                     m["totals"]["energy_kcal"], m["totals"]["protein_g"],
                     m["totals"]["fat_g"], m["totals"]["carbs_g"])
        return F.concat(F.array(head), F.transform(m["foods"], food_line))

    def day_lines(d):
        head = _line("%s %s", F.upper(d["day"]), F.date_format(d["date"], "yyyy-MM-dd"))
        body = F.flatten(F.transform(d["meals"], meal_lines))
        tot = d["totals"]
        foot = _line("  Day total: %.1f kcal | P %.1f g | F %.1f g | C %.1f g "
                     "(targets %.0f / %.1f / %.1f / %.1f)",
                     tot["energy_kcal"], tot["protein_g"], tot["fat_g"], tot["carbs_g"],
                     d["targets"]["energy_kcal"], d["targets"]["protein_g"],
                     d["targets"]["fat_g"], d["targets"]["carbs_g"])
        return F.concat(F.array(F.lit("-" * 72), head), body, F.array(foot))

    lines = F.concat(header, F.flatten(F.transform("plan", day_lines)))
    return docs.select("request_id", "user_id", F.array_join(lines, "\n").alias("report"))
