"""Catalogue jobs: each takes a Spark session and the folder of raw tables.

`catalogue_build` is the production job that writes the catalogue and feature
tables; the other functions expose one step of it, or a query over its rows,
for inspection and testing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.functions.columns import round_half_even
from mealframe.functions.rules import NUTRIENT_COLUMNS, TAG_COLUMNS
from mealframe.operators import catalogue as cat
from mealframe.sources.tables import complete_versions, input_key, job_dir, read_table, write_version

log = logging.getLogger("mealframe")


RAW_TABLES = ["food", "food_nutrient", "food_portion", "food_category"]


def _args(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in RAW_TABLES]


def _own_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the catalogue of these very raw tables is kept; changed tables have another place."""
    return job_dir(spark, "catalogue", input_key(spark, data_dir, RAW_TABLES))


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41-column catalogue of the raw tables: the saved one, built first where there is none."""
    folder = f"{_own_dir(spark, data_dir)}/nutrition_full"
    saved = complete_versions(spark, folder)
    if saved:
        return spark.read.parquet(saved[-1])
    return write_version(cat.build_catalogue(*_args(spark, data_dir)), folder)


def nutrient_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per (food, tracked nutrient), named by the tracked-nutrient map."""
    return cat.nutrient_means(read_table(spark, data_dir, "food_nutrient"))


def nutrient_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per food with all 23 tracked nutrient means."""
    return cat.nutrient_matrix(read_table(spark, data_dir, "food_nutrient"))


def food_metadata_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description, category id, data type and category name per matrix food."""
    food, fn, _, fc = _args(spark, data_dir)
    joined = cat.food_metadata(cat.nutrient_matrix(fn), food, fc)
    return joined.select("fdc_id", *cat.METADATA_COLUMNS)


def default_portion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default serving weight and description per matrix food."""
    fn = read_table(spark, data_dir, "food_nutrient")
    fp = read_table(spark, data_dir, "food_portion")
    return cat.attach_portions(cat.nutrient_matrix(fn).select("fdc_id"), fp)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The foods kept by cleaning, with their descriptions."""
    food, fn, _, fc = _args(spark, data_dir)
    kept = cat.keep_complete(cat.food_metadata(cat.nutrient_matrix(fn), food, fc))
    return kept.select("fdc_id", "description")


def clip_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept foods' nutrient means with negatives raised to zero."""
    return cat.clipped_foods(*_args(spark, data_dir)).select("fdc_id", *NUTRIENT_COLUMNS)


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 99.9th-percentile cap per tracked nutrient."""
    clipped = cat.clipped_foods(*_args(spark, data_dir))
    return cat.wide_to_long(cat.nutrient_caps(clipped), "nutrient", "cap")


def approx_nutrient_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 99.9th-percentile caps, for catalogues too big for exact ones."""
    clipped = cat.clipped_foods(*_args(spark, data_dir))
    return cat.wide_to_long(cat.approx_nutrient_caps(clipped), "nutrient", "cap")


def approx_category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based per-category and global medians of the capped values."""
    return cat.approx_category_medians(cat.capped_foods(*_args(spark, data_dir)))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled nutrient values of kept foods, one row per (food, nutrient)."""
    return cat.imputed_long(cat.impute_median(cat.capped_foods(*_args(spark, data_dir))))


def nutrient_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue(spark, data_dir).select("fdc_id", "nutrient_density_score")


def nutrient_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue(spark, data_dir).select(
        "fdc_id", "protein_per_calorie", "carb_to_fiber_ratio", "fat_quality_ratio")


def macro_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue(spark, data_dir).select("fdc_id", "macro_balance_score")


def diet_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue(spark, data_dir).select("fdc_id", *TAG_COLUMNS)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based category code per kept food."""
    return cat.label_encode(catalogue(spark, data_dir)).select("fdc_id", "category_encoded")


def standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted mean and population deviation of the 29 continuous features."""
    return cat.fit_standardiser(catalogue(spark, data_dir))


def catalogue_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       ) -> DataFrame:
    """Write the z-scored feature table and its fit; return the written features."""
    return write_features(catalogue(spark, data_dir), out_dir or _own_dir(spark, data_dir))


def write_features(built: DataFrame, out_dir: str) -> DataFrame:
    """Fit the scaling on `built`, write fit and features under `out_dir`."""
    fit = write_version(cat.fit_standardiser(built), f"{out_dir}/feature_scaling")
    return write_version(cat.catalogue_features(built, fit), f"{out_dir}/features")


def catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food count, remaining nulls, categories and foods per diet flag."""
    return cat.catalogue_summary(catalogue(spark, data_dir))


def catalogue_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    ) -> DataFrame:
    """Build the catalogue, write it and its feature table, and log the summary.

    Both are written as new versions beside the earlier ones. By default they go
    where search, lookup and planning over the same raw tables look for them.
    """
    out_dir = out_dir or _own_dir(spark, data_dir)
    built = write_version(cat.build_catalogue(*_args(spark, data_dir)), f"{out_dir}/nutrition_full")
    write_features(built, out_dir)
    summary = cat.catalogue_summary(built).first()
    if summary is not None:
        log.info("catalogue summary: %s", summary.asDict())
    return built


def food_search(spark: SparkSession, data_dir: str, q: str | None = "yog(h)?urt|cheese",
                category: str | None = None, limit: int = 10) -> DataFrame:
    """First `limit` foods by id whose description and category match the patterns."""
    return search_foods(catalogue(spark, data_dir), q, category, limit)


def search_foods(catalogue_df: DataFrame, q: str | None, category: str | None,
                 limit: int = 10) -> DataFrame:
    """Case-insensitive (Unicode-aware) regex search, first matches by fdc_id."""
    if not 1 <= limit <= 50:
        raise ValueError("limit must be between 1 and 50")
    df = catalogue_df
    if q is not None:
        df = df.where(F.col("description").rlike("(?iu)" + q))
    if category is not None:
        df = df.where(F.col("category_name").rlike("(?iu)" + category))
    nums = ["energy_kcal", "protein_g", "fat_g", "carbs_g", "fiber_g", "serving_gram_weight"]
    return (df.orderBy("fdc_id").limit(limit)
            .select("fdc_id", "description",
                    F.coalesce("category_name", F.lit("Unknown")).alias("category_name"),
                    *[round_half_even(F.coalesce(F.col(c), F.lit(0.0)), 2).alias(c)
                      for c in nums]))


def food_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk lookup: the catalogue rows of every fdc_id listed in the food table."""
    ids = read_table(spark, data_dir, "food").select("fdc_id")
    return lookup_foods(catalogue(spark, data_dir), ids)


def lookup_foods(catalogue_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join requested ids to the catalogue; misses give no row, repeats one."""
    nums = ["energy_kcal", "protein_g", "fat_g", "carbs_g", "fiber_g", "sodium_mg",
            "nutrient_density_score", "serving_gram_weight"]
    return (catalogue_df.join(ids, "fdc_id", "left_semi")
            .select("fdc_id", "description",
                    F.coalesce("category_name", F.lit("Unknown")).alias("category_name"),
                    *[round_half_even(F.coalesce(F.col(c), F.lit(0.0)), 3).alias(c)
                      for c in nums]))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food count and mean calories per named category, by name."""
    return (catalogue(spark, data_dir)
            .where(F.col("category_name").isNotNull())
            .groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("food_count"),
                 round_half_even(F.avg("energy_kcal"), 1).alias("avg_kcal"))
            .orderBy("category_name"))


PROFILE_MEANS = ["energy_kcal", "protein_g", "fat_g", "carbs_g", "fiber_g", "sodium_mg",
                 "calcium_mg", "iron_mg", "is_high_protein", "is_low_carb", "is_low_fat",
                 "is_low_calorie", "nutrient_density_score"]


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nutrients, flag shares and density per category code."""
    encoded = cat.label_encode(catalogue(spark, data_dir))
    return (encoded.groupBy("category_encoded")
            .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in PROFILE_MEANS]))


def eligible_food_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue foods each known (diet, allergy) pair may eat, zeros included."""
    from mealframe.operators.planner import eligible_counts
    return eligible_counts(catalogue(spark, data_dir))


def _catalogue_sql() -> str:
    from importlib import resources
    return resources.files("mealframe.plans").joinpath("catalogue_build.sql").read_text()


def _over_catalogue(select: str) -> str:
    body = _catalogue_sql().split("\n", 1)[1]
    return f"WITH catalogue AS (\n{body}\n)\n{select}"


def _over_catalogue_ctes(rest: str) -> str:
    body = _catalogue_sql().split("\n", 1)[1]
    return f"WITH catalogue AS (\n{body}\n)\n{rest}"


# Check SQL for DuckDB for queries over the built catalogue.
CATEGORY_STATS_SQL = _over_catalogue(
    "SELECT category_name, count(*) AS food_count,\n"
    "  round_even(avg(energy_kcal) * 10, 0) / 10 AS avg_kcal\n"
    "FROM catalogue WHERE category_name IS NOT NULL GROUP BY category_name ORDER BY category_name")
CATALOGUE_SUMMARY_SQL = _over_catalogue(
    "SELECT count(*) AS foods,\n  coalesce(sum(" + " + ".join(
        f"CAST({c} IS NULL AS BIGINT)" for c in cat.CATALOGUE_COLUMNS) + "), 0) AS null_values,\n"
    "  count(DISTINCT category_name) AS categories,\n" + ",\n".join(
        f"  coalesce(sum(is_{t}), 0) AS {t}"
        for t in ("high_protein", "low_carb", "low_fat", "low_calorie", "high_fiber"))
    + "\nFROM catalogue")
DIET_TAGS_SQL = _over_catalogue("SELECT fdc_id, " + ", ".join(TAG_COLUMNS) + " FROM catalogue")
NUTRIENT_RATIOS_SQL = _over_catalogue(
    "SELECT fdc_id, protein_per_calorie, carb_to_fiber_ratio, fat_quality_ratio FROM catalogue")
MACRO_BALANCE_SQL = _over_catalogue("SELECT fdc_id, macro_balance_score FROM catalogue")
NUTRIENT_DENSITY_SQL = _over_catalogue("SELECT fdc_id, nutrient_density_score FROM catalogue")
RECORD_COUNTS_SQL = _over_catalogue(
    "SELECT (SELECT count(*) FROM catalogue) AS catalogue_foods,\n"
    "  (SELECT count(*) FROM feedback_jsonl WHERE regexp_matches(line, '\\S')) AS feedback_records")
ELIGIBLE_FOOD_COUNTS_SQL = _over_catalogue_ctes("""
, diets(diet_type, cats) AS (VALUES ('omnivore', NULL),
    ('vegetarian', [1, 2, 3, 4, 8, 9, 11, 12, 14, 16, 18, 19, 20, 23]),
    ('vegan', [2, 4, 8, 9, 11, 12, 14, 16, 18, 19, 20, 23]),
    ('keto', [1, 4, 5, 7, 10, 12, 13, 15, 17]),
    ('paleo', [1, 4, 5, 9, 10, 11, 12, 13, 15, 17]),
    ('mediterranean', [1, 2, 4, 9, 11, 12, 14, 15, 16, 18, 20])),
allergies(food_allergy, cats) AS (VALUES ('none', NULL), ('gluten', [8, 18, 20]), ('dairy', [1]),
    ('nut', [12]), ('shellfish', [15]))
SELECT d.diet_type, a.food_allergy,
  count(c.fdc_id) FILTER (WHERE (d.cats IS NULL OR list_contains(d.cats, c.food_category_id))
    AND (a.cats IS NULL OR c.food_category_id IS NULL
         OR NOT list_contains(a.cats, c.food_category_id))) AS foods
FROM diets d CROSS JOIN allergies a CROSS JOIN catalogue c
GROUP BY d.diet_type, a.food_allergy""".lstrip("\n"))
_CODES = """
, codes AS (
  SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS category_encoded
  FROM (SELECT DISTINCT coalesce(category_name, 'Unknown') AS label FROM catalogue))
"""
LABEL_ENCODE_SQL = _over_catalogue_ctes(_CODES.lstrip("\n") + """
SELECT c.fdc_id, codes.category_encoded
FROM catalogue c JOIN codes ON codes.label = coalesce(c.category_name, 'Unknown')""")
CATEGORY_PROFILE_SQL = _over_catalogue_ctes(_CODES.lstrip("\n") + """
SELECT codes.category_encoded, """ + ", ".join(
    f"avg(CAST(c.{m} AS DOUBLE)) AS {m}" for m in PROFILE_MEANS) + """
FROM catalogue c JOIN codes ON codes.label = coalesce(c.category_name, 'Unknown')
GROUP BY codes.category_encoded""")
FOOD_LOOKUP_SQL = _over_catalogue(
    "SELECT fdc_id, description, coalesce(category_name, 'Unknown') AS category_name, " + ", ".join(
        f"round_even(coalesce({m}, 0.0) * 1000, 0) / 1000 AS {m}" for m in (
            "energy_kcal", "protein_g", "fat_g", "carbs_g", "fiber_g", "sodium_mg",
            "nutrient_density_score", "serving_gram_weight"))
    + "\nFROM catalogue WHERE fdc_id IN (SELECT fdc_id FROM food)")
FOOD_SEARCH_SQL = _over_catalogue(
    "SELECT fdc_id, description, coalesce(category_name, 'Unknown') AS category_name, " + ", ".join(
        f"round_even(coalesce({m}, 0.0) * 100, 0) / 100 AS {m}" for m in (
            "energy_kcal", "protein_g", "fat_g", "carbs_g", "fiber_g", "serving_gram_weight"))
    + "\nFROM catalogue WHERE regexp_matches(description, '(?i)yog(h)?urt|cheese')"
    + "\nORDER BY fdc_id LIMIT 10")
