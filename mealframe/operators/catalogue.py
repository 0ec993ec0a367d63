"""Catalogue preparation: raw food-composition tables to one scored row per food.

The long nutrient facts are averaged and pivoted in one hash aggregation keyed by
`fdc_id` (partial aggregation runs map-side, so a food with many measurements
never lands whole in one task). Metadata and portions are joined on `fdc_id`,
which keeps the aggregation's partitioning. The whole-catalogue statistics
(outlier caps, medians, min-max ranges, z-score fits) are single aggregations
whose one-row or per-category results are broadcast back with a known size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealframe.functions.rules import (
    DENSITY_NUTRIENTS, EPS, FEATURE_COLUMNS, NUTRIENT_COLUMNS, SCORE_COLUMNS,
    TAG_COLUMNS, TRACKED_NUTRIENTS,
)
from mealframe.operators.common import bounded_broadcast
from mealframe.sources.tables import cut_lineage

TRACKED_IDS = [nid for nid, _ in TRACKED_NUTRIENTS]
METADATA_COLUMNS = ["description", "food_category_id", "data_type", "category_name"]
SERVING_COLUMNS = ["serving_gram_weight", "serving_description"]
CATALOGUE_COLUMNS = (
    ["fdc_id"] + NUTRIENT_COLUMNS + METADATA_COLUMNS + SERVING_COLUMNS
    + SCORE_COLUMNS + TAG_COLUMNS
)
# Upper bound on food categories, used to size broadcasts of per-category results.
MAX_CATEGORIES = 10_000
# Percentile sketches are off by at most one in so many ranks.
SKETCH_ACCURACY = 10_000


def _tracked(food_nutrient: DataFrame) -> DataFrame:
    return (food_nutrient
            .select("fdc_id", "nutrient_id", "amount")
            .where(F.col("nutrient_id").isin(TRACKED_IDS)))


def nutrient_means(food_nutrient: DataFrame) -> DataFrame:
    """Mean of the non-null amounts per (food, tracked nutrient), long form."""
    name = F.create_map(*[x for nid, n in TRACKED_NUTRIENTS for x in (F.lit(nid), F.lit(n))])
    return (_tracked(food_nutrient)
            .groupBy("fdc_id", "nutrient_id")
            .agg(F.avg("amount").alias("amount"))
            .select("fdc_id", name[F.col("nutrient_id")].alias("nutrient"), "amount"))


def nutrient_matrix(food_nutrient: DataFrame) -> DataFrame:
    """One wide row per food with the mean of each of the 23 tracked nutrients.

    The average and the pivot are fused into one aggregation of conditional
    means, so the facts are shuffled once.
    """
    aggs = [F.avg(F.when(F.col("nutrient_id") == nid, F.col("amount"))).alias(name)
            for nid, name in TRACKED_NUTRIENTS]
    return _tracked(food_nutrient).groupBy("fdc_id").agg(*aggs)


def food_metadata(matrix: DataFrame, food: DataFrame, food_category: DataFrame) -> DataFrame:
    """Attach description, category id, data type and category name to matrix rows."""
    category = bounded_broadcast(
        food_category.select(F.col("id").alias("food_category_id"),
                             F.col("description").alias("category_name")),
        MAX_CATEGORIES)
    meta = (food.select("fdc_id", "description", "food_category_id", "data_type")
            .join(category, "food_category_id", "left"))
    return matrix.join(meta, "fdc_id", "left")


def default_portions(food_portion: DataFrame) -> DataFrame:
    """Smallest portion weight and the first described portion by (weight, text)."""
    weighted = food_portion.where(F.col("gram_weight").isNotNull())
    first = F.min(F.when(F.col("portion_description").isNotNull(),
                         F.struct("gram_weight", "portion_description")))
    return (weighted.groupBy("fdc_id")
            .agg(F.min("gram_weight").alias("serving_gram_weight"), first.alias("_first"))
            .select("fdc_id", "serving_gram_weight",
                    F.col("_first.portion_description").alias("serving_description")))


def attach_portions(df: DataFrame, food_portion: DataFrame) -> DataFrame:
    """Left-join the default portion; foods without a weighed portion get 100 g."""
    return (df.join(default_portions(food_portion), "fdc_id", "left")
            .withColumn("serving_gram_weight",
                        F.coalesce(F.col("serving_gram_weight"), F.lit(100.0))))


def keep_complete(df: DataFrame) -> DataFrame:
    """Keep foods with a description and at least one measured tracked nutrient."""
    return df.where(F.col("description").isNotNull()
                    & F.coalesce(*[F.col(c) for c in NUTRIENT_COLUMNS]).isNotNull())


def clip_negative(df: DataFrame) -> DataFrame:
    """Raise negative nutrient means to 0; null stays null."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c))
                           for c in NUTRIENT_COLUMNS})


def _exact_percentile(foods: DataFrame, p: float, by: list[str]) -> DataFrame:
    """Each nutrient's exact, interpolated percentile `p`, one wide row per `by` group.

    A sketch first brackets the wanted ranks. Rows outside the bracket only count
    (with the nearest value on either side), those inside are counted per distinct
    value, so a task never gathers more than a small share of a nutrient's values.
    """
    slack = 2 / SKETCH_ACCURACY
    bracket = F.array(F.lit(max(p - slack, 0.0)), F.lit(min(p + slack, 1.0)))
    sketch = foods.groupBy(*by).agg(*[F.percentile_approx(c, bracket, SKETCH_ACCURACY).alias(c)
                                      for c in NUTRIENT_COLUMNS])
    ends = sketch.unpivot(by, NUTRIENT_COLUMNS, "nutrient", "ends")
    values = foods.unpivot(by, NUTRIENT_COLUMNS, "nutrient", "value").where(F.col("value").isNotNull())
    keys = [*by, "nutrient"]
    inside = F.col("value").between(F.col("ends")[0], F.col("ends")[1])
    side = F.when(inside, F.lit(0)).when(F.col("value") < F.col("ends")[0], F.lit(-1)).otherwise(F.lit(1))
    counted = (values.join(ends, keys)
               .groupBy(*keys, side.alias("side"), F.when(inside, F.col("value")).alias("at"))
               .agg(F.count("*").alias("n"), F.min("value").alias("lowest"), F.max("value").alias("highest")))
    ordered = Window.partitionBy(*keys).orderBy("side", "at")
    rank = F.lit(p) * (F.sum("n").over(Window.partitionBy(*keys)) - 1)
    counted = counted.select("*", rank.alias("rank"), F.sum("n").over(ordered).alias("upto"))

    def value_at(position: Column) -> Column:
        holds = (position < F.col("upto")) & (position >= F.col("upto") - F.col("n"))
        return F.max(F.when(holds, F.when(F.col("side") < 0, F.col("highest")).otherwise(F.col("lowest"))))

    found = counted.groupBy(*keys).agg(value_at(F.floor("rank")).alias("low"), value_at(F.ceil("rank")).alias("high"),
                                       F.first("rank").alias("rank"))
    exact = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
        (F.ceil("rank") - F.col("rank")) * F.col("low") + (F.col("rank") - F.floor("rank")) * F.col("high"))
    return found.groupBy(*by).pivot("nutrient", NUTRIENT_COLUMNS).agg(F.first(exact))


def nutrient_caps(clipped: DataFrame) -> DataFrame:
    """One row: each nutrient's exact, interpolated 99.9th percentile."""
    return _exact_percentile(clipped, 0.999, [])


def approx_nutrient_caps(clipped: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """One row of 99.9th percentiles from a mergeable sketch (rank error n/accuracy)."""
    return clipped.agg(*[F.percentile_approx(c, 0.999, accuracy).alias(c)
                         for c in NUTRIENT_COLUMNS])


def wide_to_long(row: DataFrame, key: str, value: str) -> DataFrame:
    """Turn a one-row wide frame of nutrient columns into (key, value) rows."""
    return row.unpivot([], NUTRIENT_COLUMNS, key, value)


def cap_outliers(clipped: DataFrame, caps: DataFrame) -> DataFrame:
    """Limit each nutrient to its cap; null stays null."""
    capped = F.broadcast(caps.select(*[F.col(c).alias(c + "__cap") for c in NUTRIENT_COLUMNS]))
    out = clipped.crossJoin(capped)
    out = out.withColumns({
        c: F.when(F.col(c) > F.col(c + "__cap"), F.col(c + "__cap")).otherwise(F.col(c))
        for c in NUTRIENT_COLUMNS})
    return out.drop(*[c + "__cap" for c in NUTRIENT_COLUMNS])


def category_medians(capped: DataFrame) -> DataFrame:
    """Exact median of each nutrient per non-null category name."""
    return _exact_percentile(capped.where(F.col("category_name").isNotNull()), 0.5, ["category_name"])


def global_medians(capped: DataFrame) -> DataFrame:
    """Exact median of each nutrient over all kept foods, one row."""
    return _exact_percentile(capped, 0.5, [])


def impute_median(capped: DataFrame) -> DataFrame:
    """Fill nulls from the category median, then the global median, then 0."""
    cat = category_medians(capped).select(
        "category_name", *[F.col(c).alias(c + "__cat") for c in NUTRIENT_COLUMNS])
    glob = global_medians(capped).select(*[F.col(c).alias(c + "__all") for c in NUTRIENT_COLUMNS])
    # The per-category table has one row per category name; adaptive execution
    # broadcasts it from its measured size instead of a hint.
    out = capped.join(cat, "category_name", "left").crossJoin(F.broadcast(glob))
    out = out.withColumns({
        c: F.coalesce(F.col(c), F.col(c + "__cat"), F.col(c + "__all"), F.lit(0.0))
        for c in NUTRIENT_COLUMNS})
    return out.drop(*[c + s for c in NUTRIENT_COLUMNS for s in ("__cat", "__all")])


def nutrient_density(imputed: DataFrame) -> DataFrame:
    """Add the density score: min-max-scaled micronutrients per calorie x 100."""
    ranges = imputed.agg(*[F.min(c).alias(c + "__min") for c in DENSITY_NUTRIENTS],
                         *[F.max(c).alias(c + "__max") for c in DENSITY_NUTRIENTS])
    out = imputed.crossJoin(F.broadcast(ranges))
    scaled = []
    for c in DENSITY_NUTRIENTS:
        lo, hi = F.col(c + "__min"), F.col(c + "__max")
        scaled.append(F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)))
    total = reduce(lambda a, b: a + b, scaled)
    out = out.withColumn("nutrient_density_score",
                         total / (F.col("energy_kcal") + F.lit(EPS)) * F.lit(100.0))
    return out.drop(*[c + s for c in DENSITY_NUTRIENTS for s in ("__min", "__max")])


def _clamp(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def nutrient_ratios(df: DataFrame) -> DataFrame:
    """Protein per calorie, carbohydrate-to-fibre and unsaturated-fat ratios."""
    eps = F.lit(EPS)
    return df.withColumns({
        "protein_per_calorie": F.col("protein_g") / (F.col("energy_kcal") + eps),
        "carb_to_fiber_ratio": _clamp(F.col("carbs_g") / (F.col("fiber_g") + eps), 0.0, 100.0),
        "fat_quality_ratio": _clamp(
            (F.col("monounsaturated_fat_g") + F.col("polyunsaturated_fat_g"))
            / (F.col("fat_g") + eps), 0.0, 1.0),
    })


def macro_balance(df: DataFrame) -> DataFrame:
    """Entropy of the protein, fat and carbohydrate gram shares."""
    eps = F.lit(EPS)
    total = F.col("protein_g") + F.col("fat_g") + F.col("carbs_g") + eps
    terms = []
    for c in ("protein_g", "fat_g", "carbs_g"):
        p = F.col(c) / total
        terms.append(F.when(p > 0, p * F.log(p + eps)).otherwise(F.lit(0.0)))
    return df.withColumn("macro_balance_score", -(terms[0] + terms[1] + terms[2]))


def diet_tags(df: DataFrame) -> DataFrame:
    """0/1 flags for high protein, low carb, low fat, low calorie, high fibre, low sodium."""
    tests = {
        "is_high_protein": F.col("protein_g") >= 20,
        "is_low_carb": F.col("carbs_g") <= 10,
        "is_low_fat": F.col("fat_g") <= 3,
        "is_low_calorie": F.col("energy_kcal") <= 100,
        "is_high_fiber": F.col("fiber_g") >= 5,
        "is_low_sodium": F.col("sodium_mg") <= 140,
    }
    return df.withColumns({k: v.cast("int") for k, v in tests.items()})


def prepared_foods(food: DataFrame, food_nutrient: DataFrame, food_portion: DataFrame,
                   food_category: DataFrame) -> DataFrame:
    """Matrix rows with metadata and portions: the input of cleaning."""
    enriched = food_metadata(nutrient_matrix(food_nutrient), food, food_category)
    return attach_portions(enriched, food_portion)


def clipped_foods(food: DataFrame, food_nutrient: DataFrame, food_portion: DataFrame,
                  food_category: DataFrame) -> DataFrame:
    """Kept foods with negative means raised to zero."""
    return clip_negative(keep_complete(prepared_foods(food, food_nutrient, food_portion,
                                                      food_category)))


def capped_foods(food: DataFrame, food_nutrient: DataFrame, food_portion: DataFrame,
                 food_category: DataFrame) -> DataFrame:
    """Kept, clipped foods limited to the per-nutrient outlier caps.

    The clipped foods are stored, as both the caps and the result read them.
    """
    clipped = cut_lineage(clipped_foods(food, food_nutrient, food_portion, food_category), "clipped-foods")
    return cap_outliers(clipped, nutrient_caps(clipped))


def build_catalogue(food: DataFrame, food_nutrient: DataFrame, food_portion: DataFrame,
                    food_category: DataFrame) -> DataFrame:
    """The 41-column catalogue: cleaned, imputed, scored and tagged foods.

    Capped and imputed foods are stored, as medians and ranges need them as well.
    """
    capped = cut_lineage(capped_foods(food, food_nutrient, food_portion, food_category), "capped-foods")
    imputed = cut_lineage(impute_median(capped), "imputed-foods")
    scored = diet_tags(macro_balance(nutrient_ratios(nutrient_density(imputed))))
    return scored.select(*CATALOGUE_COLUMNS)


def category_labels(catalogue: DataFrame) -> DataFrame:
    """Zero-based codes of the distinct category labels in binary sort order."""
    labels = (catalogue
              .select(F.coalesce(F.col("category_name"), F.lit("Unknown")).alias("label"))
              .distinct())
    # The distinct labels are bounded by the category dimension, so one ordered
    # partition is small.
    return labels.withColumn("category_encoded",
                             (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))


def label_encode(catalogue: DataFrame) -> DataFrame:
    """Add `category_encoded` to each catalogue row."""
    codes = category_labels(catalogue)
    return (catalogue
            .withColumn("label", F.coalesce(F.col("category_name"), F.lit("Unknown")))
            .join(codes, "label", "left")
            .drop("label"))


def fit_standardiser(catalogue: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Population mean and deviation of each feature, one row per feature."""
    aggs = []
    for c in features:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(c + "__mean"), F.stddev_pop(x).alias(c + "__sd")]
    row = catalogue.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c + "__mean").alias("mean"),
                 F.when(F.col(c + "__sd") == 0, F.lit(1.0)).otherwise(F.col(c + "__sd"))
                 .alias("scale"))
        for c in features]))
    return row.select(stacked.alias("f")).select("f.*")


def apply_standardiser(df: DataFrame, fit: DataFrame, features: list[str] = FEATURE_COLUMNS,
                       ) -> DataFrame:
    """Z-score each feature with a fitted (feature, mean, scale) table."""
    wide = fit.groupBy().pivot("feature", features).agg(
        F.first(F.struct("mean", "scale")))
    wide = wide.select(*[F.col(c).alias(c + "__fit") for c in features])
    out = df.crossJoin(F.broadcast(wide))
    out = out.withColumns({
        c: (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.col(c + "__fit.mean"))
        / F.col(c + "__fit.scale") for c in features})
    return out.drop(*[c + "__fit" for c in features])


def catalogue_features(catalogue: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """Model-ready rows: z-scored continuous features, diet flags, category code."""
    fit = fit if fit is not None else fit_standardiser(catalogue)
    encoded = label_encode(catalogue)
    scaled = apply_standardiser(encoded, fit)
    return scaled.select("fdc_id", *FEATURE_COLUMNS, *TAG_COLUMNS, "category_encoded")


def catalogue_summary(catalogue: DataFrame) -> DataFrame:
    """Row count, null cells, distinct categories and foods per diet flag."""
    nulls = reduce(lambda a, b: a + b,
                   [F.col(c).isNull().cast("long") for c in CATALOGUE_COLUMNS])
    return catalogue.agg(
        F.count(F.lit(1)).alias("foods"),
        F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("null_values"),
        F.count_distinct("category_name").alias("categories"),
        *[F.coalesce(F.sum(f"is_{t}"), F.lit(0)).cast("long").alias(t)
          for t in ("high_protein", "low_carb", "low_fat", "low_calorie", "high_fiber")],
    )


def approx_category_medians(capped: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Sketch medians per (category, nutrient) plus global rows with a null category."""
    long = (capped.select("category_name", *NUTRIENT_COLUMNS)
            .unpivot(["category_name"], NUTRIENT_COLUMNS, "nutrient", "value")
            .where(F.col("value").isNotNull()))
    aggs = [F.percentile_approx("value", 0.5, accuracy).alias("median"),
            F.count(F.lit(1)).alias("n_values")]
    per_cat = (long.where(F.col("category_name").isNotNull())
               .groupBy("category_name", "nutrient").agg(*aggs))
    overall = (long.groupBy("nutrient").agg(*aggs)
               .select(F.lit(None).cast("string").alias("category_name"), "nutrient",
                       "median", "n_values"))
    return per_cat.unionByName(overall)


def imputed_long(imputed: DataFrame) -> DataFrame:
    """(fdc_id, nutrient, value) rows of the imputed nutrients."""
    return (imputed.select("fdc_id", *NUTRIENT_COLUMNS)
            .unpivot(["fdc_id"], NUTRIENT_COLUMNS, "nutrient", "value"))
