"""Model features, seeded splits and MLlib models.

* Target model: per-target `LinearRegression` on the z-scored profile inputs
  plus goal-specific interactions with TDEE and weight, which is the shape of
  the goal formula (calories scale TDEE by goal, protein scales weight by goal).
* Preference model: the classifier of `classifier.py` on 7 user features and a
  28-wide category one-hot.
* Affinity model: see `affinity.py`.

Splits draw a seeded uniform per row id and rank rows by it with a distributed
rank (a range sort plus per-partition offsets), so no step needs one partition.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealframe.functions.columns import seeded_uniform
from mealframe.functions.rules import N_CATEGORIES
from mealframe.operators.targets import TARGET_COLUMNS
from mealframe.sources.tables import cut_lineage

NUMERIC_INPUTS = ["age", "weight_kg", "height_cm", "bmr", "tdee", "meals_per_day",
                  "snacks_per_day"]
CODED_FIELDS = [("dietary_goal", "goal_code"), ("activity_level", "activity_code"),
                ("diet_type", "diet_code"), ("gender", "gender_code"),
                ("food_allergy", "allergy_code")]
CODE_COLUMNS = [c for _, c in CODED_FIELDS]
TARGET_INPUTS = NUMERIC_INPUTS + CODE_COLUMNS
USER_FEATURES = ["age", "weight_kg", "height_cm", "goal_code", "activity_code",
                 "target_kcal", "target_protein_g"]
# Profile fields a prediction needs.
PROFILE_INPUTS = ["age", "weight_kg", "height_cm", "gender", "activity_level", "dietary_goal",
                  "diet_type", "food_allergy", "meals_per_day", "snacks_per_day"]


# --------------------------------------------------------------------------- encoding

def value_codes(profiles: DataFrame, field: str, code: str) -> DataFrame:
    """(value, code): zero-based positions of a field's distinct values, binary order.

    Users type these fields freely, so the values are ranked without gathering them.
    """
    values = profiles.select(F.col(field).alias("value")).distinct()
    return distributed_rank(values, ["value"]).select("value", F.col("_rank").cast("int").alias(code))


def encode_fields(profiles: DataFrame, dictionaries: dict[str, DataFrame] | None = None,
                  ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add the five code columns; unseen values get null codes."""
    dictionaries = dictionaries or {f: value_codes(profiles, f, c) for f, c in CODED_FIELDS}
    out = profiles
    for field, code in CODED_FIELDS:
        d = dictionaries[field].withColumnRenamed("value", field)
        out = out.join(d, field, "left")
    return out, dictionaries


def fit_scaling(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: population mean and deviation (1 where 0) of each column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(c + "__mean"),
                 F.coalesce(F.when(F.stddev_pop(x) == 0, F.lit(1.0)).otherwise(F.stddev_pop(x)),
                            F.lit(1.0)).alias(c + "__sd")]
    return df.agg(*aggs)


def apply_scaling(df: DataFrame, scaling: DataFrame, cols: list[str]) -> DataFrame:
    out = df.crossJoin(F.broadcast(scaling))
    out = out.withColumns({c: (F.col(c).cast("double") - F.col(c + "__mean")) / F.col(c + "__sd")
                           for c in cols})
    return out.drop(*[c + s for c in cols for s in ("__mean", "__sd")])


def target_features(users_with_goal_targets: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
    """Z-scored inputs and labels per user; also the scaling row and code dictionaries."""
    coded, dicts = encode_fields(users_with_goal_targets)
    cols = TARGET_INPUTS + TARGET_COLUMNS
    scaling = fit_scaling(coded, cols)
    scaled = apply_scaling(coded.select("user_id", *cols), scaling, cols)
    return scaled.select("user_id", *cols), scaling, dicts


def scoring_inputs(evts: DataFrame, users_with_goal_targets: DataFrame,
                   dictionaries: dict | None = None) -> DataFrame:
    """Events of known users beside the 7 user features, in their own units."""
    coded, _ = encode_fields(users_with_goal_targets, dictionaries)
    return evts.select("feedback_id", "user_id", "food_category_id", "would_eat_again") \
        .join(coded.select("user_id", *USER_FEATURES), "user_id")


def scoring_features(inputs: DataFrame, scaling: DataFrame) -> DataFrame:
    """7 z-scored user features, category one-hot and label per event.

    A value without a code counts as the mean.
    """
    scaled = apply_scaling(inputs, scaling, USER_FEATURES).fillna(0.0, subset=USER_FEATURES)
    onehot = F.transform(F.sequence(F.lit(1), F.lit(N_CATEGORIES)),
                         lambda i: F.when(i == F.col("food_category_id"), F.lit(1.0))
                         .otherwise(F.lit(0.0)))
    return scaled.select(
        "feedback_id",
        F.array(*[F.col(c).cast("double") for c in USER_FEATURES]).alias("user_features"),
        onehot.alias("category_onehot"),
        F.col("would_eat_again").cast("int").alias("label"))


# --------------------------------------------------------------------------- splits

def distributed_rank(df: DataFrame, order: list[str]) -> DataFrame:
    """Zero-based global rank by `order` without a single-partition window.

    A range sort spreads rows over ordered partitions; per-partition counts (one
    row per partition) give each partition's offset. The sorted rows are stored, so
    ranks and offsets come from one and the same division into partitions.
    """
    sorted_df = cut_lineage(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "sorted-rows")
    local = sorted_df.withColumn(
        "_i", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn("_rank", F.col("_off") + F.col("_i")).drop("_pid", "_i", "_off"))


def seeded_split(ids: DataFrame, model: str, seed: int, share: float = 0.15,
                 label: str | None = None) -> DataFrame:
    """(model, id, split): exactly ceil(share * n) validation rows.

    With `label`, each label class gets its largest-remainder share of the
    validation rows, so its count is within 1 of share times its size.
    """
    draws = ids.withColumn("_u", seeded_uniform(seed, F.col("id"), model))
    if label is None:
        n = draws.count()
        quota = {None: math.ceil(share * n)}
        ranked = distributed_rank(draws, ["_u", "id"]).withColumn("_cls", F.lit(None))
        limit = F.lit(quota[None])
    else:
        counts = {r[0]: r[1] for r in draws.groupBy(label).count().collect()}
        total = math.ceil(share * sum(counts.values()))
        quota = {k: math.floor(share * v) for k, v in counts.items()}
        rest = sorted(counts, key=lambda k: (-(share * counts[k] - quota[k]), str(k)))
        for k in rest[:total - sum(quota.values())]:
            quota[k] += 1
        ranked = distributed_rank(draws, [label, "_u", "id"])
        before, acc = {}, 0
        for k in sorted(counts, key=lambda v: (v is not None, v)):
            before[k] = acc
            acc += counts[k]
        start = F.create_map(*[x for k, v in before.items() for x in (F.lit(k), F.lit(v))])
        cap = F.create_map(*[x for k, v in quota.items() for x in (F.lit(k), F.lit(v))])
        ranked = ranked.withColumn("_rank", F.col("_rank") - start[F.col(label)])
        limit = cap[F.col(label)]
    return ranked.select(F.lit(model).alias("model"), F.col("id").cast("long").alias("id"),
                         F.when(F.col("_rank") < limit, F.lit("validation"))
                         .otherwise(F.lit("train")).alias("split"))


# --------------------------------------------------------------------------- target model

def goal_design(df: DataFrame, goal_codes: list[int]) -> DataFrame:
    """Feature vector: z-scored inputs plus goal indicators and their products
    with TDEE and weight."""
    cols = [F.col(c) for c in TARGET_INPUTS]
    for g in goal_codes:
        ind = (F.col("_goal_raw") == F.lit(g)).cast("double")
        cols += [ind, ind * F.col("tdee"), ind * F.col("weight_kg")]
    return df.withColumn("features", array_to_vector(F.array(*cols)))


def fit_target_model(train: DataFrame, goal_codes: list[int]) -> dict[str, LinearRegressionModel]:
    design = goal_design(train, goal_codes)
    return {t: LinearRegression(featuresCol="features", labelCol=t, predictionCol="pred",
                                regParam=1e-6, maxIter=200).fit(design)
            for t in TARGET_COLUMNS}


def predict_targets(models: dict, df: DataFrame, goal_codes: list[int]) -> DataFrame:
    out = goal_design(df, goal_codes)
    for t, m in models.items():
        out = m.transform(out).withColumnRenamed("pred", "pred_" + t)
    return out


def save_target_model(models: dict, scaling: DataFrame, trained_codes: dict[str, DataFrame],
                      goal_codes: list[int], path: str) -> None:
    """Save the four fits with their scaling, the codes seen in training and the goals."""
    for t, m in models.items():
        m.write().overwrite().save(f"{path}/{t}")
    scaling.write.mode("overwrite").parquet(f"{path}/scaling")
    save_codes(trained_codes, path)
    scaling.sparkSession.createDataFrame([(goal_codes,)], "goal_codes array<int>") \
        .write.mode("overwrite").parquet(f"{path}/goals")


def load_target_model(spark, path: str) -> tuple[dict, DataFrame, dict[str, DataFrame], list[int]]:
    return ({t: LinearRegressionModel.load(f"{path}/{t}") for t in TARGET_COLUMNS},
            spark.read.parquet(f"{path}/scaling"), load_codes(spark, path),
            spark.read.parquet(f"{path}/goals").first().goal_codes)


def save_codes(dictionaries: dict[str, DataFrame], path: str) -> None:
    for field, codes in dictionaries.items():
        codes.write.mode("overwrite").parquet(f"{path}/codes/{field}")


def load_codes(spark, path: str) -> dict[str, DataFrame]:
    return {field: spark.read.parquet(f"{path}/codes/{field}") for field, _ in CODED_FIELDS}


# --------------------------------------------------------------------------- preference model

N_PREFERENCE_INPUTS = len(USER_FEATURES) + N_CATEGORIES


def preference_inputs(features: DataFrame) -> DataFrame:
    """`feedback_id`, all inputs in one array, and `label`."""
    return features.select("feedback_id", F.concat("user_features", "category_onehot").alias("inputs"), "label")
