"""Rating model of users and food categories: a mean, biases and factors.

A full fit learns the biases and each category's factors. A user's own bias and factors
follow from the user's ratings per category alone, as a small ridge regression against
the categories. So new ratings are folded in user by user: the cost is that of the users
who rated, and no other user changes. Ratings are limited to 1 to 5 only when scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.sources.tables import complete_versions, cut_lineage, finish_version, new_version

RANK = 32
# A user's factors are held back by this much per rating.
PENALTY = 1.0
# A bias never has to outweigh more ratings than these.
MOST_SHRINKAGE = 1000.0
USERS_PER_SOLVE = 2000


@dataclass
class RatingModel:
    """`users` has `user_id`, `bias`, `factors` and `sums`; `categories` `food_category_id`, `bias` and `factors`."""

    mean: float
    shrinkage: float
    penalty: float
    users: DataFrame
    categories: DataFrame


def _shrinkage(rows: DataFrame, key: str) -> float:
    """How many ratings a key's own mean has to outweigh, from the spread within keys and between them.

    Where keys hardly differ the number is large but finite, so every key keeps a bias of its own.
    """
    sums = rows.groupBy(key).agg(F.count("*").alias("n"), F.sum("rest").alias("sum"),
                                 F.sum(F.col("rest") ** 2).alias("squares"))
    keys, n, within, between, even = sums.agg(
        F.count("*"), F.sum("n"), F.sum(F.col("squares") - F.col("sum") ** 2 / F.col("n")),
        F.sum(F.col("sum") ** 2 / F.col("n")), F.sum(F.col("n") ** 2)).first()
    if not keys or n <= keys:
        return MOST_SHRINKAGE
    noise = within / (n - keys)
    spread = (between - keys * noise) / max(n - even / n, 1.0)
    return float(min(noise / spread, MOST_SHRINKAGE)) if spread > 0 else MOST_SHRINKAGE


def category_sums(ratings: DataFrame) -> DataFrame:
    """Per user, how many ratings each category got and their sum."""
    return ratings.groupBy("user_id", "food_category_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"))


def fold_in(sums: DataFrame, mean: float, shrinkage: float, penalty: float, categories: DataFrame) -> DataFrame:
    """Bias and factors of every user in `sums`, with the categories as they are.

    Categories that the model does not know count for the bias only.
    """
    known = sorted(categories.collect(), key=lambda r: r.food_category_id)
    place = {r.food_category_id: i for i, r in enumerate(known)}
    biases = np.array([r.bias for r in known] or [0.0])
    factors = np.array([r.factors for r in known] or [[0.0] * RANK])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, USERS_PER_SOLVE):
                batch = whole.slice(start, USERS_PER_SOLVE)
                rated = batch.column(1).to_pylist()
                own = np.array([sum(x["total"] - mean * x["n"] for x in r) / (sum(x["n"] for x in r) + shrinkage)
                                for r in rated])
                counts, rest = np.zeros((2, len(rated), len(biases)))
                for i, row in enumerate(rated):
                    for x in row:
                        if (at := place.get(x["food_category_id"])) is not None:
                            counts[i, at] = x["n"]
                            rest[i, at] = x["total"] - x["n"] * (mean + own[i] + biases[at])
                held = penalty * np.maximum(counts.sum(axis=1), 1.0)
                systems = np.einsum("uc,ci,cj->uij", counts, factors, factors, optimize=True)
                systems += held[:, None, None] * np.eye(factors.shape[1])
                solved = np.linalg.solve(systems, (rest @ factors)[..., None])[..., 0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(own), pa.array(list(solved)), batch.column(1)],
                    ["user_id", "bias", "factors", "sums"])

    item = "struct<food_category_id:int,n:bigint,total:double>"
    rows = sums.groupBy("user_id").agg(F.collect_list(F.struct("food_category_id", "n", "total")).alias("sums"))
    return rows.mapInArrow(solve, f"user_id long, bias double, factors array<double>, sums array<{item}>")


def fit_ratings(ratings: DataFrame, rank: int = RANK, penalty: float = PENALTY, max_iter: int = 10,
                seed: int = 0) -> RatingModel:
    """Fit `user_id`, `food_category_id`, `rating` rows; without any, everything is rated 3."""
    mean = ratings.agg(F.avg("rating")).first()[0]
    mean = 3.0 if mean is None else float(mean)
    rest = ratings.select("user_id", "food_category_id", (F.col("rating") - F.lit(mean)).alias("rest"))
    shrinkage = _shrinkage(rest, "user_id")
    own = rest.groupBy("user_id").agg((F.sum("rest") / (F.count("*") + F.lit(shrinkage))).alias("own"))
    rest = rest.join(own, "user_id").withColumn("rest", F.col("rest") - F.col("own")).drop("own")
    biases = rest.groupBy("food_category_id").agg(
        (F.sum("rest") / (F.count("*") + F.lit(_shrinkage(rest, "food_category_id")))).alias("bias"))
    biases = cut_lineage(biases, "category-biases")
    # Factors know users by an integer. Only those of the categories are kept, so it does no
    # harm that a few users in a million share one.
    rest = cut_lineage(rest.join(biases, "food_category_id").select(
        F.pmod(F.xxhash64("user_id"), F.lit(2 ** 31 - 1)).cast("int").alias("user"), "food_category_id",
        (F.col("rest") - F.col("bias")).cast("float").alias("rest")), "rating-rests")
    none = F.array_repeat(F.lit(0.0), rank)
    if rest.isEmpty():
        categories = biases.withColumn("factors", none)
    else:
        als = ALS(rank=rank, regParam=penalty, maxIter=max_iter, userCol="user", itemCol="food_category_id",
                  ratingCol="rest", seed=seed).fit(rest)
        factors = als.itemFactors.select(F.col("id").alias("food_category_id"),
                                         F.col("features").cast("array<double>").alias("factors"))
        categories = biases.join(factors, "food_category_id", "left").withColumn("factors", F.coalesce("factors", none))
    categories = cut_lineage(categories, "rating-categories")
    users = cut_lineage(fold_in(category_sums(ratings), mean, shrinkage, penalty, categories), "rating-users")
    return RatingModel(mean, shrinkage, penalty, users, categories)


def with_new_ratings(model: RatingModel, ratings: DataFrame) -> DataFrame:
    """The users of `ratings` as they are after those ratings, which the model must not have learnt yet."""
    new = cut_lineage(category_sums(ratings), "new-sums")
    before = model.users.join(new.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id", F.inline("sums"))
    both = before.unionByName(new).groupBy("user_id", "food_category_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    return fold_in(both, model.mean, model.shrinkage, model.penalty, model.categories)


def predicted_ratings(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """`pairs` with `predicted_rating` for `user_id` and `food_category_id`.

    A user without ratings has no bias and no factors of any kind, so all such users get the
    same rating for a category; likewise for categories.
    """
    users = model.users.select("user_id", F.col("bias").alias("__own"), F.col("factors").alias("__user"))
    categories = model.categories.select("food_category_id", F.col("bias").alias("__common"),
                                         F.col("factors").alias("__category"))
    together = F.aggregate(F.zip_with("__user", "__category", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    rating = F.lit(model.mean) + sum(F.coalesce(x, F.lit(0.0)) for x in (F.col("__own"), F.col("__common"), together))
    return (pairs.join(users, "user_id", "left").join(categories, "food_category_id", "left")
            .withColumn("predicted_rating", F.least(F.greatest(rating, F.lit(1.0)), F.lit(5.0)))
            .drop("__own", "__common", "__user", "__category"))


def save_ratings(model: RatingModel, folder: str, learnt_until) -> None:
    """Save a full fit; it is in force once everything is written. `learnt_until` is its latest event's log time."""
    spark, path = model.users.sparkSession, new_version(folder)
    model.categories.write.parquet(f"{path}/categories")
    spark.createDataFrame([(model.mean, model.shrinkage, model.penalty)], "mean double, shrinkage double, penalty double") \
        .write.parquet(f"{path}/constants")
    _write_users(model.users, path, learnt_until)
    finish_version(spark, path)


def _write_users(users: DataFrame, path: str, learnt_until) -> None:
    part = new_version(f"{path}/users")
    users.withColumn("learnt_until", F.lit(learnt_until).cast("timestamp_ntz")).write.parquet(part)


def save_new_ratings(users: DataFrame, folder: str, learnt_until) -> None:
    """Add changed users to the saved model; the others are not written again."""
    _write_users(users, complete_versions(users.sparkSession, folder)[-1], learnt_until)


def load_ratings(spark: SparkSession, folder: str) -> tuple[RatingModel, object] | None:
    """The saved model and the latest log time it has learnt, or None where none is saved."""
    saved = complete_versions(spark, folder)
    if not saved:
        return None
    mean, shrinkage, penalty = spark.read.parquet(f"{saved[-1]}/constants").first()
    parts = complete_versions(spark, f"{saved[-1]}/users")
    users = None
    for number, part in enumerate(parts):
        rows = spark.read.parquet(part).withColumn("part", F.lit(number))
        users = rows if users is None else users.unionByName(rows)
    learnt_until = users.agg(F.max("learnt_until")).first()[0]
    if len(parts) > 1:
        users = users.groupBy("user_id").agg(F.max_by(F.struct("bias", "factors", "sums"), "part").alias("last")).select(
            "user_id", "last.*")
    return RatingModel(mean, shrinkage, penalty, users.select("user_id", "bias", "factors", "sums"),
                       spark.read.parquet(f"{saved[-1]}/categories")), learnt_until
