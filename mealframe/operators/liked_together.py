"""Foods liked by the same users: a similarity join of foods over their sets of users.

Users with few likes contribute their pairs of foods, which are counted on the way.
A user who likes thousands of foods would add millions of pairs that mostly nobody
else shares, so such users are kept as a list beside each food instead: they add to
pairs that others bring up, and bring up only foods that two of them share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealframe.sources.tables import cut_lineage

MANY_LIKES = 1000


def _pairs(likes: DataFrame) -> DataFrame:
    """Both foods of every pair that one user likes, the smaller id first."""
    other = likes.select("user_id", F.col("fdc_id").alias("b"))
    return likes.select("user_id", F.col("fdc_id").alias("a")).join(other, "user_id").where("a < b").select("a", "b")


def liked_together(likes: DataFrame, top_n: int = 10, many_likes: int = MANY_LIKES) -> DataFrame:
    """For each food, the foods whose users overlap most with its own.

    `likes` holds distinct `user_id` and `fdc_id`. Similarity is the share of users who
    like both among those who like either; pairs with a single common user don't count.
    Ties go to the smaller id. `many_likes` only decides how a user is counted, never whether.
    """
    many = likes.groupBy("user_id").count().where(F.col("count") > many_likes).select(
        "user_id", F.lit(True).alias("many"))
    likes = cut_lineage(likes.select("user_id", "fdc_id").join(many, "user_id", "left"), "likes")
    foods = cut_lineage(likes.groupBy("fdc_id").agg(
        F.count("*").alias("users"), F.collect_list(F.when(F.col("many"), F.col("user_id"))).alias("keen")), "liked-foods")
    shared = foods.where(F.size("keen") > 1).select("fdc_id")
    from_keen = _pairs(likes.where("many").join(shared, "fdc_id", "left_semi")).distinct()
    counted = (_pairs(likes.where("many is null")).withColumn("n", F.lit(1))
               .unionByName(from_keen.withColumn("n", F.lit(0))).groupBy("a", "b").agg(F.sum("n").alias("n")))
    side = lambda name: foods.select(F.col("fdc_id").alias(name), F.col("users").alias(f"users_{name}"),
                                     F.col("keen").alias(f"keen_{name}"))
    both = counted.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "users_a", "users_b", (F.col("n") + F.size(F.array_intersect("keen_a", "keen_b"))).alias("users_both"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("fdc_id"), F.col("b").alias("similar_fdc_id")),
                             F.struct(F.col("b").alias("fdc_id"), F.col("a").alias("similar_fdc_id"))))
    similarity = F.col("users_both") / (F.col("users_a") + F.col("users_b") - F.col("users_both"))
    best = Window.partitionBy("fdc_id").orderBy(F.desc("similarity"), "similar_fdc_id")
    return (both.where("users_both >= 2").select(ways.alias("pair"), "users_both", similarity.alias("similarity"))
            .select("pair.*", "users_both", "similarity").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top_n).select("fdc_id", "rank", "similar_fdc_id", "users_both", "similarity"))
