"""Targets, grocery rounding and pricing, synthetic data and model properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from mealframe.operators import synthetic as syn
from mealframe.operators.targets import (
    TARGET_COLUMNS, latest_registrations, with_formula_targets, with_goal_targets,
)
from mealframe.plans import models as pm
from mealframe.sources.schemas import REGISTRATIONS

T = dt.datetime(2024, 1, 1)


def _registrations(spark, rows):
    return spark.createDataFrame(rows, REGISTRATIONS)


def test_formula_and_goal_target_examples(spark):
    regs = _registrations(spark, [
        (1, 1, T, None, 30, 90.0, 178.0, "male", "moderate", "weight_loss", None, None, 3, 1),
        (2, 2, T, None, 26, 62.0, 165.0, "female", "active", "muscle_gain", None, None, 3, 1),
    ])
    users = latest_registrations(regs)
    f = {r.user_id: (r.target_kcal, r.target_protein_g, r.target_fat_g, r.target_carbs_g)
         for r in with_formula_targets(users).collect()}
    assert f[1] == (2316.0, 144.0, 64.3, 290.3)
    g = {r.user_id: (r.target_kcal, r.target_protein_g, r.target_fat_g, r.target_carbs_g)
         for r in with_goal_targets(users).collect()}
    assert g[2] == (2581.0, 124.0, 71.7, 359.9)


def test_latest_registration_wins_and_defaults_apply(spark):
    regs = _registrations(spark, [
        (1, 5, T, "Ann", 30, 60.0, 160.0, "female", None, None, None, None, None, None),
        (2, 5, T + dt.timedelta(days=1), None, 31, 61.0, 160.0, None, " Active", None,
         "pescatarian", None, 1, 3),
        (3, 6, T, None, 40, 70.0, 170.0, None, None, None, None, None, None, None),
        (4, 6, T, None, 41, 70.0, 170.0, None, None, None, None, None, None, None),
    ])
    got = {r.user_id: r for r in latest_registrations(regs).collect()}
    assert got[5].age == 31 and got[5].name == "User" and got[5].gender == "male"
    assert got[5].activity_level == " Active" and got[5].diet_type == "pescatarian"
    # equal times: the higher registration id wins
    assert got[6].age == 41 and got[6].meals_per_day == 3 and got[6].snacks_per_day == 1


def test_synthetic_users_are_seeded_and_consistent(spark):
    a = syn.synthetic_users(spark, 2000, seed=5)
    b = syn.synthetic_users(spark, 2000, seed=5).repartition(7)
    assert a.exceptAll(b).count() == 0
    s = a.agg(F.min("age"), F.max("age"), F.avg("prefers_budget_meals"),
              F.min("meals_per_day"), F.max("meals_per_day")).first()
    assert (s[0], s[1]) == (18, 74) and (s[3], s[4]) == (2, 5)
    assert abs(s[2] - 0.6) < 4 * (0.6 * 0.4 / 2000) ** 0.5
    again = with_goal_targets(a.drop("bmr", "tdee", "target_kcal", "target_protein_g",
                                     "target_fat_g", "target_carbs_g"))
    assert again.select(a.columns).exceptAll(a).count() == 0


def test_split_sizes_and_model_bars(spark, sf_dir, scratch_dir):
    run = pm.ModelRun(spark, sf_dir, model_dir=scratch_dir + "/models")
    splits = run.splits
    for model in ("target", "preference", "affinity"):
        s = splits.where(F.col("model") == model)
        n, v = s.count(), s.where(F.col("split") == "validation").count()
        assert v == -(-15 * n // 100)
    valid = run.target_validation()
    truth = run.users.select("user_id", *[F.col(c).alias("t_" + c) for c in TARGET_COLUMNS])
    joined = valid.join(truth, "user_id")
    for c in TARGET_COLUMNS:
        r = joined.agg(F.sum((F.col(c) - F.col("t_" + c)) ** 2), F.var_pop("t_" + c),
                       F.count(F.lit(1))).first()
        r2 = 1 - r[0] / (r[1] * r[2])
        assert r2 >= 0.9
    metrics = {(m.model, m.metric): m.value for m in pm.model_metrics(spark, sf_dir).collect()}
    # preference bar: no worse than predicting the training share of label 1, plus 0.01
    train = run._split(run.scoring_features, "preference", "feedback_id", "train")
    share = train.agg(F.avg("label")).first()[0]
    valid_pref = run._split(run.scoring_features, "preference", "feedback_id", "validation")
    y = F.col("label").cast("double")
    base = valid_pref.agg(F.avg(-(y * F.log(F.lit(share)) + (1 - y) * F.log(F.lit(1 - share)))
                                )).first()[0]
    assert metrics[("preference", "log_loss")] <= base + 0.01
    # affinity bar: no worse than predicting the training mean rating
    aff_train = run._split(run.events, "affinity", "feedback_id", "train")
    mean = aff_train.agg(F.avg("rating")).first()[0]
    aff_valid = run._split(run.events, "affinity", "feedback_id", "validation")
    base_rmse = aff_valid.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert metrics[("affinity", "rmse")] <= base_rmse
    scores = run.affinity_scores()
    bad = scores.where(F.col("score").isNull() | F.isnan("score")
                       | (F.col("score") < 1) | (F.col("score") > 5)).count()
    assert bad == 0


@pytest.mark.parametrize("n", [0, 1])
def test_synthetic_feedback_rows(spark, n):
    users = spark.createDataFrame([(1, "muscle_gain"), (2, "weight_loss")],
                                  "user_id long, dietary_goal string")
    fbk = syn.synthetic_feedback(users, 500 + n, seed=1)
    assert fbk.count() == 500 + n
    r = fbk.agg(F.min("rating"), F.max("rating")).first()
    assert r[0] >= 1.0 and r[1] <= 5.0
