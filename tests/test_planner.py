"""Planner operators: slots, range top-k, greedy walk and exact set search."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mealframe.operators import planner as pl
from mealframe.operators.range_index import RangeIndex, reachable
from mealframe.operators.search import best_set, penalty
from mealframe.plans.planner import PlanningRun


def _eligible(spark, n=700, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # repeated calorie values and tied scores on purpose
        kcal = float(rnd.choice([0.0, 50.0, 100.0, 100.0, 250.0])) if i % 7 == 0 else rnd.uniform(0, 900)
        score = float(rnd.choice([1.0, 2.0])) if i % 5 == 0 else rnd.uniform(0, 10)
        rule = rnd.choice([("*", "*"), ("vegan", "*"), ("keto", "nut")])
        rows.append((rule[0], rule[1], 1000 + i, score, kcal, 1.0, 1.0, 1.0))
    return spark.createDataFrame(
        rows, "diet_rule string, allergy_rule string, fdc_id long, nutrient_density_score double,"
              " energy_kcal double, protein_g double, fat_g double, carbs_g double")


def _bands(spark):
    bands = [("*", "*", 10.0, 160.0), ("*", "*", 60.0, 960.0), ("vegan", "*", 99.0, 101.0),
             ("keto", "nut", 0.0, 5000.0), ("vegan", "*", 50.0, 50.0), ("*", "*", 1.5, 3.0),
             ("keto", "nut", 240.0, 260.0), ("*", "*", 100.0, 850.0)]
    return spark.createDataFrame(bands, "diet_rule string, allergy_rule string, band_lo double,"
                                        " band_hi double")


def _brute(eligible, bands, k):
    e, b = eligible.toPandas(), bands.toPandas()
    out = {}
    for _, band in b.iterrows():
        m = e[(e.diet_rule == band.diet_rule) & (e.allergy_rule == band.allergy_rule)
              & (e.energy_kcal >= band.band_lo) & (e.energy_kcal <= band.band_hi)]
        m = m.sort_values(["nutrient_density_score", "fdc_id"], ascending=[False, True]).head(k)
        key = (band.diet_rule, band.allergy_rule, band.band_lo, band.band_hi)
        out[key] = list(m.fdc_id)
    return out


@pytest.mark.parametrize("screen,k", [(4, 20), (0, 20), (1, 7), (4, 150)])
def test_band_candidates_equal_brute_force(spark, screen, k):
    eligible, bands = _eligible(spark), _bands(spark)
    got = {}
    for r in pl.band_candidates(eligible, bands, k=k, screen=screen, width=8.0,
                                levels=6).collect():
        got.setdefault((r.diet_rule, r.allergy_rule, r.band_lo, r.band_hi), []).append(
            (r.candidate_rank, r.fdc_id))
    got = {key: [f for _, f in sorted(v)] for key, v in got.items()}
    want = {key: v for key, v in _brute(eligible, bands, k).items() if v}
    assert got == want


def test_slots_example(spark):
    df = spark.createDataFrame([(3, 1, 2000.0, 100.0, 60.0, 250.0), (1, 0, 1000.0, 1.0, 1.0, 1.0),
                                (5, 0, 1000.0, 1.0, 1.0, 1.0), (0, 0, 1.0, 1.0, 1.0, 1.0)],
                               "meals_per_day int, snacks_per_day int, target_kcal double,"
                               " target_protein_g double, target_fat_g double,"
                               " target_carbs_g double")
    df = df.withColumns({"diet_type": F.lit("omnivore"), "food_allergy": F.lit("none")})
    slots = pl.expand_slots(pl.with_plan_key(df)).orderBy("meals_per_day", "slot_order").collect()
    first = [(r.slot, round(r.slot_kcal, 1), r.n_foods) for r in slots if r.meals_per_day == 3]
    assert first == [("breakfast", 526.3, 3), ("lunch", 736.8, 3), ("dinner", 631.6, 3),
                     ("snack_1", 105.3, 2)]
    assert [r.slot for r in slots if r.meals_per_day == 1] == ["breakfast"]
    assert [r.slot for r in slots if r.meals_per_day == 5] == ["breakfast", "lunch", "dinner"]
    assert not [r for r in slots if r.meals_per_day == 0]


def _brute_best(X, m, k, p, f, c):
    best = None
    for combo in itertools.combinations(range(X.shape[1]), m):
        s = X[:, list(combo)].sum(axis=1)
        pen = float(penalty(s[0], s[1], s[2], s[3], k, p, f, c))
        key = (round(pen, 6), combo)
        if best is None or key < best[0]:
            best = (key, list(combo), pen)
    return best[1], best[2]


def test_search_example():
    kcal = np.array([100.0, 200.0, 300.0, 250.0])
    prot = np.array([20.0, 5.0, 10.0, 25.0])
    fat = np.array([2.0, 1.0, 25.0, 15.0])
    carbs = np.array([0.0, 45.0, 8.0, 0.0])
    pos, pen = best_set(kcal, prot, fat, carbs, 3, 600.0, 45.0, 20.0, 60.0)
    assert pos == [0, 1, 3] and pen == 0.0


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("m", [1, 2, 3])
def test_search_equals_brute_force(seed, m):
    rng = np.random.default_rng(seed)
    n = 18
    X = np.stack([rng.choice([50.0, 120.0, 200.0, 310.0], n) if seed % 2 else rng.uniform(0, 400, n),
                  rng.uniform(0, 30, n), rng.uniform(0, 20, n), rng.uniform(0, 60, n)])
    targets = (rng.uniform(100, 900), rng.uniform(10, 60), rng.uniform(5, 30), rng.uniform(10, 90))
    pos, pen = best_set(X[0], X[1], X[2], X[3], m, *targets)
    want_pos, want_pen = _brute_best(X, m, *targets)
    assert pos == want_pos
    assert pen == pytest.approx(want_pen, abs=1e-9)


def test_greedy_walk_example(spark):
    pools = pd.DataFrame({"candidate_rank": [1, 2, 3, 4, 5],
                          "fdc_id": [11, 12, 13, 14, 15],
                          "energy_kcal": [100.0, 200.0, 300.0, 250.0, 60.0]})
    for c in pl.PROFILE_KEY:
        pools[c] = "x" if c in pl.RULE else 1.0
    pools["n_meals"] = 1
    pools["n_snacks"] = 0
    pools["slot_order"], pools["slot"], pools["n_foods"], pools["slot_kcal"] = 0, "snack_1", 2, 200.0
    df = spark.createDataFrame(pools).withColumns(
        {"n_meals": F.col("n_meals").cast("int"), "n_snacks": F.col("n_snacks").cast("int"),
         "n_foods": F.col("n_foods").cast("int"), "candidate_rank": F.col("candidate_rank").cast("int")})
    got = [(r.pick_order, r.fdc_id) for r in pl.greedy_sets(df).orderBy("pick_order").collect()]
    assert got == [(1, 11), (2, 15)]


def test_day_never_repeats_a_food(spark, sf_dir):
    from mealframe.plans.planner import PlanningRun
    run = PlanningRun.from_tables(spark, sf_dir)
    dup = run.daily_plan.groupBy("request_id", "fdc_id").count().where("count > 1").count()
    assert dup == 0


def test_the_best_of_a_group_are_cut_before_the_shuffle(spark):
    foods = spark.range(5000).select((F.col("id") % 2).alias("pair"), F.col("id").alias("fdc_id"),
                                   F.rand(1).alias("nutrient_density_score"))
    plan = pl._top_per(foods, ["pair"], pl.CANDIDATES_PER_SLOT)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_best_foods_are_the_first_of_each_ranking(spark):
    # A third of all scores tie, one rule pair is small, and one has a single score.
    score = F.when(F.col("id") % 3 == 0, 5.0).otherwise(F.pmod(F.xxhash64("id"), F.lit(9973)) / 997)
    rows = spark.range(40_000).select(
        F.when(F.col("id") < 30, "small").when(F.col("id") < 3000, "tied").otherwise("large").alias("diet_rule"),
        F.lit("*").alias("allergy_rule"), F.col("id").alias("fdc_id"), score.alias("nutrient_density_score"))
    rows = rows.withColumn("nutrient_density_score", F.when(F.col("diet_rule") == "tied", 1.0).otherwise(
        F.col("nutrient_density_score")))
    best = pl._best_foods(rows, 1000)
    assert "Window" not in best._jdf.queryExecution().executedPlan().toString()
    best, rows = best.toPandas(), rows.toPandas()
    for rule, least, most in (("small", 30, 30), ("tied", 0, 0), ("large", 800, 1000)):
        got, ranking = (df[df.diet_rule == rule].sort_values(["nutrient_density_score", "fdc_id"], ascending=[False, True])
                        for df in (best, rows))
        assert least <= len(got) <= most
        assert list(got.fdc_id) == list(ranking.fdc_id.head(len(got)))


def test_band_counts_equal_a_plain_count(spark):
    # Values on bin edges, far beyond the widest bin, and repeated ones.
    kcal = [0.0, 0.0625, 15.9999, 16.0, 16.0, 16.0625, 99.5, 100.0, 100.0, 250.0, 902.0, 16384.0, 50_000.0]
    foods = [(i, 1 + i % 20, float(i), k, 1.0, 1.0, 1.0) for i, k in enumerate(kcal * 4)]
    catalogue = spark.createDataFrame(foods, "fdc_id long, food_category_id int, nutrient_density_score double,"
                                             " energy_kcal double, protein_g double, fat_g double, carbs_g double")
    ends = [(0.0, 0.0), (0.0, 16.0), (16.0, 16.0), (16.01, 16.05), (15.9, 100.0), (100.1, 249.9), (0.05, 60_000.0)]
    bands = spark.createDataFrame([(d, a, lo, hi) for d in ("*", "vegan", "keto") for a in ("*", "nut") for lo, hi in ends],
                                  "diet_rule string, allergy_rule string, band_lo double, band_hi double")
    eligible = pl.eligible_foods(catalogue).toPandas()
    got = pl.band_counts(bands, catalogue).collect()
    assert len(got) == 6 * len(ends)
    for r in got:
        mine = eligible[(eligible.diet_rule == r.diet_rule) & (eligible.allergy_rule == r.allergy_rule)]
        assert r.n_in_band == mine.energy_kcal.between(r.band_lo, r.band_hi).sum(), r


@pytest.mark.parametrize("n, leaf, k", [(0, 4, 3), (1, 4, 3), (50, 4, 3), (333, 8, 20), (333, 512, 20)])
def test_range_index_equals_a_scan(n, leaf, k):
    draw = np.random.default_rng(n)
    values = draw.integers(0, 40, n).astype(float)
    values[draw.random(n) < 0.1] = np.nan
    index = RangeIndex(values, k, leaf)
    for low, high in [(-1, 99), (5, 5), (7, 31), (30, 7), (50, 60), *draw.integers(0, 40, (40, 2))]:
        want = [i for i, v in enumerate(values) if low <= v <= high][:k]
        assert index.top(low, high).tolist() == want


def test_days_solved_at_once_equal_those_from_stored_pools(spark, small_dir):
    run = PlanningRun.from_tables(spark, small_dir)
    columns = [*pl.PROFILE_KEY, "slot_order", "slot", "item_order", "candidate_rank", "fdc_id"]
    one = pl.solve_days(run.profile_slots, run.catalogue, most_shared=0)
    other = pl.solve_days(run.profile_slots, run.catalogue)
    got = sorted(tuple(r) for r in other.select(columns).collect())
    assert got and got == sorted(tuple(r) for r in one.select(columns).collect())


@pytest.mark.parametrize("n, k", [(0, 3), (40, 3), (5000, 3), (5000, 20)])
def test_reachable_items_hold_the_best_of_every_wide_range(n, k):
    draw = np.random.default_rng(n + k)
    values = np.where(draw.random(n) < 0.5, draw.integers(0, 900, n), draw.exponential(9.0, n))
    values[draw.random(n) < 0.05] = np.nan
    ranks = reachable(values, k, 12.0)
    assert len(ranks) < 0.8 * n or n < 5000
    for low in [0.0, *draw.uniform(0, 90, 300), *draw.exponential(1.0, 100)]:
        for high in (12 * low, 16 * low):
            want = [i for i, v in enumerate(values) if low <= v <= high][:k]
            assert want == ranks[RangeIndex(values[ranks], k).top(low, high)].tolist()


def _many_foods(spark, n):
    draw = lambda seed, most: F.rand(seed) * most
    return spark.range(0, n, 1, 2).select(
        F.col("id").alias("fdc_id"), (F.col("id") % 28 + 1).cast("int").alias("food_category_id"),
        (draw(1, 9.0) / (1 + draw(2, 900.0))).alias("nutrient_density_score"), draw(2, 900.0).alias("energy_kcal"),
        draw(3, 30.0).alias("protein_g"), draw(4, 20.0).alias("fat_g"), draw(5, 60.0).alias("carbs_g"))


def test_tasks_get_few_foods_of_a_large_catalogue(spark):
    assert len(pl.shared_foods(_many_foods(spark, 200_000), 10).value.fdc) < 20_000


def test_candidates_looked_up_equal_joined_ones_and_stay_where_their_slot_is(spark, small_dir):
    run = PlanningRun.from_tables(spark, small_dir)
    slots = run.request_slots.select("request_id", "slot", *pl.BAND)
    columns = ["request_id", "slot", *pl.POOL_FIELDS]
    found, joined = (pl.with_pools(slots, run.catalogue, **most).select("request_id", "slot", F.inline("pool"))
                     for most in ({}, {"most_shared": 0}))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "hashpartitioning" not in plan
    got = sorted(tuple(r) for r in found.select(columns).collect())
    assert got and got == sorted(tuple(r) for r in joined.select(columns).collect())


def test_greedy_walk_needs_no_rows_of_candidates(spark, small_dir):
    run = PlanningRun.from_tables(spark, small_dir)
    rows = run.pools.select(*run.profile_slots.columns, F.inline("pool"))
    got, want = (sorted(tuple(r) for r in pl.greedy_sets(pools).collect()) for pools in (run.pools, rows))
    assert got and got == want


def test_slots_solved_on_their_own_equal_those_from_stored_pools(spark, small_dir):
    run = PlanningRun.from_tables(spark, small_dir)
    columns = [*pl.PROFILE_KEY, "slot", "candidate_rank", "fdc_id"]
    pools = pl.slot_pools(run.profile_slots, run.catalogue)
    got, want = (sorted(tuple(r) for r in df.select(columns).collect()) for df in (
        pl.solve_days(run.profile_slots, run.catalogue, exclude_used=False), pl.choose_sets(pools, exclude_used=False)))
    assert got and got == want


def test_band_counts_broadcast_neither_foods_nor_bands(spark):
    bands = spark.createDataFrame([("*", "*", 1.0, 16.0)], "diet_rule string, allergy_rule string, band_lo double, band_hi double")
    plan = pl.band_counts(bands, _many_foods(spark, 100))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan


def test_requests_are_not_broadcast_to_their_profiles(spark):
    user = F.struct(F.col("id").alias("user_id"), F.lit(30).alias("age"), (F.col("id") % 3 + 70.0).alias("weight_kg"),
                    F.lit(175.0).alias("height_cm"), *[F.lit(v).alias(c) for c, v in {
                        "name": "a", "gender": "male", "activity_level": "light", "dietary_goal": "maintenance",
                        "diet_type": "vegan", "food_allergy": "nut", "meals_per_day": 3, "snacks_per_day": 1}.items()])
    requests = spark.range(9).select(F.col("id").alias("request_id"), F.lit("2024-01-01").cast("timestamp").alias("requested_at"),
                                     user.alias("user"), F.lit(2).alias("days"), F.lit(None).cast("date").alias("start_date"))
    run = PlanningRun(requests, _many_foods(spark, 10))
    # Many profiles, so that requests are the smaller side.
    profiles = spark.range(10 ** 9).crossJoin(run.requests.select(*pl.PROFILE_KEY).distinct())
    assert "BroadcastHashJoin" not in run.per_request(profiles)._jdf.queryExecution().executedPlan().toString()
    found = run.per_request(run.profile_slots.select(*pl.PROFILE_KEY, "slot")).groupBy("request_id").count().collect()
    assert sorted(map(tuple, found)) == [(i, 4) for i in range(9)]


def test_days_leave_a_task_in_small_parts():
    n = 20
    foods = pl.SharedFoods(pd.DataFrame({
        "fdc_id": range(n), "nutrient_density_score": [1.0] * n, "allowed": [(1 << 30) - 1] * n,
        **{m: np.arange(n) * 10.0 for m in pl.MACROS}}), 10)
    slot = {"slot_order": 0, "slot": "lunch", "n_foods": 1, **dict.fromkeys(pl.SLOT_TARGETS, 50.0),
            "band_lo": 20.0, "band_hi": 90.0}
    days = [dict(zip(pl.PROFILE_KEY, [pl.UNRESTRICTED] * 2 + [i, 0] + [50.0] * 4)) | {"slots": [slot]}
            for i in range(2 * pl.DAYS_AT_ONCE + 50)]
    parts = list(pl.solved_parts(iter([pa.RecordBatch.from_pylist(days)]), foods, True))
    assert [part.num_rows for part in parts] == [pl.DAYS_AT_ONCE] * 2 + [50]
    assert [i for part in parts for i in part.column("n_meals").to_pylist()] == list(range(len(days)))
    assert {i for part in parts for i in part.column("fdc_id").to_pylist()} == {5}
