"""Service reports against plain Python over small inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from mealframe.functions.rules import ALLERGEN_CATEGORIES, DIET_CATEGORIES
from mealframe.operators.liked_together import liked_together
from mealframe.plans import feedback, insights, planner
from mealframe.plans.catalogue import catalogue
from mealframe.plans.users import user_upsert
from mealframe.sources.schemas import FEEDBACK
from mealframe.sources.tables import read_table


@pytest.mark.parametrize("keen", [1, 3])
def test_liked_together_matches_all_pairs(spark, keen):
    draw = random.Random(keen)
    likes = {(u, f) for u in range(60) for f in draw.sample(range(40), draw.randint(0, 6))}
    likes |= {(100 + u, f) for u in range(keen) for f in range(u, 45)}
    users = defaultdict(set)
    for user, food in likes:
        users[food].add(user)
    want = set()
    for a in users:
        near = [(-len(users[a] & users[b]) / len(users[a] | users[b]), b) for b in users
                if a != b and len(users[a] & users[b]) > 1]
        want |= {(a, rank, b, len(users[a] & users[b]), -s) for rank, (s, b) in enumerate(sorted(near)[:10], 1)}
    rows = spark.createDataFrame(sorted(likes), "user_id long, fdc_id long")
    assert {tuple(r) for r in liked_together(rows, many_likes=6).collect()} == want


def test_an_earlier_copy_moves_its_event_to_its_week(spark, scratch_dir):
    # made-up events: the second copy of event 1 was logged a week before the first to arrive
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [(1, 1, 5, 7, "lunch", 4.0, 1, None, None, at(10)), (1, 1, 5, 7, "lunch", 4.0, 1, None, None, at(3)),
            (2, 1, 5, 7, "lunch", None, 0, None, at(7), at(20)), (3, 2, 5, 7, "lunch", 2.0, None, None, at(1), at(1))]
    spark.createDataFrame(rows, FEEDBACK).write.parquet(f"{scratch_dir}/feedback.parquet")
    got = {tuple(r) for r in insights.category_rating_trend(spark, scratch_dir, f"{scratch_dir}/out").collect()}
    assert got == {(dt.date(2024, 1, 1), 7, 3, 3.0, 0.5)}


def test_demand_follows_the_newest_plan_of_each_date(spark, small_dir):
    asked = {r.request_id: r.requested_at for r in read_table(spark, small_dir, "plan_requests").collect()}
    rows = planner.weekly_rows(planner._run(spark, small_dir)).collect()
    newest = {}
    for r in rows:
        at = (r.user_id, r.date)
        newest[at] = max(newest.get(at, (dt.datetime.min, -1)), (asked[r.request_id], r.request_id))
    want = defaultdict(lambda: [set(), 0, 0.0])
    for r in rows:
        if newest[r.user_id, r.date][1] == r.request_id:
            of = want[r.date - dt.timedelta(r.date.weekday()), r.fdc_id]
            of[0].add(r.user_id)
            of[1] += 1
            of[2] += r.serving_g
    got = {(r.week_start, r.fdc_id): (r.users, r.servings, r.total_grams)
           for r in insights.weekly_food_demand(spark, small_dir).collect()}
    assert got == {k: (len(u), n, pytest.approx(g)) for k, (u, n, g) in want.items()}


def test_audit_counts_broken_rows(spark, scratch_dir):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")

    # made-up rows that break the rules on purpose
    day = dt.date(2024, 1, 1)
    write("food", [(1, "d", "Oats", 1, day), (2, "d", " ", 9, day), (3, "d", "Lard", None, day)],
          "fdc_id long, data_type string, description string, food_category_id int, publication_date date")
    write("food_category", [(1, 1, "Grains")], "id int, code int, description string")
    write("nutrient", [(1003, "Protein", "G"), (1004, "Fat", "G")], "id int, name string, unit_name string")
    write("food_nutrient", [(1, 1, 1003, 60.0), (2, 1, 1004, 50.0), (3, 3, 1003, None), (4, 8, 5, -1.0)],
          "id long, fdc_id long, nutrient_id int, amount double")
    write("food_portion", [(1, 1, 0.0), (2, 8, 5.0), (3, 1, float("nan"))], "id long, fdc_id long, gram_weight double")
    got = {(r.table_name, r.check_name): (r.checked, r.failed)
           for r in insights.food_data_audit(spark, scratch_dir, f"{scratch_dir}/out").collect()}
    assert got == {
        ("food", "no_description"): (3, 1), ("food", "unknown_category"): (3, 2), ("food", "unmeasured"): (3, 2),
        ("food", "impossible_macros"): (3, 1), ("food_nutrient", "unknown_food"): (4, 1),
        ("food_nutrient", "unknown_nutrient"): (4, 1), ("food_nutrient", "no_amount"): (4, 1),
        ("food_nutrient", "negative_amount"): (4, 1), ("food_portion", "unknown_food"): (3, 1),
        ("food_portion", "no_weight"): (3, 2)}


def test_unsafe_plans_follow_the_registered_rules(spark, small_dir):
    users = {r.user_id: r for r in user_upsert(spark, small_dir).collect()}
    foods = {r.fdc_id: r for r in catalogue(spark, small_dir).collect()}
    latest = {r.request_id for r in planner.latest_user_plan(spark, small_dir).collect()}
    want = set()
    for r in planner.weekly_rows(planner._run(spark, small_dir)).collect():
        if r.request_id in latest and r.user_id in users:
            category = foods[r.fdc_id].food_category_id
            diet, allergy = ((v or "").strip().lower() for v in (users[r.user_id].diet_type, users[r.user_id].food_allergy))
            flags = (diet in DIET_CATEGORIES and category not in DIET_CATEGORIES[diet],
                     category in ALLERGEN_CATEGORIES.get(allergy, []),
                     allergy in ALLERGEN_CATEGORIES and foods[r.fdc_id].category_name is None)
            want |= {(r.user_id, r.request_id, r.fdc_id, *flags)} if any(flags) else set()
    assert {tuple(r) for r in insights.unsafe_plans(spark, small_dir).collect()} == want and want


def test_recommendations_match_scores_added_up_in_python(spark, small_dir):
    similar = defaultdict(list)
    for r in insights.liked_together(spark, small_dir).collect():
        similar[r.fdc_id].append((r.similar_fdc_id, r.similarity))
    judged = {r.user_id: (r.liked_fdc_ids, set(r.liked_fdc_ids) | set(r.disliked_fdc_ids))
              for r in feedback.liked_disliked(spark, small_dir).collect()}
    category = {r.fdc_id: r.food_category_id for r in catalogue(spark, small_dir).collect()}
    want = {}
    for u in user_upsert(spark, small_dir).collect():
        liked, known = judged.get(u.user_id, ((), set()))
        scores = defaultdict(float)
        for food in liked:
            for other, similarity in similar[food]:
                scores[other] += similarity
        diet, allergy = DIET_CATEGORIES.get(u.diet_type), ALLERGEN_CATEGORIES.get(u.food_allergy, ())
        fits = [(-round(s, 9), f) for f, s in scores.items() if f not in known and f in category
                and (diet is None or category[f] in diet) and category[f] not in allergy]
        want |= {(u.user_id, rank): f for rank, (_, f) in enumerate(sorted(fits)[:10], 1)}
    got = insights.food_recommendations(spark, small_dir).collect()
    assert want and {(r.user_id, r.rank): r.fdc_id for r in got} == want


def test_recommendations_look_at_each_food_once_not_once_per_diet_and_allergy(spark, small_dir):
    plan = insights.food_recommendations(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "fdc_id" in plan and "explode([" not in plan
