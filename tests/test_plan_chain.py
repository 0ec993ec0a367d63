"""From planned foods to days, totals, documents and groceries, against plain sums of the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from mealframe.plans import planner
from mealframe.plans.catalogue import catalogue
from mealframe.plans.planner import fetch_user_plan
from mealframe.sources.tables import read_table

MACROS = ["energy_kcal", "protein_g", "fat_g", "carbs_g"]


@pytest.fixture(scope="module")
def planned(spark, small_dir):
    """Per request, the planned slots and food ids in order."""
    out = defaultdict(list)
    for r in sorted(planner.daily_plan(spark, small_dir).collect()):
        out[r.request_id].append((r.slot, r.item_order, r.fdc_id))
    return dict(out)


@pytest.fixture(scope="module")
def foods(spark, small_dir):
    return {r.fdc_id: r for r in catalogue(spark, small_dir).collect()}


@pytest.fixture(scope="module")
def requests(spark, small_dir):
    return {r.request_id: (7 if r.days is None else r.days, r.start_date or r.requested_at.date())
            for r in read_table(spark, small_dir, "plan_requests").collect()}


def _sum(foods, items, macro):
    return sum(foods[fdc][macro] or 0.0 for *_, fdc in items)


def test_totals_are_sums_of_the_planned_foods(spark, small_dir, planned, foods):
    days = {r.request_id: r for r in planner.daily_totals(spark, small_dir).collect()}
    assert days.keys() == planned.keys()
    for request, items in planned.items():
        got = [days[request][c] for c in ("total_kcal", "total_protein_g", "total_fat_g", "total_carbs_g")]
        assert got == pytest.approx([_sum(foods, items, m) for m in MACROS])
    meals = {(r.request_id, r.slot): r for r in planner.meal_totals(spark, small_dir).collect()}
    assert meals.keys() == {(request, slot) for request, items in planned.items() for slot, *_ in items}
    for (request, slot), row in meals.items():
        items = [i for i in planned[request] if i[0] == slot]
        assert row.n_foods == len(items)
        assert [row[m] for m in MACROS] == pytest.approx([_sum(foods, items, m) for m in MACROS], abs=0.0501)


def test_days_repeat_with_dates_and_names(spark, small_dir, planned, requests):
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    want = {(request, day, start + dt.timedelta(day), names[day % 7], *item) for request, items in planned.items()
            for days, start in [requests[request]] for day in range(days) for item in items}
    assert {tuple(r) for r in planner.multi_day_plan(spark, small_dir).collect()} == want


def test_plans_of_an_earlier_run_stay_readable(spark, small_dir, scratch_dir, planned):
    """A run without new requests keeps every user's latest plan, and the first run's rows."""
    first = planner.weekly_meal_plan(spark, small_dir, f"{scratch_dir}/plans")
    n = first.count()
    planner.weekly_meal_plan(spark, scratch_dir, f"{scratch_dir}/plans")
    assert first.count() == n
    rows = read_table(spark, small_dir, "plan_requests").select("user.user_id", "requested_at", "request_id").collect()
    user = rows[0].user_id
    latest = max((r.requested_at, r.request_id) for r in rows if r.user_id == user)
    assert [r.request_id for r in fetch_user_plan(spark, f"{scratch_dir}/plans", user).collect()] == [latest[1]]


def test_coverage_counts_slots_with_few_candidates(spark, small_dir):
    run = planner.PlanningRun.from_tables(spark, small_dir)
    profiles = {r.request_id: (r.diet_type, r.food_allergy) for r in run.requests.collect()}
    pools = {(r.request_id, r.slot): r["count"] for r in planner.top_candidates(spark, small_dir)
             .groupBy("request_id", "slot").count().collect()}
    want = defaultdict(lambda: [0, 0])
    for r in planner.meal_slots(spark, small_dir).collect():
        row = want[profiles[r.request_id]]
        row[0] += 1
        row[1] += pools.get((r.request_id, r.slot), 0) < r.n_foods
    got = {(r.diet_type, r.food_allergy): [r.slots, r.thin_slots] for r in
           planner.plan_candidate_coverage(spark, small_dir).collect()}
    assert got == want


def test_attainment_counts_requests_within_the_margins(spark, small_dir):
    totals = {r.request_id: r for r in planner.daily_totals(spark, small_dir).collect()}
    want = defaultdict(lambda: [0] * 6)
    for r in planner.PlanningRun.from_tables(spark, small_dir).requests.collect():
        met = [False] * 4
        if t := totals.get(r.request_id):
            met = [0.9 * t.target_kcal - 1e-6 <= t.total_kcal <= 1.1 * t.target_kcal + 1e-6,
                   t.total_protein_g >= 0.85 * t.target_protein_g - 1e-6, t.total_fat_g <= 1.2 * t.target_fat_g + 1e-6,
                   t.total_carbs_g <= 1.2 * t.target_carbs_g + 1e-6]
        want[r.dietary_goal] = [a + b for a, b in zip(want[r.dietary_goal], [1, *met, all(met)])]
    got = {r[0]: list(r[1:]) for r in planner.plan_target_attainment(spark, small_dir).collect()}
    assert got == want
