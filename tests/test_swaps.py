"""Replacements of disliked foods against trying every set."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from mealframe.operators.planner import MACROS, SLOT_TARGETS
from mealframe.operators.search import penalty
from mealframe.operators.swaps import swap_day
from mealframe.plans import feedback, insights, planner


def _tried(slots, disliked):
    """Every completion of every slot, in slot order."""
    planned = {f for s in slots for f, p in zip(s["fdc_id"], s["planned"]) if p}
    taken = set()
    for s in slots:
        foods = list(zip(s["fdc_id"], s["planned"], zip(*(s[m] for m in MACROS))))
        cost = lambda chosen: float(penalty(*np.sum([m for _, _, m in chosen] + [(0.0,) * 4], axis=0),
                                            *(s[t] for t in SLOT_TARGETS)))
        removed = [f for f in foods if f[1] and f[0] in disliked]
        if not removed:
            continue
        kept = [f for f in foods if f[1] and f[0] not in disliked]
        free = [i for i, f in enumerate(foods) if f[0] not in disliked | planned | taken]
        sets = combinations(free, min(len(removed), len(free)))
        added = min(sets, key=lambda c: (round(cost(kept + [foods[i] for i in c]), 6), c))
        new = [foods[i][0] for i in added]
        taken |= set(new)
        before, after = cost([f for f in foods if f[1]]), cost(kept + [foods[i] for i in added])
        for i, (food, _, _) in enumerate(removed):
            yield s["slot"], food, new[i] if i < len(new) else None, before, after


@pytest.mark.parametrize("seed", range(30))
def test_swaps_are_the_best_of_all_sets(seed):
    draw = random.Random(seed)
    slots, used = [], set()
    for name in ("breakfast", "lunch", "dinner"):
        foods = draw.sample(range(14), draw.randint(3, 9))
        chosen = set([f for f in foods if f not in used][:draw.randint(1, 3)])
        used |= chosen
        slots.append({"slot": name, "fdc_id": foods, "planned": [f in chosen for f in foods],
                      **{m: [float(draw.randint(0, 60)) for _ in foods] for m in MACROS},
                      **{t: float(draw.randint(20, 120)) for t in SLOT_TARGETS}})
    disliked = set(draw.sample(range(14), draw.choice([2, 5, 12])))
    got = list(swap_day(slots, np.array(sorted(disliked))))
    want = list(_tried(slots, disliked))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3:] for g in got] == [pytest.approx(w[3:]) for w in want]


def test_every_disliked_planned_food_gets_an_answer(spark, small_dir):
    disliked = {r.user_id: set(r.disliked_fdc_ids) for r in feedback.liked_disliked(spark, small_dir).collect()}
    run = planner.PlanningRun.from_tables(spark, small_dir)
    plan = run.daily_plan.select("request_id", "user_id", "slot", "fdc_id", "penalty").collect()
    want = {(r.request_id, r.slot, r.fdc_id): r.penalty for r in plan if r.fdc_id in disliked.get(r.user_id, ())}
    user = {r.request_id: r.user_id for r in plan}
    rows = insights.disliked_food_swaps(spark, small_dir).collect()
    assert want and len(rows) == len(want)
    assert {(r.request_id, r.slot, r.fdc_id): r.old_penalty for r in rows} == pytest.approx(want)
    eaten = {(r.request_id, r.fdc_id) for r in plan}
    new = [(r.request_id, r.new_fdc_id) for r in rows if r.new_fdc_id is not None]
    assert len(new) == len(set(new)) and not eaten & set(new)
    assert not any(food in disliked[user[request]] for request, food in new)
