"""Replacements for planned foods that a user would not eat again.

Disliked foods leave their meal, the others stay, and the best completion from the
meal's own candidates takes their place. A food is offered once a day at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealframe.operators.planner import MACROS, PROFILE_KEY, SLOT_TARGETS, with_pools
from mealframe.operators.search import best_set, penalty

SWAPS = "request_id bigint, slot string, fdc_id bigint, new_fdc_id bigint, old_penalty double, new_penalty double"


def swap_day(slots: list[dict], disliked: np.ndarray) -> Iterator[tuple]:
    """(slot, food, replacement or None, penalty before, penalty after) for every disliked food of a day.

    A slot holds its targets and, in candidate order, `fdc_id`, `planned` and the macros.
    Removed and added foods are paired in that order.
    """
    unfree = np.concatenate([disliked, *[np.asarray(s["fdc_id"])[np.asarray(s["planned"], bool)] for s in slots]])
    for slot in slots:
        foods, planned = np.asarray(slot["fdc_id"]), np.asarray(slot["planned"], bool)
        macros = np.array([slot[m] for m in MACROS], np.float64)
        targets = [slot[t] for t in SLOT_TARGETS]
        removed = planned & np.isin(foods, disliked)
        if not removed.any():
            continue
        free = np.flatnonzero(~np.isin(foods, unfree))
        kept = macros[:, planned & ~removed].sum(axis=1)
        n = min(int(removed.sum()), len(free))
        added = free[:0]
        if n:
            # Every candidate carries its share of what is kept, so each set is judged with all of it.
            added = free[best_set(*(macros[:, free] + kept[:, None] / n), n, *targets)[0]]
        before = float(penalty(*macros[:, planned].sum(axis=1), *targets))
        after = float(penalty(*(kept + macros[:, added].sum(axis=1)), *targets))
        unfree = np.concatenate([unfree, foods[added]])
        new = [int(f) for f in foods[added]] + [None] * (int(removed.sum()) - n)
        for old, replacement in zip(foods[removed], new):
            yield slot["slot"], int(old), replacement, before, after


def food_swaps(requests: DataFrame, chosen: DataFrame, slots: DataFrame, catalogue: DataFrame,
               disliked: DataFrame) -> DataFrame:
    """One row per planned food in its user's `disliked_fdc_ids`.

    Candidates are looked up for the profiles of the requests concerned only, once per
    profile; each request then brings its user's list to its profile's day.
    """
    planned = chosen.groupBy(*PROFILE_KEY).agg(F.collect_list("fdc_id").alias("foods"))
    concerned = (requests.select("request_id", "user_id", *PROFILE_KEY).join(planned, PROFILE_KEY)
                 .join(disliked.select("user_id", "disliked_fdc_ids"), "user_id")
                 .where(F.arrays_overlap("foods", "disliked_fdc_ids")).drop("foods", "user_id"))
    marks = chosen.groupBy(*PROFILE_KEY, "slot_order").agg(F.collect_list("fdc_id").alias("marks"))
    pools = with_pools(slots.join(concerned.select(*PROFILE_KEY).distinct(), PROFILE_KEY, "left_semi"), catalogue)
    marked = F.coalesce("marks", F.array().cast("array<bigint>"))
    foods = {"fdc_id": F.col("pool.fdc_id"),
             "planned": F.transform("pool", lambda f: F.array_contains(marked, f["fdc_id"])),
             **{m: F.transform(f"pool.{m}", lambda v: F.coalesce(v, F.lit(0.0))) for m in MACROS}}
    days = (pools.join(marks, [*PROFILE_KEY, "slot_order"], "left").groupBy(*PROFILE_KEY)
            .agg(F.sort_array(F.collect_list(F.struct("slot_order", "slot", *SLOT_TARGETS, *[
                values.alias(name) for name, values in foods.items()]))).alias("slots")))

    def swap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(request, *row) for request, slots, ids in batch.itertuples(index=False, name=None)
                    for row in swap_day(slots, np.asarray(ids, np.int64))]
            swaps = pd.DataFrame(rows, columns=["request_id", "slot", "fdc_id", "new_fdc_id", "old_penalty", "new_penalty"])
            yield swaps.astype({"new_fdc_id": "Int64"})

    return concerned.join(days, PROFILE_KEY).select("request_id", "slots", "disliked_fdc_ids").mapInPandas(swap, SWAPS)
