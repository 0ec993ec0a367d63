"""Rating model and classifier: folding in new rows against fits of all rows, on made-up ratings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealframe.operators import affinity as af
from mealframe.operators import classifier as cl


def _ratings(spark, users, seed=1):
    draw = np.random.default_rng(seed)
    taste, kind = draw.normal(size=(200, 2)), np.random.default_rng(9).normal(size=(28, 2))
    rows = [(u, c + 1, float(np.clip(3 + taste[u] @ kind[c] + draw.normal(0, 0.3), 1, 5)))
            for u in users for c in draw.integers(0, 28, 40).tolist()]
    return spark.createDataFrame(rows, "user_id long, food_category_id int, rating double")


def _by_pair(frame):
    return {(r.user_id, r.food_category_id): r.predicted_rating for r in frame.collect()}


@pytest.fixture(scope="module")
def fitted(spark):
    return af.fit_ratings(_ratings(spark, range(100)), penalty=0.05)


def test_ratings_are_predicted_better_than_by_the_mean(spark, fitted):
    pairs = _ratings(spark, range(100))
    error = F.sqrt(F.avg((F.col("predicted_rating") - F.col("rating")) ** 2))
    assert af.predicted_ratings(fitted, pairs).agg(error).first()[0] < 0.7 * pairs.agg(F.stddev_pop("rating")).first()[0]


def test_unseen_users_share_their_ratings(spark, fitted):
    unseen = spark.range(10 ** 12, 10 ** 12 + 50).select(F.col("id").alias("user_id"), F.explode(
        F.sequence(F.lit(1), F.lit(29))).alias("food_category_id"))
    got = _by_pair(af.predicted_ratings(fitted, unseen))
    assert len(got) == 50 * 29 and len({(c, r) for (_, c), r in got.items()}) == 29
    assert got[10 ** 12, 29] == pytest.approx(fitted.mean)


def test_folded_in_users_equal_those_of_one_pass(spark, fitted, scratch_dir):
    old, new = _ratings(spark, [3, 4]), _ratings(spark, [4, 150], seed=5)
    changed = af.with_new_ratings(fitted, new)
    assert {r.user_id for r in changed.collect()} == {4, 150}
    whole = af.fold_in(af.category_sums(_ratings(spark, range(100)).where("user_id = 4").unionByName(new)),
                       fitted.mean, fitted.shrinkage, fitted.penalty, fitted.categories)
    want = {r.user_id: [r.bias, *r.factors] for r in whole.collect()}
    assert all([r.bias, *r.factors] == pytest.approx(want[r.user_id]) for r in changed.collect())
    af.save_ratings(fitted, scratch_dir, None)
    af.save_new_ratings(changed, scratch_dir, None)
    loaded, _ = af.load_ratings(spark, scratch_dir)
    before, after = (_by_pair(af.predicted_ratings(m, old)) for m in (fitted, loaded))
    assert {u for (u, c), r in before.items() if after[u, c] != pytest.approx(r)} == {4}


def _labelled(spark, n, seed):
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(n, 3))
    y = draw.random(n) < 1 / (1 + np.exp(-(x @ [2.0, -1.0, 0.0] + 0.5)))
    return spark.createDataFrame([(r.tolist(), int(v)) for r, v in zip(x, y)], "inputs array<double>, label int")


def test_refreshed_classifier_is_close_to_one_of_all_rows(spark):
    past, new = _labelled(spark, 3000, 1), _labelled(spark, 300, 2)
    before = cl.fit_classifier(past, 3)
    assert np.abs(before.weights - [2, -1, 0, 0.5]).max() < 0.2
    refreshed, alone = cl.fit_classifier(new, 3, before), cl.fit_classifier(new, 3)
    whole = cl.fit_classifier(past.unionByName(new), 3)
    assert np.abs(refreshed.weights - whole.weights).max() < 0.01
    assert np.abs(alone.weights - whole.weights).max() > 0.1
    assert np.abs(refreshed.weights - before.weights).max() > 1e-3
