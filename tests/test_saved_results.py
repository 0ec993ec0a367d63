"""Jobs that build on what earlier runs saved: users, rating model, profiles, event log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from mealframe.operators.feedback import parse_log_line, profiles_from_feedback
from mealframe.plans import models, users
from mealframe.sources.tables import complete_versions, path_exists, read_table
from mealframe.streaming.profiles import ProfileStore


def test_a_rating_beyond_doubles_is_null():
    line = '{"user_id": 1, "food_category_id": 2, "rating": ' + "9" * 400 + "}"
    assert parse_log_line(line)["rating"] is None and parse_log_line(line)["reason"] is None


def test_upsert_returns_the_users_of_its_registrations(spark, sf_dir, small_dir, scratch_dir):
    users.user_upsert(spark, sf_dir, scratch_dir)
    small = users.user_upsert(spark, small_dir, scratch_dir)
    want = {r.user_id for r in read_table(spark, small_dir, "registrations").select("user_id").collect()}
    got = [r.user_id for r in small.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert sorted(users.user_upsert(spark, small_dir, scratch_dir).collect()) == sorted(small.collect())


def test_profiles_take_the_earliest_copy_from_any_batch(spark, scratch_dir, small_dir):
    rows = read_table(spark, small_dir, "feedback")
    event = rows.where("fdc_id > 0 and would_eat_again is not null").first()
    early = rows.where(F.col("feedback_id") == event.feedback_id).limit(1).withColumn(
        "logged_at", F.lit(datetime(2020, 1, 1)).cast("timestamp_ntz")).withColumn("rating", F.lit(1.0)).withColumn(
        "would_eat_again", (1 - F.col("would_eat_again")).cast("int")).select(rows.columns)
    store = ProfileStore(spark, scratch_dir)
    store.merge(rows, store.next_batch_id())
    store.merge(early, store.next_batch_id())
    def listed(profiles):
        return {r.user_id: (r.liked_fdc_ids, r.disliked_fdc_ids, r.total_feedback, round(r.avg_rating, 9),
                            {c: (round(v["sum"], 9), v["count"]) for c, v in r.category_ratings.items()})
                for r in profiles.collect()}

    assert listed(store.profiles()) == listed(profiles_from_feedback(rows.unionByName(early)))
    assert listed(store.profiles()) != listed(profiles_from_feedback(rows))


def _files(spark, folder: str, part: str = "") -> list:
    rows = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
            .select("path", "modificationTime").collect())
    return sorted(tuple(r) for r in rows if part in r.path)


def test_rating_model_refreshes_only_for_new_events(spark, small_dir, scratch_dir):
    new = models.affinity_refresh(spark, small_dir, model_dir=scratch_dir)
    assert new.count() > 0 and new.select("predicted_rating").distinct().count() > 1
    files = _files(spark, f"{scratch_dir}/affinity")
    assert models.affinity_refresh(spark, small_dir, cut="2100-01-01", model_dir=scratch_dir).count() == 0
    again = models.affinity_refresh(spark, small_dir, model_dir=scratch_dir)
    assert sorted(again.collect()) == sorted(new.collect())
    assert files == _files(spark, f"{scratch_dir}/affinity")


def test_classifier_keeps_its_scaling_and_skips_few_events(spark, small_dir, scratch_dir):
    def saved(part):
        return _files(spark, f"{scratch_dir}/preference", f"/{part}/")

    past = models.preference_refresh(spark, small_dir, min_events=10 ** 9, model_dir=scratch_dir).collect()
    assert past and all(0 <= r.probability <= 1 for r in past)
    model, scaling = saved("model"), saved("scaling")
    few = models.preference_refresh(spark, small_dir, min_events=len(past) + 1, model_dir=scratch_dir)
    assert sorted(few.collect()) == sorted(past) and saved("model") == model
    new = models.preference_refresh(spark, small_dir, model_dir=scratch_dir).collect()
    assert sorted(new) != sorted(past) and saved("scaling") == scaling
    model = saved("model")
    assert sorted(models.preference_refresh(spark, small_dir, model_dir=scratch_dir).collect()) == sorted(new)
    assert saved("model") == model


def test_learning_cycles_build_on_each_other(spark, small_dir, scratch_dir):
    def listed(profiles):
        return sorted((r.user_id, r.total_feedback, r.liked_fdc_ids, round(r.avg_rating, 9)) for r in profiles.collect())

    first = models.learning_cycle(spark, small_dir, store_dir=f"{scratch_dir}/store")
    second = models.learning_cycle(spark, small_dir, store_dir=f"{scratch_dir}/store")
    assert listed(first) == listed(second) == listed(profiles_from_feedback(read_table(spark, small_dir, "feedback")))
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())
    assert complete_versions(spark, f"{scratch_dir}/store/models/preference")
    few = models.learning_cycle(spark, small_dir, min_records=10 ** 9, store_dir=f"{scratch_dir}/few")
    assert listed(few) == listed(first) and not path_exists(spark, f"{scratch_dir}/few/models/preference")
    assert models.learning_cycle(spark, scratch_dir, store_dir=f"{scratch_dir}/none").count() == 0
    assert not path_exists(spark, f"{scratch_dir}/none")


def test_without_a_saved_model_targets_are_the_formula(spark, small_dir, scratch_dir):
    got = models.predicted_targets(spark, small_dir, model_dir=scratch_dir)
    assert {r.source for r in got.collect()} == {"formula"}
    assert sorted(got.drop("source").collect()) == sorted(users.formula_targets(spark, small_dir).collect())
    planned = models.model_targets_plan(spark, small_dir, model_dir=scratch_dir)
    assert {r.source for r in planned.select("source").distinct().collect()} == {"formula"}


def test_targets_follow_the_formula_for_values_unseen_in_training(spark, sf_dir):
    run = models.ModelRun(spark, sf_dir)
    seen = run.trained_codes
    unseen = {r.user_id for field, codes in seen.items()
              for r in run.users.join(codes.select(F.col("value").alias(field)), field, "left_anti").collect()}
    assert unseen
    run.target_fit
    got = {r.user_id: r for r in models.predicted_targets(spark, sf_dir, model_dir=run.model_dir).collect()}
    assert {u for u, r in got.items() if r.source == "formula"} == unseen
    want = {r.user_id: r.target_kcal for r in users.formula_targets(spark, sf_dir).collect()}
    assert all(got[u].target_kcal == want[u] for u in unseen)
