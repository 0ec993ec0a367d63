"""Model jobs: features, seeded splits, training, scoring and refresh cycles.

`ModelRun` wires the inputs (current users with goal targets, feedback events)
to the three models. Fitted models are saved under the shared storage folder as
versions, with the scaling statistics and code dictionaries that they need.
"""

from __future__ import annotations

import hashlib
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.functions.rules import N_CATEGORIES
from mealframe.operators import affinity as af
from mealframe.operators import classifier as cl
from mealframe.operators import feedback as fb
from mealframe.operators import models as md
from mealframe.operators.targets import (
    TARGET_COLUMNS, latest_registrations, with_formula_targets, with_goal_targets,
)
from mealframe.sources.tables import (
    complete_versions, cut_lineage, finish_version, job_dir, new_run_id, new_version, read_table, write_version,
)

log = logging.getLogger("mealframe")
SEED = 42
FLOORS = {"target_kcal": 800.0, "target_protein_g": 30.0, "target_fat_g": 20.0,
          "target_carbs_g": 20.0}


class ModelRun:
    def __init__(self, spark: SparkSession, data_dir: str, model_dir: str | None = None,
                 seed: int = SEED):
        self.spark = spark
        self.data_dir = data_dir
        self.model_dir = model_dir or job_dir(spark, "models", new_run_id())
        self.seed = seed

    @cached_property
    def profiles(self) -> DataFrame:
        return latest_registrations(read_table(self.spark, self.data_dir, "registrations"))

    @cached_property
    def users(self) -> DataFrame:
        """Current profiles with goal-formula targets (the training labels)."""
        return with_goal_targets(self.profiles)

    @cached_property
    def feedback(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "feedback")

    @cached_property
    def events(self) -> DataFrame:
        """Distinct, defaulted events, stored once: every model reads them."""
        return cut_lineage(fb.events(self.feedback), "events")

    @cached_property
    def _target(self):
        feats, scaling, dicts = md.target_features(self.users)
        dicts = {f: cut_lineage(d, f"codes-{f}") for f, d in dicts.items()}
        coded, _ = md.encode_fields(self.users, dicts)
        feats = feats.join(coded.select("user_id", F.col("goal_code").alias("_goal_raw")),
                           "user_id")
        return cut_lineage(feats, "target-features"), cut_lineage(scaling, "target-scaling"), dicts

    @property
    def target_features(self) -> DataFrame:
        return self._target[0].drop("_goal_raw")

    @property
    def dictionaries(self) -> dict:
        return self._target[2]

    @cached_property
    def scoring_features(self) -> DataFrame:
        return cut_lineage(md.scoring_features(self.scoring_inputs, self.scoring_scaling), "scoring-features")

    @cached_property
    def scoring_inputs(self) -> DataFrame:
        return cut_lineage(md.scoring_inputs(self.events, self.users, self.dictionaries), "scoring-inputs")

    @cached_property
    def scoring_scaling(self) -> DataFrame:
        return cut_lineage(md.fit_scaling(self.scoring_inputs, md.USER_FEATURES), "scoring-scaling")

    @cached_property
    def model_splits(self) -> dict:
        """Per-model split tables, each stored once so train and validation agree."""
        return {}

    def split_of(self, model: str) -> DataFrame:
        if model not in self.model_splits:
            if model == "target":
                ids = self.target_features.select(F.col("user_id").alias("id"))
                df = md.seeded_split(ids, "target", self.seed)
            elif model == "preference":
                ids = self.scoring_features.select(F.col("feedback_id").alias("id"), "label")
                df = md.seeded_split(ids, "preference", self.seed, label="label")
            else:
                ids = self.events.select(F.col("feedback_id").alias("id"))
                df = md.seeded_split(ids, "affinity", self.seed)
            self.model_splits[model] = cut_lineage(df, f"split-{model}")
        return self.model_splits[model]

    @property
    def splits(self) -> DataFrame:
        return (self.split_of("target").unionByName(self.split_of("preference"))
                .unionByName(self.split_of("affinity")))

    def _split(self, df: DataFrame, model: str, key: str, which: str) -> DataFrame:
        s = self.split_of(model).where(F.col("split") == which)
        return df.join(s.select(F.col("id").alias(key)), key, "left_semi")

    # ----------------------------------------------------------------- target model

    @cached_property
    def goal_codes(self) -> list[int]:
        return sorted(r[0] for r in self.dictionaries["dietary_goal"].select("goal_code").collect())

    def _with_raw_goal(self, scaled: DataFrame) -> DataFrame:
        raw = self._target[0].select("user_id", "_goal_raw")
        return scaled.drop("_goal_raw").join(raw, "user_id")

    @cached_property
    def trained_codes(self) -> dict[str, DataFrame]:
        """The codes of the values that the target model saw in its training rows."""
        train = self._split(self.users, "target", "user_id", "train")
        return {field: cut_lineage(codes.join(train.select(F.col(field).alias("value")).distinct(),
                                              "value", "left_semi"), f"trained-{field}")
                for field, codes in self.dictionaries.items()}

    @cached_property
    def target_fit(self) -> dict:
        train = cut_lineage(self._with_raw_goal(
            self._split(self.target_features, "target", "user_id", "train")), "target-train")
        models = md.fit_target_model(train, self.goal_codes)
        path = new_version(f"{self.model_dir}/target")
        md.save_target_model(models, self._target[1], self.trained_codes, self.goal_codes, path)
        finish_version(self.spark, path)
        return models

    def target_validation(self) -> DataFrame:
        """Validation users' predictions in original units."""
        valid = self._with_raw_goal(self._split(self.target_features, "target", "user_id",
                                                "validation"))
        pred = md.predict_targets(self.target_fit, valid, self.goal_codes)
        scaling = self._target[1]
        out = pred.crossJoin(F.broadcast(scaling))
        return out.select("user_id", *[
            (F.col("pred_" + t) * F.col(t + "__sd") + F.col(t + "__mean")).alias(t)
            for t in TARGET_COLUMNS])

    def target_mse(self) -> float:
        valid = self._with_raw_goal(self._split(self.target_features, "target", "user_id",
                                                "validation"))
        pred = md.predict_targets(self.target_fit, valid, self.goal_codes)
        err = sum((F.col("pred_" + t) - F.col(t)) ** 2 for t in TARGET_COLUMNS) / len(TARGET_COLUMNS)
        return pred.agg(F.avg(err)).first()[0]

    # ----------------------------------------------------------------- preference model

    @cached_property
    def preference_fit(self) -> cl.Classifier:
        train = cut_lineage(self._split(self.scoring_features, "preference", "feedback_id",
                                        "train"), "preference-train")
        model = cl.fit_classifier(md.preference_inputs(train), md.N_PREFERENCE_INPUTS)
        model.learnt_until = self.events.agg(F.max("logged_at")).first()[0]
        self.save_preference(model)
        return model

    def save_preference(self, model: cl.Classifier) -> None:
        """Save the classifier with the scaling and codes that its inputs need."""
        path = new_version(f"{self.model_dir}/preference")
        self.scoring_scaling.write.parquet(f"{path}/scaling")
        md.save_codes(self.dictionaries, path)
        cl.save_classifier(self.spark, model, f"{path}/model")
        finish_version(self.spark, path)

    def preference_validation(self) -> DataFrame:
        valid = self._split(self.scoring_features, "preference", "feedback_id", "validation")
        return md.preference_inputs(valid).select(
            "feedback_id", self.preference_fit.probability(F.col("inputs")).alias("probability"), "label")

    # ----------------------------------------------------------------- affinity model

    def _rated(self, events: DataFrame) -> DataFrame:
        return events.select("feedback_id", "user_id", "food_category_id", "rating", "logged_at")

    def fit_affinity(self, events: DataFrame) -> af.RatingModel:
        """Fit the rating model to `events` and save it."""
        rated = cut_lineage(self._rated(events), "affinity-train")
        fit = af.fit_ratings(rated, seed=self.seed)
        af.save_ratings(fit, f"{self.model_dir}/affinity", rated.agg(F.max("logged_at")).first()[0])
        return fit

    @cached_property
    def affinity_fit(self) -> af.RatingModel:
        return self.fit_affinity(self._split(self.events, "affinity", "feedback_id", "train"))

    def affinity_validation(self) -> DataFrame:
        valid = self._split(self.events, "affinity", "feedback_id", "validation")
        return af.predicted_ratings(self.affinity_fit, valid.select(
            "feedback_id", "user_id", "food_category_id", "rating"))

    def affinity_scores(self) -> DataFrame:
        pairs = self.profiles.select("user_id", F.explode(
            F.sequence(F.lit(1), F.lit(N_CATEGORIES))).alias("food_category_id"))
        return af.predicted_ratings(self.affinity_fit, pairs).select(
            "user_id", "food_category_id", F.col("predicted_rating").alias("score"))


def saved_target_predictions(profiles: DataFrame, path: str) -> DataFrame:
    """Targets of the newest model saved in `path`, raised to their floors.

    A profile with a value that no training row had gets the serving formula, and
    so do all profiles where no model is saved.
    """
    spark = profiles.sparkSession
    formula = with_formula_targets(profiles).select("user_id", *TARGET_COLUMNS)
    saved = complete_versions(spark, path)
    if not saved:
        return formula.withColumn("source", F.lit("formula"))
    models, scaling, codes, goals = md.load_target_model(spark, saved[-1])
    coded, _ = md.encode_fields(with_goal_targets(profiles), codes)
    known = coded.dropna(subset=md.CODE_COLUMNS).select(
        "user_id", *md.TARGET_INPUTS, F.col("goal_code").alias("_goal_raw"))
    inputs = scaling.select(*[c for c in scaling.columns if c.split("__")[0] in md.TARGET_INPUTS])
    predicted = md.predict_targets(models, md.apply_scaling(known, inputs, md.TARGET_INPUTS), goals)
    predicted = predicted.crossJoin(F.broadcast(scaling)).select("user_id", F.struct(*[
        F.greatest(F.col("pred_" + t) * F.col(t + "__sd") + F.col(t + "__mean"), F.lit(FLOORS[t])).alias(t)
        for t in TARGET_COLUMNS]).alias("model"))
    return formula.join(predicted, "user_id", "left").select(
        "user_id", *[F.when(F.col("model").isNotNull(), F.col(f"model.{t}")).otherwise(F.col(t)).alias(t)
                     for t in TARGET_COLUMNS],
        F.when(F.col("model").isNotNull(), F.lit("model")).otherwise(F.lit("formula")).alias("source"))


def _target_model_path(spark: SparkSession, data_dir: str, model_dir: str | None) -> str:
    """The saved target model in `model_dir`; without a folder, one fitted now."""
    if model_dir is None:
        run = ModelRun(spark, data_dir)
        run.target_fit
        model_dir = run.model_dir
    return f"{model_dir}/target"


# --------------------------------------------------------------------------- queries

def target_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelRun(spark, data_dir).target_features


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelRun(spark, data_dir).scoring_features


def train_validation_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return ModelRun(spark, data_dir, seed=seed).splits


def target_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the target model; return validation predictions."""
    return ModelRun(spark, data_dir).target_validation()


def predicted_targets(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every user's targets by the model saved in `model_dir`, or by one fitted and saved first."""
    profiles = latest_registrations(read_table(spark, data_dir, "registrations"))
    return saved_target_predictions(profiles, _target_model_path(spark, data_dir, model_dir))


def preference_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelRun(spark, data_dir).preference_validation().select("feedback_id", "probability")


def affinity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelRun(spark, data_dir).affinity_validation().select(
        "feedback_id", "user_id", "food_category_id", "predicted_rating")


def affinity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelRun(spark, data_dir).affinity_scores()


def top_affinities(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Each user's five best-scored categories beside their feedback count."""
    from pyspark.sql import Window
    run = ModelRun(spark, data_dir)
    scores = run.affinity_scores()
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("food_category_id"))
    top = scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
    stats = fb.user_rating_stats(fb.category_partials(run.events))
    return (top.join(stats.select("user_id", "total_feedback"), "user_id", "left")
            .select("user_id", "rank", "food_category_id", "score",
                    F.coalesce("total_feedback", F.lit(0)).cast("long").alias("total_feedback")))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation metrics of the three models, one row per (model, metric)."""
    run = ModelRun(spark, data_dir)
    valid = run._with_raw_goal(run._split(run.target_features, "target", "user_id", "validation"))
    pred = md.predict_targets(run.target_fit, valid, run.goal_codes)
    sq = sum((F.col("pred_" + t) - F.col(t)) ** 2 for t in TARGET_COLUMNS) / len(TARGET_COLUMNS)
    target = pred.agg(F.lit("target").alias("model"), F.lit("mse").alias("metric"),
                      F.avg(sq).alias("value"))
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-7)), F.lit(1 - 1e-7))
    y = F.col("label").cast("double")
    pv = run.preference_validation()
    loss = pv.agg(F.lit("preference").alias("model"), F.lit("log_loss").alias("metric"),
                  F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("value"))
    acc = pv.agg(F.lit("preference").alias("model"), F.lit("accuracy").alias("metric"),
                 F.avg(((F.col("probability") > 0.5).cast("double") == y).cast("double"))
                 .alias("value"))
    av = run.affinity_validation()
    aff = av.agg(F.lit("affinity").alias("model"), F.lit("rmse").alias("metric"),
                 F.sqrt(F.avg((F.col("predicted_rating") - F.col("rating")) ** 2)).alias("value"))
    return target.unionByName(loss).unionByName(acc).unionByName(aff)


def model_training(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                   ) -> DataFrame:
    """Train and save all three models; return where each was saved."""
    run = ModelRun(spark, data_dir, model_dir)
    run.target_fit
    run.preference_fit
    run.affinity_fit
    return spark.createDataFrame(
        [("target", f"{run.model_dir}/target"), ("preference", f"{run.model_dir}/preference"),
         ("affinity", f"{run.model_dir}/affinity")], "model string, path string")


def _since(events: DataFrame, cut: str | None) -> DataFrame:
    return events if cut is None else events.where(F.col("logged_at") >= F.lit(cut).cast("timestamp_ntz"))


def _refresh_affinity(run: ModelRun, cut: str | None) -> DataFrame:
    path = f"{run.model_dir}/affinity"
    new = run._rated(_since(run.events, cut))
    if not complete_versions(run.spark, path):
        past = run.events if cut is None else run.events.where(F.col("logged_at") < F.lit(cut).cast("timestamp_ntz"))
        run.fit_affinity(run.events if past.isEmpty() else past)
    model, learnt_until = af.load_ratings(run.spark, path)
    unlearnt = new if learnt_until is None else new.where(F.col("logged_at") > F.lit(learnt_until))
    latest = unlearnt.agg(F.max("logged_at")).first()[0]
    if latest is not None:
        af.save_new_ratings(af.with_new_ratings(model, unlearnt), path, latest)
        model, _ = af.load_ratings(run.spark, path)
    return af.predicted_ratings(model, new.drop("logged_at"))


def _refresh_preference(run: ModelRun, cut: str | None, min_events: int) -> DataFrame:
    folder = f"{run.model_dir}/preference"
    events = _since(run.events, cut)
    if not complete_versions(run.spark, folder):
        past = run.events.join(events, "feedback_id", "left_anti")
        past = run.events if past.isEmpty() else past
        rows = run.scoring_features.join(past, "feedback_id", "left_semi")
        if rows.isEmpty():
            return rows.select("feedback_id", F.lit(None).cast("double").alias("probability"))
        model = cl.fit_classifier(md.preference_inputs(rows), md.N_PREFERENCE_INPUTS)
        model.learnt_until = past.agg(F.max("logged_at")).first()[0]
        run.save_preference(model)
    path = complete_versions(run.spark, folder)[-1]
    model = cl.load_classifier(run.spark, f"{path}/model")
    inputs = md.scoring_inputs(events, run.users, md.load_codes(run.spark, path))
    scored = cut_lineage(md.preference_inputs(md.scoring_features(
        inputs, run.spark.read.parquet(f"{path}/scaling"))), "refresh-features")
    unlearnt = events if model.learnt_until is None else events.where(F.col("logged_at") > F.lit(model.learnt_until))
    new = scored.join(unlearnt, "feedback_id", "left_semi")
    if new.count() >= max(min_events, 1):
        model = cl.fit_classifier(new, md.N_PREFERENCE_INPUTS, model)
        model.learnt_until = unlearnt.agg(F.max("logged_at")).first()[0]
        cl.save_classifier(run.spark, model, f"{path}/model")
    return scored.select("feedback_id", model.probability(F.col("inputs")).alias("probability"))


def affinity_refresh(spark: SparkSession, data_dir: str, cut: str = "2025-07-01",
                     model_dir: str | None = None) -> DataFrame:
    """Take feedback that arrived at or after `cut` into the saved rating model.

    Only the users with events that the model has not learnt yet change: their bias and
    factors are solved anew from their own sums, with the categories as they are. Events
    up to the latest log time that the model has learnt do not count again. Where no model
    is saved yet, one is first fitted on the past events. Returns the new events'
    predicted ratings.
    """
    return _refresh_affinity(ModelRun(spark, data_dir, model_dir), cut)


def preference_refresh(spark: SparkSession, data_dir: str, cut: str = "2025-07-01",
                       min_events: int = 10, model_dir: str | None = None) -> DataFrame:
    """Continue training the saved classifier on new events from registered users.

    New are events logged at or after `cut` and after all that the model has learnt. The
    fit starts from the saved weights and is held to them as firmly as the rows behind them
    ask for; scaling and codes stay. Fewer than `min_events` new events leave the model
    unchanged; where none is saved yet, it is first fitted on the past events. Returns the
    probabilities of all events since `cut` under the resulting model.
    """
    return _refresh_preference(ModelRun(spark, data_dir, model_dir), cut, min_events)


def learning_cycle(spark: SparkSession, data_dir: str, min_records: int = 50,
                   store_dir: str | None = None) -> DataFrame:
    """Refresh the saved models when there is feedback, then rebuild the profiles.

    Works on one fixed snapshot of the feedback table. Models and profile snapshots
    last in `store_dir`, by default one for each data folder, so a cycle goes on from
    the one before. Each cycle writes a new snapshot of the profiles of all events
    and returns it. Without feedback nothing is written and no row returned.
    """
    own = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    store_dir = store_dir or job_dir(spark, "learning", own)
    run = ModelRun(spark, data_dir, f"{store_dir}/models")
    n = run.feedback.count()
    if n == 0:
        log.info("learning cycle: no feedback, nothing refreshed")
        return fb.profiles_from_feedback(run.feedback)
    _refresh_affinity(run, cut=None)
    refreshed = ["affinity"]
    if n >= min_records:
        _refresh_preference(run, cut=None, min_events=1)
        refreshed.append("preference")
    profiles = write_version(fb.profiles_from_feedback(run.feedback), f"{store_dir}/profiles")
    log.info("learning cycle: %d records used; refreshed %s", n, ", ".join(refreshed))
    return profiles


def model_targets_plan(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Plan every request as the weekly planner does, under model-predicted targets."""
    from mealframe.operators import planner as pl
    from mealframe.plans.catalogue import catalogue
    from mealframe.plans.planner import FOOD_OUT, PlanningRun

    requests = read_table(spark, data_dir, "plan_requests")
    profiles = pl.request_profiles(requests).select(
        F.col("request_id").alias("user_id"), *[c for c in md.PROFILE_INPUTS])
    predicted = saved_target_predictions(profiles, _target_model_path(spark, data_dir, model_dir)) \
        .withColumnRenamed("user_id", "request_id")

    class ModelTargetRun(PlanningRun):
        @cached_property
        def requests(self) -> DataFrame:
            base = pl.request_profiles(self.raw_requests).drop(*TARGET_COLUMNS)
            return pl.plan_days(pl.with_plan_key(base.join(predicted, "request_id")))

    plan = ModelTargetRun(requests, catalogue(spark, data_dir))
    rows = plan.weekly.join(plan.requests.select("request_id", *TARGET_COLUMNS, "source"),
                            "request_id")
    return rows.select("request_id", "user_id", F.col("day_index").cast("int"), "date",
                       "day_name", "slot", "item_order", *FOOD_OUT, *TARGET_COLUMNS, "source")
