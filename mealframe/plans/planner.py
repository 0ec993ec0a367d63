"""Meal-planning jobs over the plan-request table.

`weekly_meal_plan` is the production job: it plans every request, writes one
plan document and one text report per request, and a latest-plan table keyed by
user. The other functions expose single steps for inspection and tests. All of
them share `PlanningRun`, which wires requests, profiles, pools and choices.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.functions.columns import round_half_even
from mealframe.operators import documents as docs
from mealframe.operators import planner as pl
from mealframe.plans.catalogue import catalogue
from mealframe.sources.tables import (
    complete_versions, cut_lineage, finish_version, job_dir, new_run_id, new_version, read_table, write_parquet,
)
from mealframe.streaming.requests import accepted_requests, take_in_submissions

FOOD_OUT = ["fdc_id", "name", "category", "serving_g", "energy_kcal", "protein_g", "fat_g",
            "carbs_g", "fiber_g"]
WEEKLY_COLUMNS = ["request_id", "user_id", "day_index", "date", "day_name", "slot",
                  "item_order", *FOOD_OUT]


class PlanningRun:
    """Lazily built frames of one planning run over requests and a catalogue."""

    def __init__(self, requests: DataFrame, catalogue_df: DataFrame,
                 k: int = pl.CANDIDATES_PER_SLOT, materialise: bool = True):
        self.raw_requests = requests
        self.catalogue = catalogue_df
        self.k = k
        self.materialise = materialise

    def _keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a stage that later stages read more than once.

        The reliable checkpoint lives in the cluster's shared checkpoint folder,
        so a lost executor does not force the stage (for instance the set search)
        to run again, and later plans start from the stored rows.
        """
        return cut_lineage(df) if self.materialise else df

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "PlanningRun":
        return cls(read_table(spark, data_dir, "plan_requests"), catalogue(spark, data_dir))

    @cached_property
    def requests(self) -> DataFrame:
        """One row per request: defaulted profile, targets, plan key and days."""
        return pl.plan_days(pl.with_plan_key(pl.request_profiles(self.raw_requests)))

    @cached_property
    def request_slots(self) -> DataFrame:
        return pl.expand_slots(self.requests)

    @cached_property
    def profile_slots(self) -> DataFrame:
        return pl.profile_slots(self.requests)

    @cached_property
    def pools(self) -> DataFrame:
        """Profile slots with their candidates, looked up again by each use: stored, they are large."""
        return pl.with_pools(self.profile_slots, self.catalogue, self.k)

    @cached_property
    def day_choice(self) -> DataFrame:
        """Profile-level in-order choice, never reusing a food within the day."""
        return self._keep(pl.solve_days(self.profile_slots, self.catalogue, self.k))

    def per_request(self, profile_rows: DataFrame) -> DataFrame:
        """Attach profile-level rows to every request with that profile.

        Requests are far larger in memory than their files suggest, so they are not broadcast.
        """
        req = self.requests.select("request_id", "user_id", *pl.PROFILE_KEY)
        return req.hint("merge").join(profile_rows, pl.PROFILE_KEY).drop(*pl.PROFILE_KEY)

    @cached_property
    def daily_plan(self) -> DataFrame:
        return self.per_request(self.day_choice)

    @cached_property
    def day_foods(self) -> DataFrame:
        """Chosen foods with formatted fields, once per profile, then per request."""
        picked = docs.food_fields(self.day_choice, self.catalogue)
        return self.per_request(picked)

    @cached_property
    def weekly(self) -> DataFrame:
        days = self.requests.select("request_id", "n_days", "plan_start")
        return pl.expand_days(self.day_foods.join(days, "request_id"))

    @cached_property
    def documents(self) -> DataFrame:
        return docs.plan_documents(self.requests, self.day_foods)


def _run(spark: SparkSession, data_dir: str) -> PlanningRun:
    return PlanningRun.from_tables(spark, data_dir)


def plan_request_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One valid, complete plan request per client key, from a stream of submissions with retries."""
    out_dir = out_dir or job_dir(spark, "plan_request_intake", new_run_id())
    take_in_submissions(spark, f"{data_dir.rstrip('/')}/plan_submissions.parquet", out_dir)
    return accepted_requests(spark, out_dir)


def meal_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered slots of every request with normalised shares and slot targets."""
    return _run(spark, data_dir).request_slots.select(
        "request_id", "slot_order", "slot", "share", *pl.SLOT_TARGETS, "n_foods")


def diet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foods each requested diet allows."""
    run = _run(spark, data_dir)
    diets = run.requests.select("diet_type", "diet_rule").distinct()
    foods = run.catalogue.select("fdc_id", "food_category_id")
    allowed = (foods.withColumn("diet_rule", F.explode(F.array(
        *[F.lit(d) for d in [pl.UNRESTRICTED] + list(pl.DIET_CATEGORIES)])))
        .where(pl.diet_allows(F.col("diet_rule"), F.col("food_category_id"))))
    return diets.join(allowed, "diet_rule").select("diet_type", "fdc_id")


def allergen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foods left for each requested allergy."""
    run = _run(spark, data_dir)
    allergies = run.requests.select("food_allergy", "allergy_rule").distinct()
    foods = run.catalogue.select("fdc_id", "food_category_id")
    allowed = (foods.withColumn("allergy_rule", F.explode(F.array(
        *[F.lit(a) for a in [pl.UNRESTRICTED] + list(pl.ALLERGEN_CATEGORIES)])))
        .where(pl.allergy_allows(F.col("allergy_rule"), F.col("food_category_id"))))
    return allergies.join(allowed, "allergy_rule").select("food_allergy", "fdc_id")


def calorie_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible foods inside each requested slot's calorie band."""
    run = _run(spark, data_dir)
    counts = pl.band_counts(run.profile_slots, run.catalogue)
    per_slot = counts.select(*pl.PROFILE_KEY, "slot_order", "slot", "n_in_band")
    return run.per_request(per_slot).select("request_id", "slot", "n_in_band")


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 150 densest band foods of every requested slot."""
    run = _run(spark, data_dir)
    slots = run.request_slots.select("request_id", "slot", *pl.BAND)
    return pl.slot_pools(slots, run.catalogue, run.k).select(
        "request_id", "slot", "candidate_rank", "fdc_id", "nutrient_density_score")


def optimal_meal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best set per requested slot, each slot on its own."""
    run = _run(spark, data_dir)
    chosen = pl.solve_days(run.profile_slots, run.catalogue, run.k, exclude_used=False)
    return run.per_request(chosen).select("request_id", "slot", "fdc_id", "candidate_rank",
                                          "penalty")


def greedy_meal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy picks per requested slot under the 1.15 x calorie ceiling."""
    run = _run(spark, data_dir)
    picks = pl.greedy_sets(run.pools)
    return run.per_request(picks).select("request_id", "slot", "pick_order", "fdc_id", "method")


def daily_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-order best sets of every requested day, no food repeated within a day."""
    return _run(spark, data_dir).daily_plan.select(
        "request_id", "slot_order", "slot", "item_order", "fdc_id", "penalty")


def variety_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pools minus foods chosen for earlier slots of the same day."""
    run = _run(spark, data_dir)
    picked = run.day_choice.groupBy(*pl.PROFILE_KEY).agg(
        F.collect_list(F.struct("slot_order", "fdc_id")).alias("picked"))
    earlier = F.transform(F.filter("picked", lambda p: p["slot_order"] < F.col("slot_order")), lambda p: p["fdc_id"])
    slots = run.request_slots.select("request_id", "slot_order", "slot", *pl.PROFILE_KEY, "band_lo", "band_hi").join(
        picked, pl.PROFILE_KEY).select("request_id", "slot", *pl.BAND, earlier.alias("earlier"))
    return pl.slot_pools(slots, run.catalogue, run.k).where(~F.array_contains("earlier", F.col("fdc_id"))).select(
        "request_id", "slot", "candidate_rank", "fdc_id")


def multi_day_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily plan repeated over each request's days with dates and day names."""
    run = _run(spark, data_dir)
    days = run.requests.select("request_id", "n_days", "plan_start")
    out = pl.expand_days(run.daily_plan.join(days, "request_id"))
    return out.select("request_id", F.col("day_index").cast("int"), "date", "day_name", "slot",
                      "item_order", "fdc_id")


def _request_sums(run: PlanningRun) -> DataFrame:
    foods = run.day_choice.join(run.catalogue.select("fdc_id", *pl.MACROS), "fdc_id")
    sums = foods.groupBy(*pl.PROFILE_KEY).agg(*[F.sum(m).alias("_t_" + m) for m in pl.MACROS])
    return run.per_request(sums)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded day sums of the chosen foods beside the day targets."""
    run = _run(spark, data_dir)
    sums = _request_sums(run).join(
        run.requests.select("request_id", *pl.TARGET_COLUMNS), "request_id")
    return sums.select("request_id",
                       *[F.col("_t_" + m).alias(t) for m, t in zip(
                           pl.MACROS, ["total_kcal", "total_protein_g", "total_fat_g",
                                       "total_carbs_g"])],
                       *pl.TARGET_COLUMNS)


def meal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meal food counts and sums rounded to one decimal."""
    run = _run(spark, data_dir)
    foods = run.day_choice.join(run.catalogue.select("fdc_id", *pl.MACROS), "fdc_id")
    sums = foods.groupBy(*pl.PROFILE_KEY, "slot").agg(
        F.count(F.lit(1)).alias("n_foods"),
        *[round_half_even(F.sum(m), 1).alias(m) for m in pl.MACROS])
    return run.per_request(sums).select("request_id", "slot", "n_foods", *pl.MACROS)


def plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty planned day's calories and macros to one decimal."""
    run = _run(spark, data_dir)
    sums = _request_sums(run).join(
        run.requests.select("request_id", "n_days", "plan_start"), "request_id")
    days = pl.expand_days(sums)
    return days.select("request_id", F.col("day_index").cast("int"),
                       round_half_even("_t_energy_kcal", 1).alias("kcal"),
                       *[round_half_even("_t_" + m, 1).alias(m) for m in pl.MACROS[1:]])


def plan_candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diet and allergy, how many requested slots have too few candidates to fill them.

    Such slots get smaller meals, or none, so they show where the catalogue is too thin.
    """
    run = _run(spark, data_dir)
    counts = pl.band_counts(run.profile_slots, run.catalogue).groupBy(*pl.PROFILE_KEY).agg(
        F.count("*").alias("slots"), F.count_if(F.col("n_in_band") < F.col("n_foods")).alias("thin_slots"))
    return (run.requests.join(counts, pl.PROFILE_KEY).groupBy("diet_type", "food_allergy")
            .agg(F.sum("slots").alias("slots"), F.sum("thin_slots").alias("thin_slots"))
            .withColumn("thin_share", F.col("thin_slots") / F.col("slots")))


def plan_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dietary goal, how many requests get days that meet each target within the planner's margins."""
    run = _run(spark, data_dir)
    sums = _request_sums(run).drop("user_id")
    kcal, protein, fat, carbs = (F.col("_t_" + m) for m in pl.MACROS)
    slack = F.lit(1e-6)
    met = {
        "kcal_met": (kcal >= 0.9 * F.col("target_kcal") - slack) & (kcal <= 1.1 * F.col("target_kcal") + slack),
        "protein_met": protein >= 0.85 * F.col("target_protein_g") - slack,
        "fat_met": fat <= 1.2 * F.col("target_fat_g") + slack,
        "carbs_met": carbs <= 1.2 * F.col("target_carbs_g") + slack,
    }
    rows = run.requests.select("request_id", "dietary_goal", *pl.TARGET_COLUMNS).join(sums, "request_id", "left")
    rows = rows.withColumns(met).withColumn("all_met", F.expr(" and ".join(f"({c})" for c in met)))
    return rows.groupBy("dietary_goal").agg(
        F.count("*").alias("requests"), *[F.count_if(c).alias(c) for c in (*met, "all_met")])


def plan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable fixed-width report per request."""
    return docs.plan_report(_run(spark, data_dir).documents)


def weekly_rows(run: PlanningRun) -> DataFrame:
    return run.weekly.select("request_id", "user_id", F.col("day_index").cast("int"), "date",
                             "day_name", "slot", "item_order", *FOOD_OUT)


def write_plans(run: PlanningRun, out_dir: str, before: str | None = None) -> None:
    """Write plan documents (JSON), reports (text) and the latest plan per user.

    `before` is where an earlier call wrote; users' latest plans there count too.
    """
    spark = run.catalogue.sparkSession
    run.documents.write.mode("overwrite").json(f"{out_dir}/documents")
    saved = spark.read.schema(docs.PLAN_DOCUMENT_SCHEMA).json(f"{out_dir}/documents")
    (docs.plan_report(saved)
     .select(F.concat_ws("\n", F.format_string("### request %d user %d", "request_id", "user_id"),
                         "report").alias("value"))
     .write.mode("overwrite").text(f"{out_dir}/reports"))
    if before is not None:
        earlier = spark.read.parquet(f"{before}/latest_by_user")
        saved = saved.unionByName(earlier.join(saved.select("request_id"), "request_id", "left_anti"))
    latest = (saved.groupBy("user_id")
              .agg(F.max(F.struct("requested_at", "request_id")).alias("_l"))
              .select("user_id", F.col("_l.request_id").alias("request_id")))
    write_parquet(saved.join(latest, ["user_id", "request_id"], "left_semi")
                  .repartitionByRange("user_id").sortWithinPartitions("user_id"),
                  f"{out_dir}/latest_by_user")


def fetch_user_plan(spark: SparkSession, folder: str, user_id: int) -> DataFrame:
    """The latest plan document of one user among all planned into `folder` (a pushed-down filter)."""
    return spark.read.parquet(f"{complete_versions(spark, folder)[-1]}/latest_by_user").where(
        F.col("user_id") == user_id)


def weekly_meal_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     ) -> DataFrame:
    """Plan every request over its days; write documents, reports and latest plans.

    Each run writes a version of its own in `out_dir`, by default one folder for each data
    folder. Users without a new request keep their latest plan from the version before.
    """
    run = _run(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "plans", hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])
    before, path = complete_versions(spark, out_dir), new_version(out_dir)
    write_plans(run, path, before[-1] if before else None)
    finish_version(spark, path)
    return weekly_rows(run)


def latest_user_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most recent request with its day count and planned rows."""
    run = _run(spark, data_dir)
    req = run.requests
    latest = (req.groupBy("user_id")
              .agg(F.max(F.struct("requested_at", "request_id", "n_days")).alias("_l"))
              .select("user_id", F.col("_l.request_id").alias("request_id"),
                      F.col("_l.n_days").alias("n_days")))
    per_day = run.daily_plan.groupBy("request_id").agg(F.count(F.lit(1)).alias("_per_day"))
    out = latest.join(per_day, "request_id", "left")
    n_items = F.coalesce(F.col("_per_day"), F.lit(0)) * F.greatest(F.col("n_days"), F.lit(0))
    return out.select("user_id", "request_id", F.col("n_days").cast("int"),
                      n_items.cast("long").alias("n_items"))


def plan_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested plan document per request: days, meals and foods with totals."""
    return _run(spark, data_dir).documents


# Check SQL for DuckDB: ordered slots, normalised shares and slot targets per request.
MEAL_SLOTS_SQL = """
WITH r AS (
  SELECT request_id, "user".age AS age, "user".weight_kg AS w, "user".height_cm AS h,
    coalesce("user".gender, 'male') AS gender,
    coalesce("user".activity_level, 'moderate') AS act,
    coalesce("user".dietary_goal, 'maintenance') AS goal,
    least(greatest(coalesce("user".meals_per_day, 3), 0), 3) AS meals,
    greatest(coalesce("user".snacks_per_day, 1), 0) AS snacks
  FROM plan_requests),
k AS (
  SELECT *, round_even((10.0 * w + 6.25 * h - 5.0 * age
       + CASE WHEN gender = 'male' THEN 5.0 ELSE -161.0 END)
    * CASE act WHEN 'sedentary' THEN 1.2 WHEN 'light' THEN 1.375 WHEN 'moderate' THEN 1.55
        WHEN 'active' THEN 1.725 WHEN 'very_active' THEN 1.9 ELSE 1.55 END
    * CASE goal WHEN 'weight_loss' THEN 0.80 WHEN 'muscle_gain' THEN 1.10
        WHEN 'heart_health' THEN 0.95 WHEN 'diabetic_control' THEN 0.90 ELSE 1.00 END::DOUBLE, 0)
      AS kcal,
    round_even(1.6 * w, 0) AS protein
  FROM r),
f AS (SELECT *, round_even(kcal * 0.25 / 9.0 * 10, 0) / 10 AS fat FROM k),
t AS (SELECT *, greatest(round_even((kcal - 4.0 * protein - 9.0 * fat) / 4.0 * 10, 0) / 10, 20.0)
        AS carbs FROM f),
slots AS (
  SELECT request_id, 0 AS slot_order, 'breakfast' AS slot, 0.25::DOUBLE AS base, 3 AS n_foods
    FROM t WHERE meals >= 1
  UNION ALL SELECT request_id, 1, 'lunch', 0.35::DOUBLE, 3 FROM t WHERE meals >= 2
  UNION ALL SELECT request_id, 2, 'dinner', 0.30::DOUBLE, 3 FROM t WHERE meals >= 3
  UNION ALL SELECT request_id, meals + i - 1, 'snack_' || i, 0.05::DOUBLE, 2
    FROM t, unnest(range(1, snacks + 1)) AS s(i)),
shares AS (SELECT s.*, base / sum(base) OVER (PARTITION BY request_id) AS share FROM slots s)
SELECT s.request_id, CAST(s.slot_order AS INTEGER) AS slot_order, s.slot, s.share,
  t.kcal * s.share AS slot_kcal, t.protein * s.share AS slot_protein_g,
  t.fat * s.share AS slot_fat_g, t.carbs * s.share AS slot_carbs_g,
  CAST(s.n_foods AS INTEGER) AS n_foods
FROM shares s JOIN t USING (request_id)
"""
