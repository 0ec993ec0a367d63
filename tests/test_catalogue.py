"""Catalogue preparation against its reference SQL and worked examples."""

from __future__ import annotations

from importlib import resources

import pytest
from pyspark.sql import functions as F

from comparing import assert_rows_match, duck_for, run_duck
from mealframe.functions.rules import NUTRIENT_COLUMNS
from mealframe.operators import catalogue as cat
from mealframe.plans import catalogue as pc
from mealframe.sources.schemas import FOOD, FOOD_CATEGORY, FOOD_NUTRIENT, FOOD_PORTION

CATALOGUE_SQL = resources.files("mealframe.plans").joinpath("catalogue_build.sql").read_text()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows, cols = run_duck(duck_for(d), CATALOGUE_SQL)
    assert_rows_match(pc.catalogue(spark, d), rows, cols, ["fdc_id"], rel=1e-9, abs_=1e-6)


def _frames(spark, nutrients, foods=None, portions=None):
    food = spark.createDataFrame(foods or [(1, "t", "Food one", 1, None),
                                           (2, "t", "Food two", 1, None),
                                           (3, "t", "Food three", 2, None)], FOOD)
    fn = spark.createDataFrame(
        [(i, f, n, a, None, None, None) for i, (f, n, a) in enumerate(nutrients)], FOOD_NUTRIENT)
    fp = spark.createDataFrame(portions or [], FOOD_PORTION)
    fc = spark.createDataFrame([(1, "0001", "Dairy"), (2, "0002", "Spices")], FOOD_CATEGORY)
    return food, fn, fp, fc


def test_means_clip_after_averaging(spark):
    food, fn, fp, fc = _frames(spark, [(1, 1003, -4.0), (1, 1003, 10.0), (2, 1003, -1.0),
                                       (2, 1003, None), (3, 1008, None)])
    clipped = {r.fdc_id: r.protein_g
               for r in cat.clipped_foods(food, fn, fp, fc).collect()}
    # food 3 has only a null amount, so every nutrient is null and it is dropped
    assert clipped == {1: 3.0, 2: 0.0}


def test_default_portion_takes_smallest_weight_and_first_description(spark):
    portions = [(1, 1, None, 1.0, 1, "1 cup", None, 50.0),
                (2, 1, None, 1.0, 1, None, None, 20.0),
                (3, 1, None, 1.0, 1, "b slice", None, 50.0),
                (4, 1, None, 1.0, 1, "a slice", None, 50.0),
                (5, 2, None, 1.0, 1, "x", None, None)]
    fp = spark.createDataFrame(portions, FOOD_PORTION)
    got = {r.fdc_id: (r.serving_gram_weight, r.serving_description)
           for r in cat.default_portions(fp).collect()}
    assert got == {1: (20.0, "1 cup")}


def test_macro_balance_examples(spark):
    df = spark.createDataFrame([(10.0, 10.0, 10.0), (0.0, 0.0, 0.0), (20.0, 0.0, 0.0)],
                               "protein_g double, fat_g double, carbs_g double")
    got = [r.macro_balance_score for r in cat.macro_balance(df).collect()]
    assert got[0] == pytest.approx(1.098609, abs=1e-6)
    assert got[1] == 0.0
    assert got[2] == pytest.approx(-9.5e-7, abs=1e-7)


def test_every_nutrient_column_exists_without_facts(spark):
    food, fn, fp, fc = _frames(spark, [(1, 1003, 5.0)])
    built = cat.build_catalogue(food, fn, fp, fc).collect()
    assert len(built) == 1
    row = built[0].asDict()
    assert all(row[c] is not None for c in NUTRIENT_COLUMNS)
    # fibre and sodium never measured: imputed to 0, so the flags follow from 0
    assert row["is_high_fiber"] == 0 and row["is_low_sodium"] == 1


def test_label_codes_sort_binary(spark):
    df = spark.createDataFrame([(1, "apple"), (2, "Zebra"), (3, None), (4, "apple")],
                               "fdc_id long, category_name string")
    got = {r.fdc_id: r.category_encoded for r in cat.label_encode(df).collect()}
    # binary order: 'Unknown' < 'Zebra' < 'apple'
    assert got == {1: 2, 2: 1, 3: 0, 4: 2}


def test_caps_and_medians_equal_plain_percentiles(spark):
    # Ties, nulls, a category without values and many more values than the sketch holds ranks.
    row = F.col("id")
    value = F.when(row % 3 == 0, 7.0).when(row % 11 == 0, F.lit(None)).otherwise(F.pmod(F.xxhash64("id"), F.lit(999983)) / 7)
    foods = spark.range(60_000).select(
        F.when(row < 5, "few").when(row % 2 == 0, "many").alias("category_name"),
        *[(value if i else F.lit(None).cast("double")).alias(c) for i, c in enumerate(NUTRIENT_COLUMNS)])

    def plain(p):
        return [F.percentile(c, F.lit(p)).alias(c) for c in NUTRIENT_COLUMNS]

    for some in (foods, foods.limit(1), foods.limit(7), foods.limit(0)):
        assert cat.nutrient_caps(some).collect() == some.agg(*plain(0.999)).collect()
        assert cat.global_medians(some).collect() == some.agg(*plain(0.5)).collect()
    by_name = foods.where("category_name is not null").groupBy("category_name").agg(*plain(0.5))
    assert sorted(cat.category_medians(foods).collect()) == sorted(by_name.collect())


def test_catalogue_is_built_once_for_the_same_tables(spark, small_dir, scratch_dir):
    for name in pc.RAW_TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    first = pc.catalogue(spark, scratch_dir)
    assert pc.catalogue(spark, scratch_dir).inputFiles() == first.inputFiles()
    assert pc.catalogue_build(spark, scratch_dir).inputFiles() != first.inputFiles()
    more = spark.createDataFrame([(10 ** 9, "t", "One more food", 1, None)], FOOD)
    more.write.mode("append").parquet(f"{scratch_dir}/food.parquet")
    spark.createDataFrame([(10 ** 9, 10 ** 9, 1003, 5.0, None, None, None)], FOOD_NUTRIENT).write.mode(
        "append").parquet(f"{scratch_dir}/food_nutrient.parquet")
    assert pc.catalogue(spark, scratch_dir).count() == first.count() + 1


def test_summary_counts(spark, sf_dir):
    built = pc.catalogue(spark, sf_dir)
    s = cat.catalogue_summary(built).first()
    assert s.foods == built.count()
    assert s.high_protein == built.where(F.col("is_high_protein") == 1).count()


def test_sketch_caps_and_medians_respect_rank_bounds(spark, sf_dir):
    clipped = cat.clipped_foods(*pc._args(spark, sf_dir))
    caps = {r.nutrient: r.cap for r in pc.approx_nutrient_caps(spark, sf_dir).collect()}
    for c in NUTRIENT_COLUMNS:
        values = sorted(r[0] for r in clipped.select(c).collect() if r[0] is not None)
        n = len(values)
        if n == 0:
            assert caps[c] is None
            continue
        ranks = [i + 1 for i, v in enumerate(values) if v == caps[c]]
        assert any(abs(r - 0.999 * n) <= 0.001 * n + 1 for r in ranks)
    capped = cat.capped_foods(*pc._args(spark, sf_dir)).select(
        "category_name", *NUTRIENT_COLUMNS).collect()
    for row in pc.approx_category_medians(spark, sf_dir).collect():
        vals = sorted(r[row.nutrient] for r in capped
                      if r[row.nutrient] is not None
                      and (row.category_name is None or r.category_name == row.category_name))
        n = len(vals)
        assert row.n_values == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == row.median]
        assert any(abs(r - (n + 1) / 2) <= 0.001 * n + 1 for r in ranks)
