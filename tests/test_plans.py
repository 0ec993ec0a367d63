"""Physical plan shape: pushed-down filters, pruned scans, no row-at-a-time UDFs."""

from __future__ import annotations

from mealframe.operators.catalogue import clipped_foods
from mealframe.plans import catalogue as pc
from mealframe.plans import feedback as pf


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_since_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(pf.feedback_since(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(logged_at), GreaterThanOrEqual(logged_at" in plan


def test_catalogue_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(clipped_foods(*pc._args(spark, sf_dir)))
    assert plan.count("food_nutrient.parquet") == 1
    # footnote, data_points and derivation_id of the nutrient facts are never read
    assert "footnote" not in plan and "derivation_id" not in plan
    assert "BatchEvalPython" not in plan


def test_search_is_a_top_k_not_a_full_sort(spark, sf_dir):
    plan = _plan(pc.food_search(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
