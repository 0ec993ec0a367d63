"""Feedback: log parsing rules, event semantics, merges and stream-equals-batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mealframe.operators import feedback as fb
from mealframe.plans import feedback as pf
from mealframe.sources.schemas import FEEDBACK
from mealframe.streaming.profiles import ProfileStore

T0 = dt.datetime(2024, 1, 1)


def _ts(h):
    return T0 + dt.timedelta(hours=h)


def _rows():
    # made-up events: a redelivery (id 2, later copy first), an exact copy (id 3),
    # null rating and flag, a null food and a zero food
    return [
        (1, 1, 100, 13, None, 4.5, 1, None, _ts(0), _ts(1)),
        (2, 1, 200, 5, "dinner", 2.0, None, 1, _ts(1), _ts(9)),
        (2, 1, 200, 5, "dinner", 2.0, None, 1, _ts(1), _ts(2)),
        (3, 2, None, 7, "lunch", None, None, None, None, _ts(3)),
        (3, 2, None, 7, "lunch", None, None, None, None, _ts(3)),
        (4, 2, 0, 7, " Brunch", 5.0, 0, 0, _ts(4), _ts(4)),
        (5, 1, 100, 13, "snack", 1.0, 0, 1, _ts(5), _ts(5)),
    ]


def test_parse_rules():
    ok = fb.parse_log_line(' {"user_id": 7, "fdc_id": 435726.0, "food_category_id": 2,'
                           ' "rating": 3, "timestamp": "2024-01-01T00:00:00", "x": [1]} ')
    assert ok["reason"] is None and ok["fdc_id"] == 435726 and ok["rating"] == 3.0
    assert fb.parse_log_line("   ") is None
    assert fb.parse_log_line('{"user_id": 1, "food_category_id": 2')["reason"] == "malformed"
    assert fb.parse_log_line('[1, 2]')["reason"] == "malformed"
    assert fb.parse_log_line('{"user_id": NaN, "food_category_id": 2}')["reason"] == "malformed"
    assert fb.parse_log_line("{'user_id': 1}")["reason"] == "malformed"
    quoted = fb.parse_log_line('{"user_id": 1, "food_category_id": 2, "rating": "4.5",'
                               ' "fdc_id": 1.5, "would_eat_again": true}')
    assert quoted["rating"] is None and quoted["fdc_id"] is None
    assert quoted["would_eat_again"] is None
    assert fb.parse_log_line('{"fdc_id": 3, "food_category_id": 2}')["reason"].startswith("invalid")


def test_event_semantics(spark):
    df = spark.createDataFrame(_rows(), FEEDBACK)
    prof = {r.user_id: r for r in fb.profiles_from_feedback(df).collect()}
    assert prof[1].total_feedback == 3
    assert prof[1].avg_rating == pytest.approx((4.5 + 2.0 + 1.0) / 3)
    assert prof[1].liked_fdc_ids == [100] and prof[1].disliked_fdc_ids == [200, 100]
    assert prof[2].total_feedback == 2 and prof[2].liked_fdc_ids == []
    assert prof[2].category_ratings[7]["count"] == 2


def test_merge_counts_each_event_once(spark, scratch_dir):
    df = spark.createDataFrame(_rows(), FEEDBACK)
    store = ProfileStore(spark, os.path.join(scratch_dir, "store"))
    cut = F.lit("2024-01-01 03:00:00").cast("timestamp_ntz")
    store.merge(df.where(F.col("logged_at") < cut), 0)
    store.merge(df.where(F.col("logged_at") >= cut), 1)
    store.merge(df.where(F.col("logged_at") >= cut), 2)
    got = {r.user_id: r.asDict(recursive=True) for r in store.profiles().collect()}
    want = {r.user_id: r.asDict(recursive=True)
            for r in fb.profiles_from_feedback(df).collect()}
    assert got == want


def test_dedup_stream_keeps_earliest_copy(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "dedup")
    got = pf.feedback_event_dedup(spark, sf_dir, out)
    want = fb.distinct_events(spark.read.parquet(f"{sf_dir}/feedback.parquet"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_sample_is_seeded_and_distinct(spark, sf_dir):
    a = pf.feedback_sample(spark, sf_dir, seed=3)
    b = pf.feedback_sample(spark, sf_dir, seed=3)
    ids = [r.feedback_id for r in a.collect()]
    assert len(ids) == 200 == len(set(ids))
    assert sorted(ids) == sorted(r.feedback_id for r in b.collect())
