"""Plan submissions: retries in any order, over restarts, and what is set aside."""

from __future__ import annotations

import datetime as dt

from mealframe.sources.schemas import PLAN_SUBMISSIONS
from mealframe.streaming.requests import accepted_requests, quarantined, take_in_submissions

AT = dt.datetime(2024, 5, 6, 7, 8)
USER = (1, None, 30, 70.0, 170.0, None, None, " Loss", None, None, None, None)


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, PLAN_SUBMISSIONS).coalesce(1).write.mode("append").parquet(folder)


def test_a_late_lower_submission_wins_and_retries_change_nothing(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    no_age = (*USER[:2], None, *USER[3:])
    # made-up submissions of three clients, one of which sends no key
    _deliver(spark, source, [(5, 100, AT, USER, 3, "2024-06-01"), (6, None, AT, USER, None, ""),
                             (1, 100, AT, no_age, 3, None), (2, 100, AT, USER, 3, "2024-02-30"),
                             (3, 100, AT, USER, 3, "2024-06-01\n"), (4, 200, AT, None, 3, None)])
    take_in_submissions(spark, source, out)
    _deliver(spark, source, [(9, 100, AT, USER, 9, None), (7, None, AT, USER, 0, None), (8, 200, AT, USER, 1, None)])
    _deliver(spark, source, [(4, 100, AT, USER, 4, None), (5, 100, AT, USER, 3, "2024-06-01")])
    take_in_submissions(spark, source, out, max_files_per_trigger=1)
    take_in_submissions(spark, source, out)
    got = {r.submission_id: r for r in accepted_requests(spark, out).collect()}
    assert {i: (r.client_key, r.days, r.start_date) for i, r in got.items()} == {
        4: (100, 4, AT.date()), 6: (None, 7, AT.date()), 7: (None, 0, AT.date()), 8: (200, 1, AT.date())}
    assert got[4].dietary_goal == " Loss" and got[4].gender == "male" and got[4].requested_at == AT
    assert sorted((r.submission_id, r.reason) for r in quarantined(spark, out).collect()) == [
        (1, "no age"), (2, "bad start_date"), (3, "bad start_date"), (4, "no user")]
