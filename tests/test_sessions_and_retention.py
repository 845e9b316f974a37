"""Sessions and weekly retention on hits made up for the tests."""

import datetime as dt

from cumulus.plans.hosts import weekly_retention
from cumulus.plans.users import session_counts


def test_sessions_end_after_thirty_minutes_and_run_past_midnight(spark):
    at = lambda day, hour, minute: dt.datetime(2023, 1, day, hour, minute)
    times = [at(1, 23, 0), at(1, 23, 29), at(1, 23, 59), at(2, 0, 10), at(2, 0, 10), at(2, 9, 0),
             at(4, 0, 0)]
    hits = spark.createDataFrame([(7, t) for t in times] + [(8, at(2, 0, 5)), (None, at(2, 0, 5))],
                                 "user_id long, event_time timestamp_ntz")
    got = {(r.user_id, r.activity_date.day): r.n_sessions for r in session_counts(hits).collect()}
    assert got == {(7, 1): 2, (7, 2): 1, (7, 4): 1, (8, 2): 1}


def test_a_host_that_skips_a_week_is_not_retained(spark):
    days = [("a", 2), ("a", 8), ("a", 9), ("b", 3), ("b", 17), ("b", 17), (None, 10)]
    hits = spark.createDataFrame([(h, dt.datetime(2023, 1, d, 12)) for h, d in days],
                                 "host string, event_time timestamp_ntz")
    got = {r.week_start.day: tuple(r)[1:]
           for r in weekly_retention(hits, dt.date(2023, 1, 20)).collect()}
    assert got == {2: (2, 1, 0.5), 9: (1, 0, 0.0), 16: (1, None, None)}
