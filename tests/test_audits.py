"""Every audit reports the faults planted in small tables made up for it."""

import datetime as dt

from pyspark.sql import functions as F

from cumulus.operators import audits
from cumulus.plans.users import datelist_differences
from cumulus.sources.schemas import WEB_EVENTS

D = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_run_problems(spark):
    runs = spark.createDataFrame(
        [("ok", 1970, 1972, "good"), ("ok", 1973, 1975, "bad"),
         ("o", 1970, 1975, "good"), ("o", 1975, 1980, "bad"),
         ("g", 1970, 1971, "good"), ("g", 1974, 1975, "good"),
         ("u", 1970, 1971, None), ("u", 1972, 1973, None)],
        "id string, start_date int, end_date int, class string")
    assert rows(audits.run_problems(runs, "id", ["class"])) == [
        ("g", 1974, "gap"), ("o", 1975, "overlap"), ("u", 1972, "unmerged")]


def test_constraints_count_each_violation(spark):
    df = spark.createDataFrame([(1, "a"), (-1, "z"), (None, None)], "n int, c string")
    rules = {"positive": F.col("n") > 0, "known": F.col("c").isin("a", "b"),
             "given": F.col("c").isNotNull()}
    assert rows(audits.check_constraints(df, rules)) == [("given", 1), ("known", 1), ("positive", 1)]


def test_array_lengths_count_mismatches(spark):
    df = spark.createDataFrame([(1, [1, 2], [1, 2]), (1, [3, 4], [1])],
                               "m int, hits array<int>, visitors array<int>")
    assert rows(audits.array_length_histogram(df, ["m"], "hits", "visitors")) == [(1, 2, 2, 1)]


def test_datelist_differences(spark):
    at = lambda d: dt.datetime(2023, 1, d, 9)
    hits = spark.createDataFrame([("/", None, 1, 1, "h", at(d), at(d)) for d in (1, 2)], WEB_EVENTS)
    snapshot = spark.createDataFrame([(1, [D(2023, 1, 1), D(2023, 1, 3)])],
                                     "user_id long, dates_active array<date>")
    assert rows(datelist_differences(snapshot, hits, D(2023, 1, 3))) == [
        ("events_only", 1, D(2023, 1, 2)), ("list_only", 1, D(2023, 1, 3))]


def test_orphans_stay_repeated(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "k int, v string")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    for limit in (0, 10):
        assert rows(audits.orphan_rows(child, parent, "k", max_broadcast_keys=limit)) == \
            [(2, "b"), (2, "b")]


def test_datelist_differences_in_any_block_of_days(spark, capsys):
    """Made-up lists with a repeated user, a NULL day and days on both sides of 1970."""
    at = lambda *d: dt.datetime(*d, 9)
    hits = spark.createDataFrame(
        [("/", None, user, 1, "h", at(*d), at(*d)) for user, d in [
            (1, (1969, 12, 31)), (1, (2023, 1, 1)), (2, (1970, 1, 1)), (3, (2023, 1, 5))]], WEB_EVENTS)
    snapshot = spark.createDataFrame(
        [(1, [D(1969, 12, 31), D(1969, 10, 29)]), (1, [D(2023, 1, 1)]), (2, [D(1970, 1, 1), None])],
        "user_id long, dates_active array<date>")
    found = datelist_differences(snapshot, hits, D(2023, 1, 4))
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("list_only", 1, D(1969, 10, 29)), ("list_only", 2, None)]
    found.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Sort" not in plan
