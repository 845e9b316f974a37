"""Jobs that stop part-way continue from their load log (made-up credits and hits)."""

import datetime as dt

from pyspark.sql import functions as F

from cumulus.operators.dimension import backfill_snapshots, yearly_credits
from cumulus.plans import actors, users
from cumulus.sources.schemas import ACTOR_FILMS, WEB_EVENTS


def credit_rows(spark):
    rows = [("A", "a1", "f1", 1970, 1, 8.5, "m1"), ("A", "a1", "f2", 1972, 1, 6.5, "m2"),
            ("B", "b1", "f3", 1971, 1, None, "m3"), ("B", "b1", "f4", 1973, 1, 7.5, "m4"),
            ("B", "b1", "f4", 1973, 1, 7.5, "m4")]
    return spark.createDataFrame(rows, ACTOR_FILMS)


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_history_continues_after_a_stop(spark, tmp_path):
    credits = credit_rows(spark).dropDuplicates(["actorid", "filmid"])
    snaps = actors.snapshot_table(spark, str(tmp_path / "actors"))
    snaps.write(actors.snapshots(credits, 1975), periods=list(range(1970, 1976)))
    hist = actors.history_table(spark, str(tmp_path / "history"))
    actors.advance_history(hist, snaps, 1970, 1972)
    assert hist.last_loaded() == 1972
    resumed = actors.advance_history(hist, snaps, 1970, 1975)
    cols = ["actorid", "quality_class", "is_active", "start_date", "end_date", "current_year"]
    assert rows_of(resumed, cols) == rows_of(actors.history(credits, 1975), cols)


def test_actor_load_replaces_a_partly_written_year(spark, tmp_path):
    raw = credit_rows(spark)
    credits = raw.dropDuplicates(["actorid", "filmid"])
    table = actors.snapshot_table(spark, str(tmp_path / "actors"))
    table.write(actors.snapshots(credits, 1971), periods=[1970, 1971])
    partial = actors.snapshots(credits, 1972, first=1972).where(F.col("actorid") == "a1")
    partial.write.partitionBy("current_year").parquet(f"{table.path}/load_id=stopped")
    resumed = actors.resume_loads(spark, raw, table, 1975, 1970)
    cols = ["actorid", "current_year", "quality_class", "is_active"]
    expected = backfill_snapshots(yearly_credits(credits), 1975)
    assert rows_of(resumed, cols) == rows_of(expected, cols)
    assert table.loaded_periods() == list(range(1970, 1976))


def test_users_catch_up_fills_only_missing_days(spark, tmp_path):
    t = dt.datetime
    hits = [("/", None, 7, 1, "h", t(2023, 1, d, 12), t(2023, 1, d, 12)) for d in (1, 3, 6)] + \
           [("/", None, 8, 1, "h", t(2023, 1, 4, 12), t(2023, 1, 4, 12))]
    events = spark.createDataFrame(hits, WEB_EVENTS)
    table = users.users_table(spark, str(tmp_path / "users"))
    users.backfill(events, table, dt.date(2023, 1, 1), dt.date(2023, 1, 2))
    loaded = users.catch_up(events, table, dt.date(2023, 1, 6))
    assert loaded == [dt.date(2023, 1, d) for d in range(3, 7)]
    got = {(r.user_id, r.user_current_date): r.dates_active for r in table.read().collect()}
    assert got[(7, dt.date(2023, 1, 6))] == [dt.date(2023, 1, 1), dt.date(2023, 1, 3),
                                            dt.date(2023, 1, 6)]
    assert got[(8, dt.date(2023, 1, 5))] == [dt.date(2023, 1, 4)]
    assert (8, dt.date(2023, 1, 3)) not in got
    assert len(got) == 6 + 3
