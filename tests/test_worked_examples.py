"""Worked examples on small hand-built rows, including odd ones (NULL keys,
repeated rows, ids above 2^53, boundary means)."""

import datetime as dt

from pyspark.sql import functions as F

from cumulus.functions.columns import (activity_bitmap, age_mask, any_bit, bits_text,
                                       minutes_readable, parse_minutes)
from cumulus.operators.activity import any_category_vector, merge_activity_maps
from cumulus.operators.datelist import active_days, datelist_snapshots, datelist_step
from cumulus.operators.dimension import backfill_snapshots, cumulate_step, yearly_credits
from cumulus.operators.reduced import daily_metrics, monthly_arrays, upsert_day
from cumulus.operators.scd import first_snapshot_history, scd2_backfill, scd2_increment
from cumulus.plans.games import build_game_fact
from cumulus.sources.schemas import (ACTOR_FILMS, ACTORS, GAME_DETAILS, GAMES,
                                     HOST_ACTIVITY_REDUCED, USER_DEVICES_CUMULATED, WEB_EVENTS)

D = dt.date


def test_map_merge_unions_dates_and_is_idempotent(spark):
    schema = USER_DEVICES_CUMULATED
    state = spark.createDataFrame([(40, {"Opera": [D(2022, 6, 30)], "Edge": []}),
                                   (41, {"Opera": [D(2022, 7, 9)]})], schema)
    batch = spark.createDataFrame([(40, {"Opera": [D(2022, 6, 28), D(2022, 6, 30)],
                                         "Edge": [D(2022, 7, 1)]}),
                                   (42, {"Vivaldi": [D(2022, 7, 2)]})], schema)
    want = {40: {"Opera": [D(2022, 6, 28), D(2022, 6, 30)], "Edge": [D(2022, 7, 1)]},
            41: {"Opera": [D(2022, 7, 9)]}, 42: {"Vivaldi": [D(2022, 7, 2)]}}
    for _ in range(2):
        state = merge_activity_maps(state, batch)
        assert {r.user_id: r.device_activity_datelist for r in state.collect()} == want


def test_calendar_vector_marks_active_days_across_browsers(spark):
    maps = spark.createDataFrame([(5, {"Opera": [D(2022, 9, 2), D(2022, 9, 7)],
                                       "Edge": [D(2022, 9, 7), D(2022, 10, 1)]})],
                                 USER_DEVICES_CUMULATED)
    vec = any_category_vector(maps, D(2022, 9, 1), D(2022, 9, 8)).first().datelist_int
    assert list(vec) == [0, 1, 0, 0, 0, 0, 1, 0]


def test_bitmap_and_flags(spark):
    cases = [([D(2023, 1, 1), D(2023, 1, 30), D(2023, 1, 31)], 3221225474, True, True, True),
             ([D(2023, 1, 31)], 2147483648, True, True, True),
             ([D(2023, 1, 25)], 33554432, True, True, False),
             ([D(2023, 1, 24)], 16777216, True, False, False),
             ([D(2023, 1, 1)], 2, True, False, False),
             ([D(2022, 12, 31)], 0, False, False, False),
             ([], 0, False, False, False)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)],
                               "id int, dates array<date>")
    bm = activity_bitmap(F.col("dates"), F.lit(D(2023, 1, 31)))
    rows = df.select("id", bm.alias("b")).select(
        "id", "b", bits_text(F.col("b")).alias("bits"),
        any_bit(F.col("b"), age_mask(0, 30)).alias("m"),
        any_bit(F.col("b"), age_mask(0, 6)).alias("w"),
        any_bit(F.col("b"), age_mask(0, 0)).alias("d")).orderBy("id").collect()
    for r, (_, bitmap, m, w, d) in zip(rows, cases):
        assert (r.b, r.m, r.w, r.d) == (bitmap, m, w, d)
        assert len(r.bits) == 32 and int(r.bits, 2) == bitmap
    assert rows[0].bits == "11000000000000000000000000000010"


def test_monthly_arrays_by_daily_upsert(spark):
    metrics = {"hit_array": "hits", "unique_visitors_array": "unique_visitors"}
    daily_schema = "host_name string, hits long, unique_visitors long"
    state = spark.createDataFrame([], HOST_ACTIVITY_REDUCED)

    def load(state, day, rows, length):
        daily = spark.createDataFrame(rows, daily_schema)
        month_rows = state.where(F.col("month_start") == F.lit(day.replace(day=1)))
        others = state.where(F.col("month_start") != F.lit(day.replace(day=1)))
        new = upsert_day(month_rows, daily, "host_name", day, length, metrics)
        return others.unionByName(new.select(*HOST_ACTIVITY_REDUCED.fieldNames()))

    def arrays(df, month):
        r = df.where(F.col("month_start") == F.lit(month)).first()
        return list(r.hit_array), list(r.unique_visitors_array)

    jan = D(2024, 1, 1)
    state = load(state, D(2024, 1, 3), [("h", 5, 2)], 3)
    assert arrays(state, jan) == ([0, 0, 5], [0, 0, 2])
    state = load(state, D(2024, 1, 4), [], 4)
    assert arrays(state, jan) == ([0, 0, 5, 0], [0, 0, 2, 0])
    state = load(state, D(2024, 1, 6), [("h", 7, 3)], 6)
    assert arrays(state, jan) == ([0, 0, 5, 0, 0, 7], [0, 0, 2, 0, 0, 3])
    state = load(state, D(2024, 1, 3), [("h", 6, 2)], 6)
    assert arrays(state, jan) == ([0, 0, 6, 0, 0, 7], [0, 0, 2, 0, 0, 3])
    state = load(state, D(2024, 2, 1), [("h", 1, 1)], 1)
    assert arrays(state, D(2024, 2, 1)) == ([1], [1])
    assert arrays(state, jan) == ([0, 0, 6, 0, 0, 7], [0, 0, 2, 0, 0, 3])


def test_monthly_backfill_pads_and_counts_anonymous_hits(spark):
    ts = dt.datetime
    rows = [("/", None, 1, 1, "h", ts(2024, 1, 3, 1), ts(2024, 1, 3, 1)),
            ("/", None, 1, 1, "h", ts(2024, 1, 3, 1), ts(2024, 1, 3, 1)),   # repeated row
            ("/", None, None, 1, "h", ts(2024, 1, 3, 2), ts(2024, 1, 3, 2)),  # anonymous
            ("/", None, 2, 1, "H", ts(2024, 1, 5, 2), ts(2024, 1, 5, 2)),    # other case
            ("/", None, 2, 1, None, ts(2024, 1, 5, 2), ts(2024, 1, 5, 2))]   # no host
    events = spark.createDataFrame(rows, WEB_EVENTS)
    daily = daily_metrics(events)
    red = monthly_arrays(daily, "host_name", D(2024, 1, 6),
                         {"hit_array": "hits", "unique_visitors_array": "unique_visitors"})
    got = {r.host_name: (r.hit_array, r.unique_visitors_array) for r in red.collect()}
    assert got == {"h": ([0, 0, 3, 0, 0, 0], [0, 0, 1, 0, 0, 0]),
                   "H": ([0, 0, 0, 0, 1, 0], [0, 0, 0, 0, 1, 0])}


def credit_rows(spark):
    # Made-up credits of one actor; 1970 averages exactly 8.0 (a boundary).
    rows = [("A", "a1", "f1", 1970, 10, 7.9, "m01"), ("A", "a1", "f2", 1970, 10, 8.3, "m02"),
            ("A", "a1", "f3", 1970, 10, 7.8, "m03"), ("A", "a1", "f3", 1970, 10, 7.8, "m03"),
            ("A", "a1", "f4", 1971, 10, 7.5, "m04"), ("A ", "a1", "f5", 1972, 5, None, "m05"),
            ("A", "a1", "f6", 1974, 1, 6.0, "m06")]
    return spark.createDataFrame(rows, ACTOR_FILMS).dropDuplicates(["actorid", "filmid"])


def test_cumulation_classes_and_history(spark):
    yearly = yearly_credits(credit_rows(spark))
    snaps = backfill_snapshots(yearly, 1974)
    got = [(r.current_year, len(r.films), r.quality_class, r.is_active)
           for r in snaps.orderBy("current_year").collect()]
    assert got == [(1970, 3, "good", True), (1971, 4, "good", True), (1972, 5, "good", True),
                   (1973, 5, "good", False), (1974, 6, "bad", True)]
    hist = scd2_backfill(snaps, "actorid", ["quality_class", "is_active"], "current_year", 1974,
                         {"actor_name": "actor"})
    want = [("good", True, 1970, 1972), ("good", False, 1973, 1973), ("bad", True, 1974, 1974)]
    assert [(r.quality_class, r.is_active, r.start_date, r.end_date)
            for r in hist.orderBy("start_date").collect()] == want

    # The same history by yearly steps and increments.
    step = spark.createDataFrame([], ACTORS)
    history = None
    for year in range(1970, 1975):
        step = cumulate_step(step, yearly.where(F.col("year") == year), year)
        if history is None:
            history = first_snapshot_history(step, "actorid", ["quality_class", "is_active"],
                                             "current_year", {"actor_name": "actor"})
        else:
            history = scd2_increment(history, step, "actorid", ["quality_class", "is_active"],
                                     year, {"actor_name": "actor"})
    assert [(r.quality_class, r.is_active, r.start_date, r.end_date)
            for r in history.orderBy("start_date").collect()] == want
    assert [f.filmid for f in step.first().films] == ["m01", "m02", "m03", "m04", "m05", "m06"]


def test_scd_edges(spark):
    snaps = spark.createDataFrame(
        [("k1", "good", 1970), ("k1", None, 1971), ("k1", "good", 1972),
         ("k2", "good", 1970), ("k2", "good", 1972)],
        "actorid string, quality_class string, current_year int")
    hist = scd2_backfill(snaps, "actorid", ["quality_class"], "current_year", 1972)
    runs = sorted((r.actorid, r.start_date, r.end_date) for r in hist.collect())
    assert runs == [("k1", 1970, 1970), ("k1", 1971, 1971), ("k1", 1972, 1972),
                    ("k2", 1970, 1970), ("k2", 1972, 1972)]
    nxt = spark.createDataFrame([("k1", "good", 1973)],
                                "actorid string, quality_class string, current_year int")
    inc = scd2_increment(hist, nxt, "actorid", ["quality_class"], 1973)
    runs = sorted((r.actorid, r.start_date, r.end_date, r.current_year) for r in inc.collect())
    assert runs == [("k1", 1970, 1970, 1973), ("k1", 1971, 1971, 1973), ("k1", 1972, 1973, 1973),
                    ("k2", 1970, 1970, 1973), ("k2", 1972, 1972, 1973)]


def test_fact_derivation(spark):
    base = dict.fromkeys(GAME_DETAILS.fieldNames())
    def detail(player, comment, minutes):
        return {**base, "game_id": 1, "team_id": 10, "player_id": player, "player_name": f"p{player}",
                "team_abbreviation": "X", "team_city": "Y", "comment": comment, "min": minutes}
    details = spark.createDataFrame(
        [detail(1, None, "34:30"), detail(2, "DNP - rest", "12"), detail(3, "dnp", None),
         detail(4, "  NWT - Personal", "n/a"), detail(5, None, "34\n"), detail(5, None, "34\n")],
        GAME_DETAILS).dropDuplicates(["game_id", "team_id", "player_id"])
    game = {f: None for f in GAMES.fieldNames()}
    game.update(game_id=1, game_date_est=D(2020, 1, 1), season=2019, home_team_id=10,
                visitor_team_id=11, game_status_text="Final")
    games = spark.createDataFrame([game, game], GAMES).dropDuplicates(["game_id"])
    fact = {r.dim_player_id: r for r in build_game_fact(details, games).collect()}
    assert len(fact) == 5
    assert fact[1].m_minutes == 34.5 and fact[2].m_minutes == 12.0
    assert fact[3].m_minutes is None and fact[4].m_minutes is None and fact[5].m_minutes is None
    assert (fact[2].dim_did_not_play, fact[2].dim_did_not_dress, fact[2].dim_not_with_team) == \
        (True, False, False)
    assert not fact[3].dim_did_not_play and not fact[1].dim_did_not_play
    assert fact[4].dim_not_with_team and fact[1].dim_is_playing_at_home


def test_minutes_pattern_is_whole_text(spark):
    df = spark.createDataFrame([("12",), ("12:05",), ("",), ("1:2:3",), (" 12",), ("12\n",)],
                               "m string")
    got = [r.ok for r in df.select(minutes_readable(F.col("m")).alias("ok")).collect()]
    assert got == [True, True, False, False, False, False]
    assert df.select(parse_minutes(F.col("m")).alias("x")).first().x == 12.0


def test_date_lists_step_equals_backfill(spark):
    big = 2149685481453258000  # above 2^53: must not merge with its neighbour
    ts = dt.datetime
    rows = [("/", None, big, 1, "h", ts(2023, 1, 1, 5), ts(2023, 1, 1, 5)),
            ("/", None, big + 1, 1, "h", ts(2023, 1, 2, 5), ts(2023, 1, 2, 5)),
            ("/", None, big, 1, "h", ts(2023, 1, 3, 5), ts(2023, 1, 3, 5)),
            ("/", None, big, 1, "h", ts(2023, 1, 3, 6), ts(2023, 1, 3, 6)),
            ("/", None, None, 1, "h", ts(2023, 1, 2, 5), ts(2023, 1, 2, 5))]
    events = spark.createDataFrame(rows, WEB_EVENTS)
    ud = active_days(events, "user_id")
    backfill = {(r.user_id, r.d): r.dates_active for r in datelist_snapshots(
        ud, "user_id", "dates_active", "d", D(2023, 1, 1), D(2023, 1, 3)).collect()}
    snap = spark.createDataFrame([], "user_id bigint, dates_active array<date>, d date")
    stepped = {}
    for day in [D(2023, 1, 1), D(2023, 1, 2), D(2023, 1, 3)]:
        active = ud.where(F.col("day") == F.lit(day)).select("user_id")
        snap = datelist_step(snap, active, "user_id", "dates_active", "d", day)
        stepped.update({(r.user_id, r.d): r.dates_active for r in snap.collect()})
    assert stepped == backfill
    assert backfill[(big, D(2023, 1, 3))] == [D(2023, 1, 1), D(2023, 1, 3)]
    assert backfill[(big + 1, D(2023, 1, 3))] == [D(2023, 1, 2)]
    assert backfill[(big + 1, D(2023, 1, 2))] == [D(2023, 1, 2)]
    assert (big + 1, D(2023, 1, 1)) not in backfill
    assert all(k[0] is not None for k in backfill)



def test_failed_check_leaves_previous_version_current(spark, tmp_path):
    import pytest
    from cumulus.plans.devices import one_row_per_user
    from cumulus.sources.tables import VersionedTable
    store = VersionedTable(spark, str(tmp_path / "user_devices"))
    good = spark.createDataFrame([(1, {"Chrome": [D(2024, 1, 1)]})], USER_DEVICES_CUMULATED)
    store.commit(good, check=one_row_per_user)
    repeated = good.unionByName(good)
    with pytest.raises(ValueError):
        store.commit(repeated, check=one_row_per_user)
    assert store.current_version() == 1
    assert store.read().count() == 1


def test_keyed_upsert_is_idempotent(spark, tmp_path):
    from cumulus.plans.hosts import upsert_metrics
    from cumulus.sources.tables import VersionedTable
    schema = "host_name string, activity_date date, hits long, unique_visitors long"
    store = VersionedTable(spark, str(tmp_path / "metrics"))
    store.commit(spark.createDataFrame([("a", D(2023, 2, 9), 5, 2), ("a", D(2023, 2, 10), 1, 1)],
                                       schema))
    batch = spark.createDataFrame([("a", D(2023, 2, 10), 4, 3), ("b", D(2023, 2, 10), 1, 0)],
                                  schema)
    once = sorted(map(tuple, upsert_metrics(store, batch, ["host_name", "activity_date"]).collect()))
    twice = sorted(map(tuple, upsert_metrics(store, batch, ["host_name", "activity_date"]).collect()))
    assert once == twice == [("a", D(2023, 2, 9), 5, 2), ("a", D(2023, 2, 10), 4, 3),
                             ("b", D(2023, 2, 10), 1, 0)]
    assert store.read(1).count() == 2


def test_rewriting_a_period_replaces_only_that_period(spark, tmp_path):
    from pyspark.sql.types import IntegerType, StringType, StructType
    from cumulus.sources.tables import PartitionedTable
    table = PartitionedTable(spark, str(tmp_path / "t"), "p",
                             StructType().add("k", StringType()).add("p", IntegerType()))
    rows = spark.createDataFrame([("x", 1), ("y", 1), ("x", 2)], "k string, p int")
    table.write_period(rows, 1)
    table.write_period(rows, 2)
    table.write_period(rows.where("k = 'x'"), 2)
    table.write_period(rows.where("k = 'x'"), 2)
    assert sorted(map(tuple, table.read().collect())) == [("x", 1), ("x", 2), ("y", 1)]
    assert table.loaded_periods() == [1, 2]


def test_keep_first_follows_the_order_not_the_layout(spark):
    from cumulus.operators.dedupe import keep_first
    rows = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (2, "c", 5), (2, "d", 5), (3, None, 0)],
                                 "k int, v string, o int").repartition(3)
    got = {r.k: r.v for r in keep_first(rows, ["k"], [F.col("o"), F.col("v")]).collect()}
    assert got == {1: "a", 2: "c", 3: None}


def test_row_digest_separates_look_alike_rows(spark):
    from cumulus.functions.columns import row_digest
    t = dt.datetime(2023, 1, 1, 0, 0, 0, 1)
    rows = [("a|b", "c", t), ("a", "b|c", t), ("N", None, t), (None, "N", t), ("", None, t),
            (None, "", t), ("1:x", None, t), ("a|b", "c", t.replace(microsecond=2)),
            ("a|b", "c", t)]
    df = spark.createDataFrame(rows, "x string, y string, z timestamp_ntz")
    digests = [r.d for r in df.select(row_digest("x", "y", "z").alias("d")).collect()]
    assert len(set(digests[:8])) == 8
    assert digests[8] == digests[0]
