"""Nightly run, reconciliation, growth and visitor jobs on hits made up for the tests."""

import datetime as dt
import random

import pytest

from cumulus.plans import activity_tables, hosts, users, visitors
from cumulus.plans.activity_tables import ActivityTables
from cumulus.sources.schemas import DEVICES, WEB_EVENTS

DAY = dt.date(2023, 1, 1)


def at(day, hour=9):
    return dt.datetime(2023, 1, 1, hour) + dt.timedelta(days=day - 1)


def hit(user, host, device, day, received=None):
    return ("/", None, user, device, host, at(day), at(received or day, 10))


HITS = [hit(7, "a", 1, 1), hit(7, "a", 1, 1), hit(8, "b", 2, 2), hit(None, "b", 1, 2),
        hit(7, None, 1, 3), hit(9, "a", 3, 3), hit(8, "a", 2, 1, received=4),  # three days late
        hit(8, "a", 2, 1, received=4), hit(7, "c", 1, 4), hit(9, "b", 2, 4, received=5)]


@pytest.fixture
def hits(spark):
    return spark.createDataFrame(HITS, WEB_EVENTS)


@pytest.fixture
def device_rows(spark):
    return spark.createDataFrame([(1, "A", 1, 0, 0, "phone", "os", 1), (2, "B", 1, 0, 0, "phone", "os", 1),
                                  (3, None, 1, 0, 0, "phone", "os", 1)], DEVICES)


def state(tables):
    """Everything the tables hold, in a comparable form."""
    maps = {r[0]: r[1] for r in tables.user_devices.read().collect()}
    lists = [sorted(map(repr, t.read().collect())) for t in (tables.users, tables.hosts, tables.reduced)]
    return lists, maps, sorted(map(repr, tables.log.read().collect()))


def received(hits, before):
    return hits.where(hits["received_at"] < at(before, 0))


def test_night_by_night_equals_everything_at_once(spark, tmp_path, hits, device_rows):
    once = ActivityTables(spark, str(tmp_path / "once"))
    activity_tables.nightly_run(hits, device_rows, once)
    nightly = ActivityTables(spark, str(tmp_path / "nightly"))
    for day in (2, 3, 6):
        activity_tables.nightly_run(received(hits, day), device_rows, nightly)
    assert state(nightly) == state(once)
    got = {(r[0], r[1].day): r[2] for r in activity_tables.active_by_day(
        nightly, DAY, dt.date(2023, 1, 5)).collect()}
    assert [got["event_log", d] for d in range(1, 6)] == [2, 2, 2, 2, 0]
    assert [got["users_cumulated", d] for d in range(1, 6)] == [2, 1, 2, 2, 0]
    assert [got["host_activity_reduced", d] for d in range(1, 6)] == [1, 1, 1, 2, 0]
    assert [got["user_devices_cumulated", d] for d in range(1, 6)] == [2, 1, 1, 2, 0]
    january = {r.host_name: r.hit_array for r in nightly.reduced.read().collect()}
    assert january["a"] == [4, 0, 1, 0, 0]  # copies count as hits


def test_deliveries_are_shuffled_once(spark, tmp_path, hits, monkeypatch, capsys):
    tables = ActivityTables(spark, str(tmp_path / "tables"))
    written = []
    monkeypatch.setattr(tables.log, "write", lambda df, **options: written.append((df, options)))
    activity_tables.store_deliveries(hits, tables)
    (df, options), = written
    assert options == {"rebalance": False}
    assert sorted(r.copies for r in df.collect()) == [1, 1, 1, 1, 1, 1, 2, 2]
    capsys.readouterr()
    df.select("*").explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_a_stop_between_tables_and_a_repeated_delivery_change_nothing(
        spark, tmp_path, hits, device_rows, monkeypatch):
    tables = ActivityTables(spark, str(tmp_path / "t"))
    activity_tables.nightly_run(received(hits, 4), device_rows, tables)
    with monkeypatch.context() as broken:
        def stop(*_):
            raise RuntimeError("stopped")
        broken.setattr(hosts, "rebuild_reduced", stop)
        with pytest.raises(RuntimeError):
            activity_tables.nightly_run(hits, device_rows, tables)
    activity_tables.nightly_run(hits, device_rows, tables)
    once = ActivityTables(spark, str(tmp_path / "once"))
    activity_tables.nightly_run(hits, device_rows, once)
    assert state(tables) == state(once)
    activity_tables.store_deliveries(hits.where(hits["received_at"] >= at(4, 0)), tables)
    activity_tables.catch_up(tables, device_rows)
    assert state(tables) == state(once)


def test_only_days_from_the_first_late_hit_on_are_rewritten(spark, tmp_path, hits, device_rows):
    tables = ActivityTables(spark, str(tmp_path / "t"))
    activity_tables.nightly_run(received(hits, 5), device_rows, tables)
    before = tables.users.loads()
    activity_tables.nightly_run(hits, device_rows, tables)  # brings a hit of day 4
    after = tables.users.loads()
    assert {d.day for d in before if before[d] == after[d]} == {1, 2, 3}


def test_reconciliation_finds_planted_late_hits(spark, hits):
    day = dt.date(2023, 1, 4)
    in_time = hits.where("to_date(received_at) = to_date(event_time)")
    got = activity_tables.reconcile(
        hits, users.snapshot_as_of(in_time, day), hosts.hosts_snapshot_as_of(in_time, day),
        hosts.reduced_backfill(in_time, day), DAY, day).collect()
    missing = {(r.table_name, r.activity_date.day): r.n_missing for r in got if r.n_missing}
    assert len(got) == 12
    assert missing == {("users_cumulated", 1): 1, ("host_activity_reduced", 1): 2,
                       ("users_cumulated", 4): 1, ("hosts_cumulated", 4): 1,
                       ("host_activity_reduced", 4): 1}


def test_growth_columns_add_up(spark):
    rng = random.Random(3)
    pairs = {(u, DAY + dt.timedelta(days=rng.randrange(12))) for u in range(30) for _ in range(4)}
    first, last = DAY + dt.timedelta(days=3), DAY + dt.timedelta(days=13)
    active = spark.createDataFrame(sorted(pairs), "user_id long, day date")
    rows = users.growth_accounting(active, first, last).orderBy("activity_date").collect()
    assert [r.activity_date for r in rows] == [first + dt.timedelta(days=i) for i in range(11)]
    for r in rows:
        on = lambda d: {u for u, x in pairs if x == d}
        today, yesterday = on(r.activity_date), on(r.activity_date - dt.timedelta(days=1))
        seen = {u for u, x in pairs if x <= r.activity_date}
        assert r.n_new + r.n_retained + r.n_resurrected == len(today)
        assert r.n_retained + r.n_churned == len(yesterday)
        assert sum(r[1:]) == len(seen)


def test_return_gaps_answer_any_range(spark):
    rng = random.Random(5)
    rows = [hit(rng.choice([None, 1, 2, 3, 4]), rng.choice("ab"), 1, rng.randrange(1, 15))
            for _ in range(60)]
    events = spark.createDataFrame(rows, WEB_EVENTS)
    gaps = visitors.return_gaps(events).cache()
    for _ in range(5):
        lo, hi = sorted(rng.sample(range(1, 15), 2))
        got = dict(visitors.visitors_in_range(gaps, at(lo).date(), at(hi).date()).collect())
        for host in got:
            assert got[host] == len({r[2] for r in rows if r[4] == host and r[2] is not None
                                     and at(lo, 0) <= r[5] < at(hi + 1, 0)})


def test_period_visitors_cross_a_months_end(spark):
    rows = [hit(1, "a", 1, 31), hit(1, "a", 1, 32), hit(2, "a", 1, 32), hit(None, "b", 1, 32)]
    months = visitors.sketched_months(spark.createDataFrame(rows, WEB_EVENTS), dt.date(2023, 2, 3))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in visitors.period_visitors(months).collect()}
    jan, feb, week = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 1, 30)
    assert got == {("a", "week", week): (3, 2), ("a", "month", jan): (1, 1),
                   ("a", "month", feb): (2, 2), ("b", "week", week): (1, 0),
                   ("b", "month", feb): (1, 0)}
