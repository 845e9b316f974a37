"""Stored tables keep their data through silent periods, damaged logs and
failed commits. All rows are made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql.types import IntegerType, StringType, StructType

from cumulus.plans import hosts
from cumulus.sources.schemas import WEB_EVENTS
from cumulus.sources.tables import PartitionedTable, VersionedTable


KP = StructType().add("k", StringType()).add("p", IntegerType())


@pytest.fixture
def table(spark, tmp_path):
    t = PartitionedTable(spark, str(tmp_path / "t"), "p", KP)
    t.write(spark.createDataFrame([("x", 1), ("y", 2), ("z", 3)], "k string, p int"))
    return t


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_write_without_periods_logs_those_written(table):
    assert table.loaded_periods() == [1, 2, 3]


def test_empty_rewrite_clears_its_period_only(spark, table):
    none = spark.createDataFrame([], "k string, p int")
    table.write_period(none, 2)
    assert rows(table.read()) == [("x", 1), ("z", 3)]
    table.write(spark.createDataFrame([("w", 1)], "k string, p int"), periods=[1, 3])
    assert rows(table.read()) == [("w", 1)]
    assert table.read_period(3).count() == 0


def test_unreadable_log_stops_the_load(spark, tmp_path):
    t = hosts.reduced_table(spark, str(tmp_path / "reduced"))
    day = lambda n: spark.createDataFrame(
        [("/", None, 1, 1, "h", dt.datetime(2023, 1, n, 9), dt.datetime(2023, 1, n, 9))], WEB_EVENTS)
    hosts.load_reduced_day(day(1), t, dt.date(2023, 1, 1))
    before = rows(t.read())
    logs = {p: p.read_bytes() for p in Path(t.log_path).glob("*.parquet")}
    for path in logs:
        path.write_bytes(b"not a parquet file")  # deliberately damaged
    with pytest.raises(Exception):
        hosts.load_reduced_day(day(2), t, dt.date(2023, 1, 2))
    for path, content in logs.items():
        path.write_bytes(content)
    assert rows(t.read()) == before


def test_load_after_a_silent_first_day(spark, tmp_path):
    t = hosts.reduced_table(spark, str(tmp_path / "reduced"))
    hits = spark.createDataFrame(
        [("/", None, 1, 1, "h", dt.datetime(2023, 1, 2, 9), dt.datetime(2023, 1, 2, 9))], WEB_EVENTS)
    hosts.load_reduced_day(hits, t, dt.date(2023, 1, 1))
    got = hosts.load_reduced_day(hits, t, dt.date(2023, 1, 2)).first()
    assert list(got["hit_array"]) == [0, 1]


def test_commit_after_a_rejected_check_and_an_unrecorded_write(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "v"))
    one = spark.range(1)

    def reject(df):
        raise ValueError("rejected")

    store.commit(one)
    with pytest.raises(ValueError):
        store.commit(spark.range(2), check=reject)
    assert store.current_version() == 1 and store.read().count() == 1
    assert store.commit(spark.range(3)) == 2
    assert store.read().count() == 3 and store.read(1).count() == 1


def test_rebuild_after_late_hits_equals_a_backfill(spark, tmp_path):
    from cumulus.plans import users
    t, D = dt.datetime, dt.date
    hit = lambda user, host, d: ("/", None, user, 1, host, t(2023, 1, d, 9), t(2023, 1, d, 9))
    early = [hit(7, "a", 1), hit(7, "a", 4), hit(8, "b", 3)]
    late = [hit(7, "b", 3), hit(9, "c", 4), hit(8, "b", 3)]
    before, after = (spark.createDataFrame(r, WEB_EVENTS) for r in (early, early + late))
    table = users.users_table(spark, str(tmp_path / "users"))
    users.backfill(before, table, D(2023, 1, 1), D(2023, 1, 5))
    untouched = table.loads()[D(2023, 1, 2)]
    users.rebuild(after, table, D(2023, 1, 3), D(2023, 1, 5))
    fresh = users.users_table(spark, str(tmp_path / "fresh"))
    assert rows(table.read()) == rows(users.backfill(after, fresh, D(2023, 1, 1), D(2023, 1, 5)))
    assert table.loads()[D(2023, 1, 2)] == untouched

    stored = hosts.hosts_table(spark, str(tmp_path / "hosts"))
    snapshots = lambda events, days: [hosts.hosts_snapshot_as_of(events, D(2023, 1, d)) for d in days]
    for d, snapshot in enumerate(snapshots(before, range(1, 6)), 1):
        stored.write_period(snapshot.select(*hosts.COLUMNS), D(2023, 1, d))
    hosts.rebuild_hosts(after, stored, D(2023, 1, 3), D(2023, 1, 5))
    for d, snapshot in enumerate(snapshots(after, range(1, 6)), 1):
        assert rows(stored.read_period(D(2023, 1, d))) == rows(snapshot.select(*hosts.COLUMNS))


def test_loads_into_one_folder_replace_each_other(spark, tmp_path):
    from cumulus.plans import devices
    from cumulus.sources.schemas import DEVICES
    target = str(tmp_path / "devices")
    row = lambda i, browser: (i, browser, 1, 0, 0, "phone", "os", 1)
    first, second = [row(1, "A"), row(1, "A"), row(2, "B")], [row(2, "C")]
    for name, content in (("one", first), ("two", second)):
        spark.createDataFrame(content, DEVICES).write.parquet(str(tmp_path / name / "devices.parquet"))
    for name, want in (("one", sorted(set(first))), ("one", sorted(set(first))), ("two", second)):
        assert rows(devices.load_devices(spark, str(tmp_path / name), target)) == want
        assert rows(VersionedTable(spark, f"{target}/devices").read()) == want
