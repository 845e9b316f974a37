"""The stored activity tables as one set: the nightly run and the reconciliation.

New hits enter one table only, the hit log, delivery by delivery. Every other table
has a record of the deliveries it has taken in and catches up from the log, so
a run that stopped anywhere is finished by the next one, and taking a delivery
in twice changes nothing. Late hits need no special care: a table is rebuilt from
the earliest day that its outstanding deliveries touch.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions.columns import event_day, ntz
from cumulus.operators.reduced import daily_metrics, slot_days
from cumulus.plans import devices, hosts, users
from cumulus.sources.schemas import HIT_LOG, WEB_EVENTS
from cumulus.sources.tables import PartitionedTable, read_log

# Tables that follow the hit log, in the order in which they catch up.
DERIVED = ["users_cumulated", "hosts_cumulated", "host_activity_reduced", "user_devices_cumulated"]

TAKEN = T.StructType([T.StructField("table_name", T.StringType()),
                      T.StructField("load", T.StringType())])


class ActivityTables:
    """The hit log and the tables derived from it, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = PartitionedTable(spark, f"{root}/event_log", "delivered_on", schema=HIT_LOG,
                                    split_by=["event_date"])
        self.users = users.users_table(spark, f"{root}/users_cumulated")
        self.hosts = hosts.hosts_table(spark, f"{root}/hosts_cumulated")
        self.reduced = hosts.reduced_table(spark, f"{root}/host_activity_reduced")
        self.user_devices = devices.user_devices_store(spark, f"{root}/user_devices_cumulated")
        self.taken_path = f"{root}/deliveries_taken"

    def taken(self) -> set[tuple[str, str]]:
        """(table, load of the hit log) pairs that are done."""
        record = read_log(self.spark, self.taken_path, TAKEN)
        return {tuple(row) for row in record.collect()} if record else set()

    def record(self, table_name: str, loads: list[str]) -> None:
        self.spark.range(1).select(
            F.lit(table_name).alias("table_name"),
            F.explode(F.array(*map(F.lit, loads))).alias("load")) \
            .coalesce(1).write.mode("append").parquet(self.taken_path)


def outstanding(events: DataFrame, tables: ActivityTables) -> DataFrame:
    """Hits received after the last delivery in the log. Call it when a day is over:
    the last delivery is taken to be complete."""
    last = tables.log.last_loaded()
    if last is None:
        return events
    return events.where(F.col("received_at") >= ntz(
        dt.datetime.combine(last + dt.timedelta(days=1), dt.time())))


def store_deliveries(hits: DataFrame, tables: ActivityTables) -> None:
    """Put hits into the log, one delivery per day they were received, each split by
    the day of the hits. Copies of a hit share its receipt, so they meet within
    their delivery, and no stored day is read or rewritten.

    Hits are shuffled once, to the task that both finds their copies and writes
    their day. The days of a large input are cut into pieces by a hash of the hit.
    """
    columns, place = WEB_EVENTS.fieldNames(), ["delivered_on", "event_date", "_piece"]
    n_inputs = hits.rdd.getNumPartitions()
    placed = hits.select(
        *columns, event_day("received_at").alias("delivered_on"),
        event_day("event_time").alias("event_date"),
        F.pmod(F.xxhash64(*columns), F.lit(1 + n_inputs // 8)).alias("_piece"))
    distinct = (placed.repartition(8 * max(1, n_inputs), *place).groupBy(*columns, *place)
                .agg(F.count(F.lit(1)).alias("copies")).drop("_piece"))
    tables.log.write(distinct, rebalance=False)


def catch_up(tables: ActivityTables, device_rows: DataFrame) -> None:
    """Bring every derived table up to the deliveries in the log.

    Snapshots and monthly arrays are rebuilt from the first day that outstanding
    deliveries touch, which reads the log's folders of those days only. The browser
    map takes in the outstanding hits as a set union.
    """
    log, taken = tables.log.loads(), tables.taken()

    @functools.cache
    def changed(deliveries: tuple) -> tuple[DataFrame, DataFrame, dt.date]:
        """The deliveries' hits, all hits from the first day they touch on, that day."""
        new = tables.log.read_periods(deliveries)
        touched = new.agg(F.min("event_date")).first()[0]
        first = min(filter(None, (touched, *deliveries)))
        # A hit is never received before it happens, so older deliveries hold none.
        since = tables.log.read_periods(d for d in log if d >= first)
        return new, since.where(F.col("event_date") >= F.lit(first)), first

    def update(name: str, deliveries: tuple) -> None:
        new, since, first = changed(deliveries)
        if name == "users_cumulated":
            users.rebuild(since, tables.users, first, max(log))
        elif name == "hosts_cumulated":
            hosts.rebuild_hosts(since, tables.hosts, first, max(log))
        elif name == "host_activity_reduced":
            hosts.rebuild_reduced(daily_metrics(since, copies="copies"), tables.reduced, first,
                                  max(log))
        else:
            devices.upsert_user_devices(tables.user_devices,
                                        devices.user_devices_map(new, device_rows))

    for name in DERIVED:
        missing = tuple(sorted(d for d, load in log.items() if (name, load) not in taken))
        if missing:
            update(name, missing)
            tables.record(name, [log[d] for d in missing])


def nightly_run(events: DataFrame, device_rows: DataFrame, tables: ActivityTables) -> None:
    """Take in the outstanding deliveries and bring all tables up to date."""
    store_deliveries(outstanding(events, tables), tables)
    catch_up(tables, device_rows)


# ---- activity per day, as stored ----------------------------------------------

def _listed(snapshot: DataFrame, list_col: str) -> DataFrame:
    return snapshot.select(F.explode(list_col).alias("activity_date"))


def _counts(table_name: str, rows: DataFrame, count=None) -> DataFrame:
    return rows.groupBy("activity_date").agg(
        (F.count(F.lit(1)) if count is None else count).alias("n")) \
        .select(F.lit(table_name).alias("table_name"), "activity_date", "n")


def _every_day(spark: SparkSession, names: list[str], first: dt.date, last: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("table_name")).select(
        "table_name", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("activity_date"))


def active_by_day(tables: ActivityTables, first: dt.date, last: dt.date) -> DataFrame:
    """Per table and day ``first..last``, how much it holds: distinct hits of the log,
    active users or hosts of the others. Read from the tables as stored."""
    users_now = tables.users.read_period(tables.users.last_loaded())
    hosts_now = tables.hosts.read_period(tables.hosts.last_loaded())
    slots = slot_days(tables.reduced.read(), hosts.KEY, hosts.REDUCED_METRICS)
    browser_days = tables.user_devices.read().select(F.explode(F.array_distinct(F.flatten(
        F.map_values(devices.MAP)))).alias("activity_date"))
    stored = [
        _counts("event_log", tables.log.read().withColumnRenamed("event_date", "activity_date")),
        _counts("users_cumulated", _listed(users_now, users.LIST)),
        _counts("hosts_cumulated", _listed(hosts_now, hosts.LIST)),
        _counts("host_activity_reduced", slots.where(F.col("hits") > 0)),
        _counts("user_devices_cumulated", browser_days)]
    counts = functools.reduce(DataFrame.unionByName, stored)
    return _every_day(tables.spark, ["event_log", *DERIVED], first, last) \
        .join(counts, ["table_name", "activity_date"], "left") \
        .select("table_name", "activity_date", F.coalesce("n", F.lit(0)).alias("n_active"))


def reconcile(events: DataFrame, users_snapshot: DataFrame, hosts_snapshot: DataFrame,
              reduced: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What stored activity tables hold per day ``first..last`` against the hits.

    The tables are read as they are: active users and hosts from the date lists of
    one snapshot each, hits from the monthly arrays. The hits are read once for all
    three. ``n_missing`` above 0 shows a day whose late hits never reached the table.
    """
    names = DERIVED[:3]
    stored = (_counts(names[0], _listed(users_snapshot, users.LIST))
              .unionByName(_counts(names[1], _listed(hosts_snapshot, hosts.LIST)))
              .unionByName(_counts(names[2], slot_days(reduced, hosts.KEY, hosts.REDUCED_METRICS),
                                   F.sum("hits"))))
    actual = (events.groupBy(event_day("event_time").alias("activity_date"))
              .agg(F.count_distinct("user_id").alias(names[0]),
                   F.count_distinct("host").alias(names[1]), F.count("host").alias(names[2]))
              .unpivot("activity_date", names, "table_name", "n_events"))
    keys = ["table_name", "activity_date"]
    n_stored, n_events = F.coalesce("n", F.lit(0)), F.coalesce("n_events", F.lit(0))
    return _every_day(events.sparkSession, names, first, last) \
        .join(stored, keys, "left").join(actual, keys, "left") \
        .select(*keys, n_stored.alias("n_stored"), n_events.alias("n_events"),
                (n_events - n_stored).alias("n_missing"))
