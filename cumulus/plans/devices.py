"""Device jobs: the device dimension load and the cumulative user-devices
table (per user, browser type -> active days), with its vectors and audits.

Browser-days pair each logged-in hit that has a device with every device
row of that device id that names a browser type; the day is the calendar
date of event_time. Browser types compare as stored (case-sensitive).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import audits
from cumulus.operators.activity import (activity_map, any_category_vector, category_days,
                                        merge_activity_maps, per_category_vector)
from cumulus.operators.dedupe import drop_copies
from cumulus.plans.calendar import SPAN_END, SPAN_START
from cumulus.session import run_dir
from cumulus.sources.loaders import replace_table
from cumulus.sources.schemas import USER_DEVICES_CUMULATED
from cumulus.sources.tables import VersionedTable, read_raw

KEY = "user_id"
MAP = "device_activity_datelist"
COLUMNS = USER_DEVICES_CUMULATED.fieldNames()


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device dimension, typed, as delivered (repeated rows included)."""
    return read_raw(spark, data_dir, "devices")


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw web hits, typed."""
    return read_raw(spark, data_dir, "web_events")


def browser_days(events: DataFrame, device_rows: DataFrame) -> DataFrame:
    return category_days(events, device_rows)


def user_devices_map(events: DataFrame, device_rows: DataFrame) -> DataFrame:
    """The activity map of a set of hits: one row per user with a browser-day."""
    return activity_map(browser_days(events, device_rows))


def user_devices_store(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path)


def upsert_user_devices(store: VersionedTable, batch_map: DataFrame) -> DataFrame:
    """Merge a batch map into the stored map and commit it as a new version.

    The previous version stays readable. The merged version is checked for
    one row per user before it is recorded as current. Without a stored map the
    batch becomes the first version.
    """
    first = store.current_version() is None
    merged = (batch_map if first else merge_activity_maps(store.read(), batch_map)).select(*COLUMNS)
    store.commit(merged, cluster_by=[KEY], check=one_row_per_user)
    return store.read()


def one_row_per_user(table: DataFrame) -> None:
    """Fail when a user-devices table repeats a user_id."""
    if audits.duplicate_keys(table, [KEY]).limit(1).count():
        raise ValueError("user-devices table repeats a user_id")


# ---- jobs over the raw tables ---------------------------------------------

def load_devices(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed load of the device dimension: exact repeats dropped, device ids
    with two or more distinct browser types reported beside the table, the
    table written (replacing the previous load) and read back. The tables lie
    in the folder ``target``, or in a new one."""
    root = target or run_dir(spark, "devices")
    stored = replace_table(drop_copies(devices(spark, data_dir)), f"{root}/devices")
    ambiguous = (stored.where(F.col("browser_type").isNotNull())
                       .groupBy("device_id")
                       .agg(F.count_distinct("browser_type").alias("n_browser_types"))
                       .where(F.col("n_browser_types") > 1))
    replace_table(ambiguous, f"{root}/ambiguous_browser_type")
    return stored


def user_devices_cumulated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-devices table from all hits, stored keyed by user_id
    (first version of a versioned table) and read back."""
    store = user_devices_store(spark, run_dir(spark, "user_devices_cumulated"))
    store.commit(user_devices_map(web_events(spark, data_dir),
                                  devices(spark, data_dir)).select(*COLUMNS), cluster_by=[KEY])
    return store.read()


def user_devices_datelist_int(spark: SparkSession, data_dir: str,
                              first: dt.date = SPAN_START, last: dt.date = SPAN_END) -> DataFrame:
    """Per user, one 0/1 entry per day of the span, active on any browser."""
    maps = user_devices_map(web_events(spark, data_dir), devices(spark, data_dir))
    return any_category_vector(maps, first, last)


def user_browser_datelist_int(spark: SparkSession, data_dir: str,
                              first: dt.date = SPAN_START, last: dt.date = SPAN_END) -> DataFrame:
    """Per user and browser type, one 0/1 entry per day of the span."""
    maps = user_devices_map(web_events(spark, data_dir), devices(spark, data_dir))
    return per_category_vector(maps, first, last)


def audit_events_unknown_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits whose non-NULL device id has no row in the device dimension."""
    ev = web_events(spark, data_dir)
    return audits.orphan_rows(ev, devices(spark, data_dir), "device_id").select(*ev.columns)


def browser_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and devices per browser type and day.

    Hits are reduced to distinct (user, device, day) before the join to the
    dimension, then counted per (day, browser).
    """
    ev = (web_events(spark, data_dir)
          .where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
          .select("user_id", "device_id", F.to_date("event_time").alias("activity_date"))
          .distinct())
    dim = (devices(spark, data_dir).where(F.col("browser_type").isNotNull())
           .select("device_id", "browser_type").distinct())
    return ev.join(dim, "device_id").groupBy("activity_date", "browser_type").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("device_id").alias("n_devices"))
