"""Reduced monthly facts: one row per key and month, one array slot per day.

Slot i of a month's arrays holds day i's metric; silent days hold 0, also
before a key's first active day. All rows of a month have the same length,
which reaches the last loaded day or the month's end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.columns import event_day


def daily_metrics(events: DataFrame, key: str = "host", out_key: str = "host_name",
                  visitor: str = "user_id", ts: str = "event_time",
                  copies: str | None = None) -> DataFrame:
    """Hits and distinct non-NULL visitors per (key, day). Where equal rows are
    stored once, ``copies`` names the column saying how often each arrived.

    Spark plans the distinct count as two aggregations: first by (key, day,
    visitor), then by (key, day), both with map-side partial steps. A hot
    key's rows are therefore spread over the visitor hash first, and only
    one row per (key, day, visitor) crosses the second shuffle.
    """
    return (events.where(F.col(key).isNotNull())
                  .groupBy(F.col(key).alias(out_key), event_day(ts).alias("activity_date"))
                  .agg((F.sum(copies) if copies else F.count(F.lit(1))).alias("hits"),
                       F.count_distinct(visitor).alias("unique_visitors")))


def _month_length(month_start: Column, through: Column) -> Column:
    """Slots of a month loaded through ``through``: up to the earlier of
    ``through`` and the month's last day."""
    return F.datediff(F.least(F.last_day(month_start), through), month_start) + 1


def _slots(length: Column, value_at) -> Column:
    return F.transform(F.sequence(F.lit(1), length), value_at)


def monthly_arrays(daily: DataFrame, key: str, through: dt.date, metrics: dict[str, str],
                   sketches: dict[str, str] | None = None) -> DataFrame:
    """Backfill: the reduced table loaded through ``through``, whole months at once.
    Arrays of ``sketches`` keep the day's value as it is, NULL on silent days.

    Each (key, month) gathers its days into a map from day-of-month to
    metric values (at most 31 entries), then each metric array is laid out
    over the month's slots.
    """
    sketches = sketches or {}
    d = daily.where(F.col("activity_date") <= F.lit(through))
    grouped = d.groupBy(key, F.trunc("activity_date", "month").alias("month_start")).agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.dayofmonth("activity_date").alias("k"),
            F.struct(*metrics.values(), *sketches.values()).alias("v"))))
         .alias("_by_day"))
    length = _month_length(F.col("month_start"), F.lit(through))

    def slot_value(src: str):
        return lambda i: F.coalesce(F.try_element_at("_by_day", i)[src].cast("long"),
                                    F.lit(0).cast("long"))

    def stored_value(src: str):
        return lambda i: F.try_element_at("_by_day", i)[src]

    return grouped.select(
        key, "month_start",
        *[_slots(length, slot_value(src)).alias(out) for out, src in metrics.items()],
        *[_slots(length, stored_value(src)).alias(out) for out, src in sketches.items()])


def slot_days(months: DataFrame, key: str, metrics: dict[str, str]) -> DataFrame:
    """The months' slots as one row per key and day, under the daily names."""
    slots = months.select(key, "month_start", F.posexplode(F.arrays_zip(*metrics)))
    return slots.select(key, F.date_add("month_start", F.col("pos")).alias("activity_date"),
                        *[F.col("col")[out].alias(src) for out, src in metrics.items()])


def rebuild_arrays(months: DataFrame, daily: DataFrame, key: str, first: dt.date,
                   through: dt.date, metrics: dict[str, str]) -> DataFrame:
    """The months from that of ``first`` through ``through``, for days that changed.

    ``months`` holds the stored rows of the month of ``first``, ``daily`` the
    metrics of every day from ``first`` on. Slots before ``first`` keep their
    values, so a correction reads no earlier day again. The first metric tells
    active days from silent ones.
    """
    active = next(iter(metrics.values()))
    kept = slot_days(months, key, metrics).where((F.col("activity_date") < F.lit(first))
                                                 & (F.col(active) > 0))
    changed = daily.where(F.col("activity_date") >= F.lit(first)).select(*kept.columns)
    return monthly_arrays(kept.unionByName(changed), key, through, metrics)


def upsert_day(state_month: DataFrame, daily_day: DataFrame, key: str, day: dt.date,
               month_length: int, metrics: dict[str, str]) -> DataFrame:
    """Write one day's metrics into the month's arrays.

    ``state_month`` holds the stored rows of ``day``'s month only;
    ``daily_day`` the day's metrics per key. Every row of the month is laid
    out over ``month_length`` slots (the month's current length or the
    day's index, whichever is larger, so a rerun never shortens arrays);
    slot ``day`` is replaced by the day's value (0 for a silent key) and
    all other slots keep their stored values. New keys are zero-padded.
    """
    idx = day.day
    month = day.replace(day=1)
    s = state_month.alias("s")
    t = daily_day.alias("t")
    joined = s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"), "full")

    def layout(out: str, src: str) -> Column:
        return _slots(F.lit(month_length), lambda i: F.when(
            i == idx, F.coalesce(F.col(f"t.{src}").cast("long"), F.lit(0).cast("long")))
            .otherwise(F.coalesce(F.try_element_at(F.col(f"s.{out}"), i),
                                  F.lit(0).cast("long"))))

    return joined.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key),
        F.lit(month).alias("month_start"),
        *[layout(out, src).alias(out) for out, src in metrics.items()])


def sum_slots(df: DataFrame, group: list[str], array_col: str, n: int) -> DataFrame:
    """Element-wise sums of the first ``n`` slots per group; NULL where no
    array reaches a slot. ``n`` sums per group combine map-side."""
    return df.groupBy(*group).agg(F.array(*[
        F.sum(F.try_element_at(array_col, F.lit(i))) for i in range(1, n + 1)]).alias("_sums"))


def rollup_slots(df: DataFrame, group: list[str], array_col: str,
                 max_slots: int = 31) -> DataFrame:
    """Per group: rows, total of all slots, and the element-wise slot sums
    (as long as the group's longest array)."""
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.aggregate(array_col, F.lit(0).cast("long"), lambda a, x: a + x)).alias("total"),
        F.max(F.size(array_col)).alias("_len"),
        F.array(*[F.sum(F.try_element_at(array_col, F.lit(i)))
                  for i in range(1, max_slots + 1)]).alias("_sums"))
    return agg.select(*group, "n_rows", "total",
                      F.slice("_sums", 1, F.col("_len")).alias("slot_sums"))
