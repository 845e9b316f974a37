"""Distinct visitors of a host over several days, answered from stored tables.

Daily visitor counts cannot be added up, since a user may come on many days.
Two stored tables get round that:

* return gaps: visitors per host and day, counted by the day of their visit
  before. A range of days has met a visitor anew on the visit whose previous one
  lies before the range, so adding those counts gives the exact number for any
  range, and no user id is kept;
* the monthly reduced fact with one mergeable sketch per day, for approximate
  numbers of any union of days.

Hosts compare exactly as stored; a hit belongs to the calendar date of event_time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import day_range, event_day
from cumulus.operators.reduced import monthly_arrays, slot_days
from cumulus.plans.calendar import SPAN_END, SPAN_START, days
from cumulus.session import run_dir
from cumulus.sources.schemas import HOST_ACTIVITY_SKETCHES, HOST_RETURN_GAPS
from cumulus.sources.tables import PartitionedTable, read_raw

KEY = "host_name"
SKETCH_LG_K = 14  # relative standard error 0.8%; small groups are exact
HITS = {"hit_array": "hits"}
SKETCHES = {"visitor_sketch_array": "visitor_sketch"}


# ---- exact, any range of days ------------------------------------------------

def return_gaps(events: DataFrame) -> DataFrame:
    """Visitors per host and day by the day of their previous visit to it (NULL
    for the first). Days with anonymous hits only are kept with 0 visitors.

    Hits are reduced to distinct (host, user, day) first and compared per host
    and user, so a hot host is spread over its users.
    """
    visits = events.where(F.col("host").isNotNull()).select(
        F.col("host").alias(KEY), "user_id", event_day("event_time").alias("activity_date")).distinct()
    previous = F.lag("activity_date").over(
        Window.partitionBy(KEY, "user_id").orderBy("activity_date"))
    known = F.when(F.col("user_id").isNotNull(), previous)
    return visits.select(KEY, "activity_date", known.alias("previous_date"), "user_id") \
        .groupBy(KEY, "activity_date", "previous_date").agg(F.count("user_id").alias("visitors"))


def visitors_in_range(gaps: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Exact distinct visitors per host over ``first..last``."""
    anew = F.col("previous_date").isNull() | (F.col("previous_date") < F.lit(first))
    return gaps.where(F.col("activity_date").between(F.lit(first), F.lit(last))) \
        .groupBy(KEY).agg(F.sum(F.when(anew, F.col("visitors")).otherwise(0)).alias("visitors"))


def trailing_visitors(gaps: DataFrame, windows: dict[str, int | None], last: dt.date) -> DataFrame:
    """Exact distinct visitors per host over the days up to each day, for every day
    from the host's first one through ``last``.

    ``windows`` maps output columns to lengths in days, None for all days so far. A
    visit counts in the windows that hold it but not the visit before, which end
    on neighbouring days: the count enters on the first and leaves after the last, and
    running sums over those changes give every window at once.
    """
    day, before = F.col("activity_date"), F.col("previous_date")

    def change(name: str, on, sign: int):
        values = [(F.col("visitors") * sign if c == name else F.lit(0).cast("long")).alias(c)
                  for c in windows]
        return F.struct(on.alias("last_day"), *values)

    changes = []
    for name, length in windows.items():
        if length is None:
            changes.append(change(name, F.when(before.isNull(), day), 1))
        else:
            enters = F.greatest(day, F.date_add(before, length))  # skips NULL
            changes += [change(name, enters, 1), change(name, F.date_add(day, length), -1)]
    present = F.struct(day.alias("last_day"), *[F.lit(0).cast("long").alias(c) for c in windows])
    per_day = (gaps.select(KEY, F.inline(F.array(present, *changes)))
               .where(F.col("last_day") <= F.lit(last))
               .groupBy(KEY, "last_day").agg(*[F.sum(c).alias(c) for c in windows]))
    ordered = Window.partitionBy(KEY).orderBy("last_day")
    state = per_day.select(
        KEY, F.col("last_day").alias("_from"),
        F.coalesce(F.date_sub(F.lead("last_day").over(ordered), 1), F.lit(last)).alias("_to"),
        *[F.sum(c).over(ordered).alias(c) for c in windows])
    return state.select(KEY, F.explode(F.sequence("_from", "_to")).alias("last_day"), *windows)


def gaps_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "activity_date", schema=HOST_RETURN_GAPS)


def host_visitors_any_range(spark: SparkSession, data_dir: str, first: dt.date = SPAN_START,
                            last: dt.date = SPAN_END, target: str | None = None) -> DataFrame:
    """Visitors of every host over the last 7 and 28 days and to date, for every
    day, from the stored return gaps. The table lies in the folder ``target``, or in
    a new one."""
    hits = read_raw(spark, data_dir, "web_events").where(day_range("event_time", first, last))
    table = gaps_table(spark, f"{target or run_dir(spark, 'host_visitors')}/return_gaps")
    stored = table.write(return_gaps(hits), periods=days(first, last))
    return trailing_visitors(stored, {"visitors_7": 7, "visitors_28": 28, "visitors_to_date": None},
                             last)


# ---- approximate, from the monthly reduced fact --------------------------------

def sketched_months(events: DataFrame, through: dt.date) -> DataFrame:
    """The reduced host fact with a mergeable visitor sketch in each day's slot."""
    daily = (events.where(F.col("host").isNotNull())
             .groupBy(F.col("host").alias(KEY), event_day("event_time").alias("activity_date"))
             .agg(F.count(F.lit(1)).alias("hits"),
                  F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("visitor_sketch")))
    return monthly_arrays(daily, KEY, through, HITS, SKETCHES) \
        .select(*HOST_ACTIVITY_SKETCHES.fieldNames())


def period_visitors(months: DataFrame) -> DataFrame:
    """Hits and approximate visitors per host, by week (Monday to Sunday, also
    across a month's end) and by calendar month, from the sketched months alone.
    Sketches merge before the shuffle, so a hot host is never gathered in one task."""
    slots = slot_days(months, KEY, HITS | SKETCHES).where(F.col("hits") > 0)
    periods = slots.select(KEY, "hits", "visitor_sketch", F.inline(F.array(*[
        F.struct(F.lit(unit).alias("period"),
                 F.trunc("activity_date", unit).alias("period_start"))
        for unit in ("week", "month")])))
    visitors = F.hll_sketch_estimate(F.hll_union_agg("visitor_sketch"))
    return periods.groupBy(KEY, "period", "period_start").agg(
        F.sum("hits").alias("hits"),
        F.coalesce(visitors, F.lit(0)).cast("long").alias("approx_visitors"))


def host_period_visitors_approx(spark: SparkSession, data_dir: str, through: dt.date = SPAN_END,
                                target: str | None = None) -> DataFrame:
    """Weekly and monthly hits and approximate visitors per host. The stored months
    lie in the folder ``target``, or in a new one."""
    events = read_raw(spark, data_dir, "web_events")
    table = PartitionedTable(spark, f"{target or run_dir(spark, 'host_sketches')}/reduced",
                             "month_start", schema=HOST_ACTIVITY_SKETCHES)
    return period_visitors(table.write(sketched_months(events, through)))
