"""Cumulative date lists: per key, the ascending distinct days it was active.

A snapshot for day X has one row per key active on or before X, whether or
not it was active on X itself. Snapshots are built either one day at a time
from the previous snapshot (``datelist_step``) or for a whole range at once
(``datelist_snapshots``); both give the same rows.

Raw events are first reduced to distinct (key, day) pairs. That reduction is
a partial aggregate, so a hot key (a crawler, a big host) contributes at
most one row per day to every later shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.columns import empty_dates, event_day


def active_days(events: DataFrame, key: str, out_key: str | None = None,
                ts: str = "event_time") -> DataFrame:
    """Distinct (key, day) pairs of events with a non-NULL key."""
    out_key = out_key or key
    return (events.where(F.col(key).isNotNull())
                  .select(F.col(key).alias(out_key), event_day(ts).alias("day"))
                  .distinct())


def datelist_step(previous: DataFrame, active_keys: DataFrame, key: str, list_col: str,
                  date_col: str, day: dt.date) -> DataFrame:
    """Snapshot for ``day`` from the snapshot for the day before.

    ``active_keys`` holds the keys active on ``day`` (duplicates allowed).
    A full outer join carries silent keys forward unchanged, appends ``day``
    for active keys and starts new keys at ``[day]`` (never NULL).
    """
    today = active_keys.select(key).distinct().withColumn("_active", F.lit(True))
    prev = previous.select(key, list_col)
    joined = prev.join(today, key, "full")
    appended = F.when(F.col("_active"), F.array(F.lit(day))).otherwise(empty_dates())
    return joined.select(
        key,
        F.array_distinct(F.concat(F.coalesce(F.col(list_col), empty_dates()), appended))
         .alias(list_col),
        F.lit(day).alias(date_col))


def days_per_key(key_days: DataFrame, key: str, through: dt.date | None = None) -> DataFrame:
    """Per key, its active days ascending (at most one per calendar day)."""
    rows = key_days if through is None else key_days.where(F.col("day") <= F.lit(through))
    return rows.groupBy(key).agg(F.array_sort(F.collect_set("day")).alias("_days"))


def datelist_snapshots(key_days: DataFrame, key: str, list_col: str, date_col: str,
                       first: dt.date, last: dt.date) -> DataFrame:
    """Every snapshot for days ``first..last`` in one pass.

    Each key's days are gathered once (one shuffle, bounded by the number of
    calendar days). Its i-th active day then covers the snapshot dates from
    itself up to the day before its next active day (or ``last``), and the
    list of each of those snapshots is the prefix of the first i days -- a
    slice, so every output row is produced once without scanning the list.
    """
    per_key = days_per_key(key_days, key, last)
    pos = per_key.select(key, "_days", F.posexplode("_days").alias("_i", "_day"))
    following = F.try_element_at("_days", F.col("_i") + 2)
    start = F.greatest(F.col("_day"), F.lit(first))
    end = F.least(F.coalesce(F.date_sub(following, 1), F.lit(last)), F.lit(last))
    covered = pos.where(start <= end).select(
        key, "_days", "_i", F.explode(F.sequence(start, end)).alias(date_col))
    return covered.select(key, F.slice("_days", 1, F.col("_i") + 1).alias(list_col), date_col)


def datelist_rebuild(previous: DataFrame, key_days: DataFrame, key: str, list_col: str,
                     date_col: str, first: dt.date, last: dt.date) -> DataFrame:
    """Snapshots for days ``first..last`` from the snapshot of the day before
    ``first`` and the (key, day) pairs from ``first`` on."""
    before = previous.select(key, F.explode(list_col).alias("day"))
    since = key_days.where(F.col("day") >= F.lit(first)).select(key, "day")
    return datelist_snapshots(before.unionByName(since), key, list_col, date_col, first, last)


def datelist_as_of(key_days: DataFrame, key: str, list_col: str, date_col: str,
                   day: dt.date) -> DataFrame:
    """The single snapshot for ``day``, recomputed from the (key, day) pairs."""
    return days_per_key(key_days, key, day).select(
        key, F.col("_days").alias(list_col), F.lit(day).alias(date_col))


def days_in_window(dates: Column, as_of: Column, days: int) -> Column:
    """Number of listed dates in the ``days``-day window ending at ``as_of``."""
    return F.size(F.filter(dates, lambda d: (d <= as_of) & (d > F.date_sub(as_of, days))))
