"""User activity jobs: the cumulative users table and what is read from it.

Active user-days are the distinct (user_id, calendar day of event_time)
pairs of web hits with a logged-in user. User ids are 64-bit integers kept
as ``bigint`` throughout (they exceed 2^53, so never pass through double).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import (activity_bitmap, age_mask, any_bit, approx_distinct,
                                       bits_text, day_before, day_range, event_day)
from cumulus.operators.datelist import (active_days, datelist_as_of, datelist_snapshots,
                                        datelist_step)
from cumulus.plans.calendar import SPAN_END, SPAN_START, days
from cumulus.plans.snapshots import rebuild_snapshots
from cumulus.session import run_dir
from cumulus.sources.schemas import USERS_CUMULATED
from cumulus.sources.tables import PartitionedTable, read_raw

KEY = "user_id"
LIST = "dates_active"
DATE = "user_current_date"
COLUMNS = USERS_CUMULATED.fieldNames()


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw web hits, typed."""
    return read_raw(spark, data_dir, "web_events")


def user_days(events: DataFrame) -> DataFrame:
    """Distinct (user_id, day) pairs of logged-in hits."""
    return active_days(events, KEY)


def users_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, DATE, schema=USERS_CUMULATED)


def snapshot_as_of(events: DataFrame, day: dt.date) -> DataFrame:
    """The users snapshot for ``day``, recomputed from the hits up to it."""
    return datelist_as_of(user_days(events.where(day_before("event_time", day))),
                          KEY, LIST, DATE, day)


# ---- incremental jobs -----------------------------------------------------

def day_step(events: DataFrame, table: PartitionedTable, day: dt.date) -> DataFrame:
    """The snapshot for ``day`` from the stored ``day - 1`` snapshot (lazy).

    Reads only partition ``day - 1`` and the hits of ``day``: a timestamp
    range that Parquet applies in the scan.
    """
    previous = table.read_period(day - dt.timedelta(days=1))
    today = events.where(day_range("event_time", day, day) & F.col(KEY).isNotNull()) \
                  .select(KEY)
    return datelist_step(previous, today, KEY, LIST, DATE, day)


def load_day(events: DataFrame, table: PartitionedTable, day: dt.date) -> DataFrame:
    """Daily load: write partition ``day`` (replacing an earlier load of it)
    from the stored ``day - 1`` snapshot and the day's hits."""
    return table.write_period(day_step(events, table, day), day)


def catch_up(events: DataFrame, table: PartitionedTable, through: dt.date) -> list[dt.date]:
    """Load every day after the last stored snapshot through ``through``,
    in date order, each from the snapshot before it. Stored days are left
    alone. Returns the days loaded."""
    last = table.last_loaded()
    if last is None:
        raise ValueError("no stored snapshot to continue from; run a backfill first")
    missing = days(last + dt.timedelta(days=1), through)
    for day in missing:
        load_day(events, table, day)
    return missing


def backfill(events: DataFrame, table: PartitionedTable, first: dt.date,
             last: dt.date) -> DataFrame:
    """Write the snapshots for ``first..last`` in one run."""
    snaps = datelist_snapshots(user_days(events.where(day_before("event_time", last))),
                               KEY, LIST, DATE, first, last)
    table.write(snaps.select(*COLUMNS), periods=days(first, last))
    return table.read()


def rebuild(events: DataFrame, table: PartitionedTable, first: dt.date,
            last: dt.date) -> DataFrame:
    """Replace the stored snapshots for ``first..last``, for hits that came late;
    returns them. Of the hits, only those from ``first`` on are read."""
    recent = user_days(events.where(day_range("event_time", first, last)))
    return rebuild_snapshots(table, recent, KEY, LIST, first, last)


# ---- jobs over the raw table ----------------------------------------------

def users_cumulated_backfill(spark: SparkSession, data_dir: str,
                             first: dt.date = SPAN_START, last: dt.date = SPAN_END,
                             target: str | None = None) -> DataFrame:
    """Every daily users snapshot of the span, written partitioned by day. The
    table lies in the folder ``target``, or in a new one."""
    table = users_table(spark, f"{target or run_dir(spark, 'users_cumulated')}/users_cumulated")
    return backfill(web_events(spark, data_dir), table, first, last)


def user_activity_bitmap(spark: SparkSession, data_dir: str,
                         day: dt.date = SPAN_END) -> DataFrame:
    """Each user's last 31 days packed into bits (today highest) and as text."""
    snap = snapshot_as_of(web_events(spark, data_dir), day)
    bitmap = activity_bitmap(F.col(LIST), F.lit(day), 31)
    return snap.select(KEY, bitmap.alias("activity_bitmap")) \
               .select(KEY, "activity_bitmap", bits_text(F.col("activity_bitmap"))
                       .alias("activity_bits"))


def user_activity_flags(spark: SparkSession, data_dir: str,
                        day: dt.date = SPAN_END) -> DataFrame:
    """Monthly (31 days), weekly (7) and daily active flags read from the bitmap."""
    bm = user_activity_bitmap(spark, data_dir, day)
    return bm.select(KEY,
                     any_bit(F.col("activity_bitmap"), age_mask(0, 30)).alias("dim_monthly_active"),
                     any_bit(F.col("activity_bitmap"), age_mask(0, 6)).alias("dim_weekly_active"),
                     any_bit(F.col("activity_bitmap"), age_mask(0, 0)).alias("dim_daily_active"))


def daily_active_user_counts(spark: SparkSession, data_dir: str, first: dt.date = SPAN_START,
                             last: dt.date = SPAN_END) -> DataFrame:
    """DAU, WAU (7 days) and MAU (31 days) for every day of the span.

    A user counts on day X when one of its active days lies in the window
    ending at X. Each active day covers the days from itself up to (not
    including) the user's next active day, at most 31 of them, so every
    (user, X) pair is produced exactly once, by the latest active day at or
    before X; its offset k from that day gives the flags (k = 0 daily,
    k < 7 weekly). One window per user finds the next active day; a partial
    aggregation per day then sums the flags. Days without users get zeros.
    """
    ud = user_days(web_events(spark, data_dir)
                   .where(day_range("event_time", first - dt.timedelta(days=30), last)))
    w = Window.partitionBy(KEY).orderBy("day")
    span = F.least(F.coalesce(F.datediff(F.lead("day").over(w), F.col("day")), F.lit(31)),
                   F.lit(31))
    covered = ud.select("day", span.alias("span")) \
                .select("day", F.explode(F.sequence(F.lit(0), F.col("span") - 1)).alias("k")) \
                .withColumn("activity_date", F.date_add("day", F.col("k"))) \
                .where(F.col("activity_date").between(F.lit(first), F.lit(last)))
    counts = covered.groupBy("activity_date").agg(
        F.count_if(F.col("k") == 0).alias("dau"), F.count_if(F.col("k") < 7).alias("wau"),
        F.count(F.lit(1)).alias("mau"))
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("activity_date"))
    return calendar.join(counts, "activity_date", "left").select(
        "activity_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("dau", "wau", "mau")])


def growth_accounting(active: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every user seen so far, counted once per day ``first..last`` by what changed.

    ``active`` holds distinct (user_id, day) pairs. A user's state changes only
    around its active days, so the pairs are compared with the one before and
    counted per day; the users who stay away are the running total of new ones
    less those active on the day or the day before. No row per user and day arises.
    """
    before = F.lag("day").over(Window.partitionBy(KEY).orderBy("day"))
    pairs = active.where(F.col("day") <= F.lit(last)).withColumn("_before", before).select(
        "day", F.lit(1).alias("active"), F.col("_before").isNull().cast("int").alias("new"),
        F.coalesce(F.col("_before") == F.date_sub("day", 1), F.lit(False)).cast("int")
         .alias("retained"))
    silent = active.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"),
        *[F.lit(0).alias(c) for c in ("active", "new", "retained")])
    counts = pairs.unionByName(silent).groupBy(F.col("day").alias("activity_date")).agg(
        *[F.sum(c).alias(c) for c in ("active", "new", "retained")])
    by_day = Window.orderBy("activity_date")  # one row per calendar day
    follows = F.lag("activity_date").over(by_day) == F.date_sub("activity_date", 1)
    churned = F.when(follows, F.lag("active").over(by_day)).otherwise(0) - F.col("retained")
    return counts.select(
        "activity_date", F.col("new").alias("n_new"), F.col("retained").alias("n_retained"),
        (F.col("active") - F.col("new") - F.col("retained")).alias("n_resurrected"),
        churned.alias("n_churned"),
        (F.sum("new").over(by_day) - F.col("active") - churned).alias("n_stale")) \
        .where(F.col("activity_date") >= F.lit(first))


def user_growth_accounting(spark: SparkSession, data_dir: str, first: dt.date = SPAN_START,
                           last: dt.date = SPAN_END) -> DataFrame:
    """New, retained, resurrected, churned and stale users of every day."""
    return growth_accounting(user_days(web_events(spark, data_dir)), first, last)


def daily_active_users_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per day from HLL sketches.

    Sketches merge map-side, so a day's users are never gathered in one
    place; see ``approx_distinct`` for the error bound.
    """
    ev = web_events(spark, data_dir).where(F.col(KEY).isNotNull())
    return ev.groupBy(event_day("event_time").alias("activity_date")).agg(
        approx_distinct(KEY, lg_k).alias("approx_users"))


def user_first_seen_cohorts(spark: SparkSession, data_dir: str,
                            last: dt.date = SPAN_END) -> DataFrame:
    """Users by first active day, and how many return 1, 7 and 28 days later.

    A return count is NULL when its day falls after ``last``.
    """
    per_user = user_days(web_events(spark, data_dir)).groupBy(KEY).agg(
        F.array_sort(F.collect_set("day")).alias("_days"))
    first_day = F.col("_days")[0]
    flags = per_user.select(first_day.alias("first_day"), *[
        F.array_contains("_days", F.date_add(first_day, k)).alias(f"r{k}") for k in (1, 7, 28)])
    out = flags.groupBy("first_day").agg(F.count(F.lit(1)).alias("cohort_size"),
                                         *[F.count_if(f"r{k}").alias(f"n{k}") for k in (1, 7, 28)])
    return out.select("first_day", "cohort_size", *[
        F.when(F.date_add("first_day", k) <= F.lit(last), F.col(f"n{k}")).alias(f"retained_d{k}")
        for k in (1, 7, 28)])


def user_days_since_active(spark: SparkSession, data_dir: str,
                           day: dt.date = SPAN_END) -> DataFrame:
    """Recency per user as of ``day``: first and last active dates, days
    since the last, and the number of active days."""
    ud = user_days(web_events(spark, data_dir).where(day_before("event_time", day)))
    per_user = ud.groupBy(KEY).agg(F.min("day").alias("first_active_date"),
                                   F.max("day").alias("last_active_date"),
                                   F.count(F.lit(1)).alias("n"))
    return per_user.select(KEY, "first_active_date", "last_active_date",
                           F.datediff(F.lit(day), F.col("last_active_date")).alias("days_since_active"),
                           F.col("n").cast("int").alias("n_active_days"))


# Chosen accounts whose rows are fetched by the lookup: ids above 2^53, where
# a double would merge neighbouring ids.
LOOKUP_USER_IDS = (4611686018427375903, 2149685481453258000)


def users_snapshot_lookup(spark: SparkSession, data_dir: str, day: dt.date = SPAN_END,
                          user_ids: tuple[int, ...] = LOOKUP_USER_IDS) -> DataFrame:
    """Fetch chosen users' rows from one stored daily snapshot.

    The ``day`` snapshot is stored as its partition of the daily users
    table; the lookup reads that partition's folder alone, and the id filter
    reaches the Parquet scan, where file statistics skip row groups.
    """
    table = users_table(spark, run_dir(spark, "users_cumulated") + "/users_cumulated")
    stored = table.write_period(snapshot_as_of(web_events(spark, data_dir), day), day)
    ids = [F.lit(i).cast("long") for i in user_ids]
    return stored.where(F.col(KEY).isin(*ids))


def datelist_differences(snapshot: DataFrame, events: DataFrame, day: dt.date) -> DataFrame:
    """Dates listed in a stored snapshot of ``day`` that are no active
    user-days (``list_only``), and active user-days it lacks (``events_only``).

    Both sides are gathered per user and block of 64 days as one bit a day, so a
    task holds two numbers for each block and sorts no rows. Only blocks that
    differ are laid out in days again.
    """
    actual = user_days(events.where(day_before("event_time", day)))
    listed = snapshot.select(KEY, F.explode(LIST).alias("day"))
    number, none = F.unix_date("day"), F.lit(0).cast("long")
    # A list may hold a NULL by mistake: it gets a block of its own and the first bit.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"),
                          F.coalesce(F.pmod(number, F.lit(64)), F.lit(0)))
    block = F.floor(number / 64).cast("int").alias("_block")
    blocks = (listed.select(KEY, block, bit.alias("_listed"), none.alias("_active"))
              .unionByName(actual.select(KEY, block, none.alias("_listed"), bit.alias("_active")))
              .groupBy(KEY, "_block").agg(F.bit_or("_listed").alias("_listed"),
                                          F.bit_or("_active").alias("_active"))
              .where(F.col("_listed") != F.col("_active")))
    at = blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_bit"))
    in_list, in_events = (F.getbit(c, F.col("_bit")) == 1 for c in map(
        F.col, ("_listed", "_active")))
    return at.where(in_list != in_events).select(
        F.when(in_list, "list_only").otherwise("events_only").alias("side"), KEY,
        F.date_from_unix_date(F.col("_block") * 64 + F.col("_bit")).alias("day"))


def audit_datelist_expansion(spark: SparkSession, data_dir: str,
                             day: dt.date = SPAN_END) -> DataFrame:
    """Differences between the stored users snapshot of ``day``, rolled forward
    from the day before by the daily load, and the raw hits. There are none
    after a correct load."""
    events = web_events(spark, data_dir)
    table = users_table(spark, run_dir(spark, "users_audited") + "/users_cumulated")
    before = day - dt.timedelta(days=1)
    table.write_period(snapshot_as_of(events, before), before)
    return datelist_differences(load_day(events, table, day), events, day)


def session_counts(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user and day of their first hit, from hits (user_id, event_time).

    A session starts with a user's first hit and with every hit that comes
    ``gap_minutes`` or more after the one before, whatever the day. Gaps are
    found within each user-day; only the edges of the days are then compared
    per user, so a very active user is spread over as many groups as days.
    """
    hits = (events.where(F.col(KEY).isNotNull())
            .select(KEY, event_day("event_time").alias("activity_date"), "event_time").distinct())
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    within = Window.partitionBy(KEY, "activity_date").orderBy("event_time")
    across = Window.partitionBy(KEY).orderBy("activity_date")
    per_day = (hits.withColumn("_before", F.lag("event_time").over(within))
               .groupBy(KEY, "activity_date")
               .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
                    F.count_if(F.col("event_time") >= F.col("_before") + gap).alias("_later"))
               .withColumn("_before", F.lag("_last").over(across)))
    opens = F.coalesce(F.col("_first") >= F.col("_before") + gap, F.lit(True))
    return per_day.select(KEY, "activity_date",
                          (F.col("_later") + opens.cast("long")).alias("n_sessions")) \
        .where("n_sessions > 0")


def user_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every logged-in user per day, ended by 30 minutes without hits."""
    return session_counts(web_events(spark, data_dir))
