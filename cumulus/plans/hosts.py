"""Host activity jobs: the cumulative hosts table, daily host metrics and the
monthly reduced host fact (one array slot per day).

Host activity is every web hit with a host, the host compared exactly as
stored (case matters); its day is the calendar date of event_time. Hits
count every row, repeats included; visitors count distinct logged-in users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import approx_distinct, day_before, day_range, event_day
from cumulus.operators import audits
from cumulus.operators.datelist import (active_days, datelist_as_of, datelist_snapshots,
                                        datelist_step, days_in_window)
from cumulus.operators.reduced import (daily_metrics, monthly_arrays, rebuild_arrays,
                                       rollup_slots, sum_slots, upsert_day)
from cumulus.plans.calendar import SPAN_END, SPAN_START, days
from cumulus.plans.snapshots import rebuild_snapshots
from cumulus.session import run_dir
from cumulus.sources.schemas import HOST_ACTIVITY_REDUCED, HOST_DAILY_METRICS, HOSTS_CUMULATED
from cumulus.sources.tables import PartitionedTable, VersionedTable, read_raw

KEY = "host_name"
LIST = "host_activity_datelist"
DATE = "check_current_date"
COLUMNS = HOSTS_CUMULATED.fieldNames()
REDUCED_COLUMNS = HOST_ACTIVITY_REDUCED.fieldNames()
METRIC_COLUMNS = HOST_DAILY_METRICS.fieldNames()
# Output array -> daily metric it is laid out from.
REDUCED_METRICS = {"hit_array": "hits", "unique_visitors_array": "unique_visitors"}


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw web hits, typed."""
    return read_raw(spark, data_dir, "web_events")


def host_days(events: DataFrame) -> DataFrame:
    return active_days(events, "host", KEY)


def hosts_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, DATE, schema=HOSTS_CUMULATED)


def reduced_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "month_start", schema=HOST_ACTIVITY_REDUCED)


def metrics(events: DataFrame) -> DataFrame:
    return daily_metrics(events, "host", KEY).select(*METRIC_COLUMNS)


def reduced_backfill(events: DataFrame, through: dt.date) -> DataFrame:
    """The reduced host fact loaded through ``through``."""
    daily = metrics(events.where(day_before("event_time", through)))
    return monthly_arrays(daily, KEY, through, REDUCED_METRICS).select(*REDUCED_COLUMNS)


def hosts_snapshot_as_of(events: DataFrame, day: dt.date) -> DataFrame:
    return datelist_as_of(host_days(events.where(day_before("event_time", day))),
                          KEY, LIST, DATE, day)


# ---- incremental jobs -----------------------------------------------------

def load_hosts_day(events: DataFrame, table: PartitionedTable, day: dt.date) -> DataFrame:
    """Daily load of the hosts table from the stored ``day - 1`` snapshot and
    the hits of ``day`` only; writes partition ``day``."""
    previous = table.read_period(day - dt.timedelta(days=1))
    today = events.where(day_range("event_time", day, day) & F.col("host").isNotNull()) \
                  .select(F.col("host").alias(KEY))
    return table.write_period(datelist_step(previous, today, KEY, LIST, DATE, day), day)


def rebuild_hosts(events: DataFrame, table: PartitionedTable, first: dt.date,
                  last: dt.date) -> DataFrame:
    """Replace the stored hosts snapshots for ``first..last``, for hits that came
    late; returns them. Of the hits, only those from ``first`` on are read."""
    recent = host_days(events.where(day_range("event_time", first, last)))
    return rebuild_snapshots(table, recent, KEY, LIST, first, last)


def rebuild_reduced(daily: DataFrame, table: PartitionedTable, first: dt.date,
                    through: dt.date) -> DataFrame:
    """Correct and extend the reduced fact from ``first`` through ``through``, from
    the daily metrics of those days and the stored slots before them."""
    month = first.replace(day=1)
    months = rebuild_arrays(table.read_periods([month]), daily, KEY, first, through,
                            REDUCED_METRICS)
    return table.write(months.select(*REDUCED_COLUMNS),
                       periods=sorted({d.replace(day=1) for d in days(first, through)}))


def load_reduced_day(events: DataFrame, table: PartitionedTable, day: dt.date) -> DataFrame:
    """Upsert one day into the reduced fact: first load or rerun alike.

    Reads only the rows of ``day``'s month and the hits of ``day``. The
    month's arrays keep their length (or grow to ``day``); slot ``day`` is
    replaced for every host of the month.
    """
    month = day.replace(day=1)
    stored = table.read_periods([month])
    current_len = stored.agg(F.max(F.size("hit_array"))).first()[0] or 0
    daily = metrics(events.where(day_range("event_time", day, day)))
    merged = upsert_day(stored, daily, KEY, day, max(current_len, day.day), REDUCED_METRICS)
    table.write_period(merged.select(*REDUCED_COLUMNS), month)
    return table.read()


def upsert_metrics(store: VersionedTable, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed upsert: every batch row, plus every stored row whose key the
    batch lacks; committed as a new version (the previous stays readable)."""
    current = store.read()
    kept = current.join(batch.select(*keys).distinct(), keys, "left_anti")
    store.commit(batch.select(*current.columns).unionByName(kept), cluster_by=keys)
    return store.read()


# ---- jobs over the raw table ----------------------------------------------

def hosts_cumulated_backfill(spark: SparkSession, data_dir: str, first: dt.date = SPAN_START,
                             last: dt.date = SPAN_END, target: str | None = None) -> DataFrame:
    """Every daily hosts snapshot of the span, written partitioned by day. The
    table lies in the folder ``target``, or in a new one."""
    ev = web_events(spark, data_dir).where(day_before("event_time", last))
    table = hosts_table(spark, f"{target or run_dir(spark, 'hosts_cumulated')}/hosts_cumulated")
    table.write(datelist_snapshots(host_days(ev), KEY, LIST, DATE, first, last).select(*COLUMNS),
                periods=days(first, last))
    return table.read()


def host_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct logged-in visitors per host and day."""
    return metrics(web_events(spark, data_dir))


def host_activity_reduced_backfill(spark: SparkSession, data_dir: str,
                                   through: dt.date = SPAN_END) -> DataFrame:
    """The monthly reduced host fact through ``through``, written
    partitioned by month and read back."""
    table = reduced_table(spark, run_dir(spark, "host_activity_reduced") + "/reduced")
    reduced = reduced_backfill(web_events(spark, data_dir), through)
    table.write(reduced, periods=sorted({d.replace(day=1) for d in days(SPAN_START, through)}))
    return table.read()


def _reduced(spark: SparkSession, data_dir: str, through: dt.date = SPAN_END) -> DataFrame:
    return reduced_backfill(web_events(spark, data_dir), through)


def host_hits_first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, element-wise sums over hosts of the first three hit slots."""
    return sum_slots(_reduced(spark, data_dir), ["month_start"], "hit_array", 3) \
        .select("month_start", F.col("_sums").alias("first_days_hits"))


def host_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: hosts, total hits and day-by-day hits over all hosts."""
    r = rollup_slots(_reduced(spark, data_dir), ["month_start"], "hit_array")
    return r.select("month_start", F.col("n_rows").alias("n_hosts"),
                    F.col("total").cast("long").alias("total_hits"),
                    F.col("slot_sums").alias("daily_hits"))


def audit_reduced_array_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (month, hit array length), and how many have a visitors
    array of another length."""
    return audits.array_length_histogram(_reduced(spark, data_dir), ["month_start"],
                                         "hit_array", "unique_visitors_array")


def host_activity_last_n_days(spark: SparkSession, data_dir: str,
                              day: dt.date = SPAN_END) -> DataFrame:
    """Per host in the ``day`` snapshot: last active day, days since, and
    active days in the last 7 and 28 days."""
    snap = hosts_snapshot_as_of(web_events(spark, data_dir), day)
    as_of = F.lit(day)
    return snap.select(
        KEY, F.array_max(LIST).alias("last_active_date"),
        F.datediff(as_of, F.array_max(LIST)).alias("days_since_active"),
        days_in_window(F.col(LIST), as_of, 7).alias("active_days_7"),
        days_in_window(F.col(LIST), as_of, 28).alias("active_days_28"))


def host_daily_visitors_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct visitors per host and day from HLL sketches
    merged map-side, so a hot host is never gathered in one task."""
    ev = web_events(spark, data_dir).where(F.col("host").isNotNull())
    return ev.groupBy(F.col("host").alias(KEY), event_day("event_time").alias("activity_date")) \
             .agg(approx_distinct("user_id", lg_k).alias("approx_visitors"))


def top_hosts_by_hits(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest hosts of each month by hits, ties at the cut kept.

    Hits are summed per (month, host) first, so the ranking window sees one
    row per host and month; Spark pushes the rank limit below the window.
    """
    ev = web_events(spark, data_dir).where(F.col("host").isNotNull())
    monthly = ev.groupBy(F.trunc(event_day("event_time"), "month").alias("month_start"),
                         F.col("host").alias(KEY)).agg(F.count(F.lit(1)).alias("hits"))
    w = Window.partitionBy("month_start").orderBy(F.col("hits").desc())
    return monthly.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n)


def host_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, hits on each ISO weekday (1 = Monday .. 7 = Sunday) and that
    weekday's share of the host's hits; weekdays without hits appear with 0,
    so hosts that go quiet at weekends stand out.

    Hits are counted per (host, weekday) with a partial aggregation, then
    each host's seven counts are laid out in place (no join with a calendar).
    """
    ev = web_events(spark, data_dir).where(F.col("host").isNotNull())
    weekday = ((F.dayofweek(event_day("event_time")) + 5) % 7 + 1).alias("weekday")
    counts = ev.groupBy(F.col("host").alias(KEY), weekday).agg(F.count(F.lit(1)).alias("hits"))
    per_host = counts.groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "hits"))).alias("_by_day"),
        F.sum("hits").alias("_total"))
    days = per_host.select(KEY, "_by_day", "_total",
                           F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    hits = F.coalesce(F.try_element_at("_by_day", F.col("weekday")), F.lit(0)).cast("long")
    return days.select(KEY, F.col("weekday").cast("int").alias("weekday"), hits.alias("hits"),
                       (hits / F.col("_total")).alias("share"))


def host_first_seen_cohorts(spark: SparkSession, data_dir: str,
                            last: dt.date = SPAN_END) -> DataFrame:
    """Hosts grouped by first active day, with how many are active again 7
    and 28 days later (NULL when that day is after ``last``).

    Host-days are gathered per host once (bounded by calendar days), so a
    host with a tenth of all hits contributes one small row.
    """
    per_host = host_days(web_events(spark, data_dir)).groupBy(KEY).agg(
        F.array_sort(F.collect_set("day")).alias("_days"))
    first_day = F.col("_days")[0]
    flags = per_host.select(first_day.alias("first_day"), *[
        F.array_contains("_days", F.date_add(first_day, k)).alias(f"r{k}") for k in (7, 28)])
    out = flags.groupBy("first_day").agg(F.count(F.lit(1)).alias("cohort_size"),
                                         *[F.count_if(f"r{k}").alias(f"n{k}") for k in (7, 28)])
    return out.select("first_day", "cohort_size", *[
        F.when(F.date_add("first_day", k) <= F.lit(last), F.col(f"n{k}")).alias(f"active_d{k}")
        for k in (7, 28)])


def weekly_retention(events: DataFrame, last: dt.date = SPAN_END) -> DataFrame:
    """Per week (Monday to Sunday), its active hosts and how many of them are
    active in the next week too; NULL when that week begins after ``last``."""
    weeks = host_days(events).select(KEY, F.trunc("day", "week").alias("week_start")).distinct()
    following = F.lead("week_start").over(Window.partitionBy(KEY).orderBy("week_start"))
    known = F.date_add("week_start", 7) <= F.lit(last)
    return (weeks.withColumn("_next", following).groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("n_active"),
                 F.count_if(F.col("_next") == F.date_add("week_start", 7)).alias("_again"))
            .select("week_start", "n_active", F.when(known, F.col("_again")).alias("n_retained"),
                    F.when(known, F.col("_again") / F.col("n_active")).alias("retention")))


def host_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's active hosts that are active again in the next week."""
    return weekly_retention(web_events(spark, data_dir))
