"""Cumulative dimension: one row per entity per period carrying its history.

The actors dimension is the worked case: each yearly snapshot lists every
film credit up to the year, the quality class of the latest rated year, and
whether the actor had a credit that year.

Credits are first reduced to one row per (entity, period) -- the period's
items sorted by item id, the exact rating sum and count, and the name
carried that period -- so every later step works on at most one row per
entity-period, however many credits a prolific entity has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import exact_rating, quality_class


def _film_struct(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}film").alias("film"), F.col(f"{prefix}votes").alias("votes"),
                    F.col(f"{prefix}rating").alias("rating"),
                    F.col(f"{prefix}filmid").alias("filmid"))


def yearly_credits(credits: DataFrame, key: str = "actorid", period: str = "year") -> DataFrame:
    """Aggregate distinct credits to one row per (key, period).

    Columns: key, period, ``n_films``, ``rating_sum`` (exact decimal),
    ``n_rated``, ``votes_sum``, ``period_class``, ``name`` (the name on the
    period's greatest film id, so the carried name is deterministic) and
    ``films`` (the period's film structs ordered by film id).
    """
    agg = (credits.groupBy(key, period).agg(
        F.count("filmid").alias("n_films"),
        F.sum(exact_rating("rating")).alias("rating_sum"),
        F.count("rating").alias("n_rated"),
        F.sum("votes").alias("votes_sum"),
        F.max_by("actor", "filmid").alias("name"),
        F.array_sort(F.collect_list(F.struct(
            F.col("filmid").alias("_order"), _film_struct().alias("f")))).alias("_films")))
    return (agg.withColumn("period_class", quality_class(F.col("rating_sum"), F.col("n_rated")))
               .withColumn("films", F.transform("_films", lambda e: e["f"]))
               .drop("_films"))


def backfill_snapshots(yearly: DataFrame, through: int | Column, key: str = "actorid",
                       period: str = "year", first: int | None = None) -> DataFrame:
    """Every snapshot from each key's first period through ``through``.

    One window per key, ordered by period, carries the running state of its
    active periods: the films so far, the class of the latest rated period,
    and the next active period. Each active period then covers the snapshot
    periods up to the one before the next active period (or ``through``):
    the first of them is active, the idle ones repeat the same state. Rows
    per key in the window are bounded by the number of periods. ``first``
    limits the output to snapshots from that period on.
    """
    through_col = through if isinstance(through, Column) else F.lit(through)
    upto = Window.partitionBy(key).orderBy(period).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ordered = Window.partitionBy(key).orderBy(period)
    state = yearly.select(
        key, period, "name",
        F.flatten(F.collect_list("films").over(upto)).alias("films"),
        F.last("period_class", ignorenulls=True).over(upto).alias("quality_class"),
        F.lead(period).over(ordered).alias("_next"))
    start = F.col(period) if first is None else F.greatest(F.col(period), F.lit(first))
    end = F.least(F.coalesce(F.col("_next") - 1, through_col), through_col)
    covered = state.where(start <= end).select(
        "*", F.explode(F.sequence(start, end)).alias("current_year"))
    return covered.select(
        F.col(key).alias("actorid"), F.col("name").alias("actor"), "films", "quality_class",
        F.col("current_year").cast("int").alias("current_year"),
        (F.col("current_year") == F.col(period)).alias("is_active"))


def corrected_snapshots(previous: DataFrame, yearly: DataFrame, first: int,
                        through: int) -> DataFrame:
    """Snapshots for ``first..through`` from the snapshot of the year before
    ``first`` and the aggregated credits from ``first`` on.

    The previous snapshot stands for all earlier years at once: it enters the
    running state as one more active year, of which no snapshot is given out.
    """
    before = previous.select(
        "actorid", F.lit(first - 1).alias("year"), F.col("actor").alias("name"), "films",
        F.col("quality_class").alias("period_class"))
    since = yearly.where(F.col("year") >= first).select(*before.columns)
    return backfill_snapshots(before.unionByName(since), through, first=first)


def history_from_active_periods(yearly: DataFrame, through: int, key: str = "actorid",
                                period: str = "year") -> DataFrame:
    """Type-2 runs of (quality_class, is_active) straight from the active periods.

    The snapshots of a key tile its span with pieces: each active period is
    an active piece of one period, followed by an idle piece up to the
    period before the next active one (or ``through``), both carrying the
    class of the latest rated period so far. Consecutive pieces with equal
    values (null-safe) form one run, so idle spans never expand into one
    row per period. Columns: key, actor_name, quality_class, is_active,
    start_date, end_date, current_year.
    """
    upto = Window.partitionBy(key).orderBy(period).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ordered = Window.partitionBy(key).orderBy(period)
    state = yearly.where(F.col(period) <= through).select(
        key, period, "name",
        F.last("period_class", ignorenulls=True).over(upto).alias("quality_class"),
        F.least(F.coalesce(F.lead(period).over(ordered) - 1, F.lit(through)),
                F.lit(through)).alias("_idle_end"))
    pieces = state.select(key, "name", "quality_class", F.inline(F.array(
        F.struct(F.col(period).alias("s"), F.col(period).alias("e"), F.lit(True).alias("a")),
        F.struct((F.col(period) + 1).alias("s"), F.col("_idle_end").alias("e"),
                 F.lit(False).alias("a"))))).where(F.col("s") <= F.col("e"))
    w = Window.partitionBy(key).orderBy("s")
    same = (F.lag("quality_class").over(w).eqNullSafe(F.col("quality_class"))
            & F.lag("a").over(w).eqNullSafe(F.col("a")))
    runs = pieces.withColumn("_start", F.when(same, 0).otherwise(1)) \
                 .withColumn("_run", F.sum("_start").over(
                     w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy(key, "_run").agg(
        F.max_by("name", "e").alias("actor_name"),
        F.first("quality_class").alias("quality_class"), F.first("a").alias("is_active"),
        F.min("s").cast("int").alias("start_date"), F.max("e").cast("int").alias("end_date")) \
        .select(key, "actor_name", "quality_class", "is_active", "start_date", "end_date",
                F.lit(through).cast("int").alias("current_year"))


def cumulate_step(previous: DataFrame, yearly_now: DataFrame, year: int) -> DataFrame:
    """Roll a snapshot forward one year.

    ``previous`` is the snapshot for ``year - 1``; ``yearly_now`` the
    aggregated credits of ``year`` only. A full outer join keeps every
    actor: new films are appended after the old ones, a year without a
    rated film keeps the previous class, and nobody is dropped.
    """
    p = previous.alias("p")
    n = yearly_now.alias("n")
    joined = p.join(n, F.col("p.actorid") == F.col("n.actorid"), "full")
    return joined.select(
        F.coalesce(F.col("p.actorid"), F.col("n.actorid")).alias("actorid"),
        F.coalesce(F.col("n.name"), F.col("p.actor")).alias("actor"),
        F.concat(F.coalesce(F.col("p.films"), F.array().cast(previous.schema["films"].dataType)),
                 F.coalesce(F.col("n.films"), F.array().cast(previous.schema["films"].dataType)))
         .alias("films"),
        F.coalesce(F.col("n.period_class"), F.col("p.quality_class")).alias("quality_class"),
        F.lit(year).cast("int").alias("current_year"),
        F.col("n.actorid").isNotNull().alias("is_active"))
