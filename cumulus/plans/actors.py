"""Actor jobs: the cumulative actors dimension, its type-2 history and audits.

Input is ``actor_films``, one row per film credit. Credits are keyed by
(actorid, filmid); re-delivered copies of a credit are dropped first. The
yearly quality class is the exact mean of a year's ratings, tiered star /
good / average / bad (see ``cumulus.functions.columns.quality_class``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import exact_mean
from cumulus.operators import audits
from cumulus.operators.dedupe import drop_copies
from cumulus.operators.dimension import (backfill_snapshots, corrected_snapshots, cumulate_step,
                                         history_from_active_periods, yearly_credits)
from cumulus.operators.scd import (first_snapshot_history, scd2_as_of, scd2_correct,
                                   scd2_increment)
from cumulus.session import run_dir
from cumulus.sources.loaders import replace_table, split_invalid
from cumulus.sources.schemas import ACTOR_FILMS, ACTORS, ACTORS_HISTORY_SCD, QUALITY_CLASSES
from cumulus.sources.tables import PartitionedTable, read_raw

KEY = "actorid"
TRACKED = ["quality_class", "is_active"]
CARRY = {"actor_name": "actor"}
SNAPSHOT_COLUMNS = ACTORS.fieldNames()
HISTORY_COLUMNS = ACTORS_HISTORY_SCD.fieldNames()


# ---- inputs ---------------------------------------------------------------

def credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct credits: one row per (actorid, filmid); copies collapse."""
    return drop_copies(read_raw(spark, data_dir, "actor_films"), ["actorid", "filmid"])


def year_span(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """First and latest credit year, from one scan of the ``year`` column
    (copies do not change the bounds, so no deduplication is needed)."""
    row = read_raw(spark, data_dir, "actor_films").agg(F.min("year"), F.max("year")).first()
    return row[0], row[1]


def latest_year(credit_rows: DataFrame) -> int:
    return credit_rows.agg(F.max("year")).first()[0]


def snapshots(credit_rows: DataFrame, through: int, first: int | None = None) -> DataFrame:
    """Yearly actor snapshots from each actor's first credit year to ``through``."""
    yearly = yearly_credits(credit_rows.where(F.col("year") <= through))
    return backfill_snapshots(yearly, through, first=first).select(*SNAPSHOT_COLUMNS)


def snapshot_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "current_year", schema=ACTORS)


def credits_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Stored credits, one folder per year."""
    return PartitionedTable(spark, path, "year", schema=ACTOR_FILMS)


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "current_year", schema=ACTORS_HISTORY_SCD)


def history(credit_rows: DataFrame, as_of: int) -> DataFrame:
    """Type-2 history of (quality_class, is_active) as of ``as_of``.

    Built from the active years directly (idle spans are single pieces);
    it equals collapsing the yearly snapshots with ``scd2_backfill``.
    """
    return history_from_active_periods(yearly_credits(credit_rows), as_of).select(
        *HISTORY_COLUMNS)


# ---- incremental jobs (operate on stored tables) --------------------------

def load_year(spark: SparkSession, credit_source: DataFrame, table: PartitionedTable,
              year: int, first: bool = False) -> DataFrame:
    """Roll the stored actors dimension to ``year``.

    Reads only the ``year - 1`` partition and the credits of ``year`` (the
    year filter reaches the Parquet scan), and writes partition ``year``,
    replacing an earlier load of it. The ``first`` year starts from nothing.
    """
    yearly_now = yearly_credits(drop_copies(credit_source.where(F.col("year") == year),
                                            ["actorid", "filmid"]))
    previous = (spark.createDataFrame([], ACTORS) if first
                else table.read_period(year - 1))
    return table.write_period(
        cumulate_step(previous, yearly_now, year).select(*SNAPSHOT_COLUMNS), year)


def correct_year(credit_store: PartitionedTable, snapshot_store: PartitionedTable,
                 history_store: PartitionedTable, delivery: DataFrame, year: int) -> DataFrame:
    """Replace one stored year of credits and carry the correction forward.

    The year's credits are replaced whole, so withdrawn ones go. The snapshots from
    ``year`` on are rebuilt from the stored snapshot of the year before and the
    credits since, and every stored history as of ``year`` or later is cut there
    and extended again. Earlier years are neither read in full nor rewritten.
    Returns the corrected snapshots.
    """
    credit_store.write_period(drop_copies(delivery.where(F.col("year") == year),
                                          ["actorid", "filmid"]), year)
    through = max(snapshot_store.last_loaded(), year)
    since = yearly_credits(credit_store.read().where(F.col("year").between(year, through)))
    snaps = corrected_snapshots(snapshot_store.read_periods([year - 1]), since, year, through)
    corrected = snapshot_store.write(snaps.select(*SNAPSHOT_COLUMNS),
                                     periods=list(range(year, through + 1)))
    for as_of in [y for y in history_store.loaded_periods() if y >= year]:
        runs = scd2_correct(history_store.read_period(as_of),
                            snapshot_store.read_periods(range(year - 1, as_of + 1)),
                            KEY, TRACKED, "current_year", year - 1, as_of, CARRY)
        history_store.write_period(runs.select(*HISTORY_COLUMNS), as_of)
    return corrected


def resume_loads(spark: SparkSession, credit_source: DataFrame, table: PartitionedTable,
                 through: int, first: int) -> DataFrame:
    """Finish a year-by-year load that stopped, through ``through``.

    The load log names the last year whose write committed; every later year
    is loaded in order, so a partly written year is replaced whole and
    complete years are never rewritten.
    """
    last = table.last_loaded()
    start = first if last is None else last + 1
    for year in range(start, through + 1):
        load_year(spark, credit_source, table, year, first=last is None and year == first)
    return table.read()


def advance_history(history_store: PartitionedTable, snapshot_store: PartitionedTable,
                    first: int, through: int) -> DataFrame:
    """Build or continue the stored history one year at a time.

    Starts after the last year the history's load log records (or seeds the
    history from the ``first`` snapshot), then applies each later year's
    snapshot in order, so a run stopped part-way continues where it ended.
    """
    last = history_store.last_loaded()
    if last is None:
        seed = first_snapshot_history(snapshot_store.read_period(first), KEY, TRACKED,
                                      "current_year", CARRY)
        history_store.write_period(seed.select(*HISTORY_COLUMNS), first)
        last = first
    for year in range(last + 1, through + 1):
        increment_history(history_store, snapshot_store, year)
    return history_store.read_period(through)


def increment_history(history_store: PartitionedTable, snapshot_store: PartitionedTable,
                      year: int) -> DataFrame:
    """Advance the stored history to ``year`` from the ``year`` snapshot.

    Reads only the ``year - 1`` history partition and the ``year`` snapshot
    partition; writes history partition ``year``.
    """
    advanced = scd2_increment(history_store.read_period(year - 1),
                              snapshot_store.read_period(year), KEY, TRACKED, year, CARRY)
    return history_store.write_period(advanced.select(*HISTORY_COLUMNS), year)


# ---- jobs over the raw table ----------------------------------------------

def load_actor_films(spark: SparkSession, data_dir: str,
                     target: str | None = None) -> DataFrame:
    """Typed load of the credits: rows without actorid, filmid or year are
    quarantined with a reason, copies dropped, the clean table written
    partitioned by year (replacing earlier loads) and read back. The tables lie
    in the folder ``target``, or in a new one."""
    raw = read_raw(spark, data_dir, "actor_films")
    valid, invalid = split_invalid(raw, ["actorid", "filmid", "year"])
    root = target or run_dir(spark, "actor_films")
    replace_table(invalid, f"{root}/quarantine")
    return replace_table(drop_copies(valid, ["actorid", "filmid"]), f"{root}/clean", ["year"])


def audit_actor_films_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit keys (actorid, filmid) found on more than one raw row."""
    return audits.duplicate_keys(read_raw(spark, data_dir, "actor_films"),
                                 ["actorid", "filmid"])


def actor_quality_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor-year with credits: film count, exact mean rating and class."""
    yearly = yearly_credits(credits(spark, data_dir))
    return yearly.select(
        "actorid", F.col("year").cast("int").alias("year"),
        F.col("n_films").cast("long").alias("n_films"),
        exact_mean(F.col("rating_sum"), F.col("n_rated")).alias("avg_rating"),
        F.col("period_class").alias("quality_class"))


def actors_backfill(spark: SparkSession, data_dir: str,
                    target: str | None = None) -> DataFrame:
    """All yearly snapshots through the latest year, written partitioned by
    current_year in one run and read back. The table lies in the folder
    ``target``, or in a new one.

    Credits are dealt by actor once, which serves every step up to the write."""
    rows = drop_copies(read_raw(spark, data_dir, "actor_films").repartition(KEY),
                       ["actorid", "filmid"])
    y0, ymax = year_span(spark, data_dir)
    table = snapshot_table(spark, f"{target or run_dir(spark, 'actors')}/actors")
    table.write(snapshots(rows, ymax), periods=list(range(y0, ymax + 1)))
    return table.read()


def actors_history_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history as of the latest year from all snapshots, written
    partitioned by current_year and read back."""
    rows = credits(spark, data_dir)
    ymax = year_span(spark, data_dir)[1]
    table = history_table(spark, run_dir(spark, "actors_history_scd") + "/history")
    return table.write_period(history(rows, ymax), ymax)


def actors_scd_by_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history built by applying the yearly increment once per year.

    Snapshots are stored once, partitioned by year. The history starts as one
    run per actor of the first year and is advanced and stored year by year;
    each step reads only the previous history partition and one snapshot
    partition, so lineage never grows across years.
    """
    rows = credits(spark, data_dir)
    y0, ymax = year_span(spark, data_dir)
    root = run_dir(spark, "actors_scd_by_increments")
    snaps = snapshot_table(spark, f"{root}/actors")
    snaps.write(snapshots(rows, ymax), periods=list(range(y0, ymax + 1)))
    return advance_history(history_table(spark, f"{root}/history"), snaps, y0, ymax)


def actors_scd_as_of_year(spark: SparkSession, data_dir: str, year: int = 2000) -> DataFrame:
    """Each actor's run covering ``year`` in the history as of the latest year."""
    rows = credits(spark, data_dir)
    return scd2_as_of(history(rows, year_span(spark, data_dir)[1]), year, KEY, TRACKED)


def actor_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, actors whose class differs (null-safe) from the year before."""
    rows = credits(spark, data_dir)
    snaps = snapshots(rows, year_span(spark, data_dir)[1])
    w = Window.partitionBy(KEY).orderBy("current_year")
    changed = (snaps.select(KEY, "current_year", "quality_class",
                            F.lag("quality_class").over(w).alias("from_class"),
                            F.lag("current_year").over(w).alias("prev_year"))
               .where((F.col("prev_year") == F.col("current_year") - 1)
                      & ~F.col("from_class").eqNullSafe(F.col("quality_class"))))
    return changed.groupBy(F.col("current_year").alias("year"), "from_class",
                           F.col("quality_class").alias("to_class")) \
                  .agg(F.count(F.lit(1)).alias("n_actors"))


def actor_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per actor: career span, film and year counts, rating and votes
    totals, and the class of the latest rated year."""
    yearly = yearly_credits(credits(spark, data_dir))
    rated_year = F.when(F.col("n_rated") > 0, F.struct("year", "period_class"))
    career = yearly.groupBy(KEY).agg(
        F.max_by("name", "year").alias("actor"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.sum("n_films").alias("n_films"), F.count(F.lit(1)).alias("n_active_years"),
        F.sum("n_rated").alias("n_rated"), F.sum("rating_sum").alias("rating_sum"),
        F.sum("votes_sum").alias("total_votes"),
        F.max(rated_year)["period_class"].alias("current_class"))
    return career.select(
        KEY, "actor", F.col("first_year").cast("int"), F.col("last_year").cast("int"),
        F.col("n_films").cast("long"), F.col("n_active_years").cast("long"),
        F.col("n_rated").cast("long"),
        exact_mean(F.col("rating_sum"), F.col("n_rated")).alias("avg_rating"),
        F.col("total_votes").cast("long"), "current_class")


def audit_constraints_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the history table's NOT NULL, CHECK and enum rules."""
    rows = credits(spark, data_dir)
    hist = history(rows, year_span(spark, data_dir)[1])
    c = F.col
    rules = {
        "actor_name_not_null": c("actor_name").isNotNull(),
        "start_date_not_null": c("start_date").isNotNull(),
        "start_date_min_1970": c("start_date") >= 1970,
        "end_date_after_start": c("end_date").isNull() | (c("end_date") >= c("start_date")),
        "current_year_not_null": c("current_year").isNotNull(),
        "current_year_after_start": c("current_year") >= c("start_date"),
        "quality_class_domain": c("quality_class").isin(*QUALITY_CLASSES),
    }
    return audits.check_constraints(hist, rules)


def audit_scd_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping, gapped or unmerged neighbouring runs in the history."""
    rows = credits(spark, data_dir)
    return audits.run_problems(history(rows, year_span(spark, data_dir)[1]), KEY, TRACKED)


def snapshot_write_roundtrip(spark: SparkSession, data_dir: str,
                             years: tuple[int, int] = (1999, 2000)) -> DataFrame:
    """Write two yearly snapshots as partitions, rewrite the second, read back.

    A rewrite replaces only its own period, so the table holds each snapshot
    exactly once.
    """
    first, second = years
    snaps = snapshots(credits(spark, data_dir), second, first=first)
    table = snapshot_table(spark, run_dir(spark, "actors_roundtrip") + "/actors")
    table.write_period(snaps, first)
    table.write_period(snaps, second)
    table.write_period(snaps, second)
    return table.read()



def actor_longest_active_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor, the longest run of consecutive years with at least one
    credit (the earliest such run on ties): its length, first and last year.

    Distinct (actor, year) pairs are numbered per actor; consecutive years
    share ``year - row_number``, which names their run (gaps and islands).
    """
    years = credits(spark, data_dir).select(KEY, "year").distinct()
    w = Window.partitionBy(KEY).orderBy("year")
    runs = (years.withColumn("_run", F.col("year") - F.row_number().over(w))
                 .groupBy(KEY, "_run").agg(F.min("year").alias("streak_start"),
                                          F.max("year").alias("streak_end"),
                                          F.count(F.lit(1)).alias("streak_years")))
    best = runs.groupBy(KEY).agg(F.max(F.struct(
        F.col("streak_years"), (-F.col("streak_start")).alias("_neg_start"),
        F.col("streak_start"), F.col("streak_end"))).alias("_best"))
    return best.select(KEY, F.col("_best.streak_years").cast("int").alias("streak_years"),
                       F.col("_best.streak_start").cast("int").alias("streak_start"),
                       F.col("_best.streak_end").cast("int").alias("streak_end"))
