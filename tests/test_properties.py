"""Laws checked on random small inputs (made-up credits and activity days)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cumulus.operators import audits
from cumulus.operators.datelist import datelist_snapshots, datelist_step
from cumulus.operators.dimension import (backfill_snapshots, cumulate_step,
                                         history_from_active_periods, yearly_credits)
from cumulus.operators.scd import first_snapshot_history, scd2_backfill, scd2_increment
from cumulus.sources.schemas import ACTOR_FILMS, ACTORS

TRACKED = ["quality_class", "is_active"]
CARRY = {"actor_name": "actor"}
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ratings = st.one_of(st.none(), st.integers(10, 99).map(lambda r: r / 10))
credit = st.tuples(st.sampled_from(["a1", "a2", "a3"]), st.integers(1970, 1977), ratings,
                   st.integers(0, 40))
credit_sets = st.lists(credit, min_size=1, max_size=25)


def credit_frame(spark, rows):
    data = [(f"name-{a}", a, f"film{i}", y, 10, r, f"f{y}{i:03d}")
            for i, (a, y, r, _) in enumerate(rows)]
    return spark.createDataFrame(data, ACTOR_FILMS)


def ordered(rows):
    return sorted(rows, key=repr)


def as_set(df, cols):
    return ordered(tuple(r[c] for c in cols) for r in df.collect())


@SETTINGS
@given(rows=credit_sets)
def test_yearly_steps_equal_backfill_and_history_laws(spark, rows):
    credits = credit_frame(spark, rows)
    yearly = yearly_credits(credits)
    through = 1977
    snaps = backfill_snapshots(yearly, through)

    step = spark.createDataFrame([], ACTORS)
    stepped = []
    for year in range(1970, through + 1):
        step = cumulate_step(step, yearly.where(F.col("year") == year), year)
        step = spark.createDataFrame(step.collect(), ACTORS)
        stepped.extend(step.collect())
    cols = ["actorid", "current_year", "quality_class", "is_active"]
    assert ordered(tuple(r[c] for c in cols) for r in stepped) == as_set(snaps, cols)
    films = {(r.actorid, r.current_year): [f.filmid for f in r.films] for r in stepped}
    assert films == {(r.actorid, r.current_year): [f.filmid for f in r.films]
                     for r in snaps.collect()}

    history = scd2_backfill(snaps, "actorid", TRACKED, "current_year", through, CARRY)
    assert audits.run_problems(history, "actorid", TRACKED).count() == 0
    direct = history_from_active_periods(yearly, through).select(*history.columns)
    assert as_set(direct, history.columns) == as_set(history, history.columns)
    expanded = history.select("actorid", "quality_class", "is_active",
                              F.explode(F.sequence("start_date", "end_date")).alias("current_year"))
    assert as_set(expanded, cols) == as_set(snaps, cols)

    first = snaps.agg(F.min("current_year")).first()[0]
    folded = first_snapshot_history(snaps.where(F.col("current_year") == first), "actorid",
                                    TRACKED, "current_year", CARRY)
    for year in range(first + 1, through + 1):
        folded = scd2_increment(folded, snaps.where(F.col("current_year") == year), "actorid",
                                TRACKED, year, CARRY)
        folded = spark.createDataFrame(folded.collect(), folded.schema)
    run_cols = ["actorid", "quality_class", "is_active", "start_date", "end_date"]
    assert as_set(folded, run_cols) == as_set(history, run_cols)


days = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 9)), min_size=1, max_size=30)


@SETTINGS
@given(pairs=days, parts=st.integers(1, 5))
def test_date_list_steps_equal_backfill_in_any_partitioning(spark, pairs, parts):
    base = dt.date(2023, 1, 1)
    key_days = spark.createDataFrame(
        [(k, base + dt.timedelta(days=d)) for k, d in pairs], "k long, day date") \
        .repartition(parts).distinct()
    last = base + dt.timedelta(days=9)
    snaps = datelist_snapshots(key_days, "k", "dates", "x", base, last)
    state = spark.createDataFrame([], "k long, dates array<date>, x date")
    stepped = []
    for i in range(10):
        day = base + dt.timedelta(days=i)
        state = datelist_step(state, key_days.where(F.col("day") == F.lit(day)).select("k"),
                              "k", "dates", "x", day)
        state = spark.createDataFrame(state.collect(), state.schema)
        stepped.extend((r.k, r.x, tuple(r.dates)) for r in state.collect())
    assert ordered(stepped) == ordered((r.k, r.x, tuple(r.dates)) for r in snaps.collect())
