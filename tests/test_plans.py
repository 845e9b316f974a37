"""Plan shape: no Python UDFs or Cartesian products, filters reach the scan,
and the team dimension is broadcast."""

import contextlib
import datetime as dt
import io

import pytest

from cumulus.functions.columns import day_range
from cumulus.plans import actors, devices, events, games, hosts, users
from cumulus.sources.tables import read_raw

JOBS = [actors.actor_quality_class, actors.actor_career_summary, actors.actor_class_transitions,
        actors.audit_scd_overlaps, actors.actor_longest_active_streak, games.player_rolling_points,
        games.fct_join_teams, games.player_season_totals, games.team_season_records,
        users.daily_active_user_counts, users.user_activity_flags, users.user_first_seen_cohorts,
        hosts.host_daily_metrics, hosts.host_monthly_rollup, hosts.top_hosts_by_hits,
        devices.user_browser_datelist_int, devices.browser_daily_active_users,
        events.events_daily_profile]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def simple_plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_cartesian_or_unpartitioned_window(spark, sf_small, job):
    plan = simple_plan(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # An unpartitioned window (or a global sort) funnels all rows into one task.
    assert "Exchange SinglePartition" not in plan


def test_day_filter_reaches_parquet_scan(spark, sf_small):
    day = dt.date(2023, 3, 31)
    df = read_raw(spark, sf_small, "web_events").where(day_range("event_time", day, day)) \
        .select("user_id")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in plan
    assert "url" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_team_dimension_is_broadcast(spark, sf_small):
    assert "BroadcastHashJoin" in plan_text(games.fct_join_teams(spark, sf_small))


def test_daily_load_reads_one_partition_and_one_day(spark, sf_small, tmp_path):
    from cumulus.plans import users
    events = read_raw(spark, sf_small, "web_events")
    table = users.users_table(spark, str(tmp_path / "users"))
    day = dt.date(2023, 3, 31)
    users.backfill(events, table, dt.date(2023, 3, 29), dt.date(2023, 3, 30))
    plan = plan_text(users.day_step(events, table, day))
    assert "user_current_date=2023-03-30" in plan
    assert "user_current_date=2023-03-29" not in plan
    assert "GreaterThanOrEqual(event_time,2023-03-31T00:00)" in plan
    assert "LessThan(event_time,2023-04-01T00:00)" in plan


def test_quarantine_filters_reach_the_scan(spark, sf_small):
    from cumulus.sources.loaders import split_invalid
    valid, invalid = split_invalid(read_raw(spark, sf_small, "web_events"), ["host"])
    assert "PushedFilters: [IsNotNull(host)]" in plan_text(valid)
    assert "PushedFilters: [IsNull(host)]" in plan_text(invalid)
