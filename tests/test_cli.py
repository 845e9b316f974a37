"""The command line lists every job and runs one into a new folder."""

import duckdb

from cumulus.__main__ import jobs, main


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "actors_history_scd_backfill" in listed and "host_daily_metrics" in listed
    assert listed == sorted(jobs())


def test_runs_a_job(spark, sf_small, tmp_path, duck):
    out = tmp_path / "result"
    main(["team_season_records", sf_small, str(out), "--master", spark.sparkContext.master])
    got = duckdb.connect().execute(f"SELECT count(*) FROM read_parquet('{out}/*.parquet')").fetchone()[0]
    want = duck.execute("SELECT count(DISTINCT (team_id, season)) FROM ("
                        "SELECT home_team_id AS team_id, season FROM games WHERE home_team_wins IS NOT NULL "
                        "UNION ALL SELECT visitor_team_id, season FROM games "
                        "WHERE home_team_wins IS NOT NULL)").fetchone()[0]
    assert got == want
