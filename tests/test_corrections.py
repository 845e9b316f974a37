"""Corrected years of film credits and games with a player absent, on rows made up for the tests."""

import datetime as dt
import random

from cumulus.plans import actors, games
from cumulus.sources.schemas import ACTOR_FILMS, GAME_DETAILS, GAMES


def credits(rng, years):
    rows = {}
    for year in years:
        for actor in "abcde":
            for n in range(rng.randrange(3)):
                film = f"{year}-{actor}-{n}"
                rating = rng.choice([None, 5.0, 6.5, 7.5, 8.5])
                rows[film] = (rng.choice([actor, actor.upper()]), actor, film, year, 1, rating, film)
    return list(rows.values())


def test_correcting_a_year_equals_a_backfill(spark, tmp_path):
    rng = random.Random(11)
    good = credits(rng, range(2000, 2008)) + [("z", "z", "f", 2007, 1, 9.0, "f")]
    for year in (2000, 2003, 2007):
        wrong = [r for r in good if r[3] != year] + [
            ("w", a, "gone", year, 1, 9.9, f"gone-{a}") for a in "abq"]
        frames = [spark.createDataFrame(rows, ACTOR_FILMS) for rows in (good, wrong)]
        root = f"{tmp_path}/{year}"
        stores = (actors.credits_table(spark, f"{root}/credits"),
                  actors.snapshot_table(spark, f"{root}/actors"),
                  actors.history_table(spark, f"{root}/history"))
        stores[0].write(frames[1])
        stores[1].write(actors.snapshots(frames[1], 2007))
        for as_of in (2004, 2007):
            stores[2].write_period(actors.history(frames[1], as_of), as_of)
        earlier = {y: load for y, load in stores[1].loads().items() if y < year}
        actors.correct_year(*stores, frames[0], year)
        text = lambda df: sorted(map(repr, df.collect()))
        assert text(stores[1].read()) == text(actors.snapshots(frames[0], 2007))
        for as_of in (2004, 2007):
            assert text(stores[2].read_period(as_of)) == text(actors.history(frames[0], as_of))
        assert earlier.items() <= stores[1].loads().items()


def test_a_relisted_game_counts_once(spark):
    day = dt.date(2020, 1, 1)

    def game(i, home, away, won, date=day):
        values = dict(game_id=i, game_date_est=date, game_status_text="Final", season=2019,
                      home_team_id=home, visitor_team_id=away, home_team_wins=won)
        return tuple(values.get(f) for f in GAMES.fieldNames())

    def line(i, team, player, comment=None):
        values = dict(game_id=i, team_id=team, player_id=player, comment=comment)
        return tuple(values.get(f) for f in GAME_DETAILS.fieldNames())

    headers = [game(1, 10, 20, 1), game(1, 10, 20, 1), game(5, 10, 20, 1),  # 5 relists 1
               game(2, 20, 10, 1, dt.date(2020, 1, 2)), game(3, 10, 20, None, dt.date(2020, 1, 3))]
    lines = [line(1, 10, 7), line(1, 10, 7), line(5, 10, 7), line(2, 10, 7, " DNP - Coach"),
             line(3, 10, 7), line(1, 30, 7), line(1, 20, 8, "dnp"), line(9, 10, 7)]
    got = games.wins_with_and_without(spark.createDataFrame(lines, GAME_DETAILS),
                                      spark.createDataFrame(headers, GAMES)).collect()
    assert sorted(map(tuple, got)) == [(7, 10, 2019, 1, 1, 100.0, 1, 0, 0.0),
                                       (8, 20, 2019, 1, 0, 0.0, 0, 0, None)]
