"""Game jobs: the deduplicated player-game fact table, its star join and
analyses, and the audits of the box-score feed.

Inputs are ``game_details`` (one box-score line per game, team and player,
re-sent copies included), ``games`` (one header per game, copies included)
and the fixed 30-row ``teams`` dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import contains_flag, minutes_readable, parse_minutes
from cumulus.operators import audits
from cumulus.operators.dedupe import drop_copies
from cumulus.operators.joins import checked_broadcast
from cumulus.session import run_dir
from cumulus.sources.loaders import replace_table
from cumulus.sources.schemas import FACT_STATS
from cumulus.sources.tables import read_raw

DETAIL_KEY = ["game_id", "team_id", "player_id"]
FACT_KEY = ["dim_game_date", "dim_team_id", "dim_player_id"]
# The teams dimension holds one row per franchise; up to this many rows it is
# broadcast to every task instead of shuffling the fact for the join.
TEAMS_MAX_ROWS = 10_000


def box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (game_id, team_id, player_id); re-sent copies collapse."""
    return drop_copies(read_raw(spark, data_dir, "game_details"), DETAIL_KEY)


def game_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header per game_id; copies collapse."""
    return drop_copies(read_raw(spark, data_dir, "games"), ["game_id"])


def build_game_fact(details: DataFrame, games: DataFrame) -> DataFrame:
    """Join box scores to their game and derive the fact columns.

    Details without a game are dropped (inner join). Flags are
    case-sensitive substring tests on the comment, FALSE for no comment;
    minutes read ``M`` or ``M:SS`` and are NULL otherwise. AQE broadcasts the
    header side when its runtime size is small, else the join sort-merges.
    """
    g = games.select("game_id", "game_date_est", "season", "home_team_id")
    joined = details.join(g, "game_id", "inner")
    stat_source = {s: ("to" if s == "turnovers" else s) for s in FACT_STATS}
    return joined.select(
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_player_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        contains_flag(F.col("comment"), "DNP").alias("dim_did_not_play"),
        contains_flag(F.col("comment"), "DND").alias("dim_did_not_dress"),
        contains_flag(F.col("comment"), "NWT").alias("dim_not_with_team"),
        parse_minutes(F.col("min")).alias("m_minutes"),
        *[F.col(f"`{src}`").alias(f"m_{s}") for s, src in stat_source.items()])


def game_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-game fact built from the box scores and game headers.

    Copies are exact, so they also collapse on the columns that the fact reads:
    a plain ``distinct`` of those needs no sort, and the others are never read.
    """
    stats = ["to" if s == "turnovers" else s for s in FACT_STATS]
    details = read_raw(spark, data_dir, "game_details").select(
        *DETAIL_KEY, "player_name", "start_position", "comment", "min", *[f"`{s}`" for s in stats])
    headers = read_raw(spark, data_dir, "games").select(
        "game_id", "game_date_est", "season", "home_team_id")
    return build_game_fact(drop_copies(details), drop_copies(headers))


def teams_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team dimension, typed."""
    return read_raw(spark, data_dir, "teams")


def enrich_with_teams(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Star join: each fact row with its team's columns (inner join).

    The dimension holds one row per franchise, a size that does not grow
    with the fact; after a row-count check it is broadcast, so the fact is
    never shuffled for this join.
    """
    dim = checked_broadcast(teams, TEAMS_MAX_ROWS)
    return fact.join(dim, fact["dim_team_id"] == dim["team_id"], "inner") \
               .select(*[fact[c] for c in fact.columns], *[dim[c] for c in teams.columns])


# ---- jobs -----------------------------------------------------------------

def fct_game_details_build(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """Build the fact, write it partitioned by season (replacing earlier
    loads), report its duplicate primary keys beside it, and read it back. The
    tables lie in the folder ``target``, or in a new one."""
    root = target or run_dir(spark, "fct_game_details")
    stored = replace_table(game_fact(spark, data_dir), f"{root}/fct_game_details", ["dim_season"])
    replace_table(audits.duplicate_keys(stored, FACT_KEY), f"{root}/duplicate_keys")
    return stored


def game_details_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The box-score feed with re-sent copies dropped."""
    return box_scores(spark, data_dir)


def fct_join_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-game fact joined to the team dimension."""
    teams = teams_dimension(spark, data_dir)
    return enrich_with_teams(game_fact(spark, data_dir), teams)


def player_not_with_team_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share (in percent) of each player name's fact rows flagged not-with-team."""
    return game_fact(spark, data_dir).groupBy("dim_player_name").agg(
        (F.count_if("dim_not_with_team") * 100.0 / F.count(F.lit(1))).alias("pct_not_with_team"))


def audit_fct_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact primary keys (date, team, player) found on more than one row."""
    return audits.duplicate_keys(game_fact(spark, data_dir), FACT_KEY)


def audit_game_details_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score game ids without a game header, with rows and players."""
    details = read_raw(spark, data_dir, "game_details")
    orphans = audits.orphan_rows(details, read_raw(spark, data_dir, "games"), "game_id")
    return orphans.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("team_id", "player_id").alias("n_players"))


def audit_unparsable_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes texts that read as neither ``M`` nor ``M:SS``, with counts."""
    details = box_scores(spark, data_dir)
    return (details.where(F.col("min").isNotNull() & ~minutes_readable(F.col("min")))
                   .groupBy(F.col("min").alias("min_text"))
                   .agg(F.count(F.lit(1)).alias("n_rows")))


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season: rows, games played, minutes, points, rebounds, assists."""
    fact = game_fact(spark, data_dir)
    played = ~(F.col("dim_did_not_play") | F.col("dim_did_not_dress")
               | F.col("dim_not_with_team"))
    return fact.groupBy("dim_player_id", "dim_season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(played).alias("games_played"),
        F.sum("m_minutes").alias("minutes"),
        F.sum("m_pts").cast("long").alias("pts"),
        F.sum("m_reb").cast("long").alias("reb"),
        F.sum("m_ast").cast("long").alias("ast"))


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win-loss record per team and season, split into home and away wins.

    Each decided game yields one row for its home team and one for its
    visitor, then a single aggregation counts them.
    """
    games = game_headers(spark, data_dir).where(F.col("home_team_wins").isNotNull())
    home_won = F.col("home_team_wins") == 1
    sides = games.select("season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), home_won.alias("won"),
                 F.lit(True).alias("at_home")),
        F.struct(F.col("visitor_team_id").alias("team_id"), (~home_won).alias("won"),
                 F.lit(False).alias("at_home")))))
    return sides.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("won").alias("wins"),
        F.count_if(~F.col("won")).alias("losses"),
        F.count_if(F.col("won") & F.col("at_home")).alias("home_wins"),
        F.count_if(F.col("won") & ~F.col("at_home")).alias("away_wins"))


def player_minutes_quantiles(spark: SparkSession, data_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of minutes per season.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    season groups are summarised map-side; its rank error is at most
    ``n / accuracy``.
    """
    fact = game_fact(spark, data_dir).where(F.col("m_minutes").isNotNull())
    q = F.percentile_approx("m_minutes", [0.5, 0.9], accuracy)
    return fact.groupBy("dim_season").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q")) \
               .select("dim_season", "n_rows", F.col("q")[0].alias("p50_minutes"),
                       F.col("q")[1].alias("p90_minutes"))


def season_home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, decided games and the share won by the home team."""
    games = game_headers(spark, data_dir).where(F.col("home_team_wins").isNotNull())
    return games.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("home_team_wins") == 1).alias("home_wins"),
        (F.count_if(F.col("home_team_wins") == 1) / F.count(F.lit(1))).alias("home_win_share"))


def player_rolling_points(spark: SparkSession, data_dir: str, games_back: int = 10) -> DataFrame:
    """Each player's points averaged over the last ``games_back`` games they
    played, up to and including each one. Games without points
    (not played) are no games, and a relisted game counts once; the window is
    one per player, bounded by the player's games."""
    played = (game_fact(spark, data_dir).where(F.col("m_pts").isNotNull())
              .groupBy("dim_player_id", "dim_game_date", "dim_team_id")
              .agg(F.max("m_pts").alias("m_pts")))
    w = (Window.partitionBy("dim_player_id").orderBy("dim_game_date", "dim_team_id")
               .rowsBetween(-(games_back - 1), Window.currentRow))
    return played.select("dim_player_id", "dim_game_date", "dim_team_id", "m_pts",
                         F.avg("m_pts").over(w).alias("rolling_avg_pts"),
                         F.count("m_pts").over(w).alias("games_counted"))


def wins_with_and_without(details: DataFrame, games: DataFrame) -> DataFrame:
    """Per player, team and season: the team's games and wins with the player
    available and with the player absent.

    Games without a result are left out. A game listed under several ids (same
    date and teams) counts by its lowest one, so its player rows count once.
    The games' columns that matter are reduced to one row per game before the
    player rows meet them.
    """
    headers = (games.where(F.col("home_team_wins").isNotNull())
               .select("game_id", "game_date_est", "season", "home_team_id", "visitor_team_id",
                       "home_team_wins").distinct()
               .groupBy("game_date_est", "home_team_id", "visitor_team_id")
               .agg(F.min_by(F.struct("game_id", "season", "home_team_wins"), "game_id").alias("g"))
               .select("g.*", "home_team_id", "visitor_team_id"))
    sides = headers.select("game_id", "season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), (F.col("home_team_wins") == 1).alias("won")),
        F.struct(F.col("visitor_team_id").alias("team_id"),
                 (F.col("home_team_wins") == 0).alias("won")))))
    comment = F.col("comment")
    absent = (contains_flag(comment, "DNP") | contains_flag(comment, "DND")
              | contains_flag(comment, "NWT"))
    players = drop_copies(details.select(*DETAIL_KEY, absent.alias("absent")), DETAIL_KEY)
    away, won = F.col("absent"), F.col("won")
    counts = players.join(sides, ["game_id", "team_id"]).groupBy("player_id", "team_id", "season").agg(
        F.count_if(~away).alias("games_available"), F.count_if(~away & won).alias("wins_available"),
        F.count_if(away).alias("games_absent"), F.count_if(away & won).alias("wins_absent"))

    def percent(kind: str) -> Column:
        games_of_kind = F.col(f"games_{kind}")
        return F.when(games_of_kind > 0, 100.0 * F.col(f"wins_{kind}") / games_of_kind) \
                .alias(f"win_pct_{kind}")

    return counts.select("player_id", "team_id", "season",
                         "games_available", "wins_available", percent("available"),
                         "games_absent", "wins_absent", percent("absent"))


def team_wins_without_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each team wins with a player available and with the player absent."""
    return wins_with_and_without(read_raw(spark, data_dir, "game_details"),
                                 read_raw(spark, data_dir, "games"))
