"""Declared schemas of the raw inputs and of the tables the jobs build."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
DATE, TS_NTZ, B = T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---- raw inputs -----------------------------------------------------------

ACTOR_FILMS = _schema(("actor", S), ("actorid", S), ("film", S), ("year", I),
                      ("votes", I), ("rating", D), ("filmid", S))

GAMES = _schema(("game_id", L), ("game_date_est", DATE), ("game_status_text", S),
                ("season", I), ("home_team_id", I), ("visitor_team_id", I),
                ("pts_home", I), ("pts_away", I), ("home_team_wins", I))

BOX_SCORE_STATS = ["fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta",
                   "ft_pct", "oreb", "dreb", "reb", "ast", "stl", "blk", "to", "pf",
                   "pts", "plus_minus"]

GAME_DETAILS = _schema(("game_id", L), ("team_id", I), ("team_abbreviation", S),
                       ("team_city", S), ("player_id", I), ("player_name", S),
                       ("nickname", S), ("start_position", S), ("comment", S), ("min", S),
                       *[(c, D if c.endswith("_pct") else I) for c in BOX_SCORE_STATS])

TEAMS = _schema(("team_id", I), ("abbreviation", S), ("nickname", S), ("city", S),
                ("arena", S), ("yearfounded", I))

DEVICES = _schema(("device_id", L), ("browser_type", S), ("browser_version_major", I),
                  ("browser_version_minor", I), ("browser_version_patch", I),
                  ("device_type", S), ("os_type", S), ("os_version_major", I))

WEB_EVENTS = _schema(("url", S), ("referrer", S), ("user_id", L), ("device_id", L),
                     ("host", S), ("event_time", TS_NTZ), ("received_at", TS_NTZ))

RAW_TABLES = {
    "actor_films": ACTOR_FILMS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "teams": TEAMS,
    "devices": DEVICES,
    "web_events": WEB_EVENTS,
}

# ---- built tables ---------------------------------------------------------

FILM = T.StructType([T.StructField("film", S), T.StructField("votes", I),
                     T.StructField("rating", D), T.StructField("filmid", S)])

ACTORS = _schema(("actorid", S), ("actor", S), ("films", T.ArrayType(FILM)),
                 ("quality_class", S), ("current_year", I), ("is_active", B))

ACTORS_HISTORY_SCD = _schema(("actorid", S), ("actor_name", S), ("quality_class", S),
                             ("is_active", B), ("start_date", I), ("end_date", I),
                             ("current_year", I))

FACT_STATS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast",
              "stl", "blk", "turnovers", "pf", "pts", "plus_minus"]

FCT_GAME_DETAILS = _schema(
    ("dim_game_date", DATE), ("dim_season", I), ("dim_team_id", I), ("dim_player_id", I),
    ("dim_player_name", S), ("dim_player_start_position", S),
    ("dim_is_playing_at_home", B), ("dim_did_not_play", B), ("dim_did_not_dress", B),
    ("dim_not_with_team", B), ("m_minutes", D), *[(f"m_{c}", I) for c in FACT_STATS])

USERS_CUMULATED = _schema(("user_id", L), ("dates_active", T.ArrayType(DATE)),
                          ("user_current_date", DATE))

HOSTS_CUMULATED = _schema(("host_name", S), ("host_activity_datelist", T.ArrayType(DATE)),
                          ("check_current_date", DATE))

USER_DEVICES_CUMULATED = _schema(
    ("user_id", L), ("device_activity_datelist", T.MapType(S, T.ArrayType(DATE))))

HOST_DAILY_METRICS = _schema(("host_name", S), ("activity_date", DATE), ("hits", L),
                             ("unique_visitors", L))

HOST_ACTIVITY_REDUCED = _schema(("host_name", S), ("month_start", DATE),
                                ("hit_array", T.ArrayType(L)),
                                ("unique_visitors_array", T.ArrayType(L)))

# Hits as the activity tables keep them: each distinct hit once, with the number of
# copies delivered, its calendar day and the day it was received.
HIT_LOG = T.StructType([*WEB_EVENTS.fields, *_schema(
    ("copies", L), ("event_date", DATE), ("delivered_on", DATE)).fields])

HOST_RETURN_GAPS = _schema(("host_name", S), ("activity_date", DATE), ("previous_date", DATE),
                           ("visitors", L))

HOST_ACTIVITY_SKETCHES = _schema(
    ("host_name", S), ("month_start", DATE), ("hit_array", T.ArrayType(L)),
    ("visitor_sketch_array", T.ArrayType(T.BinaryType())))

QUALITY_CLASSES = ["star", "good", "average", "bad"]
