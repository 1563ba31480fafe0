"""Inputs shared by the jobs, and the SQL views that restate them for independent checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators.normalize import latest_games, normalize_pitches, normalize_players
from diamondlake.sources.feeds import read_feed


def feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_feed(spark, root, name)


def games(spark: SparkSession, root: str) -> DataFrame:
    """The games view: the latest schedule record of each game, normalized and labelled."""
    return latest_games(feed(spark, root, "schedule_raw"))


def pitches(spark: SparkSession, root: str) -> DataFrame:
    """Stored-pitch rows: valid game keys, NaN measures as NULL, season from game_year."""
    return normalize_pitches(feed(spark, root, "pitch_feed"))


def players(spark: SparkSession, root: str) -> DataFrame:
    return normalize_players(feed(spark, root, "player_register"))


def latest_value(df: DataFrame, col: str):
    """The greatest value of a column (a one-row aggregate), used to pick default parameters."""
    return df.agg(F.max(col)).first()[0]


# SQL restatements used by the tests as independent checks (DuckDB dialect, over views named
# like the landed feeds).
GAMES_COLUMN_LIST = """game_pk, season, game_type, game_date, game_datetime, home_team, away_team,
         home_team_id, away_team_id, home_probable_pitcher, away_probable_pitcher, venue,
         status, home_score, away_score, home_win, fetched_at"""

# Among records of one game fetched at the same instant, the one with the greatest remaining
# fields (in column order, NULL lowest) wins, so the choice never depends on file order.
GAMES_SQL = """
games AS (
  SELECT """ + GAMES_COLUMN_LIST + """
  FROM (
    SELECT *, row_number() OVER (PARTITION BY game_pk ORDER BY fetched_at DESC,
             season DESC NULLS LAST, game_type DESC NULLS LAST, game_date DESC NULLS LAST,
             game_datetime DESC NULLS LAST, home_team DESC NULLS LAST, away_team DESC NULLS LAST,
             home_team_id DESC NULLS LAST, away_team_id DESC NULLS LAST,
             home_probable_pitcher DESC NULLS LAST, away_probable_pitcher DESC NULLS LAST,
             venue DESC NULLS LAST, status DESC NULLS LAST, home_score DESC NULLS LAST,
             away_score DESC NULLS LAST, home_win DESC NULLS LAST) AS rn
    FROM (
      SELECT CAST(game_id AS BIGINT) AS game_pk,
             CAST(year(gd) AS INTEGER) AS season, game_type, gd AS game_date,
             TRY_CAST(regexp_replace(game_datetime, 'Z$', '') AS TIMESTAMP) AS game_datetime,
             home_name AS home_team, away_name AS away_team,
             home_id AS home_team_id, away_id AS away_team_id,
             NULLIF(home_probable_pitcher, '') AS home_probable_pitcher,
             NULLIF(away_probable_pitcher, '') AS away_probable_pitcher,
             venue_name AS venue, status, home_score, away_score,
             CASE WHEN status IN ('Final', 'Completed Early') AND home_score IS NOT NULL
                       AND away_score IS NOT NULL AND home_score <> away_score
                  THEN CAST(home_score > away_score AS INTEGER) END AS home_win,
             fetched_at
      FROM (SELECT *, COALESCE(TRY_CAST(game_date AS DATE),
                               TRY_CAST(substr(game_datetime, 1, 10) AS DATE)) AS gd
            FROM schedule_raw) s
    ) n
  ) t WHERE rn = 1
)"""

PITCHES_SQL = """
pitches AS (
  SELECT game_pk, game_year AS season, home_team, away_team, inning, inning_topbot,
         at_bat_number, pitch_number, pitcher, batter, pitch_type, description, events,
         CASE WHEN isnan(release_speed) THEN NULL ELSE release_speed END AS release_speed,
         CASE WHEN isnan(estimated_woba_using_speedangle) THEN NULL
              ELSE estimated_woba_using_speedangle END AS estimated_woba_using_speedangle
  FROM pitch_feed WHERE game_pk IS NOT NULL
),
sides AS (
  SELECT *, CASE WHEN inning_topbot = 'Top' THEN home_team ELSE away_team END AS fielding_team,
            CASE WHEN inning_topbot = 'Top' THEN away_team ELSE home_team END AS batting_team
  FROM pitches
)"""

PLAYERS_SQL = """
players AS (
  SELECT key_mlbam, key_fangraphs, key_bbref, key_retro, name_first, name_last,
         mlb_played_first, mlb_played_last
  FROM (SELECT *, row_number() OVER (PARTITION BY key_mlbam ORDER BY key_fangraphs DESC NULLS LAST,
               key_bbref DESC NULLS LAST, key_retro DESC NULLS LAST, name_first DESC NULLS LAST,
               name_last DESC NULLS LAST, mlb_played_first DESC NULLS LAST,
               mlb_played_last DESC NULLS LAST) AS rn
        FROM player_register WHERE key_mlbam IS NOT NULL AND key_mlbam > 0) r
  WHERE rn = 1
)"""


def with_views(*views: str, body: str) -> str:
    return "WITH " + ",\n".join(v.strip() for v in views) + "\n" + body.strip()
