"""Player jobs: season leaderboards, last season's line of each lineup player, batting form."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import batting
from diamondlake.operators.normalize import normalize_lineups, strip_markup
from diamondlake.plans.common import GAMES_SQL, feed, games, with_views
from diamondlake.plans.ingest import LINEUPS_VIEW
from diamondlake.plans.warehouse import Warehouse
from diamondlake.sources.tables import conform_to_table, replace_partition

log = logging.getLogger(__name__)


def ingest_player_boards_job(spark: SparkSession, batting_board: DataFrame,
                             pitching_board: DataFrame, wh: Warehouse) -> dict[str, int]:
    """Store both leaderboards with clean names and teams, replacing the seasons they hold."""
    return {path: replace_partition(
        conform_to_table(spark, strip_markup(board, ("name", "team")), path), path, ["season"])
        for board, path in ((batting_board, wh.player_batting_season),
                            (pitching_board, wh.player_pitching_season))}


def season_context(lineups: DataFrame, batting_lines: DataFrame,
                   pitching_lines: DataFrame) -> DataFrame:
    """Each lineup row with the player's line of the season before: the pitching line for a
    probable pitcher, else the batting line. Rows without a line keep NULLs."""
    shared = ["season", "player_id", "name", "team", "k_pct", "bb_pct"]
    lines = batting_lines.select(*shared, "woba", F.lit(False).alias("is_probable_pitcher")) \
        .unionByName(pitching_lines.select(*shared, "fip", F.lit(True).alias("is_probable_pitcher")),
                     allowMissingColumns=True)
    return lineups.withColumn("season", F.year("game_date") - 1) \
        .join(lines, ["season", "player_id", "is_probable_pitcher"], "left") \
        .select("game_pk", "side", F.col("player_id").cast("int").alias("player_id"),
                "batting_order", "is_probable_pitcher", "name", "team", "k_pct", "bb_pct", "woba",
                "fip")


def player_season_context(spark: SparkSession, root: str) -> DataFrame:
    """Load both player leaderboards and give each lineup player last season's line."""
    wh = Warehouse.fresh(spark)
    ingest_player_boards_job(spark, feed(spark, root, "player_batting_board"),
                             feed(spark, root, "player_pitching_board"), wh)
    return season_context(normalize_lineups(feed(spark, root, "lineup_cards")),
                          spark.read.parquet(wh.player_batting_season),
                          spark.read.parquet(wh.player_pitching_season))


def batter_form(spark: SparkSession, root: str) -> DataFrame:
    """Store the batting line of every game and batter, then the form going into each game."""
    wh = Warehouse.fresh(spark)
    batting.batter_game_stats(feed(spark, root, "pitch_feed")).write.parquet(wh.batter_game_stats)
    form = batting.batter_form(spark.read.parquet(wh.batter_game_stats), games(spark, root))
    form.write.parquet(wh.batter_features)
    return spark.read.parquet(wh.batter_features)


def lineup_form(spark: SparkSession, root: str) -> DataFrame:
    """Mean batting form of each posted lineup, from its players' games before this one."""
    wh, all_games = Warehouse.fresh(spark), games(spark, root)
    batting.batter_game_stats(feed(spark, root, "pitch_feed")).write.parquet(wh.batter_game_stats)
    batting.lineup_player_form(
        normalize_lineups(feed(spark, root, "lineup_cards")),
        spark.read.parquet(wh.batter_game_stats), all_games).write.parquet(wh.lineup_players)
    players = spark.read.parquet(wh.lineup_players)
    log.info("%d lineup players have no earlier game",
             players.where("n_games = 0").select("batter").distinct().count())
    return batting.lineup_form(players)


# ---------------------------------------------------------------- SQL restatements

PLAYER_SEASON_CONTEXT_SQL = with_views(LINEUPS_VIEW, """
boards AS (
  SELECT season, player_id, name, team, k_pct, bb_pct, woba, CAST(NULL AS DOUBLE) AS fip,
         false AS pitches FROM player_batting_board
  UNION ALL
  SELECT season, player_id, name, team, k_pct, bb_pct, NULL, fip, true FROM player_pitching_board
)""", body="""
SELECT game_pk, side, l.player_id, batting_order, is_probable_pitcher,
       regexp_replace(name, '<[^>]*>', '', 'g') AS name,
       regexp_replace(team, '<[^>]*>', '', 'g') AS team, k_pct, bb_pct, woba, fip
FROM lineups l LEFT JOIN boards b ON b.player_id = l.player_id
  AND b.season = year(l.game_date) - 1 AND b.pitches = l.is_probable_pitcher""")


def _form_sql(w: int) -> str:
    return f"""count(*) OVER w{w} AS n_games_{w}, sum(on_base) OVER w{w} / sum(pa) OVER w{w} AS obp_{w},
       sum(bases) OVER w{w} / nullif(sum(ab) OVER w{w}, 0) AS slg_{w},
       sum(k) OVER w{w} / sum(pa) OVER w{w} AS k_pct_{w}"""


def _times(condition: str) -> str:
    return f"count(DISTINCT at_bat_number) FILTER ({condition})"


LINES_VIEW = f"""
lines AS (
  SELECT game_pk, batter, count(DISTINCT at_bat_number) AS pa,
         {_times("events IN ('single','double','triple','home_run','walk','hit_by_pitch')")} AS on_base,
         {_times("events = 'strikeout'")} AS k,
         {_times("events = 'single'")} + 2 * {_times("events = 'double'")}
         + 3 * {_times("events = 'triple'")} + 4 * {_times("events = 'home_run'")} AS bases,
         pa - {_times("events IN ('walk','hit_by_pitch','sac_fly','catcher_interf','truncated_pa')")}
           AS ab
  FROM pitch_feed WHERE game_pk IS NOT NULL GROUP BY 1, 2
)"""

BATTER_FORM_SQL = with_views(GAMES_SQL, LINES_VIEW, body=f"""
SELECT game_pk, batter, {_form_sql(30)}, {_form_sql(50)}, {_form_sql(100)}
FROM lines JOIN games USING (game_pk)
WINDOW """ + ", ".join(f"""w{w} AS (PARTITION BY batter ORDER BY game_date NULLS LAST,
  game_datetime NULLS LAST, game_pk ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"""
                      for w in (30, 50, 100)))


def _mean_sql(w: int) -> str:
    return f"""avg(obp_{w}) AS obp_{w}, avg(slg_{w}) AS slg_{w}, avg(k_pct_{w}) AS k_pct_{w}"""


def _last_sql(w: int) -> str:
    last = f"FILTER (back <= {w})"
    return f"""sum(on_base) {last} / sum(pa) {last} AS obp_{w},
       sum(bases) {last} / nullif(sum(ab) {last}, 0) AS slg_{w}, sum(k) {last} / sum(pa) {last} AS k_pct_{w}"""


# Brute force: every earlier game of each named player, ranked from the most recent.
LINEUP_FORM_SQL = with_views(GAMES_SQL, LINEUPS_VIEW, LINES_VIEW, f"""
ranked AS (
  SELECT game_pk, row_number() OVER (ORDER BY game_date NULLS LAST, game_datetime NULLS LAST,
                                     game_pk) AS place FROM games),
named AS (
  SELECT game_pk, side, team_id, batting_order, player_id, place FROM lineups JOIN ranked USING (game_pk)
  WHERE NOT is_probable_pitcher AND player_id IS NOT NULL),
earlier AS (
  SELECT n.game_pk, n.side, n.batting_order, l.*  EXCLUDE (game_pk), row_number() OVER (
           PARTITION BY n.game_pk, n.side, n.batting_order ORDER BY r.place DESC) AS back
  FROM named n JOIN lines l ON l.batter = n.player_id JOIN ranked r ON r.game_pk = l.game_pk
  WHERE r.place < n.place),
form AS (
  SELECT game_pk, side, batting_order, {_last_sql(30)}, {_last_sql(50)}, {_last_sql(100)}
  FROM earlier GROUP BY 1, 2, 3)
""", body=f"""
SELECT game_pk, side, any_value(team_id) AS team_id, CAST(count(*) AS INTEGER) AS n_players,
       CAST(count(*) FILTER (f.game_pk IS NULL) AS INTEGER) AS n_new,
       {_mean_sql(30)}, {_mean_sql(50)}, {_mean_sql(100)}
FROM named LEFT JOIN form f USING (game_pk, side, batting_order) GROUP BY 1, 2""")
