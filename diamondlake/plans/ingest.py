"""Ingest jobs for the dimension-like feeds: players, standings, leaderboard and lineup cards,
plus the table write modes they rely on and a profile of the landed feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import rollups
from diamondlake.operators.normalize import (normalize_lineups as _normalize_lineups,
                                             normalize_players as _normalize_players,
                                             normalize_standings as _normalize_standings,
                                             normalize_team_seasons as _normalize_team_seasons,
                                             strip_markup as _strip_markup)
from diamondlake.operators.quality import table_profile as _table_profile
from diamondlake.plans.common import PITCHES_SQL, PLAYERS_SQL, feed, latest_value, pitches, with_views
from diamondlake.plans.identity import STANDINGS_SQL
from diamondlake.plans.pitching import TEAM_GAME_VIEW
from diamondlake.plans.warehouse import Warehouse
from diamondlake.sources.feeds import FEEDS
from diamondlake.sources.tables import (conform_to_schema, conform_to_table as _conform,
                                        read_table, replace_all as _replace_all,
                                        replace_partition as _replace_partition)

LEADERBOARD_COLUMNS = ["season", "team", "teamidfg", "pa", "wrc_plus", "k_pct", "hard_pct",
                       "hard_hit_pct", "singles"]
STANDINGS_COLUMNS = ["season", "league_id", "division", "team_id", "team_name", "w", "l",
                     "win_pct", "gb", "div_rank"]


# ---------------------------------------------------------------- jobs over a warehouse

def ingest_players_job(register: DataFrame, wh: Warehouse) -> int:
    """Replace the player table with the cleaned register; an empty batch keeps the old table."""
    return _replace_all(_normalize_players(register), wh.player_ids)


def ingest_standings_job(standings: DataFrame, wh: Warehouse, seasons: list[int]) -> int:
    """Flatten the given seasons' standings and replace exactly those season partitions."""
    flat = _normalize_standings(standings.where(F.col("season").isin(seasons)))
    return _replace_partition(flat.select(*STANDINGS_COLUMNS), wh.standings, ["season"])


def ingest_leaderboard_job(spark: SparkSession, board: DataFrame, wh: Warehouse,
                           seasons: list[int]) -> int:
    """Store the given leaderboard seasons with clean team text.

    The first write fixes the stored schema; later batches are aligned to it by name (missing
    columns NULL, unknown columns an error) and replace only their own seasons.
    """
    batch = _strip_markup(board.where(F.col("season").isin(seasons)))
    batch = _conform(spark, batch, wh.team_batting_season)
    return _replace_partition(batch, wh.team_batting_season, ["season"])


def ingest_lineups_job(cards: DataFrame, wh: Warehouse, dates: list) -> int:
    """Flatten the given dates' lineup cards and replace those date partitions."""
    rows = _normalize_lineups(cards.where(F.col("game_date").isin(dates)))
    return _replace_partition(rows, wh.live_lineups, ["game_date"])


# ---------------------------------------------------------------- queries over landed feeds

def ingest_players(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored player register with the cleaned register and read it back."""
    wh = Warehouse.fresh(spark)
    ingest_players_job(feed(spark, root, "player_register"), wh)
    return read_table(spark, wh.player_ids).select(*_normalize_players(
        feed(spark, root, "player_register")).columns)


def ingest_standings(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Flatten one season's standings (the latest by default) into the standings table."""
    raw = feed(spark, root, "standings_raw")
    season = season if season is not None else latest_value(raw, "season")
    wh = Warehouse.fresh(spark)
    ingest_standings_job(raw, wh, [season])
    return read_table(spark, wh.standings).where(F.col("season") == season) \
        .select(*STANDINGS_COLUMNS)


def ingest_leaderboard(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Store one leaderboard season (the latest by default) with clean team text."""
    board = feed(spark, root, "team_batting_board")
    season = season if season is not None else latest_value(board, "season")
    wh = Warehouse.fresh(spark)
    ingest_leaderboard_job(spark, board, wh, [season])
    return read_table(spark, wh.team_batting_season).where(F.col("season") == season) \
        .select(*LEADERBOARD_COLUMNS)


def ingest_lineups(spark: SparkSession, root: str, date: dt.date | None = None) -> DataFrame:
    """Flatten one day's lineup cards (the latest day by default) into the lineup table."""
    cards = feed(spark, root, "lineup_cards")
    date = date if date is not None else latest_value(cards, "game_date")
    wh = Warehouse.fresh(spark)
    ingest_lineups_job(cards, wh, [date])
    return read_table(spark, wh.live_lineups).where(F.col("game_date") == F.lit(date)).select(
        "game_pk", "game_date", "team_id", "player_id", "batting_order", "is_probable_pitcher")


def normalize_standings(spark: SparkSession, root: str) -> DataFrame:
    return _normalize_standings(feed(spark, root, "standings_raw")).select(*STANDINGS_COLUMNS)


def normalize_lineups(spark: SparkSession, root: str) -> DataFrame:
    return _normalize_lineups(feed(spark, root, "lineup_cards"))


def normalize_team_seasons(spark: SparkSession, root: str) -> DataFrame:
    """The wide leaderboard with safe, unique snake-case names and clean team text."""
    return _normalize_team_seasons(_strip_markup(feed(spark, root, "team_batting_board")))


def strip_markup(spark: SparkSession, root: str) -> DataFrame:
    return _strip_markup(feed(spark, root, "team_batting_board")).select("season", "teamidfg",
                                                                        "team")


def conform_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Later leaderboard seasons aligned to the schema stored by the first season's batch.

    The first season present is written as it comes and fixes the schema; all later seasons
    are then aligned in one batch (stored order and types, missing columns NULL; an unknown
    column fails the job).
    """
    board = feed(spark, root, "team_batting_board")
    first = board.agg(F.min("season")).first()[0]
    wh = Warehouse.fresh(spark)
    _replace_partition(board.where(F.col("season") == first), wh.team_batting_season, ["season"])
    stored = read_table(spark, wh.team_batting_season)
    later = conform_to_schema(board.where(F.col("season") != first), stored.schema)
    return stored.select(*later.columns).unionByName(later) \
        .select("season", "team", "teamidfg", "wrc_plus")


def replace_partition(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the two latest seasons of a stored team rollup; older seasons stay untouched."""
    stored = pitches(spark, root)
    wh = Warehouse.fresh(spark)
    _replace_partition(rollups.team_game_stats(stored), wh.team_game_stats, ["season"])
    # A game's rollup row carries the earliest season among its pitches, so the batch is built
    # from every pitch of the games that touch the rewritten seasons, then keeps the rows that
    # belong to those seasons.
    recent = stored.select("season").distinct().orderBy(F.desc("season")).limit(2)
    touched = stored.join(recent, "season", "left_semi").select("game_pk").distinct()
    batch = rollups.team_game_stats(stored.join(touched, "game_pk", "left_semi")) \
        .join(recent, "season", "left_semi")
    _replace_partition(batch, wh.team_game_stats, ["season"])
    return read_table(spark, wh.team_game_stats).select(*rollups.TEAM_GAME_COLUMNS)


def replace_all(spark: SparkSession, root: str) -> DataFrame:
    """Replace an earlier register with the cleaned one; an empty batch then changes nothing."""
    register = feed(spark, root, "player_register")
    wh = Warehouse.fresh(spark)
    # The earlier table: the register's rows as first landed, before cleaning.
    _replace_all(register.select("key_mlbam", "name_first", "name_last"), wh.player_ids)
    _replace_all(_normalize_players(register).select("key_mlbam", "name_first", "name_last"),
                 wh.player_ids)
    # An empty batch reports 0 rows written and leaves the table as it is.
    _replace_all(register.limit(0).select("key_mlbam", "name_first", "name_last"), wh.player_ids)
    return read_table(spark, wh.player_ids).select("key_mlbam", "name_first", "name_last")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows (repeats included) and top-level columns of every landed feed."""
    return _table_profile({name: feed(spark, root, name) for name in FEEDS})


# ---------------------------------------------------------------- SQL restatements

INGEST_PLAYERS_SQL = with_views(PLAYERS_SQL, body="SELECT * FROM players")

INGEST_STANDINGS_SQL = with_views(STANDINGS_SQL, body="""
SELECT * FROM standings WHERE season = (SELECT max(season) FROM standings_raw)""")

NORMALIZE_STANDINGS_SQL = with_views(STANDINGS_SQL, body="SELECT * FROM standings")

_STRIP = "regexp_replace(team, '<[^>]*>', '', 'g')"

INGEST_LEADERBOARD_SQL = f"""
SELECT season, {_STRIP} AS team, teamidfg, pa, wrc_plus, k_pct, hard_pct, hard_hit_pct, singles
FROM team_batting_board WHERE season = (SELECT max(season) FROM team_batting_board)"""

STRIP_MARKUP_SQL = f"SELECT season, teamidfg, {_STRIP} AS team FROM team_batting_board"

CONFORM_TO_TABLE_SQL = "SELECT season, team, teamidfg, wrc_plus FROM team_batting_board"

LINEUPS_VIEW = """
sides AS (
  SELECT game_pk, game_date, 'home' AS side, home AS s FROM lineup_cards WHERE home IS NOT NULL
  UNION ALL
  SELECT game_pk, game_date, 'away', away FROM lineup_cards WHERE away IS NOT NULL
),
lineups AS (
  SELECT game_pk, game_date, side, s.team_id AS team_id, s.probable_pitcher_id AS player_id,
         CAST(NULL AS INTEGER) AS batting_order, true AS is_probable_pitcher
  FROM sides WHERE s.probable_pitcher_id IS NOT NULL
  UNION ALL
  SELECT game_pk, game_date, side, s.team_id, u.pid, CAST(u.pos AS INTEGER), false
  FROM sides, unnest(s.lineup) WITH ORDINALITY AS u(pid, pos)
)"""

NORMALIZE_LINEUPS_SQL = with_views(LINEUPS_VIEW, body="SELECT * FROM lineups")

INGEST_LINEUPS_SQL = with_views(LINEUPS_VIEW, body="""
SELECT game_pk, game_date, team_id, player_id, batting_order, is_probable_pitcher FROM lineups
WHERE game_date = (SELECT max(game_date) FROM lineup_cards)""")

REPLACE_PARTITION_SQL = with_views(PITCHES_SQL, TEAM_GAME_VIEW, body="""
SELECT game_pk, team, season, pa, xwoba, k_pct, bb_pct FROM team_game_stats""")

REPLACE_ALL_SQL = with_views(PLAYERS_SQL, body="SELECT key_mlbam, name_first, name_last FROM players")

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns FROM {t}"
    for t in FEEDS)
