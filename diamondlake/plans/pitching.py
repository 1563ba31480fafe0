"""Pitch jobs: normalized pitches, per-game rollups, trailing form and their stored refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import features as feat
from diamondlake.operators import rollups
from diamondlake.operators.normalize import normalize_pitches as _normalize_pitches
from diamondlake.plans.common import (GAMES_SQL, PITCHES_SQL, feed, games, latest_value, pitches,
                                      with_views)
from diamondlake.plans.warehouse import Warehouse
from diamondlake.sources.tables import read_table, replace_partition


# ---------------------------------------------------------------- projections and rollups

def normalize_pitches(spark: SparkSession, root: str) -> DataFrame:
    """Valid pitch rows with the known columns, tagged with their season."""
    return _normalize_pitches(feed(spark, root, "pitch_feed")).select(
        "game_pk", "season", "at_bat_number", "pitch_number", "pitcher", "release_speed",
        "estimated_woba_using_speedangle")


def scan_seasons(spark: SparkSession, root: str, season: int | None = None,
                 mode: str = "up_to") -> DataFrame:
    """Projected read of pitches for one season (``equal``) or all seasons up to it (``up_to``).

    All feed rows count, NULL game keys and repeats included. The season predicate and the
    four-column projection reach the Parquet scan.
    """
    raw = feed(spark, root, "pitch_feed")
    if season is None:
        season = latest_value(raw, "game_year") - 1
    cond = F.col("game_year") == season if mode == "equal" else F.col("game_year") <= season
    return raw.where(cond).select("game_pk", "game_year", "pitcher", "release_speed")


def attribute_sides(spark: SparkSession, root: str) -> DataFrame:
    return rollups.attribute_sides(pitches(spark, root)).select(
        "game_pk", "at_bat_number", "pitch_number", "fielding_team", "batting_team")


def pitcher_game_stats(spark: SparkSession, root: str) -> DataFrame:
    return rollups.pitcher_game_stats(pitches(spark, root))


def flag_starters(spark: SparkSession, root: str) -> DataFrame:
    return rollups.flag_starters(rollups.pitcher_game_stats(pitches(spark, root)))


def team_game_stats(spark: SparkSession, root: str) -> DataFrame:
    return rollups.team_game_stats(pitches(spark, root))


def bullpen_game_stats(spark: SparkSession, root: str) -> DataFrame:
    return rollups.bullpen_game_stats(rollups.pitcher_game_stats(pitches(spark, root)))


def batting_order(spark: SparkSession, root: str) -> DataFrame:
    return rollups.batting_order(pitches(spark, root))


# ---------------------------------------------------------------- trailing form

def attach_game_order(spark: SparkSession, root: str) -> DataFrame:
    team_games = rollups.team_game_stats(pitches(spark, root))
    return feat.attach_game_order(team_games, games(spark, root)).select(
        "game_pk", "team", "game_date", "game_datetime")


def team_form(spark: SparkSession, root: str) -> DataFrame:
    """Going into each game, each team's strikeout rate, walk rate and xwOBA over its last 30
    and 162 games."""
    return feat.team_form(rollups.team_game_stats(pitches(spark, root)), games(spark, root))


def pitcher_form(spark: SparkSession, root: str) -> DataFrame:
    out = feat.pitcher_form(rollups.pitcher_game_stats(pitches(spark, root)), games(spark, root))
    return out.select("game_pk", "pitcher", "season", "is_starter", "n_games_10", "k_pct_10",
                      "swstr_pct_10", "avg_velo_10", "n_games_35", "k_pct_35", "n_games_75",
                      "bb_pct_75", "avg_velo_75")


def bullpen_form(spark: SparkSession, root: str) -> DataFrame:
    pitchers = rollups.pitcher_game_stats(pitches(spark, root))
    out = feat.bullpen_form(rollups.bullpen_game_stats(pitchers), games(spark, root))
    return out.select("game_pk", "team", "season", "n_games_10", "k_pct_10", "swstr_pct_10",
                      "avg_velo_10", "n_games_75", "k_pct_75")


# ---------------------------------------------------------------- stored refreshes

def store_pitches(stored: DataFrame, wh: Warehouse, seasons: int | list[int]) -> int:
    """Replace the given seasons' stored pitches; other seasons stay as they are."""
    seasons = [seasons] if isinstance(seasons, int) else list(seasons)
    return replace_partition(stored.where(F.col("season").isin(seasons)), wh.statcast_pitches,
                             ["season"])


def ingest_pitches_job(spark: SparkSession, pitch_feed: DataFrame, wh: Warehouse,
                       season: int) -> DataFrame:
    store_pitches(_normalize_pitches(pitch_feed), wh, season)
    return spark.read.parquet(wh.statcast_pitches).where(F.col("season") == season)


def ingest_pitches(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Replace one season's stored pitches with the normalized feed for that season."""
    raw = feed(spark, root, "pitch_feed")
    if season is None:
        season = latest_value(raw.where(F.col("game_pk").isNotNull()), "game_year")
    out = ingest_pitches_job(spark, raw, Warehouse.fresh(spark), season)
    return out.select("game_pk", "season", "game_date", "game_type", "home_team", "away_team",
                      "inning", "inning_topbot", "at_bat_number", "pitch_number", "pitcher",
                      "batter", "pitch_type", "release_speed", "description", "events",
                      "estimated_woba_using_speedangle")


def build_rollups_job(spark: SparkSession, stored_pitches: DataFrame, wh: Warehouse,
                      seasons: int | list[int] | None = None) -> dict[str, int]:
    """Refresh the three per-game rollups of the given seasons, or of all, from stored pitches.

    Pitcher and team rollups share one partial aggregate of the pitches; the pitcher rollup is
    written first and read back for the bullpen rollup. All seasons go through one plan and
    one dynamic partition overwrite per table.
    """
    seasons = [seasons] if isinstance(seasons, int) else seasons
    chosen = F.lit(True) if seasons is None else F.col("season").isin(list(seasons))
    season_pitches = stored_pitches.where(chosen)
    summary = rollups.pitch_side_summary(season_pitches)
    pitchers = rollups.pitcher_game_stats(season_pitches, summary)
    teams = rollups.team_game_stats(season_pitches, summary)
    summary.persist()
    counts = {"pitcher_rollup": replace_partition(pitchers, wh.pitcher_game_stats, ["season"]),
              "team_rollup": replace_partition(teams, wh.team_game_stats, ["season"])}
    summary.unpersist()
    if counts["pitcher_rollup"]:
        stored = spark.read.parquet(wh.pitcher_game_stats).where(chosen)
        counts["bullpen_rollup"] = replace_partition(rollups.bullpen_game_stats(stored),
                                                     wh.bullpen_game_stats, ["season"])
    else:
        counts["bullpen_rollup"] = 0
    return counts


def build_rollups(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Refresh the three per-game rollups for one season; returns the stored pitcher rollup."""
    stored = pitches(spark, root)
    if season is None:
        season = latest_value(stored, "season")
    wh = Warehouse.fresh(spark)
    build_rollups_job(spark, stored, wh, season)
    return spark.read.parquet(wh.pitcher_game_stats).where(F.col("season") == season) \
        .select(*rollups.PITCHER_GAME_COLUMNS)


def build_features_job(spark: SparkSession, wh: Warehouse, games_df: DataFrame,
                       season: int) -> dict[str, int]:
    """Trailing features for season S from stored rollups of seasons up to S.

    The season filter prunes partitions before the windows, and the filter to S alone sits
    above them, so earlier seasons fill the frames of early games but are never written.
    """
    def upto(path, schema_cols):
        return spark.read.parquet(path).where(F.col("season") <= season)

    teams = upto(wh.team_game_stats, None)
    pitchers = upto(wh.pitcher_game_stats, None)
    bullpens = upto(wh.bullpen_game_stats, None)
    only = F.col("season") == season
    return {
        "team_features": replace_partition(feat.team_form(teams, games_df).where(only),
                                           wh.team_features, ["season"]),
        "pitcher_features": replace_partition(feat.pitcher_form(pitchers, games_df).where(only),
                                              wh.pitcher_features, ["season"]),
        "bullpen_features": replace_partition(feat.bullpen_form(bullpens, games_df).where(only),
                                              wh.bullpen_features, ["season"]),
    }


def build_features(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Build trailing team, pitcher and bullpen features for season S from history up to S."""
    stored = pitches(spark, root)
    if season is None:
        season = latest_value(stored, "season")
    wh = Warehouse.fresh(spark)
    build_rollups_job(spark, stored.where(F.col("season") <= season), wh)
    build_features_job(spark, wh, games(spark, root), season)
    return read_table(spark, wh.team_features).where(F.col("season") == season).select(
        "game_pk", "team", "season", "game_date", *feat.feature_columns(feat.TEAM_MEASURES,
                                                                        feat.TEAM_WINDOWS))


# ---------------------------------------------------------------- SQL restatements

PITCHER_GAME_VIEWS = """
starters AS (
  SELECT game_pk, fielding_team,
         first(pitcher ORDER BY at_bat_number, pitch_number, pitcher) AS starter
  FROM sides GROUP BY game_pk, fielding_team
),
pgs AS (
  SELECT game_pk, pitcher, min(season) AS season,
         first(fielding_team ORDER BY at_bat_number, pitch_number) AS team,
         CAST(count(*) AS INTEGER) AS pitches,
         CAST(count(DISTINCT at_bat_number) AS INTEGER) AS batters_faced,
         avg(release_speed) AS avg_velo,
         avg(estimated_woba_using_speedangle) AS xwoba_against,
         CAST(sum(CASE WHEN events = 'strikeout' THEN 1 ELSE 0 END) AS INTEGER) AS k,
         CAST(sum(CASE WHEN events = 'walk' THEN 1 ELSE 0 END) AS INTEGER) AS bb,
         CAST(sum(CASE WHEN description = 'swinging_strike' THEN 1 ELSE 0 END) AS INTEGER) AS whiffs
  FROM sides GROUP BY game_pk, pitcher
),
pitcher_game_stats AS (
  SELECT p.*, whiffs / pitches AS swstr_pct,
         EXISTS (SELECT 1 FROM starters s WHERE s.game_pk = p.game_pk AND s.starter = p.pitcher)
           AS is_starter
  FROM pgs p
)"""

TEAM_GAME_VIEW = """
team_game_stats AS (
  SELECT game_pk, batting_team AS team, min(season) AS season,
         CAST(count(DISTINCT at_bat_number) AS INTEGER) AS pa,
         avg(estimated_woba_using_speedangle) AS xwoba,
         COALESCE(sum(CASE WHEN events = 'strikeout' THEN 1 ELSE 0 END) / NULLIF(count(DISTINCT at_bat_number), 0), 0)
           AS k_pct,
         COALESCE(sum(CASE WHEN events = 'walk' THEN 1 ELSE 0 END) / NULLIF(count(DISTINCT at_bat_number), 0), 0)
           AS bb_pct
  FROM sides GROUP BY game_pk, batting_team
)"""

BULLPEN_GAME_VIEW = """
bullpen_game_stats AS (
  SELECT game_pk, team, min(season) AS season, CAST(sum(pitches) AS INTEGER) AS pitches,
         CAST(sum(batters_faced) AS INTEGER) AS batters_faced, CAST(sum(k) AS INTEGER) AS k,
         CAST(sum(bb) AS INTEGER) AS bb, CAST(sum(whiffs) AS INTEGER) AS whiffs,
         CAST(count(DISTINCT pitcher) AS INTEGER) AS n_pitchers,
         COALESCE(sum(avg_velo * pitches), 0) / sum(pitches) AS avg_velo,
         sum(whiffs) / sum(pitches) AS swstr_pct
  FROM pitcher_game_stats WHERE NOT is_starter GROUP BY game_pk, team
)"""


def _frame(w: int) -> str:
    return f"(PARTITION BY {{entity}} ORDER BY g.game_date NULLS LAST, g.game_datetime NULLS LAST, " \
           f"g.game_pk ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"


def _team_cols(w: int) -> str:
    f = _frame(w).format(entity="r.team")
    return (f"CAST(count(*) OVER {f} AS INTEGER) AS n_games_{w}, "
            f"sum(r.k_pct * r.pa) OVER {f} / NULLIF(sum(r.pa) OVER {f}, 0) AS k_pct_{w}, "
            f"sum(r.bb_pct * r.pa) OVER {f} / NULLIF(sum(r.pa) OVER {f}, 0) AS bb_pct_{w}, "
            f"sum(CASE WHEN r.xwoba IS NOT NULL THEN r.xwoba * r.pa END) OVER {f} "
            f"/ NULLIF(sum(r.pa) OVER {f}, 0) AS xwoba_{w}")


def _pitching_cols(w: int, entity: str) -> str:
    f = _frame(w).format(entity=entity)
    return (f"CAST(count(*) OVER {f} AS INTEGER) AS n_games_{w}, "
            f"sum(r.k) OVER {f} / NULLIF(sum(r.batters_faced) OVER {f}, 0) AS k_pct_{w}, "
            f"sum(r.bb) OVER {f} / NULLIF(sum(r.batters_faced) OVER {f}, 0) AS bb_pct_{w}, "
            f"sum(r.whiffs) OVER {f} / NULLIF(sum(r.pitches) OVER {f}, 0) AS swstr_pct_{w}, "
            f"avg(r.avg_velo) OVER {f} AS avg_velo_{w}")


TEAM_FORM_VIEW = f"""
team_form AS (
  SELECT r.game_pk, r.team, r.season, g.game_date, {_team_cols(30)}, {_team_cols(162)}
  FROM team_game_stats r JOIN games g ON g.game_pk = r.game_pk
)"""

PITCHER_FORM_VIEW = f"""
pitcher_form AS (
  SELECT r.game_pk, r.pitcher, r.season, r.is_starter, {_pitching_cols(10, "r.pitcher")},
         {_pitching_cols(35, "r.pitcher")}, {_pitching_cols(75, "r.pitcher")}
  FROM pitcher_game_stats r JOIN games g ON g.game_pk = r.game_pk
)"""

BULLPEN_FORM_VIEW = f"""
bullpen_form AS (
  SELECT r.game_pk, r.team, r.season, {_pitching_cols(10, "r.team")},
         {_pitching_cols(35, "r.team")}, {_pitching_cols(75, "r.team")}
  FROM bullpen_game_stats r JOIN games g ON g.game_pk = r.game_pk
)"""

LATEST_SEASON = "(SELECT max(game_year) FROM pitch_feed WHERE game_pk IS NOT NULL)"

PITCHER_GAME_STATS_SQL = with_views(PITCHES_SQL, PITCHER_GAME_VIEWS, body="""
SELECT game_pk, pitcher, season, team, pitches, batters_faced, avg_velo, xwoba_against, k, bb,
       whiffs, swstr_pct, is_starter FROM pitcher_game_stats""")

FLAG_STARTERS_SQL = with_views(PITCHES_SQL, PITCHER_GAME_VIEWS, body="""
SELECT game_pk, pitcher, is_starter FROM pitcher_game_stats""")

TEAM_GAME_STATS_SQL = with_views(PITCHES_SQL, TEAM_GAME_VIEW, body="""
SELECT game_pk, team, season, pa, xwoba, k_pct, bb_pct FROM team_game_stats""")

BULLPEN_GAME_STATS_SQL = with_views(PITCHES_SQL, PITCHER_GAME_VIEWS, BULLPEN_GAME_VIEW, body="""
SELECT * FROM bullpen_game_stats""")

ATTRIBUTE_SIDES_SQL = with_views(PITCHES_SQL, body="""
SELECT game_pk, at_bat_number, pitch_number, fielding_team, batting_team FROM sides""")

BATTING_ORDER_SQL = with_views(PITCHES_SQL, body="""
SELECT game_pk, team, batter, first_at_bat,
       CAST(row_number() OVER (PARTITION BY game_pk, team ORDER BY first_at_bat, batter)
            AS INTEGER) AS "order"
FROM (SELECT game_pk, batting_team AS team, batter, min(at_bat_number) AS first_at_bat
      FROM sides GROUP BY 1, 2, 3) f""")

NORMALIZE_PITCHES_SQL = with_views(PITCHES_SQL, body="""
SELECT game_pk, season, at_bat_number, pitch_number, pitcher, release_speed,
       estimated_woba_using_speedangle FROM pitches""")

SCAN_SEASONS_SQL = """
SELECT game_pk, game_year, pitcher, release_speed FROM pitch_feed
WHERE game_year <= (SELECT max(game_year) FROM pitch_feed) - 1"""

INGEST_PITCHES_SQL = f"""
SELECT game_pk, game_year AS season, game_date, game_type, home_team, away_team, inning,
       inning_topbot, at_bat_number, pitch_number, pitcher, batter, pitch_type,
       CASE WHEN isnan(release_speed) THEN NULL ELSE release_speed END AS release_speed,
       description, events,
       CASE WHEN isnan(estimated_woba_using_speedangle) THEN NULL
            ELSE estimated_woba_using_speedangle END AS estimated_woba_using_speedangle
FROM pitch_feed WHERE game_pk IS NOT NULL AND game_year = {LATEST_SEASON}"""

ATTACH_GAME_ORDER_SQL = with_views(GAMES_SQL, PITCHES_SQL, TEAM_GAME_VIEW, body="""
SELECT r.game_pk, r.team, g.game_date, g.game_datetime
FROM team_game_stats r JOIN games g ON g.game_pk = r.game_pk""")

TEAM_FORM_SQL = with_views(GAMES_SQL, PITCHES_SQL, TEAM_GAME_VIEW, TEAM_FORM_VIEW,
                           body="SELECT * FROM team_form")

PITCHER_FORM_SQL = with_views(GAMES_SQL, PITCHES_SQL, PITCHER_GAME_VIEWS, PITCHER_FORM_VIEW, body="""
SELECT game_pk, pitcher, season, is_starter, n_games_10, k_pct_10, swstr_pct_10, avg_velo_10,
       n_games_35, k_pct_35, n_games_75, bb_pct_75, avg_velo_75 FROM pitcher_form""")

BULLPEN_FORM_SQL = with_views(GAMES_SQL, PITCHES_SQL, PITCHER_GAME_VIEWS, BULLPEN_GAME_VIEW,
                              BULLPEN_FORM_VIEW, body="""
SELECT game_pk, team, season, n_games_10, k_pct_10, swstr_pct_10, avg_velo_10, n_games_75,
       k_pct_75 FROM bullpen_form""")

BUILD_ROLLUPS_SQL = with_views(PITCHES_SQL.replace(
    "WHERE game_pk IS NOT NULL", f"WHERE game_pk IS NOT NULL AND game_year = {LATEST_SEASON}"),
    PITCHER_GAME_VIEWS, body=f"""
SELECT game_pk, pitcher, season, team, pitches, batters_faced, avg_velo, xwoba_against, k, bb,
       whiffs, swstr_pct, is_starter FROM pitcher_game_stats WHERE season = {LATEST_SEASON}""")

BUILD_FEATURES_SQL = with_views(GAMES_SQL, PITCHES_SQL, TEAM_GAME_VIEW, TEAM_FORM_VIEW,
                                body=f"SELECT * FROM team_form WHERE season = {LATEST_SEASON}")
