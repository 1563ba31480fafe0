"""Audit of the landed feeds: what each season lacks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators.normalize import normalize_standings
from diamondlake.plans.common import GAMES_SQL, feed, games, with_views
from diamondlake.plans.identity import STANDINGS_SQL

FINDINGS = ["decided", "no_pitches", "no_lineup", "orphan_games", "pitches_without_key",
            "record_gaps"]


def record_gaps(standings: DataFrame, decided: DataFrame) -> DataFrame:
    """Teams of a season whose standing differs from their decided regular-season games."""
    won = F.col("home_win") == 1
    results = decided.where("game_type = 'R'").select("season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), won.alias("won")),
        F.struct(F.col("away_team_id").alias("team_id"), (~won).alias("won"))))) \
        .groupBy("season", "team_id").agg(F.count_if("won").alias("wins"),
                                          F.count_if(~F.col("won")).alias("losses"))
    agrees = F.col("w").eqNullSafe(F.coalesce("wins", F.lit(0))) \
        & F.col("l").eqNullSafe(F.coalesce("losses", F.lit(0)))
    return standings.where("team_id is not null").join(results, ["season", "team_id"], "left") \
        .where(~agrees).select("season", "team_id").distinct()


def season_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per season: decided games, those without pitches or lineups, pitches without a game or a
    key, and teams whose standing disagrees with their results. Pitches are read once."""
    all_games = games(spark, root).select("game_pk", "season", "game_type", "home_win",
                                          "home_team_id", "away_team_id")
    decided = all_games.where("home_win is not null")
    standings = normalize_standings(feed(spark, root, "standings_raw"))
    per_game = feed(spark, root, "pitch_feed").groupBy("game_pk", "game_year") \
        .agg(F.count("*").alias("pitches"))
    matched = all_games.withColumn("known", F.lit(True)).join(per_game, "game_pk", "full")
    unmatched = matched.select(
        F.coalesce("game_year", "season").alias("season"),
        F.when(F.col("pitches").isNull() & F.col("home_win").isNotNull(), 1).alias("no_pitches"),
        F.when(F.col("known").isNull() & F.col("game_pk").isNotNull(), 1).alias("orphan_games"),
        F.when(F.col("game_pk").isNull(), F.col("pitches")).alias("pitches_without_key"))
    no_lineup = decided.where("game_type = 'R'") \
        .join(feed(spark, root, "lineup_cards").select("game_pk"), "game_pk", "left_anti")
    parts = [all_games.select("season", F.col("home_win").isNotNull().cast("int").alias("decided")),
             unmatched, no_lineup.select("season", F.lit(1).alias("no_lineup")),
             feed(spark, root, "standings_raw").select("season"),
             record_gaps(standings, decided).select("season", F.lit(1).alias("record_gaps"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.where("season is not null").groupBy("season").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in FINDINGS])


# ---------------------------------------------------------------- SQL restatement

SEASON_COMPLETENESS_SQL = with_views(GAMES_SQL, STANDINGS_SQL, """
decided AS (SELECT * FROM games WHERE home_win IS NOT NULL),
found AS (SELECT season FROM games UNION SELECT game_year FROM pitch_feed
          UNION SELECT season FROM standings_raw)""", body="""
SELECT season,
  (SELECT count(*) FROM decided d WHERE d.season = s.season) AS decided,
  (SELECT count(*) FROM decided d WHERE d.season = s.season AND d.game_pk NOT IN
     (SELECT game_pk FROM pitch_feed WHERE game_pk IS NOT NULL)) AS no_pitches,
  (SELECT count(*) FROM decided d WHERE d.season = s.season AND game_type = 'R'
     AND d.game_pk NOT IN (SELECT game_pk FROM lineup_cards)) AS no_lineup,
  (SELECT count(DISTINCT game_pk) FROM pitch_feed p WHERE p.game_year = s.season
     AND game_pk NOT IN (SELECT game_pk FROM games)) AS orphan_games,
  (SELECT count(*) FROM pitch_feed p WHERE p.game_year = s.season AND game_pk IS NULL)
    AS pitches_without_key,
  (SELECT count(DISTINCT team_id) FROM standings t WHERE t.season = s.season AND (
     w IS DISTINCT FROM (SELECT count(*) FROM decided d WHERE d.season = t.season
       AND game_type = 'R' AND (home_team_id = t.team_id AND home_win = 1
                                OR away_team_id = t.team_id AND home_win = 0))
     OR l IS DISTINCT FROM (SELECT count(*) FROM decided d WHERE d.season = t.season
       AND game_type = 'R' AND (home_team_id = t.team_id AND home_win = 0
                                OR away_team_id = t.team_id AND home_win = 1)))) AS record_gaps
FROM found s WHERE season IS NOT NULL""")
