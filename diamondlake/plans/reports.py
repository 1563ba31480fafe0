"""Leaderboard reports over the per-game rollups and the season leaderboard.

Each report is a grouped aggregate followed by a top-k: Spark plans ``orderBy().limit(k)`` as
a per-partition top-k merged once (TakeOrderedAndProject), so no full sort is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import rollups
from diamondlake.operators.normalize import strip_markup
from diamondlake.plans.common import PITCHES_SQL, feed, pitches, with_views
from diamondlake.plans.pitching import PITCHER_GAME_VIEWS

TOP = 5
MIN_STARTER_PITCHES = 1000
PITCH_MIX_TOP = 8


def strikeout_leaders(spark: SparkSession, root: str, top: int = TOP) -> DataFrame:
    """The pitchers with the most strikeouts over all seasons, with their pitches and velocity."""
    stats = rollups.pitcher_game_stats(pitches(spark, root))
    per = stats.groupBy("pitcher").agg(
        F.sum("k").cast("bigint").alias("k"), F.sum("pitches").cast("bigint").alias("pitches"),
        F.round(F.avg("avg_velo"), 1).alias("avg_velo"))
    return per.orderBy(F.desc("k"), F.asc("pitcher")).limit(top)


def hardest_starters(spark: SparkSession, root: str, min_pitches: int = MIN_STARTER_PITCHES,
                     top: int = TOP) -> DataFrame:
    """The hardest-throwing starters among those with more than ``min_pitches`` pitches as starter."""
    stats = rollups.pitcher_game_stats(pitches(spark, root)).where(F.col("is_starter"))
    per = stats.groupBy("pitcher").agg(
        F.sum("pitches").cast("bigint").alias("pitches"),
        F.round(F.avg("avg_velo"), 1).alias("avg_velo"))
    return per.where(F.col("pitches") > min_pitches) \
        .orderBy(F.desc_nulls_last("avg_velo"), F.asc("pitcher")).limit(top)


def pitch_mix(spark: SparkSession, root: str, top: int = PITCH_MIX_TOP) -> DataFrame:
    """The most common pitch types and their mean release speed."""
    per = pitches(spark, root).where(F.col("pitch_type").isNotNull()).groupBy("pitch_type").agg(
        F.count(F.lit(1)).alias("n"), F.round(F.avg("release_speed"), 1).alias("avg_speed"))
    return per.orderBy(F.desc("n"), F.asc("pitch_type")).limit(top)


def top_offenses(spark: SparkSession, root: str, top: int = TOP) -> DataFrame:
    """The team seasons with the highest weighted runs created plus."""
    board = strip_markup(feed(spark, root, "team_batting_board"))
    return board.orderBy(F.desc_nulls_last("wrc_plus"), F.asc("season"), F.asc("teamidfg")) \
        .limit(top).select("season", "teamidfg", "team", "wrc_plus", "woba")


# ---------------------------------------------------------------- SQL restatements

STRIKEOUT_LEADERS_SQL = with_views(PITCHES_SQL, PITCHER_GAME_VIEWS, body="""
SELECT pitcher, CAST(sum(k) AS BIGINT) AS k, CAST(sum(pitches) AS BIGINT) AS pitches,
       round(avg(avg_velo), 1) AS avg_velo
FROM pitcher_game_stats GROUP BY pitcher ORDER BY k DESC, pitcher LIMIT 5""")

HARDEST_STARTERS_SQL = with_views(PITCHES_SQL, PITCHER_GAME_VIEWS, body="""
SELECT pitcher, CAST(sum(pitches) AS BIGINT) AS pitches, round(avg(avg_velo), 1) AS avg_velo
FROM pitcher_game_stats WHERE is_starter GROUP BY pitcher HAVING sum(pitches) > 1000
ORDER BY avg_velo DESC NULLS LAST, pitcher LIMIT 5""")

PITCH_MIX_SQL = with_views(PITCHES_SQL, body="""
SELECT pitch_type, count(*) AS n, round(avg(release_speed), 1) AS avg_speed
FROM pitches WHERE pitch_type IS NOT NULL GROUP BY pitch_type
ORDER BY n DESC, pitch_type LIMIT 8""")

TOP_OFFENSES_SQL = """
SELECT season, teamidfg, regexp_replace(team, '<[^>]*>', '', 'g') AS team, wrc_plus, woba
FROM team_batting_board ORDER BY wrc_plus DESC NULLS LAST, season, teamidfg LIMIT 5"""
