"""What changed between two deliveries of pitches, by one fingerprint per game.

A fingerprint is the number of a game's rows and the sum of their hashes, so it does not depend on
the order of rows, and repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def team_fingerprints(pitches: DataFrame) -> DataFrame:
    """``pitches`` and ``digest`` of every game and pair of teams that its rows name.

    Mostly one row a game, so that fingerprints and team abbreviations take one pass over the pitches.
    """
    row = F.xxhash64(*sorted(pitches.columns)).cast("decimal(20,0)")
    return pitches.where(F.col("game_pk").isNotNull()).groupBy("game_pk", "home_team", "away_team") \
        .agg(F.count(F.lit(1)).alias("pitches"), F.sum(row).alias("digest"))


def game_fingerprints(by_teams: DataFrame) -> DataFrame:
    """``game_pk``, ``pitches`` (its rows) and ``digest`` of every game; NaN equals NaN."""
    return by_teams.groupBy("game_pk").agg(
        F.sum("pitches").alias("pitches"), F.sum("digest").cast("decimal(30,0)").alias("digest"))


def changed_games(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Games whose fingerprints differ: ``added``, ``removed`` or ``changed``, with their rows now."""
    before = stored.select("game_pk", F.struct("pitches", "digest").alias("before"))
    now = delivered.select("game_pk", F.struct("pitches", "digest").alias("now"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed") \
        .otherwise("changed")
    return before.join(now, "game_pk", "full").where(~F.col("before").eqNullSafe(F.col("now"))) \
        .select("game_pk", change.alias("change"),
                F.coalesce("now.pitches", F.lit(0)).alias("pitches"))
