"""Each lineup batter's earlier record against the opposing pitcher and pitchers of that hand.

A batter's at-bats are summed per game and hand, and per game and pitcher. Running totals over these
lines answer every lineup slot at its own point in time, so no slot is joined to earlier at-bats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.operators.features import attach_game_order
from diamondlake.operators.pregame import latest_before, totals_before

ON_BASE_EVENTS = ("single", "double", "triple", "home_run", "walk", "hit_by_pitch")
SLOT = ("game_pk", "side", "batting_order")


def at_bat_lines(pitches: DataFrame, against: str) -> DataFrame:
    """Per game, batter and value of ``against``: at-bats, and those on base or struck out.

    At-bats are told apart by number, so repeated rows change nothing. Pitches are first brought down
    to one row an at-bat, as several distinct counts at once would copy each pitch for every count.
    """
    per_at_bat = pitches.where(F.col("game_pk").isNotNull()) \
        .groupBy("game_pk", "batter", against, "at_bat_number").agg(
            F.max(F.col("events").isin(*ON_BASE_EVENTS)).alias("on_base"),
            F.max(F.col("events") == "strikeout").alias("k"))

    def at_bats(condition: Column) -> Column:
        return F.count(F.when(condition, F.col("at_bat_number")))

    return per_at_bat.groupBy("game_pk", F.struct("batter", against).alias("pair")).agg(
        at_bats(F.lit(True)).alias("pa"), at_bats(F.col("on_base")).alias("on_base"),
        at_bats(F.col("k")).alias("k"))


def pitching_hands(pitches: DataFrame) -> DataFrame:
    """The hand of each pitcher's last pitch of a game; of rows for one pitch, the smaller text.

    Only the last pitch of an at-bat can be it, and finding that needs no sorting of the pitches.
    """
    last_pitches = pitches.where(F.col("game_pk").isNotNull()) \
        .groupBy("game_pk", "pitcher", "at_bat_number", "p_throws") \
        .agg(F.max("pitch_number").alias("pitch_number"))
    per_pitch = last_pitches \
        .groupBy("game_pk", "pitcher", F.struct("at_bat_number", "pitch_number").alias("pitch")) \
        .agg(F.min("p_throws").alias("p_throws"))
    return per_pitch.groupBy("game_pk", "pitcher") \
        .agg(F.max_by("p_throws", "pitch").alias("p_throws"))


def lineup_slots(lineups: DataFrame, games: DataFrame) -> DataFrame:
    """Batters of known games with their place in the order and the other side's pitcher."""
    probable = F.col("is_probable_pitcher")
    other = F.when(F.col("side") == "home", "away").otherwise("home")
    pitchers = lineups.where(probable).select("game_pk", other.alias("side"),
                                              F.col("player_id").alias("pitcher"))
    return attach_game_order(
        lineups.where(~probable).select(*SLOT, F.col("player_id").alias("batter"))
        .join(pitchers, ["game_pk", "side"], "left"), games)


def lineup_matchups(slots: DataFrame, pitches: DataFrame, games: DataFrame) -> DataFrame:
    """``slots`` with the pitcher's hand and the batter's record before the game.

    ``slots`` is read several times and best stored or kept in memory.
    """
    starters = slots.select("game_pk", "game_date", "game_datetime", "side", "pitcher").distinct()
    hands = latest_before(starters, attach_game_order(pitching_hands(pitches), games), "pitcher",
                          "p_throws").withColumnRenamed("p_throws", "hand")
    slots = slots.join(hands, ["game_pk", "side"], "left")

    def record(against: str, column: str) -> DataFrame:
        pair = F.when(F.col("batter").isNotNull() & F.col(column).isNotNull(),
                      F.struct("batter", F.col(column).alias(against)))
        return totals_before(slots.withColumn("pair", pair),
                             attach_game_order(at_bat_lines(pitches, against), games), "pair",
                             {"pa": "pa", "on_base": "on_base", "k": "k"}, ids=SLOT)

    by_hand = record("p_throws", "hand").select(
        *SLOT, F.col("pa").alias("pa_hand"), F.try_divide("on_base", "pa").alias("on_base_hand"),
        F.try_divide("k", "pa").alias("k_hand"))
    by_pitcher = record("pitcher", "pitcher").select(*SLOT, F.col("pa").alias("pa_pitcher"))
    return slots.join(by_hand, list(SLOT), "left").join(by_pitcher, list(SLOT), "left") \
        .fillna(0, ["pa_hand", "pa_pitcher"]) \
        .select(*SLOT, "batter", "pitcher", "hand", "pa_hand", "on_base_hand", "k_hand", "pa_pitcher")
