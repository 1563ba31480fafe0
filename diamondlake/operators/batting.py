"""Batting lines per game and their trailing form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.operators.features import attach_game_order
from diamondlake.operators.pregame import totals_before
from diamondlake.operators.trailing import frame_count, frame_ratio, trailing

BATTER_WINDOWS = (30, 50, 100)
BATTER_MEASURES = ("n_games", "obp", "slg", "k_pct")

# Bases gained by each kind of hit, other ways to reach base, and endings that are no at-bat.
HIT_BASES = {"single": 1, "double": 2, "triple": 3, "home_run": 4}
FREE_BASES = ("walk", "hit_by_pitch")
NOT_AT_BATS = ("walk", "hit_by_pitch", "sac_fly", "catcher_interf", "truncated_pa")


def batter_game_stats(pitches: DataFrame) -> DataFrame:
    """One line per game and batter: plate appearances, at-bats, times on base, bases, strikeouts.

    Plate appearances are told apart by their number, so repeated pitches change nothing.
    """
    def ended(*events: str) -> F.Column:
        return F.coalesce(F.max(F.col("events").isin(*events)), F.lit(False)).cast("int")

    turns = pitches.where(F.col("game_pk").isNotNull()) \
        .groupBy("game_pk", "batter", "at_bat_number").agg(
            ended(*HIT_BASES, *FREE_BASES).alias("on_base"), ended("strikeout").alias("k"),
            ended(*NOT_AT_BATS).alias("no_ab"),
            sum(ended(hit) * bases for hit, bases in HIT_BASES.items()).alias("bases"))
    return turns.groupBy("game_pk", "batter").agg(
        F.count("*").alias("pa"), F.sum(1 - F.col("no_ab")).alias("ab"),
        *[F.sum(c).alias(c) for c in ("on_base", "k", "bases")])


def _batting_measures(spec, w):
    return {f"n_games_{w}": frame_count(spec),
            f"obp_{w}": frame_ratio(F.col("on_base"), F.col("pa"), spec),
            f"slg_{w}": frame_ratio(F.col("bases"), F.col("ab"), spec),
            f"k_pct_{w}": frame_ratio(F.col("k"), F.col("pa"), spec)}


def batter_form(lines: DataFrame, games: DataFrame, windows=BATTER_WINDOWS) -> DataFrame:
    """Form of each batter over the previous games, without the current one. Runs in blocks, as
    one batter id may cover a large share of all lines."""
    out = trailing(attach_game_order(lines, games), ["batter"], windows, _batting_measures,
                   strategy="blocked")
    return out.select("game_pk", "batter", *[f"{m}_{w}" for w in windows for m in BATTER_MEASURES])


def lineup_player_form(lineups: DataFrame, lines: DataFrame, games: DataFrame,
                       windows=BATTER_WINDOWS) -> DataFrame:
    """Form of each named batter of a known game over the batter's games before it.

    Lineup rows ask for it without entering the history, so players of upcoming games have it too.
    ``n_games`` is 0 for a batter without an earlier game.
    """
    slot = ["game_pk", "side", "batting_order"]
    asked = attach_game_order(
        lineups.where(~F.col("is_probable_pitcher") & F.col("player_id").isNotNull())
        .select(*slot, "team_id", F.col("player_id").alias("batter")), games)
    history = attach_game_order(lines, games)
    out = asked.select(*slot, "team_id", "batter")
    for w in windows:
        totals = totals_before(asked, history, "batter",
                               {c: c for c in ("pa", "ab", "on_base", "bases", "k")}, w, ids=slot)
        out = out.join(totals.select(
            *slot, *([F.col("n_games")] if w == max(windows) else []),
            F.try_divide("on_base", "pa").alias(f"obp_{w}"),
            F.try_divide("bases", "ab").alias(f"slg_{w}"),
            F.try_divide("k", "pa").alias(f"k_pct_{w}")), slot, "left")
    return out


def lineup_form(players: DataFrame, windows=BATTER_WINDOWS) -> DataFrame:
    """Plain means over the players of each side's lineup, leaving out those without a value."""
    return players.groupBy("game_pk", "side").agg(
        F.first("team_id").alias("team_id"), F.count("*").cast("int").alias("n_players"),
        F.count_if(F.col("n_games") == 0).cast("int").alias("n_new"),
        *[F.avg(f"{m}_{w}").alias(f"{m}_{w}") for w in windows for m in BATTER_MEASURES[1:]])
