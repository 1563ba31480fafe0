"""Per-game rollups of pitches: pitcher lines, batting-team lines, bullpen lines, batting order.

All three rollups come from one partial aggregation of the pitch table at the grain
(game, pitcher, fielding side). That aggregation is the only shuffle that touches pitch rows,
and it is combined map-side, so it moves at most one row per group and task. Everything after
it works on the much smaller summary, re-clustered once by game so the starter flag, the
pitcher line, the team line and the bullpen line need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.functions.columns import safe_ratio

# Outcome values that count, exactly as the feed spells them.
STRIKEOUT_EVENTS = ("strikeout",)
WALK_EVENTS = ("walk",)
WHIFF_DESCRIPTIONS = ("swinging_strike",)

PITCHER_GAME_COLUMNS = ["game_pk", "pitcher", "season", "team", "pitches", "batters_faced",
                        "avg_velo", "xwoba_against", "k", "bb", "whiffs", "swstr_pct",
                        "is_starter"]
TEAM_GAME_COLUMNS = ["game_pk", "team", "season", "pa", "xwoba", "k_pct", "bb_pct"]
BULLPEN_GAME_COLUMNS = ["game_pk", "team", "season", "pitches", "batters_faced", "k", "bb",
                        "whiffs", "n_pitchers", "avg_velo", "swstr_pct"]


def attribute_sides(pitches: DataFrame) -> DataFrame:
    """Tag each pitch with its fielding and batting team: in a Top half the home side fields."""
    top = F.col("inning_topbot") == "Top"
    return pitches.withColumns({
        "fielding_team": F.when(top, F.col("home_team")).otherwise(F.col("away_team")),
        "batting_team": F.when(top, F.col("away_team")).otherwise(F.col("home_team")),
    })


def _season_col(pitches: DataFrame) -> str:
    return "season" if "season" in pitches.columns else "game_year"


def pitch_side_summary(pitches: DataFrame, strikeout_events=STRIKEOUT_EVENTS,
                       walk_events=WALK_EVENTS, whiff_descriptions=WHIFF_DESCRIPTIONS) -> DataFrame:
    """One row per (game, pitcher, fielding team, batting team) with additive partial measures.

    The at-bat numbers are kept as a set (bounded by a game's at-bats) so that distinct counts
    stay exact when the summary is rolled up to pitchers or batting teams.
    """
    sides = attribute_sides(pitches)
    season = _season_col(pitches)
    ev, desc = F.col("events"), F.col("description")
    summary = sides.groupBy("game_pk", "pitcher", "fielding_team", "batting_team").agg(
        F.min(season).alias("season"),
        F.count(F.lit(1)).alias("pitches"),
        F.collect_set("at_bat_number").alias("at_bats"),
        F.sum("release_speed").alias("velo_sum"),
        F.count("release_speed").alias("velo_n"),
        F.sum("estimated_woba_using_speedangle").alias("xw_sum"),
        F.count("estimated_woba_using_speedangle").alias("xw_n"),
        F.count_if(ev.isin(*strikeout_events)).alias("k"),
        F.count_if(ev.isin(*walk_events)).alias("bb"),
        F.count_if(desc.isin(*whiff_descriptions)).alias("whiffs"),
        F.min(F.struct("at_bat_number", "pitch_number")).alias("first"),
    )
    # Re-cluster the small summary by game once; every later step groups within a game.
    return summary.repartition("game_pk")


def _distinct_count(sets: str) -> F.Column:
    return F.size(F.array_distinct(F.flatten(F.collect_list(sets))))


def pitcher_game_stats(pitches: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per game and pitcher: workload, velocity, xwOBA against, strikeouts, walks, whiffs.

    ``team`` is the fielding side of the pitcher's first pitch by (at-bat, pitch number), and
    ``is_starter`` marks the pitcher of the first pitch of each fielding side (ties broken by
    pitcher id).
    """
    s = summary if summary is not None else pitch_side_summary(pitches)
    first_of_side = Window.partitionBy("game_pk", "fielding_team").orderBy(
        F.col("first.at_bat_number").asc_nulls_last(), F.col("first.pitch_number").asc_nulls_last(),
        F.col("pitcher").asc_nulls_last())
    flagged = s.withColumn("is_first", F.row_number().over(first_of_side) == 1)
    pitches_n = F.sum("pitches")
    whiffs = F.sum("whiffs")
    out = flagged.groupBy("game_pk", "pitcher").agg(
        F.min("season").alias("season"),
        F.min(F.struct(F.col("first.at_bat_number"), F.col("first.pitch_number"),
                       F.col("fielding_team"))).getField("fielding_team").alias("team"),
        pitches_n.cast("int").alias("pitches"),
        _distinct_count("at_bats").cast("int").alias("batters_faced"),
        safe_ratio(F.sum("velo_sum"), F.sum("velo_n")).alias("avg_velo"),
        safe_ratio(F.sum("xw_sum"), F.sum("xw_n")).alias("xwoba_against"),
        F.sum("k").cast("int").alias("k"),
        F.sum("bb").cast("int").alias("bb"),
        whiffs.cast("int").alias("whiffs"),
        safe_ratio(whiffs, pitches_n).alias("swstr_pct"),
        F.max("is_first").alias("is_starter"),
    )
    return out.select(*PITCHER_GAME_COLUMNS)


def flag_starters(pitcher_stats: DataFrame) -> DataFrame:
    return pitcher_stats.select("game_pk", "pitcher", "is_starter")


def team_game_stats(pitches: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per game and batting team: plate appearances, mean xwOBA, strikeout and walk rates."""
    s = summary if summary is not None else pitch_side_summary(pitches)
    agg = s.groupBy("game_pk", F.col("batting_team").alias("team")).agg(
        F.min("season").alias("season"),
        _distinct_count("at_bats").cast("int").alias("pa"),
        safe_ratio(F.sum("xw_sum"), F.sum("xw_n")).alias("xwoba"),
        F.sum("k").alias("_k"),
        F.sum("bb").alias("_bb"),
    )
    return agg.select(
        "game_pk", "team", "season", "pa", "xwoba",
        F.coalesce(safe_ratio(F.col("_k"), F.col("pa")), F.lit(0.0)).alias("k_pct"),
        F.coalesce(safe_ratio(F.col("_bb"), F.col("pa")), F.lit(0.0)).alias("bb_pct"),
    )


def bullpen_game_stats(pitcher_stats: DataFrame) -> DataFrame:
    """Relievers' combined line per game and fielding team; a game without relievers has no row.

    Velocity is pitch-weighted, and a reliever without a measured velocity still adds his
    pitches to the weight.
    """
    relief = pitcher_stats.where(~F.col("is_starter"))
    pitches_n = F.sum("pitches")
    whiffs = F.sum("whiffs")
    out = relief.groupBy("game_pk", "team").agg(
        F.min("season").alias("season"),
        pitches_n.cast("int").alias("pitches"),
        F.sum("batters_faced").cast("int").alias("batters_faced"),
        F.sum("k").cast("int").alias("k"),
        F.sum("bb").cast("int").alias("bb"),
        whiffs.cast("int").alias("whiffs"),
        F.count_distinct("pitcher").cast("int").alias("n_pitchers"),
        safe_ratio(F.coalesce(F.sum(F.col("avg_velo") * F.col("pitches")), F.lit(0.0)),
                   pitches_n).alias("avg_velo"),
        safe_ratio(whiffs, pitches_n).alias("swstr_pct"),
    )
    return out.select(*BULLPEN_GAME_COLUMNS)


def batting_order(pitches: DataFrame) -> DataFrame:
    """Batters ranked by first at-bat within each game and batting team, not capped at nine."""
    sides = attribute_sides(pitches)
    firsts = sides.groupBy("game_pk", F.col("batting_team").alias("team"), "batter").agg(
        F.min("at_bat_number").alias("first_at_bat"))
    w = Window.partitionBy("game_pk", "team").orderBy(F.col("first_at_bat").asc_nulls_last(),
                                                       F.col("batter").asc_nulls_last())
    return firsts.select("game_pk", "team", "batter", "first_at_bat",
                         F.row_number().over(w).cast("int").alias("order"))
