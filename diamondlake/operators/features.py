"""Trailing form features that never see the game they describe.

Rollup rows are placed in game order (date, start time with NULL last, game key) by an inner
join to the games table; rollup rows without a game drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.operators.trailing import (frame_count, frame_ratio, last_played_totals,
                                           trailing)

TEAM_WINDOWS = (30, 162)
PITCHER_WINDOWS = (10, 35, 75)
BULLPEN_WINDOWS = (10, 35, 75)

TEAM_MEASURES = ("n_games", "k_pct", "bb_pct", "xwoba")
PITCHING_MEASURES = ("n_games", "k_pct", "bb_pct", "swstr_pct", "avg_velo")


def attach_game_order(rollup: DataFrame, games: DataFrame) -> DataFrame:
    """Each rollup row with its game's date and start time; rows without a game vanish."""
    order = games.select("game_pk", "game_date", "game_datetime")
    return rollup.join(order, on="game_pk", how="inner")


def _team_measures(spec, w):
    pa = F.col("pa")
    xw_weighted = F.when(F.col("xwoba").isNotNull(), F.col("xwoba") * pa)
    return {
        f"n_games_{w}": frame_count(spec),
        f"k_pct_{w}": frame_ratio(F.col("k_pct") * pa, pa, spec),
        f"bb_pct_{w}": frame_ratio(F.col("bb_pct") * pa, pa, spec),
        # NULL xwOBA games add nothing above the line but still add their PA below it.
        f"xwoba_{w}": frame_ratio(xw_weighted, pa, spec),
    }


def _pitching_measures(spec, w):
    return {
        f"n_games_{w}": frame_count(spec),
        f"k_pct_{w}": frame_ratio(F.col("k"), F.col("batters_faced"), spec),
        f"bb_pct_{w}": frame_ratio(F.col("bb"), F.col("batters_faced"), spec),
        f"swstr_pct_{w}": frame_ratio(F.col("whiffs"), F.col("pitches"), spec),
        # A plain mean of the game velocities, not weighted by pitches.
        f"avg_velo_{w}": F.avg("avg_velo").over(spec),
    }


def feature_columns(measures, windows) -> list[str]:
    return [f"{m}_{w}" for w in windows for m in measures]


def team_form(team_games: DataFrame, games: DataFrame, windows=TEAM_WINDOWS) -> DataFrame:
    """Trailing batting form per team: PA-weighted strikeout, walk and xwOBA rates."""
    rows = attach_game_order(team_games, games)
    out = trailing(rows, ["team"], windows, _team_measures, strategy="plain")
    return out.select("game_pk", "team", "season", "game_date",
                      *feature_columns(TEAM_MEASURES, windows))


def pitcher_form(pitcher_games: DataFrame, games: DataFrame, windows=PITCHER_WINDOWS,
                 block_size: int = 1024) -> DataFrame:
    """Trailing form per pitcher, starts and relief together; is_starter passes through.

    Uses the blocked strategy: a placeholder pitcher id can cover a large share of all rows.
    """
    rows = attach_game_order(pitcher_games, games)
    out = trailing(rows, ["pitcher"], windows, _pitching_measures, strategy="blocked",
                   block_size=block_size)
    return out.select("game_pk", "pitcher", "season", "is_starter",
                      *feature_columns(PITCHING_MEASURES, windows))


def bullpen_form(bullpen_games: DataFrame, games: DataFrame, windows=BULLPEN_WINDOWS) -> DataFrame:
    """Trailing bullpen form per team over games in which relievers pitched."""
    rows = attach_game_order(bullpen_games, games)
    out = trailing(rows, ["team"], windows, _pitching_measures, strategy="plain")
    return out.select("game_pk", "team", "season", *feature_columns(PITCHING_MEASURES, windows))


RECORD_GAMES = 10


def team_game_sides(games: DataFrame) -> DataFrame:
    """One row per game and side: the team, its runs and the opponent's (NULL until played)."""
    sides = F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                 F.col("home_score").alias("runs_for"), F.col("away_score").alias("runs_against")),
        F.struct(F.lit("away").alias("side"), F.col("away_team_id").alias("team_id"),
                 F.col("away_score").alias("runs_for"), F.col("home_score").alias("runs_against"))))
    return games.select("game_pk", "season", "game_date", "game_datetime", sides) \
        .where(F.col("team_id").isNotNull())


def rest_and_record(games: DataFrame, last: int = RECORD_GAMES) -> DataFrame:
    """Per game and side: days since the team's previous played game, and its games, wins and
    run differential over its last ``last`` played games before this one.

    Only played games (both scores present) count, so a postponed or upcoming game neither
    rests a team nor enters its record, but still gets the features going into it.
    """
    sides = team_game_sides(games)
    played = F.col("runs_for").isNotNull() & F.col("runs_against").isNotNull()
    order = [F.col("game_date").asc_nulls_last(), F.col("game_datetime").asc_nulls_last(),
             F.col("game_pk").asc(), F.col("side").asc()]
    out = last_played_totals(
        sides, ["team_id"], order, played,
        {"wins": (F.col("runs_for") > F.col("runs_against")).cast("int"),
         "run_diff": F.col("runs_for") - F.col("runs_against")},
        last, extra={"_prev_day": F.max(F.when(played, F.col("game_date")))})
    return out.select(
        "game_pk", "team_id", "side", "season", "game_date",
        F.date_diff(F.col("game_date"), F.col("_prev_day")).alias("rest_days"),
        F.col("_games").cast("int").alias(f"games_{last}"),
        F.col("wins").cast("int").alias(f"wins_{last}"),
        F.col("run_diff").cast("int").alias(f"run_diff_{last}"))


PARK_GAMES = 162


def park_factor(games: DataFrame, venue_parks: DataFrame, team_codes: DataFrame,
                last: int = PARK_GAMES) -> DataFrame:
    """Per game at a known park: runs per game over the park's last ``last`` played games
    before it, the home league's runs per game over all its played games on earlier dates,
    and their ratio (above 1 favours hitters).

    Renamed venues share a park_id, so a park's history spans its names. The league baseline
    comes from per-(league, date) totals with running sums over dates, so it never sorts games.
    Games on a NULL date sort after every dated game of their park and league.
    """
    parks = venue_parks.select("venue", "park_id")
    league = team_codes.groupBy("team_id").agg(F.min("league_id").alias("league_id"))
    played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    in_league = games.join(league.withColumnRenamed("team_id", "home_team_id"), "home_team_id",
                           "left").withColumn("_runs", F.col("home_score") + F.col("away_score"))
    rows = in_league.join(parks, "venue")
    order = [F.col("game_date").asc_nulls_last(), F.col("game_datetime").asc_nulls_last(),
             F.col("game_pk").asc()]
    at_park = last_played_totals(rows, ["park_id"], order, played, {"runs": F.col("_runs")}, last)
    # The baseline counts games at unknown venues too. Every game date of a league is a row (unplayed games add zero), so the running totals
    # over earlier dates serve each game by an equi-join.
    per_day = in_league.groupBy("league_id", "game_date").agg(
        F.sum(F.when(played, F.col("_runs"))).alias("_day_runs"),
        F.count(F.when(played, F.lit(1))).alias("_day_games"))
    earlier = Window.partitionBy("league_id").orderBy(F.col("game_date").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    dates = per_day.select("league_id", "game_date",
                           F.sum("_day_runs").over(earlier).alias("_lg_runs"),
                           F.sum("_day_games").over(earlier).alias("_lg_games"))
    # NULL-safe keys: a team missing from the codes or a game without a date still finds its row.
    out = at_park.join(dates, at_park["league_id"].eqNullSafe(dates["league_id"])
                       & at_park["game_date"].eqNullSafe(dates["game_date"]), "left") \
        .drop(dates["league_id"]).drop(dates["game_date"])
    park_rpg = F.try_divide(F.col("runs").cast("double"), F.col("_games").cast("double"))
    league_rpg = F.try_divide(F.col("_lg_runs").cast("double"), F.col("_lg_games").cast("double"))
    return out.select(
        "game_pk", "park_id", "season", "game_date",
        F.col("_games").cast("int").alias(f"park_games_{last}"),
        park_rpg.alias(f"park_rpg_{last}"), league_rpg.alias("league_rpg"),
        F.try_divide(park_rpg, league_rpg).alias("park_factor"))
