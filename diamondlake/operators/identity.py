"""Identity resolution across sources: players by name, teams by abbreviation, venues by park.

Lookups keep every input row and give NULL when no unique answer exists; drift in a curated
dimension raises an error naming the offenders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.columns import casefold, strip_markup_tags, strip_whitespace


class DimensionDrift(ValueError):
    """A curated dimension no longer covers the data it describes."""


# ---------------------------------------------------------------- players

def name_resolution(players: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two lookup tables built from cleaned register rows (one row per id).

    ``by_name``: per folded (first, last) name, the number of candidate ids and one of them.
    ``by_season``: per folded name and season, the number of candidates whose inclusive career
    years hold that season and one of them. Both are partial aggregations, so a name shared by
    many players is never gathered into one list.
    """
    cands = players.select(casefold("name_first").alias("_first"), casefold("name_last").alias("_last"),
                           "key_mlbam", "mlb_played_first", "mlb_played_last")
    by_name = cands.groupBy("_first", "_last").agg(
        F.count(F.lit(1)).alias("_n"), F.max("key_mlbam").alias("_any_id"))
    active = cands.where(F.col("mlb_played_first") <= F.col("mlb_played_last")).select(
        "_first", "_last", "key_mlbam",
        F.explode(F.sequence("mlb_played_first", "mlb_played_last")).alias("_season"))
    by_season = active.groupBy("_first", "_last", "_season").agg(
        F.count(F.lit(1)).alias("_n_active"), F.max("key_mlbam").alias("_active_id"))
    return by_name, by_season


def resolve_names(df: DataFrame, first: str, last: str, season: str, out: str,
                  players: DataFrame) -> DataFrame:
    """Add ``out``: the unique register id for (first, last) in ``season``, else NULL.

    Names match under case folding (accents kept). One candidate wins outright, even a
    retired one; several are narrowed to careers holding the season; an id only if exactly
    one remains.
    """
    by_name, by_season = name_resolution(players)
    keyed = df.withColumns({"_first": casefold(first), "_last": casefold(last),
                            "_season": F.col(season)})
    joined = keyed.join(by_name, on=["_first", "_last"], how="left") \
        .join(by_season, on=["_first", "_last", "_season"], how="left")
    resolved = F.when(F.col("_n") == 1, F.col("_any_id")) \
        .when(F.col("_n_active") == 1, F.col("_active_id"))
    return joined.withColumn(out, resolved) \
        .drop("_first", "_last", "_season", "_n", "_any_id", "_n_active", "_active_id")


def resolve_full_names(df: DataFrame, name_col: str, season: str, out: str,
                       players: DataFrame) -> DataFrame:
    """Resolve a 'First Last' text column to register ids (multi-word surnames kept whole)."""
    tmp = df.withColumn("__name", strip_whitespace(name_col))
    has_space = F.instr(F.col("__name"), " ") > 0
    tmp = tmp.withColumns({
        "__f": F.when(has_space, F.substring_index(F.col("__name"), " ", 1)),
        "__l": F.when(has_space, F.expr("substr(__name, instr(__name, ' ') + 1)")),
    })
    return resolve_names(tmp, "__f", "__l", season, out, players).drop("__name", "__f", "__l")


def resolve_probables(games: DataFrame, players: DataFrame) -> DataFrame:
    """Both probable-pitcher names of each game resolved to register ids for its season."""
    out = resolve_full_names(games, "home_probable_pitcher", "season", "home_probable_pitcher_id",
                             players)
    return resolve_full_names(out, "away_probable_pitcher", "season", "away_probable_pitcher_id",
                              players)


# ---------------------------------------------------------------- teams

def effective_abbr(team_codes: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """As-of lookup: the leaderboard abbreviation in force for each (team_id, season).

    The override with the largest starting season at or before the season wins, else the base
    row (NULL starting season). Unknown teams get NULL.
    """
    codes = team_codes.select("team_id", "board_abbr", "board_from_season")
    base = codes.where(F.col("board_from_season").isNull()).groupBy("team_id") \
        .agg(F.min("board_abbr").alias("_base"))
    over = codes.where(F.col("board_from_season").isNotNull()) \
        .withColumnRenamed("team_id", "_tid")
    ts = team_seasons.select("team_id", "season").distinct()
    cond = (ts["team_id"] == over["_tid"]) & (over["board_from_season"] <= ts["season"])
    asof = ts.join(over, cond, "left").groupBy("team_id", "season").agg(
        F.max(F.struct("board_from_season", "board_abbr")).getField("board_abbr").alias("_over"))
    return asof.join(base, "team_id", "left").select(
        "team_id", "season", F.coalesce("_over", "_base").alias("board_abbr"))


def seasons_for_teams(team_codes: DataFrame, first: int, last: int) -> DataFrame:
    return team_codes.select("team_id").distinct().select(
        "team_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("season"))


def stack_home_away(games: DataFrame, pitch_feed: DataFrame) -> DataFrame:
    """One vote per regular-season game and side linking a team id to a pitch-feed abbreviation.

    Distinct (game, home, away) triples of the feed are joined to the games first, so a vote
    is per game rather than per pitch; both sides come out of one scan via inline.
    """
    pairs = pitch_feed.where(F.col("game_pk").isNotNull()) \
        .select("game_pk", "home_team", "away_team").distinct()
    reg = games.where(F.col("game_type") == "R").select("game_pk", "season", "home_team_id",
                                                         "away_team_id")
    joined = reg.join(pairs, "game_pk", "inner")
    return joined.select("game_pk", "season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("abbr")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("abbr")))))


def modal_team_abbr(votes: DataFrame) -> DataFrame:
    """Most frequent voted abbreviation per (season, team_id); ties go to the lowest string."""
    counts = votes.groupBy("season", "team_id", "abbr").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("season", "team_id").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("abbr"))).getField("abbr").alias("abbr"))
    return best


def standings_teams(standings_flat: DataFrame) -> DataFrame:
    return standings_flat.select("season", "team_id", "team_name").distinct()


def crosswalk_drift(standings_flat: DataFrame, team_codes: DataFrame, board: DataFrame) -> DataFrame:
    """Expected leaderboard abbreviations absent from the loaded leaderboard seasons.

    Semi join keeps seasons the leaderboard has; anti join finds expected abbreviations that
    no (markup-stripped) leaderboard team carries in that season.
    """
    team_seasons = standings_flat.select("season", "team_id").distinct()
    expected = effective_abbr(team_codes, team_seasons)
    loaded = board.select("season", strip_markup_tags("team").alias("board_abbr")).distinct()
    seasons = loaded.select("season").distinct()
    in_loaded = expected.join(seasons, "season", "left_semi")
    return in_loaded.join(loaded, ["season", "board_abbr"], "left_anti") \
        .select("season", "team_id", "board_abbr")


def team_crosswalk(standings_flat: DataFrame, games: DataFrame, pitch_feed: DataFrame,
                   team_codes: DataFrame) -> DataFrame:
    """Per season and team id: name, modal pitch-feed abbreviation, leaderboard abbreviation."""
    teams = standings_teams(standings_flat)
    modal = modal_team_abbr(stack_home_away(games, pitch_feed)) \
        .withColumnRenamed("abbr", "statcast_abbr")
    eff = effective_abbr(team_codes, teams.select("team_id", "season")) \
        .withColumnRenamed("board_abbr", "fangraphs_abbr")
    return teams.join(modal, ["season", "team_id"], "left") \
        .join(eff, ["team_id", "season"], "left") \
        .select("season", "team_id", "team_name", "statcast_abbr", "fangraphs_abbr")


NAMED_OFFENDERS = 50


def fail_on(offenders: DataFrame, what: str) -> None:
    """Fail if there are any offenders, with their number and the first of them."""
    first = offenders.orderBy(*offenders.columns).take(NAMED_OFFENDERS)
    if first:
        named = "; ".join(" ".join(f"{k} {v}" for k, v in r.asDict().items()) for r in first)
        raise DimensionDrift(f"{what} ({offenders.count()} in all): {named}")


def check_crosswalk(crosswalk: DataFrame, drift: DataFrame) -> None:
    """Fail, naming the offenders, on unknown teams or leaderboard drift."""
    unknown = crosswalk.where(F.col("fangraphs_abbr").isNull()).select("team_id").distinct()
    fail_on(unknown, "teams without a leaderboard abbreviation")
    fail_on(drift.select("season", "team_id", "board_abbr"), "leaderboard drift")


# ---------------------------------------------------------------- venues

def regular_season_venues(games: DataFrame) -> DataFrame:
    return games.where((F.col("game_type") == "R") & F.col("venue").isNotNull()) \
        .select("venue").distinct()


def unmapped_venues(games: DataFrame, venue_parks: DataFrame) -> DataFrame:
    """Regular-season venue names without a park mapping (exact text)."""
    return regular_season_venues(games).join(venue_parks.select("venue"), "venue", "left_anti")


PARK_COLUMNS = ["venue", "park_id", "park_name", "lat", "lon", "elevation_ft", "roof", "lf_ft",
                "cf_ft", "rf_ft"]


def park_reference(games: DataFrame, venue_parks: DataFrame) -> DataFrame:
    """Every regular-season venue with its park and park facts; fails on unmapped venues."""
    fail_on(unmapped_venues(games, venue_parks), "venues without a park")
    return regular_season_venues(games).join(venue_parks, "venue", "inner").select(*PARK_COLUMNS)
