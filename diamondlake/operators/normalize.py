"""Raw feeds to typed rows: schedules, pitches, players, standings, lineups, leaderboards."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.columns import (home_win_label, nan_to_null, nullif_empty,
                                           parse_iso_utc, schedule_game_date, strip_markup_tags)

# Stored column order of the games table.
GAMES_COLUMNS = [
    "game_pk", "season", "game_type", "game_date", "game_datetime", "home_team", "away_team",
    "home_team_id", "away_team_id", "home_probable_pitcher", "away_probable_pitcher",
    "home_probable_pitcher_id", "away_probable_pitcher_id", "venue", "status", "home_score",
    "away_score", "home_win",
]
GAMES_SCHEMA = (
    "game_pk BIGINT, season INT, game_type STRING, game_date DATE, game_datetime TIMESTAMP_NTZ, "
    "home_team STRING, away_team STRING, home_team_id INT, away_team_id INT, "
    "home_probable_pitcher STRING, away_probable_pitcher STRING, home_probable_pitcher_id INT, "
    "away_probable_pitcher_id INT, venue STRING, status STRING, home_score INT, away_score INT, "
    "home_win INT")

# Pitch-feed columns a stored pitch keeps (every feed column but sv_id; game_year becomes season).
PITCH_COLUMNS = [
    "game_pk", "season", "game_date", "game_type", "home_team", "away_team", "inning",
    "inning_topbot", "at_bat_number", "pitch_number", "pitcher", "batter", "stand", "p_throws",
    "pitch_type", "release_speed", "release_spin_rate", "zone", "description", "events", "balls",
    "strikes", "outs_when_up", "on_1b", "on_2b", "on_3b", "launch_speed", "launch_angle",
    "estimated_woba_using_speedangle", "delta_run_exp",
]

PLAYER_COLUMNS = ["key_mlbam", "key_fangraphs", "key_bbref", "key_retro", "name_first",
                  "name_last", "mlb_played_first", "mlb_played_last"]


def label_home_win(schedule: DataFrame) -> DataFrame:
    """Each schedule record with its home-win outcome."""
    return schedule.select("game_id", "fetched_at",
                           home_win_label("status", "home_score", "away_score").alias("home_win"))


def normalize_schedule(schedule: DataFrame) -> DataFrame:
    """One games-table row per schedule record (repeats kept), fetched_at carried along."""
    game_date = schedule_game_date("game_date", "game_datetime")
    return schedule.select(
        F.col("game_id").cast("bigint").alias("game_pk"),
        F.year(game_date).alias("season"),
        F.col("game_type"),
        game_date.alias("game_date"),
        parse_iso_utc("game_datetime").alias("game_datetime"),
        F.col("home_name").alias("home_team"),
        F.col("away_name").alias("away_team"),
        F.col("home_id").alias("home_team_id"),
        F.col("away_id").alias("away_team_id"),
        nullif_empty("home_probable_pitcher").alias("home_probable_pitcher"),
        nullif_empty("away_probable_pitcher").alias("away_probable_pitcher"),
        F.col("venue_name").alias("venue"),
        F.col("status"),
        F.col("home_score"),
        F.col("away_score"),
        home_win_label("status", "home_score", "away_score").alias("home_win"),
        F.col("fetched_at"),
    )


def latest_records(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The record with the greatest order_col per key.

    A max over a struct led by order_col is one partial aggregation (map-side combine, one
    shuffle of at most one row per key and partition) and picks the same row on every run;
    among different rows with equal order_col the greatest remaining fields win.
    """
    rest = [c for c in df.columns if c not in (key, order_col)]
    agg = df.groupBy(key).agg(F.max(F.struct(order_col, *rest)).alias("_r"))
    return agg.select(key, *[F.col(f"_r.{c}").alias(c) for c in [order_col] + rest]) \
        .select(*df.columns)


def latest_games(schedule: DataFrame) -> DataFrame:
    """One row per game: its latest schedule record, normalized (fetched_at kept)."""
    return latest_records(normalize_schedule(schedule), "game_pk", "fetched_at")


def pitch_rows(pitch_feed: DataFrame) -> DataFrame:
    """Pitches with a game key, repeats kept; NaN in every measure becomes NULL."""
    doubles = {f.name for f in pitch_feed.schema.fields if f.dataType.typeName() == "double"}
    cols = [nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in pitch_feed.columns]
    return pitch_feed.where(F.col("game_pk").isNotNull()).select(*cols)


def normalize_pitches(pitch_feed: DataFrame) -> DataFrame:
    """Stored pitch rows: valid keys, known columns only, season from game_year."""
    rows = pitch_rows(pitch_feed).withColumn("season", F.col("game_year"))
    keep = [c for c in PITCH_COLUMNS if c in rows.columns]
    return rows.select(*[F.col(c).cast("bigint").alias(c) if c == "game_pk" else F.col(c)
                         for c in keep])


def normalize_players(register: DataFrame) -> DataFrame:
    """Valid positive ids, one whole register row per id, the eight register columns.

    Among rows repeating an id, the greatest row by its remaining fields survives, so the
    choice is the same on every run and never mixes fields of different rows.
    """
    valid = register.where(F.col("key_mlbam").isNotNull() & (F.col("key_mlbam") > 0)) \
        .select(*PLAYER_COLUMNS)
    rest = PLAYER_COLUMNS[1:]
    agg = valid.groupBy("key_mlbam").agg(F.max(F.struct(*rest)).alias("_r"))
    return agg.select("key_mlbam", *[F.col(f"_r.{c}").alias(c) for c in rest])


def normalize_standings(standings: DataFrame) -> DataFrame:
    """Nested division standings to one row per season, league and team."""
    divisions = standings.select("season", "league_id",
                                 F.explode("records").alias("division", "teams"))
    teams = divisions.select("season", "league_id", "division", F.explode("teams").alias("t"))
    w = F.col("t.w")
    lost = F.coalesce(F.col("t.l"), F.lit(0))
    return teams.select(
        "season", "league_id", "division",
        F.col("t.team_id").alias("team_id"),
        F.col("t.name").alias("team_name"),
        w.alias("w"),
        F.col("t.l").alias("l"),
        (w / F.greatest(F.lit(1), w + lost)).cast("double").alias("win_pct"),
        F.col("t.gb").alias("gb"),
        F.col("t.div_rank").alias("div_rank"),
    )


def normalize_lineups(cards: DataFrame) -> DataFrame:
    """Lineup cards to one row per game, side and player slot.

    Each present side gives a probable-pitcher row (no batting order) when its id is known,
    then one row per lineup element numbered from 1. NULL or empty lineups add nothing.
    """
    sides = cards.select(
        "game_pk", "game_date",
        F.inline(F.array(
            F.struct(F.lit("home").alias("side"), F.col("home").alias("s")),
            F.struct(F.lit("away").alias("side"), F.col("away").alias("s")))))
    sides = sides.where(F.col("s").isNotNull())
    probable = F.when(
        F.col("s.probable_pitcher_id").isNotNull(),
        F.array(F.struct(F.col("s.probable_pitcher_id").alias("player_id"),
                         F.lit(None).cast("int").alias("batting_order"),
                         F.lit(True).alias("is_probable_pitcher")))
    ).otherwise(F.array().cast("array<struct<player_id:int,batting_order:int,is_probable_pitcher:boolean>>"))
    slots = F.transform(
        F.coalesce(F.col("s.lineup"), F.array().cast("array<int>")),
        lambda pid, i: F.struct(pid.alias("player_id"), (i + 1).cast("int").alias("batting_order"),
                                F.lit(False).alias("is_probable_pitcher")))
    rows = sides.select("game_pk", "game_date", "side", F.col("s.team_id").alias("team_id"),
                        F.inline(F.concat(probable, slots)))
    return rows.select("game_pk", "game_date", "side", "team_id", "player_id", "batting_order",
                       "is_probable_pitcher")


def strip_markup(board: DataFrame, cols: tuple[str, ...] = ("team",)) -> DataFrame:
    """Leaderboard text columns with markup tags removed, so they can be join keys."""
    out = board
    for c in cols:
        if c in board.columns:
            out = out.withColumn(c, strip_markup_tags(c))
    return out


# What the symbols of leaderboard headers stand for.
HEADER_SYMBOLS = {"%": "pct", "+": "plus", "/": "per", "-": "less"}


def column_names(headers: list[str]) -> list[str]:
    """Snake-case names for leaderboard headers, unique and safe for a Parquet file.

    Names that several headers would share get their position in the table, counted from 1.
    """
    names = []
    for header in headers:
        words = re.findall(r"[^\W_]+|[%+/-]", header, flags=re.ASCII)
        name = "_".join(HEADER_SYMBOLS.get(word, word.lower()) for word in words) or "column"
        names.append(f"n_{name}" if name[0].isdigit() else name)
    uses = Counter(names)
    taken = {name for name in names if uses[name] == 1}
    for at, name in enumerate(names):
        if uses[name] > 1:
            names[at] = f"{name}_{at + 1}"
            while names[at] in taken:
                names[at] += "_"
            taken.add(names[at])
    return names


def normalize_team_seasons(board: DataFrame, season: int | None = None) -> DataFrame:
    """A wide leaderboard with safe unique names; ``season`` overrides the season column."""
    out = board.toDF(*column_names(board.columns))
    if season is not None:
        out = out.withColumn("season", F.lit(season).cast("int"))
    return out
