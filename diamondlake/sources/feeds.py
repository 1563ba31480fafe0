"""Readers for landed raw feeds.

Each feed lands as Parquet (the default) or as JSON/CSV files with a fixed schema, so no read
ever infers types. Readers are lazy: filters and projections applied later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feed schemas, as the jobs receive them.
FEED_SCHEMAS: dict[str, str] = {
    "schedule_raw": (
        "game_id BIGINT, fetched_at TIMESTAMP_NTZ, game_datetime STRING, game_date STRING, "
        "game_type STRING, status STRING, home_name STRING, away_name STRING, home_id INT, "
        "away_id INT, home_score INT, away_score INT, home_probable_pitcher STRING, "
        "away_probable_pitcher STRING, venue_name STRING"),
    "pitch_feed": (
        "game_pk BIGINT, game_date DATE, game_year INT, game_type STRING, home_team STRING, "
        "away_team STRING, inning INT, inning_topbot STRING, at_bat_number INT, pitch_number INT, "
        "pitcher INT, batter INT, stand STRING, p_throws STRING, pitch_type STRING, "
        "release_speed DOUBLE, release_spin_rate DOUBLE, zone INT, description STRING, "
        "events STRING, balls INT, strikes INT, outs_when_up INT, on_1b DOUBLE, on_2b DOUBLE, "
        "on_3b DOUBLE, launch_speed DOUBLE, launch_angle DOUBLE, "
        "estimated_woba_using_speedangle DOUBLE, delta_run_exp DOUBLE, sv_id STRING"),
    "player_register": (
        "key_mlbam BIGINT, key_fangraphs BIGINT, key_bbref STRING, key_retro STRING, "
        "name_first STRING, name_last STRING, mlb_played_first INT, mlb_played_last INT"),
    "standings_raw": (
        "season INT, league_id INT, pulled_at TIMESTAMP_NTZ, records MAP<STRING, ARRAY<STRUCT<"
        "team_id: INT, name: STRING, w: INT, l: INT, gb: STRING, div_rank: STRING>>>"),
    "team_codes": (
        "team_id INT, league_id INT, full_name STRING, feed_abbr STRING, board_abbr STRING, "
        "board_from_season INT, market_code STRING"),
    "venue_parks": (
        "venue STRING, park_id STRING, park_name STRING, lat DOUBLE, lon DOUBLE, "
        "elevation_ft INT, roof STRING, lf_ft INT, cf_ft INT, rf_ft INT"),
    "market_pulls": (
        "pulled_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ, ticker STRING, event_ticker STRING, "
        "status STRING, yes_bid_dollars STRING, yes_ask_dollars STRING, no_bid_dollars STRING, "
        "no_ask_dollars STRING, last_price_dollars STRING, volume_fp STRING, "
        "open_interest_fp STRING, yes_levels ARRAY<ARRAY<STRING>>, no_levels ARRAY<ARRAY<STRING>>"),
    "lineup_cards": (
        "game_pk BIGINT, game_date DATE, "
        "home STRUCT<team_id: INT, probable_pitcher_id: INT, lineup: ARRAY<INT>>, "
        "away STRUCT<team_id: INT, probable_pitcher_id: INT, lineup: ARRAY<INT>>"),
}

# The wide leaderboard keeps whatever columns it arrives with, so it has no fixed schema.
FEEDS = tuple(FEED_SCHEMAS) + ("team_batting_board",)


def feed_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{name}"


def read_feed(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed feed. Parquet carries its own schema; JSON and CSV use the fixed one."""
    path = feed_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read
    if name in FEED_SCHEMAS:
        reader = reader.schema(FEED_SCHEMAS[name])
    if fmt == "json":
        return reader.option("multiLine", "true").json(path)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    raise ValueError(f"unknown feed format {fmt!r}")
