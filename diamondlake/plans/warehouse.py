"""Layout of the stored tables under one warehouse folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from diamondlake.session import scratch_path

TABLES = (
    "games", "statcast_pitches", "player_ids", "pitcher_game_stats", "team_game_stats",
    "bullpen_game_stats", "standings", "live_lineups", "team_crosswalk", "park_reference",
    "team_features", "pitcher_features", "bullpen_features", "quotes", "quote_snapshots",
    "team_batting_season", "models", "rejected_fills", "player_batting_season",
    "player_pitching_season", "batter_game_stats", "batter_features", "pregame_features",
    "abbr_votes", "pitch_fingerprints", "lineup_players", "gap_scores",
)


class Warehouse:
    """Paths of the stored tables below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def __getattr__(self, table: str) -> str:
        if table in TABLES:
            return self.path(table)
        raise AttributeError(table)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        return cls(scratch_path(spark, name))
