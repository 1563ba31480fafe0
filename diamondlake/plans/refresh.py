"""Rollups and team abbreviations kept up to date with each delivery of pitches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import rollups
from diamondlake.operators.identity import modal_team_abbr, stack_home_away
from diamondlake.operators.normalize import normalize_pitches
from diamondlake.operators.refresh import changed_games, game_fingerprints, team_fingerprints
from diamondlake.plans.pitching import build_rollups_job
from diamondlake.plans.warehouse import Warehouse
from diamondlake.session import checkpoint_root
from diamondlake.sources.tables import replace_all, replace_keys


def build_all(spark: SparkSession, pitch_feed: DataFrame, games: DataFrame, wh: Warehouse) -> None:
    """Store rollups, abbreviation votes and game fingerprints of a first delivery."""
    build_rollups_job(spark, normalize_pitches(pitch_feed), wh)
    by_teams = team_fingerprints(pitch_feed).persist()
    replace_all(stack_home_away(games, by_teams), wh.abbr_votes, ["season"])
    replace_all(game_fingerprints(by_teams), wh.pitch_fingerprints)
    by_teams.unpersist()


def refresh_rollups(spark: SparkSession, pitch_feed: DataFrame, games: DataFrame,
                    wh: Warehouse) -> DataFrame:
    """Bring the stored tables up to date with a delivery; returns the games that changed.

    Only pitches of these games are aggregated, and only seasons that hold them are rewritten. The
    fingerprints are replaced last, so a run that broke off is repeated in full by the next one.
    """
    checkpoint_root(spark)
    by_teams = team_fingerprints(pitch_feed).checkpoint(eager=True)
    delivered = game_fingerprints(by_teams)
    changes = changed_games(spark.read.parquet(wh.pitch_fingerprints), delivered) \
        .checkpoint(eager=True)
    if changes.isEmpty():
        return changes
    pitches, teams = (rows.join(changes.select("game_pk"), "game_pk", "left_semi")
                      for rows in (pitch_feed, by_teams))
    summary = rollups.pitch_side_summary(normalize_pitches(pitches)).persist()
    pitchers = rollups.pitcher_game_stats(pitches, summary).persist()
    for rows, path in ((pitchers, wh.pitcher_game_stats),
                       (rollups.team_game_stats(pitches, summary), wh.team_game_stats),
                       (rollups.bullpen_game_stats(pitchers), wh.bullpen_game_stats),
                       (stack_home_away(games, teams), wh.abbr_votes)):
        replace_keys(rows, path, "game_pk", "season", changes)
    summary.unpersist()
    pitchers.unpersist()
    replace_all(delivered, wh.pitch_fingerprints)
    return changes


def stored_team_abbr(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Each season's most voted abbreviation per team, without reading any pitches."""
    return modal_team_abbr(spark.read.parquet(wh.abbr_votes).where(F.col("abbr").isNotNull()))
