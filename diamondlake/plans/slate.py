"""The daily slate card: one row per game of a day with what a bettor looks at before it starts.

For each game of the slate date: teams and start time, the lineup card (probable pitchers and
lineup sizes), both teams' trailing 30-game batting form and both probable starters' trailing
10-game form going into the game, each side's rest days and last-10 record, the park's run
factor, the Elo home-win probability, and the latest quotes of the home and away win markets
with the edge of Elo over the home ask.

Form going into a game that has not been played yet comes from the same trailing operators as
the stored features: a placeholder row with no measures is added for each slate team and
probable starter, and its trailing frame (which never includes the row itself) is exactly
the form before the game. The starters' frames use the skew-safe blocked strategy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import features as feat
from diamondlake.operators import identity as ident
from diamondlake.operators import markets as mk
from diamondlake.operators import ratings as rt
from diamondlake.operators import rollups
from diamondlake.operators.normalize import normalize_lineups
from diamondlake.plans.common import feed, games, latest_value, pitches


def _side_pairs(df: DataFrame, home: str, away: str, out: str) -> DataFrame:
    return df.select("game_pk", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col(home).alias(out)),
        F.struct(F.lit("away").alias("side"), F.col(away).alias(out)))))


def _with_placeholders(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Rows plus an all-NULL measure row for each wanted key not already present."""
    missing = wanted.join(rows.select(*keys), keys, "left_anti")
    return rows.unionByName(missing, allowMissingColumns=True)


def slate_card(games_df: DataFrame, cards: DataFrame, pitch_rows: DataFrame, pulls: DataFrame,
               team_codes: DataFrame, date: dt.date,
               venue_parks: DataFrame | None = None) -> DataFrame:
    slate = games_df.where(F.col("game_date") == F.lit(date))
    history = games_df.where(F.col("game_date") <= F.lit(date))
    day_cards = normalize_lineups(cards.where(F.col("game_date") == F.lit(date)))
    lineup = day_cards.groupBy("game_pk").agg(
        F.max(F.when((F.col("side") == "home") & F.col("is_probable_pitcher"),
                     F.col("player_id"))).alias("home_probable_pitcher_id"),
        F.max(F.when((F.col("side") == "away") & F.col("is_probable_pitcher"),
                     F.col("player_id"))).alias("away_probable_pitcher_id"),
        F.count(F.when((F.col("side") == "home") & ~F.col("is_probable_pitcher"), 1))
        .alias("home_lineup_size"),
        F.count(F.when((F.col("side") == "away") & ~F.col("is_probable_pitcher"), 1))
        .alias("away_lineup_size"))

    # Team ids to pitch-feed abbreviations: the latest season's modal vote up to the slate.
    votes = ident.stack_home_away(games_df, pitch_rows.withColumnRenamed("season", "game_year"))
    modal = ident.modal_team_abbr(votes).where(F.col("season") <= F.year(F.lit(date)))
    abbr = modal.groupBy("team_id").agg(F.max_by("abbr", "season").alias("team"))
    slate_teams = _side_pairs(slate, "home_team_id", "away_team_id", "team_id") \
        .join(abbr, "team_id").join(slate.select("game_pk", "season"), "game_pk")

    team_games = rollups.team_game_stats(pitch_rows)
    team_rows = _with_placeholders(team_games, slate_teams.select("game_pk", "team", "season"),
                                   ["game_pk", "team"])
    team_form = feat.team_form(team_rows, games_df, windows=(30,))
    team_side = slate_teams.join(team_form.select("game_pk", "team", "k_pct_30", "xwoba_30"),
                                 ["game_pk", "team"], "left")

    starters = _side_pairs(lineup, "home_probable_pitcher_id", "away_probable_pitcher_id",
                           "pitcher").where(F.col("pitcher").isNotNull()) \
        .join(slate.select("game_pk", "season"), "game_pk")
    pitcher_games = rollups.pitcher_game_stats(pitch_rows)
    pitcher_rows = _with_placeholders(pitcher_games, starters.select("game_pk", "pitcher", "season"),
                                      ["game_pk", "pitcher"])
    sp_form = feat.pitcher_form(pitcher_rows, games_df, windows=(10,))
    sp_side = starters.join(sp_form.select("game_pk", "pitcher", "k_pct_10", "avg_velo_10"),
                            ["game_pk", "pitcher"], "left")

    elo = rt.elo_probabilities(games_df.where(F.col("game_date") <= F.lit(date))) \
        .select("game_pk", F.col("p_home").alias("elo_p_home"))

    quotes = mk.normalize_quotes(pulls.where(F.to_date("pulled_at") <= F.lit(date)), team_codes,
                                 slate)
    latest = quotes.where(F.col("game_pk").isNotNull()).groupBy("game_pk", "is_home").agg(
        F.max(F.struct("pulled_at", "yes_bid", "yes_ask")).alias("q"))
    book = latest.groupBy("game_pk").agg(
        F.max(F.when(F.col("is_home"), F.col("q.yes_bid"))).alias("home_yes_bid"),
        F.max(F.when(F.col("is_home"), F.col("q.yes_ask"))).alias("home_yes_ask"),
        F.max(F.when(~F.col("is_home"), F.col("q.yes_bid"))).alias("away_yes_bid"),
        F.max(F.when(~F.col("is_home"), F.col("q.yes_ask"))).alias("away_yes_ask"),
        F.max("q.pulled_at").alias("quoted_at"))

    def pivot(df: DataFrame, cols: dict[str, str]) -> DataFrame:
        return df.groupBy("game_pk").agg(*[
            F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{name}")
            for side in ("home", "away") for c, name in cols.items()])

    rest = feat.rest_and_record(history).where(F.col("game_date") == F.lit(date))

    card = slate.select("game_pk", "game_date", "game_datetime", "status", "venue", "home_team",
                        "away_team", "home_team_id", "away_team_id") \
        .join(lineup, "game_pk", "left") \
        .join(pivot(team_side, {"k_pct_30": "k_pct_30", "xwoba_30": "xwoba_30"}), "game_pk", "left") \
        .join(pivot(sp_side, {"k_pct_10": "sp_k_pct_10", "avg_velo_10": "sp_avg_velo_10"}),
              "game_pk", "left") \
        .join(pivot(rest, {"rest_days": "rest_days", "wins_10": "wins_10",
                           "run_diff_10": "run_diff_10"}), "game_pk", "left") \
        .join(elo, "game_pk", "left") \
        .join(book, "game_pk", "left")
    if venue_parks is not None:
        parks = feat.park_factor(history, venue_parks, team_codes) \
            .where(F.col("game_date") == F.lit(date)).select("game_pk", "park_factor")
        card = card.join(parks, "game_pk", "left")
    return card.withColumn("home_edge", F.col("elo_p_home") - F.col("home_yes_ask"))


def live_slate_card(spark: SparkSession, root: str, date: dt.date | None = None) -> DataFrame:
    """The slate card of one day (by default the latest day with lineup cards)."""
    cards = feed(spark, root, "lineup_cards")
    date = date if date is not None else latest_value(cards, "game_date")
    return slate_card(games(spark, root), cards, pitches(spark, root),
                      feed(spark, root, "market_pulls"), feed(spark, root, "team_codes"), date,
                      feed(spark, root, "venue_parks"))
