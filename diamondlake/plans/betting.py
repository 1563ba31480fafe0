"""Jobs over the betting account: settled bets with their closing prices, and the bankroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import betting
from diamondlake.operators.ratings import elo_probabilities
from diamondlake.plans.common import GAMES_SQL, feed, games, with_views
from diamondlake.plans.markets import DECODE_VIEW, MAPPED_VIEW, MATCHED_VIEW
from diamondlake.plans.warehouse import Warehouse
from diamondlake.sources.tables import replace_all


def settle_bets(spark: SparkSession, root: str) -> DataFrame:
    """Every executed bet with its fee, profit and closing price; fills without a usable price
    are stored apart for review."""
    fills = feed(spark, root, "bet_fills")
    replace_all(fills.where(~betting.has_usable_price()), Warehouse.fresh(spark).rejected_fills)
    bets = betting.settle(fills, feed(spark, root, "market_settlements"))
    closing = betting.closing_mids(fills, feed(spark, root, "market_pulls"),
                                   feed(spark, root, "team_codes"), games(spark, root))
    price = F.col("price").cast("double")
    return bets.join(closing, "ticker", "left").select(
        "fill_id", "ticker", "side", "result", "fee", "profit", "closing_mid",
        F.when(F.col("side") == "yes", F.col("closing_mid") - price)
        .otherwise(1 - F.col("closing_mid") - price).alias("clv"))


def bankroll_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The account's bankroll at the end of every day with a settled bet."""
    return betting.bankroll_ledger(betting.settle(feed(spark, root, "bet_fills"),
                                                  feed(spark, root, "market_settlements")))


def closing_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The market's last word before each decided game, and the outcome."""
    all_games = games(spark, root)
    return betting.closing_probabilities(
        feed(spark, root, "market_pulls"), feed(spark, root, "team_codes"), all_games) \
        .join(all_games.where("home_win is not null").select("game_pk", "home_win"), "game_pk") \
        .select("game_pk", "quoted_at", "home_win", "p_market")


def closing_line_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the Elo forecast was from the closing quote of each game, and which was nearer.

    Also stores both mean scores by size of the gap.
    """
    def score(p: str) -> F.Column:
        return (F.col(p) - F.col("home_win")) ** 2

    wh = Warehouse.fresh(spark)
    walked = elo_probabilities(games(spark, root)).select("game_pk", F.col("p_home").alias("p_model"))
    out = closing_quotes(spark, root).join(walked, "game_pk").select(
        "game_pk", "quoted_at", "home_win", "p_model", "p_market",
        (F.col("p_model") - F.col("p_market")).alias("gap"), score("p_model").alias("model_score"),
        score("p_market").alias("market_score")).checkpoint()
    replace_all(betting.scores_by_gap(out), wh.gap_scores)
    return out


# ---------------------------------------------------------------- SQL restatements

CLOSING_QUOTES_SQL = with_views(GAMES_SQL, DECODE_VIEW, MAPPED_VIEW, MATCHED_VIEW, """
quotes AS (
  SELECT *, CASE WHEN is_home THEN mid ELSE 1 - mid END AS p FROM (
    SELECT *, (TRY_CAST(yes_bid_dollars AS DOUBLE) + TRY_CAST(yes_ask_dollars AS DOUBLE)) / 2 AS mid
    FROM matched) m WHERE mid IS NOT NULL)
""", body="""
SELECT game_pk, quoted_at, home_win, p_market FROM (
  SELECT g.game_pk, q.pulled_at AS quoted_at, g.home_win, q.p AS p_market, row_number() OVER (
           PARTITION BY g.game_pk ORDER BY q.pulled_at DESC, q.is_home DESC, q.landed_at DESC, q.p) AS rn
  FROM quotes q JOIN games g ON g.game_pk = q.game_pk
  WHERE q.pulled_at < g.game_datetime AND g.home_win IS NOT NULL) r WHERE rn = 1""")

BETS_VIEW = """
bets AS (
  SELECT f.*, s.result, s.settled_at,
         CASE WHEN s.result IS NULL THEN NULL WHEN s.result = 'void' THEN 0
              WHEN s.result = f.side THEN contracts * (1 - p) - fee
              ELSE -contracts * p - fee END AS profit
  FROM (SELECT *, ceil(100 * contracts * p * (1 - p)
                       * CASE WHEN liquidity = 'maker' THEN 0.0175 ELSE 0.07 END) / 100.0 AS fee
        FROM (SELECT DISTINCT *, TRY_CAST(price_dollars AS DECIMAL(5,4)) AS p FROM bet_fills
              WHERE TRY_CAST(price_dollars AS DOUBLE) BETWEEN 0 AND 1) d) f
  LEFT JOIN (SELECT DISTINCT * FROM market_settlements) s USING (ticker)
)"""

SETTLE_BETS_SQL = with_views(GAMES_SQL, DECODE_VIEW, MAPPED_VIEW, MATCHED_VIEW, BETS_VIEW, """
closing AS (
  SELECT ticker, mid FROM (
    SELECT m.ticker, mid, row_number() OVER (PARTITION BY m.ticker
             ORDER BY m.pulled_at DESC, m.landed_at DESC, mid) AS rn
    FROM (SELECT *, (TRY_CAST(yes_bid_dollars AS DOUBLE) + TRY_CAST(yes_ask_dollars AS DOUBLE)) / 2
                    AS mid FROM matched) m
    JOIN games g ON g.game_pk = m.game_pk
    WHERE mid IS NOT NULL AND m.pulled_at < g.game_datetime) r
  WHERE rn = 1
)""", body="""
SELECT fill_id, ticker, side, result, fee, profit, mid AS closing_mid,
       CASE WHEN side = 'yes' THEN mid - p ELSE 1 - mid - p END AS clv
FROM bets LEFT JOIN closing USING (ticker)""")

BANKROLL_LEDGER_SQL = with_views(BETS_VIEW, """
days AS (SELECT CAST(settled_at AS DATE) AS day, count(*) AS n_bets, sum(profit) AS profit
         FROM bets WHERE profit IS NOT NULL GROUP BY 1),
rolls AS (SELECT *, 1000 + sum(profit) OVER (ORDER BY day) AS bankroll FROM days),
peaks AS (SELECT *, greatest(1000, max(bankroll) OVER (ORDER BY day)) AS peak FROM rolls)""", body="""
SELECT day, n_bets, profit, bankroll, 1 - bankroll / peak AS drawdown,
       1 - bankroll / peak >= 0.2 AS drawdown_halt, profit <= -50 AS loss_halt
FROM peaks""")
