"""Settlement of executed bets on win markets, and the account's bankroll over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.functions.columns import text_to_double
from diamondlake.operators import markets as mk


def has_usable_price() -> F.Column:
    """Whether a fill's price text is a number from 0 to 1."""
    return F.coalesce(text_to_double("price_dollars").between(0, 1), F.lit(False))


def settle(fills: DataFrame, settlements: DataFrame) -> DataFrame:
    """One row per fill with its fee, and its profit once the market is settled.

    A contract of the winning side pays a dollar; a void market returns the stake and the fee.
    Fills without a usable price are left out. Amounts are exact decimals.
    """
    results = settlements.dropDuplicates(["ticker"]).select("ticker", "result", "settled_at")
    price = F.col("price_dollars").try_cast("decimal(5,4)")
    rate = F.when(F.col("liquidity") == "maker", mk.MAKER_FEE_RATE).otherwise(mk.TAKER_FEE_RATE)
    bets = fills.where(has_usable_price()).dropDuplicates(["fill_id"]) \
        .withColumn("price", price) \
        .withColumn("fee", mk.order_fee(F.col("price"), F.col("contracts"), rate)) \
        .join(results, "ticker", "left")
    contracts = F.col("contracts").cast("decimal(10,0)")
    won = contracts * (F.lit(1).cast("decimal(1,0)") - F.col("price")) - F.col("fee")
    lost = -contracts * F.col("price") - F.col("fee")
    profit = F.when(F.col("result") == "void", F.lit(0).cast("decimal(18,4)")) \
        .when(F.col("result") == F.col("side"), won.cast("decimal(18,4)")) \
        .when(F.col("result").isNotNull(), lost.cast("decimal(18,4)"))
    return bets.withColumn("profit", profit)


def quotes_before_start(tickers: DataFrame, pulls: DataFrame, team_codes: DataFrame,
                        games: DataFrame) -> DataFrame:
    """Two-sided quotes of some tickers from before their game starts, with ``mid`` and the game.

    A ticker decides its game, so only distinct tickers are matched, not every quote.
    """
    mapped = mk.map_market_teams(mk.decode_tickers(tickers.select("ticker").distinct()), team_codes)
    starts = mk.match_games(mapped, games).select("ticker", "game_pk", "is_home") \
        .join(games.select("game_pk", "game_datetime"), "game_pk")
    quotes = pulls.select("ticker", "pulled_at", "landed_at", (
        (text_to_double("yes_bid_dollars") + text_to_double("yes_ask_dollars")) / 2).alias("mid"))
    return quotes.where(F.col("mid").isNotNull()).join(starts, "ticker") \
        .where(F.col("pulled_at") < F.col("game_datetime"))


def closing_mids(tickers: DataFrame, pulls: DataFrame, team_codes: DataFrame,
                 games: DataFrame) -> DataFrame:
    """The mid price of each ticker's last two-sided quote before its game starts."""
    last = quotes_before_start(tickers, pulls, team_codes, games).groupBy("ticker") \
        .agg(F.max(F.struct("pulled_at", "landed_at", (-F.col("mid")).alias("low"))).alias("last"))
    return last.select("ticker", (-F.col("last.low")).alias("closing_mid"))


def closing_probabilities(pulls: DataFrame, team_codes: DataFrame, games: DataFrame) -> DataFrame:
    """The market's home-win probability of each game from its last quote before the start.

    Of quotes pulled at once, the home team's market goes first, then the one that landed last.
    """
    p_home = F.when(F.col("is_home"), F.col("mid")).otherwise(1 - F.col("mid"))
    last = quotes_before_start(pulls, pulls, team_codes, games).groupBy("game_pk").agg(
        F.max(F.struct("pulled_at", "is_home", "landed_at", (-p_home).alias("low"))).alias("last"))
    return last.select("game_pk", F.col("last.pulled_at").alias("quoted_at"),
                       (-F.col("last.low")).alias("p_market"))


def scores_by_gap(divergence: DataFrame, step: float = 0.05) -> DataFrame:
    """Games and both mean scores by size of the gap between model and market, in steps."""
    size = F.floor(F.abs("gap") / step) * step
    return divergence.groupBy(size.alias("gap_from")).agg(
        F.count("*").alias("games"), F.avg("model_score").alias("model_score"),
        F.avg("market_score").alias("market_score"))


def bankroll_ledger(settled: DataFrame, start: str = "1000", max_drawdown: str = "0.20",
                    daily_loss_limit: str = "50") -> DataFrame:
    """One row per day with settled bets: profit, bankroll, drawdown and the two risk gates.

    Bets are summed per day first, so the ordered window holds one row per calendar day.
    """
    money = "decimal(18,4)"
    days = settled.where(F.col("profit").isNotNull()) \
        .groupBy(F.to_date("settled_at").alias("day")) \
        .agg(F.count("*").alias("n_bets"), F.sum("profit").cast(money).alias("profit"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bankroll = (F.lit(start).cast(money) + F.sum("profit").over(so_far)).cast(money)
    ledger = days.withColumn("bankroll", bankroll).withColumn(
        "peak", F.greatest(F.lit(start).cast(money), F.max("bankroll").over(so_far)))
    lost = F.col("peak") - F.col("bankroll")
    return ledger.select(
        "day", "n_bets", "profit", "bankroll",
        (1 - F.col("bankroll").cast("double") / F.col("peak").cast("double")).alias("drawdown"),
        (lost >= F.lit(max_drawdown).cast("decimal(5,4)") * F.col("peak")).alias("drawdown_halt"),
        (F.col("profit") <= -F.lit(daily_loss_limit).cast(money)).alias("loss_halt"))
