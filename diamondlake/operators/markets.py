"""Market pulls to quote rows: decode tickers, parse prices, map teams, match games, books.

Everything is column expressions plus joins against small lookups: no per-row Python. The
game match groups candidate games per (date, home, away) into a sorted array, so each quote
needs one equi-join and no ranking over quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.columns import new_york_hhmm, text_to_double

DECODED = ["game_date", "hhmm_et", "game_number", "own_code", "other_code", "is_home"]

QUOTE_COLUMNS = ["pulled_at", "ticker", "event_ticker", "status", "game_date", "game_number",
                 "is_home", "team_id", "home_team_id", "away_team_id", "game_pk", "yes_bid",
                 "yes_ask", "no_bid", "no_ask", "spread", "volume", "open_interest", "yes_book",
                 "no_book"]


def decode_tickers(pulls: DataFrame) -> DataFrame:
    """Add the decoded ticker fields.

    Grammar: SERIES-{YY}{MMM}{DD}{HHMM}{codes}[G1|G2]-{OWN}, New York wall clock. The own
    code is tried as a prefix of the codes (own side away) before a suffix (own side home).
    A ticker that does not fit keeps its row with every decoded field NULL.
    """
    parts = F.split(F.col("ticker"), "-")
    staged = pulls.withColumns({"_parts": F.size(parts), "_rest": F.get(parts, 1),
                                "_own": F.get(parts, 2)})
    staged = staged.withColumns({
        "_date": F.try_to_date(F.substring("_rest", 1, 7), "yyMMMdd"),
        "_hhmm_txt": F.substring("_rest", 8, 4),
        "_codes_g": F.expr("substring(_rest, 12)"),
    })
    has_g = F.col("_codes_g").rlike("G[12]$")
    staged = staged.withColumns({
        "_hhmm": F.when(F.col("_hhmm_txt").rlike("^[0-9]{4}$"), F.col("_hhmm_txt").cast("int")),
        "_game_number": F.when(has_g, F.substring("_codes_g", -1, 1).cast("int")),
        "_codes": F.when(has_g, F.expr("substring(_codes_g, 1, length(_codes_g) - 2)"))
                   .otherwise(F.col("_codes_g")),
    })
    own_c, codes_c = F.col("_own"), F.col("_codes")
    starts = codes_c.startswith(own_c)
    ends = codes_c.endswith(own_c)
    ok = ((F.col("_parts") == 3) & F.col("_date").isNotNull() & F.col("_hhmm").isNotNull()
          & (F.length(own_c) > 0) & (starts | ends))
    other = F.when(starts, F.expr("substring(_codes, length(_own) + 1)")) \
        .otherwise(F.expr("substring(_codes, 1, length(_codes) - length(_own))"))
    out = staged.withColumns({
        "game_date": F.when(ok, F.col("_date")),
        "hhmm_et": F.when(ok, F.col("_hhmm")),
        "game_number": F.when(ok, F.col("_game_number")),
        "own_code": F.when(ok, own_c),
        "other_code": F.when(ok, other),
        "is_home": F.when(ok, ~starts),
    })
    return out.drop("_parts", "_rest", "_own", "_date", "_hhmm_txt", "_codes_g", "_hhmm",
                    "_game_number", "_codes")


def quote_prices(pulls: DataFrame) -> DataFrame:
    """Price and size text to doubles (empty text as NULL) and the bid-ask spread."""
    out = pulls.withColumns({
        "yes_bid": text_to_double("yes_bid_dollars"),
        "yes_ask": text_to_double("yes_ask_dollars"),
        "no_bid": text_to_double("no_bid_dollars"),
        "no_ask": text_to_double("no_ask_dollars"),
        "last_price": text_to_double("last_price_dollars"),
        "volume": text_to_double("volume_fp"),
        "open_interest": text_to_double("open_interest_fp"),
    })
    return out.withColumn("spread", F.bround(F.col("yes_ask") - F.col("yes_bid"), 4))


def market_code_map(team_codes: DataFrame) -> DataFrame:
    """One team id per market code (override rows of a team share its code)."""
    return team_codes.groupBy("market_code").agg(F.min("team_id").alias("team_id"))


def map_market_teams(decoded: DataFrame, team_codes: DataFrame) -> DataFrame:
    """Own, home and away team ids from the decoded codes; unknown codes give NULL ids."""
    # One row per market code: bounded by the number of teams, never by the quotes.
    codes = F.broadcast(market_code_map(team_codes))
    home_code = F.when(F.col("is_home"), F.col("own_code")).otherwise(F.col("other_code"))
    away_code = F.when(F.col("is_home"), F.col("other_code")).otherwise(F.col("own_code"))
    staged = decoded.withColumns({"_home_code": home_code, "_away_code": away_code})
    home = codes.select(F.col("market_code").alias("_home_code"), F.col("team_id").alias("home_team_id"))
    away = codes.select(F.col("market_code").alias("_away_code"), F.col("team_id").alias("away_team_id"))
    out = staged.join(home, "_home_code", "left").join(away, "_away_code", "left")
    own_id = F.when(F.col("is_home"), F.col("home_team_id")).otherwise(F.col("away_team_id"))
    return out.withColumn("team_id", own_id).drop("_home_code", "_away_code")


def game_candidates(games: DataFrame) -> DataFrame:
    """Games grouped per (date, home id, away id), sorted by New York start (NULL last), key.

    Each array holds the doubleheader of one matchup, so it stays a handful of elements.
    """
    g = games.select("game_pk", "game_date", "home_team_id", "away_team_id",
                     F.convert_timezone(F.lit("UTC"), F.lit("America/New_York"),
                                        F.col("game_datetime")).alias("_ny"))
    g = g.withColumn("_hhmm", F.hour("_ny") * 100 + F.minute("_ny"))
    cand = F.struct(F.col("_ny").isNull().alias("late"), F.col("_ny").alias("ny"),
                    F.col("game_pk").alias("game_pk"), F.col("_hhmm").alias("hhmm"))
    return g.groupBy("game_date", "home_team_id", "away_team_id").agg(
        F.array_sort(F.collect_list(cand)).alias("_cands"))


def pick_game(cands: F.Column, game_number: F.Column, hhmm_et: F.Column,
              distance: str = "hhmm") -> F.Column:
    """The matching game key from a sorted candidate array.

    No candidate: NULL. One: it, whatever the game number says. Else a game number picks
    by start order (out of range: NULL). Else the nearest start wins, earlier start and then
    smaller key on ties; starts without a time never win. Distance is between HHMM integers
    by default (15:55 is nearer 15:10 than 16:05), or true minutes with distance="minutes".
    """
    def dist(x):
        if distance == "minutes":
            return F.abs((F.floor(x["hhmm"] / 100) * 60 + x["hhmm"] % 100)
                         - (F.floor(hhmm_et / 100) * 60 + hhmm_et % 100))
        return F.abs(x["hhmm"] - hhmm_et)

    timed = F.filter(cands, lambda x: x["hhmm"].isNotNull())
    nearest = F.array_min(F.transform(timed, lambda x: F.struct(
        dist(x).alias("d"), x["ny"].alias("ny"), x["game_pk"].alias("game_pk"))))
    n = F.size(cands)
    by_number = F.when((game_number >= 1) & (game_number <= n),
                       F.element_at(cands, game_number.cast("int"))["game_pk"])
    return (F.when(cands.isNull() | (n == 0), F.lit(None).cast("bigint"))
            .when(n == 1, F.element_at(cands, 1)["game_pk"])
            .when(game_number.isNotNull(), by_number)
            .otherwise(nearest["game_pk"]))


def match_games(mapped: DataFrame, games: DataFrame, distance: str = "hhmm") -> DataFrame:
    """Left nearest-match join of quotes to games on date and both team ids."""
    cands = game_candidates(games)
    joined = mapped.join(cands, ["game_date", "home_team_id", "away_team_id"], "left")
    return joined.withColumn("game_pk", pick_game(F.col("_cands"), F.col("game_number"),
                                                  F.col("hhmm_et"), distance)).drop("_cands")


def attach_order_books(pulls: DataFrame) -> DataFrame:
    """YES and NO ladders as JSON arrays of [price, size] text pairs; no book gives []."""
    return pulls.withColumns({
        "yes_book": F.coalesce(F.to_json("yes_levels"), F.lit("[]")),
        "no_book": F.coalesce(F.to_json("no_levels"), F.lit("[]")),
    })


def _best(levels: str) -> F.Column:
    return F.array_max(F.transform(F.col(levels), lambda x: x.getItem(0).try_cast("double")))


def _depth(levels: str) -> F.Column:
    sizes = F.transform(F.col(levels), lambda x: F.coalesce(x.getItem(1).try_cast("double"),
                                                            F.lit(0.0)))
    return F.aggregate(sizes, F.lit(0.0), lambda acc, v: acc + v)


def best_book_prices(pulls: DataFrame) -> DataFrame:
    """Best YES and NO prices, the implied mid and the depth of each ladder."""
    out = pulls.withColumns({"best_yes": _best("yes_levels"), "best_no": _best("no_levels")})
    implied_ask = F.lit(1.0) - F.col("best_no")
    return out.withColumns({
        "mid": (F.col("best_yes") + implied_ask) / 2,
        "yes_depth": _depth("yes_levels"),
        "no_depth": _depth("no_levels"),
    })


def normalize_quotes(pulls: DataFrame, team_codes: DataFrame, games: DataFrame,
                     distance: str = "hhmm", keep: tuple[str, ...] = ()) -> DataFrame:
    """Exactly one quote row per market pull row, matched to a game or not.

    ``keep`` names input columns carried through unchanged after the quote columns.
    """
    decoded = decode_tickers(pulls)
    mapped = map_market_teams(decoded, team_codes)
    matched = match_games(mapped, games, distance)
    priced = attach_order_books(quote_prices(matched))
    return priced.select(*QUOTE_COLUMNS, *keep)


def quote_quarantine(pulls: DataFrame, team_codes: DataFrame) -> DataFrame:
    """Pull rows that cannot become matched quotes, with the reason."""
    mapped = map_market_teams(decode_tickers(pulls), team_codes)
    reason = F.when(F.col("own_code").isNull(), F.lit("undecodable")) \
        .when(F.col("home_team_id").isNull() | F.col("away_team_id").isNull(), F.lit("unknown_team"))
    return mapped.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("pulled_at", "ticker", "reason")


def latest_per_ticker(quotes: DataFrame, cols: list[str]) -> DataFrame:
    """The row with the greatest pulled_at per ticker (then the later landed_at)."""
    rest = [c for c in cols if c not in ("ticker", "pulled_at", "landed_at")]
    agg = quotes.groupBy("ticker").agg(
        F.max(F.struct("pulled_at", "landed_at", *rest)).alias("_r"))
    return agg.select("ticker", *[F.col(f"_r.{c}").alias(c) for c in ["pulled_at", "landed_at"] + rest])


# Betting rules applied to each quote: the exchange's taker fee is ceil(0.07 * C * P * (1 - P))
# dollars rounded up to the cent (makers pay 0.0175), the stake is a quarter of the Kelly
# fraction (p - P) / (1 - P) capped at 5% of the bankroll, and a pick needs a model
# probability of at least 0.55.
TAKER_FEE_RATE = "0.07"
MAKER_FEE_RATE = "0.0175"
KELLY_FRACTION = 0.25
MAX_RISK_PER_TRADE = 0.05
MIN_CONFIDENCE = 0.55


def order_fee(price: Column, contracts: int | Column = 1,
              rate: str | Column = TAKER_FEE_RATE) -> Column:
    """Fee in dollars of ``contracts`` contracts at ``price`` (0 to 1), rounded up to the cent.

    Computed in decimals: in doubles, 100 contracts at 0.50 give 175.00000000000003 cents,
    which rounds up to 176 instead of 175. The types are narrow enough for an exact product.
    """
    p = F.round(price, 4).try_cast("decimal(5,4)")
    contracts, rate = (v if isinstance(v, Column) else F.lit(v) for v in (contracts, rate))
    raw = p * (F.lit(1).cast("decimal(1,0)") - p) * contracts.cast("decimal(10,0)") \
        * rate.cast("decimal(5,4)")
    return (F.ceil(raw * F.lit(100)) / F.lit(100)).cast("decimal(18,2)")


def quote_edge(quotes: DataFrame, probs: DataFrame, contracts: int = 1,
               fee_rate: str = TAKER_FEE_RATE) -> DataFrame:
    """Per matched quote with an ask strictly between 0 and 1: the model's probability for the
    quoted team, the fee, the fee-adjusted edge, the Kelly fraction, the capped quarter-Kelly
    stake and whether the stateless gates (confidence, positive Kelly) pass."""
    rows = quotes.where(F.col("game_pk").isNotNull() & F.col("is_home").isNotNull()
                        & (F.col("yes_ask") > 0) & (F.col("yes_ask") < 1)) \
        .join(probs.select("game_pk", "p_home"), "game_pk")
    p = F.when(F.col("is_home"), F.col("p_home")).otherwise(1 - F.col("p_home"))
    price = F.round(F.col("yes_ask"), 4)
    staged = rows.withColumns({"p_model": p, "price": price,
                               "fee": order_fee(F.col("yes_ask"), contracts, fee_rate)})
    fee_each = F.col("fee").cast("double") / F.lit(contracts)
    kelly = (F.col("p_model") - F.col("price")) / (1 - F.col("price"))
    out = staged.withColumns({
        "edge": (F.col("p_model") - F.col("price")) - fee_each / (1 - F.col("price")),
        "kelly": kelly,
    })
    stake = F.when(F.col("kelly") > 0, F.least(F.col("kelly") * KELLY_FRACTION,
                                               F.lit(MAX_RISK_PER_TRADE))).otherwise(F.lit(0.0))
    passes = (F.col("p_model") >= MIN_CONFIDENCE) & (F.col("kelly") > 0)
    return out.withColumns({"stake_fraction": stake, "passes_gates": passes}).select(
        "pulled_at", "ticker", "game_pk", "team_id", "is_home", "p_model", "price", "fee",
        "edge", "kelly", "stake_fraction", "passes_gates")
