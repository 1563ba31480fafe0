"""Market jobs: decoded tickers, prices, team and game matching, books and the quote tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import markets as mk
from diamondlake.operators import ratings as rt
from diamondlake.plans.common import GAMES_SQL, feed, games, with_views
from diamondlake.plans.warehouse import Warehouse
from diamondlake.sources.archive import compact_archive, read_archive
from diamondlake.sources.tables import append_rows as _append, replace_partition, snapshot_pulls


def quotes_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    return mk.normalize_quotes(feed(spark, root, "market_pulls"), feed(spark, root, "team_codes"),
                               games(spark, root))


def decode_tickers(spark: SparkSession, root: str) -> DataFrame:
    return mk.decode_tickers(feed(spark, root, "market_pulls")).select(
        "ticker", "pulled_at", *mk.DECODED)


def quote_prices(spark: SparkSession, root: str) -> DataFrame:
    return mk.quote_prices(feed(spark, root, "market_pulls")).select(
        "pulled_at", "ticker", "yes_bid", "yes_ask", "no_bid", "no_ask", "last_price", "volume",
        "open_interest", "spread")


def map_market_teams(spark: SparkSession, root: str) -> DataFrame:
    decoded = mk.decode_tickers(feed(spark, root, "market_pulls"))
    return mk.map_market_teams(decoded, feed(spark, root, "team_codes")).select(
        "pulled_at", "ticker", "team_id", "home_team_id", "away_team_id")


def match_games(spark: SparkSession, root: str) -> DataFrame:
    return quotes_from_feeds(spark, root).select("pulled_at", "ticker", "game_pk")


def attach_order_books(spark: SparkSession, root: str) -> DataFrame:
    return mk.attach_order_books(feed(spark, root, "market_pulls")).select(
        "pulled_at", "ticker", "yes_book", "no_book")


def best_book_prices(spark: SparkSession, root: str) -> DataFrame:
    return mk.best_book_prices(feed(spark, root, "market_pulls")).select(
        "pulled_at", "ticker", "best_yes", "best_no", "mid", "yes_depth", "no_depth")


def quote_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return mk.quote_quarantine(feed(spark, root, "market_pulls"), feed(spark, root, "team_codes"))


def normalize_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows from market pulls: decoded, priced, mapped, matched and with books."""
    return quotes_from_feeds(spark, root)


def quote_edge(spark: SparkSession, root: str, contracts: int = 1) -> DataFrame:
    """Every matched quote priced against the Elo home-win probability of its game (which
    uses only earlier games): fee, fee-adjusted edge, Kelly fraction and quarter-Kelly stake."""
    return mk.quote_edge(quotes_from_feeds(spark, root), rt.elo_probabilities(games(spark, root)),
                         contracts)


def store_quotes(quotes: DataFrame, wh: Warehouse) -> int:
    """Append quote rows to the quote history, partitioned by pull day."""
    return _append(quotes.withColumn("pull_date", F.to_date("pulled_at")), wh.quotes,
                   partition_cols=["pull_date"], cluster=True)


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append the same quote batch twice: every row is then stored twice (append has no de-duplication)."""
    wh = Warehouse.fresh(spark)
    quotes = quotes_from_feeds(spark, root)
    store_quotes(quotes, wh)
    # The second batch arrives with its columns in another order; appends match by name.
    store_quotes(quotes.select(*reversed(quotes.columns)), wh)
    return spark.read.parquet(wh.quotes).select("pulled_at", "ticker", "yes_bid")


def snapshot_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Archive every pull under a folder named by its UTC second and read the archive back."""
    wh, pulls = Warehouse.fresh(spark), feed(spark, root, "market_pulls")
    snapshot_pulls(pulls, wh.quote_snapshots)
    return read_archive(spark, wh.quote_snapshots, pulls.schema).select(
        "pull_id", "ticker", "pulled_at")


def compact_pull_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every pull, then merge the archive's many small files into large ones for each day."""
    wh, pulls = Warehouse.fresh(spark), feed(spark, root, "market_pulls")
    snapshot_pulls(pulls, wh.quote_snapshots)
    return compact_archive(spark, wh.quote_snapshots, pulls.schema)


def rematch_job(spark: SparkSession, wh: Warehouse, games_df: DataFrame,
                distance: str = "hhmm") -> int:
    """Retry the game match for stored quotes without a game against the current games table.

    Only pull-day partitions holding a newly matched quote are rewritten (dynamic overwrite);
    the rewritten partitions are checkpointed first so the write never reads its own target.
    Returns the number of quotes that gained a game.
    """
    stored = spark.read.parquet(wh.quotes)
    # The stored quote lacks the start time its ticker names, so tickers are decoded again.
    unmatched = mk.decode_tickers(stored.where(F.col("game_pk").isNull()).drop("game_pk"))
    fixed = mk.match_games(unmatched, games_df, distance).where(F.col("game_pk").isNotNull()) \
        .select("pull_date", "ticker", F.col("game_pk").alias("_new")).checkpoint(eager=True)
    touched = stored.join(fixed.select("pull_date").distinct(), "pull_date", "left_semi")
    # The match depends only on the ticker (its date, teams and game number) and the games,
    # so one new game per ticker is enough and the key never holds a NULL.
    updates = fixed.select("ticker", "_new").dropDuplicates(["ticker"])
    rewritten = touched.join(updates, "ticker", "left") \
        .withColumn("game_pk", F.coalesce(F.col("game_pk"), F.col("_new"))).drop("_new") \
        .select(*stored.columns).checkpoint(eager=True)
    n = fixed.count()
    replace_partition(rewritten, wh.quotes, ["pull_date"], cluster=True)
    return n


def rematch_unmatched_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Store quotes, then retry the match of those without a game against the current games."""
    wh = Warehouse.fresh(spark)
    store_quotes(quotes_from_feeds(spark, root), wh)
    rematch_job(spark, wh, games(spark, root))
    return spark.read.parquet(wh.quotes).select("pulled_at", "ticker", "game_pk")


def latest_quote_per_market_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the latest quote per ticker (the stream job gives the same rows)."""
    priced = mk.quote_prices(feed(spark, root, "market_pulls"))
    latest = mk.latest_per_ticker(priced, ["ticker", "pulled_at", "landed_at", "yes_bid",
                                           "yes_ask", "spread"])
    return latest.select("ticker", "pulled_at", "yes_bid", "yes_ask", "spread")


# ---------------------------------------------------------------- SQL restatements

DECODE_VIEW = """
split AS (
  SELECT m.*, len(string_split(ticker, '-')) AS _np, string_split(ticker, '-')[2] AS _rest,
         string_split(ticker, '-')[3] AS _own
  FROM market_pulls m
),
split2 AS (
  SELECT *, try_strptime('20' || substr(_rest, 1, 7), '%Y%b%d')::DATE AS _date,
         CASE WHEN regexp_full_match(substr(_rest, 8, 4), '[0-9]{4}')
              THEN CAST(substr(_rest, 8, 4) AS INTEGER) END AS _hhmm,
         substr(_rest, 12) AS _cg
  FROM split
),
split3 AS (
  SELECT *, CASE WHEN regexp_matches(_cg, 'G[12]$') THEN CAST(right(_cg, 1) AS INTEGER) END AS _gn,
         CASE WHEN regexp_matches(_cg, 'G[12]$') THEN substr(_cg, 1, length(_cg) - 2) ELSE _cg END
           AS _codes
  FROM split2
),
decoded AS (
  SELECT *,
         CASE WHEN ok THEN _date END AS game_date, CASE WHEN ok THEN _hhmm END AS hhmm_et,
         CASE WHEN ok THEN _gn END AS game_number, CASE WHEN ok THEN _own END AS own_code,
         CASE WHEN ok THEN (CASE WHEN starts_with(_codes, _own) THEN substr(_codes, length(_own) + 1)
                                 ELSE substr(_codes, 1, length(_codes) - length(_own)) END) END
           AS other_code,
         CASE WHEN ok THEN NOT starts_with(_codes, _own) END AS is_home
  FROM (SELECT *, coalesce(_np = 3 AND _date IS NOT NULL AND _hhmm IS NOT NULL
                           AND length(_own) > 0
                           AND (starts_with(_codes, _own) OR ends_with(_codes, _own)), false) AS ok
        FROM split3) s
)"""

MAPPED_VIEW = """
codes AS (SELECT market_code, min(team_id) AS team_id FROM team_codes GROUP BY 1),
mapped AS (
  SELECT d.*, h.team_id AS home_team_id, a.team_id AS away_team_id,
         CASE WHEN d.is_home THEN h.team_id ELSE a.team_id END AS team_id
  FROM decoded d
  LEFT JOIN codes h ON h.market_code = CASE WHEN d.is_home THEN d.own_code ELSE d.other_code END
  LEFT JOIN codes a ON a.market_code = CASE WHEN d.is_home THEN d.other_code ELSE d.own_code END
)"""

MATCHED_VIEW = """
cand AS (
  SELECT game_pk, game_date, home_team_id, away_team_id, ny,
         hour(ny) * 100 + minute(ny) AS hhmm,
         row_number() OVER (PARTITION BY game_date, home_team_id, away_team_id
                            ORDER BY ny NULLS LAST, game_pk) AS rk,
         count(*) OVER (PARTITION BY game_date, home_team_id, away_team_id) AS cnt
  FROM (SELECT *, timezone('America/New_York', CAST(game_datetime AS TIMESTAMPTZ)) AS ny
        FROM games) g
),
matched AS (
  SELECT m.*,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM cand c WHERE c.game_date = m.game_date
                         AND c.home_team_id = m.home_team_id AND c.away_team_id = m.away_team_id)
        THEN NULL
      WHEN (SELECT max(cnt) FROM cand c WHERE c.game_date = m.game_date
              AND c.home_team_id = m.home_team_id AND c.away_team_id = m.away_team_id) = 1
        THEN (SELECT max(game_pk) FROM cand c WHERE c.game_date = m.game_date
              AND c.home_team_id = m.home_team_id AND c.away_team_id = m.away_team_id)
      WHEN m.game_number IS NOT NULL
        THEN (SELECT max(game_pk) FROM cand c WHERE c.game_date = m.game_date
              AND c.home_team_id = m.home_team_id AND c.away_team_id = m.away_team_id
              AND c.rk = m.game_number)
      ELSE (SELECT game_pk FROM cand c WHERE c.game_date = m.game_date
              AND c.home_team_id = m.home_team_id AND c.away_team_id = m.away_team_id
              AND c.hhmm IS NOT NULL
            ORDER BY abs(c.hhmm - m.hhmm_et), c.ny, c.game_pk LIMIT 1)
    END AS game_pk
  FROM mapped m
)"""

PRICES_VIEW = """
priced AS (
  SELECT *, TRY_CAST(NULLIF(yes_bid_dollars, '') AS DOUBLE) AS yes_bid,
         TRY_CAST(NULLIF(yes_ask_dollars, '') AS DOUBLE) AS yes_ask,
         TRY_CAST(NULLIF(no_bid_dollars, '') AS DOUBLE) AS no_bid,
         TRY_CAST(NULLIF(no_ask_dollars, '') AS DOUBLE) AS no_ask,
         TRY_CAST(NULLIF(last_price_dollars, '') AS DOUBLE) AS last_price,
         TRY_CAST(NULLIF(volume_fp, '') AS DOUBLE) AS volume,
         TRY_CAST(NULLIF(open_interest_fp, '') AS DOUBLE) AS open_interest,
         round_even(TRY_CAST(NULLIF(yes_ask_dollars, '') AS DOUBLE)
                    - TRY_CAST(NULLIF(yes_bid_dollars, '') AS DOUBLE), 4) AS spread
  FROM {src}
)"""

DECODE_TICKERS_SQL = with_views(DECODE_VIEW, body="""
SELECT ticker, pulled_at, game_date, hhmm_et, game_number, own_code, other_code, is_home
FROM decoded""")

QUOTE_PRICES_SQL = with_views(PRICES_VIEW.format(src="market_pulls"), body="""
SELECT pulled_at, ticker, yes_bid, yes_ask, no_bid, no_ask, last_price, volume, open_interest,
       spread FROM priced""")

MAP_MARKET_TEAMS_SQL = with_views(DECODE_VIEW, MAPPED_VIEW, body="""
SELECT pulled_at, ticker, team_id, home_team_id, away_team_id FROM mapped""")

MATCH_GAMES_SQL = with_views(GAMES_SQL, DECODE_VIEW, MAPPED_VIEW, MATCHED_VIEW, body="""
SELECT pulled_at, ticker, game_pk FROM matched""")

REMATCH_UNMATCHED_QUOTES_SQL = MATCH_GAMES_SQL

ATTACH_ORDER_BOOKS_SQL = """
SELECT pulled_at, ticker, coalesce(to_json(yes_levels)::VARCHAR, '[]') AS yes_book,
       coalesce(to_json(no_levels)::VARCHAR, '[]') AS no_book
FROM market_pulls"""


def _best_sql(levels: str) -> str:
    return f"list_max(list_transform({levels}, lambda x: TRY_CAST(x[1] AS DOUBLE)))"


def _depth_sql(levels: str) -> str:
    return (f"CASE WHEN {levels} IS NULL THEN NULL ELSE coalesce(list_sum(list_transform("
            f"{levels}, lambda x: coalesce(TRY_CAST(x[2] AS DOUBLE), 0.0))), 0.0) END")


BEST_BOOK_PRICES_SQL = f"""
SELECT pulled_at, ticker, best_yes, best_no, (best_yes + (1 - best_no)) / 2 AS mid, yes_depth,
       no_depth
FROM (SELECT pulled_at, ticker, {_best_sql('yes_levels')} AS best_yes,
             {_best_sql('no_levels')} AS best_no, {_depth_sql('yes_levels')} AS yes_depth,
             {_depth_sql('no_levels')} AS no_depth FROM market_pulls) b"""

QUOTE_QUARANTINE_SQL = with_views(DECODE_VIEW, MAPPED_VIEW, body="""
SELECT pulled_at, ticker,
       CASE WHEN own_code IS NULL THEN 'undecodable' ELSE 'unknown_team' END AS reason
FROM mapped WHERE own_code IS NULL OR home_team_id IS NULL OR away_team_id IS NULL""")

NORMALIZE_QUOTES_SQL = with_views(GAMES_SQL, DECODE_VIEW, MAPPED_VIEW, MATCHED_VIEW,
                                  PRICES_VIEW.format(src="matched"), body="""
SELECT pulled_at, ticker, event_ticker, status, game_date, game_number, is_home, team_id,
       home_team_id, away_team_id, game_pk, yes_bid, yes_ask, no_bid, no_ask, spread, volume,
       open_interest, coalesce(to_json(yes_levels)::VARCHAR, '[]') AS yes_book,
       coalesce(to_json(no_levels)::VARCHAR, '[]') AS no_book
FROM priced""")

APPEND_ROWS_SQL = """
SELECT pulled_at, ticker, TRY_CAST(NULLIF(yes_bid_dollars, '') AS DOUBLE) AS yes_bid
FROM market_pulls, range(2)"""

SNAPSHOT_PARQUET_SQL = """
SELECT strftime(pulled_at, '%Y%m%dT%H%M%SZ') AS pull_id, ticker, pulled_at FROM market_pulls"""

# For days that fit into one large file.
COMPACT_PULL_ARCHIVE_SQL = """
SELECT CAST(pulled_at AS DATE) AS day, count(DISTINCT date_trunc('second', pulled_at)) AS n_pulls,
       count(*) AS n_rows, n_pulls AS files_before, CAST(1 AS BIGINT) AS files_after
FROM market_pulls GROUP BY 1"""

LATEST_QUOTE_PER_MARKET_SQL = with_views(PRICES_VIEW.format(src="market_pulls"), body="""
SELECT ticker, pulled_at, yes_bid, yes_ask, spread FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY pulled_at DESC, landed_at DESC,
            yes_bid DESC NULLS LAST, yes_ask DESC NULLS LAST, spread DESC NULLS LAST) AS rn
  FROM priced) p WHERE rn = 1""")
LATEST_QUOTE_PER_MARKET_BATCH_SQL = LATEST_QUOTE_PER_MARKET_SQL
