"""Sequential Elo ratings over the games table.

Elo is a recurrence: a game's probability depends on both teams' ratings after every earlier
game, so within one group of teams that play each other the games must be walked in order.
Groups that never meet are independent, so the work is split by connected component of the
"played each other" graph (found with Spark by min-label propagation). Spark sorts each
component's games by (game_date, game_pk) and streams them to Python in batches, which keeps only
the teams' ratings between batches, so memory does not grow with the number of games. A parameter
grid multiplies the groups, not the work per group, so a sweep runs every (league, setting) pair
in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.session import checkpoint_root

ELO_INITIAL = 1500.0
ELO_K = 20.0
ELO_HOME_ADV = 30.0
ELO_SCALE = 400.0

ELO_INPUT = ["game_pk", "game_date", "home_team_id", "away_team_id", "home_win"]

ELO_RESULT = ["p_home", "home_rating", "away_rating", "home_after", "away_after"]

# Games with the same values here are walked together.
WALK = ["pool", "k", "home_adv"]

WALK_SCHEMA = ("pool int, k double, home_adv double, game_pk bigint, game_date date, "
               "home_team_id int, away_team_id int, home_win int, p_home double, "
               "home_rating double, away_rating double, home_after double, away_after double")


def _walk_batches(batches: Iterator[pd.DataFrame], initial: float,
                  scale: float) -> Iterator[pd.DataFrame]:
    """Rate sorted games; a walk's ratings carry over from one batch to the next."""
    walk, ratings = None, {}
    for games in batches:
        won = games["home_win"].to_numpy(dtype="float64", na_value=np.nan)
        found = np.empty((len(games), 5))
        keys = zip(*(games[c].tolist() for c in [*WALK, "home_team_id", "away_team_id"]))
        for i, (pool, k, home_adv, home, away) in enumerate(keys):
            if (pool, k, home_adv) != walk:
                walk, ratings = (pool, k, home_adv), {}
            r_home, r_away = ratings.get(home, initial), ratings.get(away, initial)
            p = 1.0 / (1.0 + 10.0 ** (-(r_home + home_adv - r_away) / scale))
            gain = 0.0 if np.isnan(won[i]) else k * (won[i] - p)
            found[i] = p, r_home, r_away, r_home + gain, r_away - gain
            ratings[home], ratings[away] = r_home + gain, r_away - gain
        out = games[[*WALK, *ELO_INPUT]].copy()
        out[ELO_RESULT] = found
        yield out


def elo_walk(games: DataFrame, initial: float = ELO_INITIAL,
             scale: float = ELO_SCALE) -> DataFrame:
    """Walk the games of each (pool, k, home_adv) in (game_date, game_pk) order.

    p = 1 / (1 + 10^(-(Rh + home_adv - Ra) / scale)); a decided game moves the home rating by
    k * (home_win - p) and the away rating by the opposite amount; an undecided game only gets
    its p. Games without a date come last.
    """
    ordered = games.repartition(*WALK).sortWithinPartitions(
        *WALK, F.col("game_date").asc_nulls_last(), F.col("game_pk").asc_nulls_last())
    return ordered.mapInPandas(partial(_walk_batches, initial=initial, scale=scale), WALK_SCHEMA)


def team_components(games: DataFrame, checkpoint_every: int = 8) -> DataFrame:
    """(team_id, component): teams linked by any chain of games share the smallest team id.

    Min-label propagation: each round every team takes the smallest label among itself and its
    opponents, until no label changes (rounds are bounded by the graph's diameter). The edge
    list is the distinct team pairs, bounded by teams squared, not by games. Rounds are cached
    and the lineage is cut with a checkpoint every few rounds.
    """
    checkpoint_root(games.sparkSession)
    pairs = games.select(F.col("home_team_id").alias("a"), F.col("away_team_id").alias("b")) \
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .distinct().cache()
    labels = edges.groupBy(F.col("a").alias("team_id")) \
        .agg(F.least(F.col("a"), F.min("b")).alias("component")).cache()
    for rnd in count(1):
        offers = edges.join(labels.withColumnRenamed("team_id", "a"), "a") \
            .select(F.col("b").alias("team_id"), F.col("component").alias("_offer"))
        nxt = labels.join(offers.groupBy("team_id").agg(F.min("_offer").alias("_offer")),
                          "team_id", "left") \
            .select("team_id", F.least("component", "_offer").alias("component"),
                    (F.col("_offer") < F.col("component")).alias("_moved"))
        nxt = nxt.checkpoint(eager=False) if rnd % checkpoint_every == 0 else nxt.cache()
        moved = nxt.agg(F.max(F.col("_moved").cast("int"))).first()[0]
        labels.unpersist()
        labels = nxt.drop("_moved")
        if not moved:
            edges.unpersist()
            return labels


def elo_input(games: DataFrame) -> DataFrame:
    return games.select(*ELO_INPUT).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())


def elo_probabilities(games: DataFrame, k: float = ELO_K, home_adv: float = ELO_HOME_ADV,
                      initial: float = ELO_INITIAL, scale: float = ELO_SCALE) -> DataFrame:
    """Per game: p_home and both ratings before it (and after it), one Elo walk per component."""
    rows = elo_input(games)
    comp = team_components(rows)
    keyed = rows.join(comp.select(F.col("team_id").alias("home_team_id"),
                                  F.col("component").alias("pool")), "home_team_id")
    settings = {"k": F.lit(float(k)), "home_adv": F.lit(float(home_adv))}
    return elo_walk(keyed.withColumns(settings), initial, scale).drop(*WALK)


def elo_ratings(walked: DataFrame) -> DataFrame:
    """Each team's rating after its last game, from the per-game walk."""
    side = [
        walked.select(F.col("home_team_id").alias("team_id"), "game_date", "game_pk",
                      F.col("home_after").alias("rating")),
        walked.select(F.col("away_team_id").alias("team_id"), "game_date", "game_pk",
                      F.col("away_after").alias("rating")),
    ]
    stacked = side[0].union(side[1])
    return stacked.groupBy("team_id").agg(
        F.max_by("rating", F.struct("game_date", "game_pk")).alias("rating"))


def league_block(team_id: str = "home_team_id", block: int = 1000):
    """The league pool of a game: its home team's id block."""
    return F.floor(F.col(team_id) / block).cast("int")


def elo_sweep(games: DataFrame, ks: Sequence[int] = (10, 20, 30),
              home_advs: Sequence[int] = (0, 30, 60), initial: float = ELO_INITIAL,
              scale: float = ELO_SCALE) -> DataFrame:
    """Per-game Elo walks for every (league, k, home_adv), all groups scored in parallel.

    The grid is a literal array exploded onto each game row, so the games are read once and
    each (league, setting) group is one task.
    """
    grid = F.array(*[F.struct(F.lit(float(k)).alias("k"), F.lit(float(h)).alias("home_adv"))
                     for k in ks for h in home_advs])
    rows = elo_input(games).select(league_block().alias("pool"), F.inline(grid), *ELO_INPUT)
    return elo_walk(rows, initial, scale).select(
        F.col("pool").alias("league"), F.col("k").cast("int"), F.col("home_adv").cast("int"),
        *ELO_INPUT, *ELO_RESULT)
