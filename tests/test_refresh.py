"""Table writers that touch few partitions, and rollups refreshed for changed games only."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from diamondlake.operators.refresh import game_fingerprints, team_fingerprints
from diamondlake.plans import refresh
from diamondlake.plans.common import feed, games
from diamondlake.plans.warehouse import Warehouse
from diamondlake.session import scratch_path
from diamondlake.sources import tables
from landed import data_root

TABLES = ("pitcher_game_stats", "team_game_stats", "bullpen_game_stats", "abbr_votes",
          "pitch_fingerprints")


def same_rows(a, b) -> bool:
    """Equal rows, but for the last digits of sums that were added up in another order."""
    columns = [F.round(name, 9).alias(name) if kind == "double" else name for name, kind in a.dtypes]
    a, b = a.select(*columns), b.select(*columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_each_step_reads_the_pitches_twice(spark):
    """Once for fingerprints and abbreviations, once for the rollups."""
    root, wh, read = data_root("sf0.001"), Warehouse.fresh(spark), spark.sparkContext.accumulator(0)
    schedule = games(spark, root).cache()
    pitches = feed(spark, root, "pitch_feed").where("game_pk is not null")

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def passes(step, rows):
        before = read.value
        step(spark, rows.mapInArrow(counted, rows.schema), schedule, wh)
        return (read.value - before) / rows.count()

    assert passes(refresh.build_all, pitches.where("inning > 1")) == 2
    assert passes(refresh.refresh_rollups, pitches) == 2


def test_odd_teams_and_repeated_rows_keep_their_fingerprints(spark):
    # Made-up pitches: a game with missing and changing teams, a repeated row, NaN, and no game.
    rows = [(1, "A", "B", 90.0), (1, "A", "B", 90.0), (1, None, "B", 91.0), (1, "C", None, float("nan")),
            (2, None, None, None), (None, "A", "B", 90.0)]
    pitches = spark.createDataFrame(rows, "game_pk long, home_team string, away_team string, speed double")
    found = game_fingerprints(team_fingerprints(pitches))
    digest = F.sum(F.xxhash64(*sorted(pitches.columns)).cast("decimal(20,0)"))
    want = pitches.where("game_pk is not null").groupBy("game_pk").agg(
        F.count("*").alias("pitches"), digest.alias("digest"))
    assert found.dtypes == want.dtypes and same_rows(found, want)
    assert {row["game_pk"]: row["pitches"] for row in found.collect()} == {1: 4, 2: 1}


def test_an_upsert_rewrites_only_partitions_with_its_keys(spark):
    path = scratch_path(spark, "test-upsert")
    rows = spark.range(90).select("id", (F.col("id") % 3).cast("int").alias("season"),
                                  F.lit("old").alias("note"))
    assert tables.upsert_by_key(spark, rows, path, "id", partition_cols=["season"]) == 90

    def files():
        return {season: set(glob.glob(f"{path}/season={season}/*.parquet")) for season in range(4)}

    before = files()
    batch = spark.createDataFrame([(4, 2, "moved"), (900, 2, "new")], "id long, season int, note string")
    assert tables.upsert_by_key(spark, batch, path, "id", partition_cols=["season"]) == 2
    after = files()
    assert after[0] == before[0] and not after[1] & before[1] and not after[2] & before[2]
    stored = spark.read.parquet(path)
    assert stored.count() == 91 and stored.where("note <> 'old'").count() == 2
    alone = spark.createDataFrame([(900, 3, "alone")], batch.schema)
    tables.upsert_by_key(spark, alone, path, "id", partition_cols=["season"])
    tables.upsert_by_key(spark, alone.withColumn("season", F.lit(0)), path, "id",
                         partition_cols=["season"])
    assert sorted(r[0] for r in spark.read.parquet(path).select("season").distinct().collect()) \
        == [0, 1, 2] and spark.read.parquet(path).count() == 91


def test_writers_count_what_they_write_and_skip_empty_batches(spark):
    path, rows = scratch_path(spark, "test-writes"), spark.range(100).withColumn("p", F.col("id") % 2)
    none = rows.where("id < 0")
    assert tables.append_rows(none, path) == 0 and not tables.table_exists(spark, path)
    assert tables.replace_all(rows, path, ["p"]) == 100
    for empty in (tables.replace_all(none, path, ["p"]), tables.replace_partition(none, path, "p"),
                  tables.append_rows(none, path, partition_cols=["p"])):
        assert empty == 0 and spark.read.parquet(path).count() == 100
    assert tables.replace_partition(rows.where("p = 1"), path, "p", cluster=True) == 50
    assert tables.append_rows(rows.limit(7), path, partition_cols=["p"]) == 7
