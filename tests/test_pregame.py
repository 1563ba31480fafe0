"""Features going into any game agree with the stored forms and never see the game itself."""

from __future__ import annotations

import datetime as dt

import pytest

from diamondlake.operators import matchups as mu


def test_at_bats_are_counted_once_without_copying_pitches(spark):
    # Made-up pitches: repeated rows, an at-bat with two hands, missing numbers, keys and events.
    rows = [(1, 7, 5, 1, 1, "R", None), (1, 7, 5, 1, 2, "R", "single"), (1, 7, 5, 1, 2, "R", "single"),
            (1, 7, 5, 2, 1, "R", "strikeout"), (1, 7, 5, 2, 2, "L", None), (1, 7, 5, 2, 2, "R", None),
            (1, 7, 5, None, 3, "R", "walk"), (1, None, 5, 3, None, None, "walk"),
            (1, 8, 6, None, 1, "L", "walk"), (None, 7, 5, 9, 9, "L", "walk")]
    pitches = spark.createDataFrame(
        rows, "game_pk long, batter int, pitcher int, at_bat_number int, pitch_number int, "
              "p_throws string, events string")
    lines = mu.at_bat_lines(pitches, "p_throws")
    assert {(r["pair"]["batter"], r["pair"]["p_throws"]): (r["pa"], r["on_base"], r["k"])
            for r in lines.collect()} == {
        (7, "R"): (2, 1, 1), (7, "L"): (1, 0, 0), (None, None): (1, 1, 0), (8, "L"): (0, 0, 0)}
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Expand" not in plan
    # The last at-bat of pitcher 5 has no known hand; without it, two rows share the last pitch.
    hands = [{r["pitcher"]: r["p_throws"] for r in mu.pitching_hands(some).collect()}
             for some in (pitches, pitches.where("batter is not null"))]
    assert hands == [{5: None, 6: "L"}, {5: "L", 6: "L"}]
