"""Name folding and markup removal."""

from __future__ import annotations

from diamondlake.functions.columns import casefold, strip_markup_tags


def test_sharp_s_matches_ss_in_any_case(spark):
    names = spark.createDataFrame([("Groß",), ("GROSS",), ("GROẞ",), ("groß",)], "name string")
    assert {r[0] for r in names.select(casefold("name")).collect()} == {"gross"}


def test_empty_tags_go_too(spark):
    text = spark.createDataFrame([("<>KYG</a> <b",)], "team string")
    assert text.select(strip_markup_tags("team")).first()[0] == "KYG <b"
