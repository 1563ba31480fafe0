"""Column expressions used across the jobs.

Everything here is a composition of built-in Spark functions, so the expressions run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "DECIDED_STATUSES", "nan_to_null", "nullif_empty", "strip_whitespace", "casefold",
    "strip_markup_tags", "parse_iso_utc", "schedule_game_date", "home_win_label",
    "text_to_double", "safe_ratio", "new_york_hhmm", "reliability_bin", "clip",
]

# Statuses whose scores settle a game.
DECIDED_STATUSES = ("Final", "Completed Early")


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL, so averages skip it as pandas does (Spark's avg propagates NaN)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def nullif_empty(col: str | Column) -> Column:
    """Empty text becomes NULL; any other text is kept as given."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def strip_whitespace(col: str | Column) -> Column:
    """Trim leading and trailing white space, tabs and line breaks included (trim leaves tabs)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def casefold(col: str | Column) -> Column:
    """Lower case with ß and ẞ as ss, so that spellings in capitals match."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.lower(c), F.lit("ß"), F.lit("ss"))


def strip_markup_tags(col: str | Column) -> Column:
    """Remove every tag: a '<' up to the next '>'. NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "<[^>]*>", "")


def parse_iso_utc(col: str | Column) -> Column:
    """ISO UTC text ('...Z', seconds optional) to a zone-less timestamp; bad or NULL text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz")


def schedule_game_date(game_date: str | Column, game_datetime: str | Column) -> Column:
    """The local game day: the feed's date, else the first ten characters of the start time."""
    d = F.col(game_date) if isinstance(game_date, str) else game_date
    dt = F.col(game_datetime) if isinstance(game_datetime, str) else game_datetime
    return F.coalesce(F.try_to_date(d, "yyyy-MM-dd"),
                      F.try_to_date(F.substring(dt, 1, 10), "yyyy-MM-dd"))


def home_win_label(status: str | Column, home_score: str | Column, away_score: str | Column) -> Column:
    """1 or 0 when the game is decided and the scores differ; NULL for ties and unplayed games."""
    s = F.col(status) if isinstance(status, str) else status
    h = F.col(home_score) if isinstance(home_score, str) else home_score
    a = F.col(away_score) if isinstance(away_score, str) else away_score
    decided = s.isin(*DECIDED_STATUSES) & h.isNotNull() & a.isNotNull() & (h != a)
    return F.when(decided, (h > a).cast("int")).otherwise(F.lit(None).cast("int"))


def text_to_double(col: str | Column) -> Column:
    """Decimal text to double; empty, NULL or unparsable text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit("")).try_cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def new_york_hhmm(ts_utc: str | Column) -> Column:
    """Start time as an HHMM integer on the New York wall clock."""
    c = F.col(ts_utc) if isinstance(ts_utc, str) else ts_utc
    ny = F.convert_timezone(F.lit("UTC"), F.lit("America/New_York"), c)
    return F.hour(ny) * 100 + F.minute(ny)


def reliability_bin(p: str | Column, n_bins: int = 10) -> Column:
    """Equal-width bin index: the count of inner edges i/n (in doubles) at or below p.

    This matches left-closed bins on linspace edges, so with ten bins 0.3 falls in bin 2 and
    0.7 in bin 6, while p >= 1 lands in the last bin and p < 0 in the first.
    """
    c = F.col(p) if isinstance(p, str) else p
    width = 1.0 / n_bins
    terms = [F.when(F.lit(i * width) <= c, 1).otherwise(0) for i in range(1, n_bins)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def clip(col: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))
