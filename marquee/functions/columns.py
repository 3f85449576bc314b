"""Reusable column expressions.

All calendar arithmetic here works on epoch seconds or dates and does not
depend on the session time zone: days are counted from the epoch in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.vocab import GENRES, NO_GENRES_MARKER

# Unicode White_Space characters, written out so that the same class means the
# same thing in every regular-expression engine.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

_TRAILING_YEAR = "\\((\\d{4})\\)" + WHITE_SPACE_CLASS + "*$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; inner blanks stay."""
    return F.regexp_replace(
        col_(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", ""
    )


def utc_timestamp(epoch_seconds: str | Column) -> Column:
    """Epoch seconds to a timestamp (an instant; null stays null)."""
    return F.timestamp_seconds(col_(epoch_seconds))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / F.lit(86400)).cast("int"))


def quarter_end(d: str | Column) -> Column:
    """Last day of the calendar quarter of a date."""
    return F.last_day(F.add_months(F.trunc(col_(d), "quarter"), 2))


def month_start(d: str | Column) -> Column:
    return F.trunc(col_(d), "month")


def title_year(title: str | Column) -> Column:
    """Year of a trailing ``(dddd)`` followed only by white space, else null."""
    t = col_(title)
    return F.when(t.rlike(_TRAILING_YEAR), F.regexp_extract(t, _TRAILING_YEAR, 1).cast("smallint"))


def title_without_year(title: str | Column) -> Column:
    """The title with a trailing ``(dddd)`` removed, stripped at both ends."""
    return strip_ws(F.regexp_replace(col_(title), _TRAILING_YEAR, ""))


def genre_list(genres: str | Column, drop_empty: bool = False) -> Column:
    """Split a pipe-separated genre string.

    Null, empty and the no-genres marker give an empty list.  Empty elements
    are kept unless ``drop_empty``; names keep their case.
    """
    g = col_(genres)
    parts = F.split(g, "\\|", -1)
    if drop_empty:
        parts = F.filter(parts, lambda x: x != F.lit(""))
    return (
        F.when(g.isNull() | (g == "") | (g == NO_GENRES_MARKER), F.array().cast("array<string>"))
        .otherwise(parts)
    )


def known_genres(genres_list: str | Column) -> Column:
    """The known genres carried by a genre list, each once, in vocabulary order."""
    vocab = F.array(*[F.lit(g) for g in GENRES])
    return F.filter(vocab, lambda g: F.array_contains(col_(genres_list), g))


def lit_map(mapping: dict) -> Column:
    """A literal map column from a small, fixed dictionary."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)
