"""Timestamp parsing for extract date texts.

Extracts carry dates in a handful of layouts. Each accepted layout is
recognised by a pattern and rewritten to ISO text, then cast to
``timestamp_ntz`` with ``try_cast``; impossible calendar values (February 30)
and any other text give null. The wall clock is kept: an ISO value with an
offset keeps its local time and drops the offset, with no zone conversion, so
the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake.functions.text import col_, strip_ws

_TIME = r"(?: \d{2}:\d{2}:\d{2})?"

# Every accepted layout, after stripping:
#   yyyy-MM-dd[ HH:mm:ss]            ISO date, optional time
#   MM/dd/yyyy[ HH:mm:ss]            month first
#   dd.MM.yyyy[ HH:mm:ss]            day first
#   yyyy-MM-ddTHH:mm:ss(Z|+hh:mm)    ISO with an offset, wall clock kept
ACCEPTED = (
    r"^(?:\d{4}-\d{2}-\d{2}" + _TIME
    + r"|\d{2}/\d{2}/\d{4}" + _TIME
    + r"|\d{2}\.\d{2}\.\d{4}" + _TIME
    + r"|\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:?\d{2}))$"
)


def iso_text(s: Column) -> Column:
    """Rewrite an already stripped accepted layout to ``yyyy-MM-dd[ HH:mm:ss]``; null otherwise.

    One pattern check per value decides acceptance; the layouts are then told
    apart by their separator characters and rearranged with substrings.
    """
    third = F.substring(s, 3, 1)
    rest = F.substring(s, 11, 9)
    iso = (
        F.when(third == "/", F.concat(F.substring(s, 7, 4), F.lit("-"), F.substring(s, 1, 2), F.lit("-"), F.substring(s, 4, 2), rest))
        .when(third == ".", F.concat(F.substring(s, 7, 4), F.lit("-"), F.substring(s, 4, 2), F.lit("-"), F.substring(s, 1, 2), rest))
        .when(F.substring(s, 11, 1) == "T", F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 8)))
        .otherwise(s)
    )
    return F.when(s.rlike(ACCEPTED), iso)


def parse_stripped(c: Column | str) -> Column:
    """Already stripped date text -> ``timestamp_ntz`` (null for anything not accepted)."""
    return iso_text(col_(c)).try_cast("timestamp_ntz")


def parse_timestamp(c: Column | str) -> Column:
    """Extract date text -> ``timestamp_ntz``; blanks, null tokens and junk give null.

    For whole tables prefer ``operators.cleaning.parse_dates``, which strips in
    a projection of its own so the stripped text is computed once per value.
    """
    return parse_stripped(strip_ws(col_(c)))


def latest_of(cols: list[Column]) -> Column:
    """Latest non-null of several timestamps; null when all are null."""
    if not cols:
        return F.lit(None).cast("timestamp_ntz")
    if len(cols) == 1:
        return cols[0]
    return F.greatest(*cols)


def month_of(c: Column | str) -> Column:
    """``yyyy-MM`` bucket of a timestamp; null stays null."""
    return F.date_format(col_(c), "yyyy-MM")


def period_label(start: Column | str, end: Column | str, long_months: bool = False) -> Column:
    """Report period label, ``Jan 2025 - Dec 2025`` (or full month names).

    Each bound is date text in an accepted layout; a bound that does not
    parse is shown as its raw text.
    """
    pattern = "MMMM yyyy" if long_months else "MMM yyyy"

    def one(c: Column | str) -> Column:
        return F.coalesce(F.date_format(parse_timestamp(c), pattern), col_(c))

    return F.concat(one(start), F.lit(" - "), one(end))
