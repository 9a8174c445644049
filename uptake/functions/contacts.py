"""Owner-table expressions: code normalisation, cc lists, address checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake.functions.text import col_, strip_ws

# A plausible single address: one run without spaces or @, an @, a run, a dot, a run.
EMAIL = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"

# Placeholder used in routing tables for "not decided yet".
TBD = "<TBD>"


def normalise_code(c: Column | str) -> Column:
    """Market code without a byte-order mark, stripped and upper-cased."""
    return F.upper(strip_ws(F.regexp_replace(col_(c), "^\ufeff", "")))


def split_cc(c: Column | str) -> Column:
    """cc text split on ``;`` or ``,``, items stripped, blanks dropped.

    Null, blank and a list that is only ``<TBD>`` give an empty list.
    """
    c = col_(c)
    items = F.transform(F.split(F.coalesce(c, F.lit("")), "[;,]"), lambda x: strip_ws(x))
    kept = F.filter(items, lambda x: x != "")
    return F.when(c.isNull() | (strip_ws(c) == TBD), F.array().cast("array<string>")).otherwise(kept)


def is_resolved(c: Column | str) -> Column:
    """True when the address has the shape ``name@host.tld``; null gives false."""
    return F.coalesce(col_(c).rlike(EMAIL), F.lit(False))
