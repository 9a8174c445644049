"""Label-level expressions: dismissal reasons, product names, use cases, customers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake.functions.text import WS_CLASS, col_, strip_ws

# A leading survey number such as "12. " at the very start of an answer.
LEADING_NUMBER = r"(?U)^\d+\." + WS_CLASS + "*"


def clean_reason(c: Column | str, empty_as_null: bool = True) -> Column:
    """Normalise a dismissal answer: drop the leading number, strip, drop trailing dots.

    ``'1. Busy..'`` -> ``'Busy'``; ``' 1. Busy'`` -> ``'1. Busy'``; ``'2. '`` -> null.
    """
    s = F.regexp_replace(col_(c), LEADING_NUMBER, "")
    s = strip_ws(s)
    s = F.regexp_replace(s, r"\.+$", "")
    return F.nullif(s, F.lit("")) if empty_as_null else s


def split_product(c: Column | str) -> tuple[Column, Column]:
    """``<market>_<medicine>`` split at the first underscore.

    Without an underscore the market is the whole value and the medicine null.
    """
    parts = F.split(col_(c), "_", 2)
    return F.get(parts, 0), F.get(parts, 1)


def fold_usecase(c: Column | str, prefix: str = "CEI") -> Column:
    """Use cases starting with ``prefix`` (case-sensitive) fold into ``prefix``."""
    c = col_(c)
    return F.when(c.startswith(prefix), F.lit(prefix)).otherwise(c)


def customer_type(c: Column | str, suffix: str = "HCO") -> Column:
    """``HCO`` for ids ending in the organisation suffix, otherwise ``HCP`` (null included)."""
    c = col_(c)
    return F.when(c.endswith(suffix), F.lit("HCO")).otherwise(F.lit("HCP"))


def band(c: Column | str, bounds: tuple[float, ...]) -> Column:
    """Number of inclusive lower ``bounds`` the value reaches; null stays null."""
    c = col_(c)
    total = F.lit(0)
    for b in bounds:
        total = total + (c >= b).cast("int")
    return F.when(c.isNotNull(), total)
